"""I-Match document fingerprints with randomised lexicons, using only native Spark expressions.

Very common and very rare terms carry little information, so the lexicon is limited to a band of
inverse document frequency (Chowdhury et al., 2002). A document's distinct lexicon terms are sorted
and hashed, making the hash insensitive to order, repetition, case, stop words and most typos.

A single differing term would change that hash, so random lexicon subsets are also hashed (Kołcz,
Chowdhury and Alspector, 2004). These sample a half, a quarter and so on of the terms, until none
of the document's terms remain. The more two documents differ, the fewer subsets exclude all their
differing terms, regardless of document length.
"""

import random
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_remove,
    array_repeat,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    flatten,
    length,
    lit,
    posexplode_outer,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from wardmart.llm.tables import broadcast_if_small, text_or_empty
from wardmart.llm.words import terms
from wardmart.scratch import ScratchSpace

# Number of subset sizes in every fingerprint. Sparser subsets are added while any terms remain.
HALVINGS = 11
SUBSETS_PER_HALVING = 5

_SEPARATOR = ":"


def build_lexicon(
    docs: DataFrame, scratch: ScratchSpace, idf_band: tuple[float, float] = (0.2, 0.8)
) -> DataFrame:
    """Return the hashed ``term`` values whose normalised IDF over all rows is within ``idf_band``.

    Normalised IDF is ``log(rows / rows with the term) / log(rows)``: 0 for a term in every row,
    and 1 for a term in a single row. Duplicate rows and null texts are included in the counts.
    """
    max_freq, min_freq = (docs.count() ** (1 - idf) for idf in idf_band)
    counts = (
        docs.select(explode(_distinct_terms()).alias("term")).groupBy("term").count()
    )
    return scratch.pin(
        counts.filter(col("count").between(min_freq, max_freq)).select("term")
    )


def fingerprint_documents(
    docs: DataFrame,
    lexicon: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    seed: int = 0,
) -> DataFrame:
    """Return the ``keys`` and ``fingerprint`` for each distinct combination of keys and text.

    A fingerprint concatenates the full-lexicon hash and the subset hashes, with an empty field for
    any subset that has none of the text's terms. A text with no lexicon terms is hashed verbatim,
    so it matches only exact duplicates. Null text is treated as empty, and null keys are preserved.

    Documents already partitioned by a subset of the keys are not shuffled again.
    """
    aliases = [f"key_{index}" for index in range(len(keys))]
    postings = docs.select(
        *(col(key).alias(alias) for key, alias in zip(keys, aliases)),
        xxhash64(text_or_empty()).alias("text_hash"),
        _distinct_terms().alias("terms"),
    ).select(
        *aliases, "text_hash", posexplode_outer("terms").alias("position", "candidate")
    )
    doc_terms = (
        postings.join(
            broadcast_if_small(lexicon), col("candidate") == col("term"), "left"
        )
        .filter(col("term").isNotNull() | (zeroifnull("position") == 0))
        .groupBy(*aliases, "text_hash")
        .agg(sort_array(collect_set("term")).alias("terms"))
        .withColumn("subsets", _random_subsets(col("terms"), seed))
    )
    full_hash = when(size("terms") > 0, xxhash64("terms")).otherwise(col("text_hash"))
    subset_hashes = transform(
        concat("subsets", _sparser_subsets(col("subsets"), seed)),
        lambda subset: when(
            size(subset) > 0, F.hex(shiftrightunsigned(xxhash64(subset), 40))
        ).otherwise(""),
    )
    return doc_terms.select(
        *(col(alias).alias(key) for key, alias in zip(keys, aliases)),
        concat_ws(_SEPARATOR, F.hex(full_hash), subset_hashes).alias("fingerprint"),
    )


def estimate_similarity(fingerprint: Column, other: Column) -> Column:
    """Estimate the Jaccard similarity of two texts' lexicon terms; 1 only if they are equal.

    Given one subset of each size, about ``-log2(1 - similarity)`` are non-empty and contain only
    shared terms.
    """
    hash_matches = zip_with(
        split(fingerprint, _SEPARATOR),
        split(other, _SEPARATOR),
        lambda left, right: left.eqNullSafe(right) & (left != ""),
    )
    estimate = 1 - F.pow(
        0.5, size(array_remove(hash_matches, False)) / SUBSETS_PER_HALVING
    )
    return when(fingerprint == other, 1.0).otherwise(estimate)


def _distinct_terms() -> Column:
    return array_distinct(
        transform(terms(text_or_empty()), lambda term: xxhash64(term))
    )


def _random_subsets(hashes: Column, seed: int) -> Column:
    """Sample subsets by matching hashes to random bit patterns; each bit halves the sample rate."""
    rng = random.Random(seed)

    def sample_subset(n_bits: int) -> Column:
        mask = sum(1 << bit for bit in rng.sample(range(63), n_bits))
        pattern = rng.getrandbits(63) & mask
        return F.filter(hashes, lambda term: term.bitwiseAND(mask) == pattern)

    bit_counts = [
        n_bits for n_bits in range(1, HALVINGS + 1) for _ in range(SUBSETS_PER_HALVING)
    ]
    return array(*map(sample_subset, bit_counts))


def _sparser_subsets(subsets: Column, seed: int) -> Column:
    """Repeatedly downsample the sparsest subsets by half until all of them are empty."""
    sparsest = F.slice(subsets, -SUBSETS_PER_HALVING, SUBSETS_PER_HALVING)

    def count_leading_zeros(term: Column) -> Column:
        return 64 - length(F.bin(xxhash64(term, lit(seed))))

    def downsample(_: Column, level: Column) -> Column:
        return transform(
            sparsest,
            lambda subset: F.filter(
                subset, lambda term: count_leading_zeros(term) > level
            ),
        )

    n_halvings = zeroifnull(
        array_max(transform(flatten(sparsest), count_leading_zeros))
    )
    return flatten(transform(array_repeat(lit(0), n_halvings), downsample))
