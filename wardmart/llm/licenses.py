"""Detect license notices with MinHash LSH, using only native Spark expressions.

Each text is split into overlapping windows of three-word shingles. A template becomes a candidate
when one of its windows collides with a text window in any band, and is then verified by the exact
fraction of its shingles found near that window. Texts are read once and never shuffled.

A short notice covers only a small part of a window, so their similarity is low. Each template
therefore uses the most rows per band that still keep the miss probability within the limit.
"""

import random
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    min_by,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from wardmart.llm.license_templates import TEMPLATES, LicenseTemplate
from wardmart.llm.tables import text_or_empty
from wardmart.llm.words import terms

SHINGLE_WORDS = 3
# Limits the size of the broadcast index, which has at most one row per band and template word.
MAX_TEMPLATE_CHARACTERS = 50_000

_HASH_MASK = (1 << 31) - 1


@dataclass(frozen=True)
class LshConfig:
    """LSH settings: ``window`` shingles every ``stride``, hashed to ``bands`` of ``rows`` values."""

    window: int = 12
    stride: int = 10
    bands: int = 128
    rows: int = 3
    miss_probability: float = 1e-4
    seed: int = 0

    def lowest_similarity(self, size: Column, min_containment: float) -> Column:
        """Return a lower bound on the best Jaccard similarity between match and template windows.

        Assumes the passage has its shingles at the same positions as the template of length
        ``size``. It then spans a known number of windows, and at least one of them contains a
        proportional share of the matching shingles.
        """
        guaranteed_span = self.window - self.stride + 1
        n_windows = 1 + greatest(ceil((size - guaranteed_span) / self.stride), lit(0))
        n_shared = ceil(size * min_containment / n_windows)
        return n_shared / (self.window + least(size, lit(self.window)) - n_shared)

    def affordable_rows(self, similarity: Column) -> Column:
        """Return the most rows per band that meet ``miss_probability``, or null if none do."""
        choices = [
            when((1 - similarity**rows) ** self.bands <= self.miss_probability, rows)
            for rows in range(self.rows, 0, -1)
        ]
        return coalesce(*choices)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_containment: float = 0.8,
    banding: LshConfig = LshConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``license``, ``containment`` and ``near_word`` per document and license.

    ``near_word`` is the word offset of the best match's first window. When templates of one family
    match at the same position, only the top-scoring ones are kept. Case, punctuation and line
    breaks are ignored. Null or empty texts produce no rows. Rows sharing an id, including a null
    id, are treated as one document.
    """
    index = _build_template_index(docs, templates, min_containment, banding)
    windows = _compute_lsh_bands(
        _hash_shingles(docs.select("doc_id", "text")), banding, banding.stride
    )
    join_conditions = [col("bucket") == col("template_bucket")] + [
        (col("rows") <= row) | (col(f"row_{row}") == col(f"template_row_{row}"))
        for row in range(1, banding.rows)
    ]
    template_size = F.size("wanted")
    margin = col("length") + banding.window
    context = F.slice(
        "shingles", greatest(col("start") - margin, lit(0)) + 1, 3 * margin
    )
    containment = F.size(array_intersect(context, "wanted")) / template_size
    matches = (
        windows.join(broadcast(index), join_conditions)
        .groupBy("doc_id", "family", "license", "start")
        .agg(F.max(containment).alias("containment"))
        .filter(col("containment") >= min_containment)
    )
    span = 3 * banding.window
    nearby_window = (
        Window.partitionBy("doc_id", "family")
        .orderBy("start")
        .rangeBetween(-span, span)
    )
    return (
        matches.withColumn("best", F.max("containment").over(nearby_window))
        .filter("containment = best")
        .groupBy("doc_id", "family", "license")
        .agg(
            F.max("containment").alias("containment"),
            min_by("start", struct(-col("containment"), "start")).alias("near_word"),
        )
        .drop("family")
    )


def _build_template_index(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate],
    min_containment: float,
    banding: LshConfig,
) -> DataFrame:
    """Index the LSH bands of every template window, with the shingles needed for verification."""
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"scan for at most {MAX_TEMPLATE_CHARACTERS} characters at a time"
        )
    template_array = array(*(struct(*map(lit, template)) for template in templates))
    similarity = banding.lowest_similarity(F.size("shingles"), min_containment)
    shingled_templates = _hash_shingles(
        docs.sparkSession.range(1, numPartitions=1).select(
            inline(template_array).alias(*LicenseTemplate._fields)
        )
    ).withColumns(
        {
            "wanted": array_distinct("shingles"),
            "length": F.size("shingles"),
            "rows": banding.affordable_rows(similarity),
        }
    )
    if short_template := shingled_templates.filter("rows IS NULL").first():
        raise ValueError(
            f"a template of {short_template.license} is too short for {banding}"
        )
    extra_row_cols = [
        when(col("rows") > row, col(f"row_{row}")).alias(f"template_row_{row}")
        for row in range(1, banding.rows)
    ]
    return (
        _compute_lsh_bands(shingled_templates, banding, stride=1)
        .withColumnRenamed("bucket", "template_bucket")
        .select(
            "template_bucket",
            *extra_row_cols,
            "rows",
            "license",
            "family",
            "length",
            "wanted",
        )
        .distinct()
    )


def _hash_shingles(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with ``shingles``, an array of shingle hashes in text order."""
    words = col("words")
    start_words = F.slice(
        words, 1, greatest(F.size(words) - (SHINGLE_WORDS - 1), lit(0))
    )
    shingles = transform(
        start_words,
        lambda _, i: xxhash64(*(words[i + offset] for offset in range(SHINGLE_WORDS))),
    )
    return (
        texts.withColumn("words", terms(text_or_empty()))
        .withColumn("shingles", shingles)
        .drop("text", "words")
    )


def _compute_lsh_bands(
    shingled: DataFrame, banding: LshConfig, stride: int
) -> DataFrame:
    """Return one row per window and band, with ``start``, ``bucket`` and ``row_n`` columns.

    ``bucket`` encodes the band and its first MinHash value; ``row_n`` hold the remaining values.
    A window's shingles are scalar columns and each hash is one multiplication, so Spark compiles
    windowing, banding and the downstream join into one loop without materialising these rows.
    """
    size, start = F.size("shingles"), col("start")
    last_start = greatest(size - banding.window + stride - 1, lit(0))
    shingle_cols = {
        f"shingle_{i}": zeroifnull(
            get("shingles", least(start + i, size - 1))
        ).bitwiseAND(_HASH_MASK)
        for i in range(banding.window)
    }
    rng = random.Random(banding.seed)

    def next_minhash() -> Column:
        factors = ", ".join(f"{rng.getrandbits(31) | 1}L" for _ in range(banding.bands))
        factor = expr(f"array({factors})[band]")
        return least(
            *((col(name) * factor).bitwiseAND(_HASH_MASK) for name in shingle_cols)
        )

    return (
        shingled.withColumn("start", explode(sequence(lit(0), last_start, lit(stride))))
        .withColumns(shingle_cols)
        .withColumn("band", explode(sequence(lit(0), lit(banding.bands - 1))))
        .withColumn("bucket", next_minhash() * banding.bands + col("band"))
        .withColumns({f"row_{row}": next_minhash() for row in range(1, banding.rows)})
    )
