"""An exact edit-distance self-join that avoids all-pairs comparison within a block.

If a string is split into ``max_edits + 1`` segments, at least one appears unchanged in every string
within ``max_edits`` of it. Strings are therefore grouped by segment, and small groups are compared
pairwise. In large groups, such as for a common first name, similar strings remain similar once the
shared segment is removed. The remainders are regrouped recursively until they are short enough to
join on their deletion variants, which stay selective at any group size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    bool_or,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    levenshtein,
    lit,
    monotonically_increasing_id,
    overlay,
    reverse,
    sequence,
    split,
    substring,
    xxhash64,
    zip_with,
)

from wardmart.operators.bags import union_tables
from wardmart.scratch import ScratchSpace

LARGE_GROUP_THRESHOLD = 100
# The number of deletion variants is quadratic in the length, so longer strings are split further.
SHORT_TEXT_LENGTH = 20
# Each string expands to up to a few hundred deletion variants, so limit the strings per task.
TEXTS_PER_TASK = 20_000


def find_similar_texts(
    df: DataFrame,
    blocking_keys: Sequence[str],
    text_col: str,
    max_edits: int,
    scratch: ScratchSpace,
    large_group_threshold: int = LARGE_GROUP_THRESHOLD,
) -> DataFrame:
    """Find all pairs of distinct strings in the same block that are at most ``max_edits`` apart.

    Returns the ``blocking_keys`` columns, ``text_a``, ``text_b`` (the greater) and ``distance``,
    deduplicated to one row per pair. Rows with a null blocking key or text never match.
    """
    blocking_keys = list(blocking_keys)
    texts = df.select(*blocking_keys, col(text_col).alias("text")).dropna().distinct()
    candidate_blocks = scratch.pin(
        texts.groupBy(*blocking_keys).count().filter("count > 1").drop("count")
    )
    texts = texts.join(candidate_blocks, blocking_keys).withColumn(
        "id", monotonically_increasing_id()
    )
    texts = scratch.pin(texts)

    grouped_texts = texts.select(xxhash64(*blocking_keys).alias("group"), "id", "text")
    candidates = _generate_candidate_pairs(
        grouped_texts, max_edits, large_group_threshold, scratch
    )
    return (
        candidates.filter("id != other_id")
        .select(
            least("id", "other_id").alias("id"),
            greatest("id", "other_id").alias("high"),
        )
        .distinct()
        .join(texts, "id")
        .join(texts.toDF(*blocking_keys, "other", "high"), [*blocking_keys, "high"])
        .select(
            *blocking_keys,
            least("text", "other").alias("text_a"),
            greatest("text", "other").alias("text_b"),
            levenshtein("text", "other", max_edits).alias("distance"),
        )
        .filter("distance > 0")
    )


def _generate_candidate_pairs(
    texts: DataFrame, max_edits: int, large_group_threshold: int, scratch: ScratchSpace
) -> DataFrame:
    """Return a superset of the id pairs in each ``group`` whose ``text`` is within ``max_edits``."""
    segments = _regroup_by_segment(texts, max_edits)
    max_length = F.max(F.length("text")).alias("longest")
    group_stats = scratch.pin(
        segments.groupBy("group")
        .agg(count("*").alias("size"), bool_or("owns").alias("is_owned"), max_length)
        .filter("size > 1 AND is_owned")
    )
    is_large = col("size") > large_group_threshold
    has_long_text = col("longest") > SHORT_TEXT_LENGTH + max_edits
    small_groups = segments.join(group_stats.filter(~is_large), "group")
    candidates = [_pair_within_groups(small_groups.filter("owns"), small_groups)]

    large_group_totals = dict(
        group_stats.filter(is_large).groupBy(has_long_text).sum("size").collect()
    )
    if num_short_texts := large_group_totals.get(False):
        short_texts = segments.join(
            group_stats.filter(is_large & ~has_long_text), "group"
        )
        variants = _deletions(
            short_texts.repartition(num_short_texts // TEXTS_PER_TASK + 1, "id"),
            max_edits,
        )
        candidates.append(_pair_within_groups(variants, variants))
    if large_group_totals.get(True):
        long_texts = scratch.pin(
            segments.join(group_stats.filter(is_large & has_long_text), "group")
        )
        remainders = scratch.pin(_strip_common_affixes(long_texts, scratch))
        candidates.append(
            _generate_candidate_pairs(
                remainders, max_edits, large_group_threshold, scratch
            )
        )
    return union_tables(candidates)


def _pair_within_groups(left: DataFrame, right: DataFrame) -> DataFrame:
    # Spark estimates an exploded table's size from its source and might broadcast it without the hint.
    right_ids = right.select("group", col("id").alias("other_id")).hint("merge")
    return left.select("group", "id").join(right_ids, "group").drop("group")


def _regroup_by_segment(texts: DataFrame, max_edits: int) -> DataFrame:
    """Regroup strings by their own segments and candidate segments of shorter or same-length ones.

    The segment is removed from ``text``. The bounds on its shift come from Pass-Join (Li, Deng,
    Wang and Feng, VLDB 2012).
    """
    alignments = [
        [length_diff, index, shift]
        for length_diff in range(max_edits + 1)
        for index in range(max_edits + 1)
        for shift in range(-index, index + 1)
        if abs(length_diff - shift) <= max_edits - index
    ]
    length_diff, index, shift = (col("place")[i] for i in range(3))
    length = F.length("text") - length_diff
    start, end = (
        floor(length * boundary / (max_edits + 1)).cast("int")
        for boundary in (index, index + 1)
    )
    position = start + shift + 1
    segment_length = end - start
    return texts.withColumn("place", explode(lit(alignments))).select(
        xxhash64(
            "group", length, index, substring("text", position, segment_length)
        ).alias("group"),
        "id",
        overlay("text", lit(""), position, segment_length).alias("text"),
        ((length_diff == 0) & (shift == 0)).alias("owns"),
    )


def _strip_common_affixes(texts: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Strip each group's common prefix and suffix, which preserves edit distances."""

    def common_prefix_length(text: Column) -> Column:
        min_chars, max_chars = (
            split(agg_func(text), "") for agg_func in (F.min, F.max)
        )
        char_matches = zip_with(min_chars, max_chars, lambda x, y: x.eqNullSafe(y))
        return (array_position(array_append(char_matches, False), False) - 1).cast(
            "int"
        )

    text = col("text")
    min_length = F.min(F.length(text))
    prefix_length = least(common_prefix_length(text), min_length)
    suffix_length = least(
        common_prefix_length(reverse(text)), min_length - prefix_length
    )
    affix_lengths = scratch.pin(
        texts.groupBy("group").agg(
            prefix_length.alias("head"), suffix_length.alias("tail")
        )
    )
    remainder = substring(
        text, col("head") + 1, F.length(text) - col("head") - col("tail")
    )
    return (
        texts.join(affix_lengths, "group")
        .select("group", "id", remainder.alias("text"))
        .distinct()
    )


def _deletions(texts: DataFrame, max_edits: int) -> DataFrame:
    """Regroup by each variant with up to ``max_edits`` deletions; similar strings share a variant."""
    variants = texts.withColumn("cut", lit(1))
    for _ in range(max_edits):
        # Deletions are applied left to right; a position just past the end is a no-op.
        positions = sequence("cut", F.length("text") + 1)
        variants = variants.withColumn("cut", explode(positions)).withColumn(
            "text", overlay("text", lit(""), "cut", 1)
        )
    return variants.select(xxhash64("group", "text").alias("group"), "id").distinct()
