"""Scan pruning and join hints for key lookups in large tables."""

import operator
from collections.abc import Callable, Sequence
from functools import reduce
from itertools import pairwise
from os.path import commonprefix

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, xxhash64

# Maximum number of lookup values to collect and push down to the scan as range predicates.
MAX_LISTED_VALUES = 10_000
MAX_RANGES = 32
# Maximum number of 64-bit hashes to broadcast, which takes a few hundred megabytes per executor.
MAX_BROADCAST_HASHES = 5_000_000
# Below this row count Spark can broadcast a dimension's keys, which a join hint would prevent.
MIN_HASHED_ROWS = 500_000
# A hash table cannot spill, so limit the build-side rows per shuffle partition.
MAX_HASHED_ROWS_PER_PARTITION = 1_000_000


def hint_hash_join_if_fits(keys: DataFrame) -> DataFrame:
    """Hint a shuffle hash join to avoid sorting, if a large stored table of unique ids fits."""
    num_partitions = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    use_hash_join = (
        MIN_HASHED_ROWS
        <= keys.count()
        <= MAX_HASHED_ROWS_PER_PARTITION * num_partitions
    )
    return keys.hint("shuffle_hash") if use_hash_join else keys


def build_prefilter(wanted: DataFrame, column: str) -> Callable[[DataFrame], DataFrame]:
    """Build a pre-join filter that drops rows whose string ``column`` is not in pinned ``wanted``.

    Range predicates let Parquet statistics skip row groups and pages without matches. A semi-join
    on value hashes, which are much cheaper to broadcast than full rows, then filters during the
    scan. If there are too many hashes to broadcast, the downstream join shuffles the remaining rows.
    """
    num_values, min_value, max_value = wanted.agg(
        count(column), F.min(column), F.max(column)
    ).first()
    if 0 < num_values <= MAX_LISTED_VALUES:
        values = wanted.select(column).dropna().toArrow()[column].unique().to_pylist()
        in_range = _within_ranges(col(column), sorted(values))
    else:
        in_range = col(column).between(min_value, max_value)
    if num_values > MAX_BROADCAST_HASHES:
        return lambda df: df.filter(in_range)
    hashes = broadcast(wanted.select(xxhash64(column).alias("_wanted")))
    hash_matches = xxhash64(column) == col("_wanted")
    return lambda df: df.filter(in_range).join(hashes, hash_matches, "left_semi")


def _within_ranges(column: Column, values: Sequence[str]) -> Column:
    """Build a range predicate covering sorted strings, split at the shortest common prefixes."""
    split_points = sorted(
        range(1, len(values)), key=lambda i: len(commonprefix(values[i - 1 : i + 1]))
    )
    bounds = [0, *sorted(split_points[: MAX_RANGES - 1]), len(values)]
    predicates = (
        column.between(values[start], values[end - 1])
        for start, end in pairwise(bounds)
    )
    return reduce(operator.or_, predicates)
