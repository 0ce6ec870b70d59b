"""Distributed row numbering that avoids moving a table or a large group into a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    get,
    lead,
    lit,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    split,
    zeroifnull,
)

from wardmart.functions.ordering import nulls_last
from wardmart.operators.key_sets import build_key_bitmaps
from wardmart.scratch import ScratchSpace

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_IDS_PER_PARTITION = 1 << 33


def number_rows(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    scratch: ScratchSpace,
    after: int = 0,
) -> DataFrame:
    """Prepend a sequential ``key`` column, starting at ``after + 1`` in ``order_by`` order.

    There are no gaps or duplicates, nulls sort last and ties get consecutive numbers. Each task
    numbers one sorted partition, and only the partition sizes are collected to the driver.
    """
    partitioned = _sort_into_partitions(df, order_by, scratch)
    row_number = _partition_offset(partitioned) + col("_position") + (after + 1)
    return partitioned.select(row_number.alias(key), *df.columns)


def is_numbered(df: DataFrame, key: str) -> bool:
    """Return whether ``key`` runs from 1 to the row count with no gaps or duplicates.

    Distinct keys are counted with bitmaps, so only one bit per row is shuffled.
    """
    bitmaps = build_key_bitmaps(
        df,
        key,
        count("*").alias("size"),
        F.min(key).alias("lowest"),
        F.max(key).alias("highest"),
    )
    row_count, distinct_count, min_key, max_key = bitmaps.agg(
        F.sum("size"), F.sum(bit_count("_bits")), F.min("lowest"), F.max("highest")
    ).first()
    return not row_count or (min_key == 1 and row_count == distinct_count == max_key)


def add_running_count_and_lead(
    df: DataFrame,
    group_by: str,
    order_by: str,
    counted: str,
    ahead: str,
    scratch: ScratchSpace,
) -> DataFrame:
    """Add a running count and a lead value within groups of any size.

    ``running_count`` is the group's cumulative count of rows where ``counted`` is true, and
    ``next_value`` is the lead of ``ahead``. ``group_by``, ``order_by`` and ``ahead`` must be non-null.

    A plain window would process each group in a single task. Instead, the window is applied per
    group and range partition, and values that carry over between partitions are joined back in.
    """
    partitioned = _sort_into_partitions(df, [group_by, order_by], scratch)
    group_window = Window.partitionBy(group_by).orderBy("_slice")
    carry_over = (
        partitioned.groupBy(group_by, "_slice")
        .agg(count_if(counted).alias("_count"), min_by(ahead, order_by).alias("_first"))
        .select(
            group_by,
            "_slice",
            (F.sum("_count").over(group_window) - col("_count")).alias("_count_before"),
            lead("_first").over(group_window).alias("_value_after"),
        )
        .filter("_count_before > 0 OR _value_after IS NOT NULL")
    )
    local_window = Window.partitionBy(group_by, "_slice").orderBy(order_by)
    # Safe to broadcast: at most two rows per partition (its first and last group) carry over.
    return partitioned.join(broadcast(carry_over), [group_by, "_slice"], "left").select(
        *df.columns,
        (count_if(counted).over(local_window) + zeroifnull("_count_before")).alias(
            "running_count"
        ),
        coalesce(lead(ahead).over(local_window), "_value_after").alias("next_value"),
    )


def _sort_into_partitions(
    df: DataFrame, order_by: Sequence[str], scratch: ScratchSpace
) -> DataFrame:
    """Sort the rows and add their partition id (``_slice``) and index within it (``_position``).

    Using the source partition id as the last sort key spreads heavily tied rows across partitions
    and, unlike a random salt, is deterministic on task retry. Range boundaries are resampled on
    every evaluation, so the result is pinned.
    """
    sorted_df = df.withColumn("_source", spark_partition_id()).orderBy(
        *nulls_last(*order_by, "_source")
    )
    return scratch.pin(
        sorted_df.select(
            *df.columns,
            spark_partition_id().alias("_slice"),
            (monotonically_increasing_id() % _IDS_PER_PARTITION).alias("_position"),
        )
    )


def _partition_offset(partitioned: DataFrame) -> Column:
    sizes = (
        dict(partitioned.groupBy("_slice").count().collect())
        if partitioned.inputFiles()[1:]
        else {}
    )
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=0
    )
    # A single string literal, constant-folded into an array, avoids one JVM call per partition.
    offset_array = split(lit(",".join(map(str, offsets))), ",").cast("array<bigint>")
    return zeroifnull(get(offset_array, "_slice"))
