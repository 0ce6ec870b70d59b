"""DataFrame operators with multiset (bag) semantics, which preserve duplicate rows."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, least, lit, sequence, when

INSERT, DELETE = "INSERT", "DELETE"

_COPIES_PER_CHUNK = 100_000


def union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables that have the same columns by name, keeping duplicates."""
    return reduce(DataFrame.unionByName, tables)


def diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the changes from ``before`` to ``after``, with ``action`` set to INSERT or DELETE.

    Rows are compared on all columns with null-safe equality, so an update appears as one DELETE
    and one INSERT. Both are computed in a single aggregation.
    """
    columns = before.columns
    net_counts = (
        before.withColumn("_sign", lit(-1))
        .unionByName(after.withColumn("_sign", lit(1)))
        .groupBy(*columns)
        .agg(F.sum("_sign").alias("_surplus"))
    )
    action = when(col("_surplus") > 0, INSERT).otherwise(DELETE).alias("action")
    return repeat_rows(
        net_counts.select(action, *columns, F.abs("_surplus").alias("_n")), "_n"
    )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, then drop that column.

    Large counts are split into chunks and repartitioned before exploding to avoid skew.
    """
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    remaining = sequence(col(count_col), lit(1), lit(-_COPIES_PER_CHUNK))
    chunk_size = least("_remaining", lit(_COPIES_PER_CHUNK))
    return (
        df.filter(col(count_col) > 0)
        .withColumn("_remaining", explode(remaining))
        .repartition(num_partitions, *df.columns, "_remaining")
        .withColumn("_copy", explode(sequence(lit(1), chunk_size)))
        .drop(count_col, "_remaining", "_copy")
    )
