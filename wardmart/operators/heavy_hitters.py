"""Heavy hitter (frequent value) detection without counting every distinct value."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

# Enough buckets per possible heavy hitter to keep those without one well below the threshold.
_BUCKETS_PER_HITTER = 32


def heavy_hitters(df: DataFrame, column: str, one_in: int) -> DataFrame:
    """Find values that occur in at least ``1 / one_in`` of the non-null rows, with exact counts.

    Returns ``column``, ``row_count`` and ``total_rows``. The first pass counts rows in a fixed
    number of hash buckets. A heavy hitter's bucket must also meet the threshold, so the second
    pass counts only values in those buckets. Neither pass shuffles the long tail.
    """
    bucket = pmod(xxhash64(column), lit(one_in * _BUCKETS_PER_HITTER))
    bucketed_values = df.dropna(subset=[column]).select(column, bucket.alias("_bucket"))
    meets_threshold = col("count") * one_in >= col("total_rows")
    heavy_buckets = (
        bucketed_values.groupBy("_bucket")
        .count()
        .withColumn("total_rows", F.sum("count").over(Window.partitionBy()))
        .filter(meets_threshold)
        .drop("count")
    )
    # Safe to broadcast: at most one_in buckets can meet the threshold.
    return (
        bucketed_values.join(broadcast(heavy_buckets), "_bucket")
        .groupBy(column, "total_rows")
        .count()
        .filter(meets_threshold)
        .select(column, col("count").alias("row_count"), "total_rows")
    )
