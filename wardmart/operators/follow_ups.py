"""A date-range anti-join whose cost stays linear when a join key is skewed on both sides."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, explode, floor, sequence, unix_date


def without_follow_up(
    events: DataFrame, follow_ups: DataFrame, key: str, date_col: str, within_days: int
) -> DataFrame:
    """Return events that have no follow-up with the same key 0 to ``within_days`` days later.

    Both tables must have the ``key`` and ``date_col`` columns. Dates are binned by the length of
    the follow-up window. The follow-ups for one key and bin cover a contiguous range of event
    dates, so they aggregate to one row, and each event matches at most two ranges in an equi-join.
    """

    def date_bin(day: Column | str) -> Column:
        return floor(unix_date(day) / (within_days + 1))

    date_ranges = (
        follow_ups.dropna(subset=[key, date_col])
        .groupBy(col(key).alias("_key"), date_bin(date_col).alias("_period"))
        .agg(
            date_sub(F.min(date_col), within_days).alias("_from"),
            F.max(date_col).alias("_to"),
        )
        .withColumn("_period", explode(sequence(date_bin("_from"), date_bin("_to"))))
    )
    join_conditions = [
        col(key) == col("_key"),
        date_bin(date_col) == col("_period"),
        col(date_col).between(col("_from"), col("_to")),
    ]
    return events.join(date_ranges, join_conditions, "left_anti")
