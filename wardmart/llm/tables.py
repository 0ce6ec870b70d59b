"""Corpus table reader and DataFrame helpers shared by several operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
    struct,
)

# A million rows with a few numeric columns fit in a hash table of well under 100 MB.
MAX_BROADCAST_ROWS = 1_000_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def text_or_empty() -> Column:
    """Return ``text``, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8("text"), lit("")).alias("text")


def pack_columns(rows: DataFrame) -> DataFrame:
    """Pack all columns into a ``row`` struct to avoid name collisions with operator columns."""
    return rows.select(struct("*").alias("row"))


def repeat_rows(rows: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, then drop that column."""
    copies = array_repeat(lit(0), col(count_col).cast("int"))
    return rows.withColumn(count_col, explode(copies)).drop(count_col)


def broadcast_if_small(pinned_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialised table of narrow, fixed-width rows if it is small.

    This avoids shuffling the texts in a join with the corpus. A larger table is shuffled.
    """
    return (
        broadcast(pinned_df) if pinned_df.count() <= MAX_BROADCAST_ROWS else pinned_df
    )
