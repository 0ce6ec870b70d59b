"""Sets of surrogate keys stored as bitmaps, with one bit per key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    lit,
    shiftright,
    zeroifnull,
)


def build_key_bitmaps(df: DataFrame, key: str, *measures: Column) -> DataFrame:
    """Pack integer keys into 64-bit bitmaps (``_bits``), one row per word index (``_word``)."""
    bitmap = bit_or(_bit_mask(key)).alias("_bits")
    return df.groupBy(_word(key).alias("_word")).agg(bitmap, *measures)


def exclude_keys(df: DataFrame, bitmaps: DataFrame, key: str) -> DataFrame:
    """Return rows whose key is null or not in ``bitmaps`` (see :func:`build_key_bitmaps`)."""
    is_absent = zeroifnull(col("_bits").bitwiseAND(_bit_mask(key))) == 0
    return df.join(bitmaps, _word(key) == col("_word"), "left").filter(is_absent)[
        df.columns
    ]


def _word(key: str) -> Column:
    return shiftright(key, 6)


def _bit_mask(key: str) -> Column:
    bit_offset = col(key).bitwiseAND(63).cast("int")
    return call_function("shiftleft", lit(1).cast("bigint"), bit_offset)
