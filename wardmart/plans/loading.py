"""Parse the lines of landed CSV files into staged records, rejected lines and a load report."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc_nulls_last,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from wardmart.functions.csv_lines import csv_error_reason, parse_csv_fields
from wardmart.functions.text import empty_to_null
from wardmart.operators.ranking import first_per_key
from wardmart.sources.landing import PART_KEY
from wardmart.sources.schemas import FEEDS, Feed

# Column that orders loaded records by landing time, then file name, then line number.
ARRIVAL = "_arrival"
ARRIVAL_TYPE = "struct<landed_at: timestamp_ntz, file_name: string, line_no: bigint>"

_IS_DATA_LINE = "line_no != 1"


def validate_lines(lines: DataFrame) -> DataFrame:
    """Validate each line against its ``feed`` and add a rejection ``reason``, null if valid."""
    return lines.withColumn("reason", _rejection_reason())


def records(validated_lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse the feed's valid lines into its schema by position, keeping ``file_name``.

    The header is skipped without being checked, and empty fields become null. ``ARRIVAL`` is last.
    """
    valid_lines = validated_lines.filter(_IS_DATA_LINE).filter(
        (col("feed") == feed.name) & isnull("reason")
    )
    arrival = struct("landed_at", "file_name", "line_no").alias(ARRIVAL)
    parsed = valid_lines.select(
        "file_name", parse_csv_fields(col("line_text")).alias("fields"), arrival
    )
    return parsed.select("file_name", *_parse_fields(feed), ARRIVAL)


def with_initial_arrival(df: DataFrame) -> DataFrame:
    """Add a null ``ARRIVAL`` to initial rows, so that any delivered record counts as newer."""
    return df.withColumn(ARRIVAL, lit(None).cast(ARRIVAL_TYPE))


def get_latest_arrivals(df: DataFrame, id_col: str) -> DataFrame:
    """Return the latest record per id, by landing time, then file name, then line number."""
    return first_per_key(df, [id_col], [desc_nulls_last(ARRIVAL)])


def rejected_lines(validated_lines: DataFrame) -> DataFrame:
    """Return the rejected data lines with their file name, line number and rejection reason."""
    rejected = validated_lines.filter(_IS_DATA_LINE).dropna(subset=["reason"])
    return rejected.select("file_name", "line_no", "feed", "line_text", "reason")


def load_history(validated_lines: DataFrame) -> DataFrame:
    """Count the parsed and rejected records per file or file part."""
    is_record = expr(_IS_DATA_LINE)
    return validated_lines.groupBy(*PART_KEY).agg(
        count_if(is_record).alias("rows_parsed"),
        count_if(is_record & isnotnull("reason")).alias("rows_rejected"),
    )


def load_report(history: DataFrame) -> DataFrame:
    """Aggregate :func:`load_history` to one row per file, with row counts and load status."""
    parsed_count = F.sum("rows_parsed")
    rejected_count = F.sum("rows_rejected")
    status = (
        when(rejected_count == 0, "LOADED")
        .when(rejected_count == parsed_count, "LOAD_FAILED")
        .otherwise("PARTIALLY_LOADED")
    )
    return history.groupBy("file_name", "feed").agg(
        parsed_count.alias("rows_parsed"),
        (parsed_count - rejected_count).alias("rows_loaded"),
        rejected_count.alias("rows_rejected"),
        status.alias("load_status"),
    )


@cache
def _rejection_reason() -> Column:
    reason = lit("UNKNOWN_FEED")
    for num_cols in sorted({len(feed.columns) for feed in FEEDS}):
        feed_matches = col("feed").isin(
            [feed.name for feed in FEEDS if len(feed.columns) == num_cols]
        )
        reason = when(
            feed_matches, csv_error_reason(col("line_text"), num_cols)
        ).otherwise(reason)
    return reason


@cache
def _parse_fields(feed: Feed) -> tuple[Column, ...]:
    return tuple(
        empty_to_null(get("fields", position)).cast(field.dataType).alias(field.name)
        for position, field in enumerate(feed.schema)
    )
