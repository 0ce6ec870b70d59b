"""Queries that list and load the landed CSV files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    isnull,
    lit,
    when,
    zeroifnull,
)

from wardmart.jobs.load import reload_staging
from wardmart.operators.bags import union_tables
from wardmart.plans import loading
from wardmart.plans.quality import column_completeness
from wardmart.queries.starting_points import (
    read_archived_lines,
    create_empty_warehouse,
    create_landing_folder,
)
from wardmart.scratch import new_temp_path
from wardmart.sources.landing import UNMATCHED_FEED, list_files, restore_flat_files
from wardmart.sources.schemas import APPOINTMENTS, BILLING, FEEDS, PATIENTS, Feed
from wardmart.streaming.ingest import ingest_pending, start_ingest
from wardmart.warehouse import REJECTED_LINES, Warehouse

# Matches file names such as billing_dirty_site00_2026-01-08.csv.
DATED_FILE_NAMES = {
    feed.name: rf"(?s){feed.name}_.*\d{{4}}-\d\d-\d\d\.csv" for feed in FEEDS
}


def stage_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files in the landing folder with their size in bytes and arrival time."""
    files = list_files(spark, create_landing_folder(spark, data_dir))
    sizes = files.groupBy("file_name").agg(F.sum("size_bytes").alias("size_bytes"))
    lines_by_file = read_archived_lines(spark, data_dir).groupBy("file_name")
    return sizes.join(
        lines_by_file.agg(F.max("landed_at").alias("landed_at")), "file_name"
    )


def ingest_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all landed files to the staging tables and return each file's load status."""
    return ingest_pending(
        create_empty_warehouse(spark), create_landing_folder(spark, data_dir)
    )


def stream_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all landed files into staging and return each record's id and null field count."""
    warehouse = create_empty_warehouse(spark)
    start_ingest(
        warehouse, create_landing_folder(spark, data_dir), every=None
    ).awaitTermination()
    return _read_staged_records(warehouse)


def load_patient_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage valid records from the trusted and dirty patient files as strings."""
    return _load(spark, data_dir, PATIENTS.feeds)


def load_appointment_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage valid records from the appointment files as strings."""
    return _load(spark, data_dir, [APPOINTMENTS])


def load_billing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage valid records from the trusted and dirty billing files as strings."""
    return _load(spark, data_dir, BILLING.feeds)


def load_named_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a flat folder, routing files to feeds by name, and return per-file load statistics.

    A file that matches no feed has a null ``staging_table`` and zero counts.
    """
    warehouse = create_empty_warehouse(spark)
    landing_dir = new_temp_path(spark, "landing")
    restore_flat_files(read_archived_lines(spark, data_dir), landing_dir)
    load_report = ingest_pending(warehouse, landing_dir, DATED_FILE_NAMES)
    null_counts = (
        _read_staged_records(warehouse)
        .groupBy("file_name")
        .agg(F.sum("null_fields").alias("nulls"))
    )
    is_matched = col("feed") != UNMATCHED_FEED
    return load_report.join(null_counts, "file_name", "left").select(
        "file_name",
        when(is_matched, concat(lit("stg_"), "feed")).alias("staging_table"),
        "rows_loaded",
        when(is_matched, col("rows_rejected")).otherwise(0).alias("rows_rejected"),
        zeroifnull("nulls").alias("null_fields"),
    )


def load_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each rejected line with its location and reason so that the sender can fix it."""
    rejected = loading.rejected_lines(
        loading.validate_lines(read_archived_lines(spark, data_dir))
    )
    return create_empty_warehouse(spark)[REJECTED_LINES].replace(rejected)


def loaded_column_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all landed files and report column completeness to expose misaligned columns."""
    warehouse = create_empty_warehouse(spark)
    reload_staging(warehouse, create_landing_folder(spark, data_dir))
    return column_completeness(warehouse.staging)


def rejection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all landed files and count rejected lines and affected files by feed and reason."""
    warehouse = create_empty_warehouse(spark)
    reload_staging(warehouse, create_landing_folder(spark, data_dir), feeds=())
    return (
        warehouse.read(REJECTED_LINES)
        .groupBy("feed", "reason")
        .agg(count("*").alias("lines"), count_distinct("file_name").alias("files"))
    )


def _load(spark: SparkSession, data_dir: str, feeds: Sequence[Feed]) -> DataFrame:
    warehouse = create_empty_warehouse(spark)
    reload_staging(warehouse, create_landing_folder(spark, data_dir, feeds), feeds)
    return union_tables(
        warehouse.read(feed.table).select(
            "file_name", lit(feed.name).alias("feed"), *feed.columns
        )
        for feed in feeds
    )


def _read_staged_records(warehouse: Warehouse) -> DataFrame:
    return union_tables(
        warehouse.read(feed.table).select(
            lit(feed.name).alias("feed"),
            "file_name",
            col(feed.id).alias("record_id"),
            sum(isnull(name).cast("bigint") for name in feed.columns).alias(
                "null_fields"
            ),
        )
        for feed in FEEDS
    )
