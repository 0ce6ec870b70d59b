"""Data-quality reports on the staged feeds."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardmart.plans import quality
from wardmart.plans.staging import Staging
from wardmart.scratch import materialize_result
from wardmart.sources.schemas import APPOINTMENTS, BILLING, PATIENTS


def staged_column_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-null values in each declared column of the staging tables."""
    return quality.column_completeness(Staging.at(spark, data_dir))


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, blank and padded values, and values nulled by cleaning, per staged column."""
    return quality.feed_quality(Staging.at(spark, data_dir))


def category_mapping_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standardised value and row count for each raw gender, status and payment mode."""
    return quality.category_mappings(Staging.at(spark, data_dir))


def billing_net_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dirty bills whose stated and recomputed net differ, with the difference and cause."""
    return quality.net_mismatches(Staging.at(spark, data_dir).raw(BILLING.dirty))


def patient_source_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return field-level conflicts between the trusted and dirty patient feeds."""
    return quality.source_conflicts(Staging.at(spark, data_dir), PATIENTS)


def doctor_spelling_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find doctors with multiple dimension rows and count the extra fact rows from join fan-out."""
    return quality.doctor_spelling_conflicts(
        Staging.at(spark, data_dir).raw(APPOINTMENTS)
    )


def repeated_id_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate IDs within each feed, whether exact duplicates or conflicting versions."""
    return materialize_result(
        spark, partial(quality.repeated_ids, Staging.at(spark, data_dir))
    )
