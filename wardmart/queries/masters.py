"""Queries for the cleaned feeds, error tables and master tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wardmart.jobs import build
from wardmart.jobs.views import publish_cleaned_feeds
from wardmart.operators.bags import union_tables
from wardmart.operators.profiles import profile_tables
from wardmart.plans.cleansing import has_required_ids
from wardmart.plans.masters import RANK_COLUMNS
from wardmart.plans.quality import reconcile_row_counts
from wardmart.plans.staging import Staging
from wardmart.policy import Policy
from wardmart.queries.starting_points import create_staged_warehouse
from wardmart.sources.schemas import APPOINTMENTS, BILLING, ENTITIES, PATIENTS


def staged_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw staged appointment feed."""
    return Staging.at(spark, data_dir).raw(APPOINTMENTS)


def appointments_with_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw appointments that cleaning retains: both ids non-null, even if blank."""
    return staged_appointments(spark, data_dir).filter(has_required_ids(APPOINTMENTS))


def cleaned_view_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the four cleaned patient and billing feeds as views, and count each view's rows."""
    views = publish_cleaned_feeds(Staging.at(spark, data_dir))
    row_counts = profile_tables({name: spark.table(name).select() for name in views})
    return row_counts.withColumnRenamed("name", "view_name")


def clean_patients_trusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trusted patients: parse dates, standardize gender values and normalize text."""
    return Staging.at(spark, data_dir).cleaned(PATIENTS.trusted)


def clean_patients_dirty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean dirty patients: parse day-first birth dates, null out invalid phones and fix emails."""
    return Staging.at(spark, data_dir).cleaned(PATIENTS.dirty)


def clean_billing_trusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trusted bills: parse dates and normalize text, accepting amounts as provided."""
    return Staging.at(spark, data_dir).cleaned(BILLING.trusted)


def clean_billing_dirty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean dirty bills: null out invalid amounts, recompute the net and restrict payment modes."""
    return Staging.at(spark, data_dir).cleaned(BILLING.dirty)


def clean_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the appointments that have both ids, with parsed dates and standardized statuses."""
    return build.write_clean_appointments(create_staged_warehouse(spark, data_dir))


def quarantine_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw dirty patient records with a missing id or an invalid day-first birth date."""
    return build.write_errors(create_staged_warehouse(spark, data_dir), PATIENTS)


def quarantine_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw dirty bills with a missing id or a negative gross amount."""
    return build.write_errors(create_staged_warehouse(spark, data_dir), BILLING)


def patients_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated patient master table, preferring the trusted feed."""
    return build.write_master(create_staged_warehouse(spark, data_dir), PATIENTS)


def billing_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated billing master table, preferring the trusted feed."""
    return build.write_master(create_staged_warehouse(spark, data_dir), BILLING)


def billing_master_cents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per bill, with amounts to two decimal places instead of whole units."""
    return (
        Staging.at(spark, data_dir, Policy(amount_scale=2))
        .master(BILLING)
        .drop(*RANK_COLUMNS)
    )


def masters_without_quarantined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both master tables excluding quarantined rows and return the remaining records."""
    warehouse = create_staged_warehouse(
        spark, data_dir, Policy(exclude_quarantined=True)
    )
    build.build_masters(warehouse)
    patients = warehouse.read(PATIENTS.master_table).select(
        lit("patient"), "patient_id", "data_source", "dob", lit(None)
    )
    bills = warehouse.read(BILLING.master_table).select(
        lit("bill"), "bill_id", "data_source", "bill_date", "net_amount"
    )
    columns = ("entity", "record_id", "data_source", "record_date", "net_amount")
    return patients.union(bills).toDF(*columns)


def master_data_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both error tables and both master tables, and reconcile row counts with staging."""
    warehouse = create_staged_warehouse(spark, data_dir)
    build.build_masters(warehouse)
    return union_tables(
        reconcile_row_counts(
            warehouse.staging,
            entity,
            warehouse.read(entity.master_table),
            warehouse.read(entity.error_table),
        )
        for entity in ENTITIES
    )
