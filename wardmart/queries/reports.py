"""Operational and revenue reports computed directly from the staged feeds."""

from pyspark.sql import DataFrame, SparkSession

from wardmart.plans import reports
from wardmart.plans.staging import Staging
from wardmart.sources.schemas import APPOINTMENTS, BILLING


def get_monthly_payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bill count, revenue and revenue share by month and payment mode."""
    return reports.monthly_payment_mix(Staging.at(spark, data_dir).master(BILLING))


def get_insurer_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return insurance revenue by department and insurer, including claims with no insurer."""
    return reports.insurer_revenue_share(Staging.at(spark, data_dir).master(BILLING))


def get_doctor_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count appointments, patients, working days and double bookings by doctor and month."""
    return reports.doctor_workload(Staging.at(spark, data_dir).cleaned(APPOINTMENTS))


def get_slot_no_show_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return no-show rates by department, weekday and slot."""
    return reports.slot_no_show_rates(Staging.at(spark, data_dir).cleaned(APPOINTMENTS))


def find_unbilled_completed_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed visits with no bill for the patient that day or in the next seven days."""
    staging = Staging.at(spark, data_dir)
    return reports.unbilled_completed_visits(
        staging.cleaned(APPOINTMENTS), staging.master(BILLING)
    )
