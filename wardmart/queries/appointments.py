"""Operational appointment queries for clinic scheduling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from wardmart.functions.ordering import nulls_last
from wardmart.operators.bags import union_tables
from wardmart.operators.ranking import first_per_key
from wardmart.plans import cleansing, star
from wardmart.plans.kpis import count_status
from wardmart.plans.reports import month_start
from wardmart.plans.staging import Staging
from wardmart.policy import Policy
from wardmart.sources.inputs import read_input
from wardmart.sources.schemas import APPOINTMENTS, APPOINTMENTS_RELOAD


def agenda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all appointments sorted by date and slot, with nulls last."""
    return _read_appointments(spark, data_dir).orderBy(
        *nulls_last("appt_date", "slot", "appt_id")
    )


def latest_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate appointments across both exports by id, preferring the later export."""
    exports = union_tables(
        cleansing.clean(read_input(spark, data_dir, table_name), APPOINTMENTS).select(
            "*", lit(priority).cast("bigint").alias("priority")
        )
        for priority, table_name in enumerate(
            (APPOINTMENTS_RELOAD, APPOINTMENTS.table), 1
        )
    )
    return first_per_key(
        exports, ["appt_id"], nulls_last("priority", *APPOINTMENTS.columns[1:])
    )


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all appointments, and those with a doctor, per department and status."""
    return (
        _read_appointments(spark, data_dir)
        .groupBy("department", "status")
        .agg(count("*").alias("appointments"), count("doctor_id").alias("with_doctor"))
    )


def monthly_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count appointments per month, pivoted to one column per valid status."""
    counts = (
        count_status(status).alias(status.lower().replace("-", "_"))
        for status in cleansing.STATUSES
    )
    return (
        _read_appointments(spark, data_dir)
        .groupBy(month_start("appt_date"))
        .agg(*counts)
    )


def doctors_on_duty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct doctors with appointments per department and day."""
    by_department_day = _read_appointments(spark, data_dir).groupBy(
        "department", "appt_date"
    )
    return by_department_day.agg(count_distinct("doctor_id").alias("doctors"))


def doctor_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each doctor's most frequent spelling and their first and last appointment dates."""
    staging = Staging.at(spark, data_dir, Policy(one_row_per_doctor=True))
    date_ranges = (
        staging.cleaned(APPOINTMENTS)
        .groupBy("doctor_id")
        .agg(
            F.min("appt_date").alias("first_date"),
            F.max("appt_date").alias("last_date"),
        )
    )
    return star.extract_doctors(staging).join(date_ranges, "doctor_id")


def _read_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    return Staging.at(spark, data_dir).cleaned(APPOINTMENTS)
