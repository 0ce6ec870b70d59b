"""The five KPIs of the star schema.

The two that can be maintained incrementally are split into totals, which are additive across any
partitioning of the fact table, and a final step that derives the ratios.

A ``spellings`` column weights a row: it represents that many rows that differ only in doctor key.
This lets the KPIs be computed directly from staging, without duplicating appointments.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    lit,
    when,
)

from wardmart.functions.amounts import percentage, ratio
from wardmart.operators.bags import union_tables
from wardmart.operators.totals import share_of_total
from wardmart.plans.star import STAR_TABLES
from wardmart.sources.schemas import BILLING

DEPT_APPT_SUMMARY = "kpi_dept_appt_summary"
DAILY_OPD_TREND = "kpi_daily_opd_trend"
REVENUE_BY_DEPT = "kpi_revenue_by_dept"
PATIENT_UTILIZATION = "kpi_patient_utilization"
INSURANCE_MIX = "kpi_insurance_mix"

# The columns of the combined report, and their source columns in each KPI.
_REPORT_COLUMNS = ("group_label", "volume", "no_shows", "revenue", "ratio")
_REPORT_SOURCES = {
    DEPT_APPT_SUMMARY: (
        "department",
        "total_appointments",
        "no_shows",
        None,
        "completion_rate",
    ),
    DAILY_OPD_TREND: (
        "appt_date",
        "total_visits",
        "no_shows",
        None,
        "avg_appointments_per_doctor",
    ),
    REVENUE_BY_DEPT: (
        "department",
        "total_bills",
        None,
        "net_revenue",
        "avg_bill_value",
    ),
    PATIENT_UTILIZATION: ("patient_id", "total_visits", None, "lifetime_revenue", None),
    INSURANCE_MIX: (
        "payment_type",
        "total_transactions",
        None,
        "total_revenue",
        "revenue_percentage",
    ),
}


def count_status(status: str) -> Column:
    """Count the appointments with the given status."""
    return count_if(col("status") == status)


def payment_type() -> Column:
    """Classify the payment mode as INSURANCE or SELF_PAY. Unknown and null modes are SELF_PAY."""
    is_insured = col("payment_mode") == "INSURANCE"
    return when(is_insured, "INSURANCE").otherwise("SELF_PAY").alias("payment_type")


def dept_appt_summary(appointments: DataFrame, doctors: DataFrame) -> DataFrame:
    """Return appointments, completions, no-shows and completion rate per doctor's department."""
    measures = {
        "total_appointments": count("*"),
        "completed_visits": count_status("COMPLETED"),
        "no_shows": count_status("NO-SHOW"),
    }
    return (
        appointments.groupBy("doctor_key")
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .join(doctors, "doctor_key")
        .groupBy("department")
        .agg(
            *(
                F.sum(col(name) * _spelling_count(doctors)).alias(name)
                for name in measures
            )
        )
        .withColumn(
            "completion_rate",
            percentage(col("completed_visits"), col("total_appointments")),
        )
    )


def visit_totals(appointments: DataFrame) -> DataFrame:
    """Count appointments and no-shows per date and doctor."""
    return appointments.groupBy("appt_date", "doctor_key").agg(
        count("*").alias("row_count"), count_status("NO-SHOW").alias("no_shows")
    )


def daily_opd_trend(totals: DataFrame) -> DataFrame:
    """Roll up :func:`visit_totals` to daily outpatient visits, no-shows and visits per doctor."""
    spelling_count = _spelling_count(totals)
    return (
        totals.groupBy("appt_date")
        .agg(
            F.sum(col("row_count") * spelling_count).alias("total_visits"),
            F.sum(col("no_shows") * spelling_count).alias("no_shows"),
            F.sum(when(isnotnull("doctor_key"), spelling_count)).alias("doctors"),
        )
        .withColumn(
            "avg_appointments_per_doctor", ratio(col("total_visits"), col("doctors"))
        )
        .drop("doctors")
        .orderBy(asc_nulls_last("appt_date"))
    )


def bill_totals(bills: DataFrame, *group_keys: Column | str) -> DataFrame:
    """Return ``row_count``, ``priced`` (bills with a non-null amount) and ``revenue`` per group."""
    return bills.groupBy(*group_keys).agg(
        count("*").alias("row_count"),
        count("net_amount").alias("priced"),
        F.sum("net_amount").alias("revenue"),
    )


def payment_totals(bills: DataFrame) -> DataFrame:
    """Compute :func:`bill_totals` per payment type."""
    return bill_totals(bills, payment_type())


def insurance_mix(totals: DataFrame) -> DataFrame:
    """Return bill count, revenue and revenue share by payment type, from :func:`payment_totals`."""
    return totals.select(
        "payment_type",
        col("row_count").alias("total_transactions"),
        when(col("priced") > 0, col("revenue")).alias("total_revenue"),
    ).withColumn("revenue_percentage", share_of_total("total_revenue"))


def revenue_by_dept(
    bills: DataFrame, patients: DataFrame, appointments: DataFrame, doctors: DataFrame
) -> DataFrame:
    """Sum revenue per doctor's department, counting a bill once per appointment of its patient.

    To avoid join fan-out between bills and appointments, both facts are pre-aggregated per patient
    and the totals are multiplied.
    """
    visit_counts = (
        appointments.select("patient_key", "doctor_key")
        .join(doctors, "doctor_key")
        .groupBy("patient_key", "department")
        .agg(F.sum(_spelling_count(doctors)).alias("visits"))
    )
    measures = ("row_count", "priced", "revenue")
    return _department_revenue(
        bill_totals(bills, "patient_key")
        .join(patients.select("patient_key"), "patient_key")
        .join(visit_counts, "patient_key")
        .groupBy("department")
        .agg(*(F.sum(col(name) * col("visits")).alias(name) for name in measures))
    )


def revenue_by_billed_dept(billing_master: DataFrame) -> DataFrame:
    """Sum revenue per department named on the bill, counting each bill once."""
    return _department_revenue(bill_totals(billing_master, "department"))


def patient_activity(
    patients: DataFrame, appointments: DataFrame, bills: DataFrame
) -> DataFrame:
    """Add total_visits, last_visit_date, total_bills and lifetime_revenue to every patient."""
    visit_stats = appointments.groupBy("patient_key").agg(
        F.sum(_spelling_count(appointments)).alias("total_visits"),
        F.max("appt_date").alias("last_visit_date"),
    )
    # Use the same aggregation as revenue_by_dept, so a report with both KPIs computes it once.
    billing_stats = bill_totals(bills, "patient_key").select(
        "patient_key",
        col("row_count").alias("total_bills"),
        when(col("priced") > 0, col("revenue")).alias("lifetime_revenue"),
    )
    return (
        patients.join(visit_stats, "patient_key", "left")
        .join(billing_stats, "patient_key", "left")
        .fillna(0, ["total_visits", "total_bills"])
    )


def patient_utilization(activity: DataFrame, count_once: bool = False) -> DataFrame:
    """Return visits, last visit and lifetime revenue per patient, from :func:`patient_activity`.

    Unless ``count_once`` is set, totals include the fan-out of joining appointments to bills.
    """
    visits = col("total_visits")
    revenue = col("lifetime_revenue")
    if not count_once:
        revenue = revenue * greatest("total_visits", lit(1))
        visits = visits * greatest("total_bills", lit(1))
    return activity.select(
        "patient_id",
        "full_name",
        visits.alias("total_visits"),
        "last_visit_date",
        revenue.alias("lifetime_revenue"),
    )


def all_kpis(
    read_table: Callable[[str], DataFrame], count_once: bool = False
) -> dict[str, DataFrame]:
    """Return the five KPIs keyed by name, loading their input tables with ``read_table``."""
    patients, doctors, appointments, bills = map(read_table, STAR_TABLES)
    if count_once:
        revenue = revenue_by_billed_dept(read_table(BILLING.master_table))
    else:
        revenue = revenue_by_dept(bills, patients, appointments, doctors)
    activity = patient_activity(patients, appointments, bills)
    return {
        DEPT_APPT_SUMMARY: dept_appt_summary(appointments, doctors),
        DAILY_OPD_TREND: daily_opd_trend(visit_totals(appointments)),
        REVENUE_BY_DEPT: revenue,
        PATIENT_UTILIZATION: patient_utilization(activity, count_once),
        INSURANCE_MIX: insurance_mix(payment_totals(bills)),
    }


def combined_report(read_kpi: Callable[[str], DataFrame]) -> DataFrame:
    """Union the five KPIs into one table, with ``view_name`` identifying each row's KPI."""

    def project_kpi(name: str, label_col: str, *measures: str | None) -> DataFrame:
        values = (col(measure) if measure else lit(None) for measure in measures)
        projected = read_kpi(name).select(
            lit(name), col(label_col).cast("string"), *values
        )
        return projected.toDF("view_name", *_REPORT_COLUMNS)

    return union_tables(
        project_kpi(name, *sources) for name, sources in _REPORT_SOURCES.items()
    )


def _spelling_count(df: DataFrame) -> Column:
    return col("spellings") if "spellings" in df.columns else lit(1)


def _department_revenue(totals: DataFrame) -> DataFrame:
    return totals.select(
        "department",
        col("revenue").alias("net_revenue"),
        col("row_count").alias("total_bills"),
        ratio(col("revenue"), col("priced")).alias("avg_bill_value"),
    )
