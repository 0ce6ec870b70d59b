"""Operational and revenue reports that supplement the five KPIs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    trunc,
    upper,
    when,
)

from wardmart.functions.amounts import percentage, ratio
from wardmart.functions.text import empty_to_null
from wardmart.operators.follow_ups import without_follow_up
from wardmart.operators.totals import share_of_total
from wardmart.plans.kpis import count_status

BILLING_DELAY_DAYS = 7


def month_start(date_column: str) -> Column:
    """Truncate a date column to the first day of the month."""
    return trunc(date_column, "month").alias("month_start")


def due_visits(appointments: DataFrame) -> DataFrame:
    """Return completed and no-show appointments with a non-null date."""
    is_due = col("status").isin("COMPLETED", "NO-SHOW")
    return appointments.filter(is_due).dropna(subset=["appt_date"])


def monthly_payment_mix(bills: DataFrame) -> DataFrame:
    """Compute bill count, revenue and share of monthly revenue per month and payment mode."""
    return (
        bills.groupBy(month_start("bill_date"), "payment_mode")
        .agg(
            count("*").alias("total_transactions"),
            F.sum("net_amount").alias("total_revenue"),
        )
        .withColumn(
            "revenue_percentage", share_of_total("total_revenue", "month_start")
        )
    )


def insurer_revenue_share(billing_master: DataFrame) -> DataFrame:
    """Compute each insurer's share of a department's insurance revenue.

    Claims without an insurer name are grouped under a null insurer.
    """
    insurer = empty_to_null(upper("insurer_name")).alias("insurer")
    return (
        billing_master.filter(col("payment_mode") == "INSURANCE")
        .groupBy("department", insurer)
        .agg(
            count("*").alias("total_bills"),
            count_distinct("patient_id").alias("patients"),
            F.sum("net_amount").alias("net_revenue"),
        )
        .withColumn("revenue_percentage", share_of_total("net_revenue", "department"))
    )


def doctor_workload(appointments: DataFrame) -> DataFrame:
    """Count appointments, patients, working days and double-booked slots per doctor and month."""
    group_keys = ["doctor_id", "month_start"]
    bookings = appointments.dropna(subset=["doctor_id", "appt_date"]).select(
        "*", month_start("appt_date")
    )
    active_appt_id = when(col("status") != "CANCELLED", col("appt_id"))
    slot_stats = bookings.groupBy(*group_keys, "appt_date", "slot").agg(
        count("*").alias("appointments"),
        count_status("COMPLETED").alias("completed"),
        count_status("NO-SHOW").alias("missed"),
        (isnotnull("slot") & (F.min(active_appt_id) != F.max(active_appt_id))).alias(
            "double_booked"
        ),
    )
    monthly_stats = slot_stats.groupBy(*group_keys).agg(
        F.sum("appointments").alias("total_appointments"),
        F.sum("completed").alias("completed_visits"),
        F.sum("missed").alias("no_shows"),
        count_distinct("appt_date").alias("working_days"),
        count_if("double_booked").alias("double_booked_slots"),
    )
    patient_counts = bookings.groupBy(*group_keys).agg(
        count_distinct("patient_id").alias("patients")
    )
    return monthly_stats.join(patient_counts, group_keys).select(
        *group_keys,
        "total_appointments",
        "completed_visits",
        "no_shows",
        "patients",
        "working_days",
        "double_booked_slots",
        percentage(col("completed_visits"), col("total_appointments")).alias(
            "completion_rate"
        ),
    )


def slot_no_show_rates(appointments: DataFrame) -> DataFrame:
    """Compute the no-show rate per department, weekday (1 is Monday) and slot."""
    weekday = (F.weekday("appt_date") + 1).cast("bigint").alias("weekday")
    return (
        due_visits(appointments)
        .groupBy("department", weekday, "slot")
        .agg(count("*").alias("due_visits"), count_status("NO-SHOW").alias("no_shows"))
        .withColumn("no_show_rate", percentage(col("no_shows"), col("due_visits")))
    )


def regional_utilization(patient_activity: DataFrame) -> DataFrame:
    """Aggregate patients, visits and revenue by state, city and gender, omitting identifiers."""
    return (
        patient_activity.groupBy("state", "city", "gender")
        .agg(
            count("*").alias("patients"),
            count_if(col("total_visits") > 0).alias("active_patients"),
            F.sum("total_visits").alias("total_visits"),
            F.sum("lifetime_revenue").alias("net_revenue"),
        )
        .withColumn("revenue_per_patient", ratio(col("net_revenue"), col("patients")))
    )


def unbilled_completed_visits(
    appointments: DataFrame,
    billing_master: DataFrame,
    within_days: int = BILLING_DELAY_DAYS,
) -> DataFrame:
    """Find completed visits whose patient was not billed within ``within_days`` afterwards."""
    visits = (
        appointments.filter(col("status") == "COMPLETED")
        .dropna(subset=["appt_date"])
        .select("appt_id", "patient_id", "doctor_id", "department", "appt_date")
    )
    bills = billing_master.select("patient_id", col("bill_date").alias("appt_date"))
    return without_follow_up(
        visits, bills, "patient_id", "appt_date", within_days
    ).distinct()
