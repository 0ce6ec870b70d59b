"""KPIs computed directly from the staged feeds.

No KPI exposes a surrogate key, so these queries skip key generation and use natural keys instead.
Unknown patients are filtered out after the facts are aggregated, and each doctor's spelling
variants are counted to avoid a join fan-out on the doctor's appointments.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from wardmart.plans import kpis, reports, star
from wardmart.plans.staging import Staging
from wardmart.policy import Policy
from wardmart.scratch import ScratchSpace
from wardmart.sources.schemas import APPOINTMENTS, BILLING, PATIENTS


def dept_appt_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return appointments, completed visits, no-shows and completion rate by doctor department."""
    staging = Staging.at(spark, data_dir)
    return kpis.dept_appt_summary(
        _read_appointments(staging), _count_doctor_spellings(staging, "department")
    )


def daily_opd_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily outpatient visits, no-shows and appointments per doctor, ordered by date."""
    staging = Staging.at(spark, data_dir)
    totals = kpis.visit_totals(_read_appointments(staging))
    return kpis.daily_opd_trend(
        _with_spelling_counts(totals, _count_doctor_spellings(staging))
    )


def revenue_by_dept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue by doctor department, attributing each bill to all its patient's appointments."""
    return _revenue_by_dept(spark, Staging.at(spark, data_dir))


def revenue_by_usual_dept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like :func:`revenue_by_dept`, but assign each doctor to their most frequent department."""
    return _revenue_by_dept(
        spark, Staging.at(spark, data_dir, Policy(one_row_per_doctor=True))
    )


def revenue_by_billed_dept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue by the department on the bill, counting each bill once."""
    return kpis.revenue_by_billed_dept(Staging.at(spark, data_dir).master(BILLING))


def patient_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visits, last visit and revenue per patient, over all appointment-bill pairs."""
    return kpis.patient_utilization(patient_activity(spark, data_dir))


def patient_utilization_counted_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visits, last visit and revenue per patient, counting appointments and bills once."""
    return kpis.patient_utilization(patient_activity(spark, data_dir), count_once=True)


def regional_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate patients, visits and revenue by state, city and gender, without PII."""
    return reports.regional_utilization(patient_activity(spark, data_dir))


def insurance_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bill counts and revenue by payment type (insurance or self-pay)."""
    return kpis.insurance_mix(
        kpis.payment_totals(Staging.at(spark, data_dir).master(BILLING))
    )


def patient_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return appointment and billing totals for every patient, including inactive ones."""
    staging = Staging.at(spark, data_dir)
    patients = staging.master(PATIENTS).select(
        "patient_id", "full_name", "gender", "city", "state"
    )
    appointments = _with_spelling_counts(
        _read_appointments(staging),
        ScratchSpace(spark).pin(_count_doctor_spellings(staging)),
    )
    bills = _with_natural_patient_key(staging.master(BILLING))
    return kpis.patient_activity(
        _with_natural_patient_key(patients), appointments, bills
    ).drop("patient_key")


def _revenue_by_dept(spark: SparkSession, staging: Staging) -> DataFrame:
    bills, patients = map(
        _with_natural_patient_key,
        (staging.master(BILLING), staging.master_ids(PATIENTS)),
    )
    doctors = ScratchSpace(spark).pin(_count_doctor_spellings(staging, "department"))
    return kpis.revenue_by_dept(bills, patients, _read_appointments(staging), doctors)


def _read_appointments(staging: Staging) -> DataFrame:
    return _with_natural_patient_key(staging.cleaned(APPOINTMENTS)).withColumnRenamed(
        "doctor_id", "doctor_key"
    )


def _count_doctor_spellings(staging: Staging, *group_columns: str) -> DataFrame:
    doctors = star.extract_doctors(staging).groupBy(
        col("doctor_id").alias("doctor_key"), *group_columns
    )
    return doctors.agg(count("*").alias("spellings"))


def _with_spelling_counts(rows: DataFrame, spelling_counts: DataFrame) -> DataFrame:
    return rows.join(spelling_counts, "doctor_key", "left").fillna(1, "spellings")


def _with_natural_patient_key(rows: DataFrame) -> DataFrame:
    return rows.withColumn("patient_key", col("patient_id"))
