"""The star schema: two dimensions and two facts, each with gap-free surrogate keys.

Keys are assigned in natural id order, so they are deterministic. Dimensions are materialized,
which lets Spark broadcast them while they are small and split skewed patient or doctor partitions
in the lookup join once they are too large to broadcast.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    count_if,
    desc,
    isnull,
    lit,
    zeroifnull,
)

from wardmart.functions.ordering import nulls_last
from wardmart.operators.bags import union_tables
from wardmart.operators.numbering import number_rows
from wardmart.operators.ranking import first_per_key
from wardmart.parallel import run_for_each, run_concurrently
from wardmart.plans.staging import Staging
from wardmart.scratch import ScratchSpace
from wardmart.sources.schemas import (
    APPOINTMENT_FACT,
    APPOINTMENTS,
    BILLING,
    BILLING_FACT,
    DOCTOR_COLUMNS,
    PATIENT_COLUMNS,
    PATIENTS,
    Fact,
)

DIM_PATIENT = "dim_patient"
DIM_DOCTOR = "dim_doctor"

# Table name -> (surrogate key column, natural id column).
STAR_TABLES = {
    DIM_PATIENT: ("patient_key", "patient_id"),
    DIM_DOCTOR: ("doctor_key", "doctor_id"),
    APPOINTMENT_FACT.table: (APPOINTMENT_FACT.key, APPOINTMENT_FACT.id),
    BILLING_FACT.table: (BILLING_FACT.key, BILLING_FACT.id),
}

ORPHAN_CHECKS = {
    "appointment_patient": (APPOINTMENT_FACT, "patient_key"),
    "appointment_doctor": (APPOINTMENT_FACT, "doctor_key"),
    "bill_patient": (BILLING_FACT, "patient_key"),
}


def assign_patient_keys(patients: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Assign surrogate keys to already deduplicated patients, in ``patient_id`` order.

    Only the ids are sorted and materialized, so no names or contact details are written to the
    scratch directory.
    """
    return number_rows(
        patients.select("patient_id"), "patient_key", ["patient_id"], scratch
    )


def dim_patient(patients_master: DataFrame, patient_keys: DataFrame) -> DataFrame:
    """Build the patient dimension by joining the master to :func:`assign_patient_keys` output."""
    return with_patient_key(patients_master, patient_keys).select(
        "patient_key", *PATIENT_COLUMNS
    )


def extract_doctors(staging: Staging) -> DataFrame:
    """Extract the doctors from the appointment feed.

    Returns one row per distinct raw combination of id, name and department. With the
    ``one_row_per_doctor`` policy, returns only the most frequent cleaned variant of each id.
    """
    if not staging.policy.one_row_per_doctor:
        return staging.raw(APPOINTMENTS).select(*DOCTOR_COLUMNS).distinct()
    appointments = staging.cleaned(APPOINTMENTS).dropna(subset=["doctor_id"])
    frequency_order = [desc("count"), *nulls_last(*DOCTOR_COLUMNS[1:])]
    variant_counts = appointments.groupBy(*DOCTOR_COLUMNS).count()
    return first_per_key(variant_counts, ["doctor_id"], frequency_order).drop("count")


def dim_doctor(doctors: DataFrame, scratch: ScratchSpace, after: int = 0) -> DataFrame:
    """Build the doctor dimension from :func:`extract_doctors`, keyed in ``doctor_id`` order.

    ``specialization`` is null because no feed provides it yet.
    """
    keyed_doctors = number_rows(doctors, "doctor_key", DOCTOR_COLUMNS, scratch, after)
    return keyed_doctors.withColumn("specialization", lit(None).cast("string"))


def with_patient_key(df: DataFrame, patients: DataFrame) -> DataFrame:
    """Look up ``patient_key`` by ``patient_id``. Unmatched rows get a null key."""
    return df.join(patients.select("patient_id", "patient_key"), "patient_id", "left")


def min_doctor_keys(doctors: DataFrame) -> DataFrame:
    """Return each doctor's lowest key, to avoid join fan-out across spelling variants."""
    return doctors.groupBy("doctor_id").agg(F.min("doctor_key").alias("doctor_key"))


def with_doctor_key(df: DataFrame, doctors: DataFrame) -> DataFrame:
    """Look up ``doctor_key`` by ``doctor_id``. The join fans out if a doctor has several rows."""
    return df.join(doctors.select("doctor_id", "doctor_key"), "doctor_id", "left")


def fact_appointment(
    appointments: DataFrame,
    patients: DataFrame,
    doctors: DataFrame,
    scratch: ScratchSpace,
) -> DataFrame:
    """Build the appointment fact from cleaned rows, with surrogate patient and doctor keys."""
    joined = with_doctor_key(with_patient_key(appointments, patients), doctors)
    columns = ["appt_id", "patient_key", "doctor_key", *APPOINTMENT_FACT.updatable]
    return number_rows(joined.select(*columns), APPOINTMENT_FACT.key, columns, scratch)


def fact_billing(
    billing_master: DataFrame, patients: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Build the billing fact, with a surrogate patient key and the net amount as its measure."""
    joined = with_patient_key(billing_master, patients)
    columns = ["bill_id", "patient_key", *BILLING_FACT.updatable]
    return number_rows(joined.select(*columns), BILLING_FACT.key, ["bill_id"], scratch)


def facts_from_staging(
    staging: Staging, facts: Sequence[Fact], scratch: ScratchSpace
) -> dict[Fact, DataFrame]:
    """Build the given facts from staging, for callers that need neither masters nor dimensions."""
    patients, doctors = run_concurrently(
        scratch.spark,
        lambda: assign_patient_keys(staging.master_ids(PATIENTS), scratch),
        lambda: (
            dim_doctor(extract_doctors(staging), scratch)
            if APPOINTMENT_FACT in facts
            else None
        ),
    )

    def build_fact(fact: Fact) -> DataFrame:
        if fact == APPOINTMENT_FACT:
            return fact_appointment(
                staging.cleaned(APPOINTMENTS), patients, doctors, scratch
            )
        return fact_billing(staging.master(BILLING), patients, scratch)

    return run_for_each(scratch.spark, build_fact, facts)


def orphans(facts: Mapping[Fact, DataFrame]) -> DataFrame:
    """Return one row for each unresolved foreign key of each fact row."""
    return union_tables(
        facts[fact]
        .filter(isnull(foreign_key))
        .select(lit(check_name), fact.key, fact.id, fact.date)
        .toDF("check_name", "fact_key", "record_id", "fact_date")
        for check_name, (fact, foreign_key) in ORPHAN_CHECKS.items()
        if fact in facts
    )


def profile_keys(table_name: str, df: DataFrame) -> DataFrame:
    """Summarize a star table in one row: row count, distinct ids, max key and null foreign keys."""
    key, natural_id = STAR_TABLES[table_name]
    null_key_counts = (
        count_if(isnull(column) if column in df.columns else lit(False)).alias(
            f"missing_{column}s"
        )
        for column in ("patient_key", "doctor_key")
    )
    return df.agg(
        lit(table_name).alias("relation_name"),
        count("*").alias("row_count"),
        count_distinct(natural_id).alias("distinct_ids"),
        zeroifnull(F.max(key)).alias("max_key"),
        *null_key_counts,
    )
