"""Resolve missing foreign keys of orphaned fact rows and detect drift from the source."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    equal_null,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from wardmart.operators.bags import union_tables
from wardmart.plans import star
from wardmart.plans.changes import is_insert, get_latest_changes
from wardmart.plans.loading import ARRIVAL, get_latest_arrivals
from wardmart.sources.schemas import Fact

_FINDINGS = {star.DIM_PATIENT: "OTHER_PATIENT", star.DIM_DOCTOR: "OTHER_DOCTOR"}


def missing_appointment_keys(
    appointments: DataFrame, records: DataFrame, patients: DataFrame, doctors: DataFrame
) -> DataFrame:
    """Infer ``found_patient_key`` and ``found_doctor_key`` per ``appt_id`` to backfill null keys.

    ``appointments`` and ``records`` must contain all fact rows and all cleaned records for the ids
    being repaired. ``doctors`` must have one row per doctor.

    Fact rows do not store patient or doctor ids, so these are inferred. A row from the initial
    build uses the id in the build records whose key no fact row references, and stays orphaned if
    there are several candidates. A row inserted later uses the patient of the latest delivered
    record. That record also supplies the doctor for every row that lacks one.
    """
    keyed_records = star.with_doctor_key(
        star.with_patient_key(records, patients), doctors
    )
    initial = keyed_records.filter(isnull(ARRIVAL))
    delivered = keyed_records.filter(isnotnull(ARRIVAL))

    def find_unreferenced_keys(dimension: str) -> DataFrame:
        key, natural_id = star.STAR_TABLES[dimension]
        return (
            initial.select("appt_id", natural_id, key)
            .distinct()
            .join(
                appointments.select("appt_id", key).distinct(),
                ["appt_id", key],
                "left_anti",
            )
            .groupBy("appt_id")
            .agg(struct(when(count("*") == 1, F.max(key)).alias(key)).alias(dimension))
        )

    latest_keys = get_latest_arrivals(delivered, "appt_id").select(
        "appt_id",
        struct("patient_key").alias("patient"),
        struct("doctor_key").alias("doctor"),
    )
    return (
        latest_keys.join(find_unreferenced_keys(star.DIM_PATIENT), "appt_id", "full")
        .join(find_unreferenced_keys(star.DIM_DOCTOR), "appt_id", "full")
        .select(
            "appt_id",
            coalesce(star.DIM_PATIENT, "patient")["patient_key"].alias(
                "found_patient_key"
            ),
            coalesce("doctor", star.DIM_DOCTOR)["doctor_key"].alias("found_doctor_key"),
        )
    )


def drift_report(
    fact: Fact, read_table: Callable[[str], DataFrame], changes: DataFrame
) -> DataFrame:
    """Report merged fact rows that differ from their latest change, one row per ``finding``.

    A merge that ignores deletes and preserves foreign keys leaves rows that the source has deleted
    (``DELETED``) or reassigned (``OTHER_PATIENT``, ``OTHER_DOCTOR``). ``read_table`` returns a
    table by name.
    """
    latest_changes = get_latest_changes(changes, fact).select(
        fact.id, "action", struct(*fact.image).alias("now")
    )
    changed = read_table(fact.table).join(latest_changes, fact.id)
    null_id = lit(None).cast("string")
    amount = col("net_amount") if "net_amount" in changed.columns else lit(None)

    def build_findings(df: DataFrame, finding: str, *id_columns: str) -> DataFrame:
        stored_id, source_id = (
            map(col, id_columns) if id_columns else (null_id, null_id)
        )
        return df.select(
            lit(fact.table).alias("fact_name"),
            col(fact.key).alias("fact_key"),
            lit(finding).alias("finding"),
            col(fact.id).alias("record_id"),
            stored_id.alias("stored_id"),
            source_id.alias("source_id"),
            amount.alias("net_amount"),
        )

    findings = [build_findings(changed.filter(~is_insert()), "DELETED")]
    for dimension, finding in _FINDINGS.items():
        key, natural_id = star.STAR_TABLES[dimension]
        if key in fact.foreign_keys:
            joined = changed.filter(is_insert()).join(
                read_table(dimension).select(key, natural_id), key
            )
            reassigned = joined.filter(~equal_null(natural_id, f"now.{natural_id}"))
            findings.append(
                build_findings(reassigned, finding, natural_id, f"now.{natural_id}")
            )
    return union_tables(findings)
