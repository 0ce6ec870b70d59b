"""Backfill the foreign keys of orphaned fact rows from late-arriving patients and doctors.

Each job writes and returns a report with one row per orphan and a ``repaired`` flag. If
``rewrite`` is false, only the repaired fact rows are written, and a rerun writes none.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, isnotnull

from wardmart.jobs.build import CLEAN_APPOINTMENTS
from wardmart.jobs.merge import changing
from wardmart.parallel import run_concurrently
from wardmart.plans import star
from wardmart.plans.loading import ARRIVAL
from wardmart.plans.repair import missing_appointment_keys
from wardmart.scratch import ScratchSpace
from wardmart.sources.schemas import APPOINTMENT_FACT, BILLING, BILLING_FACT, Fact
from wardmart.warehouse import Warehouse

KEY_REPAIR_TABLES = {
    APPOINTMENT_FACT: "appointment_key_repairs",
    BILLING_FACT: "patient_key_repairs",
}


def repair_patient_keys(warehouse: Warehouse, rewrite: bool = True) -> DataFrame:
    """Backfill the patient keys of orphaned bills using the patient ids in the billing master."""
    table = warehouse[BILLING_FACT.table]
    master = warehouse[BILLING.master_table]
    report_columns = ["patient_id", "patient_key", "net_amount"]
    with ScratchSpace(warehouse.spark) as scratch:
        orphans = scratch.pin(
            table.read().filter("patient_key IS NULL").drop("patient_key")
        )
        patient_ids = master.look_up(orphans, "bill_id").select("bill_id", "patient_id")
        backfilled = star.with_patient_key(
            orphans.join(patient_ids, "bill_id", "left"),
            warehouse.read(star.DIM_PATIENT),
        ).withColumn("repaired", isnotnull("patient_key"))
        return _write_repairs(
            warehouse, BILLING_FACT, scratch.pin(backfilled), report_columns, rewrite
        )


def repair_appointment_keys(warehouse: Warehouse, rewrite: bool = True) -> DataFrame:
    """Backfill null patient and doctor keys using :func:`missing_appointment_keys`."""
    table = warehouse[APPOINTMENT_FACT.table]
    foreign_keys = list(APPOINTMENT_FACT.foreign_keys)
    with ScratchSpace(warehouse.spark) as scratch:
        orphans = scratch.pin(
            table.read().filter("patient_key IS NULL OR doctor_key IS NULL")
        )

        def look_up_orphans(table_name: str, *columns: str) -> DataFrame:
            matched = warehouse[table_name].look_up(orphans, "appt_id")
            return scratch.pin(matched.select("appt_id", *columns))

        appointments, clean_records, doctors = run_concurrently(
            warehouse.spark,
            lambda: look_up_orphans(APPOINTMENT_FACT.table, *foreign_keys),
            lambda: look_up_orphans(
                CLEAN_APPOINTMENTS, "patient_id", "doctor_id", ARRIVAL
            ),
            lambda: scratch.pin(star.min_doctor_keys(warehouse.read(star.DIM_DOCTOR))),
        )
        patients = warehouse.read(star.DIM_PATIENT)
        resolved_keys = missing_appointment_keys(
            appointments, clean_records, patients, doctors
        )
        filled_keys = {key: coalesce(key, f"found_{key}") for key in foreign_keys}
        backfilled = orphans.join(resolved_keys, "appt_id", "left").withColumns(
            filled_keys
            | {"repaired": array(*filled_keys.values()) != array(*foreign_keys)}
        )
        return _write_repairs(
            warehouse, APPOINTMENT_FACT, scratch.pin(backfilled), foreign_keys, rewrite
        )


def _write_repairs(
    warehouse: Warehouse,
    fact: Fact,
    orphans: DataFrame,
    report_columns: list[str],
    rewrite: bool,
) -> DataFrame:
    with changing(warehouse) as txn:
        table = txn[fact.table]
        repaired = orphans.filter("repaired").select(*table.read().columns)
        if not repaired.isEmpty():
            table.patch(repaired, rewrite)
        report = orphans.select(fact.key, fact.id, *report_columns, "repaired")
        return txn[KEY_REPAIR_TABLES[fact]].replace(report)
