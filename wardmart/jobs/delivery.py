"""Incrementally load newly staged rows into the star schema, preserving surrogate keys.

Each job commits all its tables atomically. An interrupted job therefore changes nothing, and a
rerun picks up everything staged by then.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, lit

from wardmart.jobs.build import CLEAN_APPOINTMENTS, get_staging_label, write_errors
from wardmart.jobs.merge import MergeMode, changing, merge_changes, record_changes
from wardmart.jobs.repair import repair_appointment_keys, repair_patient_keys
from wardmart.operators.bags import INSERT, union_tables
from wardmart.parallel import run_concurrently
from wardmart.plans import cleansing, masters, star
from wardmart.plans.changes import is_insert
from wardmart.plans.loading import ARRIVAL, get_latest_arrivals
from wardmart.plans.staging import Staging
from wardmart.scratch import ScratchSpace
from wardmart.sources.schemas import (
    APPOINTMENT_FACT,
    APPOINTMENTS,
    BILLING,
    BILLING_FACT,
    DOCTOR_COLUMNS,
    PATIENTS,
    Entity,
)
from wardmart.warehouse import Warehouse

# Source feeds per cleaned table. Each table's label records the feed versions it has processed.
_FEEDS_BY_TABLE = {
    PATIENTS.master_table: PATIENTS.feeds,
    CLEAN_APPOINTMENTS: (APPOINTMENTS,),
    BILLING.master_table: BILLING.feeds,
}


def merge_staged_feeds(
    warehouse: Warehouse, mode: MergeMode = MergeMode.UPSERT
) -> None:
    """Merge all newly staged rows into the star schema and backfill missing foreign keys."""
    if all(_is_up_to_date(warehouse, table_name) for table_name in _FEEDS_BY_TABLE):
        return
    with changing(warehouse) as txn:
        merge_staged_patients(txn)
        run_concurrently(
            txn.spark,
            lambda: merge_staged_appointments(txn, mode),
            lambda: merge_staged_bills(txn, mode),
        )
        run_concurrently(
            txn.spark,
            lambda: repair_appointment_keys(txn, rewrite=False),
            lambda: repair_patient_keys(txn, rewrite=False),
        )


def merge_staged_bills(
    warehouse: Warehouse, mode: MergeMode = MergeMode.UPSERT
) -> None:
    """Apply newly staged bills to the error table, master table, change log and billing fact."""
    if _is_up_to_date(warehouse, BILLING.master_table):
        return
    with changing(warehouse) as txn, ScratchSpace(warehouse.spark) as scratch:
        changes, _ = run_concurrently(
            txn.spark,
            lambda: record_changes(
                txn, BILLING_FACT, _compute_pending_changes(txn, BILLING, scratch)
            ),
            lambda: _update_errors(txn, BILLING),
        )
        run_concurrently(
            txn.spark,
            lambda: merge_changes(
                txn, BILLING_FACT, changes, mode, rewrite=False, force=True
            ),
            lambda: _patch_master(txn, BILLING, changes),
        )


def merge_staged_appointments(
    warehouse: Warehouse, mode: MergeMode = MergeMode.UPSERT
) -> None:
    """Merge newly staged appointments into the fact table and add new doctors to the dimension.

    For each appointment, the latest record delivered since the build is kept (see
    :func:`get_latest_arrivals`), so the result does not depend on how the files are batched.
    """
    if _is_up_to_date(warehouse, CLEAN_APPOINTMENTS):
        return
    with changing(warehouse) as txn:
        clean_table = txn[CLEAN_APPOINTMENTS]
        staging = _read_new_staged_rows(txn, CLEAN_APPOINTMENTS)
        raw = staging.read(APPOINTMENTS.table).filter(
            cleansing.has_required_ids(APPOINTMENTS)
        )
        cleaned = cleansing.standardise(
            raw.select(*APPOINTMENTS.columns, ARRIVAL), APPOINTMENTS
        )
        # Records from the build have a null arrival, so any delivered record supersedes them.
        existing = clean_table.look_up(raw, APPOINTMENTS.id).filter(isnotnull(ARRIVAL))
        appended, _ = run_concurrently(
            txn.spark,
            lambda: clean_table.append(cleaned, get_staging_label(txn, APPOINTMENTS)),
            lambda: _insert_new_doctors(txn, staging),
        )
        candidates = union_tables(
            df.select(lit(action).alias("action"), "*")
            for action, df in (("", existing), (INSERT, appended))
        )
        upserts = (
            get_latest_arrivals(candidates, APPOINTMENTS.id)
            .filter(is_insert())
            .drop(ARRIVAL)
        )
        changes = record_changes(txn, APPOINTMENT_FACT, upserts)
        merge_changes(txn, APPOINTMENT_FACT, changes, mode, rewrite=False, force=True)


def merge_staged_patients(warehouse: Warehouse) -> None:
    """Apply newly staged patients to the error table, master table and patient dimension."""
    if _is_up_to_date(warehouse, PATIENTS.master_table):
        return
    with changing(warehouse) as txn, ScratchSpace(warehouse.spark) as scratch:
        changes, _ = run_concurrently(
            txn.spark,
            lambda: scratch.pin(_compute_pending_changes(txn, PATIENTS, scratch)),
            lambda: _update_errors(txn, PATIENTS),
        )
        dimension = txn[star.DIM_PATIENT]
        upserts = changes.filter(is_insert())
        upsert_plan, _ = run_concurrently(
            txn.spark,
            lambda: dimension.plan_upsert(
                upserts, PATIENTS.id, PATIENTS.attributes, scratch
            ),
            lambda: _patch_master(txn, PATIENTS, changes),
        )
        dimension.apply(upsert_plan, rewrite=True)


def _is_up_to_date(warehouse: Warehouse, table_name: str) -> bool:
    return warehouse[table_name].label() == get_staging_label(
        warehouse, *_FEEDS_BY_TABLE[table_name]
    )


def _read_new_staged_rows(warehouse: Warehouse, table_name: str) -> Staging:
    """Return rows staged since a cleaned table was written, or all rows if it has no label."""
    feed_tables = (feed.table for feed in _FEEDS_BY_TABLE[table_name])
    processed_versions = dict(
        zip(feed_tables, warehouse[table_name].label().split("-"), strict=False)
    )
    return Staging(
        lambda name: warehouse[name].added_after(
            int(processed_versions.get(name) or 0)
        ),
        warehouse.policy,
    )


def _insert_new_doctors(warehouse: Warehouse, staging: Staging) -> None:
    """Append missing doctor rows with the next surrogate keys, without duplicating fact rows."""
    dimension = warehouse[star.DIM_DOCTOR]
    existing = dimension.read()
    incoming = star.extract_doctors(staging)
    if warehouse.policy.one_row_per_doctor:
        new_doctors = incoming.join(existing, "doctor_id", "left_anti")
    else:
        new_doctors = incoming.subtract(existing.select(*DOCTOR_COLUMNS))
    with ScratchSpace(warehouse.spark) as scratch:
        dimension.append(star.dim_doctor(new_doctors, scratch, after=existing.count()))


def _compute_pending_changes(
    warehouse: Warehouse, entity: Entity, scratch: ScratchSpace
) -> DataFrame:
    """Compute the master table's changes from the rows staged since its last write."""
    new_records = _read_new_staged_rows(warehouse, entity.master_table).records(entity)
    return masters.master_changes(
        warehouse[entity.master_table].look_up, new_records, entity, scratch
    )


def _update_errors(warehouse: Warehouse, entity: Entity) -> None:
    """Append newly quarantined rows to the error table, or rebuild it.

    Appending requires that it is in sync with the master and the feeds have only grown since.
    """
    error_table = warehouse[entity.error_table]
    master_label = warehouse[entity.master_table].label()
    feed_versions = zip(entity.feeds, master_label.split("-"), strict=False)
    in_sync = master_label and error_table.label() == master_label
    if in_sync and all(
        warehouse[feed.table].only_grew_after(int(version))
        for feed, version in feed_versions
    ):
        quarantined = _read_new_staged_rows(warehouse, entity.master_table).quarantined(
            entity
        )
        error_table.append(quarantined, get_staging_label(warehouse, *entity.feeds))
    else:
        write_errors(warehouse, entity)


def _patch_master(warehouse: Warehouse, entity: Entity, changes: DataFrame) -> None:
    table = warehouse[entity.master_table]
    upserts = masters.with_rank_columns(changes.filter(is_insert())).select(
        *table.read().columns
    )
    table.patch(upserts, label=get_staging_label(warehouse, *entity.feeds))
