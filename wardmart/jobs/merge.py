"""Record changes in a change log and merge batches of them into fact tables."""

from collections.abc import Iterator
from contextlib import contextmanager
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, localtimestamp

from wardmart.jobs.build import CLEAN_APPOINTMENTS
from wardmart.jobs.views import refresh_kpi_views
from wardmart.operators.bags import diff
from wardmart.operators.upsert import REMOVED, Upsert
from wardmart.plans import cleansing, loading, star
from wardmart.plans.changes import (
    APPLIED_CHANGE,
    is_from_later_commit,
    is_insert,
    get_latest_changes,
    precedence,
)
from wardmart.scratch import ScratchSpace
from wardmart.sources.landing import number_lines, read_lines
from wardmart.sources.schemas import APPOINTMENT_FACT, APPOINTMENTS, FACTS, Fact
from wardmart.sources.table import Table
from wardmart.warehouse import Warehouse


class MergeMode(StrEnum):
    """How a merge applies source changes.

    Attributes:
        UPSERT: Update values and insert new rows with null foreign keys. Deletes are ignored.
        RESOLVE: Also resolve the foreign keys of inserted rows, so that every KPI includes them.
        MIRROR: Also re-resolve the foreign keys of updated rows, and apply deletes.
    """

    UPSERT = "upsert"
    RESOLVE = "resolve"
    MIRROR = "mirror"


@contextmanager
def changing(warehouse: Warehouse) -> Iterator[Warehouse]:
    """Run a :meth:`Warehouse.together` transaction, then update the KPI views and outboxes."""
    with warehouse.together() as txn:
        yield txn
    refresh_kpi_views(warehouse)
    for fact in FACTS:
        _publish_to_outbox(warehouse, fact)


def get_outbox_table(warehouse: Warehouse, fact: Fact) -> Table:
    """Return the copy of a fact's change log that streaming jobs consume.

    A file stream picks up files as they appear, complete or not, so rows are published here only
    after they are committed. An interruption may publish them twice, which is safe because
    applying a change is idempotent.
    """
    return warehouse[f"{fact.change_log}_outbox"]


def get_tombstone_table(warehouse: Warehouse, fact: Fact) -> Table:
    """Return the table of ids deleted by MIRROR merges, each with the commit that deleted it."""
    return warehouse[f"{fact.table}_deletions"]


def record_changes(warehouse: Warehouse, fact: Fact, changes: DataFrame) -> DataFrame:
    """Append INSERT and DELETE rows to a fact's change log as one new commit.

    The commit is published to the outbox immediately or, if ``warehouse`` is an open transaction,
    when the next :func:`changing` block exits.
    """
    change_log = warehouse[fact.change_log]
    logged_changes = change_log.append(
        changes.select(
            lit(change_log.version() + 1).cast("bigint").alias("commit_seq"),
            localtimestamp().alias("committed_at"),
            "*",
        )
    )
    _publish_to_outbox(warehouse, fact)
    return logged_changes


def capture_appointments(warehouse: Warehouse, export: DataFrame) -> DataFrame:
    """Diff a full raw appointments export against the cleaned table and log the changes.

    The cleaned export replaces that table in the same transaction and becomes the next baseline.
    A rerun therefore logs no duplicates, whether or not the first run was interrupted.
    """
    with changing(warehouse) as txn:
        clean_table = txn[CLEAN_APPOINTMENTS]
        baseline = txn.read(CLEAN_APPOINTMENTS)
        cleaned = cleansing.clean(export, APPOINTMENTS)
        clean_table.replace(loading.with_initial_arrival(cleaned), clean_table.label())
        return record_changes(
            txn, APPOINTMENT_FACT, diff(baseline, txn.read(CLEAN_APPOINTMENTS))
        )


def capture_export(warehouse: Warehouse, export_dir: str) -> DataFrame:
    """Run :func:`capture_appointments` on the valid records of all CSV files under a folder."""
    lines = read_lines(warehouse.spark, export_dir).withColumn(
        "feed", lit(APPOINTMENTS.name)
    )
    with ScratchSpace(warehouse.spark) as scratch:
        numbered, feeds = number_lines(loading.validate_lines(lines), scratch)
        if not feeds:
            raise FileNotFoundError(f"there is no export in {export_dir}")
        return capture_appointments(warehouse, loading.records(numbered, APPOINTMENTS))


def merge_changes(
    warehouse: Warehouse,
    fact: Fact,
    changes: DataFrame,
    mode: MergeMode = MergeMode.UPSERT,
    rewrite: bool = True,
    force: bool = False,
) -> DataFrame:
    """Apply the latest change per id to the fact table and return the updated table.

    Existing rows keep their surrogate keys, and new keys continue from the current maximum. The
    merge is idempotent. If ``rewrite`` is false, only the changed rows are written.
    """
    with warehouse.together() as txn, ScratchSpace(warehouse.spark) as scratch:
        upsert_plan = plan_merge(txn, fact, changes, mode, scratch, force)
        txn[fact.table].apply(upsert_plan, rewrite)
        if mode is MergeMode.MIRROR and not force:
            deletes = get_latest_changes(changes, fact).filter(~is_insert())
            get_tombstone_table(txn, fact).append(deletes.select(fact.id, "commit_seq"))
    refresh_kpi_views(warehouse)
    return warehouse.read(fact.table)


def plan_merge(
    warehouse: Warehouse,
    fact: Fact,
    changes: DataFrame,
    mode: MergeMode,
    scratch: ScratchSpace,
    force: bool = False,
) -> Upsert:
    """Plan the upsert of the latest change per id, for either a batch merge or a refresh.

    Each changed row tracks its last applied change and, unless ``force`` is set, is overwritten
    only by a newer one. Tombstones (see :func:`get_tombstone_table`) do the same for deleted rows.
    Late-arriving rows, duplicates and replayed batches are therefore safe on either path.
    """
    latest = get_latest_changes(changes, fact).withColumn(
        APPLIED_CHANGE, precedence(fact)
    )
    if not force and get_tombstone_table(warehouse, fact).version():
        latest = _drop_tombstoned_changes(
            scratch.pin(latest), get_tombstone_table(warehouse, fact), fact
        )
    update_columns = [*fact.updatable, APPLIED_CHANGE]
    if mode is MergeMode.MIRROR:
        latest = latest.withColumn(REMOVED, ~is_insert())
        update_columns += fact.foreign_keys
    else:
        latest = latest.filter(is_insert())
    if mode is not MergeMode.UPSERT:
        latest = _with_foreign_keys(warehouse, latest, scratch)

    applied = col(APPLIED_CHANGE)
    incoming = col(f"change.{APPLIED_CHANGE}")
    should_apply = incoming < applied
    if mode is MergeMode.MIRROR:
        # An INSERT takes precedence over a DELETE from the same commit. An INSERT that was
        # already upserted is reapplied, because its foreign keys still need to be set.
        is_delete = col(f"change.{REMOVED}")
        should_apply = is_from_later_commit(incoming, applied) | (
            ~is_delete & (incoming <= applied)
        )
    merge_condition = None if force else applied.isNull() | should_apply
    return warehouse[fact.table].plan_upsert(
        latest, fact.id, update_columns, scratch, merge_condition
    )


def _drop_tombstoned_changes(
    changes: DataFrame, tombstone_table: Table, fact: Fact
) -> DataFrame:
    tombstones = tombstone_table.look_up(changes, fact.id).toDF(
        "deleted_id", "deleted_in"
    )
    predates_delete = [
        col(fact.id) == col("deleted_id"),
        col("commit_seq") < col("deleted_in"),
    ]
    return changes.join(tombstones, predates_delete, "left_anti")


def _with_foreign_keys(
    warehouse: Warehouse, changes: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    changes = star.with_patient_key(changes, warehouse.read(star.DIM_PATIENT))
    if "doctor_id" not in changes.columns:
        return changes
    doctors = star.min_doctor_keys(warehouse.read(star.DIM_DOCTOR))
    return star.with_doctor_key(changes, scratch.pin(doctors))


def _publish_to_outbox(warehouse: Warehouse, fact: Fact) -> None:
    change_log = warehouse[fact.change_log]
    outbox = get_outbox_table(warehouse, fact)
    if not warehouse.release and change_log.version() > (
        published_version := int(outbox.label() or 0)
    ):
        outbox.append(
            change_log.added_after(published_version), str(change_log.version())
        )
