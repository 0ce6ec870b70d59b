"""Change data capture (CDC) queries: log changes, merge them into facts and read their history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if

from wardmart.jobs import build, views
from wardmart.jobs.merge import (
    MergeMode,
    capture_appointments,
    merge_changes,
    record_changes,
)
from wardmart.operators.bags import diff, union_tables
from wardmart.operators.lookup import build_prefilter
from wardmart.parallel import run_for_each
from wardmart.plans import changes, cleansing, kpis, loading, masters, repair
from wardmart.plans.staging import Staging
from wardmart.queries.starting_points import (
    read_archived_lines,
    create_staged_warehouse,
    create_warehouse_with_facts,
)
from wardmart.scratch import ScratchSpace
from wardmart.sources.inputs import read_input
from wardmart.sources.schemas import (
    APPOINTMENT_FACT,
    APPOINTMENTS,
    APPOINTMENTS_RELOAD,
    BILLING,
    BILLING_FACT,
    FACTS,
    Fact,
)
from wardmart.warehouse import Warehouse

_COMMIT_COLUMNS = ("commit_seq", "committed_at")


def change_feed_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log the inserts, updates and deletes between two full exports of the appointments."""
    warehouse = create_staged_warehouse(spark, data_dir)
    before = warehouse.staging.cleaned(APPOINTMENTS)
    after = cleansing.clean(
        read_input(spark, data_dir, APPOINTMENTS_RELOAD), APPOINTMENTS
    )
    with warehouse.together() as txn:
        return record_changes(txn, APPOINTMENT_FACT, diff(before, after)).drop(
            *_COMMIT_COLUMNS
        )


def change_feed_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log the changes that the landed billing files make to the billing master."""
    warehouse = create_staged_warehouse(spark, data_dir)
    lines = loading.validate_lines(read_archived_lines(spark, data_dir, BILLING.feeds))
    landed_bills = union_tables(
        cleansing.clean(loading.records(lines, feed), feed) for feed in BILLING.feeds
    )

    def look_up_master(lookup_keys: DataFrame, column: str) -> DataFrame:
        return build_prefilter(lookup_keys, column)(warehouse.staging.master(BILLING))

    with warehouse.together() as txn, ScratchSpace(spark) as scratch:
        master_changes = masters.master_changes(
            look_up_master, landed_bills, BILLING, scratch
        )
        return record_changes(txn, BILLING_FACT, master_changes).drop(*_COMMIT_COLUMNS)


def appointments_after_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned appointments table after the later export replaces the earlier one."""
    return _build_and_capture_export(spark, data_dir).read(build.CLEAN_APPOINTMENTS)


def changed_appointment_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the logged INSERTs and DELETEs for each appointment changed by the later export."""
    change_log = _build_and_capture_export(spark, data_dir).read(
        APPOINTMENT_FACT.change_log
    )
    return change_log.groupBy("appt_id").agg(
        count_if(changes.is_insert()).alias("inserts"),
        count_if(~changes.is_insert()).alias("deletes"),
    )


def pending_bill_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the upserts that merging the billing change log would apply."""
    change_log = read_input(spark, data_dir, BILLING_FACT.change_log).drop(
        "committed_at"
    )
    return changes.get_latest_changes(change_log, BILLING_FACT).filter(
        changes.is_insert()
    )


def merge_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the appointment fact after upserting all pending changes in one batch."""
    warehouse = create_warehouse_with_facts(spark, data_dir, APPOINTMENT_FACT)
    return _merge_pending_changes(warehouse, data_dir, APPOINTMENT_FACT)


def merge_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the billing fact after upserting all pending changes in one batch."""
    return _merge_pending_changes(
        create_warehouse_with_facts(spark, data_dir, BILLING_FACT),
        data_dir,
        BILLING_FACT,
    )


def merge_appointments_resolved_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like :func:`merge_appointments`, but resolve patient and doctor keys for inserted rows."""
    warehouse = create_staged_warehouse(spark, data_dir)
    build.write_star(warehouse, [APPOINTMENT_FACT])
    return _merge_pending_changes(
        warehouse, data_dir, APPOINTMENT_FACT, MergeMode.RESOLVE
    )


def merge_billing_with_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the billing fact with its source, applying deletes and resolving patient keys."""
    warehouse = create_staged_warehouse(spark, data_dir)
    build.write_star(warehouse, [BILLING_FACT])
    return _merge_pending_changes(warehouse, data_dir, BILLING_FACT, MergeMode.MIRROR)


def kpi_views_after_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge pending changes into both facts, publish the KPI views and return a combined report."""
    warehouse = create_staged_warehouse(spark, data_dir)
    build.write_star(warehouse)
    run_for_each(
        spark, lambda fact: _merge_pending_changes(warehouse, data_dir, fact), FACTS
    )
    views.publish_kpis(warehouse)
    return kpis.combined_report(spark.table)


def fact_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report merged fact rows deleted or reassigned to another patient or doctor at the source."""
    warehouse = create_staged_warehouse(spark, data_dir)
    build.write_star(warehouse)

    def merge_and_report_drift(fact: Fact) -> DataFrame:
        change_log = read_input(spark, data_dir, fact.change_log)
        merge_changes(warehouse, fact, change_log, rewrite=False)
        return repair.drift_report(fact, warehouse.read, change_log)

    return union_tables(run_for_each(spark, merge_and_report_drift, FACTS).values())


def refresh_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ids inserted, updated and ignored by each five-minute merge of both change logs."""
    staging = Staging.at(spark, data_dir)
    existing_ids = {
        APPOINTMENT_FACT: staging.cleaned(APPOINTMENTS).select("appt_id").distinct(),
        BILLING_FACT: staging.master_ids(BILLING),
    }
    return union_tables(
        changes.build_run_history(
            read_input(spark, data_dir, fact.change_log), ids, fact
        )
        for fact, ids in existing_ids.items()
    )


def bill_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an audit trail of the bill values that merges overwrite, with validity periods."""
    change_log = read_input(spark, data_dir, BILLING_FACT.change_log)
    return changes.build_version_history(change_log, BILLING_FACT, ScratchSpace(spark))


def _build_and_capture_export(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = create_staged_warehouse(spark, data_dir)
    build.write_clean_appointments(warehouse)
    capture_appointments(warehouse, read_input(spark, data_dir, APPOINTMENTS_RELOAD))
    return warehouse


def _merge_pending_changes(
    warehouse: Warehouse, data_dir: str, fact: Fact, mode: MergeMode = MergeMode.UPSERT
) -> DataFrame:
    pending_changes = read_input(warehouse.spark, data_dir, fact.change_log)
    return merge_changes(warehouse, fact, pending_changes, mode)
