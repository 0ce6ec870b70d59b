"""Incremental loads of landed files into a star schema previously built from the staged feeds."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, struct, when

from wardmart.jobs import build, delivery, repair
from wardmart.jobs.merge import capture_appointments
from wardmart.parallel import run_concurrently
from wardmart.plans import kpis, loading, star
from wardmart.queries.starting_points import (
    read_archived_lines,
    create_landing_folder,
    create_staged_warehouse,
)
from wardmart.scratch import ScratchSpace
from wardmart.sources.inputs import read_input
from wardmart.sources.schemas import (
    APPOINTMENT_FACT,
    APPOINTMENTS,
    APPOINTMENTS_RELOAD,
    BILLING,
    BILLING_FACT,
    FEEDS,
    FOLLOWUP_LINES,
    LANDING_LINES,
    PATIENTS,
    Feed,
)
from wardmart.streaming.ingest import deliver, start_ingest
from wardmart.streaming.refresh import start_refresh, stream_change_log
from wardmart.warehouse import Warehouse


def warehouse_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all five feeds into an existing warehouse and return the combined KPI views."""
    deliver(*_build_with_landing_dir(spark, data_dir, build.build_from_staging, FEEDS))
    return kpis.combined_report(spark.table)


def appointment_export_to_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture changes from a new full export and return the refreshed appointment fact table."""
    warehouse = create_staged_warehouse(spark, data_dir)
    _store_appointments(warehouse)
    capture_appointments(warehouse, read_input(spark, data_dir, APPOINTMENTS_RELOAD))
    changes = stream_change_log(warehouse, APPOINTMENT_FACT)
    start_refresh(warehouse, APPOINTMENT_FACT, changes, every=None).awaitTermination()
    return warehouse.read(APPOINTMENT_FACT.table)


def billing_delivery_to_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the landed billing files into the billing fact table and return it."""
    warehouse = _build_and_stage_delivery(spark, data_dir, _store_bills, BILLING.feeds)
    delivery.merge_staged_bills(warehouse)
    return warehouse.read(BILLING_FACT.table)


def appointment_delivery_to_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the landed and follow-up files into the appointment fact table and return it."""
    warehouse = _build_and_stage_delivery(
        spark, data_dir, _store_appointments, [APPOINTMENTS]
    )
    delivery.merge_staged_appointments(warehouse)
    return warehouse.read(APPOINTMENT_FACT.table)


def dim_patient_stable_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge landed patient files into the dimension and label each row NEW, CHANGED or SAME."""
    warehouse = _build_and_stage_delivery(
        spark, data_dir, _store_patients, PATIENTS.feeds
    )
    previous_dim = warehouse.read(star.DIM_PATIENT)
    delivery.merge_staged_patients(warehouse)

    values = struct(*PATIENTS.attributes)
    change_type = (
        when(isnull("was"), "NEW")
        .when(col("was") == values, "SAME")
        .otherwise("CHANGED")
    )
    return (
        warehouse.read(star.DIM_PATIENT)
        .join(
            previous_dim.select("patient_key", values.alias("was")),
            "patient_key",
            "left",
        )
        .select(*previous_dim.columns, change_type.alias("change_type"))
    )


def late_patient_key_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orphaned bills with patient keys backfilled from late-arriving patient records."""
    warehouse = create_staged_warehouse(spark, data_dir)
    run_concurrently(
        spark, lambda: _store_patients(warehouse), lambda: _store_bills(warehouse)
    )
    lines = loading.validate_lines(read_archived_lines(spark, data_dir, PATIENTS.feeds))
    warehouse.append_all(
        {feed.table: loading.records(lines, feed) for feed in PATIENTS.feeds}
    )
    delivery.merge_staged_patients(warehouse)
    return repair.repair_patient_keys(warehouse)


def late_appointment_key_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return appointments left orphaned by a delivery, with keys backfilled from that delivery."""

    def initial_load(warehouse: Warehouse) -> None:
        build.write_star(warehouse, [APPOINTMENT_FACT], with_masters=True)

    warehouse = _build_and_stage_delivery(
        spark, data_dir, initial_load, [*PATIENTS.feeds, APPOINTMENTS]
    )
    run_concurrently(
        spark,
        lambda: delivery.merge_staged_patients(warehouse),
        lambda: delivery.merge_staged_appointments(warehouse),
    )
    return repair.repair_appointment_keys(warehouse)


def _build_and_stage_delivery(
    spark: SparkSession,
    data_dir: str,
    initial_load: Callable[[Warehouse], None],
    feeds: Sequence[Feed],
) -> Warehouse:
    """Build a warehouse with ``initial_load``, then stage the landed files for ``feeds``."""
    warehouse, landing_dir = _build_with_landing_dir(
        spark, data_dir, initial_load, feeds
    )
    start_ingest(warehouse, landing_dir, every=None).awaitTermination()
    return warehouse


def _build_with_landing_dir(
    spark: SparkSession,
    data_dir: str,
    initial_load: Callable[[Warehouse], None],
    feeds: Sequence[Feed],
) -> tuple[Warehouse, str]:
    warehouse = create_staged_warehouse(spark, data_dir)
    archives = (
        [LANDING_LINES, FOLLOWUP_LINES] if APPOINTMENTS in feeds else [LANDING_LINES]
    )
    landing_dir, _ = run_concurrently(
        spark,
        lambda: create_landing_folder(spark, data_dir, feeds, archives),
        lambda: initial_load(warehouse),
    )
    return warehouse, landing_dir


def _store_patients(warehouse: Warehouse) -> None:
    build.write_master(warehouse, PATIENTS)
    build.write_dim_patient(warehouse)


def _store_appointments(warehouse: Warehouse) -> None:
    build.write_star(warehouse, [APPOINTMENT_FACT])


def _store_bills(warehouse: Warehouse) -> None:
    with ScratchSpace(warehouse.spark) as scratch:
        bills, patients = run_concurrently(
            warehouse.spark,
            lambda: build.write_master(warehouse, BILLING),
            lambda: star.assign_patient_keys(
                warehouse.staging.master_ids(PATIENTS), scratch
            ),
        )
        warehouse[BILLING_FACT.table].replace(
            star.fact_billing(bills, patients, scratch)
        )
