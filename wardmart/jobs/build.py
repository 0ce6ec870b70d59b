"""Full warehouse build: landed files to master tables, star schema and KPI views."""

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wardmart.jobs import views
from wardmart.jobs.load import reload_staging
from wardmart.operators.lookup import hint_hash_join_if_fits
from wardmart.operators.numbering import is_numbered
from wardmart.operators.profiles import profile_tables
from wardmart.parallel import run_for_each, run_concurrently
from wardmart.plans import kpis, star
from wardmart.plans.loading import ARRIVAL, with_initial_arrival
from wardmart.policy import DEFAULT_POLICY, Policy
from wardmart.scratch import ScratchSpace
from wardmart.sources.landing import FILE_NAME_PATTERNS
from wardmart.sources.schemas import (
    APPOINTMENT_FACT,
    APPOINTMENTS,
    BILLING,
    BILLING_FACT,
    ENTITIES,
    FACTS,
    FEEDS,
    PATIENTS,
    Entity,
    Fact,
    Feed,
)
from wardmart.warehouse import Warehouse

CLEAN_APPOINTMENTS = "clean_appointments"
ORPHANS = "orphans"

# The amount column summed in the reconciliation report, for each relation that has one.
_AMOUNT_COLUMNS = {
    BILLING.master_table: "net_amount",
    BILLING_FACT.table: "net_amount",
    kpis.REVENUE_BY_DEPT: "net_revenue",
    kpis.PATIENT_UTILIZATION: "lifetime_revenue",
    kpis.INSURANCE_MIX: "total_revenue",
}


def full_build(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    policy: Policy = DEFAULT_POLICY,
    file_patterns: Mapping[str, str] = FILE_NAME_PATTERNS,
) -> Warehouse:
    """Build the whole warehouse in ``output_dir`` from the CSV files in ``landing_dir``.

    All output tables are overwritten in one atomic commit, so readers see either the old or the
    new warehouse, and reruns are idempotent even after an interruption. If no landed file matches
    a feed, an existing warehouse is left unchanged.
    """
    warehouse = Warehouse(spark, output_dir, policy=policy)
    with warehouse.together() as txn:
        if not reload_staging(txn, landing_dir, file_names=file_patterns):
            return Warehouse.open(spark, output_dir)
        run_concurrently(spark, txn.store_policy, lambda: _build_tables(txn))
    _publish_views(warehouse)
    return warehouse


def build_from_staging(warehouse: Warehouse) -> None:
    """Rebuild all tables downstream of staging and publish the views."""
    with warehouse.together() as txn:
        _build_tables(txn)
    _publish_views(warehouse)


def _build_tables(txn: Warehouse) -> None:
    error_tasks = (partial(write_errors, txn, entity) for entity in ENTITIES)
    run_concurrently(
        txn.spark, lambda: build_star(txn, with_masters=True), *error_tasks
    )


def _publish_views(warehouse: Warehouse) -> None:
    views.publish_cleaned_feeds(warehouse.staging)
    views.publish_kpis(warehouse)
    views.publish_doctor_view(warehouse.read(star.DIM_PATIENT))


def build_masters(warehouse: Warehouse) -> None:
    """Publish the four cleaned feeds as views and overwrite the error and master tables."""
    views.publish_cleaned_feeds(warehouse.staging)
    writes = product((write_master, write_errors), ENTITIES)
    run_concurrently(
        warehouse.spark,
        *(partial(write, warehouse, entity) for write, entity in writes),
    )


def write_errors(warehouse: Warehouse, entity: Entity) -> DataFrame:
    """Overwrite an error table with the staged dirty rows that fail validation."""
    label = get_staging_label(warehouse, *entity.feeds)
    return warehouse[entity.error_table].replace(
        warehouse.staging.quarantined(entity), label
    )


def write_master(warehouse: Warehouse, entity: Entity) -> DataFrame:
    """Overwrite a master table with the deduplicated staging records."""
    label = get_staging_label(warehouse, *entity.feeds)
    return warehouse[entity.master_table].replace(
        warehouse.staging.master(entity), label
    )


def write_clean_appointments(warehouse: Warehouse) -> DataFrame:
    """Overwrite the cleaned appointments table."""
    cleaned_df = with_initial_arrival(warehouse.staging.cleaned(APPOINTMENTS))
    label = get_staging_label(warehouse, APPOINTMENTS)
    return warehouse[CLEAN_APPOINTMENTS].replace(cleaned_df, label).drop(ARRIVAL)


def get_staging_label(warehouse: Warehouse, *feeds: Feed) -> str:
    """Return the feeds' current staging table versions as a label, such as ``4-7``.

    Cleaned tables store this label as a high-water mark, so that incremental loads can identify
    unprocessed staging rows.
    """
    return "-".join(str(warehouse[feed.table].version()) for feed in feeds)


def build_star(warehouse: Warehouse, with_masters: bool = False) -> None:
    """Rebuild the dimension and fact tables, validate their keys and write the orphan report.

    This reassigns all surrogate keys, so it commits only once every table is written and validated.
    """
    with warehouse.together() as txn:
        facts = write_star(txn, with_masters=with_masters)
        run_concurrently(
            txn.spark,
            lambda: check_keys(txn),
            lambda: txn[ORPHANS].replace(star.orphans(facts)),
        )
    views.refresh_kpi_views(warehouse)


def write_star(
    warehouse: Warehouse, facts: Sequence[Fact] = FACTS, with_masters: bool = False
) -> dict[Fact, DataFrame]:
    """Atomically overwrite the given fact tables and their dimensions.

    If ``with_masters`` is set, the master tables are rebuilt first.
    """
    with warehouse.together() as txn, ScratchSpace(warehouse.spark) as scratch:

        def materialize_patients() -> DataFrame:
            if with_masters:
                write_master(txn, PATIENTS)
            return write_dim_patient(txn)

        def materialize_bills() -> DataFrame:
            return (
                write_master(txn, BILLING)
                if with_masters
                else _load_bills(txn, scratch)
            )

        patients, doctors, appointments, bills = run_concurrently(
            txn.spark,
            materialize_patients,
            lambda: write_dim_doctor(txn) if APPOINTMENT_FACT in facts else None,
            lambda: (
                write_clean_appointments(txn) if APPOINTMENT_FACT in facts else None
            ),
            lambda: materialize_bills() if BILLING_FACT in facts else None,
        )
        patients = hint_hash_join_if_fits(patients)

        def write_fact(fact: Fact) -> DataFrame:
            if fact == APPOINTMENT_FACT:
                fact_df = star.fact_appointment(
                    appointments, patients, doctors, scratch
                )
            else:
                fact_df = star.fact_billing(bills, patients, scratch)
            return txn[fact.table].replace(fact_df)

        return run_for_each(txn.spark, write_fact, facts)


def _load_bills(warehouse: Warehouse, scratch: ScratchSpace) -> DataFrame:
    """Read the billing master or, if absent, materialize the fact's input columns from staging."""
    if warehouse[BILLING.master_table].version():
        return warehouse.read(BILLING.master_table)
    master = warehouse.staging.master(BILLING)
    return scratch.pin(master.select("bill_id", "patient_id", *BILLING_FACT.updatable))


def write_dim_patient(warehouse: Warehouse) -> DataFrame:
    """Overwrite the patient dimension from the master table, falling back to staging."""
    if warehouse[PATIENTS.master_table].version():
        master = ids = warehouse.read(PATIENTS.master_table)
    else:
        master = warehouse.staging.master(PATIENTS)
        ids = warehouse.staging.master_ids(PATIENTS)
    with ScratchSpace(warehouse.spark) as scratch:
        patients = star.dim_patient(master, star.assign_patient_keys(ids, scratch))
        return warehouse[star.DIM_PATIENT].replace(patients)


def write_dim_doctor(warehouse: Warehouse) -> DataFrame:
    """Overwrite the doctor dimension."""
    with ScratchSpace(warehouse.spark) as scratch:
        doctors = star.dim_doctor(star.extract_doctors(warehouse.staging), scratch)
        return warehouse[star.DIM_DOCTOR].replace(doctors)


def check_keys(warehouse: Warehouse) -> None:
    """Raise unless each star schema table's surrogate keys are unique and contiguous from 1."""

    def check_table(name: str) -> None:
        key, _ = star.STAR_TABLES[name]
        if not is_numbered(warehouse.read(name), key):
            raise ValueError(f"{name}.{key} has gaps or repeats")

    run_for_each(warehouse.spark, check_table, star.STAR_TABLES)


def get_relations(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the relations produced by a full build, keyed by published name."""
    table_names = (
        CLEAN_APPOINTMENTS,
        *(entity.master_table for entity in ENTITIES),
        *star.STAR_TABLES,
    )
    tables = warehouse.read_together(table_names)
    return {
        **{feed.table: warehouse.staging.raw(feed) for feed in FEEDS},
        **{
            f"quarantine_{entity.name}": warehouse.read(entity.error_table)
            for entity in ENTITIES
        },
        **tables,
        **kpis.all_kpis(tables.__getitem__, warehouse.policy.count_once),
    }


def build_reconciliation_report(warehouse: Warehouse) -> DataFrame:
    """Return each relation's row count and, where it has an amount column, the total amount."""
    amounts = {
        name: df.select(
            [col(_AMOUNT_COLUMNS[name]).alias("amount")]
            if name in _AMOUNT_COLUMNS
            else []
        )
        for name, df in get_relations(warehouse).items()
    }
    totals = profile_tables(amounts, F.sum("amount").alias("amount_total"))
    return totals.withColumnRenamed("name", "relation_name")
