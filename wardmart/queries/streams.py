"""Queries that run each streaming job until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession

from wardmart.operators.bags import union_tables
from wardmart.plans.masters import RANK_COLUMNS
from wardmart.plans.star import profile_keys
from wardmart.queries.starting_points import (
    create_empty_warehouse,
    create_warehouse_with_facts,
)
from wardmart.sources.inputs import stream_input
from wardmart.sources.schemas import (
    APPOINTMENT_FACT,
    BILLING,
    BILLING_FACT,
    FACTS,
    PATIENTS,
    Fact,
)
from wardmart.streaming import feeds
from wardmart.streaming.batches import await_all
from wardmart.streaming.refresh import start_refresh
from wardmart.streaming.revenue import start_revenue_movement
from wardmart.streaming.running_kpis import (
    DAILY_OPD_TREND,
    INSURANCE_MIX,
    IncrementalKpi,
)
from wardmart.warehouse import REVENUE_MOVEMENT, Warehouse


def incremental_refresh_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the appointment fact table after applying its change stream."""
    return _run_incremental_refresh(spark, data_dir, APPOINTMENT_FACT).read(
        APPOINTMENT_FACT.table
    )


def incremental_refresh_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the billing fact table after applying its change stream."""
    return _run_incremental_refresh(spark, data_dir, BILLING_FACT).read(
        BILLING_FACT.table
    )


def refresh_both_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh both fact tables concurrently, then profile their keys."""
    warehouse = create_warehouse_with_facts(spark, data_dir, *FACTS)
    refresh_queries = [
        start_refresh(
            warehouse, fact, stream_input(spark, data_dir, fact.change_log), every=None
        )
        for fact in FACTS
    ]
    await_all(refresh_queries)
    return union_tables(
        profile_keys(fact.table, warehouse.read(fact.table)) for fact in FACTS
    )


def refresh_daily_opd_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the daily outpatient trend from the appointment change stream."""
    warehouse = _run_incremental_refresh(
        spark, data_dir, APPOINTMENT_FACT, DAILY_OPD_TREND
    )
    return warehouse.read(DAILY_OPD_TREND.table)


def insurance_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the insurance and self-pay split from the billing change stream."""
    return _run_incremental_refresh(spark, data_dir, BILLING_FACT, INSURANCE_MIX).read(
        INSURANCE_MIX.table
    )


def billing_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and quarantine dirty bills as they arrive; return the running totals per bill date."""
    warehouse = create_empty_warehouse(spark)
    dirty_stream = stream_input(spark, data_dir, BILLING.dirty.table)
    feeds.start_billing_validation(
        warehouse, dirty_stream, every=None
    ).awaitTermination()
    return warehouse.read(feeds.VALIDATION_TOTALS)


def patients_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the patient master from the trusted and dirty streams."""
    warehouse = create_empty_warehouse(spark)
    trusted_stream, dirty_stream = (
        stream_input(spark, data_dir, feed.table) for feed in PATIENTS.feeds
    )
    feeds.start_patients_master(
        warehouse, trusted_stream, dirty_stream, every=None
    ).awaitTermination()
    return warehouse.read(PATIENTS.master_table).drop(*RANK_COLUMNS)


def revenue_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return billed revenue added and removed per five-minute window of the change stream."""
    warehouse = create_empty_warehouse(spark)
    change_stream = stream_input(spark, data_dir, BILLING_FACT.change_log)
    start_revenue_movement(warehouse, change_stream, every=None).awaitTermination()
    return warehouse.read(REVENUE_MOVEMENT)


def _run_incremental_refresh(
    spark: SparkSession, data_dir: str, fact: Fact, kpi: IncrementalKpi | None = None
) -> Warehouse:
    warehouse = create_warehouse_with_facts(spark, data_dir, fact)
    change_stream = stream_input(spark, data_dir, fact.change_log)
    start_refresh(
        warehouse, fact, change_stream, every=None, kpi=kpi
    ).awaitTermination()
    return warehouse
