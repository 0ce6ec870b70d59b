"""Register temporary views and keep the KPI views in sync with their source tables."""

from collections.abc import Mapping
from threading import Lock

from pyspark.sql import DataFrame

from wardmart.plans import kpis, privacy, star
from wardmart.plans.staging import Staging
from wardmart.sources.schemas import BILLING, ENTITIES
from wardmart.warehouse import Warehouse

# Session config key identifying the warehouse that backs the KPI views.
_KPI_WAREHOUSE_KEY = "wardmart.kpiWarehouse"
# Two facts can be refreshed concurrently, so the last job to publish must be the last to read.
_publish_lock = Lock()


def publish_views(views: Mapping[str, DataFrame]) -> None:
    """Register DataFrames as temporary views, replacing existing views with the same names."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def publish_cleaned_feeds(staging: Staging) -> list[str]:
    """Publish the cleaned patient and billing feeds as views and return the view names."""
    views = {
        f"clean_{entity.name}_{kind}": staging.cleaned(feed)
        for entity in ENTITIES
        for kind, feed in (("trusted", entity.trusted), ("dirty", entity.dirty))
    }
    publish_views(views)
    return list(views)


def publish_doctor_view(patients: DataFrame) -> None:
    """Publish the restricted patient view for the doctor role."""
    publish_views({privacy.DOCTOR_PATIENT_VIEW: privacy.doctor_patient_view(patients)})


def publish_kpis(warehouse: Warehouse) -> None:
    """Publish the five KPIs as views. Later jobs in the same session keep them up to date."""
    count_once = warehouse.policy.count_once
    with _publish_lock:
        tables = warehouse.read_together(
            [*star.STAR_TABLES, *[BILLING.master_table] * count_once]
        )
        publish_views(kpis.all_kpis(tables.__getitem__, count_once))
        warehouse.spark.conf.set(_KPI_WAREHOUSE_KEY, warehouse.root)


def refresh_kpi_views(warehouse: Warehouse) -> None:
    """Republish the session's KPI views after a change, if this warehouse backs them."""
    if (
        not warehouse.release
        and warehouse.spark.conf.get(_KPI_WAREHOUSE_KEY, None) == warehouse.root
    ):
        publish_kpis(warehouse)
