"""Streaming jobs that clean the patient and billing feeds."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from wardmart.operators.bags import union_tables
from wardmart.operators.totals import adjust_totals
from wardmart.parallel import run_concurrently
from wardmart.plans import cleansing, masters
from wardmart.plans.changes import REFRESH_INTERVAL, is_insert
from wardmart.plans.quality import validation_totals
from wardmart.plans.staging import Staging
from wardmart.scratch import ScratchSpace
from wardmart.sources.schemas import BILLING, DIRTY_BILLING, PATIENTS
from wardmart.sources.table import create_empty_df
from wardmart.streaming.batches import start_foreach_batch
from wardmart.warehouse import Warehouse

VALIDATED_BILLS = "validated_bills"
VALIDATION_TOTALS = "billing_validation_totals"


def start_billing_validation(
    warehouse: Warehouse, dirty_billing: DataFrame, every: str | None = REFRESH_INTERVAL
) -> StreamingQuery:
    """Route dirty bills to the validated and error tables, and maintain totals per bill date.

    Totals are stored in a table rather than in streaming state, so late rows are always counted.
    """
    scale = warehouse.policy.amount_scale
    totals = warehouse[VALIDATION_TOTALS]
    totals.create(
        validation_totals(
            create_empty_df(warehouse.spark, DIRTY_BILLING.schema), scale
        ).schema
    )

    def update_totals(batch_df: DataFrame, label: str) -> None:
        if totals.label() != label:
            batch_totals = validation_totals(batch_df, scale)
            totals.replace(
                adjust_totals(totals.read(), ["bill_date"], plus=batch_totals), label
            )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        rows_by_table = {
            VALIDATED_BILLS: cleansing.clean(batch_df, DIRTY_BILLING, scale),
            BILLING.error_table: cleansing.quarantine(batch_df, BILLING, scale),
        }
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.append_all(rows_by_table, label),
            lambda: update_totals(batch_df, label),
        )

    return start_foreach_batch(
        dirty_billing, process_batch, warehouse.checkpoint("billing-validation"), every
    )


def start_patients_master(
    warehouse: Warehouse,
    trusted: DataFrame,
    dirty: DataFrame,
    every: str | None = REFRESH_INTERVAL,
) -> StreamingQuery:
    """Upsert both raw feeds into the patient master, and append invalid rows to the error table.

    An incoming record replaces the existing one only if it would take precedence in a full build,
    so the master does not depend on arrival order.
    """
    stream = union_tables(
        df.withColumn("table", lit(feed.table))
        for feed, df in zip(PATIENTS.feeds, (trusted, dirty), strict=True)
    )

    def build_staging(batch_df: DataFrame) -> Staging:
        return Staging(
            lambda name: batch_df.filter(col("table") == name), warehouse.policy
        )

    master = warehouse[PATIENTS.master_table]
    errors = warehouse[PATIENTS.error_table]
    master.create(
        build_staging(create_empty_df(warehouse.spark, stream.schema))
        .master(PATIENTS)
        .schema
    )

    def upsert_master(records: DataFrame) -> None:
        with ScratchSpace(warehouse.spark) as scratch:
            changes = masters.master_changes(master.look_up, records, PATIENTS, scratch)
            master.patch(
                masters.with_rank_columns(changes.filter(is_insert()).drop("action"))
            )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        staging = build_staging(batch_df)
        run_concurrently(
            warehouse.spark,
            lambda: upsert_master(staging.records(PATIENTS)),
            lambda: errors.append(staging.quarantined(PATIENTS), label),
        )

    return start_foreach_batch(
        stream, process_batch, warehouse.checkpoint("patients-master"), every
    )
