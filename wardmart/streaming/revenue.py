"""Track billed revenue added and reversed by the billing change stream."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wardmart.operators.totals import adjust_totals
from wardmart.plans.changes import (
    REFRESH_INTERVAL,
    deduplicate_changes,
    revenue_movement,
)
from wardmart.scratch import ScratchSpace
from wardmart.sources.table import create_empty_df
from wardmart.streaming.batches import start_foreach_batch
from wardmart.warehouse import REVENUE_MOVEMENT, Warehouse

PROCESSED_CHANGES = "revenue_movement_changes"


def start_revenue_movement(
    warehouse: Warehouse,
    billing_changes: DataFrame,
    every: str | None = REFRESH_INTERVAL,
) -> StreamingQuery:
    """Maintain totals per five-minute commit window in the ``revenue_movement`` table.

    Duplicates can arrive arbitrarily late, so a watermark is not sufficient and the query is
    stateless. Digests of processed changes are stored by day, and each batch is deduplicated
    against only the days it contains.
    """
    empty_df = deduplicate_changes(
        create_empty_df(warehouse.spark, billing_changes.schema)
    )
    warehouse[PROCESSED_CHANGES].create(empty_df.schema)
    warehouse[REVENUE_MOVEMENT].create(revenue_movement(empty_df).schema)

    def process_batch(batch_df: DataFrame, _label: str) -> None:
        with warehouse.together() as transaction, ScratchSpace(
            warehouse.spark
        ) as scratch:
            processed = transaction[PROCESSED_CHANGES]
            totals = transaction[REVENUE_MOVEMENT]
            incoming = scratch.pin(deduplicate_changes(batch_df))
            new_changes = incoming.join(
                processed.look_up(incoming, "day"), "digest", "left_anti"
            )
            deltas = revenue_movement(
                processed.append(new_changes.sortWithinPartitions("day"))
            )
            current_totals = totals.read().join(deltas, "window_start", "left_semi")
            totals.patch(adjust_totals(current_totals, ["window_start"], plus=deltas))

    return start_foreach_batch(
        billing_changes, process_batch, warehouse.checkpoint("revenue-movement"), every
    )
