"""Incrementally refresh a fact table from its change stream."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wardmart.filesystem import escape_glob
from wardmart.jobs.merge import MergeMode, get_outbox_table, plan_merge
from wardmart.jobs.views import refresh_kpi_views
from wardmart.plans.changes import REFRESH_INTERVAL, is_insert
from wardmart.scratch import ScratchSpace
from wardmart.sources.inputs import create_file_stream_reader
from wardmart.sources.schemas import Fact
from wardmart.streaming.batches import start_foreach_batch
from wardmart.streaming.running_kpis import IncrementalKpi
from wardmart.warehouse import Warehouse


def stream_change_log(
    warehouse: Warehouse, fact: Fact, path: str | None = None
) -> DataFrame:
    """Stream a fact's changes from ``path``, by default the completed commits of its own log."""
    schema = fact.change_schema(warehouse.policy.amount_scale)
    # With a glob, the directory need not exist yet. Spark's in-progress output starts with "_".
    path_glob = f"{escape_glob(path or get_outbox_table(warehouse, fact).path)}/[^_.]*"
    return create_file_stream_reader(warehouse.spark).schema(schema).parquet(path_glob)


def start_refresh(
    warehouse: Warehouse,
    fact: Fact,
    changes: DataFrame,
    every: str | None = REFRESH_INTERVAL,
    kpi: IncrementalKpi | None = None,
    resolve_keys: bool = False,
) -> StreamingQuery:
    """Upsert each micro-batch of ``changes`` into the fact table, and keep ``kpi`` in sync.

    Inserted rows have null foreign keys, unless ``resolve_keys`` enables dimension lookups.
    The two facts' refreshes share no tables or checkpoints, so they can run concurrently.
    """
    if kpi:
        kpi.catch_up(warehouse)
    return start_foreach_batch(
        changes,
        lambda batch_df, _label: _refresh_batch(
            warehouse, fact, batch_df, kpi, resolve_keys
        ),
        warehouse.checkpoint(f"refresh-{fact.table}"),
        every,
    )


def _refresh_batch(
    warehouse: Warehouse,
    fact: Fact,
    changes: DataFrame,
    kpi: IncrementalKpi | None,
    resolve_keys: bool,
) -> None:
    """Upsert the latest INSERT seen so far for each ID, writing only the rows that change."""
    table = warehouse[fact.table]
    mode = MergeMode.RESOLVE if resolve_keys else MergeMode.UPSERT
    previous_version = table.version()
    with ScratchSpace(warehouse.spark) as scratch:
        plan = plan_merge(warehouse, fact, changes.filter(is_insert()), mode, scratch)
        if plan.patch.isEmpty():
            return
        table.apply(plan)
        if kpi:
            kpi.follow(warehouse, plan, previous_version, scratch)
    refresh_kpi_views(warehouse)
