"""Incremental, exactly-once ingestion of landing CSV files into the staging tables."""

import hashlib
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wardmart.jobs.delivery import merge_staged_feeds
from wardmart.jobs.load import append_to_staging
from wardmart.jobs.merge import MergeMode
from wardmart.plans.changes import REFRESH_INTERVAL
from wardmart.plans.loading import load_report
from wardmart.sources.landing import FILE_NAME_PATTERNS, stream_lines
from wardmart.streaming.batches import start_foreach_batch
from wardmart.warehouse import LOAD_HISTORY, Warehouse


def start_ingest(
    warehouse: Warehouse,
    landing_dir: str,
    every: str | None = REFRESH_INTERVAL,
    files_per_batch: int | None = None,
    file_names: Mapping[str, str] = FILE_NAME_PATTERNS,
) -> StreamingQuery:
    """Watch a landing directory and append each new file's records to its feed's staging table.

    Producers must move complete files into the directory, because each file is read only once, when
    first seen. A file name already loaded for the feed, from any directory, is skipped. Changing
    ``file_names`` rescans the directory, so previously unmatched files can then be loaded.
    """
    source_config = repr((landing_dir.rstrip("/"), sorted(file_names.items())))
    source_id = hashlib.sha256(source_config.encode()).hexdigest()[:16]
    return start_foreach_batch(
        stream_lines(warehouse.spark, landing_dir, files_per_batch, file_names),
        partial(append_to_staging, warehouse),
        warehouse.checkpoint(f"ingest-{source_id}"),
        every,
    )


def ingest_pending(
    warehouse: Warehouse,
    landing_dir: str,
    file_names: Mapping[str, str] = FILE_NAME_PATTERNS,
) -> DataFrame:
    """Ingest files that arrived since the last run, and return the cumulative load report."""
    start_ingest(
        warehouse, landing_dir, every=None, file_names=file_names
    ).awaitTermination()
    return load_report(warehouse.read(LOAD_HISTORY))


def deliver(
    warehouse: Warehouse,
    landing_dir: str,
    mode: MergeMode = MergeMode.UPSERT,
    file_names: Mapping[str, str] = FILE_NAME_PATTERNS,
) -> DataFrame:
    """Merge new files from all feeds into the existing warehouse, and return the load report.

    Preserves existing keys, resolves new and orphaned rows, and refreshes published KPI views. This
    is idempotent: redelivering files is a no-op, and retrying after an interruption gives the same
    result.
    """
    report = ingest_pending(warehouse, landing_dir, file_names)
    merge_staged_feeds(warehouse, mode)
    return report
