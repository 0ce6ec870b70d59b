"""Load CSV files from the landing zone into the staging tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from wardmart.plans import loading
from wardmart.scratch import ScratchSpace
from wardmart.sources.landing import (
    FILE_NAME_PATTERNS,
    UNMATCHED_FEED,
    number_lines,
    read_lines,
)
from wardmart.sources.schemas import FEEDS, Feed
from wardmart.warehouse import LOAD_HISTORY, REJECTED_LINES, Warehouse


def reload_staging(
    warehouse: Warehouse,
    landing_dir: str,
    feeds: Sequence[Feed] = FEEDS,
    file_names: Mapping[str, str] = FILE_NAME_PATTERNS,
) -> bool:
    """Fully reload the staging tables, rejected lines and load history from the landing zone.

    A folder with no files matching a feed is treated as a mistake and never overwrites an earlier
    load. Returns whether the tables were replaced.
    """
    with ScratchSpace(warehouse.spark) as scratch:
        validated = loading.validate_lines(
            read_lines(warehouse.spark, landing_dir, file_names)
        )
        lines, matched_feeds = number_lines(validated, scratch)
        if not matched_feeds and warehouse[LOAD_HISTORY].version():
            return False
        history = {LOAD_HISTORY: loading.load_history(lines)}
        warehouse.replace_all(_route_lines_to_tables(lines, feeds) | history)
    return True


def append_to_staging(
    warehouse: Warehouse, landed_lines: DataFrame, label: str
) -> None:
    """Append the given lines to staging, skipping files already in the load history.

    The history is committed atomically with the rows, so the load is idempotent.
    """
    with warehouse.together() as txn, ScratchSpace(warehouse.spark) as scratch:
        loaded_files = txn.read(LOAD_HISTORY)
        lines, feeds = number_lines(
            loading.validate_lines(landed_lines), scratch, skip=loaded_files
        )
        history = {LOAD_HISTORY: loading.load_history(lines)}
        txn.append_all(_route_lines_to_tables(lines, feeds) | history, label)


def _route_lines_to_tables(
    lines: DataFrame, feeds: Sequence[Feed]
) -> dict[str, DataFrame]:
    staged = {feed.table: loading.records(lines, feed) for feed in feeds}
    return staged | {
        REJECTED_LINES: loading.rejected_lines(
            lines.filter(lines.feed != UNMATCHED_FEED)
        )
    }
