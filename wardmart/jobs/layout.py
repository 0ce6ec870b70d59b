"""Partition and cluster fact tables by date, so that date-range queries scan few files.

Monthly partitions enable partition pruning. Rows are sorted within each partition, so readers can
use Parquet statistics to skip files and row groups outside the range.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wardmart.parallel import run_for_each
from wardmart.sources.schemas import FACTS, Fact
from wardmart.sources.table import PARTITION_COLUMN
from wardmart.warehouse import Warehouse


def cluster_facts(warehouse: Warehouse, facts: Sequence[Fact] = FACTS) -> None:
    """Rewrite the fact tables clustered by date.

    This also compacts the patches left by refreshes, so it suits a nightly run. Rows retain their
    last-applied-change metadata, and later merges and repairs preserve the layout.
    """
    write_clustered(warehouse, {fact: warehouse[fact.table].read() for fact in facts})


def compact_tables(warehouse: Warehouse) -> None:
    """Compact the patches written by streaming jobs, preserving each table's layout."""
    run_for_each(
        warehouse.spark, lambda name: warehouse[name].compact(), warehouse.names()
    )


def write_clustered(warehouse: Warehouse, facts: Mapping[Fact, DataFrame]) -> None:
    """Overwrite fact tables with the given DataFrames, clustered by date."""
    clustered = {
        fact.table: warehouse[fact.table].layout(df) for fact, df in facts.items()
    }
    warehouse.replace_all(clustered)


def read_date_range(
    warehouse: Warehouse, fact: Fact, start_date: date, end_date: date
) -> DataFrame:
    """Read a fact's current rows in an inclusive date range, whether or not it is clustered."""
    partition_filter = col(PARTITION_COLUMN).between(
        start_date.replace(day=1), end_date
    )
    return warehouse.read(fact.table, partition_filter).filter(
        col(fact.date).between(start_date, end_date)
    )
