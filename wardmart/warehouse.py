"""Warehouse storage: one root directory for all tables and their streaming checkpoints."""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, trunc

from wardmart.filesystem import exists, find, touch
from wardmart.parallel import run_for_each
from wardmart.plans.changes import APPLIED_CHANGE
from wardmart.plans.loading import ARRIVAL, ARRIVAL_TYPE, with_initial_arrival
from wardmart.plans.staging import Staging
from wardmart.plans.star import STAR_TABLES
from wardmart.policy import DEFAULT_POLICY, Policy
from wardmart.sources.inputs import read_input
from wardmart.sources.schemas import ENTITIES, FACTS, FEEDS, Fact
from wardmart.sources.table import PARTITION_COLUMN, Table, create_empty_df

LOAD_HISTORY = "load_history"
REJECTED_LINES = "rejected_lines"
REVENUE_MOVEMENT = "revenue_movement"
# Metadata columns for running totals: the row key and the key shared by rows recomputed together.
GROUP, SCOPE = "_group", "_scope"

_POLICY = "policy"
_TABLE_KEYS = {
    **{entity.master_table: entity.id for entity in ENTITIES},
    **{name: key for name, (key, _) in STAR_TABLES.items()},
    REVENUE_MOVEMENT: "window_start",
}
_STAGING_TABLES = {feed.table for feed in FEEDS}


def _build_string_columns_ddl(*column_names: str) -> str:
    return ", ".join(f"{name} string" for name in column_names)


def _partition_by_date(fact: Fact, rows: DataFrame) -> DataFrame:
    # Range-partition by date, then key, to spread a skewed date across multiple tasks.
    return (
        rows.repartitionByRange(fact.date, fact.key)
        .withColumn(PARTITION_COLUMN, trunc(fact.date, "month"))
        .sortWithinPartitions(PARTITION_COLUMN, fact.date, fact.key)
    )


_LAYOUTS = {fact.table: partial(_partition_by_date, fact) for fact in FACTS}
# Schemas for tables loaded by appending, so they can be read as empty before the first load.
_INITIALLY_EMPTY_SCHEMAS = {
    **{
        feed.table: f"{_build_string_columns_ddl('file_name', *feed.columns)}, {ARRIVAL} {ARRIVAL_TYPE}"
        for feed in FEEDS
    },
    **{
        entity.error_table: _build_string_columns_ddl(*entity.dirty.columns)
        for entity in ENTITIES
    },
    LOAD_HISTORY: (
        "feed string, file_name string, first_line long, rows_parsed long, rows_rejected long"
    ),
    REJECTED_LINES: "file_name string, line_no long, feed string, line_text string, reason string",
}


class Warehouse:
    """A catalog of the tables stored under ``root``, accessed by name.

    ``staged`` is an optional input directory that already contains the five staged feeds. They
    are read in place as the initial rows of the staging tables and are never modified.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        staged: str | None = None,
        policy: Policy = DEFAULT_POLICY,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.policy = policy
        self.staging = Staging(self.read, policy)
        self.release = ""
        self._staged = staged
        self._tables: dict[str, Table] = {}
        self._released: set[str] = set()

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> Self:
        """Open a warehouse with its stored policy, or the default policy if none is stored."""
        policy_table = cls(spark, root)[_POLICY]
        policy = (
            Policy(**policy_table.read().first().asDict())
            if policy_table.version()
            else DEFAULT_POLICY
        )
        return cls(spark, root, policy=policy)

    def store_policy(self) -> None:
        """Persist the policy so that :meth:`open` can load it."""
        policy_cols = (
            lit(value).alias(name) for name, value in asdict(self.policy).items()
        )
        self[_POLICY].replace(
            self.spark.range(0, 1, numPartitions=1).select(*policy_cols)
        )

    def __getitem__(self, name: str) -> Table:
        if name not in self._tables:
            load_initial_rows = (
                partial(self._initial_rows, name)
                if name in _INITIALLY_EMPTY_SCHEMAS
                else None
            )
            path = f"{self.root}/{name}"
            key = _TABLE_KEYS.get(name, GROUP)
            layout = _LAYOUTS.get(name)
            table = Table(
                self.spark, path, key, load_initial_rows, layout, self._is_released
            )
            self._tables.setdefault(name, table)
        return (
            self._tables[name].within(self.release)
            if self.release
            else self._tables[name]
        )

    def names(self) -> list[str]:
        """Return the names of the tables that have been written to."""
        return [
            path.rpartition("/")[2] for path in find(self.spark, self.root, "[a-z]*")
        ]

    @contextmanager
    def together(self) -> Iterator[Self]:
        """Yield a transactional view of the warehouse that commits atomically when the block ends.

        Uncommitted writes are visible only within the transaction and are never published if the
        job stops before the commit. Nested blocks reuse the enclosing transaction.
        """
        if self.release:
            yield self
            return
        txn = type(self)(self.spark, self.root, self._staged, self.policy)
        txn.release, txn._tables = uuid.uuid4().hex[:16], self._tables
        yield txn
        touch(self.spark, self._release_marker(txn.release))

    def read(self, name: str, partition_filter: Column | None = None) -> DataFrame:
        """Read a table with :meth:`Table.read` and drop the internal metadata columns."""
        return (
            self[name]
            .read(partition_filter)
            .drop(APPLIED_CHANGE, ARRIVAL, GROUP, SCOPE)
        )

    def read_together(self, table_names: Sequence[str]) -> dict[str, DataFrame]:
        """Read a consistent snapshot of several tables, retrying on concurrent commits."""
        while True:
            versions_before = [self[name].version() for name in table_names]
            tables = {name: self.read(name) for name in table_names}
            if versions_before == [self[name].version() for name in table_names]:
                return tables

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite several tables in parallel and return their stored contents."""
        return run_for_each(
            self.spark, lambda name: self[name].replace(tables[name]), tables
        )

    def append_all(self, tables: Mapping[str, DataFrame], label: str = "") -> None:
        """Append to several tables in parallel, at most once per table and label."""
        run_for_each(
            self.spark, lambda name: self[name].append(tables[name], label), tables
        )

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream that writes to this warehouse."""
        return f"{self.root}/_checkpoints/{stream_name}"

    def _release_marker(self, release_id: str) -> str:
        return f"{self.root}/_releases/{release_id}"

    def _is_released(self, release_id: str) -> bool:
        if release_id not in self._released and exists(
            self.spark, self._release_marker(release_id)
        ):
            self._released.add(release_id)
        return release_id in self._released

    def _initial_rows(self, name: str) -> DataFrame:
        if self._staged and name in _STAGING_TABLES:
            staged_df = read_input(self.spark, self._staged, name)
            return with_initial_arrival(
                staged_df.selectExpr("string(NULL) AS file_name", "*")
            )
        return create_empty_df(self.spark, _INITIALLY_EMPTY_SCHEMAS[name])
