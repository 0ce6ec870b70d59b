"""Versioned Parquet tables that stay consistent when a job is interrupted or retried.

Every write creates a new version (see :mod:`wardmart.sources.versions`). A table supports one
writer at a time and any number of readers.
"""

from collections.abc import Callable, Sequence
from copy import copy
from dataclasses import replace
from itertools import takewhile
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, lit
from pyspark.sql.types import LongType, StructType

from wardmart.filesystem import escape_glob, get_folder_size
from wardmart.operators.bags import union_tables
from wardmart.operators.key_sets import build_key_bitmaps, exclude_keys
from wardmart.operators.lookup import build_prefilter
from wardmart.operators.ranking import first_per_key
from wardmart.operators.upsert import (
    REMOVED,
    Upsert,
    apply_patch,
    drop_removed_rows,
    upsert,
)
from wardmart.parallel import run_concurrently
from wardmart.scratch import ScratchSpace
from wardmart.sources.versions import (
    APPEND,
    FULL,
    PAGE_SIZE,
    PATCH,
    VersionHistory,
    Version,
)

# Recent patches or appends are compacted once a read would open more directories than this.
MAX_VERSIONS = 48
# Optional partition column for full overwrites. It is dropped on read.
PARTITION_COLUMN = "period"
# Spark broadcasts patch keys directly for patches up to roughly this size.
SMALL_PATCH_BYTES = 4_000_000
# Keys of larger patches are broadcast as bitmaps of up to this many words, enough for any patch
# to a 256-million-row table. Above this limit, the table is shuffled.
MAX_BROADCAST_WORDS = 4_000_000

_KEYS_ABOVE_PREFIX = "keys_above_"
_SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class Table:
    """A versioned Parquet table.

    ``key`` is the unique column that patches are joined on. ``initial`` supplies the rows before
    the first full version, such as an existing table read in place. ``layout`` arranges rows for
    writing and adds ``PARTITION_COLUMN``. ``is_released`` checks whether a release is committed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str | None = None,
        initial: Callable[[], DataFrame] | None = None,
        layout: Callable[[DataFrame], DataFrame] | None = None,
        is_released: Callable[[str], bool] = lambda _: False,
    ):
        self.spark = spark
        self.path = path
        self.key = key
        self.layout = layout
        self._initial = initial
        self._history = VersionHistory(
            spark, path, lambda release: not release or is_released(release)
        )
        self._release = ""
        self._schemas: dict[int, StructType] = {}
        self._packable: dict[Version, bool] = {}

    def within(self, release: str) -> Self:
        """Return a table handle that writes under ``release`` and sees its uncommitted writes."""
        scoped = copy(self)
        is_visible = self._history.counts
        scoped._release = release
        scoped._history = replace(
            self._history, counts=lambda r: r == release or is_visible(r)
        )
        return scoped

    def read(self, partition_filter: Column | None = None) -> DataFrame:
        """Return a snapshot of the current rows, unaffected by later writes.

        ``partition_filter`` is a predicate on ``PARTITION_COLUMN`` used for partition pruning.
        """
        live = self._history.live()
        rows, *patches = self._layers(live, partition_filter)
        if not patches or not self._has_packable_keys(live, *patches):
            return self._patched(rows, *patches)
        unchanged = exclude_keys(
            rows, broadcast(build_key_bitmaps(*patches, self.key)), self.key
        )
        patched = drop_removed_rows(self._newest(*patches).drop("_version"))
        return unchanged.unionByName(patched, allowMissingColumns=True)

    def look_up(self, wanted: DataFrame, column: str) -> DataFrame:
        """Return the current rows whose ``column`` may be in ``wanted`` (false positives allowed).

        Rows are filtered before patches are applied, so a patch must never change ``column``.
        """
        return self._patched(
            *map(build_prefilter(wanted, column), self._layers(self._history.live()))
        )

    def plan_upsert(
        self,
        changes: DataFrame,
        match_on: str,
        overwrite: Sequence[str],
        scratch: ScratchSpace,
        only_if: Column | None = None,
    ) -> Upsert:
        """Plan an :func:`upsert` of ``changes`` into this table, to be passed to :meth:`apply`."""
        required_columns = {*self.read().columns, *overwrite, REMOVED}
        changes, highest_key = run_concurrently(
            self.spark,
            lambda: scratch.pin(
                changes.select([c for c in changes.columns if c in required_columns])
            ),
            self._highest_key,
        )
        return upsert(
            self.look_up(changes, match_on),
            changes,
            match_on=match_on,
            overwrite=overwrite,
            key=self.key,
            highest_key=highest_key,
            scratch=scratch,
            only_if=only_if,
        )

    def apply(self, plan: Upsert, rewrite: bool = False) -> None:
        """Write a planned upsert. Its label lets the next one skip a full scan for the max key."""
        self.patch(plan.patch, rewrite, f"{_KEYS_ABOVE_PREFIX}{plan.highest_key}")

    def added_after(self, version_number: int) -> DataFrame:
        """Return the current rows added by overwrites or appends after ``version_number``."""
        newer = [
            v
            for v in self._history.after(version_number)
            if v.kind != PATCH and v.first == v.number
        ]
        last_full = max((v.number for v in newer if v.kind == FULL), default=0)
        newer = [version for version in newer if version.number >= last_full]
        return self._load(newer) if newer else self.read().limit(0)

    def only_grew_after(self, version_number: int) -> bool:
        """Return whether every write after ``version_number`` was an append."""
        return all(
            version.kind == APPEND for version in self._history.after(version_number)
        )

    def create(self, schema: StructType) -> None:
        """Create an empty table if no version exists yet."""
        if not self.version():
            self.replace(create_empty_df(self.spark, schema))

    def replace(self, rows: DataFrame, label: str = "") -> DataFrame:
        """Overwrite the table with ``rows`` and return the written rows."""
        return self._load([self._write(rows, FULL, label)])

    def append(self, rows: DataFrame, label: str = "") -> DataFrame:
        """Append ``rows`` unless a recent write has the same label, and return the written rows."""
        recent = self._history.after(self.version() - PAGE_SIZE) if label else []
        existing = [version for version in recent if version.label == label][:1]
        written_df = self._load(existing or [self._write(rows, APPEND, label)])
        self._combine_recent()
        return written_df

    def patch(self, patch: DataFrame, rewrite: bool = False, label: str = "") -> None:
        """Apply a patch (see :func:`apply_patch`), writing only its rows unless ``rewrite``."""
        if rewrite:
            self._rewrite(apply_patch(self.read(), patch, self.key), label)
            return
        is_removed = col(REMOVED) if REMOVED in patch.columns else lit(False)
        versioned = patch.withColumns(
            {REMOVED: is_removed, "_version": lit(self.version() + 1)}
        )
        self._write(versioned, PATCH, label)
        self._combine_recent()

    def compact(self) -> None:
        """Merge any patches by rewriting the table. Writes never trigger this automatically."""
        if any(version.kind == PATCH for version in self._history.live()):
            self._rewrite(self.read(), self.label())

    def versions(self) -> list[Version]:
        """Return all committed versions, oldest first."""
        return self._history.after(0)

    def version(self) -> int:
        """Return the latest committed version number, or 0 if there is none."""
        return max((version.number for version in self._history.live()), default=0)

    def label(self) -> str:
        """Return the label of the latest committed version, or an empty string."""
        live = self._history.live()
        return live[-1].label if live else ""

    def superseded(self) -> list[str]:
        """Return the paths of superseded versions, which no new reader will open."""
        live = self._history.live()
        return [version.path for version in self.versions() if version not in live]

    def _highest_key(self) -> int:
        live, lower_bound = self._history.live(), 0
        if live and live[-1].label.startswith(_KEYS_ABOVE_PREFIX):
            layers, lower_bound = [self._load(live[-1:])], int(
                live[-1].label.removeprefix(_KEYS_ABOVE_PREFIX)
            )
        else:
            layers = self._layers(live)
        keys = union_tables(layer.select(self.key) for layer in layers)
        return max(lower_bound, keys.agg(F.max(self.key)).first()[0] or 0)

    def _rewrite(self, rows: DataFrame, label: str) -> None:
        oldest = self._history.live()[:1]
        is_partitioned = (
            self.layout and oldest and PARTITION_COLUMN in self._schema(oldest[0]).names
        )
        self.replace(self.layout(rows) if is_partitioned else rows, label)

    def _combine_recent(self) -> None:
        """Compact recent versions of the same kind once ``MAX_VERSIONS`` is exceeded.

        To limit write amplification, a previously compacted version is included only if the range
        it covers is no longer than the range from it to the latest version.
        """
        live = self._history.live()
        if len(live) <= MAX_VERSIONS:
            return
        latest = live[-1]

        def is_compactable(v: Version) -> bool:
            return (
                v.kind == latest.kind and v.number - v.first <= latest.number - v.number
            )

        candidates = list(takewhile(is_compactable, reversed(live)))[::-1]
        if candidates[1:]:
            rows = self._load(candidates)
            rows = self._newest(rows) if latest.kind == PATCH else rows
            self._write(rows, latest.kind, latest.label, candidates[0].first)

    def _layers(
        self, live: list[Version], partition_filter: Column | None = None
    ) -> list[DataFrame]:
        """Return the base rows, followed by the patch rows if there are any patches."""
        base_versions = [version for version in live if version.kind != PATCH]
        patches = [version for version in live if version.kind == PATCH]

        has_full_version = live and live[0].kind == FULL
        base_dfs = [self._initial()] if self._initial and not has_full_version else []
        base_dfs += (
            [self._load(base_versions, partition_filter)] if base_versions else []
        )
        if not base_dfs:
            raise FileNotFoundError(f"table {self.path} has not been written yet")
        return (
            [union_tables(base_dfs), self._load(patches)]
            if patches
            else [union_tables(base_dfs)]
        )

    def _patched(self, rows: DataFrame, patches: DataFrame | None = None) -> DataFrame:
        if patches is None:
            return rows
        return apply_patch(rows, self._newest(patches).drop("_version"), self.key)

    def _has_packable_keys(self, live: list[Version], patches: DataFrame) -> bool:
        """Return whether the patches are large but broadcastable via :func:`build_key_bitmaps`."""
        if live[-1] not in self._packable:
            sizes = (
                get_folder_size(self.spark, v.path) for v in live if v.kind == PATCH
            )
            self._packable[live[-1]] = (
                patches.schema[self.key].dataType == LongType()
                and sum(sizes) > SMALL_PATCH_BYTES
                and build_key_bitmaps(patches, self.key).count() <= MAX_BROADCAST_WORDS
            )
        return self._packable[live[-1]]

    def _newest(self, patches: DataFrame) -> DataFrame:
        return first_per_key(patches, [self.key], [desc("_version")])

    def _write(
        self, rows: DataFrame, kind: str, label: str, first: int | None = None
    ) -> Version:
        version = self._history.next(kind, label, self._release, first)
        partition_by = PARTITION_COLUMN if PARTITION_COLUMN in rows.columns else None
        rows.write.option(_SUCCESS_MARKER_SETTING, True).parquet(
            version.path, partitionBy=partition_by
        )
        self._schemas[version.number] = rows.schema
        return version

    def _schema(self, version: Version) -> StructType:
        if version.number not in self._schemas:
            df = self.spark.read.parquet(escape_glob(version.path))
            self._schemas[version.number] = df.schema
        return self._schemas[version.number]

    def _load(
        self, versions: Sequence[Version], partition_filter: Column | None = None
    ) -> DataFrame:
        schema = self._schema(versions[-1])
        rows = self.spark.read.schema(schema).parquet(
            *(escape_glob(v.path) for v in versions)
        )
        if PARTITION_COLUMN not in schema.names:
            return rows
        return (
            rows if partition_filter is None else rows.filter(partition_filter)
        ).drop(PARTITION_COLUMN)


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it launches no tasks."""
    return spark.createDataFrame([], schema).limit(0)
