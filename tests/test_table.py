"""Tests for versioned tables and scratch space."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tests.helpers import (
    Stopped,
    make_dataframe,
    collect_sorted_rows,
    interrupt_next_write,
)
from wardmart import Warehouse
from wardmart.operators.upsert import REMOVED
from wardmart.scratch import ScratchSpace, new_temp_path
from wardmart.sources import table as table_module
from wardmart.sources import versions
from wardmart.sources.table import Table

SCHEMA = "id long, value string"


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "odd [name] é" / "numbers"), key="id")


def test_reading_unwritten_table_raises(table):
    with pytest.raises(FileNotFoundError, match="numbers"):
        table.read()


def test_replace_overwrites_rows_with_snapshot_isolation(spark, table):
    snapshot_df = table.replace(make_dataframe(spark, [(1, "old")], SCHEMA))
    table.replace(snapshot_df.replace("old", "new"))
    assert collect_sorted_rows(Table(spark, table.path).read()) == [(1, "new")]
    assert collect_sorted_rows(snapshot_df) == [(1, "old")]
    assert [Path(folder).name for folder in table.superseded()] == ["00000001-full"]


def test_uncommitted_write_is_invisible_and_does_not_block_later_writes(
    spark, table, monkeypatch
):
    table.replace(make_dataframe(spark, [(1, "old")], SCHEMA))
    interrupt_next_write(monkeypatch, "numbers")
    with pytest.raises(Stopped):
        table.replace(make_dataframe(spark, [(1, "lost")], SCHEMA))
    assert collect_sorted_rows(table.read()) == [(1, "old")]
    table.replace(make_dataframe(spark, [(1, "new")], SCHEMA))
    assert collect_sorted_rows(table.read()) == [(1, "new")]


def test_append_keeps_initial_rows_and_is_idempotent_per_label(spark, tmp_path):
    table = Table(
        spark,
        str(tmp_path),
        initial=lambda: make_dataframe(spark, [(0, "initial")], SCHEMA),
    )
    for label in ("a", "b", "a"):
        table.append(make_dataframe(spark, [(1, label)], SCHEMA), label)
    assert collect_sorted_rows(table.read()) == [(0, "initial"), (1, "a"), (1, "b")]
    assert collect_sorted_rows(table.added_after(1)) == [(1, "b")]
    assert collect_sorted_rows(table.added_after(2)) == []


def test_reads_and_listings_stay_bounded_with_many_versions(spark, table, monkeypatch):
    monkeypatch.setattr(table_module, "MAX_VERSIONS", 4)
    monkeypatch.setattr(versions, "PAGE_SIZE", 4)
    for batch_id in range(20):
        if batch_id == 9:
            midpoint_version = table.version()
        table.append(
            make_dataframe(spark, [(batch_id, "x")], SCHEMA), f"batch-{batch_id}"
        )
    table.append(make_dataframe(spark, [(19, "again")], SCHEMA), "batch-19")

    original_find = versions.find
    listed_folders = set()

    def find_spy(spark, folder, pattern):
        listed_folders.add(folder)
        return original_find(spark, folder, pattern)

    monkeypatch.setattr(versions, "find", find_spy)
    reader = Table(spark, table.path)
    assert collect_sorted_rows(reader.read()) == [
        (batch_id, "x") for batch_id in range(20)
    ]
    assert len({file.rpartition("/")[0] for file in reader.read().inputFiles()}) <= 4
    assert (
        len(listed_folders - {table.path})
        <= 3
        < 6
        < len(list(Path(table.path).iterdir()))
    )
    assert reader.label() == "batch-19"
    assert collect_sorted_rows(reader.added_after(midpoint_version)) == [
        (batch_id, "x") for batch_id in range(9, 20)
    ]


def test_latest_patch_takes_precedence_and_only_compaction_rewrites_table(
    spark, table, monkeypatch
):
    def patch(*rows):
        table.patch(make_dataframe(spark, rows, f"{SCHEMA}, {REMOVED} boolean"))

    monkeypatch.setattr(table_module, "MAX_VERSIONS", 2)
    table.replace(make_dataframe(spark, [(1, "a"), (2, "b"), (3, "c")], SCHEMA))
    patch((1, "first", False), (2, None, True), (4, "added", False))
    patch((1, None, False), (2, "back", False), (4, None, True))
    assert collect_sorted_rows(table.read()) == [(1, None), (2, "back"), (3, "c")]
    patch((3, None, True))
    assert collect_sorted_rows(table.read()) == [(1, None), (2, "back")]
    assert [version.kind for version in table.versions()].count("full") == 1
    table.compact()
    assert collect_sorted_rows(table.read()) == [(1, None), (2, "back")]
    assert table.superseded() == [version.path for version in table.versions()[:-1]]


def test_multi_table_transaction_is_atomic(spark, warehouse):
    def write_tables(value):
        for name in ("one", "other"):
            txn[name].replace(make_dataframe(spark, [(1, value)], SCHEMA))

    def read_values(reader):
        return [
            df.first().value for df in reader.read_together(["one", "other"]).values()
        ]

    with warehouse.together() as txn:
        write_tables("old")
    with pytest.raises(Stopped), warehouse.together() as txn:
        write_tables("lost")
        raise Stopped
    with warehouse.together() as txn:
        write_tables("new")
        assert (read_values(txn), read_values(warehouse)) == (
            ["new", "new"],
            ["old", "old"],
        )
    assert read_values(Warehouse(spark, warehouse.root)) == ["new", "new"]


def test_scratch_space_cleans_up_only_its_own_folder(spark):
    retained_df = ScratchSpace(spark).pin(spark.range(3))
    with ScratchSpace(spark) as scratch:
        file = Path(urlparse(scratch.pin(spark.range(3)).inputFiles()[0]).path)
        assert file.exists()
    assert not file.exists()
    assert retained_df.count() == 3


def test_temp_path_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    configured_session = make_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert new_temp_path(configured_session, "x").startswith(
        "hdfs:///shared/wardmart-x-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_temp_path(make_cluster_session({}), "x")
