"""Streaming tests for late data, duplicates, arbitrary micro-batch boundaries and restarts."""

from collections import Counter
from datetime import date, datetime
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.helpers import (
    make_appointment_change,
    collect_multiset,
    make_bill_change,
    connect_duckdb,
    make_dataframe,
    collect_sorted_rows,
    interrupt_next_write,
    write_parquet,
)
from wardmart import Warehouse
from wardmart.jobs.layout import cluster_facts
from wardmart.jobs.merge import merge_changes
from wardmart.operators.numbering import is_numbered
from wardmart.queries import masters_sql, streams_sql
from wardmart.queries.starting_points import create_warehouse_with_facts
from wardmart.sources.inputs import stream_input
from wardmart.sources.schemas import (
    APPOINTMENT_FACT,
    BILLING_FACT,
    INPUT_SCHEMAS,
    PATIENTS,
)
from wardmart.streaming import feeds
from wardmart.streaming.refresh import start_refresh
from wardmart.streaming.revenue import start_revenue_movement
from wardmart.streaming.running_kpis import INCREMENTAL_KPIS
from wardmart.warehouse import GROUP


class StreamingInputFolder:
    """A folder of input tables that grow by one file at a time."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.numbers = count()

    def add(self, name, rows):
        file = self.folder / f"{name}.parquet" / f"{next(self.numbers)}.parquet"
        write_parquet(file, rows, INPUT_SCHEMAS[name])

    def add_third(self, tables_dir, name, chunk_index):
        self.add(
            name,
            pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()[chunk_index::3],
        )

    def stream(self, name):
        return stream_input(self.spark, str(self.folder), name, files_per_batch=1)


@pytest.fixture
def arrivals(spark, tmp_path):
    return StreamingInputFolder(spark, tmp_path / "arrivals")


@pytest.fixture
def expected(awkward_tables):
    with connect_duckdb(awkward_tables) as connection:
        yield lambda sql: Counter(connection.sql(sql).fetchall())


@pytest.fixture
def run_with_a_stop(arrivals, awkward_tables, monkeypatch):
    """Stream the input in three chunks, injecting a failure in the second and then restarting."""

    def run(start_query, warehouse, input_tables, dies_at):
        def process_chunk(chunk_index):
            for name in input_tables:
                arrivals.add_third(awkward_tables, name, chunk_index)
            reopened = Warehouse(warehouse.spark, warehouse.root)
            start_query(
                reopened, *map(arrivals.stream, input_tables), every=None
            ).awaitTermination()

        process_chunk(0)
        interrupt_next_write(monkeypatch, dies_at)
        with pytest.raises(StreamingQueryException, match="Stopped"):
            process_chunk(1)
        process_chunk(2)

    return run


def refresh(warehouse, fact, arrivals, *changes):
    if changes:
        arrivals.add(fact.change_log, changes)
    stream = arrivals.stream(fact.change_log)
    start_refresh(
        warehouse, fact, stream, every=None, kpi=INCREMENTAL_KPIS[fact]
    ).awaitTermination()


@pytest.mark.parametrize(
    ("fact", "dies_at", "fact_sql", "kpi_sql"),
    [
        (
            APPOINTMENT_FACT,
            "kpi_daily_opd_trend_totals",
            streams_sql.INCREMENTAL_REFRESH_APPOINTMENTS,
            streams_sql.DAILY_OPD_TREND,
        ),
        (
            BILLING_FACT,
            "fact_billing",
            streams_sql.INCREMENTAL_REFRESH_BILLING,
            streams_sql.INSURANCE_MIX,
        ),
    ],
    ids=["appointments", "billing"],
)
def test_refresh_and_kpi_are_independent_of_batching_and_restarts(
    spark, awkward_tables, run_with_a_stop, expected, fact, dies_at, fact_sql, kpi_sql
):
    def start_query(reopened, changes, every):
        return start_refresh(reopened, fact, changes, every, INCREMENTAL_KPIS[fact])

    warehouse = create_warehouse_with_facts(spark, awkward_tables, fact)
    initial_keys = collect_multiset(warehouse.read(fact.table), fact.key, fact.id)
    run_with_a_stop(start_query, warehouse, [fact.change_log], dies_at)

    result_df = warehouse.read(fact.table)
    assert collect_multiset(result_df.drop(fact.key)) == expected(
        f"SELECT * EXCLUDE {fact.key} FROM ({fact_sql})"
    )
    assert initial_keys <= collect_multiset(result_df, fact.key, fact.id)
    assert is_numbered(result_df, fact.key)
    assert collect_multiset(warehouse.read(INCREMENTAL_KPIS[fact].table)) == expected(
        kpi_sql
    )


def test_late_and_duplicate_changes_are_noops_after_clustering(hospital, arrivals):
    latest_change = make_bill_change(9, "INSERT", "B1", None, payment_mode="INSURANCE")
    refresh(hospital, BILLING_FACT, arrivals, latest_change)
    cluster_facts(hospital, [BILLING_FACT])
    version = hospital["fact_billing"].version()

    stale_change = make_bill_change(8, "INSERT", "B1", 77)
    delete_change = make_bill_change(10, "DELETE", "B1")
    refresh(
        hospital, BILLING_FACT, arrivals, stale_change, latest_change, delete_change
    )
    refresh(hospital, BILLING_FACT, arrivals)
    assert hospital["fact_billing"].version() == version
    assert collect_sorted_rows(hospital.read("kpi_insurance_mix")) == [
        ("INSURANCE", 1, None, None),
        ("SELF_PAY", 3, 50, 100.0),
    ]


def test_merge_and_refresh_do_not_overwrite_each_other_with_stale_changes(
    spark, hospital, arrivals
):
    def merge(*changes):
        merge_changes(
            hospital,
            BILLING_FACT,
            make_dataframe(spark, changes, BILLING_FACT.change_schema()),
        )

    merge(make_bill_change(9, "INSERT", "B1", 900))
    older = make_bill_change(5, "INSERT", "B1", 500)
    newer = make_bill_change(9, "INSERT", "B2", 900)
    refresh(hospital, BILLING_FACT, arrivals, older, newer)
    merge(make_bill_change(5, "INSERT", "B2", 500))
    net_amounts = dict(
        collect_sorted_rows(hospital.read("fact_billing"), "bill_id", "net_amount")
    )
    assert net_amounts["B1"] == net_amounts["B2"] == 900


def test_trend_drops_empty_dates_and_skips_unchanged_dates(hospital, arrivals):
    rescheduled, booked = (
        make_appointment_change(1, "INSERT", *row) for row in (("A1", 6), ("A9", 9))
    )
    refresh(hospital, APPOINTMENT_FACT, arrivals, rescheduled, booked)
    assert collect_sorted_rows(hospital.read("kpi_daily_opd_trend")) == [
        (date(2026, 1, 6), 4, 2, 2.0),
        (date(2026, 1, 9), 1, 0, None),
        (None, 1, 0, None),
    ]
    for table in ("kpi_daily_opd_trend", "kpi_daily_opd_trend_totals"):
        written = pq.read_table(
            hospital[table].versions()[-1].path.removeprefix("file:")
        )
        assert all('"appt_date"' in group for group in written[GROUP].to_pylist())


def test_billing_validation_writes_each_row_exactly_once(
    warehouse, run_with_a_stop, expected
):
    start_query = feeds.start_billing_validation
    run_with_a_stop(
        start_query, warehouse, ["stg_billing_dirty"], dies_at="billing_error"
    )
    assert collect_multiset(warehouse.read(feeds.VALIDATION_TOTALS)) == expected(
        streams_sql.BILLING_VALIDATION
    )
    assert collect_multiset(warehouse.read(feeds.VALIDATED_BILLS)) == expected(
        masters_sql.CLEAN_BILLING_DIRTY
    )
    assert collect_multiset(warehouse.read("billing_error")) == expected(
        masters_sql.QUARANTINE_BILLING
    )


def test_streaming_master_matches_batch_master(warehouse, run_with_a_stop, expected):
    input_tables = [feed.table for feed in PATIENTS.feeds]
    run_with_a_stop(
        feeds.start_patients_master, warehouse, input_tables, dies_at="patients_master"
    )
    assert collect_multiset(warehouse.read("patients_master")) == expected(
        masters_sql.PATIENTS_MASTER
    )
    assert collect_multiset(warehouse.read("patients_error")) == expected(
        masters_sql.QUARANTINE_PATIENTS
    )


def test_revenue_movement_recovers_after_failure(warehouse, run_with_a_stop, expected):
    run_with_a_stop(
        start_revenue_movement, warehouse, ["billing_changes"], "revenue_movement"
    )
    assert collect_multiset(warehouse.read("revenue_movement")) == expected(
        streams_sql.REVENUE_MOVEMENT
    )


def test_revenue_movement_deduplicates_only_exact_redeliveries(warehouse, arrivals):
    amendment = [
        make_bill_change(1, "DELETE", "B1", 10, 4),
        make_bill_change(1, "INSERT", "B1", 25, 4),
    ]
    arrivals.add(
        "billing_changes", [*amendment, make_bill_change(2, "INSERT", "B2", None, 5)]
    )
    arrivals.add("billing_changes", [*amendment, amendment[1] | {"insurer_name": ""}])
    start_revenue_movement(
        warehouse, arrivals.stream("billing_changes"), None
    ).awaitTermination()
    assert collect_sorted_rows(warehouse.read("revenue_movement")) == [
        (datetime(2026, 1, 1, 8, 0), 2, 1, 50, 10, 40),
        (datetime(2026, 1, 1, 8, 5), 1, 0, 0, 0, 0),
    ]
    assert not Path(warehouse.checkpoint("revenue-movement"), "state").exists()
