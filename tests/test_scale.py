"""Scalability tests for query plans and file layouts, using small skewed tables."""

import re
from collections import Counter
from datetime import date
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name, spark_partition_id

from tests.helpers import (
    collect_multiset,
    run_with_shuffle_loss,
    connect_duckdb,
    make_dataframe,
    nulls_last,
    collect_sorted_rows,
)
from wardmart.jobs import layout
from wardmart.operators import lookup
from wardmart.operators.follow_ups import without_follow_up
from wardmart.operators.numbering import number_rows
from wardmart.operators.pairing import RIGHT_ROWS_PER_SHARD, sharded_join
from wardmart.plans.quality import repeated_ids
from wardmart.plans.staging import Staging
from wardmart.plans.star import with_patient_key
from wardmart.queries import appointments, kpis, masters, star, star_sql
from wardmart.sources import table as tables
from wardmart.sources.schemas import BILLING_FACT, INPUT_SCHEMAS

ROW_COUNT = 90_000


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df):
    df.collect()
    return get_executed_plan(df).partition("== Initial Plan ==")[0]


@pytest.fixture
def skewed(spark, scratch, as_if_large, configure):
    """Lower the AQE skew thresholds and return visits where one patient has a third of the rows."""
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10kb",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10kb",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )
    visits_df = spark.range(0, ROW_COUNT, numPartitions=12).selectExpr(
        "string(if(id % 3 = 0, 0, id)) AS patient_id",
        "DATE '2026-01-05' AS day",
        "xxhash64(id) x",
    )
    return scratch.pin(visits_df)


def test_number_rows_distributes_duplicate_rows_across_partitions(skewed, scratch):
    numbered_df = number_rows(skewed.drop("x"), "key", ["patient_id", "day"], scratch)
    rows_per_file_df = numbered_df.groupBy(input_file_name()).count()
    assert rows_per_file_df.agg(F.max("count")).first()[0] < ROW_COUNT / 10


def test_patient_key_lookup_uses_skew_join(skewed, scratch):
    ids_df = skewed.select("patient_id").distinct()
    patients_df = number_rows(ids_df, "patient_key", ["patient_id"], scratch)
    assert "skew=true" in get_final_plan(with_patient_key(skewed, patients_df))


def test_large_dimension_lookup_uses_shuffled_hash_join_when_it_fits(
    skewed, scratch, monkeypatch
):
    monkeypatch.setattr(lookup, "MIN_HASHED_ROWS", 1_000)
    ids_df = skewed.select("patient_id").distinct()
    patients_df = number_rows(ids_df, "patient_key", ["patient_id"], scratch)
    plan = get_final_plan(
        with_patient_key(skewed, lookup.hint_hash_join_if_fits(patients_df))
    )
    assert "ShuffledHashJoin(skew=true)" in plan
    assert "Sort" not in plan

    monkeypatch.setattr(lookup, "MAX_HASHED_ROWS_PER_PARTITION", 10)
    assert "SortMergeJoin" in get_executed_plan(
        with_patient_key(skewed, lookup.hint_hash_join_if_fits(patients_df))
    )


def test_without_follow_up_uses_skew_join(skewed):
    result_df = without_follow_up(
        skewed, skewed.filter("x > 0"), "patient_id", "day", 7
    )
    assert "skew=true" in get_final_plan(result_df.distinct())


def test_repeated_ids_report_uses_skew_join(skewed, scratch):
    def read_staging_table(table_name):
        id_column, *other_columns = INPUT_SCHEMAS[table_name].names
        value_exprs = (f"string(x) AS {name}" for name in other_columns)
        return skewed.selectExpr(f"patient_id AS {id_column}", *value_exprs)

    assert "skew=true" in get_final_plan(
        repeated_ids(Staging(read_staging_table), scratch)
    )


@pytest.mark.usefixtures("as_if_large")
def test_patched_table_lookup_applies_semi_join_before_shuffle(
    spark, warehouse, scratch, monkeypatch
):
    def make_bills(count):
        return spark.range(count).selectExpr("id AS bill_key", "string(id) AS bill_id")

    table = warehouse["fact_billing"]
    lookup_keys_df = scratch.pin(make_bills(10))
    table.replace(make_bills(1_000))
    table.patch(make_bills(5))
    matched_df = table.look_up(lookup_keys_df, "bill_id")
    assert re.search(
        r"Exchange hashpartitioning.*\n.*BroadcastHashJoin.*LeftSemi",
        get_executed_plan(matched_df),
    )
    assert matched_df.count() == 10

    monkeypatch.setattr(lookup, "MAX_BROADCAST_HASHES", 9)
    assert "Broadcast" not in get_executed_plan(
        table.look_up(lookup_keys_df, "bill_id")
    )


@pytest.mark.usefixtures("as_if_large")
def test_large_patch_is_applied_without_shuffling_table(spark, warehouse, monkeypatch):
    monkeypatch.setattr(tables, "SMALL_PATCH_BYTES", 0)
    keys = [-(2**63), 2**63 - 1, *range(-130, 130)]
    upserted_keys = [*keys[::3], 2**40]
    deleted_keys = keys[1::3]
    table = warehouse["fact_billing"]
    schema = "bill_key long, net int"
    table.replace(make_dataframe(spark, [(key, 0) for key in [*keys, None]], schema))
    table.patch(
        make_dataframe(
            spark, [(key, 1) for key in upserted_keys + deleted_keys], schema
        )
    )
    table.patch(
        make_dataframe(
            spark,
            [(key, 2, True) for key in deleted_keys],
            f"{schema}, _removed boolean",
        )
    )

    expected = [(key, 1) for key in upserted_keys] + [
        (key, 0) for key in [*keys[2::3], None]
    ]
    assert collect_multiset(table.read()) == Counter(expected)
    assert "SortMergeJoin" not in get_executed_plan(table.read())


def test_small_upsert_skips_files_that_cannot_contain_its_ids(
    spark, warehouse, scratch
):
    def upsert_bills(*bill_ids):
        changes_df = make_dataframe(
            spark, [(bill_id, 1) for bill_id in bill_ids], "bill_id string, net int"
        )
        upsert_plan = table.plan_upsert(changes_df, "bill_id", ["net"], scratch)
        table.apply(upsert_plan)
        return collect_sorted_rows(upsert_plan.patch, "bill_key", "bill_id")

    table = warehouse["fact_billing"]
    keys_df = spark.range(1000, 2000, numPartitions=10)
    table.replace(
        keys_df.selectExpr("id AS bill_key", "string(id) AS bill_id", "0 AS net")
    )
    upsert_bills("new")
    for file in sorted(Path(warehouse.root).rglob("*-full/*.parquet"))[1:-1]:
        # Corrupt the data pages but keep the Parquet footer valid, so reading any row fails.
        content = file.read_bytes()
        footer_size = int.from_bytes(content[-8:-4], "little") + 8
        file.write_bytes(
            content[:4] + bytes(len(content) - footer_size - 4) + content[-footer_size:]
        )
        file.with_name(f".{file.name}.crc").unlink()
    assert upsert_bills("1003", "1998", "newer") == [
        (1003, "1003"),
        (1998, "1998"),
        (2001, "newer"),
    ]


def test_sharded_join_distributes_hot_key_across_tasks(skewed, scratch):
    hot_key_df = scratch.pin(
        skewed.filter("patient_id = '0'").limit(10 * RIGHT_ROWS_PER_SHARD)
    )
    pairs_df = sharded_join(
        hot_key_df.select("patient_id"), hot_key_df, ["patient_id"], scratch
    )
    rows_per_task = [
        count for _, count in pairs_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(rows_per_task) == hot_key_df.count() ** 2 > 2 * max(rows_per_task)


def test_billing_master_partially_deduplicates_before_single_shuffle(
    spark, awkward_tables
):
    plan = get_executed_plan(masters.billing_master_cents(spark, awkward_tables))
    assert plan.count("Exchange") == 1
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_kpi_uses_column_pruning_and_predicate_pushdown(
    spark, awkward_tables, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(kpis.dept_appt_summary(spark, awkward_tables))
    assert (
        "struct<appt_id:string,patient_id:string,doctor_id:string,status:string>"
        in plan
    )
    assert "PushedFilters: [IsNotNull(appt_id), IsNotNull(patient_id)" in plan
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


@pytest.mark.usefixtures("as_if_large")
def test_clustered_fact_files_overlap_only_on_boundary_dates(spark, awkward_tables):
    file_ranges = collect_sorted_rows(
        star.get_appointment_file_ranges(spark, awkward_tables)
    )
    non_null_ranges = [file_range for file_range in file_ranges if file_range[0]]
    assert len(non_null_ranges) > 3
    assert all(
        previous[1] <= current[0] for previous, current in pairwise(non_null_ranges)
    )


@pytest.mark.parametrize("change", ["patched", "rewritten", "compacted"])
def test_read_date_range_prunes_partitions_and_reflects_updates(
    spark, warehouse, change
):
    def make_bills(count, date_expr):
        return spark.range(count).selectExpr(
            "id AS bill_key", f"{date_expr} AS bill_date"
        )

    layout.write_clustered(
        warehouse, {BILLING_FACT: make_bills(365, "DATE '2025-01-01' + int(id)")}
    )
    warehouse[BILLING_FACT.table].patch(
        make_bills(1, "DATE '2025-03-31'"), change == "rewritten"
    )
    if change == "compacted":
        layout.compact_tables(warehouse)
    latest_snapshot_dir = max(Path(warehouse.root).rglob("*-full"))
    assert len(list(latest_snapshot_dir.glob("period=*"))) == 12
    assert (latest_snapshot_dir.name == "00000001-full") == (change == "patched")
    for file in latest_snapshot_dir.glob("period=*/*.parquet"):
        if file.parent.name not in ("period=2025-03-01", "period=2025-04-01"):
            file.write_text("damaged for the test, so that opening it fails")

    result_df = layout.read_date_range(
        warehouse, BILLING_FACT, date(2025, 3, 31), date(2025, 4, 1)
    )
    assert collect_sorted_rows(result_df, "bill_key") == [(0,), (89,), (90,)]


@pytest.mark.usefixtures("as_if_large")
def test_clustering_preserves_fact_totals(spark, awkward_tables):
    result_df = star.cluster_facts_by_date(spark, awkward_tables)
    with connect_duckdb(awkward_tables) as connection:
        expected = connection.sql(star_sql.FACT_TOTALS_BY_DATE).fetchall()
    assert collect_multiset(result_df.drop("file_count")) == Counter(expected)
    boundary_count = 2 * (int(spark.conf.get("spark.sql.shuffle.partitions")) - 1)
    assert (
        len(expected)
        <= result_df.agg(F.sum("file_count")).first()[0]
        <= len(expected) + boundary_count
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("query", [kpis.daily_opd_trend, appointments.agenda])
def test_dates_are_globally_sorted_with_nulls_last(spark, awkward_tables, query):
    dates = [(row.appt_date,) for row in query(spark, awkward_tables).collect()]
    assert dates == sorted(dates, key=nulls_last)
    assert dates[-1] == (None,)


@pytest.mark.usefixtures("as_if_large")
def test_surrogate_keys_are_deterministic_after_shuffle_output_loss(
    spark, awkward_tables
):
    fact_df = run_with_shuffle_loss(
        spark, lambda: star.fact_appointment(spark, awkward_tables), 0.7
    )
    with connect_duckdb(awkward_tables) as connection:
        expected = connection.sql(star_sql.FACT_APPOINTMENT).fetchall()
    assert collect_multiset(fact_df) == Counter(expected)
