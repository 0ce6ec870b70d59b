"""Test approximate distinct counts and quantiles against exact results."""

from bisect import bisect_left, bisect_right

import pytest

from tests.helpers import connect_duckdb, collect_sorted_rows, write_inputs
from wardmart.plans.estimates import QUANTILES
from wardmart.queries import estimates, estimates_sql


@pytest.fixture(params=["awkward", "sf0.1"])
def tables(request, awkward_tables, sample_tables):
    return (
        awkward_tables
        if request.param == "awkward"
        else str(sample_tables / request.param)
    )


def query_exact_results(tables_dir, sql):
    """Run a query in DuckDB and return its rows keyed by the first two columns."""
    with connect_duckdb(tables_dir) as connection:
        return {row[:2]: row[2:] for row in connection.sql(sql).fetchall()}


def test_distinct_values_per_column(spark, tables):
    expected = query_exact_results(tables, estimates_sql.EXACT_FEED_PROFILE)
    assert {
        row[:2]: row[2:] for row in estimates.feed_profile(spark, tables).collect()
    } == {
        column: (non_null_count, pytest.approx(distinct_count, rel=0.04, abs=2))
        for column, (non_null_count, distinct_count) in expected.items()
    }


def test_distinct_patients_at_every_grain(spark, tables):
    actual = estimates.monthly_patients(spark, tables).collect()
    assert {row[1:3]: row[3:] for row in actual} == {
        group: (row_count, pytest.approx(patient_count, rel=0.04, abs=2))
        for group, (row_count, patient_count) in query_exact_results(
            tables, estimates_sql.EXACT_MONTHLY_PATIENTS
        ).items()
    }
    assert {
        (row.grain, row.department is None, row.month_start is None) for row in actual
    } == {
        ("DEPARTMENT_MONTH", False, False),
        ("DEPARTMENT", False, True),
        ("MONTH", True, False),
        ("ALL", True, True),
    }


def test_quantiles_are_input_values_within_rank_tolerance(spark, tables):
    amounts_by_group = query_exact_results(tables, estimates_sql.SORTED_BILL_AMOUNTS)
    actual = estimates.bill_quantiles(spark, tables).collect()
    assert len(actual) == len(amounts_by_group)
    for row in actual:
        (amounts,) = amounts_by_group[row[:2]]
        assert row.total_bills == len(amounts)
        for name, quantile in QUANTILES.items():
            assert row[name] in amounts
            assert (
                bisect_right(amounts, row[name])
                >= (quantile - 0.002) * len(amounts) - 1
            )
            assert (
                bisect_left(amounts, row[name]) <= (quantile + 0.002) * len(amounts) + 1
            )


def test_quantiles_preserve_precision_of_large_amounts(spark, tmp_path):
    amounts = [1, 10**20 + 1, 10**38 - 1]
    bills = [{"bill_id": str(amount), "net_amount": str(amount)} for amount in amounts]
    result_df = estimates.bill_quantiles(
        spark, write_inputs(tmp_path, stg_billing_clean=bills)
    )
    assert collect_sorted_rows(result_df) == [
        (None, "SELF_PAY", 3, amounts[1], amounts[2], amounts[2])
    ]


def test_empty_feeds(spark, tmp_path):
    tables_dir = write_inputs(tmp_path)
    assert [row[2:] for row in estimates.feed_profile(spark, tables_dir).collect()] == [
        (0, 0)
    ] * 50
    assert estimates.monthly_patients(spark, tables_dir).collect() == []
