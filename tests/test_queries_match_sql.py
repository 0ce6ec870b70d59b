"""Tests that each query with reference SQL returns the same schema and rows as DuckDB."""

import pkgutil
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from itertools import product

import pytest

from tests.helpers import collect_multiset, connect_duckdb, write_inputs
from wardmart import queries

DUCKDB_TYPES = {"string": "varchar", "timestamp_ntz": "timestamp"}


def discover_query_pairs():
    """Pair each query function ``name`` with the constant ``NAME`` in its ``_sql`` module."""
    module_names = {module.name for module in pkgutil.iter_modules(queries.__path__)}
    for module_name in sorted(
        name for name in module_names if f"{name}_sql" in module_names
    ):
        functions = vars(import_module(f"{queries.__name__}.{module_name}"))
        statements = vars(import_module(f"{queries.__name__}.{module_name}_sql"))
        for name, function in functions.items():
            if callable(function) and isinstance(statements.get(name.upper()), str):
                yield f"{module_name}.{name}", (function, statements[name.upper()])


QUERIES = dict(discover_query_pairs())
EMPTY_INPUT_QUERIES = [
    "star.warehouse_full_build",
    "star.star_schema_build",
    "masters.master_data_build",
    "quality.feed_quality_report",
    "deliveries.billing_delivery_to_fact",
    "deliveries.warehouse_incremental_load",
    "loading.load_named_files",
    "streams.insurance_mix",
    "identity.identity_clusters",
]
CASES = [*product(["awkward"], QUERIES), *product(["empty"], EMPTY_INPUT_QUERIES)]


def run(spark, folder, name):
    """Return a query's column types and rows, using a new session to isolate its temp views."""
    result_df = QUERIES[name][0](spark.newSession(), folder)
    return result_df.dtypes, collect_multiset(result_df)


def assert_matches_sql(result, folder, name):
    dtypes, rows = result
    with connect_duckdb(folder) as connection:
        expected = connection.sql(QUERIES[name][1])
        assert [
            (column, DUCKDB_TYPES.get(dtype, dtype)) for column, dtype in dtypes
        ] == [
            (column, str(dtype).lower())
            for column, dtype in zip(expected.columns, expected.types)
        ]
        assert rows == Counter(expected.fetchall())


@pytest.fixture(scope="module")
def folders(awkward_tables, tmp_path_factory):
    return {
        "awkward": awkward_tables,
        "empty": write_inputs(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected cases concurrently, since small queries leave most cores idle."""
    selected_items = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [
        (item.callspec.params["tables"], item.callspec.params["name"])
        for item in selected_items
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (dataset, name): pool.submit(run, spark, folders[dataset], name)
        for dataset, name in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_query_matches_reference_sql(results, folders, tables, name):
    assert_matches_sql(results[tables, name].result(), folders[tables], name)
