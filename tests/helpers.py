"""Helpers for building and comparing test data. All people and contact details are fictional."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor, wait
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardmart.sources.schemas import INPUT_SCHEMAS
from wardmart.sources.table import Table


def make_arrow_table(rows, schema):
    """Build an Arrow table from tuples or dicts. Missing columns are filled with nulls."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_dataframe(spark, rows, schema):
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_parquet(path, rows, schema):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)


def write_inputs(input_dir, **tables):
    """Write all input tables to ``input_dir`` and return its path. Omitted tables are empty."""
    for name, schema in INPUT_SCHEMAS.items():
        write_parquet(input_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(input_dir)


def write_landing_file(landing_dir, feed, file_name, *lines):
    """Write a CSV file with a header and the given lines to the landing directory."""
    path = Path(landing_dir, feed, file_name)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in ("header", *lines)).encode())
    return str(landing_dir)


def collect_multiset(df, *columns):
    """Collect a DataFrame as a multiset of tuples."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame as a sorted list of tuples, with nulls last."""
    return sorted(collect_multiset(df, *columns).elements(), key=nulls_last)


def nulls_last(values):
    return [(value is None, value) for value in values]


def connect_duckdb(input_dir):
    """Open a DuckDB connection with each table in ``input_dir`` registered as a view."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        connection.read_parquet(f"{input_dir}/{name}.parquet").create_view(name)
    return connection


def run_with_shuffle_loss(spark, job, interval_seconds):
    """Run a job while periodically unregistering shuffle output to simulate executor loss."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job)
        # Spark allows four attempts per stage, so three losses cannot exhaust them.
        for _ in range(3):
            wait([future], timeout=interval_seconds)
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    return future.result()


class Stopped(Exception):
    """Raised to simulate a killed job."""


def interrupt_next_write(monkeypatch, table_name):
    """Make the next write to a table leave an uncommitted directory and raise :class:`Stopped`."""
    original_write = Table._write

    def write_then_fail(table, *args):
        version = original_write(table, *args)
        if table.path.endswith(f"/{table_name}"):
            monkeypatch.setattr(Table, "_write", original_write)
            Path(version.path, "_SUCCESS").unlink()
            raise Stopped
        return version

    monkeypatch.setattr(Table, "_write", write_then_fail)


def make_bill_change(commit_seq, action, bill_id, net=None, minute=0, **values):
    return {
        "commit_seq": commit_seq,
        "committed_at": datetime(2026, 1, 1, 8, minute),
        "action": action,
        "bill_id": bill_id,
        "net_amount": None if net is None else Decimal(net),
        **values,
    }


def make_appointment_change(
    commit_seq, action, appt_id, day=None, status="SCHEDULED", **values
):
    return {
        "commit_seq": commit_seq,
        "committed_at": datetime(2026, 1, 1, 8),
        "action": action,
        "appt_id": appt_id,
        "appt_date": day and date(2026, 1, day),
        "patient_id": "1",
        "status": status,
        **values,
    }
