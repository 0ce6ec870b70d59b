"""Apply Python functions to a DataFrame in small Arrow batches to bound per-task memory."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_BYTES = 1 << 21

Rows = Iterable[tuple]


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Rows], schema: str
) -> DataFrame:
    """Flat-map ``func`` over Arrow batches of about ``BATCH_BYTES`` each."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            if results := list(func(batch)):
                yield _tuples_to_batch(results, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_rows(df: DataFrame, func: Callable[..., Rows], schema: str) -> DataFrame:
    """Flat-map ``func`` over rows, passing the column values as positional arguments."""
    return map_batches(
        df,
        lambda batch: (
            result for row in _batch_to_tuples(batch) for result in func(*row)
        ),
        schema,
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[tuple, Rows], Rows],
    schema: str,
    rows_per_batch: int = 4096,
) -> DataFrame:
    """Flat-map ``func(key, rows)`` over groups, where ``rows`` excludes the key columns.

    Groups are streamed one at a time, which suits many small groups. The caller must bound their
    size.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    num_keys = len(keys)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row for batch in split_batches(batches) for row in _batch_to_tuples(batch)
        )
        results = (
            result
            for key, group in groupby(rows, lambda row: row[:num_keys])
            for result in func(key, (row[num_keys:] for row in group))
        )
        for chunk in batched(results, rows_per_batch):
            yield _tuples_to_batch(chunk, arrow_schema)

    reordered = df.select(*keys, *(name for name in df.columns if name not in keys))
    return (
        reordered.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(process_partition, schema)
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most ``max_bytes``, excluding its last row."""
    for batch in batches:
        row_sizes = sum(map(_value_sizes, batch.columns))
        _, starts, lengths = np.unique(
            (np.cumsum(row_sizes) - row_sizes) // max_bytes,
            return_index=True,
            return_counts=True,
        )
        yield from map(batch.slice, starts, lengths)


def _value_sizes(column: pa.Array) -> np.ndarray:
    sizes = np.full(len(column), 8)
    if pa.types.is_list(column.type):
        return sizes * (1 + pc.list_value_length(column).fill_null(0).to_numpy())
    if column.type in (pa.string(), pa.large_string(), pa.binary(), pa.large_binary()):
        return sizes + pc.binary_length(column).fill_null(0).to_numpy()
    return sizes


def _batch_to_tuples(batch: pa.RecordBatch) -> Rows:
    """Convert a batch to tuples, with NumPy arrays for list values and Python objects otherwise."""
    columns = [
        (
            values.to_numpy(zero_copy_only=False)
            if pa.types.is_list(values.type)
            else values.to_pylist()
        )
        for values in batch.columns
    ]
    return zip(*columns)


def _tuples_to_batch(rows: Sequence[tuple], arrow_schema: pa.Schema) -> pa.RecordBatch:
    columns = [
        pa.array(values, field.type) for values, field in zip(zip(*rows), arrow_schema)
    ]
    return pa.record_batch(columns, schema=arrow_schema)
