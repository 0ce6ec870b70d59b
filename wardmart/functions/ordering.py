"""Shared sort order for keys and tie-breaking: ascending, strings by code point, nulls last."""

from pyspark.sql import Column
from pyspark.sql.functions import asc_nulls_last, isnull, struct


def nulls_last(*columns: str) -> list[Column]:
    """Return ascending, nulls-last sort expressions for ``orderBy`` and window specs."""
    return [asc_nulls_last(column) for column in columns]


def sort_key(*columns: str) -> Column:
    """Build a struct that sorts like :func:`nulls_last`, for use with ``min`` and ``<``.

    Each value is available as a struct field named after its column.
    """
    fields = []
    for column in columns:
        fields += [isnull(column).alias(f"no_{column}"), column]
    return struct(*fields)
