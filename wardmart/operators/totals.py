"""Operators for pre-aggregated data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wardmart.functions.amounts import percentage


def share_of_total(measure: str, *partition_by: str) -> Column:
    """Return ``measure`` as a percentage of its total within each ``partition_by`` group.

    Each group is processed in a single task, so use this on aggregated report rows, not raw data.
    """
    return percentage(
        col(measure), F.sum(measure).over(Window.partitionBy(*partition_by))
    )


def adjust_totals(
    totals: DataFrame,
    group_by: Sequence[str],
    plus: DataFrame,
    minus: DataFrame | None = None,
) -> DataFrame:
    """Add ``plus`` and subtract ``minus`` per group. Columns not in ``group_by`` are measures."""
    measures = [name for name in totals.columns if name not in group_by]
    combined = totals.unionByName(plus)
    if minus is not None:
        # Negating a decimal would round it to 34 digits; multiplying by -1 does not.
        combined = combined.unionByName(
            minus.withColumns({name: col(name) * -1 for name in measures})
        )
    return combined.groupBy(*group_by).agg(
        *(F.sum(name).alias(name) for name in measures)
    )
