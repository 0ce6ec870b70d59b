"""Deduplicate the trusted and dirty feeds into one master record per patient or bill."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, first, lit, when

from wardmart.functions.ordering import nulls_last
from wardmart.operators.bags import DELETE, INSERT, union_tables
from wardmart.operators.ranking import first_per_key
from wardmart.plans.cleansing import TRUSTED_SOURCE
from wardmart.scratch import ScratchSpace
from wardmart.sources.schemas import Entity

TRUSTED_PRIORITY, DIRTY_PRIORITY = 1, 2
RANK_COLUMNS = ("priority", "rn")


def with_priority(records: DataFrame) -> DataFrame:
    """Add the source ``priority`` to each cleaned record. Lower values take precedence."""
    is_trusted = col("data_source") == TRUSTED_SOURCE
    priority = when(is_trusted, TRUSTED_PRIORITY).otherwise(DIRTY_PRIORITY)
    return records.withColumn("priority", priority.cast("bigint"))


def master(records: DataFrame, entity: Entity) -> DataFrame:
    """Return the full top-ranked cleaned record per id, with its ``priority`` and ``rn`` of 1.

    Trusted records rank above dirty ones, and ties within a feed go to the lowest values. The
    result is therefore independent of arrival order and duplicate deliveries.
    """
    return with_rank_columns(
        first_per_key(with_priority(records), [entity.id], _ranking_order(entity))
    )


def with_rank_columns(master_records: DataFrame) -> DataFrame:
    """Add the master table's ``priority`` and ``rn`` columns to deduplicated records."""
    return with_priority(master_records).withColumn("rn", lit(1).cast("bigint"))


def master_changes(
    lookup_master: Callable[[DataFrame, str], DataFrame],
    new_records: DataFrame,
    entity: Entity,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the INSERT and DELETE rows needed to upsert new cleaned records into a master table.

    Only incoming ids can change, and each only needs comparing with its current master record. So
    the master is scanned once, by ``lookup_master(keys, column)``, which returns at least the rows
    with the requested ids. All other work scales with the size of the incoming batch.
    """
    incoming = scratch.pin(master(new_records, entity))
    existing = lookup_master(incoming, entity.id)
    candidates = union_tables(
        df.select(lit(action).alias("action"), "*")
        for action, df in ((DELETE, existing), (INSERT, incoming))
    )
    # An id has at most two candidates. On a tie, DELETE sorts first and the existing row is kept.
    rank_window = Window.partitionBy(entity.id).orderBy(
        *_ranking_order(entity), "action"
    )
    return (
        candidates.withColumn("winner", first("action").over(rank_window))
        .filter(col("winner") == INSERT)
        .drop("winner", *RANK_COLUMNS)
    )


def _ranking_order(entity: Entity) -> list[Column]:
    return nulls_last("priority", *entity.attributes)
