"""Upserts into a table with surrogate keys, represented as a patch of changed rows."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct

from wardmart.operators.numbering import number_rows
from wardmart.scratch import ScratchSpace

REMOVED = "_removed"


@dataclass(frozen=True)
class Upsert:
    """The result of upserting a batch of changes into a table.

    ``replaced`` holds the affected rows before the upsert. ``patch`` holds their new versions
    and the inserted rows, whose surrogate keys start after ``highest_key``.
    """

    replaced: DataFrame
    patch: DataFrame
    highest_key: int


def apply_patch(df: DataFrame, patch: DataFrame, key: str) -> DataFrame:
    """Merge ``patch`` into ``df`` on the unique ``key``, replacing matches and inserting new rows.

    If the patch has a ``REMOVED`` column, rows where it is true are deleted instead.
    """
    unchanged = df.join(patch.select(key), key, "left_anti").select(*df.columns)
    return unchanged.unionByName(drop_removed_rows(patch), allowMissingColumns=True)


def drop_removed_rows(patch: DataFrame) -> DataFrame:
    """Filter out rows flagged as ``REMOVED`` and drop the flag column, if present."""
    return (
        patch.filter(~col(REMOVED)).drop(REMOVED) if REMOVED in patch.columns else patch
    )


def upsert(
    target: DataFrame,
    changes: DataFrame,
    *,
    match_on: str,
    overwrite: Sequence[str],
    key: str,
    highest_key: int,
    scratch: ScratchSpace,
    only_if: Column | None = None,
) -> Upsert:
    """Compute the upsert of ``changes``, which must be pinned and unique on ``match_on``.

    ``target`` only needs to contain the matching rows. Where ``only_if`` is true, their
    ``overwrite`` columns are set from the change, including nulls. The condition can reference
    target columns by name and change columns as ``change.<name>``. Unmatched changes are inserted
    with nulls for missing columns and a sequential ``key`` starting after ``highest_key``, in
    ``match_on`` order. A change flagged as ``REMOVED`` deletes its matching rows.
    """
    target = target.unionByName(
        changes.select(*overwrite).limit(0), allowMissingColumns=True
    )
    update_columns = (
        [*overwrite, REMOVED] if REMOVED in changes.columns else list(overwrite)
    )
    source = changes.select(match_on, struct(*update_columns).alias("change"))
    matched = scratch.pin(target.join(source, match_on))
    unmatched = drop_removed_rows(changes).join(
        matched.select(match_on).distinct(), match_on, "left_anti"
    )
    inserted = number_rows(unmatched, key, [match_on], scratch, after=highest_key)

    affected = matched if only_if is None else matched.filter(only_if)
    updated = affected.withColumns(
        {name: col(f"change.{name}") for name in update_columns}
    ).drop("change")
    patch = updated.unionByName(inserted, allowMissingColumns=True)
    is_removed = (
        col(REMOVED).eqNullSafe(True) if REMOVED in update_columns else lit(False)
    )
    return Upsert(
        replaced=affected.select(*target.columns),
        patch=patch.select(*target.columns, is_removed.alias(REMOVED)),
        highest_key=highest_key,
    )
