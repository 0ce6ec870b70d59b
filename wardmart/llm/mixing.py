"""Mix sources to target weights using capped water-filling and seeded sampling.

A word budget is split across sources by weight. A source that would need more than ``max_epochs``
passes is capped, and its excess is redistributed by weight until no source exceeds its cap.
Each source then repeats all its documents once per whole epoch. For the fractional epoch, documents
are sampled in a seeded random order for as long as that brings the source closer to its target.
"""

from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from wardmart.llm.tables import pack_columns, repeat_rows, text_or_empty
from wardmart.scratch import ScratchSpace

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Shifts of the 62-bit sampling hash: 1, 256 and 65,536 buckets per source, then the full hash.
_SLOT_SHIFTS = (62, 54, 46, 0)


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for mixing sources.

    ``sources`` has one row per ``source``, with its ``source_size`` and ``target`` in words, its
    ``whole_epochs``, and the sampling hash ``cutoff`` below which a document gets an extra copy.
    """

    sizes: DataFrame
    sources: DataFrame
    seed: int

    def allocation(self) -> DataFrame:
        """Return ``doc_id``, ``source``, ``size``, source totals and ``copies`` per document."""
        return self._with_copies(self.sizes).select(
            "row.*", "source_size", "target", "copies"
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Repeat each document the planned number of times, keeping all columns."""
        return repeat_rows(self._with_copies(docs), "copies").select("row.*")

    def _with_copies(self, docs: DataFrame) -> DataFrame:
        has_extra_copy = _sampling_hash(col("row.doc_id"), self.seed) < col("cutoff")
        return (
            pack_columns(docs)
            .join(self.sources, col("row.source").eqNullSafe(col("source")))
            .withColumn("copies", col("whole_epochs") + has_extra_copy.cast("long"))
        )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    scratch: ScratchSpace,
    budget_share: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget_share`` times the word count of ``docs``, which must have ``source``.

    ``weights`` maps each ``source`` to a ``weight``. Null is treated as a regular source, and
    sources without a positive weight are excluded. If the caps sum to less than the budget, every
    source is allocated its cap. A source misses its target by at most half of its largest document.

    A null text has zero words. Rows of a source with duplicate or null ``doc_id`` values all count
    and are sampled together. The mix is deterministic for a given seed, regardless of partitioning.
    """
    word_count = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")
    sizes = scratch.pin(docs.select("doc_id", "source", word_count.alias("size")))
    sources = (
        sizes.select("source", "size")
        .unionByName(weights.select("source", "weight"), allowMissingColumns=True)
        .groupBy("source")
        .agg(
            zeroifnull(F.sum("size")).alias("source_size"),
            greatest(F.max("weight").cast("double"), lit(0.0)).alias("weight"),
        )
    )
    targets = allocate_targets(
        scratch.pin(sources), budget_share, max_epochs
    ).withColumn("whole_epochs", zeroifnull(floor(try_divide("target", "source_size"))))
    join_cond = col("source").eqNullSafe(col("slot.source"))
    planned = targets.join(
        _compute_sampling_cutoffs(sizes, targets, seed), join_cond, "left"
    ).drop("slot")
    return MixPlan(sizes, scratch.pin(planned.fillna({"cutoff": 0})), seed)


def allocate_targets(
    sources: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Add a ``target`` to rows of ``source_size`` and ``weight`` using capped water-filling.

    The level is the number of words per unit of weight. Each iteration caps the sources that have
    reached their limit and raises the level to redistribute their excess. Only totals are collected
    to the driver.
    """
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    level = 0.0
    while True:
        is_capped = weight * level >= cap
        total, capped_words, active_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        new_level = (
            (budget_share * total - capped_words) / active_weight
            if active_weight
            else level
        )
        if new_level <= level:
            return sources.withColumn("target", least(cap, weight * level))
        level = new_level


def _compute_sampling_cutoffs(
    sizes: DataFrame, targets: DataFrame, seed: int
) -> DataFrame:
    """Find the sampling hash cutoff for each source's fractional epoch.

    Searches progressively finer hash buckets, so no window partition holds an entire source.
    """

    def bucket_key(id_hash: Column, shift: int) -> Column:
        return struct("source", shiftright(id_hash, shift).alias("number"))

    id_hash = _sampling_hash(col("doc_id"), seed)
    size = col("size")
    deficit = col("missing")
    remainder = col("target") - col("whole_epochs") * col("source_size")
    preceding_size = F.sum(size).over(Window.partitionBy("slot").orderBy("part")) - size
    boundaries = targets.select(
        bucket_key(lit(0).cast("long"), 0).alias("slot"), remainder.alias("missing")
    )
    for coarse, fine in pairwise(_SLOT_SHIFTS):
        boundaries = (
            sizes.groupBy(
                bucket_key(id_hash, coarse).alias("slot"),
                bucket_key(id_hash, fine).alias("part"),
            )
            .agg(F.sum(size).alias("size"))
            .join(boundaries.select("slot", "missing"), "slot")
            .select(
                col("part").alias("slot"),
                size,
                (deficit - preceding_size).alias("missing"),
            )
            .filter((deficit > 0) & (deficit <= size))
        )
    include_boundary = (deficit > size / 2).cast("long")
    return boundaries.select(
        "slot", (col("slot.number") + include_boundary).alias("cutoff")
    )


def _sampling_hash(doc_id: Column, seed: int) -> Column:
    return shiftrightunsigned(xxhash64(lit(seed), doc_id), 2)
