"""Count exact similarity links within groups of candidate sets without materialising the pairs.

Each group is hash-partitioned into blocks of bounded size. A task compares two blocks and returns
one row per set. A set is only compared with blocks that contain a member of one of its cells, so the
cost of a large, sparse group depends on its cells. Jaccard distance is a metric, so all sets within
half the allowed distance of a large group's consensus set are linked to each other. Links within
this *core* are counted without pairwise comparison.
"""

from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    greatest,
    isnotnull,
    least,
    pmod,
    when,
    xxhash64,
)

from wardmart.llm.batches import Rows, map_groups
from wardmart.llm.shingles import label_connected_components, intersection_sizes
from wardmart.scratch import ScratchSpace

# A set's weight is its shingle count plus this overhead, which also bounds the sets per block.
SET_WEIGHT = 1024

_CONSENSUS_VOTERS = 32


def count_links(
    sets: DataFrame,
    cells: DataFrame,
    threshold: float,
    scratch: ScratchSpace,
    block_weight: int,
) -> DataFrame:
    """Verify candidate sets against the Jaccard threshold and count their links.

    ``sets`` holds pinned rows of ``group``, ``group_size``, ``doc_id``, ``copies`` and
    ``shingles``. Each pair in a group with the same ``first`` in ``cells`` is evaluated exactly
    once. Returns rows of ``doc_id``, ``links`` and ``reaches``. A set's ``links`` sum to the copies
    of the other sets it is similar to, and the edges to ``reaches`` span its connected component.
    """
    ratio = Fraction(threshold).limit_denominator(10**6)
    sets = scratch.pin(_mark_cores(sets, ratio, scratch))
    weight = F.size("shingles") + SET_WEIGHT
    in_core = col("in_core")
    group_layouts = sets.groupBy("group").agg(
        ceil(F.sum(weight * (~in_core).cast("long")) / block_weight).alias(
            "outer_blocks"
        ),
        ceil(F.sum(weight * in_core.cast("long")) / block_weight).alias("core_blocks"),
        F.sum(when(in_core, col("copies"))).alias("core_copies"),
        F.min(when(in_core, col("doc_id"))).alias("core_first"),
    )
    sets_with_layout = sets.join(scratch.pin(group_layouts), "group")
    core_links = sets_with_layout.filter(in_core).select(
        "doc_id", col("core_copies") - col("copies"), "core_first"
    )
    verified_links = map_groups(
        _tiles(sets_with_layout, cells),
        ["group", "low", "high"],
        lambda tile, rows: _compare_sets(rows, tile[1] == tile[2], ratio),
        "doc_id long, links long, reaches long",
    )
    return verified_links.union(core_links)


def _mark_cores(sets: DataFrame, ratio: Fraction, scratch: ScratchSpace) -> DataFrame:
    """Add an ``in_core`` flag for sets close to the consensus of a large group.

    Results are exact for any consensus, so it is computed by majority vote over a small sample.
    """

    def compute_consensus(key: tuple, rows: Rows) -> Rows:
        sampled_sets = [shingles for (shingles,) in rows]
        shingles, counts = np.unique(np.concatenate(sampled_sets), return_counts=True)
        yield key[0], shingles[2 * counts > len(sampled_sets)]

    size = col("group_size")
    in_sample = (size > _CONSENSUS_VOTERS) & (
        pmod(xxhash64("doc_id"), size) < _CONSENSUS_VOTERS
    )
    centres = map_groups(
        sets.filter(in_sample).select("group", "shingles"),
        ["group"],
        compute_consensus,
        "group long, centre array<long>",
        rows_per_batch=16,
    )
    n_shared = F.size(array_intersect("shingles", "centre")).cast("long")
    size_sum = F.size("shingles").cast("long") + F.size("centre")
    is_near_centre = _meets_threshold(n_shared, size_sum, (1 + ratio) / 2)
    return (
        sets.join(scratch.pin(centres), "group", "left")
        .withColumn("in_core", isnotnull("centre") & is_near_centre)
        .drop("centre")
    )


def _tiles(placed: DataFrame, cells: DataFrame) -> DataFrame:
    """Replicate each set to the block pairs that its cells require, skipping core-to-core pairs."""
    n_outer = col("outer_blocks")
    n_core = col("core_blocks")
    in_core = col("in_core")
    id_hash = F.hash("doc_id")
    partitioned = placed.filter(n_outer > 0).withColumn(
        "block",
        when(in_core, n_outer + pmod(id_hash, n_core)).otherwise(
            pmod(id_hash, n_outer)
        ),
    )
    members = cells.join(partitioned, "doc_id")
    cell_keys = ["first", "group"]

    def match_blocks(left: DataFrame, right: DataFrame) -> DataFrame:
        blocks = right.select(*cell_keys, col("block").alias("other")).distinct()
        return (
            left.select(*cell_keys, "doc_id")
            .join(blocks, cell_keys)
            .select("doc_id", "other")
        )

    core = members.filter(in_core)
    non_core = members.filter(~in_core)
    target_blocks = (
        match_blocks(non_core, members).union(match_blocks(core, non_core)).distinct()
    )
    return partitioned.join(target_blocks, "doc_id").select(
        "group",
        least("block", "other").alias("low"),
        greatest("block", "other").alias("high"),
        "doc_id",
        "block",
        "copies",
        "shingles",
    )


def _compare_sets(rows: Rows, is_same_block: bool, ratio: Fraction) -> Rows:
    *scalar_columns, sets = zip(*sorted(rows))
    ids, blocks, copies = map(np.array, scalar_columns)
    sizes = np.array(list(map(len, sets)))
    adjacency = _meets_threshold(
        intersection_sizes(sets), sizes[:, None] + sizes, ratio
    )
    if not is_same_block:
        adjacency &= blocks[:, None] != blocks
    labels = label_connected_components(
        len(ids), lambda node, others: adjacency[node, others]
    )
    results = zip(ids.tolist(), (adjacency @ copies).tolist(), ids[labels].tolist())
    return (row for row in results if row[1])


def _meets_threshold[Sizes](n_shared: Sizes, size_sum: Sizes, ratio: Fraction) -> Sizes:
    """Check that the Jaccard similarity is at least ``ratio``, using integer arithmetic."""
    return n_shared * ratio.denominator >= (size_sum - n_shared) * ratio.numerator
