"""Candidate search for set similarity using Chosen Path (Christiani, Pagh and Sivertsen, ICDE 2018).

All sets start in one bucket. Each bucket samples an average of ``1 / threshold`` sketch positions
and splits on the token at each one. Two sets at the threshold therefore share one child bucket on
average, while dissimilar sets separate quickly. Small buckets are searched by brute force. Large
buckets are split further unless their sets are mostly similar, since splitting would not shrink
them. Enough independent runs execute in parallel to reach the target recall.
"""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import count
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    avg,
    col,
    explode,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
    zip_with,
)

from wardmart.llm.batches import Rows, map_groups
from wardmart.llm.shingles import SKETCH_SIZE, label_connected_components
from wardmart.operators.bags import union_tables
from wardmart.scratch import ScratchSpace


@dataclass(frozen=True)
class PathSearchConfig:
    """Configuration for a Chosen Path search.

    ``recall`` is a worst-case guarantee: it holds for a pair exactly at ``threshold`` whose buckets
    exceed ``bucket_limit`` sets through all ``passes`` of ``splits_per_pass`` splits. Each pass
    costs one shuffle. Buckets still oversized after the last pass are emitted whole, not dropped.
    """

    threshold: float = 0.8
    recall: float = 0.99
    bucket_limit: int = 128
    splits_per_pass: int = 4
    passes: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("threshold must be in (0, 1], and recall in (0, 1)")

    @cached_property
    def min_agreement(self) -> int:
        """Minimum number of matching sketch tokens. Uses 1% of the false-negative budget."""
        return int(
            np.searchsorted(np.cumsum(self._agreement_chances), (1 - self.recall) / 100)
        )

    @cached_property
    def runs(self) -> int:
        """Minimum runs to reach ``recall``, modelling a pair's shared paths as a branching process."""
        base_children, extra_prob = divmod(1 / self.threshold, 1)
        agreement = np.arange(self.min_agreement, SKETCH_SIZE + 1) / SKETCH_SIZE
        p_survive = np.ones_like(agreement)
        for _ in range(self.passes * self.splits_per_pass):
            p_child_miss = 1 - agreement * p_survive
            p_survive = 1 - p_child_miss**base_children * (
                1 - extra_prob + extra_prob * p_child_miss
            )
        pmf = self._agreement_chances[self.min_agreement :]
        return next(
            n for n in count(1) if pmf @ (1 - (1 - p_survive) ** n) >= self.recall
        )

    @cached_property
    def _agreement_chances(self) -> np.ndarray:
        n, p = SKETCH_SIZE, self.threshold
        return np.array(
            [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]
        )


class Candidates(NamedTuple):
    """Search results, whose size scales with the number of sets rather than the number of pairs.

    ``cells`` has a (``first``, ``doc_id``) row for each set in the final buckets of its paths;
    buckets with the same ``first`` set form one cell. ``edges`` connect the candidates in each cell.
    """

    cells: DataFrame
    edges: DataFrame


def find_candidates(
    sketches: DataFrame, search: PathSearchConfig, scratch: ScratchSpace
) -> Candidates:
    """Find near-duplicate candidates in a pinned DataFrame of ``doc_id`` and ``sketch``."""
    runs = explode(sequence(lit(1), lit(search.runs)))
    active_paths = sketches.withColumn("run", runs).withColumn(
        "path", xxhash64(lit(search.seed), "run")
    )
    final_cells, edges = [], []
    for passes_left in reversed(range(search.passes)):
        for _ in range(search.splits_per_pass):
            active_paths = _split_buckets(active_paths, search.threshold)
        members = scratch.pin(
            _shared_buckets(active_paths, search.bucket_limit, scratch)
        )
        cells = scratch.pin(
            members.drop("path")
            .distinct()
            .join(sketches.select("doc_id", "sketch"), "doc_id")
        )
        small, large = (cells.filter(predicate) for predicate in ("NOT large", "large"))
        if passes_left:
            cells_to_split = scratch.pin(
                _find_low_similarity_cells(large, search.min_agreement)
            )
            large = large.join(cells_to_split, "first", "left_anti")
        final_cells += [small, large]
        edges += [
            _brute_force_cells(small, search.min_agreement),
            large.select("first", "doc_id"),
        ]
        if not passes_left or cells_to_split.isEmpty():
            break
        active_paths = (
            members.filter("large")
            .join(cells_to_split, "first")
            .join(sketches, "doc_id")
        )
    return Candidates(
        union_tables(final_cells).select("first", "doc_id"),
        union_tables(edges).distinct(),
    )


def _split_buckets(active_paths: DataFrame, threshold: float) -> DataFrame:
    """Assign each set to child buckets. The sampled sketch positions depend only on the path."""
    base_children, extra_prob = divmod(1 / threshold, 1)
    has_extra_child = pmod(xxhash64("path"), lit(1 << 20)) < extra_prob * (1 << 20)
    children = when(
        has_extra_child, lit(list(range(int(base_children) + 1)))
    ).otherwise(lit(list(range(int(base_children)))))
    child_hash = xxhash64("path", "child")
    token = col("sketch")[pmod(child_hash, lit(SKETCH_SIZE)).cast("int")]
    return active_paths.withColumn("child", explode(children)).select(
        "doc_id", "sketch", xxhash64(child_hash, token).alias("path")
    )


def _shared_buckets(
    active_paths: DataFrame, bucket_limit: int, scratch: ScratchSpace
) -> DataFrame:
    """Return members of non-singleton buckets, with each bucket's ``first`` id and ``large`` flag."""
    paths = active_paths.select("path", "doc_id")
    buckets = (
        paths.groupBy("path")
        .agg(F.min("doc_id").alias("first"), F.count("*").alias("size"))
        .filter("size > 1")
        .select("path", "first", (col("size") > bucket_limit).alias("large"))
    )
    return paths.join(scratch.pin(buckets), "path")


def _brute_force_cells(cells: DataFrame, min_agreement: int) -> DataFrame:
    def build_spanning_edges(_: tuple, rows: Rows) -> Rows:
        ids, sketches = map(np.array, zip(*sorted(rows)))
        roots = label_connected_components(
            len(ids),
            lambda index, others: (sketches[others] == sketches[index]).sum(axis=1)
            >= min_agreement,
        )
        return ((a, b) for a, b in zip(ids[roots].tolist(), ids.tolist()) if a != b)

    members = cells.select("first", "doc_id", "sketch")
    return map_groups(
        members, ["first"], build_spanning_edges, "first long, doc_id long"
    )


def _find_low_similarity_cells(cells: DataFrame, min_agreement: int) -> DataFrame:
    """Return cells whose mean sketch agreement with their first set is below ``min_agreement``."""
    pivots = cells.filter("doc_id = first").select(
        "first", col("sketch").alias("first_sketch")
    )
    token_matches = zip_with(
        "sketch", "first_sketch", lambda left, right: left == right
    )
    # Spark splits a skewed join partition only if the next step does not rely on the join key.
    return (
        cells.join(pivots, "first")
        .groupBy(struct("first").alias("cell"))
        .agg(avg(size(array_remove(token_matches, False))).alias("agreement"))
        .filter(col("agreement") < min_agreement)
        .select("cell.first")
    )
