"""Exact top-k inner-product search: a dual cover-tree search per pair of blocks, then a merge."""

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
)

from wardmart.llm.batches import Rows, map_groups
from wardmart.llm.cover_tree import NO_SCORE, CoverTree, DualTreeSearch
from wardmart.scratch import ScratchSpace


def quantise_vector(vector: Column, scale: int) -> Column:
    """Quantise each component to ``floor(scale * x)``; return null if any is null or non-finite."""
    doubles = vector.cast("array<double>")
    all_finite = forall(doubles, lambda x: F.abs(x) < math.inf)
    return when(all_finite, transform(doubles, lambda x: floor(x * scale)))


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    scratch: ScratchSpace,
    query_block_rows: int = 8192,
    data_block_rows: int = 16_384,
    leaf_size: int = 256,
) -> DataFrame:
    """Return each query's top-k inner products as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``. Matches on the query's own id are
    excluded, and ties are broken by ascending id. If there are fewer than ``k`` candidates, all
    are returned. Rows with a null id, vector or component are dropped, ids are deduplicated by
    keeping the smallest vector, and shorter vectors are zero-padded. The job fails if a score
    overflows 64 bits.

    Rows are hash-partitioned into blocks by id, so identical vectors do not cause skew. Each block
    pair emits at most ``k`` rows per query, which Spark prunes further before the shuffle.
    """
    queries = scratch.pin(_clean_vectors(queries))
    data = scratch.pin(_clean_vectors(data))
    n_query_blocks = math.ceil(queries.count() / query_block_rows) or 1
    n_cores = data.sparkSession.sparkContext.defaultParallelism
    n_data_blocks = max(
        math.ceil(data.count() / data_block_rows), 2 * n_cores // n_query_blocks, 1
    )
    query_blocks = _assign_and_replicate_blocks(
        queries, "query_block", n_query_blocks, "data_block", n_data_blocks
    )
    data_blocks = _assign_and_replicate_blocks(
        data, "data_block", n_data_blocks, "query_block", n_query_blocks
    )
    tiles = query_blocks.withColumn("asks", lit(True)).unionByName(
        data_blocks.withColumn("asks", lit(False))
    )
    candidates = map_groups(
        tiles,
        ["query_block", "data_block"],
        lambda _, rows: _search_tile(rows, k, leaf_size),
        "query_id long, vec_id long, score long",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _clean_vectors(df: DataFrame) -> DataFrame:
    is_valid = col("vec_id").isNotNull() & forall("vector", isnotnull)
    return df.filter(is_valid).groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _assign_and_replicate_blocks(
    df: DataFrame, block_col: str, n_blocks: int, replica_col: str, n_replicas: int
) -> DataFrame:
    """Hash each row into a block by id and replicate it for every block of the other input."""
    return df.select(
        "*",
        pmod(F.hash("vec_id"), lit(n_blocks)).alias(block_col),
        explode(sequence(lit(0), lit(n_replicas - 1))).alias(replica_col),
    )


def _search_tile(rows: Rows, k: int, leaf_size: int) -> Rows:
    ids, vectors, is_query = zip(*rows)
    if all(is_query) or not any(is_query):
        return []
    ids, is_query = np.array(ids), np.array(is_query)
    matrix = np.zeros((len(ids), max(map(len, vectors))), np.int64)
    for row, vector in zip(matrix, vectors):
        row[: len(vector)] = vector
    query_tree, data_tree = (
        CoverTree(ids[mask], matrix[mask], leaf_size) for mask in (is_query, ~is_query)
    )
    search = DualTreeSearch(query_tree, data_tree, k)
    has_score = search.scores != NO_SCORE
    return zip(
        query_tree.ids[has_score.nonzero()[0]],
        search.ids[has_score],
        search.scores[has_score],
    )
