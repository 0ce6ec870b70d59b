"""Test dual-tree top-k search against brute force, and check the cover tree invariants."""

import math
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.helpers import make_dataframe, collect_sorted_rows
from wardmart.llm.cover_tree import NO_SCORE, CoverTree, DualTreeSearch
from wardmart.llm.top_k import quantise_vector, top_inner_products

VECTORS_SCHEMA = "vec_id long, vector array<long>, score string, asks string"


def brute_force_top_k(queries, data, k):
    for query_id, query in sorted(queries.items()):
        scored = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in data.items()
            if vec_id != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scored)[:k], 1):
            yield query_id, rank, vec_id, -score


def make_clustered_vectors(count, spread, scale=1):
    rng = np.random.default_rng(5)
    centres = rng.integers(-1000, 1000, (20, 4))
    noise = rng.integers(-spread, spread + 1, (count, 4))
    return (centres[rng.integers(0, 20, count)] + noise) * scale


def test_nesting_covering_and_separation_invariants():
    tree = CoverTree(np.arange(500), make_clustered_vectors(500, 60), leaf_size=4)
    for node in range(len(tree.start)):
        distances = np.linalg.norm(
            tree.points[tree.rows([node])] - tree.centre[node], axis=1
        )
        assert distances.max() == pytest.approx(tree.radius[node])
        if len(children := tree.children([node])):
            assert tree.rows(children).tolist() == tree.rows([node]).tolist()
            for a, b in combinations(children, 2):
                assert (
                    math.dist(tree.centre[a], tree.centre[b])
                    > tree.radius[children].max()
                )


@pytest.mark.parametrize(
    ("spread", "scale"), [(0, 1), (1, 1), (40, 1), (40, 10**6 + 1)]
)
def test_pruning_skips_most_pairs_and_matches_brute_force(spread, scale):
    vectors = make_clustered_vectors(1500, spread, scale)
    ids = np.arange(1500)[::-1]
    query_tree = CoverTree(ids[::10], vectors[::10], 4)
    data_tree = CoverTree(ids, vectors, 8)
    search = DualTreeSearch(query_tree, data_tree, k=5)
    actual = [
        (query_id, rank + 1, search.ids[row, rank], search.scores[row, rank])
        for row, query_id in enumerate(query_tree.ids)
        for rank in range(5)
    ]
    vectors_by_id = dict(zip(ids.tolist(), vectors.tolist()))
    assert NO_SCORE not in search.scores
    assert sorted(actual) == list(
        brute_force_top_k(
            {vec_id: vectors_by_id[vec_id] for vec_id in ids[::10]}, vectors_by_id, 5
        )
    )
    assert search.products < 0.3 * 150 * 1500


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("count", [0, 1, 4, 600])
def test_merged_block_results_match_brute_force(spark, scratch, chance, count):
    hot_vector = [2, 2, 2]
    data = {
        vec_id: (
            hot_vector
            if vec_id % 3 == 1
            else chance.choices(range(-3, 4), k=chance.randint(0, 4))
        )
        for vec_id in range(count)
    }
    edge_cases = [
        (None, hot_vector),
        (-10, None),
        (-20, [9, None]),
        *list(data.items())[:2],
    ]
    vectors_df = make_dataframe(
        spark,
        [(*row, "x", "x") for row in [*data.items(), *edge_cases]],
        VECTORS_SCHEMA,
    )
    result_df = top_inner_products(
        vectors_df.filter("vec_id % 10 = 0"), vectors_df, 10, scratch, 25, 100, 8
    )
    queries = {vec_id: vector for vec_id, vector in data.items() if vec_id % 10 == 0}
    assert collect_sorted_rows(result_df) == list(brute_force_top_k(queries, data, 10))


def test_quantise_vector_rounds_down_and_returns_null_for_non_finite_input(spark):
    vectors = [[0.5, -0.0001], [], [1.0, None], [math.nan], [-math.inf], None]
    embeddings_df = make_dataframe(spark, zip(vectors), "embedding array<float>")
    actual = [
        vector
        for (vector,) in embeddings_df.select(
            quantise_vector(col("embedding"), 1024)
        ).collect()
    ]
    assert actual == [[512, -1], [], None, None, None, None]
