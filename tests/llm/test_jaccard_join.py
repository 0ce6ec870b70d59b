"""Test the Chosen Path similarity join against an all-pairs comparison on small corpora."""

from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from tests.helpers import collect_multiset, make_dataframe, collect_sorted_rows
from tests.llm.corpus import documents, replace_random_words, random_text
from wardmart.llm import link_counts
from wardmart.llm.chosen_path import PathSearchConfig
from wardmart.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from wardmart.llm.shingles import shingle_sets


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


def brute_force_clusters(texts):
    doc_shingles = list(map(shingles, texts))
    labels, degrees = list(range(len(texts))), Counter()
    for a, b in combinations(range(len(texts)), 2):
        if 9 * len(doc_shingles[a] & doc_shingles[b]) >= 4 * (
            len(doc_shingles[a]) + len(doc_shingles[b])
        ):
            degrees.update((a, b))
            low, high = sorted((labels[a], labels[b]))
            labels = (
                [low if label == high else label for label in labels]
                if low < high
                else labels
            )
    return [(doc_id, label, degrees[doc_id]) for doc_id, label in enumerate(labels)]


def test_hashing_preserves_shingle_set_sizes_and_overlap(chance):
    base_text = random_text(chance, 30)
    texts = [
        None,
        "",
        " \n",
        "a",
        " A ",
        "a b c d",
        "a b c d e",
        "x " * 9,
        base_text,
        base_text[9:].upper(),
    ]
    hash_sets = list(map(set, shingle_sets(pa.array(["skipped", *texts])[1:], 5)))
    for a, b in combinations(range(len(texts)), 2):
        assert len(hash_sets[b]) == len(shingles(texts[b]))
        assert len(hash_sets[a] & hash_sets[b]) == len(
            shingles(texts[a]) & shingles(texts[b])
        )


@pytest.mark.usefixtures("as_if_large")
def test_clusters_and_link_counts_match_brute_force_when_buckets_and_blocks_overflow(
    spark, scratch, chance
):
    dense_base, sparse_base, shared_prefix = (
        random_text(chance, size) for size in (150, 100, 60)
    )
    edit_chain = [random_text(chance, 100)]
    for _ in range(40):
        edit_chain.append(replace_random_words(chance, edit_chain[-1], 1))
    texts = [
        *[dense_base] * 60,
        *(
            replace_random_words(chance, dense_base, chance.randint(1, 2))
            for _ in range(120)
        ),
        *(
            replace_random_words(chance, sparse_base, chance.randint(0, 4))
            for _ in range(80)
        ),
        *(f"{shared_prefix} {random_text(chance, 25)}" for _ in range(100)),
        *(random_text(chance, chance.randint(1, 50)) for _ in range(100)),
        *edit_chain,
        *(None, "", "  ", dense_base.upper()),
    ]
    chance.shuffle(texts)
    docs = documents(spark, enumerate(texts))
    search_config = PathSearchConfig(recall=0.9999, bucket_limit=8)
    result_df = cluster_near_duplicates(
        docs, scratch, search=search_config, block_weight=30_000
    )
    assert collect_sorted_rows(
        result_df, "doc_id", "class_id", "n_links"
    ) == brute_force_clusters(texts)


def test_pairs_at_similarity_threshold_meet_target_recall(spark, scratch):
    def make_text(pair_id, num_words):
        return " ".join(f"w{pair_id}x{position}" for position in range(num_words))

    # Texts of 44 and 54 words share 40 of 50 shingles; 43 words is just below the threshold.
    rows = [(2 * pair_id, make_text(pair_id, 54)) for pair_id in range(1100)]
    rows += [
        (2 * pair_id + 1, make_text(pair_id, 44 if pair_id < 1000 else 43))
        for pair_id in range(1100)
    ]
    matched_rows = collect_sorted_rows(
        cluster_near_duplicates(documents(spark, rows), scratch).filter("n_links > 0")
    )
    assert len(matched_rows) >= 2000 * PathSearchConfig().recall
    assert matched_rows[-1][0] < 2000
    assert (
        PathSearchConfig(recall=0.9).runs
        < PathSearchConfig().runs
        < PathSearchConfig(recall=0.9999).runs
    )


@pytest.mark.parametrize("shape", ["crowd", "chain"])
def test_counts_links_in_large_group_without_comparing_all_block_pairs(
    spark, scratch, monkeypatch, shape
):
    original_tiles = link_counts._tiles
    captured_tiles = []
    monkeypatch.setattr(
        link_counts,
        "_tiles",
        lambda *args: captured_tiles.append(original_tiles(*args)) or captured_tiles[0],
    )
    if shape == "crowd":
        doc_shingles, cells = [[*range(100), -1 - n] for n in range(500)], [
            (0, n) for n in range(500)
        ]
        expected_links, max_tile_rows = [2 * 499] * 500, 0
    else:
        doc_shingles = [list(range(n, n + 10)) for n in range(500)]
        cells = [(n - offset, n) for n in range(500) for offset in (0, 1)]
        expected_links = [2, *[4] * 498, 2]
        max_tile_rows = 3 * 500
    rows = [(0, 500, doc_id, 2, hashes) for doc_id, hashes in enumerate(doc_shingles)]
    schema = (
        "group long, group_size long, doc_id long, copies long, shingles array<long>"
    )
    input_dfs = make_dataframe(spark, rows, schema), make_dataframe(
        spark, cells, "first long, doc_id long"
    )
    result_df = link_counts.count_links(*input_dfs, 0.8, scratch, block_weight=10_000)
    assert collect_sorted_rows(result_df.groupBy("doc_id").sum("links")) == list(
        enumerate(expected_links)
    )
    assert captured_tiles[0].count() <= max_tile_rows


def test_keeps_one_document_per_cluster_with_nulls_and_duplicate_ids(
    spark, scratch, chance
):
    long_text = random_text(chance, 40_000)
    short_text = random_text(chance, 50)
    expected = [
        (1, long_text),
        (3, None),
        (5, short_text),
        (7, "a"),
        (None, long_text),
        (None, None),
    ]
    duplicates = [
        (2, replace_random_words(chance, long_text, 200)),
        (4, ""),
        (5, short_text),
        (6, short_text),
        (7, "b"),
        (1, long_text),
    ]
    docs = documents(spark, expected + duplicates)
    result_df = drop_near_duplicates(docs, scratch)
    assert result_df.dtypes == docs.dtypes
    assert collect_multiset(result_df, "doc_id", "text") == Counter(expected)


def test_handles_empty_input(spark, scratch):
    assert cluster_near_duplicates(documents(spark, []), scratch).isEmpty()
