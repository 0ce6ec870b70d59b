"""Test water-filling allocation against hand-computed values, and sampling against its targets."""

from collections import Counter

import pytest

from tests.helpers import collect_multiset, make_dataframe, collect_sorted_rows
from tests.llm.corpus import documents, random_text
from wardmart.llm.mixing import allocate_targets, plan_mix
from wardmart.llm.queries import plan_weighted_mix

WEIGHTS_SCHEMA = "source string, weight double"


@pytest.mark.parametrize(
    ("budget_share", "targets"),
    [
        (0.02, [10, 6, 4, 0, 0]),
        (1.0, [20, 180, 800, 0, 0]),
        (9.0, [20, 180, 1600, 0, 0]),
    ],
    ids=["no source capped", "one cap leads to the next", "budget out of reach"],
)
def test_redistributes_excess_by_weight_within_source_caps(
    spark, budget_share, targets
):
    rows = [
        ("a", 10, 5.0),
        ("b", 90, 3.0),
        ("c", 800, 2.0),
        ("d", 100, 0.0),
        ("e", 0, 7.0),
    ]
    sources_df = make_dataframe(
        spark, rows, "source string, source_size long, weight double"
    )
    actual = collect_sorted_rows(
        allocate_targets(sources_df, budget_share, max_epochs=2), "source", "target"
    )
    assert [target for _, target in actual] == pytest.approx(targets)


@pytest.mark.usefixtures("as_if_large")
def test_sampling_approximates_targets_regardless_of_partitioning(
    spark, scratch, chance
):
    sources = ["hot"] * 6 + ["small", None, "unweighted"]
    rows = [
        (n, random_text(chance, chance.randint(0, 40)), chance.choice(sources))
        for n in range(1500)
    ]
    rows += [
        rows[0],
        (None, "no id", "small"),
        (2000, None, "hot"),
        (2001, "", "wordless"),
    ]
    weights_df = make_dataframe(
        spark,
        [("hot", 3.0), ("small", 9.0), (None, 1.0), ("wordless", 1.0)],
        WEIGHTS_SCHEMA,
    )
    docs = documents(spark, rows)
    mix = plan_mix(docs, weights_df, scratch, max_epochs=2.5, seed=3)

    allocation = mix.allocation().collect()
    sampled_word_counts = Counter()
    for row in allocation:
        sampled_word_counts[row.source, row.target] += row.size * row.copies
        assert abs(row.copies - row.target / (row.source_size or 1)) < 1
    assert len(allocation) == len(rows)
    assert all(
        abs(num_words - target) <= 20
        for (_, target), num_words in sampled_word_counts.items()
    )
    assert sampled_word_counts["unweighted", 0.0] == 0 and len(sampled_word_counts) == 5

    mixed_df = mix.apply(docs)
    expected_copies = Counter()
    for row in allocation:
        expected_copies[(row.doc_id,)] += row.copies
    assert mixed_df.dtypes == docs.dtypes
    assert collect_multiset(mixed_df, "doc_id") == expected_copies
    repartitioned_mix = plan_mix(
        documents(spark, rows[::-1], 7), weights_df, scratch, max_epochs=2.5, seed=3
    )
    assert collect_multiset(repartitioned_mix.allocation()) == Counter(
        map(tuple, allocation)
    )


def test_assigns_weights_in_code_point_order_with_nulls_last(spark, scratch):
    rows = [
        (n, "a\xa0b\x0bc " * 50, source)
        for n, source in enumerate([None, "é", "a", "Z"])
    ]
    allocation_df = plan_weighted_mix(documents(spark, rows), scratch).allocation()
    targets = dict(allocation_df.select("source", "target").collect())
    assert targets == pytest.approx({"Z": 200, "a": 400 / 3, "é": 200 / 3, None: 200})


def test_handles_empty_input(spark, scratch):
    docs = documents(spark, [])
    assert plan_weighted_mix(docs, scratch).apply(docs).isEmpty()
