"""Tests comparing the generic operators with brute-force results on multi-partition data."""

import random
import time
from collections import Counter
from datetime import date, timedelta
from itertools import combinations, groupby
from string import ascii_lowercase

import pytest

from tests.helpers import (
    collect_multiset,
    make_dataframe,
    nulls_last,
    collect_sorted_rows,
)
from wardmart.operators.bags import diff, repeat_rows
from wardmart.operators.components import connected_components
from wardmart.operators.follow_ups import without_follow_up
from wardmart.operators.heavy_hitters import heavy_hitters
from wardmart.operators.numbering import (
    add_running_count_and_lead,
    is_numbered,
    number_rows,
)
from wardmart.operators.similarity import SHORT_TEXT_LENGTH, find_similar_texts
from wardmart.operators.upsert import REMOVED, apply_patch, upsert

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def chance():
    return random.Random(3)


@pytest.mark.parametrize("partitions", [1, 13])
def test_number_rows_follows_sort_order_regardless_of_partitioning(
    spark, scratch, chance, partitions
):
    ids = [
        None,
        "",
        "10",
        "2",
        "～",
        "\U0001f600",
        *map(str, range(200)),
        *["hot"] * 100,
    ]
    rows = [(chance.choice(ids), chance.choice([None, 1, 2])) for _ in range(900)]
    input_df = make_dataframe(spark, rows, "id string, value long").repartition(
        partitions
    )
    numbered_df = number_rows(input_df, "key", ["id", "value"], scratch, after=2**40)
    expected = enumerate(sorted(rows, key=nulls_last), 2**40 + 1)
    assert collect_sorted_rows(numbered_df) == [(key, *row) for key, row in expected]


@pytest.mark.parametrize(
    ("keys", "sound"),
    [
        ([], True),
        ([2, 1, 3], True),
        ([1, 3], False),
        ([1, 1, 3], False),
        ([1, None, 3], False),
    ],
)
def test_is_numbered_detects_gaps_and_duplicate_keys(spark, keys, sound):
    assert is_numbered(make_dataframe(spark, zip(keys), "key long"), "key") == sound


def test_running_count_and_lead_span_partition_boundaries(spark, scratch, chance):
    group_ids = ["hot"] * 20 + list("abcxyz")
    rows = [
        (chance.choice(group_ids), seq, chance.random() < 0.4, -seq)
        for seq in range(400)
    ]
    input_df = make_dataframe(
        spark, rows, "id string, seq long, counted boolean, value long"
    ).repartition(5)

    expected = []
    for _, group in groupby(sorted(rows), key=lambda row: row[0]):
        group_rows = list(group)
        for row_number, row in enumerate(group_rows, 1):
            lead_value = (
                group_rows[row_number][3] if row_number < len(group_rows) else None
            )
            expected.append(
                (
                    *row,
                    sum(group_row[2] for group_row in group_rows[:row_number]),
                    lead_value,
                )
            )
    result_df = add_running_count_and_lead(
        input_df, "id", "seq", "counted", "value", scratch
    )
    assert collect_sorted_rows(result_df) == expected


def test_diff_counts_duplicates_and_treats_nulls_as_equal(spark, chance):
    before, after = (
        [
            (chance.choice([None, "a", "b"]), chance.choice([None, 1, 2]))
            for _ in range(60)
        ]
        for _ in range(2)
    )
    changes_df = diff(
        *(
            make_dataframe(spark, rows, "id string, value long")
            for rows in (before, after)
        )
    )
    inserts = Counter(after) - Counter(before)
    deletes = Counter(before) - Counter(after)
    assert collect_multiset(changes_df) == Counter(
        [("INSERT", *row) for row in inserts.elements()]
        + [("DELETE", *row) for row in deletes.elements()]
    )


def test_repeat_rows_produces_exact_counts_across_chunks(spark):
    counts = {"none": 0, "one": 1, "a run": 100_000, "runs": 250_001}
    repeated_df = repeat_rows(
        make_dataframe(spark, counts.items(), "id string, n long"), "n"
    )
    assert Counter(dict(repeated_df.groupBy("id").count().collect())) == Counter(counts)


def test_upsert_updates_inserts_and_deletes(spark, scratch):
    target_df = make_dataframe(
        spark,
        [
            (1, "a", "kept", 10),
            (2, "a", "kept", 20),
            (3, "b", "kept", 30),
            (7, "c", "kept", 70),
        ],
        "key long, id string, other string, value long",
    )
    changes_df = make_dataframe(
        spark,
        [
            ("a", None, False),
            ("c", 0, True),
            ("2", 2, False),
            ("10", 1, False),
            ("z", 0, True),
        ],
        f"id string, value long, {REMOVED} boolean",
    )
    result = upsert(
        target_df,
        changes_df,
        match_on="id",
        overwrite=["value"],
        key="key",
        highest_key=7,
        scratch=scratch,
    )
    assert collect_sorted_rows(result.replaced, "key", "value") == [
        (1, 10),
        (2, 20),
        (7, 70),
    ]
    assert collect_sorted_rows(apply_patch(target_df, result.patch, "key")) == [
        (1, "a", "kept", None),
        (2, "a", "kept", None),
        (3, "b", "kept", 30),
        (8, "10", None, 1),
        (9, "2", None, 2),
    ]


@pytest.mark.parametrize("within_days", [0, 7])
def test_events_without_follow_up(spark, chance, within_days):
    def generate_events(count):
        days = [None, *(date(1969, 11, 1) + timedelta(offset) for offset in range(150))]
        return [
            (chance.choice([None, "a", "b", "c"]), chance.choice(days))
            for _ in range(count)
        ]

    def has_follow_up(key, day):
        follow_up_days = (
            other_day
            for other_key, other_day in follow_ups
            if other_key == key and other_day
        )
        return (
            key
            and day
            and any(
                0 <= (other_day - day).days <= within_days
                for other_day in follow_up_days
            )
        )

    events = generate_events(800)
    follow_ups = generate_events(80)
    input_dfs = (
        make_dataframe(spark, rows, "key string, day date")
        for rows in (events, follow_ups)
    )
    result_df = without_follow_up(*input_dfs, "key", "day", within_days)
    assert collect_multiset(result_df) == Counter(
        event for event in events if not has_follow_up(*event)
    )


def test_heavy_hitters_are_exact_at_threshold(spark):
    values = ["hot"] * 300 + ["at"] * 100 + ["below"] * 99 + [None] * 500
    values += map(str, range(501))
    result_df = heavy_hitters(
        make_dataframe(spark, zip(values), "id string"), "id", one_in=10
    )
    assert collect_sorted_rows(result_df) == [("at", 100, 1000), ("hot", 300, 1000)]


def test_connected_components_on_chain_star_and_cycle_graphs(spark, scratch, chance):
    chain_nodes = chance.sample([f"c{i}" for i in range(70)], k=70)
    star_nodes = [f"h{i}" for i in range(100)]
    edges = [
        *zip(chain_nodes, chain_nodes[1:]),
        *((leaf, "h99") for leaf in star_nodes),
    ]
    edges += [("x", "y"), ("y", "z"), ("z", "x"), ("y", "x"), ("alone", "alone")]
    components_df = connected_components(
        make_dataframe(spark, edges, "a string, b string"), scratch
    )
    assert collect_multiset(components_df) == Counter(
        (node, min(nodes), len(nodes))
        for nodes in (chain_nodes, star_nodes, "xyz")
        for node in nodes
    )


def edit_distance(left, right):
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        previous_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            substitution_cost = previous_costs[j] + (left_char != right_char)
            costs.append(
                min(substitution_cost, previous_costs[j + 1] + 1, costs[-1] + 1)
            )
    return costs[-1]


@pytest.mark.parametrize("crowded_group", [3, 1_000], ids=["crowded", "sparse"])
def test_find_similar_texts_returns_all_pairs_within_edit_distance(
    spark, scratch, chance, crowded_group
):
    def misspell(text):
        for _ in range(chance.randint(0, 3)):
            position = chance.randint(0, len(text))
            text = (
                text[:position]
                + chance.choice(["", *alphabet])
                + text[position + chance.randint(0, 1) :]
            )
        return text

    alphabet = "abé\U0001f600"
    lengths = [1, 3, 5, 9, SHORT_TEXT_LENGTH, SHORT_TEXT_LENGTH + 14, 50, 70]
    words = ["".join(chance.choices(alphabet, k=length)) for length in lengths]
    rows = [
        (block, misspell(word)) for block, word in enumerate(words) for _ in range(25)
    ]
    input_df = make_dataframe(
        spark, [*rows, (None, "a"), (None, "b"), (0, None)], "block long, name string"
    )

    expected = [
        (left_block, left, right, distance)
        for (left_block, left), (right_block, right) in combinations(
            sorted(set(rows)), 2
        )
        if left_block == right_block and (distance := edit_distance(left, right)) <= 2
    ]
    assert (
        collect_sorted_rows(
            find_similar_texts(input_df, ["block"], "name", 2, scratch, crowded_group)
        )
        == expected
    )


def test_find_similar_texts_avoids_all_pairs_comparison_on_long_common_prefix(
    spark, scratch, chance
):
    prefix = "registered at the front desk without papers, later known as "
    names = [
        prefix + "".join(chance.choices(ascii_lowercase, k=12)) for _ in range(20_000)
    ]
    misspellings = [name.replace("front", "frnt")[:-1] + "#" for name in names[:5]]
    input_df = make_dataframe(
        spark, [(0, name) for name in names + misspellings], "block long, name string"
    )
    start_time = time.monotonic()
    similar_pairs = collect_sorted_rows(
        find_similar_texts(input_df, ["block"], "name", 2, scratch)
    )
    assert similar_pairs == sorted(
        (0, misspelling, name, 2) for name, misspelling in zip(names, misspellings)
    )
    # Comparing all 200 million pairs takes hours.
    assert time.monotonic() - start_time < 300
