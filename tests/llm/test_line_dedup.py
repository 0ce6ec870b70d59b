"""Test patience diff alignment, and line deduplication against a sequential brute-force pass."""

from collections import Counter
from itertools import pairwise

import pytest

from tests.helpers import collect_multiset, collect_sorted_rows
from tests.llm.corpus import CONFLICTING_COLUMNS, documents, random_text
from wardmart.llm.line_dedup import SECTION_LINES, find_duplicate_blocks, dedup_lines
from wardmart.llm.patience import align


def test_alignment_anchors_on_unique_lines():
    assert align("}}}f", "f}}}") == [(3, 0)]
    assert align("abXcd", "cdYabcd") == [(0, 3), (1, 4), (3, 5), (4, 6)]


def test_alignment_is_strictly_increasing_and_empty_only_for_disjoint_inputs(chance):
    for _ in range(2000):
        left, right = (
            chance.choices("abcdefgh", k=chance.randint(0, 12)) for _ in range(2)
        )
        matches = align(left, right)
        assert all(left[a] == right[b] for a, b in matches)
        assert all(a < c and b < d for (a, b), (c, d) in pairwise(matches))
        assert bool(matches) == bool(set(left) & set(right))


@pytest.mark.usefixtures("as_if_large")
def test_removes_exactly_the_long_lines_seen_in_earlier_documents(
    spark, scratch, chance
):
    line_pool = [f"{i:020d} {random_text(chance, 3)}" for i in range(3000)]
    line_pool += ["a line that a third of the documents have"] * 200
    line_counts = [chance.randint(1, 12) for _ in range(300)] + [3 * SECTION_LINES] * 3
    texts = [
        "\n".join(chance.choices(line_pool, k=num_lines)) for num_lines in line_counts
    ]
    texts += [texts[0]] * 150
    chance.shuffle(texts)

    seen, expected = set(), []
    for doc_id, text in enumerate(texts):
        expected.append(
            (doc_id, "\n".join(line for line in text.split("\n") if line not in seen))
        )
        seen.update(text.split("\n"))
    result_df = dedup_lines(documents(spark, enumerate(texts)), scratch)
    assert collect_sorted_rows(result_df, "doc_id", "text") == expected


def test_removes_short_lines_only_in_duplicate_blocks_even_across_sections(
    spark, scratch
):
    shared_block = "one line\n\nanother\n}\nthe last"
    filler = "".join(f"filler {i}\n" for i in range(SECTION_LINES - 2))
    rows = [
        (1, f"title\n{shared_block}"),
        (2, "the last\nown\n}"),
        (3, f"{filler} {shared_block}\r\nend"),
    ]
    docs = documents(spark, rows)
    blocks_df = find_duplicate_blocks(docs, scratch).drop("text_hash")
    assert collect_sorted_rows(blocks_df) == [
        (3, SECTION_LINES - 2, SECTION_LINES + 2, 1, 1)
    ]
    assert collect_sorted_rows(dedup_lines(docs, scratch), "doc_id", "text") == [
        *rows[:2],
        (3, f"{filler}end"),
    ]


def test_removes_block_of_frequent_lines_that_first_occur_separately(spark, scratch):
    menu = ["Home page", "About us", "Contact"]
    footer = "a footer that every page has"
    filler = "".join(f"filler {i}\n" for i in range(SECTION_LINES - 1))
    earlier_texts = [*menu, footer, filler + "\n".join(menu), f"{footer}\nContact"]
    later_texts = ["\n".join([f"own {i}", *menu]) for i in range(12)]
    later_texts += [f"{footer}\nContact\nown {i}" for i in range(12, 24)]
    docs = documents(spark, enumerate(earlier_texts + later_texts))
    # "Contact" is the only short line in enough documents to also be removed outside a block.
    expected = [
        *earlier_texts[:-2],
        filler + "\n".join(menu[:-1]),
        "",
        *(f"own {n}" for n in range(24)),
    ]
    assert collect_sorted_rows(dedup_lines(docs, scratch), "doc_id", "text") == list(
        enumerate(expected)
    )

    blocks_df = find_duplicate_blocks(docs, scratch).filter("last_line > first_line")
    assert collect_sorted_rows(
        blocks_df, "doc_id", "first_line", "last_line", "source_doc_id"
    ) == [
        *((doc_id, 1, 3, 4) for doc_id in range(6, 18)),
        *((doc_id, 0, 1, 5) for doc_id in range(18, 30)),
    ]


def test_removes_isolated_short_line_with_high_document_frequency(spark, scratch):
    frequent_rows = [
        (n, f"own {n}\nRead more\nend {n}\n\n Read more") for n in range(20)
    ]
    infrequent_rows = [(n, f"own {n}\nYes\nend {n}\nYes") for n in range(20, 39)] * 2
    result_df = dedup_lines(documents(spark, frequent_rows + infrequent_rows), scratch)
    deduped_rows = [(n, f"own {n}\nend {n}\n") for n in range(1, 20)]
    assert collect_multiset(result_df, "doc_id", "text") == Counter(
        [frequent_rows[0], *deduped_rows, *infrequent_rows]
    )


@pytest.mark.parametrize("drop_emptied", [False, True])
def test_handles_edge_case_rows(spark, scratch, drop_emptied):
    line = "a line that is long enough"
    unchanged_rows = [
        (1, f"{line}\n{line}"),
        (1, f"{line}\n{line}"),
        (2, None),
        (3, ""),
        (None, line),
    ]
    docs = documents(
        spark,
        [*unchanged_rows, (4, f"{line}\nx"), (4, f"y\n{line}"), (5, f"{line}\n ")],
    )
    result_df = dedup_lines(docs, scratch, drop_emptied=drop_emptied)
    emptied_rows = [] if drop_emptied else [(5, " ")]
    assert result_df.dtypes == docs.dtypes
    assert collect_multiset(result_df, "doc_id", "text") == Counter(
        [*unchanged_rows, (4, "x"), (4, "y"), *emptied_rows]
    )
    assert set(collect_multiset(result_df, *CONFLICTING_COLUMNS)) == {
        tuple(CONFLICTING_COLUMNS)
    }


def test_handles_empty_input(spark, scratch):
    assert dedup_lines(documents(spark, []), scratch).isEmpty()
