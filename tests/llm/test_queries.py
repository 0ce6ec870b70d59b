"""Test the built-in queries on the sample tables against SQL or Python reference results."""

from collections import Counter
from hashlib import sha256

import duckdb
import pytest

from tests.helpers import collect_multiset, run_with_shuffle_loss, collect_sorted_rows
from tests.llm.test_jaccard_join import brute_force_clusters
from tests.llm.test_token_counts import count_tokens_unchunked
from wardmart.llm import queries, queries_sql


@pytest.fixture(scope="module")
def sql(samples):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "pages"):
            connection.read_parquet(f"{samples}/{name}.parquet").create_view(name)
        yield lambda statement: sorted(connection.sql(statement).fetchall())


@pytest.fixture(scope="module")
def texts(sql):
    return sql("SELECT doc_id, text FROM documents")


def test_nearest_vectors(spark, samples, sql):
    assert collect_sorted_rows(queries.nearest_vectors(spark, samples)) == sql(
        queries_sql.NEAREST_VECTORS
    )


def test_source_mix(spark, samples, sql):
    actual = collect_sorted_rows(queries.source_mix(spark, samples))
    for row, expected in zip(actual, sql(queries_sql.SOURCE_MIX_TARGETS), strict=True):
        assert row[:4] == pytest.approx(expected)
        assert row[4] in (0, row[1], 2 * row[1])


def test_byte_bpe_digests(spark, samples, texts, encode_whole):
    def compute_digests(text):
        ids = encode_whole(text)
        return len(ids), *(
            sha256(s.encode()).hexdigest() for s in (",".join(map(str, ids)), text)
        )

    expected = [(doc_id, *compute_digests(text)) for doc_id, text in texts]
    assert collect_sorted_rows(queries.byte_bpe_digests(spark, samples)) == expected


def test_token_counts(spark, samples, texts):
    expected = Counter((*row, row[2] > 4096) for row in count_tokens_unchunked(texts))
    assert collect_multiset(queries.token_counts(spark, samples)) == expected


def test_near_duplicate_classes_recover_from_executor_loss(spark, samples, texts):
    result_df = run_with_shuffle_loss(
        spark, lambda: queries.near_duplicate_classes(spark, samples), 2
    )
    assert collect_sorted_rows(result_df.drop("copy_of")) == brute_force_clusters(
        [text for _, text in texts]
    )


def test_document_licenses(spark, samples, texts):
    license_markers = {
        "MIT": "MIT License",
        "GPL-3.0": "GNU General",
        "Apache-2.0": "Apache License",
        "CC-BY-NC-4.0": "CC BY-NC",
        "All-Rights-Reserved": "rights reserved",
    }
    expected = Counter(
        (doc_id, name)
        for doc_id, text in texts
        for name in [name for name, marker in license_markers.items() if marker in text]
        or [None]
    )
    assert (
        collect_multiset(queries.document_licenses(spark, samples), "doc_id", "license")
        == expected
    )


def test_deduplicated_lines_preserve_distinct_lines_and_drop_long_duplicates(
    spark, samples, texts
):
    actual = collect_sorted_rows(queries.deduplicated_lines(spark, samples))
    doc_frequency = Counter(
        line for _, text, _ in actual for line in set(text.splitlines())
    )
    assert [len(text) + removed for _, text, removed in actual] == [
        len(text) for _, text in texts
    ]
    assert doc_frequency.keys() == {
        line for _, text in texts for line in text.splitlines()
    }
    assert all(count == 1 for line, count in doc_frequency.items() if len(line) >= 20)


def test_identical_texts_have_identical_fingerprints(spark, samples, texts):
    fingerprints = dict(queries.fingerprints(spark, samples).collect())
    assert len({(text, fingerprints[doc_id]) for doc_id, text in texts}) == len(
        set(dict(texts).values())
    )


def test_url_verdicts_cover_every_page(spark, samples, sql):
    classified_df = queries.url_verdicts(spark, samples).filter(
        "verdict IN ('allow', 'block')"
    )
    assert collect_sorted_rows(classified_df, "page_id") == sql(
        "SELECT page_id FROM pages"
    )
