"""Test I-Match fingerprints against the term sets they represent."""

import math
import re
from collections import Counter
from statistics import mean

import pytest
from pyspark.sql.functions import col, lit

from tests.helpers import collect_multiset, make_dataframe
from tests.llm.corpus import documents, replace_random_words, random_text
from wardmart.llm import tables
from wardmart.llm.fingerprints import (
    build_lexicon,
    fingerprint_documents,
    estimate_similarity,
)


def test_fingerprints_match_iff_lexicon_terms_match(spark, scratch, chance):
    texts = [
        random_text(chance, chance.randint(1, 60)) + " everywhere" for _ in range(300)
    ]
    texts += [
        f"{' '.join(reversed(texts[n].title().split()))}! typo{n}" for n in range(40)
    ]
    texts += [None, "", "unheard", "unseen", random_text(chance, 30_000)]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[1])]
    docs = documents(spark, rows)
    lexicon = build_lexicon(docs, scratch)
    actual = fingerprint_documents(docs, lexicon).collect()

    terms = {
        doc_id: set(re.findall(r"\w+", (text or "").lower())) for doc_id, text in rows
    }
    doc_freq = Counter(term for doc_id, _ in rows for term in terms[doc_id])
    lexicon_terms = {
        t
        for t, n in doc_freq.items()
        if 0.2 <= math.log(len(rows) / n, len(rows)) <= 0.8
    }
    dedup_keys = {
        doc_id: frozenset(terms[doc_id] & lexicon_terms) or text or ""
        for doc_id, text in rows
    }
    pairs = {(fingerprint, dedup_keys[doc_id]) for doc_id, fingerprint in actual}
    assert lexicon.count() == len(lexicon_terms)
    assert len(actual) == len(texts) + 1
    assert (
        len(pairs)
        == len(dict(pairs))
        == len(set(dedup_keys.values()))
        < len(texts) - 30
    )


def test_upper_idf_bound_excludes_rare_terms_in_large_corpus(spark, scratch):
    # With 400,000 rows, a normalized IDF of 0.8 corresponds to a document frequency of 13.2.
    texts = ["apple"] * 14 + ["pear"] * 14 + ["quince"] * 13
    filler_df = spark.range(400_000 - len(texts)).select(lit("filler").alias("text"))
    lexicon = build_lexicon(
        filler_df.union(make_dataframe(spark, zip(texts), "text string")), scratch
    )
    docs = documents(spark, enumerate(["apple", "Apple, quince filler", "pear"]))
    fingerprints = dict(fingerprint_documents(docs, lexicon).collect())
    assert lexicon.count() == 2
    assert fingerprints[0] == fingerprints[1] != fingerprints[2]


def test_similarity_decreases_with_edit_count(spark, scratch, chance):
    texts = [random_text(chance, 200) for _ in range(200)]
    lexicon = build_lexicon(documents(spark, enumerate(texts)), scratch)
    edit_counts = [0, 5, 40, 2000]
    rows = [
        (n, replace_random_words(chance, texts[n], count), str(count))
        for n in range(40)
        for count in edit_counts
    ]
    result_df = fingerprint_documents(
        documents(spark, rows), lexicon, ["doc_id", "source"]
    )
    fingerprints = {
        (doc_id, int(count)): fingerprint
        for doc_id, count, fingerprint in result_df.collect()
    }

    def mean_similarity(num_edits):
        pairs = [(fingerprints[n, 0], fingerprints[n, num_edits]) for n in range(40)]
        pairs = make_dataframe(spark, pairs, "a string, b string")
        return mean(
            value
            for (value,) in pairs.select(
                estimate_similarity(col("a"), col("b"))
            ).collect()
        )

    identical_score, light_edit_score, heavy_edit_score, unrelated_score = map(
        mean_similarity, edit_counts
    )
    assert (
        identical_score == 1 > light_edit_score > 0.9 > heavy_edit_score > 0.7
        and unrelated_score < 0.05
    )


def test_estimates_similarity_for_very_long_texts(spark, scratch):
    def make_text(start, num_words=150_000):
        return " ".join(f"w{i}" for i in range(start, start + num_words))

    # The first two documents share 130,000 of 170,000 distinct terms; the others are disjoint.
    docs = documents(
        spark,
        enumerate(
            [make_text(0), make_text(20_000), make_text(200_000), make_text(400_000, 9)]
        ),
    )
    lexicon = build_lexicon(docs, scratch, idf_band=(0.0, 1.0))
    fingerprints = dict(fingerprint_documents(docs, lexicon).collect())
    pairs = [
        (fingerprints[a], fingerprints[b]) for a, b in [(0, 1), (0, 2), (0, 3), (3, 0)]
    ]
    result_df = make_dataframe(spark, pairs, "a string, b string").select(
        estimate_similarity(col("a"), col("b"))
    )
    near_duplicate_score, *unrelated_scores = (
        value for (value,) in result_df.collect()
    )
    assert near_duplicate_score == pytest.approx(13 / 17, abs=0.2)
    assert unrelated_scores == [0, 0, 0]


@pytest.mark.usefixtures("as_if_large")
def test_lexicon_shuffle_join_matches_broadcast_join(
    spark, scratch, chance, monkeypatch
):
    docs = documents(spark, [(doc_id, random_text(chance, 30)) for doc_id in range(60)])
    lexicon = build_lexicon(docs, scratch)
    broadcast_rows = collect_multiset(fingerprint_documents(docs, lexicon))
    monkeypatch.setattr(tables, "MAX_BROADCAST_ROWS", 0)
    shuffled_df = fingerprint_documents(docs, lexicon)
    plan = shuffled_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Broadcast|Python|Arrow|Pandas", plan)
    assert collect_multiset(shuffled_df) == broadcast_rows


def test_handles_empty_input(spark, scratch):
    docs = documents(spark, [])
    assert fingerprint_documents(docs, build_lexicon(docs, scratch)).isEmpty()
