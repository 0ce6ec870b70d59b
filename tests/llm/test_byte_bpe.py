"""Test that tree-reduced BPE encoding matches unchunked encoding for any chunk boundaries."""

from collections import Counter
from dataclasses import replace

import pytest

from tests.helpers import collect_multiset, make_dataframe, collect_sorted_rows
from tests.llm.corpus import generate_edge_case_texts, documents, random_text
from wardmart.llm.byte_bpe import decode_documents, encode_documents
from wardmart.llm.queries import load_byte_vocabulary


@pytest.mark.parametrize("leaf_size", [1, 7, 64])
def test_encoding_matches_reference_and_round_trips_for_any_leaf_size(
    chance, encode_whole, leaf_size
):
    bpe = replace(load_byte_vocabulary(), leaf_size=leaf_size)
    for text in [
        "",
        "a" * 700,
        " " * 300 + "x",
        *generate_edge_case_texts(chance, 60, 20),
    ]:
        ids = bpe.encode(text)
        assert ids.tolist() == encode_whole(text), repr(text)
        assert bpe.decode(ids) == text.encode()


def test_join_is_associative_with_empty_text_as_identity(chance, encode_whole):
    bpe = load_byte_vocabulary()
    texts = ["", *generate_edge_case_texts(chance, 300, 2)]
    for _ in range(2000):
        chunks = chance.choices(texts, k=3)
        a, b, c = map(bpe.encode, chunks)
        expected = encode_whole("".join(chunks))
        assert (
            bpe.join(bpe.join(a, b), c).tolist()
            == expected
            == bpe.join(a, bpe.join(b, c)).tolist()
        )


def test_handles_whitespace_runs_that_overflow_regex_engine(encode_whole):
    bpe = replace(load_byte_vocabulary(), leaf_size=1 << 21)
    text_within_limit = "x" + "\n" * 70_000 + " y" + " " * 70_000
    assert bpe.encode(text_within_limit).tolist() == encode_whole(text_within_limit)
    text_over_limit = " " * 1_200_000 + "x"
    assert bpe.decode(bpe.encode(text_over_limit)) == text_over_limit.encode()


def test_documents_split_across_tasks_round_trip(spark, chance, encode_whole):
    long_text = random_text(chance, 20_000)
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, long_text),
        (3, long_text),
        (3, long_text[1:]),
        (None, long_text),
    ]
    rows += [
        (4, "twice"),
        (4, "twice"),
        *enumerate(generate_edge_case_texts(chance, 10, 300), 10),
    ]
    bpe = load_byte_vocabulary()
    encoded_df = encode_documents(
        documents(spark, rows), bpe, block_size=500, decode_again=True
    )
    actual = Counter(
        (doc_id, tuple(ids), bytes(decoded))
        for doc_id, ids, decoded in encoded_df.collect()
    )
    texts = [(doc_id, text or "") for doc_id, text in rows]
    assert actual == Counter(
        (doc_id, tuple(encode_whole(text)), text.encode()) for doc_id, text in texts
    )
    assert collect_multiset(decode_documents(encoded_df, bpe)) == Counter(
        (doc_id, text.encode()) for doc_id, text in texts
    )


def test_handles_empty_input_invalid_utf8_and_null_token_ids(spark):
    bpe = load_byte_vocabulary()
    # Intentionally malformed: 0xFF is not valid UTF-8.
    malformed_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF') AS text")
    assert (
        encode_documents(malformed_df, bpe, decode_again=True).first().decoded
        == "a\ufffd".encode()
    )
    assert encode_documents(documents(spark, []), bpe).isEmpty()
    null_ids_df = make_dataframe(
        spark, [(1, None), (2, [None])], "doc_id long, ids array<int>"
    )
    assert collect_sorted_rows(decode_documents(null_ids_df, bpe)) == [
        (1, b""),
        (2, b""),
    ]
