"""Test that chunked token counts exactly match the tokenizer library's counts on the full text."""

import json
import os
from collections import Counter
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.helpers import collect_multiset
from tests.llm.corpus import generate_edge_case_texts, documents, random_text
from wardmart.llm import token_counts
from wardmart.llm.queries import load_piece_vocabulary
from wardmart.llm.token_counts import count_tokens
from wardmart.llm.token_models import load_token_model


@pytest.fixture(scope="module")
def byte_level_file():
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def count_tokens_unchunked(rows):
    tokenizer = SentencePieceProcessor(model_proto=load_piece_vocabulary().model_file)
    texts = [(doc_id, text or "") for doc_id, text in rows]
    return Counter(
        (doc_id, len(text.encode()), len(tokenizer.encode(text)))
        for doc_id, text in texts
    )


@pytest.mark.parametrize(("chunk_size", "overlap"), [(50, 40), (1 << 15, 128)])
def test_counts_are_independent_of_chunking(
    spark, scratch, chance, chunk_size, overlap
):
    long_text = random_text(chance, 20_000)
    rows = [
        (1, None),
        (2, ""),
        (None, long_text),
        (3, long_text),
        (3, long_text),
        (3, long_text[1:]),
        (4, " " * 51),
    ]
    rows += enumerate(generate_edge_case_texts(chance, 200, 60), 10)
    result_df = count_tokens(
        documents(spark, rows), load_piece_vocabulary(), scratch, chunk_size, overlap
    )
    assert collect_multiset(result_df) == count_tokens_unchunked(rows)


def test_retries_only_misaligned_documents_with_larger_overlap(
    spark, scratch, chance, monkeypatch
):
    original_encode = token_counts._encode_chunks
    attempts = []

    def encode_spy(texts_df, model, step, overlap):
        attempts.append((overlap, texts_df.count()))
        return original_encode(texts_df, model, step, overlap)

    monkeypatch.setattr(token_counts, "_encode_chunks", encode_spy)
    rows = [(1, random_text(chance, 500)), (2, f"x {'a' * 301} y" * 5), (3, "a" * 3001)]
    result_df = count_tokens(
        documents(spark, rows), load_piece_vocabulary(), scratch, 100, overlap=16
    )
    assert collect_multiset(result_df) == count_tokens_unchunked(rows)
    assert attempts == [(16, 3), (512, 2), (16_384, 1)]


def test_byte_level_counts_do_not_split_added_tokens(
    spark, scratch, chance, byte_level_file
):
    tokenizer = Tokenizer.from_file(str(byte_level_file))
    texts = [
        "",
        random_text(chance, 3000),
        "a<|endoftext|>" * 40,
        *generate_edge_case_texts(chance, 200, 60),
    ]
    expected = Counter(
        (
            doc_id,
            len(text.encode()),
            len(tokenizer.encode(text, add_special_tokens=False)),
        )
        for doc_id, text in enumerate(texts)
    )
    model = load_token_model(str(byte_level_file))
    assert (
        collect_multiset(
            count_tokens(documents(spark, enumerate(texts)), model, scratch, 50, 40)
        )
        == expected
    )


def test_count_after_stable_boundary_is_independent_of_chunk_offset(
    chance, byte_level_file
):
    for model in (load_piece_vocabulary(), load_token_model(str(byte_level_file))):
        for text in generate_edge_case_texts(chance, 300, 12):
            offset = chance.randrange(len(text))
            full_starts, chunk_starts = model.token_starts(text), model.token_starts(
                text[offset:]
            )
            for boundary in {start + offset for start in chunk_starts if start}:
                if model.is_stable(text[boundary - 1], text[boundary]):
                    suffix_count = sum(
                        start + offset >= boundary for start in chunk_starts
                    )
                    assert suffix_count == sum(
                        start >= boundary for start in full_starts
                    )


@pytest.mark.parametrize(
    ("change", "reason"),
    [
        ({"normalizer": {"type": "NFC"}}, "rewrites text"),
        ({"pre_tokenizer": {"type": "Whitespace"}}, "byte-level pattern"),
        ({"added_tokens": [{"single_word": True}]}, "text around them"),
    ],
)
def test_rejects_tokenizer_without_guaranteed_stable_boundaries(
    tmp_path, byte_level_file, change, reason
):
    modified_file = tmp_path / "changed.json"
    modified_file.write_text(
        json.dumps(json.loads(byte_level_file.read_bytes()) | change)
    )
    with pytest.raises(ValueError, match=reason):
        load_token_model(str(modified_file))


def test_empty_input(spark, scratch):
    assert count_tokens(
        documents(spark, []), load_piece_vocabulary(), scratch
    ).isEmpty()
