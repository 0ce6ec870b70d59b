"""Byte-level BPE as a monoid: encode chunks independently and join their token ids associatively.

``join(encode(a), encode(b)) == encode(a + b)`` for all texts, so a text can be split anywhere and
tree-reduced. Within a task, a text is halved recursively down to the leaf size. Long documents are
also split into blocks that are encoded by separate tasks and joined afterwards.
"""

import base64
import re
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, coalesce, octet_length, sha2

from wardmart.llm.batches import Rows, map_groups, map_rows
from wardmart.llm.tables import repeat_rows, text_or_empty

# The GPT-2 pre-tokenization pattern, and the characters that its \s matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_WHITESPACE_CHARS = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

_WHITESPACE_PATTERN = re.compile(f"[{_WHITESPACE_CHARS}]")
# The pattern's lookahead overflows tiktoken's stack on a very long run of whitespace.
_LONG_RUN_LENGTH = 1 << 16
_LONG_WHITESPACE_PATTERN = re.compile(
    f"(?<![{_WHITESPACE_CHARS}])([{_WHITESPACE_CHARS}]{{{_LONG_RUN_LENGTH},}})(?![^{_WHITESPACE_CHARS}])"
)


@dataclass(frozen=True)
class ByteBpe:
    """A byte-level BPE tokenizer. Leaf chunks hold at most ``leaf_size`` characters or ids."""

    rank_file: bytes = field(repr=False)
    leaf_size: int = 4096

    @classmethod
    def load(cls, path: str, leaf_size: int = 4096) -> Self:
        """Load a ``.tiktoken`` file with one base64-encoded token and its rank per line."""
        return cls(Path(path).read_bytes(), leaf_size)

    def encode(self, text: str) -> np.ndarray:
        """Encode text as token ids, without special tokens."""
        if len(text) <= self.leaf_size:
            return self._encode_leaf(text)
        middle = len(text) // 2
        return self.join(self.encode(text[:middle]), self.encode(text[middle:]))

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Join two texts' token ids, re-encoding only between the nearest split boundaries."""
        tail = self._after_last_cut(left)
        head = self._before_first_cut(right)
        prefix_ids = left[: len(left) - len(self._encode_leaf(tail))]
        suffix_ids = right[len(self._encode_leaf(head)) :]
        return np.concatenate([prefix_ids, self._encode_leaf(tail + head), suffix_ids])

    def join_all(self, parts: Sequence[np.ndarray]) -> np.ndarray:
        """Join the token ids of one or more consecutive texts with a balanced tree reduction."""
        if len(parts) == 1:
            return parts[0]
        middle = len(parts) // 2
        return self.join(self.join_all(parts[:middle]), self.join_all(parts[middle:]))

    def decode(self, ids: np.ndarray) -> bytes:
        """Decode token ids to bytes rather than text, since a chunk may end mid-character."""
        if len(ids) <= self.leaf_size:
            return self._tokens.take(ids).buffers()[2].to_pybytes() if len(ids) else b""
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])

    def _after_last_cut(self, ids: np.ndarray, window_size: int = 8) -> str:
        window = self.decode(ids[-window_size:]).decode(errors="ignore")
        for position in range(len(window) - 1, 0, -1):
            if is_split_boundary(window[position - 1], window[position]):
                return window[position:]
        return (
            window
            if window_size >= len(ids)
            else self._after_last_cut(ids, 4 * window_size)
        )

    def _before_first_cut(self, ids: np.ndarray, window_size: int = 8) -> str:
        window = self.decode(ids[:window_size]).decode(errors="ignore")
        for position in range(1, len(window)):
            if is_split_boundary(window[position - 1], window[position]):
                return window[:position]
        return (
            window
            if window_size >= len(ids)
            else self._before_first_cut(ids, 4 * window_size)
        )

    def _encode_leaf(self, text: str) -> np.ndarray:
        ids: list[int] = []
        parts = (
            _LONG_WHITESPACE_PATTERN.split(text)
            if len(text) >= _LONG_RUN_LENGTH
            else [text]
        )
        for index, part in enumerate(parts):
            ids += (
                self._as_one_match if index % 2 else self._by_pattern
            ).encode_ordinary(part)
        return np.fromiter(ids, np.int32, len(ids))

    @cached_property
    def _ranks(self) -> dict[bytes, int]:
        lines = (line.rpartition(b" ") for line in self.rank_file.splitlines() if line)
        return {base64.b64decode(token): int(rank) for token, _, rank in lines}

    @cached_property
    def _tokens(self) -> pa.Array:
        by_rank = {rank: token for token, rank in self._ranks.items()}
        return pa.array(
            [by_rank.get(rank, b"") for rank in range(max(by_rank) + 1)], pa.binary()
        )

    @cached_property
    def _by_pattern(self) -> tiktoken.Encoding:
        return self._encoding(SPLIT_PATTERN)

    @cached_property
    def _as_one_match(self) -> tiktoken.Encoding:
        return self._encoding(r"(?s).+")

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )


def is_split_boundary(prev_char: str, next_char: str) -> bool:
    """Check whether the split pattern always splits between two characters, in any context.

    No match extends from a letter to a non-letter, from a digit to a non-digit, or from
    non-whitespace to whitespace. The pattern has no lookbehind, and uses lookahead only after
    whitespace. BPE merges stay within a match, so both sides of a boundary tokenize independently.
    """
    if _WHITESPACE_PATTERN.match(next_char):
        return not _WHITESPACE_PATTERN.match(prev_char)
    prev_class = unicodedata.category(prev_char)[0]
    next_category = unicodedata.category(next_char)
    # An unassigned code point may be a letter in a newer Unicode version.
    return (
        prev_class in "LN" and prev_class != next_category[0] and next_category != "Cn"
    )


def encode_documents(
    docs: DataFrame, bpe: ByteBpe, block_size: int = 1 << 16, decode_again: bool = False
) -> DataFrame:
    """Tokenize each input row into ``doc_id`` and ``ids``, keeping duplicates and null doc ids.

    Null and empty texts produce no tokens. Texts over ``block_size`` bytes are distributed across
    tasks in blocks of ``block_size`` characters; no other text is shuffled. ``decode_again`` adds
    a ``decoded`` bytes column in the same pass, for round-trip verification.
    """
    output_fields = "ids array<int>" + ", decoded binary" * decode_again
    key_fields = "doc_id long, digest string"

    def build_output(ids: np.ndarray) -> tuple:
        return (ids, bpe.decode(ids)) if decode_again else (ids,)

    def encode_document(doc_id: int, text: str) -> Rows:
        yield doc_id, *build_output(bpe.encode(text))

    def split_into_blocks(doc_id: int, digest: str, text: str) -> Rows:
        for start in range(0, len(text), block_size):
            yield doc_id, digest, start, text[start : start + block_size]

    def encode_block(
        doc_id: int, digest: str, start: int, text: str, copies: int
    ) -> Rows:
        yield doc_id, digest, copies, start, bpe.encode(text)

    def join_blocks(key: tuple, blocks: Rows) -> Rows:
        doc_id, _, copies = key
        yield doc_id, copies, *build_output(
            bpe.join_all([ids for _, ids in sorted(blocks)])
        )

    texts = docs.select("doc_id", text_or_empty())
    is_long = octet_length("text") > block_size
    long_texts = texts.filter(is_long).select(
        "doc_id", sha2("text", 256).alias("digest"), "text"
    )
    blocks = map_rows(
        long_texts, split_into_blocks, f"{key_fields}, start long, text string"
    )
    encoded_blocks = map_rows(
        blocks.groupBy(*blocks.columns).count(),
        encode_block,
        f"{key_fields}, copies long, start long, ids array<int>",
    )
    encoded_long = map_groups(
        encoded_blocks,
        ["doc_id", "digest", "copies"],
        join_blocks,
        f"doc_id long, copies long, {output_fields}",
        rows_per_batch=1,
    )
    encoded_short = map_rows(
        texts.filter(~is_long), encode_document, f"doc_id long, {output_fields}"
    )
    return encoded_short.unionByName(repeat_rows(encoded_long, "copies"))


def decode_documents(encoded: DataFrame, bpe: ByteBpe) -> DataFrame:
    """Decode each input row's ``ids``, returning ``doc_id`` and the ``decoded`` bytes.

    A null array decodes to empty bytes, and null elements are skipped. An id beyond the vocabulary
    raises an error.
    """
    ids = coalesce(array_compact("ids"), array().cast("array<int>"))
    return map_rows(
        encoded.select("doc_id", ids.alias("ids")),
        lambda doc_id, ids: [(doc_id, bpe.decode(ids))],
        "doc_id long, decoded binary",
    )
