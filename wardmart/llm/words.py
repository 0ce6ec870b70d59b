"""Word tokenisation for Spark columns and for Arrow arrays within a task."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import array_remove, lower, split

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


def terms(text: Column) -> Column:
    """Split text into lowercase runs of Unicode letters, marks and digits, preserving order."""
    return array_remove(split(lower(text), r"[^\p{L}\p{M}\p{N}]+"), "")


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words. Text ``i`` is ``spellings[codes[starts[i]:starts[i + 1]]]``."""

    starts: np.ndarray
    codes: np.ndarray
    spellings: pa.Array


def split_words(texts: pa.Array, keep_punctuation: bool = True) -> TokenizedTexts:
    """Split texts into lowercase words on whitespace and, optionally, ASCII punctuation."""
    texts = texts.fill_null("")
    if not keep_punctuation:
        offsets, data = string_bytes(texts)
        cleaned = pa.py_buffer(data.tobytes().translate(_PUNCTUATION_TO_SPACE))
        texts = pa.LargeStringArray.from_buffers(
            len(texts), pa.py_buffer(offsets), cleaned
        )
    tokens = pc.utf8_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    # Leading or trailing whitespace produces empty tokens.
    empty_indices = np.flatnonzero(codes == pc.index(encoded.dictionary, "").as_py())
    starts = tokens.offsets.to_numpy()
    return TokenizedTexts(
        starts - np.searchsorted(empty_indices, starts),
        np.delete(codes, empty_indices),
        pc.utf8_lower(encoded.dictionary),
    )


def string_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the strings' byte offsets, including the end offset, and their UTF-8 data buffer."""
    strings = strings.cast(pa.large_string())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[strings.offset :][: len(strings) + 1]
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each non-empty string, deterministic across processes."""
    offsets, data = string_bytes(strings)
    indexed_bytes = (
        ragged_range(np.ones(len(strings), int), np.diff(offsets)) << 8
    ) | data
    return mix_bits(
        np.add.reduceat(mix_bits(indexed_bytes.view(np.uint64)), offsets[:-1])
    )


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixing function to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def ragged_range(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )
