"""Hashed word shingles and task-local operations on shingle sets."""

import hashlib
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardmart.llm.words import hash_strings, mix_bits, split_words

SKETCH_SIZE = 128

_HASH_MULTIPLIERS = (
    mix_bits(np.arange(1, SKETCH_SIZE + 1, dtype=np.uint64)) | 1
).astype(np.uint32)
_BATCH_SIZE = 2048


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct hashes of each text's shingles of ``size`` lowercase words.

    A text with fewer words, including an empty one, yields a single shingle of all its words.
    """
    words = split_words(texts)
    word_hashes = hash_strings(pc.utf8_rpad(words.spellings, 1))[words.codes]
    # Zero-pad each text so that its shingles do not cross into the next text.
    padded = np.insert(word_hashes, np.repeat(words.starts[1:], size), 0)
    rolling_hash = np.zeros(len(padded) - size + 1, np.uint64)
    for step in range(size):
        rolling_hash = (
            rolling_hash * 0x9E3779B97F4A7C15 + padded[step : step + len(rolling_hash)]
        )
    shingles = mix_bits(rolling_hash).view(np.int64)
    starts = words.starts[:-1] + size * np.arange(len(texts))
    for start, count in zip(starts, np.maximum(np.diff(words.starts) - size + 1, 1)):
        text_shingles = np.sort(shingles[start : start + count])
        yield text_shingles[np.append(True, text_shingles[1:] != text_shingles[:-1])]


def set_digest(shingles: np.ndarray) -> bytes:
    """Return a 128-bit digest of a sorted shingle set."""
    return hashlib.blake2b(shingles, digest_size=16).digest()


def minhash_signature(shingles: np.ndarray) -> np.ndarray:
    """Compute a MinHash signature over ``SKETCH_SIZE`` permutations, truncated to 16 bits each.

    Two signatures match at a given position with probability equal to the sets' Jaccard similarity.
    """
    values = shingles.astype(np.uint32)
    batch_minima = [
        (values[start : start + _BATCH_SIZE, None] * _HASH_MULTIPLIERS).min(axis=0)
        for start in range(0, len(values), _BATCH_SIZE)
    ]
    return np.minimum.reduce(batch_minima).astype(np.int16)


def intersection_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes by matrix multiplication. The diagonal is 0."""
    _, columns, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    rows = np.repeat(np.arange(len(sets)), list(map(len, sets)))[is_shared[columns]]
    columns = (np.cumsum(is_shared) - 1)[columns[is_shared[columns]]]
    sizes = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, n_shared := is_shared.sum(), _BATCH_SIZE):
        in_batch = (start <= columns) & (columns < start + _BATCH_SIZE)
        incidence = np.zeros(
            (len(sets), min(_BATCH_SIZE, n_shared - start)), np.float32
        )
        incidence[rows[in_batch], columns[in_batch] - start] = 1
        sizes += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(sizes, 0)
    return sizes


def label_connected_components(
    n: int, is_linked: Callable[[int, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Label each of ``n`` nodes with the lowest node index in its connected component.

    ``is_linked(node, others)`` is only called with ``others`` not yet assigned to a component.
    """
    labels = np.arange(n)
    unvisited = labels.copy()
    while len(unvisited):
        root, unvisited = unvisited[0], unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            is_neighbour = is_linked(frontier.pop(), unvisited)
            labels[unvisited[is_neighbour]] = root
            frontier.extend(unvisited[is_neighbour])
            unvisited = unvisited[~is_neighbour]
    return labels
