"""Whole-word and character n-gram features for the toxicity model."""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, log, when, zeroifnull

from wardmart.llm.batches import split_batches
from wardmart.llm.words import hash_strings, ragged_range, split_words, string_bytes

NGRAM_BYTES = (3, 4, 5)

# N-gram keys are packed bytes. Whole-word keys are hashes with the sign bit set, so are negative.
_WHOLE_WORD_FLAG = 1 << 63
# A feature is discriminative only if it is this many times as frequent in positive texts.
_MIN_ODDS_RATIO = 8
# Approximate upper bound on features selected by chance. Training down-weights them.
_MAX_FALSE_DISCOVERIES = 100


@dataclass(frozen=True)
class Vocabulary:
    """The features that have an embedding, with their log-odds for the positive class."""

    keys: np.ndarray
    evidence: np.ndarray

    @property
    def is_word(self) -> np.ndarray:
        """Boolean mask that is True for whole-word features and False for character n-grams."""
        return self.keys < 0

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index and vocabulary index of each known feature, ordered by word."""
        word_ids, keys = features(words)
        feature_ids = pc.index_in(keys, pa.array(self.keys)).fill_null(-1).to_numpy()
        in_vocabulary = feature_ids >= 0
        return word_ids[in_vocabulary], feature_ids[in_vocabulary]


def features(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Extract features as parallel arrays of word indices and feature keys, ordered by word."""
    markers = (pa.scalar(marker, words.type) for marker in ("<", ">", ""))
    delimited = pc.binary_join_element_wise(next(markers), words, *markers)
    offsets, data = string_bytes(delimited)
    word_ids = np.repeat(np.arange(len(words), dtype=np.int32), np.diff(offsets))
    bytes_left = offsets[1:][word_ids] - np.arange(len(data))
    # Strided view that reads the eight bytes starting at each offset as one int64.
    packed = np.ndarray(
        len(data), "<i8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )

    keys = np.empty((len(data), 1 + len(NGRAM_BYTES)), np.int64)
    is_valid = np.zeros(keys.shape, bool)
    keys[offsets[:-1], 0] = (hash_strings(delimited) | _WHOLE_WORD_FLAG).view(np.int64)
    is_valid[offsets[:-1], 0] = True
    for column, size in enumerate(NGRAM_BYTES, 1):
        keys[:, column], is_valid[:, column] = (
            packed & ((1 << 8 * size) - 1),
            bytes_left >= size,
        )
    valid_indices = np.flatnonzero(is_valid)
    return word_ids[valid_indices // keys.shape[1]], keys.ravel()[valid_indices]


def fit_vocabulary(
    sample: DataFrame, max_discriminative: int, max_common: int
) -> Vocabulary:
    """Select features from a sample with ``text`` and ``label`` (0 or 1) columns.

    A positive text has hundreds of rare features that could correlate spuriously with its label.
    To avoid overfitting, only two groups get an embedding: the most common features, which provide
    context, and discriminative features, which are significantly over-represented in positive texts
    according to a G-test corrected for multiple comparisons.
    """
    counts = (
        sample.select("label", "text")
        .mapInArrow(_count_document_frequencies, "key long, label int, texts long")
        .groupBy("key")
        .agg(
            F.sum(col("texts") * col("label")).alias("hits"),
            F.sum("texts").alias("texts"),
        )
        .filter("texts > 1")
        .cache()
    )
    n_features, total_positive, total_count = counts.agg(
        count("*"), zeroifnull(F.sum("hits")), zeroifnull(F.sum("texts"))
    ).first()
    base_rate = (total_positive + 1) / (total_count + 2)
    n_positive = col("hits")
    n_negative = col("texts") - col("hits")
    log_likelihood_ratio = sum(
        zeroifnull(observed * log(observed / col("texts") / expected_rate))
        for observed, expected_rate in (
            (n_positive, base_rate),
            (n_negative, 1 - base_rate),
        )
    )
    log_odds = log((n_positive / base_rate + 1) / (n_negative / (1 - base_rate) + 1))
    is_significant = log_likelihood_ratio > math.log1p(
        n_features / _MAX_FALSE_DISCOVERIES
    )
    is_discriminative = is_significant & (log_odds > math.log(_MIN_ODDS_RATIO))
    scored = counts.withColumn(
        "evidence", when(is_discriminative, log_odds).otherwise(0.0)
    )
    discriminative = (
        scored.filter(is_discriminative)
        .orderBy(log_likelihood_ratio.desc(), "key")
        .limit(max_discriminative)
    )
    common = [
        scored.filter(predicate).orderBy(desc("texts"), "key").limit(max_common)
        for predicate in ("key < 0", "key >= 0")
    ]
    rows = (
        discriminative.union(common[0])
        .union(common[1])
        .select("key", "evidence")
        .collect()
    )
    counts.unpersist()
    selected = dict(sorted(rows))
    return Vocabulary(
        np.fromiter(selected, np.int64), np.fromiter(selected.values(), np.float32)
    )


def _count_document_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each feature's document frequency per batch and label."""
    for batch in split_batches(batches, 1 << 18):
        for label in (0, 1):
            words = split_words(
                batch["text"].filter(pc.equal(batch["label"], label)), False
            )
            word_ids, keys = features(words.spellings)
            keys, codes = np.unique(keys, return_inverse=True)
            sizes = np.bincount(word_ids)
            feature_ids = codes[
                ragged_range(
                    (np.cumsum(sizes) - sizes)[words.codes], sizes[words.codes]
                )
            ]
            text_ids = np.repeat(
                np.arange(len(words.starts) - 1), np.diff(words.starts)
            )
            pairs = np.sort(np.repeat(text_ids, sizes[words.codes]) << 32 | feature_ids)
            unique_pairs = pairs[np.diff(pairs, prepend=-1) > 0]
            doc_freqs = np.bincount(unique_pairs & 0xFFFFFFFF, minlength=len(keys))
            labels = np.full(len(keys), label, np.int32)
            yield pa.record_batch({"key": keys, "label": labels, "texts": doc_freqs})
