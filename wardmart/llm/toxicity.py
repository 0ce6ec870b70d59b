"""Toxicity scoring with a bidirectional GRU over overlapping sliding windows.

Each word is represented by its word embedding concatenated with the sum of its character n-gram
embeddings, so out-of-vocabulary words still contribute. Attention pooling yields one logit per
window. The text-level logit is a smooth maximum of the top-k window logits: one clear insult is
enough regardless of text length, while an ambiguous word matters only if it recurs. Training
requires only text-level labels.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count_if,
    length,
    lit,
    xxhash64,
)

from wardmart.llm.batches import split_batches
from wardmart.llm.gru import Adam, Weights, init_weights, sigmoid, window_logits
from wardmart.llm.tables import text_or_empty
from wardmart.llm.word_features import Vocabulary, fit_vocabulary
from wardmart.llm.words import ragged_range, split_words
from wardmart.scratch import ScratchSpace

WINDOW_WORDS = 32
WINDOW_STRIDE = 26
TOP_K_WINDOWS = 4

_POOLING_TEMPERATURE = 1.5
_WINDOW_BATCH_SIZE = 512


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters and sampling limits.

    The sample contains at most ``texts_per_label`` texts per label and excludes texts longer than
    ``longest_text`` characters. These limits bound training memory and time. They do not apply to
    scoring, which processes every text in full.
    """

    texts_per_label: int = 1500
    longest_text: int = 20_000
    telling_features: int = 20_000
    common_features: int = 100
    embedding_size: int = 6
    hidden_size: int = 8
    steps: int = 120
    texts_per_step: int = 32
    learning_rate: float = 0.04
    seed: int = 0


class _Windows(NamedTuple):
    """Sliding windows grouped by text. ``firsts[i]`` is the index of text ``i``'s first window."""

    firsts: np.ndarray
    first_words: np.ndarray
    spellings: np.ndarray  # shape (step, window); short texts are padded with -1
    vectors: np.ndarray  # one row per spelling, plus a final zero row for padding
    feature_owners: np.ndarray
    features: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """A trained toxicity classifier, small enough to be serialised in the task closure."""

    vocabulary: Vocabulary
    weights: Weights

    def assess(self, text: Column) -> Column:
        """Return a struct of ``score`` and ``at_word``, the most toxic window's word offset."""

        @arrow_udf("score double, at_word long")
        def toxicity(texts: pa.Array) -> pa.Array:
            batches = split_batches(pa.table({"text": texts}).to_batches())
            columns = map(
                np.concatenate, zip(*(self.score(batch["text"]) for batch in batches))
            )
            return pa.StructArray.from_arrays(list(columns), ["score", "at_word"])

        return toxicity(text)

    def score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's toxicity probability and the word offset of its most toxic window."""
        windows = self._cut(texts)
        logits, top_indices = self._worst_windows(windows)
        # Round off floating-point noise that depends on how the texts were batched.
        scores = sigmoid(_log_mean_exp(logits).astype(float)).round(6)
        return scores, windows.first_words[top_indices[0]]

    def gradients(self, texts: pa.Array, labels: np.ndarray) -> Weights:
        """Compute the gradients of the mean cross-entropy loss for a batch of labelled texts."""
        windows = self._cut(texts)
        word_ids = windows.spellings[:, self._worst_windows(windows)[1].ravel()]
        logits, backward = self._read(windows, word_ids)
        logits = logits.reshape(TOP_K_WINDOWS, -1)
        pooled = _log_mean_exp(logits)
        pool_weights = np.exp((logits - pooled) / _POOLING_TEMPERATURE) / TOP_K_WINDOWS
        d_inputs, gradients = backward(
            (pool_weights * (sigmoid(pooled) - labels) / len(labels)).ravel()
        )
        d_vectors = np.zeros_like(windows.vectors)
        np.add.at(d_vectors, word_ids, d_inputs.transpose(0, 2, 1))
        d_embeddings = np.zeros_like(self.weights["embeddings"])
        d_subvectors = d_vectors.reshape(len(d_vectors), 2, -1)
        np.add.at(
            d_embeddings, windows.features, d_subvectors[self._slots(*windows[-2:])]
        )
        return gradients | {"embeddings": d_embeddings}

    def _cut(self, texts: pa.Array) -> _Windows:
        words = split_words(texts, keep_punctuation=False)
        lengths = np.diff(words.starts)
        last_start = np.maximum(lengths - WINDOW_WORDS, 0)
        n_windows = 1 + (last_start + WINDOW_STRIDE - 1) // WINDOW_STRIDE
        text_ids = np.repeat(np.arange(len(texts)), n_windows)
        window_starts = np.minimum(
            ragged_range(0, n_windows) * WINDOW_STRIDE, last_start[text_ids]
        )
        offsets = window_starts + np.arange(WINDOW_WORDS)[:, None]
        positions = np.where(
            offsets < lengths[text_ids], words.starts[text_ids] + offsets, -1
        )

        word_ids, feature_ids = self.vocabulary.look_up(words.spellings)
        embeddings = self.weights["embeddings"]
        subvectors = np.zeros(
            (len(words.spellings) + 1, 2, embeddings.shape[1]), embeddings.dtype
        )
        np.add.at(
            subvectors, self._slots(word_ids, feature_ids), embeddings[feature_ids]
        )
        return _Windows(
            np.cumsum(n_windows) - n_windows,
            window_starts,
            np.append(words.codes, np.int32(-1))[positions],
            subvectors.reshape(len(subvectors), -1),
            word_ids,
            feature_ids,
        )

    def _slots(
        self, word_ids: np.ndarray, feature_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (word, subvector) indices, using subvector 0 for n-grams and 1 for whole words."""
        return word_ids, self.vocabulary.is_word[feature_ids].astype(int)

    def _read(self, windows: _Windows, word_ids: np.ndarray) -> tuple:
        inputs = windows.vectors.take(word_ids, axis=0).transpose(0, 2, 1)
        return window_logits(self.weights, inputs, word_ids >= 0)

    def _worst_windows(self, windows: _Windows) -> tuple[np.ndarray, np.ndarray]:
        """Return the logits and indices of each text's top-k windows, with shape (rank, text).

        Windows are repeated for texts that have fewer than ``TOP_K_WINDOWS``.
        """
        split_points = range(
            _WINDOW_BATCH_SIZE, windows.spellings.shape[1], _WINDOW_BATCH_SIZE
        )
        batches = np.split(windows.spellings, split_points, axis=1)
        logits = np.concatenate([self._read(windows, batch)[0] for batch in batches])
        n_windows = np.diff(windows.firsts, append=len(logits))
        ranked = np.lexsort((-logits, np.repeat(windows.firsts, n_windows)))
        top_indices = ranked[
            windows.firsts + np.arange(TOP_K_WINDOWS)[:, None] % n_windows
        ]
        return logits[top_indices], top_indices


def _log_mean_exp(logits: np.ndarray) -> np.ndarray:
    return _POOLING_TEMPERATURE * (
        np.logaddexp.reduce(logits / _POOLING_TEMPERATURE) - math.log(len(logits))
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    scratch: ScratchSpace,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Fit a model on a bounded sample of documents whose ``toxic`` value in ``labels`` is 0 or 1.

    Text is the only model input. Null labels and ids are ignored, and texts are deduplicated per
    label. If either class is missing, the model predicts a constant score below 0.5.
    """
    valid_labels = (
        labels.select("doc_id", col("toxic").cast("int").alias("label"))
        .dropna()
        .distinct()
    )
    sample_key = xxhash64(lit(config.seed), "doc_id")
    sampled_labels = [
        valid_labels.filter(col("label") == label)
        .orderBy(sample_key)
        .limit(config.texts_per_label)
        for label in (0, 1)
    ]
    sample = scratch.pin(
        docs.select("doc_id", text_or_empty())
        .join(broadcast(sampled_labels[0].union(sampled_labels[1])), "doc_id")
        .select("label", "text")
        .filter(length("text") <= config.longest_text)
        .distinct()
    )
    vocabulary = fit_vocabulary(sample, config.telling_features, config.common_features)
    n_clean, n_toxic = valid_labels.agg(
        *(count_if(col("label") == n) for n in (0, 1))
    ).first()
    table = sample.toArrow().sort_by([("label", "ascending"), ("text", "ascending")])
    texts = table["text"].combine_chunks()
    targets = table["label"].to_numpy()
    return train(
        vocabulary, texts, targets, math.log((n_toxic + 1) / (n_clean + 1)), config
    )


def train(
    vocabulary: Vocabulary,
    texts: pa.Array,
    labels: np.ndarray,
    prior_log_odds: float,
    config: TrainingConfig,
) -> ToxicityModel:
    """Train on class-balanced mini-batches, then add the prior log-odds to the output bias."""
    rng = np.random.default_rng(config.seed)
    weights = init_weights(2 * config.embedding_size, config.hidden_size, rng)
    # Initialise one dimension from the feature log-odds so early steps select the right windows.
    weights["embeddings"] = np.zeros(
        (len(vocabulary.keys), config.embedding_size), np.float32
    )
    weights["embeddings"][:, 0] = vocabulary.evidence * np.where(
        vocabulary.is_word, 0.3, 0.05
    )
    model = ToxicityModel(vocabulary, weights)
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    if not all(map(len, class_indices)):
        weights["output"][:], weights["output_bias"][:] = 0, min(prior_log_odds, -1)
        return model

    optimiser = Adam(weights)
    for step in range(config.steps):
        batch_indices = np.hstack(
            [
                rng.choice(indices, config.texts_per_step // 2)
                for indices in class_indices
            ]
        )
        learning_rate = config.learning_rate * (1 - step / config.steps)
        optimiser.step(
            model.gradients(
                texts.take(batch_indices), labels[batch_indices].astype(np.float32)
            ),
            dict.fromkeys(weights, learning_rate) | {"embeddings": learning_rate / 20},
        )
    weights["output_bias"] += prior_log_odds
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1) and ``at_word`` for each input row, without a shuffle.

    Duplicate rows and null ids are preserved. Null or empty text is scored as one empty window.
    """
    return docs.select(
        "doc_id", model.assess(text_or_empty()).alias("toxicity")
    ).select("doc_id", "toxicity.*")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the rows with a toxicity score below ``threshold``, preserving all columns."""
    return docs.filter(model.assess(text_or_empty())["score"] < threshold)
