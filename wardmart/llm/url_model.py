"""Classify URLs as accepted or rejected by the likelihood ratio of two character language models.

The models grow with the training data and are stored as DataFrames. URLs are scored by joining
their n-grams to the model tables, so a model never has to fit on a single machine.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    col,
    collect_list,
    concat,
    exp,
    explode,
    isnotnull,
    length,
    lit,
    log,
    map_from_arrays,
    monotonically_increasing_id,
    nvl,
    pmod,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from wardmart.llm.tables import pack_columns
from wardmart.scratch import ScratchSpace

CALIBRATION_FOLDS = 5

_START, _END = "\x02", "\x03"
_CODE_POINTS = 0x110000


@dataclass(frozen=True)
class MarkovModel:
    """A variable-order Markov model with Witten-Bell smoothing.

    ``contexts`` has one row per sufficiently frequent ``context``. ``backoff`` is the weight given
    to the next lower-order context, and ``shares`` maps each frequent next character to its
    discounted probability in this context.
    """

    order: int
    contexts: DataFrame

    def probabilities(self, ngrams: DataFrame) -> DataFrame:
        """Return each ``gram`` with ``chance``, the conditional probability of its last character.

        Probabilities are never 0. Input n-grams must be distinct and ``order + 1`` characters long.
        """
        discounted_prob = zeroifnull(try_element_at("shares", col("next"))).alias(
            "share"
        )
        term = struct(length("context"), discounted_prob, "backoff")
        is_known = isnotnull("backoff")
        probability = aggregate(
            sort_array(collect_list(when(is_known, term))),
            lit(1 / _CODE_POINTS),
            lambda acc, x: x["share"] + x["backoff"] * acc,
        )
        return (
            _explode_contexts(ngrams, self.order)
            .join(self.contexts, "context", "left")
            .filter(is_known | (col("context") == ""))
            .groupBy("gram")
            .agg(probability.alias("chance"))
        )


@dataclass(frozen=True)
class UrlModel:
    """Language models for accepted and rejected URLs, with Platt scaling coefficients."""

    accepted: MarkovModel
    rejected: MarkovModel
    slope: float = 0.0
    intercept: float = 0.0

    def with_log_ratio(self, df: DataFrame, scratch: ScratchSpace) -> DataFrame:
        """Add a ``log_ratio`` column computed from ``url``, preserving all other columns.

        The value is the mean per-character log-likelihood ratio of the rejected model to the
        accepted model. The end marker counts as a character, and a null URL is treated as empty.
        """
        indexed = scratch.pin(
            pack_columns(df).withColumn("number", monotonically_increasing_id())
        )
        ngrams = _explode_ngrams(
            indexed.select("number", "row.url"), self.accepted.order
        )
        unique_ngrams = scratch.pin(ngrams.select("gram").distinct())
        # Decimal sums are order-independent, so identical URLs get identical means.
        log_ratio = log(col("rejected") / col("accepted")).cast("decimal(18, 15)")
        log_ratios = scratch.pin(
            self.accepted.probabilities(unique_ngrams)
            .toDF("gram", "accepted")
            .join(
                self.rejected.probabilities(unique_ngrams).toDF("gram", "rejected"),
                "gram",
            )
            .select("gram", log_ratio.alias("ratio"))
        )
        mean = F.sum("ratio").cast("double") / F.count("*")
        # Force a sort-merge join: Spark estimates the size of the exploded n-grams from the URLs
        # and would broadcast far too much data.
        means = (
            ngrams.join(log_ratios.hint("merge"), "gram")
            .groupBy("number")
            .agg(mean.alias("mean"))
        )
        scored_row = col("row").withField("log_ratio", col("mean"))
        return (
            indexed.join(means, "number")
            .select(scored_row.alias("row"))
            .select("row.*")
        )

    def rejection_probability(self, log_ratio: Column) -> Column:
        """Convert a log-likelihood ratio to a calibrated rejection probability."""
        return 1 / (1 + exp(-(log_ratio * self.slope + self.intercept)))


def fit_url_model(
    labelled: DataFrame, scratch: ScratchSpace, order: int = 6, min_count: int = 2
) -> UrlModel:
    """Fit both language models on the distinct, non-null pairs of ``url`` and boolean ``rejected``.

    URLs are split 80/20 into training and calibration sets. A character gets an explicit
    probability in a context of up to ``order`` characters if it occurs there at least ``min_count``
    times, regardless of dataset size; otherwise the model backs off to a shorter context. With
    empty input, every rejection probability is 0.5. The model tables are stored in ``scratch`` and
    are valid only for its lifetime.
    """
    urls = scratch.pin(labelled.select("url", "rejected").dropna().distinct())
    is_held_out = pmod(xxhash64("url"), lit(CALIBRATION_FOLDS)) == 0
    train_urls = urls.filter(~is_held_out)
    accepted = fit_markov_model(
        train_urls.filter("NOT rejected"), scratch, order, min_count
    )
    rejected = fit_markov_model(
        train_urls.filter("rejected"), scratch, order, min_count
    )

    # Mean log-likelihoods are bounded, so rounding limits the bins collected to the driver.
    held_out = UrlModel(accepted, rejected).with_log_ratio(
        urls.filter(is_held_out), scratch
    )
    bins = held_out.groupBy(F.round("log_ratio", 2), "rejected").count()
    histogram = np.array(sorted(bins.collect()), float).reshape(-1, 3)
    return UrlModel(accepted, rejected, *_fit_platt_scaling(*histogram.T))


def fit_markov_model(
    urls: DataFrame, scratch: ScratchSpace, order: int, min_count: int
) -> MarkovModel:
    """Fit a model by counting the highest-order n-grams and rolling them up to lower orders."""
    frequent = when(col("count") >= min_count, struct("count", "next"))
    discounted_probs = transform("kept.count", lambda count: count / col("mass"))
    contexts = (
        _explode_contexts(
            _explode_ngrams(urls.select("url"), order).groupBy("gram").count(), order
        )
        .groupBy("context", "next")
        .agg(F.sum("count").alias("count"))
        .groupBy("context")
        .agg(
            (F.sum("count") + F.count("*")).alias("mass"),
            F.sum(frequent["count"]).alias("kept_mass"),
            # Map lookups are linear scans, so put the most frequent characters first.
            sort_array(collect_list(frequent), asc=False).alias("kept"),
        )
        .filter("size(kept) > 0")
        .select(
            "context",
            (1 - col("kept_mass") / col("mass")).alias("backoff"),
            map_from_arrays("kept.next", discounted_probs).alias("shares"),
        )
    )
    return MarkovModel(order, scratch.pin(contexts))


def _explode_ngrams(df: DataFrame, order: int) -> DataFrame:
    """Explode ``url`` into one ``gram`` per character or end marker, including its left context."""
    padded = concat(lit(_START * order), nvl("url", lit("")), lit(_END))
    return (
        df.withColumn("characters", split(padded, ""))
        .withColumn("start", explode(sequence(lit(1), size("characters") - order)))
        .withColumn(
            "gram", array_join(F.slice("characters", col("start"), order + 1), "")
        )
        .drop("url", "characters", "start")
    )


def _explode_contexts(ngrams: DataFrame, order: int) -> DataFrame:
    """Explode each ``gram`` into (``context``, ``next``) rows, one per context length."""
    contexts = [
        substring("gram", start + 1, order - start) for start in range(order + 1)
    ]
    return ngrams.select(
        "*",
        explode(array(*contexts)).alias("context"),
        substring("gram", order + 1, 1).alias("next"),
    )


def _fit_platt_scaling(
    log_ratios: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit a logistic regression by Newton's method and return its slope and intercept.

    Soft targets keep the coefficients finite when the classes are perfectly separable.
    """
    n_positive = counts @ labels
    n_negative = counts @ (1 - labels)
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    features = np.column_stack([log_ratios, np.ones_like(log_ratios)])
    coefs, ridge = np.zeros(2), 1e-3

    def loss(coefs: np.ndarray) -> float:
        logits = features @ coefs
        return (
            counts @ (np.logaddexp(0, logits) - targets * logits)
            + ridge * coefs @ coefs / 2
        )

    for _ in range(50):
        probs = (1 + np.tanh(features @ coefs / 2)) / 2
        hessian = features.T * (
            counts * probs * (1 - probs)
        ) @ features + ridge * np.eye(2)
        step = np.linalg.solve(
            hessian, counts * (probs - targets) @ features + ridge * coefs
        )
        coefs = min((coefs - step / 2**halvings for halvings in range(12)), key=loss)
    return float(coefs[0]), float(coefs[1])
