"""Test the toxicity model's gradients and held-out accuracy. The toxic words are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import make_dataframe, collect_sorted_rows
from tests.llm.corpus import documents, add_toxic_words, random_text
from wardmart.llm import queries
from wardmart.llm.gru import init_weights, window_logits
from wardmart.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from wardmart.scratch import ScratchSpace

LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(2)
    texts = [random_text(rng, rng.randint(5, 150)) for _ in range(500)]
    rows = [
        (n, add_toxic_words(rng, text) if n % 5 == 0 else text)
        for n, text in enumerate(texts)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(500)] + [
        (0, 1),
        (None, 1),
        (500, 0),
        (7, None),
    ]
    docs_df = documents(spark, [*rows, rows[0], (500, None), (None, "no id")])
    with ScratchSpace(spark) as scratch:
        return fit_toxicity(
            docs_df, make_dataframe(spark, labels, LABELS_SCHEMA), scratch
        )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(1)
    weights = {name: w.astype(float) for name, w in init_weights(3, 2, rng).items()}
    inputs = rng.normal(size=(5, 3, 4))
    mask = np.arange(5)[:, None] < np.array([5, 3, 1, 5])
    d_logits = rng.normal(size=4)
    d_inputs, gradients = window_logits(weights, inputs, mask)[1](d_logits)

    for values, gradient in [
        (inputs, d_inputs),
        *((weights[n], gradients[n]) for n in weights),
    ]:
        perturbation = 1e-6 * rng.normal(size=values.shape)
        before = window_logits(weights, inputs, mask)[0] @ d_logits
        values += perturbation
        after = window_logits(weights, inputs, mask)[0] @ d_logits
        assert after - before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-2
        )


def test_classifies_held_out_texts(model, chance):
    clean_texts = [random_text(chance, chance.randint(1, 400)) for _ in range(200)]
    assert model.score(pa.array(clean_texts))[0].max() < 0.3
    assert (
        model.score(
            pa.array([add_toxic_words(chance, text, 2) for text in clean_texts])
        )[0].min()
        > 0.7
    )


def test_sliding_windows_detect_toxic_words_at_any_position(model, chance):
    words = random_text(chance, 100).split()
    texts = [
        " ".join([*words[:pos], "GRUBNIK,muckwit!", *words[pos:]]) for pos in range(101)
    ]
    scores, window_starts = model.score(pa.array(texts))
    assert scores.min() > 0.7
    assert all(pos - 32 < start <= pos + 1 for pos, start in enumerate(window_starts))


def test_character_features_generalise_to_unseen_spellings(model):
    scores, _ = model.score(
        pa.array(["ka lo grubniks mi snotwagged", "ka lo zebras mi jumped"])
    )
    assert scores[0] > 0.7 > scores[1]


def test_edge_case_rows_are_scored_and_filtered(spark, model, chance):
    long_text = random_text(chance, 60_000)
    clean_rows = [(1, None), (2, ""), (3, long_text), (3, long_text), (None, "... !")]
    docs_df = documents(spark, [*clean_rows, (4, f"{long_text} dregmop snotwag")])
    scores = collect_sorted_rows(score_toxicity(docs_df, model), "doc_id", "score")
    assert [score >= 0.7 for _, score in scores] == [False] * 4 + [True, False]
    assert scores[0][1] == scores[1][1] == scores[-1][1]
    filtered_df = drop_toxic(docs_df, model, 0.7)
    assert (
        filtered_df.columns,
        collect_sorted_rows(filtered_df, "doc_id", "text"),
    ) == (docs_df.columns, clean_rows)
    assert score_toxicity(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    "labels", [[], [(1, 1), (2, 1)]], ids=["no labels", "one label"]
)
def test_predicts_non_toxic_when_a_training_class_is_missing(spark, scratch, labels):
    docs_df = documents(spark, [(1, "ka grubnik"), (2, "lo grubnik"), (3, None)])
    untrained_model = fit_toxicity(
        docs_df, make_dataframe(spark, labels, LABELS_SCHEMA), scratch
    )
    ((score,),) = set(
        collect_sorted_rows(score_toxicity(docs_df, untrained_model), "score")
    )
    assert score < 0.5


def test_held_out_accuracy_on_sample_tables(spark, sample_tables):
    folder = str(sample_tables / "sf0.1")
    labels_df = spark.read.parquet(f"{folder}/labels.parquet")
    held_out_df = (
        queries.toxicity_scores(spark, folder)
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    scores = held_out_df.select("toxic", "score").toPandas()
    clean_scores, toxic_scores = (
        scores.score[scores.toxic == label].to_numpy() for label in (0, 1)
    )
    # The thresholds allow for toxic-labelled texts with no toxic words left, and for three
    # languages with few examples.
    assert (toxic_scores[:, None] > clean_scores).mean() > 0.95
    assert (toxic_scores >= 0.7).mean() > 0.8 and (clean_scores >= 0.7).mean() < 0.01
