"""Tests for the toxicity classifier, including held-out accuracy. All insults are synthetic."""

import math
from pathlib import Path

import numpy as np
import pytest

from heliofit.llm import queries, toxicity
from heliofit.llm.toxicity import Training, drop_toxic, fit_toxicity, score_toxicity
from heliofit.sources.tables import create_local_df
from tests.llm.corpus import documents, generate_text, add_conflicting_columns

LABELS_SCHEMA = "doc_id bigint, toxic int"


def fit_toxicity_on_texts(spark, texts, labels, training=Training()):
    docs = add_conflicting_columns(documents(spark, list(enumerate(texts))))
    return fit_toxicity(
        docs, create_local_df(spark, enumerate(labels), LABELS_SCHEMA), training
    )


def scores(spark, model, texts):
    docs = add_conflicting_columns(
        documents(spark, [(None, text) for text in texts])
    ).coalesce(1)
    return [row.score for row in score_toxicity(docs, model).collect()]


def test_held_out_f1_and_false_positive_rate_meet_thresholds(spark, sample_folder):
    folder = str(Path(sample_folder).with_name("sf0.1"))
    labels_df = queries.read_corpus_table(spark, folder, "labels")
    test_df = queries.toxicity_report(spark, folder).where("held_out")
    rows = test_df.join(labels_df, "doc_id").toPandas()
    f1_score = (
        2
        * (rows.predicted & rows.toxic).sum()
        / (rows.predicted.sum() + rows.toxic.sum())
    )
    assert f1_score > 0.9
    assert rows.predicted[rows.toxic == 0].mean() < 0.01


def test_learns_word_pairs_when_unigrams_are_uninformative(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "SHARD_BYTES", 40_000)
    phrases = ["get lost", "lost get", "you {} goose", "goose {} you"]
    texts = [
        f"{generate_text(i, 20)} {phrases[i % 4].format(i)} {generate_text(-i, 5)}"
        for i in range(640)
    ]
    labels = [1 - i % 2 for i in range(640)]

    model = fit_toxicity_on_texts(
        spark, texts[:600], labels[:600], Training(sample_size=250)
    )

    assert [round(score) for score in scores(spark, model, texts[600:])] == labels[600:]
    assert 2 <= len(model.features) < 60


def test_detects_insult_at_end_of_long_text_and_scores_empty_text_as_non_toxic(spark):
    texts = [generate_text(i) + " Dolt!" * (i % 4 == 0) for i in range(200)]
    model = fit_toxicity_on_texts(spark, texts, [int(i % 4 == 0) for i in range(200)])
    long_text = "calm " * 200_000
    actual = scores(spark, model, [long_text + "“DOLT”", long_text, None, "", "?!"])
    assert actual[0] > 0.5 > actual[1] == actual[2] == actual[3] == actual[4]

    docs = add_conflicting_columns(
        documents(spark, [(1, "dolt"), (2, None), (2, None)])
    )
    assert drop_toxic(docs, model).collect() == docs.where("doc_id = 2").collect()


@pytest.mark.parametrize(
    ("labels", "toxic"), [([], 0), ([None, 7], 0), ([0, 0], 0), ([1, 1], 1)]
)
def test_scores_are_constant_when_a_class_is_missing(spark, labels, toxic):
    distinct_scores = set(
        scores(
            spark,
            fit_toxicity_on_texts(spark, ["a", "b"], labels),
            ["a", "b", "c", None],
        )
    )
    assert [round(score) for score in distinct_scores] == [toxic]


def test_single_example_batches_match_published_ftrl_update():
    rng = np.random.default_rng(0)
    training = Training(epochs=1, alpha=0.5, l1=0.3, l2=0.2, monotone=False)
    examples = [(np.flatnonzero(rng.random(6) < 0.5), i % 3 == 0) for i in range(50)]
    z, n = [0.0] * 7, [0.0] * 7

    def compute_weight(idx):
        l1, l2 = (training.l1, training.l2) if idx < 6 else (0, 0)
        inverse_rate = (training.beta + math.sqrt(n[idx])) / training.alpha + l2
        return (
            0
            if abs(z[idx]) <= l1
            else (math.copysign(l1, z[idx]) - z[idx]) / inverse_rate
        )

    for features, label in examples:
        weights = {idx: compute_weight(idx) for idx in [*features, 6]}
        gradient = 1 / (1 + math.exp(-sum(weights.values()))) - label
        for idx, weight in weights.items():
            sigma = (
                math.sqrt(n[idx] + gradient**2) - math.sqrt(n[idx])
            ) / training.alpha
            z[idx] += gradient - sigma * weight
            n[idx] += gradient**2

    batches = [
        toxicity._MiniBatch(
            np.array([label]),
            features,
            np.zeros_like(features),
            np.arange(len(features)),
        )
        for features, label in examples
    ]
    weights, bias = toxicity._train_ftrl(batches, 6, training)
    assert [*weights, bias] == pytest.approx([compute_weight(idx) for idx in range(7)])
