"""Tests for language identification: held-out accuracy and rejection of unidentifiable text."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from heliofit.llm import language_id, queries
from heliofit.llm.batches import character_classes
from heliofit.llm.language_id import fit_languages, identify_languages
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    generate_text,
    add_conflicting_columns,
)


@pytest.fixture(scope="module")
def model(odd_docs):
    return fit_languages(
        add_conflicting_columns(odd_docs), n_centroids=3, sample_size=25
    )


def collect_language_predictions(spark, model, texts):
    docs = add_conflicting_columns(
        documents(spark, [(None, text, "xx") for text in texts])
    )
    predictions_df = identify_languages(docs.coalesce(1), model)
    return predictions_df.select("nearest_language", "language", "score").collect()


def test_held_out_accuracy_meets_threshold(spark, sample_folder):
    docs = queries.read_corpus_table(spark, sample_folder)
    test_df = (
        queries.language_report(spark, sample_folder)
        .join(docs, "doc_id")
        .filter("held_out")
    )
    assert np.mean([row.lang_pred == row.lang for row in test_df.collect()]) >= 0.97


def test_each_language_has_multiple_unit_norm_centroids(model):
    assert Counter(model.languages) == dict.fromkeys(SYLLABLES, 3)
    np.testing.assert_allclose(np.linalg.norm(model.centroids, axis=1), 1, rtol=1e-5)


def test_classifies_unseen_documents_using_full_text(spark, model):
    texts = [generate_text("new", 80, lang) for lang in SYLLABLES]
    texts += [
        f"{generate_text(1, 2000)} {generate_text(2, 50_000, 'fr')}",
        texts[0].upper(),
    ]
    predictions = collect_language_predictions(spark, model, texts)
    assert [row.language for row in predictions] == [*SYLLABLES, "fr", "en"]
    assert predictions[0].score == predictions[-1].score


def test_unknown_language_and_text_without_letters_are_undetermined(spark, model):
    unknown, *no_letters = collect_language_predictions(
        spark, model, ["это совсем другой язык", None, "", "1 + 2 …"]
    )
    assert unknown.nearest_language in SYLLABLES and unknown.language == "und"
    assert no_letters == [("und", "und", 0.0)] * 3


def test_predicts_undetermined_without_valid_training_examples(spark):
    model = fit_languages(
        documents(spark, [(1, "words", None), (2, None, "en"), (3, "42", "en")])
    )
    assert collect_language_predictions(spark, model, ["words"]) == [
        ("und", "und", 0.0)
    ]


def test_ngrams_respect_text_boundaries_and_normalize_separators():
    batch = pa.array(["abab", "", "?!", "(AB-\nab)"])
    counts = language_id._count_ngrams(batch, character_classes())
    counts_per_text = [
        sorted(part) for part in np.split(counts.values, counts.offsets[1:-1])
    ]
    assert counts_per_text == [[1] * 7 + [2] * 3, [], [], [2] * 7]
