"""Tests for prediction, leaf refitting and gradient boosting on small feature matrices."""

import logging
import math
import random
from dataclasses import replace

import numpy as np
import pytest

from heliofit import Settings
from heliofit.models import leaves, validation
from heliofit.models import training_set as layout
from heliofit.models.boosting import Fit, fit_models, regressor
from heliofit.models.explain import explain
from heliofit.models.model import Model, Node
from heliofit.models.predict import predict_each, prediction
from heliofit.models.training_set import TrainingSet
from heliofit.models.validation import cross_validate, validated_scores
from heliofit.queries import saved_models, saved_models_sql, scoring, scoring_sql
from heliofit.sources.artifacts import load_models, save_models
from heliofit.sources.tables import create_local_df
from tests import brute_force
from tests.compare import run_sql
from tests.made_up import INF, NAN, stop

FEATURE_COLUMNS = {"x": "x", "y": "y", "level a.b": "flag"}
SCHEMA = "row_id bigint, x double, y double, flag int, efficiency double"
BASE_SETTINGS = Settings(
    n_trees=4, learning_rate=0.5, max_depth=2, full_first_tree=True
)


def make_matrix_rows(n_rows=300):
    """Generate rows whose label is a step function of x plus linear terms in y and flag.

    Some x values are null, and three extra rows have null, NaN and infinite labels.
    """
    rng = random.Random(0)
    rows = []
    for row_id in range(n_rows):
        x = rng.random()
        y = rng.random()
        flag = rng.randrange(2)
        label = (x > 0.5) + 0.3 * y + 0.2 * flag + rng.gauss(0, 0.01)
        rows.append((row_id, None if x < 0.1 else x, y, flag, label))
    return rows + [
        (-1 - i, 0.0, 0.0, 0, label) for i, label in enumerate((None, NAN, INF))
    ]


def make_training_set(spark, rows, n_folds=3):
    matrix_df = create_local_df(spark, rows, SCHEMA)
    return TrainingSet.of(matrix_df, matrix_df, FEATURE_COLUMNS, n_folds)


@pytest.fixture(scope="module")
def training(spark):
    return make_training_set(spark, make_matrix_rows())


def test_predictions_match_brute_force(spark):
    deep_tree = {
        2**depth: Node("xy"[depth % 2], 1 - depth / 40, depth / 7)
        for depth in range(30)
    }
    stump = {
        1: Node("absent", -1.0, 9.0),
        2: Node(None, 0.0, 1.0),
        3: Node("level a.b", 0.0, 2.0),
    }
    models = [
        Model("constant", 0.5, trees={1: {1: Node(None, 0.0, 0.25)}}),
        Model("linear", 0.1, weights={"x": 2.0, "level a.b": -1.0, "absent": 5.0}),
        Model(
            "both",
            0.1,
            {"y": 1.0},
            {1: deep_tree, 2: {**stump, 7: Node(None, 0.0, 3.0)}},
        ),
    ]
    rows = make_matrix_rows()
    actual = predict_each(
        create_local_df(spark, rows, SCHEMA), models, FEATURE_COLUMNS, ["row_id"]
    ).collect()
    assert {(name, row_id): value for name, row_id, value in actual} == pytest.approx(
        {
            (model.name, row[0]): brute_force.predict(
                model, dict(zip(FEATURE_COLUMNS, row[1:]))
            )
            for model in models
            for row in rows
        }
    )


@pytest.mark.parametrize("block_trees", [leaves.BLOCK_TREES, 3])
def test_refreshed_leaves_match_brute_force(
    spark, odd_folder, scorer, tmp_path, monkeypatch, block_trees
):
    monkeypatch.setattr(leaves, "BLOCK_TREES", block_trees)
    monkeypatch.setattr(leaves, "TREES_PER_CHECKPOINT", 5)
    rows = run_sql(saved_models_sql.LABELLED_MATRIX, odd_folder).to_pylist()
    features = [row | dict.fromkeys(row["indicators"], 1) for row in rows]
    labels = [row["efficiency"] for row in rows]

    actual = saved_models.refresh_saved_model_leaves(
        spark, odd_folder, str(tmp_path)
    ).collect()

    expected = list(brute_force.recompute_leaves(scorer.model, features, labels))
    np.testing.assert_allclose(sorted(actual), expected, atol=1e-12)
    (saved_model,) = load_models(spark, str(tmp_path / "models"))
    assert saved_model.name == "best_model_refreshed"
    assert all(
        saved_model.trees[row.tree_no][row.node_no].value == row.new_value
        for row in actual
    )


def test_training_set_drops_rows_without_finite_labels(training):
    labels = [row[-1] for row in make_matrix_rows()[:300]]
    assert training.labels().n_rows == training.rows.count() == 300
    assert training.labels().std == pytest.approx(np.std(labels))
    assert training.labels(without_fold=0).mean == pytest.approx(np.mean(labels[100:]))


def test_small_training_set_uses_few_partitions(training):
    assert training.rows.rdd.getNumPartitions() == training.n_partitions == 2


def test_partitioning_and_model_are_independent_of_core_count(spark, monkeypatch):
    def fit_with_cores(n_cores):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", n_cores)
        training_set = make_training_set(spark, make_matrix_rows())
        (model,) = fit_models(
            training_set, [Fit("sampled", replace(BASE_SETTINGS, row_share=0.6))]
        )
        return training_set.n_partitions, [node[:2] for node in model.trees[4].values()]

    monkeypatch.setattr(layout, "MIN_ROWS_PER_TASK", 50)
    assert fit_with_cores(2) == fit_with_cores(4)


def test_training_requires_labelled_rows(spark):
    with pytest.raises(ValueError, match="no training rows"):
        make_training_set(spark, make_matrix_rows(0))


def test_single_row_can_be_fitted_but_not_cross_validated(spark):
    rows = make_matrix_rows(1)
    training_set = make_training_set(spark, rows)
    (model,) = fit_models(
        training_set, [Fit("lone", replace(BASE_SETTINGS, row_share=0.6))]
    )
    assert brute_force.predict(model, {}) == pytest.approx(rows[0][-1])
    with pytest.raises(ValueError, match="folds need"):
        cross_validate(training_set, {"lone": BASE_SETTINGS})


def test_unregularised_model_matches_spark_ml(training):
    (model,) = fit_models(training, [Fit("plain", BASE_SETTINGS)])
    actual = training.rows.select(prediction(model, FEATURE_COLUMNS)).collect()
    expected_df = regressor(BASE_SETTINGS).fit(training.rows).transform(training.rows)
    np.testing.assert_allclose(
        actual, expected_df.select("prediction").collect(), atol=1e-9
    )


def test_regularisation_shrinks_leaves_and_prunes_splits(training):
    stump_settings = replace(BASE_SETTINGS, n_trees=1, max_depth=1)
    penalised_model, pruned_model, constant_model = fit_models(
        training,
        [
            Fit("penalised", replace(stump_settings, l1=3.0, l2=40.0)),
            Fit("pruned", replace(stump_settings, max_depth=3, min_gain=10.0)),
            Fit("flat", replace(BASE_SETTINGS, l1=1000.0)),
        ],
    )
    root, _, right = (penalised_model.trees[1][node_no] for node_no in (1, 2, 3))
    right_labels = [
        label
        for _, x, _, _, label in make_matrix_rows()[:300]
        if x and x > root.threshold
    ]
    residual_sum = sum(right_labels) - len(right_labels) * penalised_model.base_score
    assert right.value == pytest.approx((residual_sum - 3) / (len(right_labels) + 40))
    assert [node.feature for node in pruned_model.trees[1].values()] == [
        "x",
        None,
        None,
    ]
    assert all(
        tree == {1: Node(None, 0.0, 0.0)} for tree in constant_model.trees.values()
    )


def test_learning_rate_applies_to_all_trees_including_first(training):
    settings = Settings(n_trees=1, learning_rate=0.008, max_depth=2)
    fits = [
        Fit("slow", settings),
        Fit("longer", replace(settings, n_trees=6, learning_rate=0.5)),
    ]
    single_tree, ensemble = fit_models(training, fits)

    rows = make_matrix_rows()[:300]
    features = [dict(zip(FEATURE_COLUMNS, row[1:])) for row in rows]
    labels = [row[-1] for row in rows]
    assert all(
        abs(brute_force.predict(single_tree, row) - np.mean(labels)) < 0.008
        for row in features
    )
    for tree_no, node_no, _, value, rmse in brute_force.recompute_leaves(
        ensemble, features, labels
    ):
        assert ensemble.trees[tree_no][node_no].value == pytest.approx(value)
    assert tree_no == 6 and rmse < 0.25 * training.labels().std


def test_trees_grow_to_max_depth_and_are_pruned_to_max_leaves(training):
    limited_settings = Settings(n_trees=3, learning_rate=1.0, max_depth=9, max_leaves=7)
    unlimited_settings = replace(limited_settings, n_trees=1, max_leaves=None)
    model, unlimited_model = fit_models(
        training, [Fit("limited", limited_settings), Fit("free", unlimited_settings)]
    )
    for tree in model.trees.values():
        assert sum(node.feature is None for node in tree.values()) == 7
    assert 3 < max(max(tree) for tree in model.trees.values()).bit_length() - 1 <= 9
    assert max(unlimited_model.trees[1]).bit_length() - 1 == 9
    assert model.trees[1].keys() < unlimited_model.trees[1].keys()


def test_cached_score_is_reused_only_for_same_data_and_settings(
    spark, training, tmp_path, monkeypatch
):
    initial_scores = validated_scores(training, {"a": BASE_SETTINGS}, str(tmp_path))
    monkeypatch.setattr(validation, "fit_models", stop)
    assert validated_scores(training, {"b": BASE_SETTINGS}, str(tmp_path)) == {
        "b": initial_scores["a"]
    }
    cache_misses = [
        (training, replace(BASE_SETTINGS, l2=1.0)),
        (make_training_set(spark, make_matrix_rows(299)), BASE_SETTINGS),
    ]
    for training_set, settings in cache_misses:
        with pytest.raises(InterruptedError):
            validated_scores(training_set, {"a": settings}, str(tmp_path))


def test_feature_contributions_match_brute_force(spark, odd_folder, scorer):
    contributions_by_row = (
        scoring.explain_predictions(spark, odd_folder).toPandas().groupby("row_id")
    )
    rows = run_sql(scoring_sql.BATCH_MATRIX, odd_folder).to_pylist()
    assert len(contributions_by_row) == len(rows)
    for row in rows:
        actual = contributions_by_row.get_group(row["row_id"])
        features = row | dict.fromkeys(row["indicators"], 1)
        expected = brute_force.compute_contributions(scorer.model, features)
        assert dict(zip(actual.feature, actual.contribution)) == pytest.approx(expected)
        np.testing.assert_allclose(
            actual.predicted, brute_force.predict(scorer.model, features)
        )
        np.testing.assert_allclose(
            actual.predicted, actual.baseline + actual.contribution.sum()
        )


def test_linear_contributions_include_null_and_missing_features(spark):
    model = Model("linear", 0.5, {"x": 2.0, "y": 3.0, "absent": 1.0})
    matrix_df = create_local_df(spark, [(1, None, 2.0, 0, None)], SCHEMA)
    assert explain(matrix_df, model, FEATURE_COLUMNS, []).collect() == [
        (feature, value, 0.5, 6.5)
        for feature, value in (("absent", 0), ("x", 0), ("y", 6))
    ]


def test_model_depends_on_seed_but_not_row_order(spark, training):
    def fit_splits(training_set, seed):
        settings = replace(BASE_SETTINGS, row_share=0.6, column_share=0.6, seed=seed)
        (model,) = fit_models(training_set, [Fit("sampled", settings)])
        return [node[:2] for tree in model.trees.values() for node in tree.values()]

    reversed_training = make_training_set(spark, make_matrix_rows()[::-1])
    assert (
        fit_splits(reversed_training, 1)
        == fit_splits(training, 1)
        != fit_splits(training, 2)
    )


def test_cross_validation_does_not_leak_held_out_labels(spark, training):
    def get_first_fold_predictions(cv_result):
        fold_df = cv_result.predictions.where("fold = 0").select("row_id", "predicted")
        return sorted(fold_df.collect())

    perturbed_rows = [
        (*row[:-1], 50.0) if 0 <= row[0] < 100 else row for row in make_matrix_rows()
    ]
    baseline_cv = cross_validate(training, {"model": BASE_SETTINGS})
    perturbed_cv = cross_validate(
        make_training_set(spark, perturbed_rows), {"model": BASE_SETTINGS}
    )
    np.testing.assert_allclose(
        get_first_fold_predictions(perturbed_cv),
        get_first_fold_predictions(baseline_cv),
    )

    score = baseline_cv.scores()["model"]
    assert score.mean == pytest.approx(np.mean(score.fold_rmse))
    assert score.pooled == pytest.approx(math.sqrt(np.mean(np.square(score.fold_rmse))))
    assert score.pooled < 0.4 * training.labels().std


def test_models_round_trip_and_missing_model_logs_warning(
    spark, scorer, tmp_path, caplog
):
    models = [scorer.model, Model("linear é", 0.1 + 0.2, {"string_id_a b": 1e-300})]
    save_models(spark, models, str(tmp_path))
    assert load_models(spark, str(tmp_path)) == models
    with caplog.at_level(logging.WARNING):
        assert load_models(spark, str(tmp_path), ["gone", "linear é"]) == models[1:]
    assert "'gone'" in caplog.text
