"""Tests for boosting on shared binned rows, forcing the large-dataset path on small matrices."""

import io
from contextlib import redirect_stdout
from dataclasses import replace
from unittest.mock import Mock, create_autospec

import numpy as np
import pytest

from heliofit import Recipe, Settings
from heliofit.models import binned, boosting, splits
from heliofit.models import training_set as layout
from heliofit.models.boosting import Fit, fit_models
from heliofit.models.model import Model, Node
from heliofit.models.predict import predict_each
from heliofit.models.validation import cross_validate, validated_scores
from heliofit.plans import experiments
from heliofit.plans.training import train
from heliofit.schema import LABEL
from heliofit.sources.artifacts import Workspace, load_models
from heliofit.sources.tables import read_table
from tests import brute_force
from tests.test_models import (
    FEATURE_COLUMNS,
    BASE_SETTINGS,
    make_matrix_rows,
    make_training_set,
)

SUBSAMPLED_SETTINGS = replace(BASE_SETTINGS, n_trees=2, row_share=0.6, column_share=0.6)


@pytest.fixture
def large_set(spark, monkeypatch):
    def build(rows):
        with monkeypatch.context() as patch:
            patch.setattr(layout, "MAX_ROWS_FOR_SPARK_ML", 0)
            return make_training_set(spark, rows)

    monkeypatch.setattr(binned, "BLOCK_VALUES", 100)
    return build


def predictions(model):
    return [
        brute_force.predict(model, dict(zip(FEATURE_COLUMNS, row[1:])))
        for row in make_matrix_rows()[:300]
    ]


def count_jobs(spark, job_group, action):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


def test_models_match_spark_ml_without_subsampling(spark, large_set, monkeypatch):
    fits = [
        Fit("plain", BASE_SETTINGS),
        Fit(
            "penalised",
            replace(BASE_SETTINGS, l1=0.5, l2=9.0, min_gain=0.2, min_leaf_rows=20),
        ),
        Fit("in legs", Settings(n_trees=5, learning_rate=0.5, max_depth=2, l2=1.0)),
        Fit("limited", replace(BASE_SETTINGS, n_trees=1, max_depth=8, max_leaves=7)),
        Fit("coarse", replace(BASE_SETTINGS, n_trees=1, max_bins=4)),
    ]
    monkeypatch.setattr(boosting, "TREES_PER_STORE", 2)
    expected_models = fit_models(make_training_set(spark, make_matrix_rows()), fits)
    for actual, expected in zip(
        fit_models(large_set(make_matrix_rows()), fits), expected_models, strict=True
    ):
        assert actual.trees.keys() == expected.trees.keys()
        np.testing.assert_allclose(
            predictions(actual), predictions(expected), atol=1e-9
        )


def test_fits_share_binned_rows_and_one_scan_per_level(spark, large_set):
    training = large_set(make_matrix_rows())
    fit_models(training, [Fit("first", replace(BASE_SETTINGS, n_trees=1, max_depth=1))])
    candidates = {"a": SUBSAMPLED_SETTINGS, "b": replace(SUBSAMPLED_SETTINGS, l2=1.0)}
    n_jobs = count_jobs(
        spark, "shared", lambda: cross_validate(training, candidates, True)
    )
    assert 0 < n_jobs <= SUBSAMPLED_SETTINGS.n_trees * SUBSAMPLED_SETTINGS.max_depth + 1


def test_model_depends_on_seed_but_not_row_order_cores_or_memory(
    spark, large_set, monkeypatch
):
    fits = [
        Fit("sampled", SUBSAMPLED_SETTINGS),
        Fit("sampled", replace(SUBSAMPLED_SETTINGS, seed=-1)),
    ]
    baseline, reseeded = fit_models(large_set(make_matrix_rows()), fits)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    assert fit_models(large_set(make_matrix_rows()[::-1]), fits[:1]) == [baseline]
    assert reseeded.trees != baseline.trees


def test_fits_read_stored_blocks_once_and_release_cache(spark, large_set):
    training = large_set(make_matrix_rows())
    fits = [Fit("model", SUBSAMPLED_SETTINGS)]
    rows = training.binner.binned(SUBSAMPLED_SETTINGS.max_bins)
    n_read = spark.sparkContext.accumulator(0)

    def count_reads(batches):
        for batch in batches:
            n_read.add(len(batch))
            yield batch

    instrumented = replace(
        rows, blocks=rows.blocks.mapInArrow(count_reads, rows.blocks.schema)
    )
    expected = fit_models(training, fits)
    for n_calls in (1, 2):
        actual = fit_models(
            replace(training, binner=binned.Binner(lambda _: instrumented)), fits
        )
        assert actual == expected
        assert n_read.value == n_calls * rows.blocks.count()


def test_splitting_level_across_scans_produces_same_tree(large_set, monkeypatch):
    training = large_set(make_matrix_rows())
    fits = [
        Fit("wide", replace(SUBSAMPLED_SETTINGS, n_trees=1, max_depth=3), fold)
        for fold in (0, None)
    ]
    expected = fit_models(training, fits)
    for module in (binned, splits):
        monkeypatch.setattr(module, "SUMS_PER_SCAN", 1)
    assert fit_models(training, fits) == expected


def test_held_out_fold_labels_do_not_leak_into_model(large_set):
    modified_rows = [
        (*row[:-1], 50.0) if 0 <= row[0] < 100 else row for row in make_matrix_rows()
    ]
    fits = [Fit("model", SUBSAMPLED_SETTINGS, 0), Fit("model", SUBSAMPLED_SETTINGS, 1)]
    baseline, modified = (
        fit_models(large_set(rows), fits)
        for rows in (make_matrix_rows(), modified_rows)
    )
    np.testing.assert_allclose(predictions(modified[0]), predictions(baseline[0]))
    assert not np.allclose(predictions(modified[1]), predictions(baseline[1]))


def test_pruning_bins_remaining_columns(large_set, monkeypatch):
    monkeypatch.setattr(layout, "MAX_ROWS_FOR_SPARK_ML", 0)
    monkeypatch.delattr(boosting, "regressor")
    training = large_set(make_matrix_rows())
    first, second = experiments.prune_features(
        training, replace(BASE_SETTINGS, n_trees=2), n_steps=2
    )
    assert second.dropped == first.kept[-1:]
    assert sorted(second.kept) == sorted(first.kept[:-1])
    assert first.cv_rmse < 0.4 * training.labels().std


def test_recipe_is_validated_on_its_own_binned_matrix(spark, odd_folder, monkeypatch):
    monkeypatch.setattr(layout, "MAX_ROWS_FOR_SPARK_ML", 0)
    monkeypatch.delattr(boosting, "regressor")
    readings = read_table(spark, odd_folder, "panel_readings")
    (result,) = experiments.compare_recipes(
        readings, [Recipe("none")], BASE_SETTINGS
    ).collect()
    assert result.cv_rmse < 0.5 * result.label_std


def test_dropping_columns_reuses_bins_and_matches_rebinned_models(
    large_set, monkeypatch
):
    monkeypatch.setattr(layout, "MAX_ROWS_FOR_SPARK_ML", 0)
    training = large_set(make_matrix_rows())
    fits = [Fit("model", SUBSAMPLED_SETTINGS, 1)]
    remaining_columns = {
        name: column for name, column in FEATURE_COLUMNS.items() if name != "y"
    }
    expected = fit_models(
        training.with_matrix(training.stored_rows(), remaining_columns), fits
    )
    training.binner.binned(SUBSAMPLED_SETTINGS.max_bins)
    monkeypatch.delattr(binned, "_thresholds")
    assert fit_models(training.without(["y"]), fits) == expected


def test_binned_predictions_match_raw_value_predictions(large_set):
    edge_case_rows = [(900, np.inf, -np.inf, 1, 1.0), (901, np.nan, None, None, 0.5)]
    training = large_set(make_matrix_rows() + edge_case_rows)
    models = fit_models(
        training,
        [
            Fit("a", SUBSAMPLED_SETTINGS),
            Fit("b", replace(SUBSAMPLED_SETTINGS, max_depth=4)),
        ],
    )
    unaligned_tree = {
        1: Node("x", 0.123, 0.0),
        2: Node(None, 0.0, 1.0),
        3: Node(None, 0.0, 2.0),
    }
    external_models = [
        Model("foreign", 0.0, trees={1: unaligned_tree}, settings=SUBSAMPLED_SETTINGS)
    ]

    def predict_from_values(models):
        return sorted(
            predict_each(
                training.rows, models, FEATURE_COLUMNS, ["row_id", LABEL]
            ).collect()
        )

    assert sorted(
        training.predict_each(external_models).collect()
    ) == predict_from_values(external_models)
    bins_only = replace(training, rows=training.rows.limit(0))
    assert sorted(bins_only.predict_each(models).collect()) == predict_from_values(
        models
    )


def test_large_set_skips_checkpoint_and_checksum_detects_changes(
    large_set, monkeypatch
):
    monkeypatch.delattr(layout, "checkpoint_with_totals")
    first, *others = make_matrix_rows()
    original_checksum = large_set([first, *others]).checksum()
    assert large_set([*others, first]).checksum() == original_checksum
    for modified_row in ((first[0], 7.0, *first[2:]), (*first[:-1], 7.0)):
        assert large_set([modified_row, *others]).checksum() != original_checksum


def test_out_of_fold_predictions_use_binned_rows(large_set):
    training = large_set(make_matrix_rows())
    models = fit_models(
        training, [Fit("model", SUBSAMPLED_SETTINGS, fold) for fold in range(3)]
    )
    reference_predictions = list(map(predictions, models))
    bins_only = replace(training, rows=training.rows.limit(0))
    actual = (
        cross_validate(bins_only, {"model": SUBSAMPLED_SETTINGS})
        .predictions.orderBy("row_id")
        .collect()
    )
    assert [(row.row_id, row.fold) for row in actual] == [
        (i, i // 100) for i in range(300)
    ]
    expected = [reference_predictions[row.fold][row.row_id] for row in actual]
    np.testing.assert_allclose([row.predicted for row in actual], expected, atol=1e-12)


def test_saved_bins_are_reused_across_fold_counts_unless_rows_change(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(layout, "MAX_ROWS_FOR_SPARK_ML", 0)
    monkeypatch.setattr(binned, "BLOCK_VALUES", 100)

    def collect_bins(training):
        binned_rows = training.binner.binned(BASE_SETTINGS.max_bins)
        return binned_rows.thresholds.tolist(), sorted(binned_rows.blocks.collect())

    first, *others = make_matrix_rows()
    saved = collect_bins(
        make_training_set(spark, [first, *others]).with_bins_in(tmp_path)
    )
    modified = make_training_set(spark, [(*first[:-1], 7.0), *others])
    assert (
        collect_bins(modified.with_bins_in(tmp_path)) == collect_bins(modified) != saved
    )
    expected = collect_bins(make_training_set(spark, [first, *others], n_folds=4))
    monkeypatch.delattr(binned, "_thresholds")
    reloaded = make_training_set(spark, [*others, first], n_folds=4).with_bins_in(
        tmp_path
    )
    assert collect_bins(reloaded) == expected != saved


def test_validate_ahead_shares_scans_with_training(
    spark, large_set, monkeypatch, tmp_path
):
    training = large_set(make_matrix_rows())
    workspace = Workspace(tmp_path)
    expected = fit_models(training, [Fit("a", SUBSAMPLED_SETTINGS)])
    scores = validated_scores(training, {"a": SUBSAMPLED_SETTINGS})
    scan_spy = create_autospec(
        binned.BinnedRows.sums, side_effect=binned.BinnedRows.sums
    )
    monkeypatch.setattr(binned.BinnedRows, "sums", scan_spy)
    assert (
        train(training, workspace, {"a": SUBSAMPLED_SETTINGS}, validate_ahead=True)
        == expected
    )
    assert load_models(spark, workspace.candidates) == expected
    assert (
        validated_scores(training, {"a": SUBSAMPLED_SETTINGS}, workspace.scores)
        == scores
    )
    assert (
        scan_spy.call_count
        == SUBSAMPLED_SETTINGS.n_trees * SUBSAMPLED_SETTINGS.max_depth + 1
    )


@pytest.mark.parametrize(
    "id_types", [("bigint", "bigint"), ("int", "int"), ("int", "bigint")]
)
def test_batched_join_produces_same_blocks_as_row_level_join(
    spark, monkeypatch, id_types
):
    monkeypatch.setattr(layout, "MAX_ROWS_FOR_SPARK_ML", 0)
    monkeypatch.setattr(layout, "MIN_ROWS_PER_TASK", 30)
    monkeypatch.setattr(binned, "BLOCK_VALUES", 20)
    checkpoint_spy = Mock(wraps=binned.checkpoint)
    monkeypatch.setattr(binned, "checkpoint", checkpoint_spy)
    feature_rows = [
        (i, i % 17 / 2 if i % 9 else None, i % 2) for i in [*range(-50, 150), 7, 7]
    ]
    label_rows = [(i, i / 8) for i in range(-40, 170)] + [
        (3, 9.0),
        (3, -9.0),
        (-45, np.nan),
    ]
    features = spark.createDataFrame(
        feature_rows, f"row_id {id_types[0]}, x double, y int"
    )
    labels = spark.createDataFrame(
        label_rows[::-1], f"row_id {id_types[1]}, {LABEL} double"
    )
    training = layout.TrainingSet.of(features, labels, {"x": "x", "y": "y"})

    actual = training.binner.binned(64).blocks.collect()

    plan = checkpoint_spy.call_args.args[0]
    with redirect_stdout(io.StringIO()) as explain_output:
        plan.explain()
    assert "Window" not in explain_output.getvalue()
    row_level_set = training.with_matrix(training.stored_rows(), training.columns)
    assert actual == row_level_set.binner.binned(64).blocks.collect()
    assert sum(block.n_rows for block in actual) == 192
