"""Queries for model training, validation, tuning and selection on the training readings.

They start from the raw readings and fit full-size models, which takes hours, or days with tuning.
``fast=True`` uses fewer trees and trials. Results depend on fitted trees and have no SQL
equivalent.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import astuple
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, map_from_arrays

from heliofit.functions.metrics import n_rows, rmse
from heliofit.models.importance import TOP_FEATURES, compute_feature_importance
from heliofit.models.settings import (
    CANDIDATES,
    DEFAULT_MODELS,
    SEARCH_RANGES,
    settings_for_mode,
)
from heliofit.models.training_set import TrainingSet
from heliofit.models.validation import cross_validate, validated_scores
from heliofit.operators.residuals import compute_error_metrics
from heliofit.params import DEFAULT_RECIPE, FILL_RULES, OUTLIER_METHODS, Recipe
from heliofit.plans import experiments, release
from heliofit.plans.preprocess import preprocess
from heliofit.plans.scoring import score_batches
from heliofit.plans.training import (
    evaluate,
    load_training_set,
    read_leaderboard,
    run_steps,
    select,
    train,
    compute_training_residuals,
)
from heliofit.queries.inputs import read_input
from heliofit.queries.saved_models import (
    evaluate_saved_models,
    saved_feature_importance,
)
from heliofit.schema import LABEL
from heliofit.scorer import Scorer
from heliofit.session import checkpoint, limit_arrow_batches, new_run_folder
from heliofit.sources.artifacts import (
    BEST_MODEL,
    Workspace,
    info_location,
    load_model,
    load_models,
    settings_from_tables,
)
from heliofit.sources.files import join, write_json
from heliofit.sources.tables import create_local_df, write_parquet, write_report


def train_candidate_models(
    spark: SparkSession, sf_dir: str, output: str | None = None, fast: bool = False
) -> DataFrame:
    """Fit and save both candidates, then reload them and return their training set predictions."""
    training_set, workspace = _prepare_training_set(spark, sf_dir, output)
    train(training_set, workspace, settings_for_mode(CANDIDATES, fast))
    models = load_models(spark, workspace.candidates, list(CANDIDATES))
    n_trees = _literal_map({model.name: len(model.trees) for model in models})[
        col("model_name")
    ]
    predictions = training_set.predict_each(models)
    return predictions.select(
        "model_name", "row_id", n_trees.alias("n_trees"), LABEL, "predicted"
    )


def evaluate_candidate_models(
    spark: SparkSession, sf_dir: str, output: str | None = None, fast: bool = False
) -> DataFrame:
    """Rank the candidates by five-fold cross-validation and write the best model's reports."""
    training_set, workspace = _prepare_training_set(spark, sf_dir, output)
    train(
        training_set,
        workspace,
        settings_for_mode(CANDIDATES, fast),
        validate_ahead=True,
    )
    return evaluate(training_set, workspace).select(
        "model_name",
        "place",
        col("n_train").alias("n_rows"),
        lit(training_set.labels().std).alias("label_std"),
        "train_rmse",
        "train_mae",
        "train_r2",
        "cv_rmse",
    )


def select_and_tune_best_model(
    spark: SparkSession, sf_dir: str, output: str | None = None, fast: bool = False
) -> DataFrame:
    """Tune and publish the best candidate, and return its scores before and after tuning."""
    training_set, workspace = _prepare_training_set(spark, sf_dir, output)
    train(
        training_set,
        workspace,
        settings_for_mode(CANDIDATES, fast),
        validate_ahead=True,
    )
    selection = select(training_set, workspace, fast=fast)
    best_trial = selection.search.best
    scorer = Scorer.load(spark, workspace.root)
    return compute_training_residuals(training_set, [scorer.model]).agg(
        lit(scorer.info["model_name"]).alias("model_name"),
        n_rows(),
        lit(training_set.labels().std).alias("label_std"),
        lit(selection.untuned_cv_rmse).alias("untuned_cv_rmse"),
        lit(len(selection.search.trials)).alias("n_trials"),
        lit(scorer.info["cv_rmse"]).alias("cv_rmse"),
        rmse().alias("train_rmse"),
        _literal_map(best_trial.parameters).alias("parameters"),
    )


def run_training_steps(
    spark: SparkSession, sf_dir: str, output: str | None = None, fast: bool = False
) -> DataFrame:
    """Run the four pipeline steps in two calls and return one row per step.

    The second call resumes from saved outputs only.
    """
    workspace = Workspace(output or new_run_folder(spark))
    readings = _read_panel_readings(spark, sf_dir)
    call_results = [
        run_steps(spark, workspace, ["preprocess", "train"], readings, fast=fast),
        run_steps(spark, workspace, ["evaluate", "select"], fast=fast),
    ]
    steps = [
        (call_no, report)
        for call_no, reports in enumerate(call_results, 1)
        for report in reports
    ]
    rows = (
        (step_no, report.step, call_no, *astuple(report)[1:])
        for step_no, (call_no, report) in enumerate(steps, 1)
    )
    schema = (
        "step_no int, step_name string, call_no int, rows_used bigint, items_written bigint, "
        "best_model_name string, cv_rmse double"
    )
    return create_local_df(spark, rows, schema)


def train_and_score_new_readings(
    spark: SparkSession, sf_dir: str, output: str | None = None, fast: bool = False
) -> DataFrame:
    """Run all training steps, then score the new batches using the saved artifacts."""
    workspace = _run_all_steps(spark, sf_dir, output, fast)
    scorer = Scorer.load(spark, workspace.root)
    readings = read_input(spark, sf_dir, "scoring_readings")
    return score_batches(scorer, readings, join(workspace.root, "scored")).select(
        "batch_id",
        "id",
        "row_id",
        lit(scorer.info["model_name"]).alias("model_name"),
        LABEL,
    )


def compare_default_models(
    spark: SparkSession, sf_dir: str, output: str | None = None, fast: bool = False
) -> DataFrame:
    """Cross-validate both model types with default hyperparameters and publish the better one."""
    training_set, workspace = _prepare_training_set(spark, sf_dir, output)
    candidates = settings_for_mode(DEFAULT_MODELS, fast)
    label_stats = training_set.labels()
    cv_scores = experiments.select_without_tuning(training_set, workspace, candidates)
    rows = (
        (
            name,
            candidates[name].n_trees,
            label_stats.n_rows,
            label_stats.std,
            score.fold_rmse,
            score.mean,
            rank == 1,
        )
        for rank, (name, score) in enumerate(cv_scores.items(), 1)
    )
    schema = (
        "model_name string, n_trees int, n_rows bigint, label_std double, "
        "fold_rmse array<double>, cv_rmse double, is_best boolean"
    )
    return create_local_df(spark, rows, schema)


def out_of_fold_predictions(
    spark: SparkSession, sf_dir: str, output: str | None = None, fast: bool = False
) -> DataFrame:
    """Write and return each candidate's out-of-fold prediction for every training row."""
    training_set, workspace = _prepare_training_set(spark, sf_dir, output)
    predictions = cross_validate(
        training_set, settings_for_mode(CANDIDATES, fast)
    ).predictions
    return write_parquet(predictions, workspace.report("out_of_fold"))


def tune_deep_model(
    spark: SparkSession, sf_dir: str, output: str | None = None, fast: bool = False
) -> DataFrame:
    """Tune the deep model's nine hyperparameters, save the best model and return all trials."""
    training_set, workspace = _prepare_training_set(spark, sf_dir, output)
    return experiments.tune_and_save(
        training_set, workspace, "deep", fast=fast
    ).as_table(spark)


def tune_shallow_model(
    spark: SparkSession, sf_dir: str, output: str | None = None, fast: bool = False
) -> DataFrame:
    """Tune the shallow model's eight hyperparameters, save the best model and return all trials."""
    training_set, workspace = _prepare_training_set(spark, sf_dir, output)
    return experiments.tune_and_save(
        training_set, workspace, "shallow", fast=fast
    ).as_table(spark)


def compare_tuned_models(
    spark: SparkSession, sf_dir: str, output: str | None = None, fast: bool = False
) -> DataFrame:
    """Tune both candidates, rank them by their best trials, and publish the best model."""
    training_set, workspace = _prepare_training_set(spark, sf_dir, output)
    searches = experiments.select_after_tuning_all(training_set, workspace, fast=fast)
    rows = (
        (
            search.model.name,
            rank,
            len(search.trials),
            training_set.labels().std,
            search.best.score.mean,
            search.best.parameters,
        )
        for rank, search in enumerate(searches, 1)
    )
    schema = (
        "model_name string, place int, n_trials int, label_std double, cv_rmse double, "
        "parameters map<string, double>"
    )
    return create_local_df(spark, rows, schema)


def retrain_with_saved_params(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a full-size model with the best model's settings, and return its predictions."""
    settings = settings_from_tables(spark, sf_dir, BEST_MODEL)
    training_set, workspace = _prepare_training_set(spark, sf_dir, output)
    train(training_set, workspace, {"retrained": settings})
    (model,) = load_models(spark, workspace.candidates, ["retrained"])
    return training_set.predictions({"predicted": [model]}).select(
        "row_id",
        LABEL,
        "predicted",
        lit(len(model.trees)).alias("n_trees"),
        lit(model.settings.learning_rate).alias("learning_rate"),
        lit(model.settings.max_depth).alias("max_depth"),
    )


def rerun_training_from_tuned_record(
    spark: SparkSession, sf_dir: str, output: str | None = None, fast: bool = False
) -> DataFrame:
    """Run all steps, retrain with the tuned settings, and rank by three-fold cross-validation."""
    workspace = _run_all_steps(spark, sf_dir, output, fast)
    n_folds = 3
    best_model = load_model(spark, workspace.best_model)
    previous_models = {
        model.name: model
        for model in [*load_models(spark, workspace.candidates), best_model]
    }
    options = {"tuned_record": info_location(workspace.best_model), "n_folds": n_folds}
    run_steps(spark, workspace, ["train", "evaluate"], fast=fast, **options)

    training_set = load_training_set(spark, workspace, n_folds).with_bins_in(
        workspace.bins
    )
    model_settings = {
        model.name: model.settings for model in load_models(spark, workspace.candidates)
    }
    cv_scores = validated_scores(training_set, model_settings, workspace.scores)
    residuals = compute_training_residuals(training_set, list(previous_models.values()))
    previous_rmse = dict(residuals.groupBy("model_name").agg(rmse()).collect())
    leaderboard = read_leaderboard(spark, workspace).select(
        "model_name", "train_rmse", "cv_rmse"
    )
    rows = (
        (
            name,
            rank,
            name == best_model.name,
            {
                setting: float(getattr(model_settings[name], setting))
                for setting in SEARCH_RANGES[name]
            },
            training_set.labels().std,
            train_rmse,
            previous_rmse[name],
            [label_stats.n_rows for label_stats in training_set.fold_labels.values()],
            cv_scores[name].fold_rmse,
            cv_rmse,
        )
        for rank, (name, train_rmse, cv_rmse) in enumerate(leaderboard.collect(), 1)
    )
    schema = (
        "model_name string, place int, is_tuned boolean, parameters map<string, double>, "
        "label_std double, train_rmse double, earlier_train_rmse double, "
        "fold_rows array<bigint>, fold_rmse array<double>, cv_rmse double"
    )
    return create_local_df(spark, rows, schema)


def export_trained_models(
    spark: SparkSession, sf_dir: str, output: str | None = None, fast: bool = False
) -> DataFrame:
    """Run all steps, export the artifacts as tables, and write reports on the exported models.

    Returns one row per exported tree node. ``train_rmse`` is a model's RMSE before the export, and
    ``table_rmse`` is its RMSE when loaded from the tables.
    """
    workspace = _run_all_steps(spark, sf_dir, output, fast)
    tables_dir = join(workspace.root, "tables")
    reports_dir = workspace.report("exported")
    models = release.export_tables(spark, workspace, tables_dir)
    train_metrics = compute_error_metrics(
        compute_training_residuals(load_training_set(spark, workspace), models)
    )
    exported_metrics = evaluate_saved_models(
        spark, sf_dir, reports_dir, artifacts=tables_dir
    )
    saved_feature_importance(spark, tables_dir, reports_dir)
    model_metrics = (
        read_input(spark, tables_dir, "saved_models")
        .select("model_name", "base_score")
        .join(
            train_metrics.selectExpr("model_name", "n_rows", "rmse AS train_rmse"),
            "model_name",
        )
        .join(
            exported_metrics.selectExpr("model_name", "rmse AS table_rmse"),
            "model_name",
        )
    )
    return read_input(spark, tables_dir, "model_nodes").join(
        model_metrics, "model_name"
    )


def promote_retrained_model(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Retrain the best model and publish whichever version scores better on the latest readings."""
    readings = _read_panel_readings(spark, sf_dir)
    workspace = Workspace(output or new_run_folder(spark))
    return release.promote_if_better(Scorer.load(spark, sf_dir), readings, workspace)


def trained_feature_importance(
    spark: SparkSession, sf_dir: str, output: str | None = None, fast: bool = False
) -> DataFrame:
    """Train both candidates, then write and return each feature's share of splits per model."""
    training_set, workspace = _prepare_training_set(spark, sf_dir, output)
    models = train(training_set, workspace, settings_for_mode(CANDIDATES, fast))
    importance = compute_feature_importance(
        spark, models, training_set.columns
    ).selectExpr("model_name", "feature", "share AS importance", "place")
    importance = checkpoint(
        importance.withColumn("top_20", col("place") <= TOP_FEATURES)
    )
    write_report(importance, workspace.report("importance"), "place", ["model_name"])
    return importance


def compare_preprocessing_choices(
    spark: SparkSession, sf_dir: str, output: str | None = None, fast: bool = False
) -> DataFrame:
    """Rank every combination of outlier and imputation method by the shallow model's CV RMSE."""
    recipes = [
        Recipe(method, rule) for method, rule in product(OUTLIER_METHODS, FILL_RULES)
    ]
    readings = _read_panel_readings(spark, sf_dir)
    ranking = experiments.compare_recipes(
        readings, recipes, settings_for_mode(CANDIDATES, fast)["shallow"]
    )
    workspace = Workspace(output or new_run_folder(spark))
    write_report(ranking, workspace.report("recipes"), "place")
    return ranking


def prune_low_importance_features(
    spark: SparkSession, sf_dir: str, output: str | None = None, fast: bool = False
) -> DataFrame:
    """Run recursive feature elimination, starting from all numeric and indicator columns.

    Returns one row per step of ranking, dropping and cross-validating. ``is_chosen`` marks the step
    with the fewest features that is about as accurate as the best. Its list of dropped columns is
    saved for use as ``Recipe.dropped``.
    """
    training_set, workspace = _prepare_training_set(
        spark, sf_dir, output, Recipe(dropped=())
    )
    steps = experiments.prune_features(
        training_set, settings_for_mode(CANDIDATES, fast)["deep"]
    )
    selected_step = experiments.select_pruning_step(steps)
    write_json(
        spark, workspace.report("low_importance_columns.json"), selected_step.dropped
    )
    rows = (
        (
            step_no,
            len(step.kept),
            step.dropped,
            step.kept,
            step.cv_rmse,
            step is selected_step,
        )
        for step_no, step in enumerate(steps, 1)
    )
    schema = (
        "step_no int, n_columns int, dropped_columns array<string>, kept_columns array<string>, "
        "cv_rmse double, is_chosen boolean"
    )
    return create_local_df(spark, rows, schema)


def _read_panel_readings(spark: SparkSession, sf_dir: str) -> DataFrame:
    limit_arrow_batches(spark)
    return read_input(spark, sf_dir, "panel_readings")


def _prepare_training_set(
    spark: SparkSession,
    sf_dir: str,
    output: str | None,
    recipe: Recipe = DEFAULT_RECIPE,
) -> tuple[TrainingSet, Workspace]:
    workspace = Workspace(output or new_run_folder(spark))
    preprocess(_read_panel_readings(spark, sf_dir), workspace, recipe)
    return load_training_set(spark, workspace), workspace


def _run_all_steps(
    spark: SparkSession, sf_dir: str, output: str | None, fast: bool
) -> Workspace:
    workspace = Workspace(output or new_run_folder(spark))
    run_steps(spark, workspace, readings=_read_panel_readings(spark, sf_dir), fast=fast)
    return workspace


def _literal_map(values: Mapping) -> Column:
    return map_from_arrays(lit(list(values)), lit(list(values.values())))
