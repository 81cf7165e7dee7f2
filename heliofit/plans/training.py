"""The train, evaluate and select steps, and the entry point for the four-step pipeline.

Steps share state only through the workspace, so each can run as a separate Spark application.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from heliofit.models.boosting import Fit, fit_models
from heliofit.models.importance import compute_feature_importance
from heliofit.models.model import Model
from heliofit.models.search import SearchResult, tune
from heliofit.models.settings import CANDIDATES, Settings, settings_for_mode
from heliofit.models.training_set import TrainingSet
from heliofit.models.validation import fit_and_validate, validated_scores
from heliofit.operators import residuals
from heliofit.operators.ordering import N_FOLDS
from heliofit.params import DEFAULT_RECIPE, Recipe
from heliofit.plans.preprocess import preprocess
from heliofit.schema import LABEL
from heliofit.session import run_concurrently
from heliofit.sources.artifacts import (
    Workspace,
    info_location,
    load_models,
    load_params,
    save_model,
    save_models,
)
from heliofit.sources.files import (
    exists,
    join,
    read_json,
    require_paths_exist,
    write_json,
)
from heliofit.sources.tables import (
    CSV_OPTIONS,
    create_local_df,
    write_parquet,
    write_report,
)

log = logging.getLogger(__name__)

STEPS = ("preprocess", "train", "evaluate", "select")

_LEADERBOARD_SCHEMA = (
    "model_name string, place int, n_train bigint, train_rmse double, train_mae double, "
    "train_r2 double, cv_rmse double, fingerprint string"
)


@dataclass(frozen=True)
class StepReport:
    """Input and output counts for a step, and the best model if the step identifies one."""

    step: str
    rows_used: int
    items_written: int
    best_model_name: str | None = None
    cv_rmse: float | None = None


@dataclass(frozen=True)
class Selection:
    """The select step's hyperparameter search result and the model's CV RMSE before tuning."""

    search: SearchResult
    untuned_cv_rmse: float


def run_steps(
    spark: SparkSession,
    workspace: Workspace,
    steps: Collection[str] = (),
    readings: DataFrame | None = None,
    *,
    recipe: Recipe = DEFAULT_RECIPE,
    candidates: Mapping[str, Settings] | None = None,
    tuned_record: str | None = None,
    fast: bool = False,
    n_trials: int | None = None,
    n_folds: int = N_FOLDS,
    validate: bool = True,
    reports: bool = True,
) -> list[StepReport]:
    """Run the given steps in pipeline order, or all steps if none are given.

    Args:
        readings: raw labelled readings, required only by the preprocess step.
        candidates: settings by model name, used as is instead of the two default candidates.
        tuned_record: path to a published model's metadata. Its settings override those of the
            candidate with the same name, so tuned hyperparameters can be reused across runs.
        fast: use fewer trees and trials.
        n_trials: overrides the default number of trials in the select step.
        n_folds: the number of folds in the evaluate and select steps.
        validate: if false, the evaluate step computes only training metrics.
        reports: write diagnostic reports for the best model in the evaluate step.
    """
    if unknown_steps := sorted(set(steps) - set(STEPS)):
        raise ValueError(f"Unknown steps {unknown_steps}; use {STEPS}")
    selected_steps = set(steps or STEPS)
    step_reports = []
    if "preprocess" in selected_steps:
        if readings is None:
            raise ValueError("Missing input: the preprocess step needs readings")
        result = preprocess(readings, workspace, recipe)
        step_reports.append(
            StepReport("preprocess", result.input_shape[0], result.output_shape[0])
        )
    if selected_steps - {"preprocess"}:
        training = load_training_set(spark, workspace, n_folds).with_bins_in(
            workspace.bins
        )
        n_rows = training.labels().n_rows
        if "train" in selected_steps:
            base_settings = (
                settings_for_mode(CANDIDATES, fast)
                if candidates is None
                else candidates
            )
            tuned_settings = (
                read_tuned_settings(spark, tuned_record) if tuned_record else {}
            )
            will_validate = validate and "evaluate" in selected_steps
            models = train(
                training, workspace, {**base_settings, **tuned_settings}, will_validate
            )
            step_reports.append(StepReport("train", n_rows, len(models)))
        if "evaluate" in selected_steps:
            ranking = evaluate(
                training, workspace, validate=validate, reports=reports
            ).collect()
            best = ranking[0]
            step_reports.append(
                StepReport(
                    "evaluate", n_rows, len(ranking), best.model_name, best.cv_rmse
                )
            )
        if "select" in selected_steps:
            search = select(training, workspace, n_trials, fast=fast).search
            step_reports.append(
                StepReport(
                    "select", n_rows, 1, search.model.name, search.best.score.mean
                )
            )
    log.info(
        "Completed %d steps: %s",
        len(step_reports),
        ", ".join(report.step for report in step_reports),
    )
    return step_reports


def load_training_set(
    spark: SparkSession, workspace: Workspace, n_folds: int = N_FOLDS
) -> TrainingSet:
    """Load the saved features and labels, dropping rows without a valid label."""
    input_paths = {
        "features": workspace.features,
        "labels": workspace.labels,
        "preprocessing parameters": workspace.params,
    }
    require_paths_exist(spark, input_paths)
    params = load_params(spark, workspace.params)
    features_df = spark.read.parquet(workspace.features)
    labels_df = spark.read.schema(f"row_id bigint, {LABEL} double").parquet(
        workspace.labels
    )
    build_training_set = partial(
        TrainingSet.of, features_df, labels_df, params.columns, n_folds
    )
    training, n_rows = run_concurrently(spark, [build_training_set, labels_df.count])
    if n_dropped := n_rows - training.labels().n_rows:
        log.warning(
            "%d rows have no usable label and are left out of training", n_dropped
        )
    return replace(training, params_id=params.fingerprint())


def read_tuned_settings(spark: SparkSession, path: str) -> dict[str, Settings]:
    """Read the settings from metadata written by :func:`publish_best`, keyed by model name."""
    metadata = read_json(spark, path)
    settings = Settings.from_values(metadata.get("parameters") or {})
    if settings is None:
        raise ValueError(f"{path} records no training settings")
    return {metadata["model_name"]: settings}


def train(
    training: TrainingSet,
    workspace: Workspace,
    candidates: Mapping[str, Settings] = CANDIDATES,
    validate_ahead: bool = False,
) -> list[Model]:
    """Fit each candidate on the full training set and save it by name with its settings.

    Args:
        validate_ahead: precompute the cross-validation scores for :func:`evaluate`, using idle
            cores or, for a large dataset, the same scans as training.
    """
    if not candidates:
        raise ValueError("There are no candidates to train")
    spark = training.rows.sparkSession
    if validate_ahead and training.binner:
        models = fit_and_validate(training, candidates, workspace.scores)
        save_models(spark, models, workspace.candidates)
        return models

    def fit_and_save() -> list[Model]:
        models = fit_models(
            training, [Fit(*candidate) for candidate in candidates.items()]
        )
        save_models(spark, models, workspace.candidates)
        return models

    validate = partial(validated_scores, training, candidates, workspace.scores)
    return run_concurrently(
        spark, [fit_and_save, validate] if validate_ahead else [fit_and_save]
    )[0]


def evaluate(
    training: TrainingSet,
    workspace: Workspace,
    model_names: Sequence[str] | None = None,
    *,
    validate: bool = True,
    reports: bool = True,
) -> DataFrame:
    """Rank the saved candidates by cross-validated RMSE and write the leaderboard, best first.

    Args:
        model_names: the models to rank; defaults to all models in the model directory.
        validate: if false, skip cross-validation and compute only training metrics.
        reports: also write the best model's residuals, sample, histogram and feature importances.
    """
    spark = training.rows.sparkSession
    models = load_models(spark, workspace.candidates, model_names)
    if not models:
        raise FileNotFoundError(
            f"Missing input: trained models ({workspace.candidates})"
        )
    for model in models:
        model.require_params(training.params_id)
    cv_candidates = {
        model.name: model.settings for model in models if validate and model.settings
    }
    cv_scores, metric_rows = run_concurrently(
        spark,
        [
            partial(validated_scores, training, cv_candidates, workspace.scores),
            lambda: residuals.compute_error_metrics(
                compute_training_residuals(training, models)
            ).collect(),
        ],
    )
    train_metrics = {name: values for name, *values in metric_rows}
    pooled_rmse = {name: score.pooled for name, score in cv_scores.items()}
    models.sort(key=lambda model: (pooled_rmse.get(model.name, math.inf), model.name))
    rows = (
        (
            model.name,
            rank,
            *train_metrics[model.name],
            pooled_rmse.get(model.name),
            model.fingerprint(),
        )
        for rank, model in enumerate(models, 1)
    )
    leaderboard_df = create_local_df(spark, rows, _LEADERBOARD_SCHEMA)
    write_tasks = [
        partial(write_report, leaderboard_df, workspace.leaderboard, "place")
    ]
    if reports:
        write_tasks.append(partial(write_reports, training, models[0], workspace))
    run_concurrently(spark, write_tasks)
    return leaderboard_df


def select(
    training: TrainingSet,
    workspace: Workspace,
    n_trials: int | None = None,
    *,
    fast: bool = False,
) -> Selection:
    """Tune and publish the top-ranked model, evaluating first if none was cross-validated."""
    spark, best_row = training.rows.sparkSession, None
    if exists(spark, join(workspace.leaderboard, "*.csv")):
        best_row = read_leaderboard(spark, workspace).first()
    if best_row is None or best_row.cv_rmse is None:
        best_row = evaluate(training, workspace, reports=False).first()
    saved_models = load_models(spark, workspace.candidates, [best_row.model_name])
    if any(model.fingerprint() != best_row.fingerprint for model in saved_models):
        log.warning(
            "%s was retrained since the leaderboard was written", best_row.model_name
        )
    search = tune(training, best_row.model_name, n_trials, fast, workspace.scores)
    publish_best(spark, workspace, search.model, search.best.score.mean)
    return Selection(search, best_row.cv_rmse)


def publish_best(
    spark: SparkSession, workspace: Workspace, model: Model, cv_rmse: float | None
) -> None:
    """Publish a model for scoring, with its name, CV RMSE and settings as metadata."""
    metadata = {
        "model_name": model.name,
        "cv_rmse": cv_rmse,
        "parameters": model.settings.values(),
        "not_honoured": model.settings.not_honoured(),
    }
    save_model(spark, model, workspace.best_model)
    write_json(spark, info_location(workspace.best_model), metadata)
    log.info("Published %s with a cross-validated RMSE of %s", model.name, cv_rmse)


def read_leaderboard(spark: SparkSession, workspace: Workspace) -> DataFrame:
    """Read the leaderboard, best first. ``fingerprint`` identifies the evaluated model version."""
    require_paths_exist(spark, {"leaderboard": workspace.leaderboard})
    leaderboard_df = spark.read.csv(
        workspace.leaderboard, _LEADERBOARD_SCHEMA, **CSV_OPTIONS
    )
    return leaderboard_df.coalesce(1).orderBy("place")


def compute_training_residuals(
    training: TrainingSet, models: Sequence[Model]
) -> DataFrame:
    """Return the actual, predicted and residual values per model and training row."""
    return residuals.add_residuals(training.predict_each(models))


def write_reports(training: TrainingSet, model: Model, workspace: Workspace) -> None:
    """Write the source tables for a model's diagnostic plots."""
    spark = training.rows.sparkSession
    residuals_df = write_parquet(
        compute_training_residuals(training, [model]), workspace.report("residuals")
    )

    def write_sample() -> None:
        sample_df = residuals.sample_for_scatter_plot(residuals_df, one_model=True)
        write_report(sample_df, workspace.report("sample"), "sample_no")

    def write_histogram() -> None:
        write_report(
            residuals.compute_residual_histogram(residuals_df),
            workspace.report("residual_histogram"),
            "bin_no",
        )

    def write_importance() -> None:
        importance_df = compute_feature_importance(spark, [model], training.columns)
        write_report(importance_df, workspace.report("importance"), "place")

    run_concurrently(spark, [write_sample, write_histogram, write_importance])
