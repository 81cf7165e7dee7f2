"""Cross-validation jobs for model selection, preprocessing comparison and feature selection."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from heliofit.models.importance import compute_feature_importance
from heliofit.models.search import SearchResult, tune
from heliofit.models.settings import SEARCH_RANGES, Settings
from heliofit.models.training_set import TrainingSet
from heliofit.models.validation import Score, cross_validate
from heliofit.operators.cleaning import clean
from heliofit.operators.ordering import add_rank
from heliofit.operators.scaling import build_feature_matrix
from heliofit.params import FittedParams, Recipe
from heliofit.plans.preprocess import fit_params_per_recipe
from heliofit.plans.training import publish_best
from heliofit.schema import LABEL
from heliofit.session import run_concurrently
from heliofit.sources.artifacts import Workspace, save_models
from heliofit.sources.tables import create_local_df

# One scan of binned rows saturates all cores. A second run keeps them busy while the first
# selects its splits.
MAX_CONCURRENT_BINNINGS = 2


@dataclass(frozen=True)
class PruningStep:
    """The ``dropped`` and ``kept`` features at a pruning step, with the pooled CV RMSE."""

    dropped: list[str]
    kept: list[str]
    cv_rmse: float


def select_without_tuning(
    training: TrainingSet, workspace: Workspace, candidates: Mapping[str, Settings]
) -> dict[str, Score]:
    """Fit and cross-validate untuned candidates, publish the best and return scores best first."""
    cv_result = cross_validate(training, candidates, fit_on_all=True)
    scores = cv_result.scores()
    ranking = sorted(candidates, key=lambda name: scores[name].mean)
    best = ranking[0]
    publish_best(
        training.rows.sparkSession, workspace, cv_result.models[best], scores[best].mean
    )
    return {name: scores[name] for name in ranking}


def tune_and_save(
    training: TrainingSet,
    workspace: Workspace,
    name: str,
    n_trials: int | None = None,
    fast: bool = False,
) -> SearchResult:
    """Tune one candidate and save the refitted model to ``workspace.tuned``."""
    result = tune(training, name, n_trials, fast, workspace.scores)
    save_models(training.rows.sparkSession, [result.model], workspace.tuned)
    return result


def select_after_tuning_all(
    training: TrainingSet,
    workspace: Workspace,
    n_trials: int | None = None,
    fast: bool = False,
) -> list[SearchResult]:
    """Tune every candidate, publish the best and return the search results best first."""
    tune_candidate = partial(
        tune_and_save, training, workspace, n_trials=n_trials, fast=fast
    )
    tasks = [partial(tune_candidate, name) for name in SEARCH_RANGES]
    parallelism = MAX_CONCURRENT_BINNINGS if training.binner else 1
    results = run_concurrently(training.rows.sparkSession, tasks, parallelism)
    results.sort(key=lambda result: result.best.score.mean)
    best = results[0]
    publish_best(
        training.rows.sparkSession, workspace, best.model, best.best.score.mean
    )
    return results


def compare_recipes(
    readings: DataFrame, recipes: Sequence[Recipe], settings: Settings
) -> DataFrame:
    """Rank recipes by the pooled cross-validation RMSE of one model.

    Cleaning and fold assignment run once, so all recipes use the same rows and samples.
    """
    if not all(recipe.repair for recipe in recipes):
        raise ValueError(
            "Only recipes that repair the readings share their rows and can be ranked"
        )
    cleaned = clean(readings)
    base_set = TrainingSet.of(cleaned, cleaned, {})
    df = base_set.stored_rows()
    labels = base_set.labels()

    def evaluate_recipe(params: FittedParams) -> tuple:
        matrix = build_feature_matrix(df, params, ["row_id", "fold", LABEL])
        training = base_set.with_matrix(matrix, params.columns)
        score = cross_validate(training, {"model": settings}).scores()["model"]
        return (
            params.recipe.outliers,
            params.recipe.fill,
            labels.n_rows,
            labels.std,
            score.pooled,
        )

    spark = readings.sparkSession
    fitted_params = fit_params_per_recipe(cleaned, recipes)
    parallelism = (
        MAX_CONCURRENT_BINNINGS
        if base_set.binner
        else math.ceil(base_set.fits_at_once / base_set.n_folds)
    )
    results = run_concurrently(
        spark,
        [partial(evaluate_recipe, params) for params in fitted_params],
        parallelism,
    )
    schema = "outlier_method string, fill_rule string, n_rows bigint, label_std double, cv_rmse double"
    return add_rank(
        create_local_df(spark, results, schema),
        ["cv_rmse", "outlier_method", "fill_rule"],
    )


def prune_features(
    training: TrainingSet,
    settings: Settings,
    n_steps: int = 4,
    drop_fraction: float = 0.25,
) -> list[PruningStep]:
    """Run recursive feature elimination with cross-validation.

    The first step uses all features, and each later step drops the least important
    ``drop_fraction`` of those remaining. ``kept`` is always sorted by descending importance.
    """
    spark = training.rows.sparkSession
    steps: list[PruningStep] = []
    dropped: list[str] = []
    while len(steps) < n_steps and len(dropped) < len(training.columns):
        pruned_set = training.without(dropped)
        cv_result = cross_validate(pruned_set, {"model": settings}, fit_on_all=True)
        ranking = compute_feature_importance(
            spark, [cv_result.models["model"]], pruned_set.columns
        )
        features = [row.feature for row in ranking.orderBy("place").collect()]
        steps.append(PruningStep(dropped, features, cv_result.scores()["model"].pooled))
        dropped = sorted(
            [*dropped, *features[-math.ceil(drop_fraction * len(features)) :]]
        )
    return steps


def select_pruning_step(
    steps: Sequence[PruningStep], tolerance: float = 0.005
) -> PruningStep:
    """Return the step with the fewest features within a relative tolerance of the lowest RMSE.

    Its ``dropped`` columns are intended for ``Recipe.dropped``.
    """
    max_rmse = min(step.cv_rmse for step in steps) * (1 + tolerance)
    return min(
        (step for step in steps if step.cv_rmse <= max_rmse),
        key=lambda step: len(step.kept),
    )
