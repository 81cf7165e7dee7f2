"""Model release jobs: export a training run as tables and promote a retrained model."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, lit, sqrt

from heliofit.functions.numbers import is_finite
from heliofit.models.model import Model
from heliofit.operators.cleaning import (
    clean,
    coerce_types,
    deduplicate_readings,
    filter_labelled,
)
from heliofit.operators.ordering import N_FOLDS, assign_folds_by_counting
from heliofit.plans.preprocess import preprocess
from heliofit.plans.training import load_training_set, publish_best, train
from heliofit.schema import LABEL
from heliofit.scorer import PREDICTED, Scorer
from heliofit.session import checkpoint, run_concurrently
from heliofit.sources.artifacts import (
    BEST_MODEL,
    Workspace,
    load_model,
    load_models,
    load_params,
    model_location,
    models_to_tables,
    params_to_tables,
    save_params,
)
from heliofit.sources.files import exists, join, write_json
from heliofit.sources.tables import table_location, write_parquet

SAVED_TABLES = ("saved_scaling", "saved_indicators", "saved_models", "model_nodes")


def export_tables(
    spark: SparkSession, workspace: Workspace, folder: str
) -> list[Model]:
    """Export a run's parameters, candidates and best model as the four ``SAVED_TABLES``.

    Reports and scoring jobs read their artifacts from ``folder``. Returns the exported models.
    """
    params = load_params(spark, workspace.params)
    models = load_models(spark, workspace.candidates)
    if exists(spark, workspace.best_model):
        models.append(replace(load_model(spark, workspace.best_model), name=BEST_MODEL))
    if not models:
        raise FileNotFoundError(
            f"Missing input: trained models ({workspace.candidates})"
        )
    for model in models:
        model.require_params(params.fingerprint())
    tables = zip(
        SAVED_TABLES,
        [*params_to_tables(spark, params), *models_to_tables(spark, models)],
    )
    write_tasks = [
        partial(write_parquet, df.coalesce(1), table_location(folder, name))
        for name, df in tables
    ]
    run_concurrently(spark, write_tasks)
    return models


def promote_if_better(
    champion: Scorer, readings: DataFrame, workspace: Workspace
) -> DataFrame:
    """Train a challenger with the champion's settings and promote it if its holdout RMSE is lower.

    The holdout set is the last fold (the latest readings); its duplicates are also excluded from
    training. The new run is saved in the workspace's ``challenger`` subdirectory. The winner is
    published as the workspace's best model, along with its own preprocessing parameters. Returns
    both predictions per holdout row, with both RMSEs and the promotion decision.
    """
    spark = champion.spark
    if champion.model.settings is None:
        raise ValueError(
            f"The model {champion.model.name!r} has no settings to retrain it with"
        )
    train_df, holdout_df = _split_latest_holdout(readings)
    run = Workspace(join(workspace.root, "challenger"))
    preprocess(train_df, run, champion.params.recipe)
    train(load_training_set(spark, run), run, {"retrained": champion.model.settings})
    challenger = Scorer.load(
        spark, run.root, model_location(run.candidates, "retrained")
    )

    eval_df = clean(holdout_df) if champion.params.recipe.repair else holdout_df
    champion_df = champion.score_repaired(eval_df, ["row_id", LABEL])
    challenger_df = challenger.score_repaired(eval_df, ["row_id"]).withColumnRenamed(
        PREDICTED, "new_predicted"
    )
    joined = champion_df.withColumnRenamed(PREDICTED, "saved_predicted").join(
        challenger_df, "row_id"
    )
    comparison = checkpoint(joined)
    errors = (col(LABEL) - col(name) for name in ("saved_predicted", "new_predicted"))
    champion_rmse, challenger_rmse = comparison.agg(
        *(sqrt(avg(error**2)) for error in errors)
    ).first()
    promoted = challenger_rmse is not None and challenger_rmse < champion_rmse

    winner = challenger if promoted else champion
    model = replace(winner.model, fitted_under=winner.params.fingerprint())
    save_params(spark, winner.params, workspace.params)
    publish_best(spark, workspace, model, None)
    scores = {"saved_rmse": champion_rmse, "new_rmse": challenger_rmse}
    write_json(
        spark, workspace.report("promotion.json"), {**scores, "promoted": promoted}
    )
    score_columns = {name: lit(value).cast("double") for name, value in scores.items()}
    return comparison.withColumns({**score_columns, "promoted": lit(promoted)})


def _split_latest_holdout(readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Coerce types, deduplicate and split readings into training and holdout (last fold) sets."""
    deduplicated = checkpoint(
        deduplicate_readings(coerce_types(readings)).drop("copies")
    )
    folds = assign_folds_by_counting(filter_labelled(deduplicated).select("row_id"))
    start_id = folds.filter(col("fold") == N_FOLDS - 1).agg(F.min("row_id")).first()[0]
    is_held_out = (
        expr(is_finite(LABEL)) & (col("row_id") >= lit(start_id))
    ).eqNullSafe(True)
    return deduplicated.filter(~is_held_out), deduplicated.filter(is_held_out)
