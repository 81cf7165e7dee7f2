"""Queries that evaluate, explain and refresh the saved models on the labelled readings.

Artifact tables are read from the data directory unless ``artifacts`` points to another directory,
such as the export of a training run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from heliofit.models.importance import TOP_FEATURES, rank_features
from heliofit.models.leaves import refit_leaves
from heliofit.models.predict import error_curve, predict_each
from heliofit.operators import residuals
from heliofit.operators.cleaning import filter_labelled
from heliofit.operators.ordering import add_rank
from heliofit.operators.scaling import build_feature_matrix
from heliofit.params import FittedParams
from heliofit.queries.readings import clean_readings
from heliofit.schema import LABEL
from heliofit.scorer import PREDICTED, Scorer
from heliofit.session import checkpoint, new_run_folder
from heliofit.sources.artifacts import (
    models_from_tables,
    params_from_tables,
    save_models,
)
from heliofit.sources.files import join
from heliofit.sources.tables import read_table, create_local_df, write_report


def evaluate_saved_models(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    artifacts: str | None = None,
) -> DataFrame:
    """Rank the saved models by RMSE on the labelled readings and write a comparison report."""
    params = params_from_tables(spark, artifacts or sf_dir)
    models = models_from_tables(spark, artifacts or sf_dir)
    features_df = _build_labelled_matrix(spark, sf_dir, params)
    predictions_df = predict_each(features_df, models, params.columns, [LABEL])
    metrics_df = residuals.compute_error_metrics(
        residuals.add_residuals(predictions_df)
    )
    ranked_df = add_rank(metrics_df, ["rmse", "model_name"])
    comparison_df = checkpoint(
        ranked_df.select("model_name", "place", "n_rows", "rmse", "mae", "r2")
    )
    write_report(
        comparison_df, join(output or new_run_folder(spark), "comparison"), "place"
    )
    return comparison_df


def saved_feature_importance(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Return each saved model's top 20 features by importance and write the full rankings."""
    params = params_from_tables(spark, sf_dir)
    models_df, nodes_df = (
        read_table(spark, sf_dir, name) for name in ("saved_models", "model_nodes")
    )
    ranked_df = checkpoint(
        rank_features(models_df, nodes_df, sorted({*params.scaling, *params.columns}))
    )
    report_path = join(output or new_run_folder(spark), "importance")
    write_report(ranked_df, report_path, "place", ["model_name"])
    return ranked_df.filter(f"place <= {TOP_FEATURES}")


def boosting_error_curve(
    spark: SparkSession, sf_dir: str, artifacts: str | None = None
) -> DataFrame:
    """Compute each saved tree model's error per boosting round, for tuning the number of trees."""
    params = params_from_tables(spark, artifacts or sf_dir)
    models = models_from_tables(spark, artifacts or sf_dir)
    features_df = _build_labelled_matrix(spark, sf_dir, params)
    return error_curve(features_df, models, params.columns)


def refresh_saved_model_leaves(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    artifacts: str | None = None,
) -> DataFrame:
    """Refit the best model's leaf values on the current readings and save it as a new model."""
    scorer = Scorer.load(spark, artifacts or sf_dir)
    features_df = _build_labelled_matrix(spark, sf_dir, scorer.params)
    model_name = f"{scorer.model.name}_refreshed"
    refit = refit_leaves(features_df, scorer.params.columns, scorer.model, model_name)
    save_models(spark, [refit.result], join(output or new_run_folder(spark), "models"))
    rows = (
        (
            tree_no,
            node_no,
            int(totals.n_rows),
            refit.trees[tree_no][node_no].value,
            rmse,
        )
        for tree_no, rmse in refit.rmse_after.items()
        for node_no, totals in refit.totals[tree_no].items()
        if totals.n_rows
    )
    schema = (
        "tree_no int, node_no int, n_rows bigint, new_value double, rmse_after double"
    )
    return create_local_df(spark, rows, schema)


def underperforming_panels(
    spark: SparkSession, sf_dir: str, artifacts: str | None = None
) -> DataFrame:
    """Return the 100 panels with the lowest mean residual under the best model."""
    scorer = Scorer.load(spark, artifacts or sf_dir)
    scored_df = scorer.score_matrix(
        _build_labelled_matrix(spark, sf_dir, scorer.params)
    )
    residuals_df = residuals.add_residuals(
        scored_df.withColumnRenamed(PREDICTED, "predicted")
    )
    return residuals.find_underperforming_panels(residuals_df)


def _build_labelled_matrix(
    spark: SparkSession, sf_dir: str, params: FittedParams
) -> DataFrame:
    return build_feature_matrix(
        filter_labelled(clean_readings(spark, sf_dir)), params, ["panel_id", LABEL]
    )
