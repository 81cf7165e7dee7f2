"""Queries that evaluate models from their logged predictions, without loading the models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from heliofit.operators import residuals
from heliofit.operators.quantiles import TAILS_AND_QUARTILES, approx_quantiles
from heliofit.plans.bookkeeping import merge_prediction_log
from heliofit.queries.inputs import read_input
from heliofit.queries.readings import coerce_readings
from heliofit.queries.scoring import BACKLOG_LOADS
from heliofit.schema import CATEGORIES
from heliofit.session import checkpoint, new_run_folder
from heliofit.sources.files import join
from heliofit.sources.tables import write_csv, write_report


def upsert_logged_predictions(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the prediction log into the table of latest predictions per model and reading."""
    log_df = read_input(spark, sf_dir, "logged_predictions")
    return merge_prediction_log(log_df, output or new_run_folder(spark), BACKLOG_LOADS)


def residual_table(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Join the latest predictions to their labels and write them as CSV partitioned by model."""
    residuals_df = checkpoint(_pairs(spark, sf_dir))
    write_csv(
        residuals_df, join(output or new_run_folder(spark), "residuals"), ["model_name"]
    )
    return residuals_df


def cv_fold_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each model's held-out RMSE per contiguous fold, plus its pooled and mean RMSE."""
    return residuals.compute_logged_fold_scores(_pairs(spark, sf_dir))


def model_leaderboard(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Rank the logged models by cross-validated RMSE and write the result as CSV, best first."""
    residuals_df = checkpoint(_pairs(spark, sf_dir))
    scores_df = residuals.compute_logged_fold_scores(residuals_df)
    leaderboard_df = checkpoint(
        residuals.leaderboard(residuals_df.filter("NOT held_out"), scores_df)
    )
    write_report(
        leaderboard_df, join(output or new_run_folder(spark), "leaderboard"), "place"
    )
    return leaderboard_df


def residual_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each model's training residuals in 30 equal-width bins."""
    residuals_df = (
        _pairs(spark, sf_dir)
        .filter("NOT held_out")
        .select("model_name", "row_id", "residual")
    )
    return residuals.compute_residual_histogram(checkpoint(residuals_df))


def actual_vs_predicted_sample(
    spark: SparkSession, sf_dir: str, seed: int = 42
) -> DataFrame:
    """Sample 100 training rows per model for an actual vs. predicted scatter plot."""
    residuals_df = checkpoint(_pairs(spark, sf_dir).filter("NOT held_out"))
    return residuals.sample_for_scatter_plot(residuals_df, seed=seed)


def residuals_by_prediction_band(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise each model's training residuals by prediction decile."""
    return residuals.summarise_by_prediction_band(
        _pairs(spark, sf_dir).filter("NOT held_out")
    )


def errors_by_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each model's held-out error per panel string, error code and installation type."""
    return residuals.summarise_by_category(
        _pairs(spark, sf_dir, CATEGORIES).filter("held_out")
    )


def approx_residual_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute approximate held-out residual quantiles per model, for prediction intervals."""
    residuals_df = _pairs(spark, sf_dir).filter("held_out")
    quantiles_df = approx_quantiles(
        residuals_df, ["residual"], TAILS_AND_QUARTILES, ["model_name"]
    )
    return quantiles_df.selectExpr(
        "model_name", "n_values AS n_rows", *TAILS_AND_QUARTILES
    )


def _pairs(
    spark: SparkSession, sf_dir: str, keep_cols: Sequence[str] = ()
) -> DataFrame:
    log_df = read_input(spark, sf_dir, "logged_predictions")
    return residuals.join_log_to_labels(
        log_df, coerce_readings(spark, sf_dir), keep_cols
    )
