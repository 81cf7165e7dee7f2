"""Queries that fit clipping bounds and a scaler on training data and build the feature matrix."""

from __future__ import annotations

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession

from heliofit.operators.cleaning import fill, filter_labelled
from heliofit.operators.encoding import collapse_indicators
from heliofit.operators.features import derive_features
from heliofit.operators.ordering import N_FOLDS, with_folds
from heliofit.operators.quantiles import (
    DEFAULT_RANK_ERROR,
    TAILS_AND_QUARTILES,
    approx_quantiles,
)
from heliofit.operators.scaling import fit_scaling, fit_scaling_without_each_fold
from heliofit.params import DEFAULT_RECIPE, FittedParams, Recipe
from heliofit.plans.preprocess import fit_params, prepare_rows, preprocess
from heliofit.queries.inputs import read_input
from heliofit.queries.readings import clean_readings, engineer_features
from heliofit.schema import LABEL, MODEL_FEATURES, NUMERIC_FEATURES
from heliofit.session import new_run_folder
from heliofit.sources.artifacts import Workspace, load_params, save_params
from heliofit.sources.files import join
from heliofit.sources.tables import create_local_df, write_parquet


def fit_percentile_bounds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each numeric feature's exact 1st and 99th percentiles as clipping bounds."""
    scaling_df = fit_scaling(engineer_features(spark, sf_dir), NUMERIC_FEATURES)
    return scaling_df.select("feature", "n_values", "lower_bound", "upper_bound")


def fit_iqr_bounds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each numeric feature's exact quartiles and 1.5 * IQR clipping bounds."""
    scaling_df = fit_scaling(
        engineer_features(spark, sf_dir), NUMERIC_FEATURES, Recipe(outliers="iqr")
    )
    return scaling_df.selectExpr(
        "feature", "p25 AS q1", "p75 AS q3", "lower_bound", "upper_bound"
    )


def fit_robust_scaler(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the median and IQR of each clipped model feature and save them for scoring."""
    scaling_df = fit_scaling(engineer_features(spark, sf_dir), MODEL_FEATURES)
    scaler_path = join(output or new_run_folder(spark), "scaler")
    return write_parquet(scaling_df.select("feature", "center", "scale"), scaler_path)


def fit_scaling_per_fold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit clipping bounds and a scaler on each fold's training split to avoid data leakage."""
    folds_df = with_folds(filter_labelled(clean_readings(spark, sf_dir)))
    scaling_df = fit_scaling_without_each_fold(derive_features(fill(folds_df)), N_FOLDS)
    return scaling_df.select(
        "fold", "feature", "n_values", "lower_bound", "upper_bound", "center", "scale"
    )


def approx_feature_quantiles(
    spark: SparkSession, sf_dir: str, rank_error: float = DEFAULT_RANK_ERROR
) -> DataFrame:
    """Approximate the clipping and scaling quantiles in a single scan, within ``rank_error``."""
    features_df = engineer_features(spark, sf_dir)
    quantiles_df = approx_quantiles(
        features_df, NUMERIC_FEATURES, TAILS_AND_QUARTILES, (), rank_error
    )
    return quantiles_df.select("feature", "n_values", *TAILS_AND_QUARTILES)


def preprocess_training_set(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Build the scaled training matrix and save its features, labels and fitted parameters."""
    return _preprocess(spark, sf_dir, output, DEFAULT_RECIPE)


def preprocess_with_iqr_clipping(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Build the training matrix, clipping outliers with the IQR rule."""
    return _preprocess(spark, sf_dir, output, Recipe(outliers="iqr"))


def preprocess_with_median_fill(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Build the training matrix, imputing nulls with medians and modes.

    Unlike zero-filling, this avoids placeholder denominators in the ratio features.
    """
    return _preprocess(spark, sf_dir, output, Recipe(fill="median"))


def preprocess_without_repairs(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Build the training matrix without repairs or clipping and save it with its label column."""
    recipe = Recipe(outliers="none", repair=False)
    return _preprocess(spark, sf_dir, output, recipe, split_labels=False)


def approx_preprocess_training_set(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Build the training matrix using approximate quantiles for clipping and scaling.

    The rank error is recorded in the saved parameters.
    """
    return _preprocess(spark, sf_dir, output, Recipe(rank_error=DEFAULT_RANK_ERROR))


def export_fitted_params(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Return the model columns in order with their parameters, reloaded from the saved JSON."""
    params = fit_and_reload_params(spark, sf_dir, output)
    rows = (
        (
            (
                feature,
                position,
                *astuple(params.scaling[feature]),
                params.valid_medians.get(feature),
            )
            if feature in params.scaling
            else (feature, position, None, None, None, None, None)
        )
        for position, feature in enumerate(params.columns)
    )
    schema = (
        "feature string, column_no int, lower_bound double, upper_bound double, center double, "
        "scale double, valid_median double"
    )
    return create_local_df(spark, rows, schema)


def fit_and_reload_params(
    spark: SparkSession, sf_dir: str, output: str | None
) -> FittedParams:
    """Fit the preprocessing parameters on the training readings, then save and reload them."""
    params_path = Workspace(output or new_run_folder(spark)).params
    prepared_readings = prepare_rows(read_input(spark, sf_dir, "panel_readings"))
    save_params(spark, fit_params(prepared_readings), params_path)
    return load_params(spark, params_path)


def _preprocess(
    spark: SparkSession,
    sf_dir: str,
    output: str | None,
    recipe: Recipe,
    split_labels: bool = True,
) -> DataFrame:
    workspace = Workspace(output or new_run_folder(spark))
    readings_df = read_input(spark, sf_dir, "panel_readings")
    result = preprocess(readings_df, workspace, recipe, split_labels)
    return collapse_indicators(result.matrix, result.params, ["row_id"], [LABEL])
