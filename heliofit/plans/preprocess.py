"""First training step: build and save the feature matrix and its preprocessing parameters."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession

from heliofit.functions.sql import with_columns
from heliofit.operators.cleaning import clean, coerce_types, fill, fit_fill_values
from heliofit.operators.encoding import fit_levels
from heliofit.operators.features import derive_features
from heliofit.operators.scaling import fit_scalings, build_feature_matrix
from heliofit.params import (
    DEFAULT_RECIPE,
    ZERO_FILL,
    FittedParams,
    Recipe,
    Scaling,
    build_indicators,
)
from heliofit.schema import LABEL, NUMERIC_FEATURES, SENSOR_LIMITS
from heliofit.session import checkpoint, run_concurrently
from heliofit.sources.artifacts import Workspace, save_params
from heliofit.sources.csv_files import read_uniform_csv
from heliofit.sources.files import require_paths_exist
from heliofit.sources.tables import write_parquet

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Preprocessed:
    """Preprocessing result: ``matrix`` (``row_id``, label, features), parameters and shapes."""

    matrix: DataFrame
    params: FittedParams
    input_shape: tuple[int, int]
    output_shape: tuple[int, int]


def read_training_readings(
    spark: SparkSession, path: str, csv: bool = False
) -> DataFrame:
    """Read raw labelled readings from a Parquet table, or from CSV files with a header.

    ``row_id`` is the join key for features and labels, so null or duplicate values are rejected.
    """
    require_paths_exist(spark, {"readings": path})
    readings = read_uniform_csv(spark, path) if csv else spark.read.parquet(path)
    if "row_id" in readings.columns:
        violation = (
            readings.groupBy("row_id")
            .count()
            .filter("row_id IS NULL OR count > 1")
            .first()
        )
        if violation:
            row_id, n_rows = violation
            reason = "no row_id" if row_id is None else f"the same row_id {row_id}"
            raise ValueError(f"{n_rows} reading(s) in {path} have {reason}")
    return readings


def prepare_rows(readings: DataFrame, recipe: Recipe = DEFAULT_RECIPE) -> DataFrame:
    """Clean and materialise readings for fitting; only coerce types if repair is disabled."""
    return clean(readings) if recipe.repair else checkpoint(coerce_types(readings))


def fit_params(df: DataFrame, recipe: Recipe = DEFAULT_RECIPE) -> FittedParams:
    """Fit fill values, bounds, scaler, valid medians and vocabulary on :func:`prepare_rows`."""
    return fit_params_per_recipe(df, [recipe])[0]


def fit_params_per_recipe(
    df: DataFrame, recipes: Sequence[Recipe]
) -> list[FittedParams]:
    """Compute :func:`fit_params` for each recipe. Recipes with the same fill rule share scans."""
    params_by_rule = {
        rule: iter(
            _fit_with_shared_fill_rule(
                df, [recipe for recipe in recipes if recipe.fill == rule]
            )
        )
        for rule in dict.fromkeys(recipe.fill for recipe in recipes)
    }
    return [next(params_by_rule[recipe.fill]) for recipe in recipes]


def _fit_with_shared_fill_rule(
    df: DataFrame, recipes: Sequence[Recipe]
) -> list[FittedParams]:
    fill_values = fit_fill_values(df) if recipes[0].fill == "median" else ZERO_FILL
    # Valid medians must exclude imputed values. Copy the columns before filling so that the
    # medians can be computed in the same scans as the scaler.
    unfilled = {f"unfilled_{sensor}": sensor for sensor in SENSOR_LIMITS}
    features = derive_features(fill(with_columns(df, unfilled), fill_values))
    columns = [*NUMERIC_FEATURES, *unfilled]
    stats_per_recipe, levels = run_concurrently(
        df.sparkSession,
        [
            lambda: [
                scaling.collect()
                for scaling in fit_scalings(features, columns, recipes)
            ],
            lambda: fit_levels(features),
        ],
    )

    def build_params(recipe: Recipe, stats_rows: list[Row]) -> FittedParams:
        stats = {row.feature: row for row in stats_rows}
        return FittedParams(
            scaling={
                row.feature: Scaling(
                    row.lower_bound, row.upper_bound, row.center, row.scale
                )
                for row in map(stats.get, NUMERIC_FEATURES)
            },
            valid_medians={
                sensor: stats[name].p50 or 0.0 for name, sensor in unfilled.items()
            },
            indicators=build_indicators(levels, recipe.dropped),
            levels=levels,
            fill_values=dict(fill_values),
            recipe=recipe,
        )

    return list(map(build_params, recipes, stats_per_recipe))


def preprocess(
    readings: DataFrame,
    workspace: Workspace,
    recipe: Recipe = DEFAULT_RECIPE,
    split_labels: bool = True,
) -> Preprocessed:
    """Fit preprocessing on raw labelled readings, and save the feature matrix and parameters.

    Unlabelled rows are retained and included in the fit. A rerun overwrites previous outputs.

    Args:
        split_labels: write features and labels as two tables keyed by ``row_id``, as
            downstream steps expect, instead of a single table.
    """
    if missing := [name for name in ("row_id", LABEL) if name not in readings.columns]:
        raise ValueError(f"The training readings lack the columns {missing}")
    spark = readings.sparkSession
    prepared = prepare_rows(readings, recipe)
    params = fit_params(prepared, recipe)
    matrix = build_feature_matrix(prepared, params, ["row_id", LABEL])

    if split_labels:
        labels = matrix.select("row_id", LABEL)
        outputs = {workspace.features: matrix.drop(LABEL), workspace.labels: labels}
    else:
        outputs = {workspace.matrix: matrix}
    write_tasks = [partial(write_parquet, df, path) for path, df in outputs.items()]
    output_df, *_ = run_concurrently(spark, write_tasks)
    save_params(spark, params, workspace.params)

    input_shape = readings.count(), len(readings.columns)
    output_shape = output_df.count(), len(matrix.columns)
    log.info("Preprocessed %s rows and columns into %s", input_shape, output_shape)
    return Preprocessed(matrix, params, input_shape, output_shape)
