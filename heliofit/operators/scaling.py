"""Fit clipping bounds and a robust scaler, and apply them to build the feature matrix."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import cache

from pyspark.sql import DataFrame

from heliofit.functions.numbers import clip, finite_or_null, nan_to_null
from heliofit.functions.sql import number, project, with_columns
from heliofit.operators.cleaning import fill
from heliofit.operators.encoding import indicator_value
from heliofit.operators.features import derive_features
from heliofit.operators.quantiles import (
    QUARTILES,
    TAILS_AND_QUARTILES,
    interpolate_quantile,
    approx_quantiles,
    exact_quantiles,
    leave_fold_out_quantiles,
)
from heliofit.params import DEFAULT_RECIPE, FittedParams, Recipe, Scaling
from heliofit.schema import MODEL_FEATURES
from heliofit.session import checkpoint

_BOUNDS = {
    "percentile": ("p01", "p99"),
    "iqr": ("p25 - 1.5D * (p75 - p25)", "p75 + 1.5D * (p75 - p25)"),
    "none": (number(None), number(None)),
}


def fit_scaling(
    features: DataFrame, columns: Sequence[str], recipe: Recipe = DEFAULT_RECIPE
) -> DataFrame:
    """Return one row per ``feature`` with its quantiles, bounds, ``center`` and ``scale``."""
    return fit_scalings(features, columns, [recipe])[0]


def fit_scalings(
    features: DataFrame, columns: Sequence[str], recipes: Sequence[Recipe]
) -> list[DataFrame]:
    """Compute :func:`fit_scaling` for each recipe.

    Recipes that clip outliers and have the same ``rank_error`` share one quantile computation.
    """

    def cache_key(recipe: Recipe) -> tuple[bool, float | None]:
        return recipe.outliers != "none", recipe.rank_error

    @cache
    def get_quantiles(clips: bool, rank_error: float | None) -> DataFrame:
        methods = [
            recipe.outliers
            for recipe in recipes
            if cache_key(recipe) == (clips, rank_error)
        ]
        probabilities = TAILS_AND_QUARTILES if "percentile" in methods else QUARTILES
        finite_exprs = {name: finite_or_null(name) for name in columns}
        df = features if clips else with_columns(features, finite_exprs)
        if rank_error is None:
            quantiles = exact_quantiles(df, columns, probabilities)
        else:
            quantiles = approx_quantiles(
                df, columns, probabilities, rank_error=rank_error
            )
        return checkpoint(quantiles) if len(methods) > 1 else quantiles

    return [
        _with_bounds_and_scaler(get_quantiles(*cache_key(recipe)), recipe.outliers)
        for recipe in recipes
    ]


def fit_scaling_without_each_fold(features: DataFrame, n_folds: int) -> DataFrame:
    """Compute :func:`fit_scaling` with each ``fold`` held out, sharing scans across folds."""
    quantiles = leave_fold_out_quantiles(
        features, MODEL_FEATURES, TAILS_AND_QUARTILES, n_folds
    )
    return _with_bounds_and_scaler(quantiles, "percentile")


def _with_bounds_and_scaler(quantiles: DataFrame, outliers: str) -> DataFrame:
    """Derive the bounds and the scaler for clipped values from the unclipped quantiles.

    Clipping is monotonic, so clipping the two values a quartile is interpolated from gives the
    exact quartile of the clipped data. This avoids a second quantile computation over the table.
    """
    lower, upper = map(nan_to_null, _BOUNDS[outliers])
    with_bounds = with_columns(quantiles, {"lower_bound": lower, "upper_bound": upper})
    neighbour_columns = [
        f"{name}_{side}" for name in QUARTILES for side in ("low", "high")
    ]
    clipped = with_columns(
        with_bounds,
        {name: clip(name, "lower_bound", "upper_bound") for name in neighbour_columns},
    )
    q1, median, q3 = (
        interpolate_quantile(name, prob) for name, prob in QUARTILES.items()
    )
    with_scaler = with_columns(
        clipped, {"center": median, "scale": nan_to_null(f"{q3} - {q1}")}
    )
    return with_columns(with_scaler, {"scale": "IF(scale = 0, 1D, scale)"})


def build_feature_matrix(
    repaired: DataFrame, params: FittedParams, keep: Sequence[str]
) -> DataFrame:
    """Impute missing values, then derive, clip, scale and encode the features.

    Returns the ``keep`` columns followed by the feature columns in training order.
    """
    if params is None:
        raise ValueError(
            "Fit or load the preprocessing parameters before transforming readings"
        )
    features = derive_features(fill(repaired, params.fill_values))
    exprs = {
        name: _scale_feature(name, params.scaling[name], params.recipe)
        for name in params.numeric_features
    }
    exprs |= {
        params.columns[item.feature]: indicator_value(item)
        for item in params.indicators
    }
    return project(features, keep, exprs)


def _scale_feature(feature: str, scaling: Scaling, recipe: Recipe) -> str:
    """Return SQL for the scaled feature, or NULL if its scaler is missing or non-finite."""
    if any(
        value is None or not math.isfinite(value)
        for value in (scaling.center, scaling.scale)
    ):
        return number(None)
    if recipe.outliers == "none":
        bounded = finite_or_null(feature)
    else:
        bounded = clip(
            feature, number(scaling.lower_bound), number(scaling.upper_bound)
        )
    return f"({bounded} - {number(scaling.center)}) / {number(scaling.scale)}"
