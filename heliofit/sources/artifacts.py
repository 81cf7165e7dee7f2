"""Training output paths, and persistence of preprocessing parameters and models.

Artifacts are stored in two formats. A :class:`Workspace` holds JSON files that are passed between
training steps. A data directory holds the same information in the queryable tables
``saved_scaling``, ``saved_indicators``, ``saved_models`` and ``model_nodes``.
"""

from __future__ import annotations

import logging
import math
import sys
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import astuple
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from heliofit.models.model import Model, Node
from heliofit.models.settings import Settings
from heliofit.params import FittedParams, Indicator, Recipe, Scaling
from heliofit.schema import LOW_IMPORTANCE_COLUMNS, MODEL_FEATURES, TABLE_SCHEMAS
from heliofit.session import run_concurrently
from heliofit.sources.files import (
    join,
    list_names,
    read_json,
    require_paths_exist,
    write_json,
)
from heliofit.sources.tables import (
    collect_at_most,
    read_table,
    table_location,
    create_local_df,
)

log = logging.getLogger(__name__)

BEST_MODEL = "best_model"

# Parameters and models are sent to every task. Their size depends on the hyperparameters, not on
# data volume; the largest model in the search space (10,000 trees, 200 leaves) has 4 million nodes.
MAX_MODEL_COLUMNS = 20_000
MAX_MODELS = 1_000
MAX_NODES = 5_000_000


class Workspace:
    """Output paths of a training run, under a single root directory."""

    def __init__(self, root: str):
        self.root = str(root)
        self.features = join(root, "processed", "features")
        self.labels = join(root, "processed", "labels")
        self.matrix = join(root, "processed", "matrix")
        self.bins = join(root, "processed", "bins")
        self.params = join(root, "models", "preprocessing.json")
        self.candidates = join(root, "models", "candidates")
        self.tuned = join(root, "models", "tuned")
        self.best_model = join(root, "models", f"{BEST_MODEL}.json")
        self.leaderboard = self.report("leaderboard")
        self.scores = self.report("validated_scores")

    def report(self, name: str) -> str:
        """Return the path of the named result table."""
        return join(self.root, "results", name)


def save_params(spark: SparkSession, params: FittedParams, path: str) -> None:
    """Write the preprocessing parameters to a single JSON file."""
    write_json(spark, path, params.to_document())


def load_params(spark: SparkSession, path: str) -> FittedParams:
    """Load preprocessing parameters written by :func:`save_params`."""
    require_paths_exist(spark, {"preprocessing parameters": path})
    return FittedParams.from_document(read_json(spark, path))


def model_location(folder: str, name: str) -> str:
    """Return the path of the named model in a model directory."""
    if not name or "/" in name:
        raise ValueError(f"{name!r} cannot name a model")
    return join(folder, f"{name}.json")


def info_location(model_path: str) -> str:
    """Return the path of the metadata file for the model at ``model_path``."""
    return f"{model_path.removesuffix('.json')}_info.json"


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Write a model and its hyperparameters to a single JSON file."""
    write_json(spark, path, model.to_document(), indent=None)


def load_model(spark: SparkSession, path: str) -> Model:
    """Load a model written by :func:`save_model`."""
    require_paths_exist(spark, {"model": path})
    return Model.from_document(read_json(spark, path))


def save_models(spark: SparkSession, models: Sequence[Model], folder: str) -> None:
    """Save each model to ``folder`` as ``<name>.json``."""
    for model in models:
        save_model(spark, model, model_location(folder, model.name))


def load_models(
    spark: SparkSession, folder: str, names: Sequence[str] | None = None
) -> list[Model]:
    """Load all models in ``folder``, or only ``names``, skipping missing ones with a warning."""
    available = [
        name[: -len(".json")]
        for name in list_names(spark, folder)
        if name.endswith(".json")
    ]
    return [
        load_model(spark, model_location(folder, name))
        for name in _filter_available_names(available, names)
    ]


def params_from_tables(spark: SparkSession, folder: str) -> FittedParams:
    """Load preprocessing parameters from ``saved_scaling`` and ``saved_indicators``."""
    scaling_rows, indicator_rows = _collect_tables(
        spark,
        folder,
        {"saved_scaling": MAX_MODEL_COLUMNS, "saved_indicators": MAX_MODEL_COLUMNS},
    )
    scaled_features = {row.feature for row in scaling_rows}
    return FittedParams(
        scaling={
            row.feature: Scaling(
                row.lower_bound, row.upper_bound, row.center, row.scale
            )
            for row in scaling_rows
        },
        valid_medians={
            row.feature: row.valid_median
            for row in scaling_rows
            if row.valid_median is not None
        },
        indicators=tuple(Indicator(*row) for row in sorted(indicator_rows)),
        recipe=Recipe(
            dropped=tuple(
                name for name in LOW_IMPORTANCE_COLUMNS if name not in scaled_features
            )
        ),
    )


def models_from_tables(
    spark: SparkSession, folder: str, names: Sequence[str] | None = None
) -> list[Model]:
    """Load all models from ``saved_models`` and ``model_nodes``, or the named ones that exist."""
    row_limits = {"saved_models": MAX_MODELS, "model_nodes": MAX_NODES}
    model_rows, node_rows = _collect_tables(spark, folder, row_limits, names)
    trees = defaultdict(lambda: defaultdict(dict))
    for model_name, tree_no, node_no, *node_fields in node_rows:
        trees[model_name][tree_no][node_no] = Node(*node_fields)
    models = {
        row.model_name: Model(
            name=row.model_name,
            base_score=row.base_score,
            weights={term.feature: term.weight or 0.0 for term in row.weights if term},
            trees=dict(sorted(trees[row.model_name].items())),
            settings=_parse_stored_settings(row),
        )
        for row in model_rows
    }
    return [models[name] for name in _filter_available_names(sorted(models), names)]


def settings_from_tables(spark: SparkSession, folder: str, name: str) -> Settings:
    """Load the named model's training hyperparameters from ``saved_models``."""
    (model_rows,) = _collect_tables(spark, folder, {"saved_models": MAX_MODELS}, [name])
    settings = _parse_stored_settings(model_rows[0]) if model_rows else None
    if settings is None:
        raise ValueError(f"There is no saved model {name!r} with training settings")
    return settings


def models_to_tables(
    spark: SparkSession, models: Sequence[Model]
) -> tuple[DataFrame, DataFrame]:
    """Convert models to ``saved_models`` and ``model_nodes`` DataFrames."""
    model_rows = (
        (
            model.name,
            model.base_score,
            list(model.weights.items()),
            model.settings.values() if model.settings else None,
        )
        for model in models
    )
    node_rows = (
        (model.name, tree_no, node_no, *node)
        for model in models
        for tree_no, tree in model.trees.items()
        for node_no, node in tree.items()
    )
    return (
        create_local_df(spark, model_rows, TABLE_SCHEMAS["saved_models"]),
        create_local_df(spark, node_rows, TABLE_SCHEMAS["model_nodes"]),
    )


def params_to_tables(
    spark: SparkSession, params: FittedParams
) -> tuple[DataFrame, DataFrame]:
    """Convert parameters to ``saved_scaling`` and ``saved_indicators`` DataFrames.

    The tables assume sensor repair, zero imputation and outlier clipping, so other recipes are
    rejected. All numeric values are finite: a feature without a valid scaler, which no model can
    have used, gets an identity scaler.
    """
    recipe = params.recipe
    if recipe.fill != "zero" or recipe.outliers == "none" or not recipe.repair:
        raise ValueError(f"The saved tables cannot express {recipe}")

    def replace_non_finite(scaling: Scaling) -> list[float]:
        defaults = (-sys.float_info.max, sys.float_info.max, 0.0, 1.0)
        return [
            value if value is not None and math.isfinite(value) else default
            for value, default in zip(astuple(scaling), defaults)
        ]

    scaling_rows = (
        (feature, *replace_non_finite(scaling), params.valid_medians.get(feature))
        for feature, scaling in params.scaling.items()
        if feature in MODEL_FEATURES or feature in params.columns
    )
    return (
        create_local_df(spark, scaling_rows, TABLE_SCHEMAS["saved_scaling"]),
        create_local_df(
            spark, map(astuple, params.indicators), TABLE_SCHEMAS["saved_indicators"]
        ),
    )


def _collect_tables(
    spark: SparkSession,
    folder: str,
    row_limits: dict[str, int],
    model_names: Sequence[str] | None = None,
) -> list[list]:
    require_paths_exist(
        spark, {name: table_location(folder, name) for name in row_limits}
    )

    def collect_table(name: str) -> list:
        df = read_table(spark, folder, name)
        if model_names is not None:
            df = df.filter(col("model_name").isin(list(model_names)))
        return collect_at_most(df, row_limits[name], f"rows in {name}")

    return run_concurrently(
        spark, [partial(collect_table, name) for name in row_limits]
    )


def _parse_stored_settings(model_row: Row) -> Settings | None:
    return (
        Settings.from_values(model_row.parameters.asDict())
        if model_row.parameters
        else None
    )


def _filter_available_names(
    available: Sequence[str], requested: Sequence[str] | None
) -> list[str]:
    if requested is None:
        return list(available)
    for name in requested:
        if name not in available:
            log.warning("There is no saved model named %r; going on without it", name)
    return [name for name in requested if name in available]
