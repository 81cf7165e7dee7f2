"""Feature importance for tree and linear models."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    desc,
    explode,
    inline,
    lit,
    try_divide,
)

from heliofit.models.model import Model
from heliofit.operators.ordering import add_rank
from heliofit.sources.artifacts import models_to_tables

TOP_FEATURES = 20


def rank_features(
    models: DataFrame, nodes: DataFrame, features: Iterable[str]
) -> DataFrame:
    """Rank ``features`` for each model, given as rows of ``saved_models`` and ``model_nodes``.

    ``importance`` is the feature's split count in a tree model and its absolute weight in a linear
    model. Models with neither nodes nor weights are excluded.
    """
    split_counts = nodes.groupBy("model_name", "feature").agg(
        count("*").cast("double").alias("importance")
    )
    weights = (
        models.join(split_counts, "model_name", "left_anti")
        .select("model_name", inline("weights"))
        .select("model_name", "feature", F.abs("weight").alias("importance"))
    )
    importances = split_counts.unionByName(weights)
    scored = (
        models.join(importances, "model_name", "left_semi")
        .select("model_name", explode(lit(list(features))).alias("feature"))
        .join(importances, ["model_name", "feature"], "left")
        .fillna({"importance": 0.0})
    )
    ranked = add_rank(scored, [desc("importance"), "feature"], ["model_name"])
    return ranked.select("model_name", "place", "feature", "importance")


def compute_feature_importance(
    spark: SparkSession, models: Sequence[Model], features: Iterable[str]
) -> DataFrame:
    """Run :func:`rank_features` on loaded models and add normalised importance as ``share``."""
    ranked = rank_features(*models_to_tables(spark, models), features)
    total = F.sum("importance").over(Window.partitionBy("model_name"))
    return ranked.withColumn(
        "share", coalesce(try_divide("importance", total), lit(0.0))
    )
