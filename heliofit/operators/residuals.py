"""Model evaluation on pairs of actual and predicted values.

A ``pairs`` DataFrame has the columns ``model_name``, ``row_id``, ``actual``, ``predicted`` and
``residual``. ``model_name`` has low cardinality, so no operator here processes all of a model's
rows in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    sqrt,
    when,
    width_bucket,
)

from heliofit.functions.metrics import bias, mae, mse, n_rows, r2, rmse
from heliofit.functions.numbers import is_finite
from heliofit.operators.cleaning import filter_labelled
from heliofit.operators.joins import join_lookup, size_in_bytes
from heliofit.operators.ordering import (
    N_FOLDS,
    assign_folds,
    ntile_index,
    get_latest_records_for_join,
    number_rows,
    sample_per_group,
    add_rank,
)
from heliofit.operators.reshape import unpivot_categories
from heliofit.schema import LABEL
from heliofit.session import checkpoint_with_totals

# Log entries are deduplicated on LOG_KEY, keeping the latest by LOG_ORDER.
LOG_KEY = ("row_id", "model_name", "held_out")
LOG_ORDER = ("scored_at", "log_id")


def add_residuals(predictions: DataFrame) -> DataFrame:
    """Rename the label to ``actual`` and add ``residual`` as ``actual - predicted``."""
    renamed = predictions.withColumnRenamed(LABEL, "actual")
    return renamed.withColumn("residual", col("actual") - col("predicted"))


def join_log_to_labels(
    log: DataFrame, readings: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Join the latest prediction log entries to the labels of the typed readings.

    The log is deduplicated before the join, so a frequently scored reading joins only once per
    model and ``held_out`` value. If the latest prediction is null or non-finite, it is dropped
    without falling back to an older entry.
    """
    latest = get_latest_records_for_join(log, LOG_KEY, LOG_ORDER).filter(
        is_finite("predicted")
    )
    labels = filter_labelled(readings).select("row_id", LABEL, *keep)
    return add_residuals(latest.join(labels, "row_id")).select(
        "model_name", "held_out", "row_id", "actual", "predicted", "residual", *keep
    )


def compute_error_metrics(pairs: DataFrame) -> DataFrame:
    """Compute ``n_rows``, ``rmse``, ``mae`` and ``r2`` per model."""
    return pairs.groupBy("model_name").agg(n_rows(), rmse(), mae(), r2())


def fold_scores(pairs: DataFrame) -> DataFrame:
    """Compute held-out RMSE per model and ``fold``, plus two overall scores per model.

    ``cv_rmse_pooled`` is the square root of the mean per-fold MSE and ranks candidate models.
    ``cv_rmse_mean`` is the mean per-fold RMSE and ranks hyperparameter search trials.
    """
    fold_metrics = pairs.groupBy("model_name", "fold").agg(
        n_rows(), F.min("row_id").alias("first_row_id"), mse()
    )
    model_window = Window.partitionBy("model_name")
    scores = {
        "rmse": sqrt("mse"),
        "cv_rmse_pooled": sqrt(avg("mse").over(model_window)),
        "cv_rmse_mean": avg(sqrt("mse")).over(model_window),
    }
    return fold_metrics.withColumns(scores).drop("mse")


def compute_logged_fold_scores(pairs: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """Compute :func:`fold_scores` for logged predictions.

    Models with fewer than ``n_folds`` held-out rows are excluded.
    """
    held_out = pairs.filter("held_out").select("model_name", "row_id", "residual")
    with_folds = assign_folds(held_out, n_folds, ["model_name"])
    return fold_scores(with_folds.filter(col("group_size") >= n_folds))


def leaderboard(training_pairs: DataFrame, scores: DataFrame) -> DataFrame:
    """Rank models by pooled RMSE from :func:`fold_scores` and include their training metrics."""
    cv_scores = scores.groupBy("model_name").agg(
        F.max("cv_rmse_pooled").alias("cv_rmse")
    )
    metrics = compute_error_metrics(training_pairs).join(
        cv_scores, "model_name", "full"
    )
    return add_rank(metrics, [asc_nulls_last("cv_rmse"), "model_name"]).selectExpr(
        "model_name",
        "place",
        "coalesce(n_rows, 0) AS n_train",
        "rmse AS train_rmse",
        "mae AS train_mae",
        "r2 AS train_r2",
        "cv_rmse",
    )


def compute_residual_histogram(pairs: DataFrame, n_bins: int = 30) -> DataFrame:
    """Count each model's residuals in equal-width bins. ``pairs`` should be materialised."""
    min_residual = F.min("residual")
    max_residual = F.max("residual")
    margin = when(min_residual == max_residual, 0.5).otherwise(0.0)
    ranges = pairs.groupBy("model_name").agg(
        (min_residual - margin).alias("low"), (max_residual + margin).alias("high")
    )
    ranges, (n_bytes,) = checkpoint_with_totals(ranges, size_in_bytes(ranges))

    bucket = least(width_bucket("residual", "low", "high", n_bins), lit(n_bins))
    counts = (
        join_lookup(pairs, ranges, ["model_name"], lookup_bytes=n_bytes)
        .groupBy("model_name", (bucket - 1).alias("bin_no"))
        .agg(n_rows())
    )
    bins = ranges.withColumn("bin_no", explode(sequence(lit(0), lit(n_bins - 1))))
    return bins.join(counts, ["model_name", "bin_no"], "left").selectExpr(
        "model_name",
        "bin_no",
        f"low + bin_no * (high - low) / {n_bins} AS bin_low",
        f"low + (bin_no + 1) * (high - low) / {n_bins} AS bin_high",
        "coalesce(n_rows, 0) AS n_rows",
    )


def sample_for_scatter_plot(
    pairs: DataFrame, sample_size: int = 100, seed: int = 42, one_model: bool = False
) -> DataFrame:
    """Randomly sample each model's pairs and add the range of the identity line.

    ``pairs`` should be materialised.
    """
    totals = pairs.groupBy("model_name").agg(count("*").alias("n_pairs"))
    sample = sample_per_group(
        pairs, ["model_name"], "row_id", sample_size, seed, one_model
    )
    model_window = Window.partitionBy("model_name")
    return sample.join(totals, "model_name").select(
        "model_name",
        row_number().over(model_window.orderBy("row_id")).alias("sample_no"),
        "row_id",
        "actual",
        "predicted",
        "n_pairs",
        F.min(least("actual", "predicted")).over(model_window).alias("line_min"),
        F.max(greatest("actual", "predicted")).over(model_window).alias("line_max"),
    )


def summarise_by_prediction_band(pairs: DataFrame, n_bands: int = 10) -> DataFrame:
    """Summarise each model's residuals by equal-frequency prediction band, numbered from 1."""
    projected = pairs.select("model_name", "row_id", "predicted", "residual")
    numbered = number_rows(projected, ["predicted", "row_id"], ["model_name"])
    return numbered.groupBy("model_name", (ntile_index(n_bands) + 1).alias("band")).agg(
        n_rows(),
        F.min("predicted").alias("min_predicted"),
        F.max("predicted").alias("max_predicted"),
        avg("residual").alias("mean_residual"),
        rmse(),
    )


def summarise_by_category(pairs: DataFrame) -> DataFrame:
    """Compute error metrics per model and category level.

    ``pairs`` must include the categorical columns of the readings.
    """
    return (
        unpivot_categories(pairs, ["model_name", "residual"])
        .groupBy("model_name", "category", "category_level")
        .agg(n_rows(), rmse(), mae(), bias())
    )


def find_underperforming_panels(pairs: DataFrame, n_panels: int = 100) -> DataFrame:
    """Return the panels whose measured efficiency is furthest below one model's predictions."""
    panel_stats = (
        pairs.filter(col("panel_id").isNotNull())
        .groupBy("panel_id")
        .agg(
            n_rows(),
            avg("actual").alias("mean_efficiency"),
            avg("predicted").alias("mean_predicted"),
            avg("residual").alias("mean_residual"),
        )
    )
    order_by = ["mean_residual", "panel_id"]
    worst_panels = add_rank(panel_stats.orderBy(order_by).limit(n_panels), order_by)
    return worst_panels.select("panel_id", "place", *panel_stats.columns[1:])
