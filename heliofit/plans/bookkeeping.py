"""Incremental load jobs for the scoring history, panel efficiency and prediction log tables.

A backlog is split into several loads. Each load is atomic, so an interruption loses at most one,
and rerunning the job resumes with the remaining data.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from heliofit.functions.numbers import nan_to_null
from heliofit.operators.cleaning import clean_batches
from heliofit.operators.joins import join_lookup, size_in_bytes
from heliofit.operators.residuals import LOG_KEY, LOG_ORDER
from heliofit.plans.scoring import batch_calls
from heliofit.schema import LABEL
from heliofit.scorer import PREDICTED, Scorer
from heliofit.session import checkpoint, checkpoint_with_totals
from heliofit.sources.files import join
from heliofit.sources.stored_table import StoredTable


def panel_efficiency_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the table that holds each panel's latest scored reading."""
    schema = f"panel_id bigint, measured_at timestamp, row_id bigint, batch_id bigint, {LABEL} double"
    return StoredTable(spark, join(folder, "panel_efficiency"), schema)


def merged_batches_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the table of batch IDs already merged into :func:`panel_efficiency_table`."""
    return StoredTable(
        spark, join(folder, "merged_batches"), "batch_id bigint", "batch_id"
    )


def current_predictions_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the table that holds the latest log entry per model, ``held_out`` and reading."""
    schema = (
        "model_name string, held_out boolean, row_id bigint, log_id bigint, "
        "scored_at timestamp, predicted double"
    )
    return StoredTable(spark, join(folder, "current_predictions"), schema)


def record_calls(
    scorer: Scorer, readings: DataFrame, folder: str, n_loads: int = 1
) -> DataFrame:
    """Backfill the call history from batches and return it, without writing predictions."""
    scorer = scorer.logging_to(folder)
    cleaned = clean_batches(readings, scorer.params.recipe.repair)
    scored = scorer.score_repaired(cleaned, ["batch_id", "copies"])
    calls = checkpoint(batch_calls(scored, readings))
    for bucket_filter in _hash_bucket_filters("call_id", n_loads):
        scorer.log("batch", calls.filter(bucket_filter))
    return scorer.history.read()


def merge_panel_efficiency(
    scorer: Scorer, readings: DataFrame, folder: str, n_loads: int = 1
) -> DataFrame:
    """Score unmerged batches, upsert into :func:`panel_efficiency_table` and return its rows.

    Batch IDs are recorded after each load is merged. If the job fails in between, the next run
    merges that load again, which is safe because the upsert is idempotent.
    """
    target = panel_efficiency_table(scorer.spark, folder)
    merge_log = merged_batches_table(scorer.spark, folder)
    pending = merge_log.unseen(readings.select("batch_id").distinct(), ["batch_id"])
    pending, (n_bytes,) = checkpoint_with_totals(pending, size_in_bytes(pending))
    if n_bytes == 0:
        return target.read()

    new_readings = join_lookup(readings, pending, ["batch_id"], lookup_bytes=n_bytes)
    cleaned = clean_batches(new_readings, scorer.params.recipe.repair)
    valid_df = cleaned.dropna(subset=["panel_id", "measured_at"])
    scored = scorer.score_repaired(
        valid_df, ["panel_id", "measured_at", "row_id", "batch_id"]
    )
    scored = checkpoint(scored.withColumnRenamed(PREDICTED, LABEL))
    for bucket_filter in _hash_bucket_filters("batch_id", n_loads):
        target.upsert(
            scored.filter(bucket_filter), ["panel_id"], ["measured_at", "row_id"]
        )
        merge_log.append(pending.filter(bucket_filter))
    return target.read()


def merge_prediction_log(log: DataFrame, folder: str, n_loads: int = 1) -> DataFrame:
    """Upsert log entries into :func:`current_predictions_table` and return its rows."""
    target = current_predictions_table(log.sparkSession, folder)
    entries = log.withColumn("predicted", expr(nan_to_null("predicted")))
    for bucket_filter in _hash_bucket_filters("log_id", n_loads):
        target.upsert(entries.filter(bucket_filter), LOG_KEY, LOG_ORDER)
    return target.read()


def _hash_bucket_filters(key: str, n_loads: int) -> Iterator[Column]:
    """Yield filters on equal ranges of a 32-bit hash, assigning each key to exactly one load."""
    if n_loads < 1:
        raise ValueError("At least one load is needed")
    boundaries = [-(2**31) + 2**32 * index // n_loads for index in range(n_loads + 1)]
    for start, end in zip(boundaries, boundaries[1:]):
        yield F.hash(key).between(start, end - 1)
