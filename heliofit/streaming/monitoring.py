"""Streaming aggregates: hourly predictions, daily sensor quality and daily model error."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, window
from pyspark.sql.streaming import StreamingQuery

from heliofit.functions.numbers import is_finite
from heliofit.functions.times import utc_date
from heliofit.operators.cleaning import coerce_types, filter_labelled
from heliofit.operators.joins import join_lookup, filter_by_keys
from heliofit.operators.profiling import compute_daily_quality
from heliofit.operators.residuals import add_residuals
from heliofit.schema import LABEL
from heliofit.scorer import Scorer
from heliofit.session import checkpoint
from heliofit.sources.files import join
from heliofit.sources.history import SUMMARY_SCHEMA, prediction_summary_aggregates
from heliofit.sources.stored_table import StoredTable
from heliofit.streaming.runtime import each_increment, start

_MODEL_DAY_KEYS = ["scored_on", "model_name"]


def summarise_predictions(
    scorer: Scorer,
    readings: DataFrame,
    output_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Update :func:`hourly_predictions_table` from a stream of raw readings."""
    hourly_df = (
        scorer.score_rows(
            readings.filter(col("measured_at").isNotNull()), ["measured_at"]
        )
        .withColumn("hour_start", window("measured_at", "1 hour").start)
        .groupBy("hour_start")
        .agg(*prediction_summary_aggregates())
    )
    table = hourly_predictions_table(scorer.spark, output_dir)
    return _upsert_streaming_aggregate(
        hourly_df,
        table,
        ["hour_start"],
        "prediction_count",
        output_dir,
        trigger_interval,
    )


def hourly_predictions_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the table of prediction count, mean, min and max per UTC hour of measurement."""
    schema = f"hour_start timestamp, {SUMMARY_SCHEMA}"
    return StoredTable(spark, join(output_dir, "hourly_predictions"), schema)


def count_faults(
    readings: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Update :func:`daily_faults_table` from a stream of raw readings."""
    table = daily_faults_table(readings.sparkSession, output_dir)
    daily_df = compute_daily_quality(coerce_types(readings))
    return _upsert_streaming_aggregate(
        daily_df,
        table,
        ["measured_on", "sensor"],
        "n_rows",
        output_dir,
        trigger_interval,
    )


def daily_faults_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the table of null and out-of-range counts per UTC day and sensor."""
    schema = "measured_on date, sensor string, n_rows bigint, n_null bigint, n_out_of_range bigint"
    return StoredTable(spark, join(output_dir, "daily_faults"), schema)


def track_model_error(
    prediction_log: DataFrame,
    readings: DataFrame,
    output_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Join streaming held-out log entries to static labels for :func:`read_daily_model_error`.

    Each entry is counted exactly once, even if redelivered. Entries are marked as processed only
    after the totals are committed, so a failure between the two writes loses no data.
    """
    spark = prediction_log.sparkSession
    totals_table = _error_totals_table(spark, output_dir)
    processed_table = StoredTable(
        spark, join(output_dir, "counted_entries"), "log_id bigint", "log_id"
    )
    labels = filter_labelled(coerce_types(readings)).select("row_id", LABEL)

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        new_entries = checkpoint(
            processed_table.unseen(batch_df.distinct(), ["log_id"])
        )
        batch_labels = filter_by_keys(
            labels, new_entries.select("row_id").distinct(), ["row_id"]
        )
        error_terms = add_residuals(
            join_lookup(new_entries, batch_labels, ["row_id"])
        ).select(
            "model_name",
            utc_date("scored_at").alias("scored_on"),
            lit(1).alias("n_rows"),
            (col("residual") * col("residual")).alias("squared_error"),
            F.abs("residual").alias("absolute_error"),
            col("residual").alias("error"),
        )
        totals_table.accumulate(error_terms, _MODEL_DAY_KEYS, load_id)
        processed_table.append(new_entries, load_id)

    valid_entries = prediction_log.filter("held_out").filter(is_finite("predicted"))
    return start(
        each_increment(valid_entries, process_batch), output_dir, trigger_interval
    )


def read_daily_model_error(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return running ``n_rows``, ``rmse``, ``mae`` and ``bias`` per model and UTC scoring date."""
    totals = _error_totals_table(spark, output_dir).read()
    return totals.selectExpr(
        "model_name",
        "scored_on",
        "n_rows",
        "sqrt(squared_error / n_rows) AS rmse",
        "absolute_error / n_rows AS mae",
        "error / n_rows AS bias",
    )


def _error_totals_table(spark: SparkSession, output_dir: str) -> StoredTable:
    schema = (
        "model_name string, scored_on date, n_rows bigint, squared_error double, "
        "absolute_error double, error double"
    )
    return StoredTable(spark, join(output_dir, "error_totals"), schema)


def _upsert_streaming_aggregate(
    aggregate_df: DataFrame,
    table: StoredTable,
    keys: Sequence[str],
    count_column: str,
    output_dir: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Upsert the changed rows of a streaming aggregate.

    A group's ``count_column`` increases monotonically, so the row with the highest count is the
    latest, and replaying a micro-batch after a restart is idempotent.
    """
    writer = each_increment(
        aggregate_df, lambda batch_df, _: table.upsert(batch_df, keys, [count_column])
    )
    return start(writer.outputMode("update"), output_dir, trigger_interval)
