"""Queries that run a streaming job over all of a table's files and return the sink's contents.

Reruns with the same ``output`` are incremental: they process only files added since the last run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from heliofit.plans.scoring import request_history
from heliofit.queries.inputs import read_input, stream_input
from heliofit.scorer import Scorer
from heliofit.session import new_run_folder
from heliofit.streaming import ingest, monitoring, scoring


def stream_score_readings(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Score each streamed reading independently of all other readings."""
    output = output or new_run_folder(spark)
    readings_stream = stream_input(spark, sf_dir, "scoring_readings")
    scoring.score_readings(
        Scorer.load(spark, sf_dir), readings_stream, output
    ).awaitTermination()
    return scoring.reading_predictions(spark, output)


def stream_request_history(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Record one history entry per streamed JSON request, even if it is retried or malformed."""
    output = output or new_run_folder(spark)
    requests_stream = stream_input(spark, sf_dir, "scoring_requests")
    scoring.score_requests(
        Scorer.load(spark, sf_dir), requests_stream, output
    ).awaitTermination()
    return request_history(spark, output).read()


def stream_drop_duplicates(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest streamed readings into a typed, deduplicated training table."""
    output = output or new_run_folder(spark)
    readings_stream = stream_input(spark, sf_dir, "panel_readings")
    ingest.ingest_readings(readings_stream, output).awaitTermination()
    return ingest.ingested_readings_table(spark, output).read().drop("row_id")


def stream_prediction_summary(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Score streamed readings and compute the prediction count, mean, min and max per UTC hour."""
    output = output or new_run_folder(spark)
    readings_stream = stream_input(spark, sf_dir, "scoring_readings")
    scorer = Scorer.load(spark, sf_dir)
    monitoring.summarise_predictions(scorer, readings_stream, output).awaitTermination()
    return monitoring.hourly_predictions_table(spark, output).read()


def stream_model_error(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Compute each model's held-out error per UTC day from the streamed prediction log."""
    output = output or new_run_folder(spark)
    predictions_stream = stream_input(spark, sf_dir, "logged_predictions")
    readings_df = read_input(spark, sf_dir, "panel_readings")
    monitoring.track_model_error(
        predictions_stream, readings_df, output
    ).awaitTermination()
    return monitoring.read_daily_model_error(spark, output)


def stream_quality_counts(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Count null and out-of-range values in streamed readings per UTC day and sensor."""
    output = output or new_run_folder(spark)
    readings_stream = stream_input(spark, sf_dir, "scoring_readings")
    monitoring.count_faults(readings_stream, output).awaitTermination()
    return monitoring.daily_faults_table(spark, output).read()
