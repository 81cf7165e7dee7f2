"""Queries that preprocess and score new readings: batches, CSV uploads and JSON requests.

Artifact tables are read from the data directory unless ``artifacts`` points to another directory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from heliofit.models.explain import explain
from heliofit.models.predict import predict_each
from heliofit.operators.cleaning import clean_batches, fill
from heliofit.operators.encoding import collapse_indicators
from heliofit.operators.features import derive_features
from heliofit.operators.profiling import count_outliers, compute_monthly_drift
from heliofit.operators.scaling import build_feature_matrix
from heliofit.params import FittedParams
from heliofit.plans import bookkeeping, scoring
from heliofit.queries.inputs import read_input
from heliofit.queries.preprocessing import fit_and_reload_params
from heliofit.schema import INPUTS
from heliofit.scorer import Scorer
from heliofit.session import checkpoint, new_run_folder
from heliofit.sources.artifacts import models_from_tables, params_from_tables
from heliofit.sources.csv_files import check_files, parse_lines, read_headers
from heliofit.sources.files import join
from heliofit.sources.requests import (
    explode_records,
    parse_payloads,
    deduplicate_requests,
)
from heliofit.sources.tables import write_parquet

# A full table of readings is treated as a backlog and written to the target tables in several loads.
BACKLOG_LOADS = 2

_SUMMARY_COLUMNS = (
    "prediction_count",
    "prediction_mean",
    "prediction_min",
    "prediction_max",
)


def transform_scoring_batches(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Build, write and return the scoring batches' feature matrix using the saved parameters."""
    params = params_from_tables(spark, sf_dir)
    features_df = _build_batch_matrix(spark, sf_dir, params, ["row_id", "batch_id"])
    written_df = write_parquet(
        features_df, join(output or new_run_folder(spark), "matrix")
    )
    return collapse_indicators(written_df, params, ["row_id", "batch_id"])


def fit_then_transform_batches(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Fit parameters on the training readings, then build the scoring batches' feature matrix."""
    params = fit_and_reload_params(spark, sf_dir, output)
    features_df = _build_batch_matrix(spark, sf_dir, params, ["row_id", "batch_id"])
    return collapse_indicators(features_df, params, ["row_id", "batch_id"])


def predict_with_saved_models(
    spark: SparkSession,
    sf_dir: str,
    names: Sequence[str] | None = None,
    artifacts: str | None = None,
) -> DataFrame:
    """Score each new reading with every saved model, or only the models in ``names``."""
    params = params_from_tables(spark, artifacts or sf_dir)
    features_df = _build_batch_matrix(spark, sf_dir, params, ["row_id"])
    models = models_from_tables(spark, artifacts or sf_dir, names)
    return predict_each(features_df, models, params.columns, ["row_id"])


def explain_predictions(
    spark: SparkSession, sf_dir: str, artifacts: str | None = None
) -> DataFrame:
    """Decompose each new reading's prediction into a baseline and per-feature contributions."""
    scorer = Scorer.load(spark, artifacts or sf_dir)
    features_df = _build_batch_matrix(
        spark, sf_dir, scorer.params, ["row_id", "batch_id"]
    )
    contributions_df = explain(
        features_df, scorer.model, scorer.params.columns, ["row_id", "batch_id"]
    )
    return contributions_df.select(
        "row_id", "feature", "batch_id", "contribution", "baseline", "predicted"
    )


def score_batch_files(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Score each batch with the best model, and write an ``id,efficiency`` CSV per batch."""
    readings_df = read_input(spark, sf_dir, "scoring_readings")
    scorer = Scorer.load(spark, sf_dir)
    return scoring.score_batches(scorer, readings_df, output or new_run_folder(spark))


def batch_outlier_counts(
    spark: SparkSession, sf_dir: str, artifacts: str | None = None
) -> DataFrame:
    """Count values outside the saved clipping bounds, per batch and feature.

    A high count suggests a faulty input file.
    """
    cleaned_df = clean_batches(read_input(spark, sf_dir, "scoring_readings"))
    bounds = params_from_tables(spark, artifacts or sf_dir).scaling
    return count_outliers(derive_features(fill(cleaned_df)), bounds, "batch_id")


def feature_drift_by_month(
    spark: SparkSession, sf_dir: str, artifacts: str | None = None
) -> DataFrame:
    """Measure monthly feature drift against the saved scaler to detect when a refit is needed."""
    params = params_from_tables(spark, artifacts or sf_dir)
    features_df = checkpoint(
        _build_batch_matrix(spark, sf_dir, params, ["row_id", "measured_at"])
    )
    return compute_monthly_drift(features_df, params.numeric_features)


def prediction_history(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Score each batch as one call, append its summary to the history and return batch entries."""
    readings_df = read_input(spark, sf_dir, "scoring_readings")
    history_df = bookkeeping.record_calls(
        Scorer.load(spark, sf_dir),
        readings_df,
        output or new_run_folder(spark),
        BACKLOG_LOADS,
    )
    batch_history_df = history_df.filter("call_kind = 'batch'")
    return batch_history_df.selectExpr(
        "bigint(call_id) AS batch_id", "input_rows", *_SUMMARY_COLUMNS
    )


def score_and_log_all_calls(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Score all batches, uploads and requests, and return the history with one entry per call."""
    output = output or new_run_folder(spark)
    scorer = Scorer.load(spark, sf_dir).logging_to(output)
    table_names = ("scoring_readings", "upload_lines", "scoring_requests")
    readings_df, lines_df, requests_df = (
        read_input(spark, sf_dir, name) for name in table_names
    )
    scoring.score_batches(scorer, readings_df, join(output, "batches"))
    scored_uploads = scoring.score_uploads(scorer, lines_df)
    scored_uploads.write_predictions(join(output, "uploads"))
    scored_uploads.write_refused(join(output, "uploads"))
    scoring.score_requests(scorer, requests_df, join(output, "requests"))
    return scorer.history.read().selectExpr(
        "call_kind",
        "bigint(call_id) AS call_id",
        "input_rows",
        "input_columns",
        *_SUMMARY_COLUMNS,
    )


def upsert_panel_efficiency(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Score the batches and upsert each panel's latest predicted efficiency."""
    readings_df = read_input(spark, sf_dir, "scoring_readings")
    return bookkeeping.merge_panel_efficiency(
        Scorer.load(spark, sf_dir),
        readings_df,
        output or new_run_folder(spark),
        BACKLOG_LOADS,
    )


def read_csv_uploads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse uploaded CSV files into typed readings, mapping columns by each file's header."""
    lines_df = read_input(spark, sf_dir, "upload_lines")
    return parse_lines(lines_df, read_headers(lines_df)).drop("other_fields")


def validate_csv_uploads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each upload's shape, missing and extra columns and malformed lines before scoring."""
    lines_df = read_input(spark, sf_dir, "upload_lines")
    headers_df = checkpoint(read_headers(lines_df))
    return check_files(headers_df, parse_lines(lines_df, headers_df)).drop("has_id")


def score_csv_uploads(
    spark: SparkSession, sf_dir: str, output: str | None = None, id_column: str = "id"
) -> DataFrame:
    """Score valid uploads, preserving client-supplied IDs, and write a list of rejected files.

    If ``output`` is set, the predictions are also written there as one CSV per upload.
    """
    lines_df = read_input(spark, sf_dir, "upload_lines")
    scored_uploads = scoring.score_uploads(
        Scorer.load(spark, sf_dir), lines_df, id_column
    )
    if output:
        scored_uploads.write_predictions(output)
    scored_uploads.write_refused(output or new_run_folder(spark))
    return scored_uploads.predictions


def parse_request_records(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Parse JSON requests into typed readings and write a CSV listing the invalid requests."""
    requests_df = deduplicate_requests(read_input(spark, sf_dir, "scoring_requests"))
    records_df = checkpoint(explode_records(parse_payloads(requests_df)))
    scoring.write_rejected(records_df, output or new_run_folder(spark))
    return records_df.filter("record_no IS NOT NULL").selectExpr(
        "request_id", "record_no", *INPUTS
    )


def score_api_requests(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Score every record in each JSON request, and write the history and rejected requests."""
    requests_df = read_input(spark, sf_dir, "scoring_requests")
    scorer = Scorer.load(spark, sf_dir)
    return scoring.score_requests(scorer, requests_df, output or new_run_folder(spark))


def _build_batch_matrix(
    spark: SparkSession,
    sf_dir: str,
    params: FittedParams,
    passthrough_columns: Sequence[str],
) -> DataFrame:
    cleaned_df = clean_batches(
        read_input(spark, sf_dir, "scoring_readings"), params.recipe.repair
    )
    return build_feature_matrix(cleaned_df, params, passthrough_columns)
