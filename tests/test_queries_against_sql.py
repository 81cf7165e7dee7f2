"""Compare every query that can be expressed in SQL with its reference SQL run in DuckDB."""

import pytest

from heliofit.queries import (
    prediction_log,
    prediction_log_sql,
    preprocessing,
    preprocessing_sql,
    readings,
    readings_sql,
    saved_models,
    saved_models_sql,
    scoring,
    scoring_sql,
    streams,
    streams_sql,
)
from heliofit.schema import TABLE_SCHEMAS
from tests import made_up
from tests.compare import assert_same_rows, run_sql

REFERENCE_SQL = {
    readings.coerce_readings: readings_sql.TYPED_READINGS,
    readings.drop_duplicate_readings: readings_sql.DISTINCT_READINGS,
    readings.clean_readings: readings_sql.CLEAN_READINGS,
    readings.fit_valid_medians: readings_sql.VALID_MEDIANS,
    readings.impute_with_training_medians: readings_sql.IMPUTED_READINGS,
    readings.engineer_features: readings_sql.FEATURES,
    readings.temporal_features: readings_sql.TIME_FEATURES,
    readings.assign_cv_folds: readings_sql.FOLDS,
    readings.fit_category_levels: readings_sql.CATEGORY_LEVELS,
    readings.one_hot_encode_batches: readings_sql.ONE_HOT_FLAGS,
    readings.unseen_category_levels: readings_sql.UNSEEN_LEVELS,
    readings.data_quality_report: readings_sql.QUALITY_REPORT,
    readings.feature_profile: readings_sql.FEATURE_PROFILE,
    readings.efficiency_by_category: readings_sql.EFFICIENCY_BY_CATEGORY,
    preprocessing.fit_percentile_bounds: preprocessing_sql.PERCENTILE_BOUNDS,
    preprocessing.fit_iqr_bounds: preprocessing_sql.IQR_BOUNDS,
    preprocessing.fit_robust_scaler: preprocessing_sql.ROBUST_SCALER,
    preprocessing.fit_scaling_per_fold: preprocessing_sql.SCALING_PER_FOLD,
    preprocessing.preprocess_training_set: preprocessing_sql.TRAINING_MATRIX,
    preprocessing.preprocess_with_iqr_clipping: preprocessing_sql.IQR_CLIPPED_MATRIX,
    preprocessing.preprocess_with_median_fill: preprocessing_sql.MEDIAN_FILLED_MATRIX,
    preprocessing.preprocess_without_repairs: preprocessing_sql.UNREPAIRED_MATRIX,
    preprocessing.export_fitted_params: preprocessing_sql.MODEL_COLUMNS,
    scoring.transform_scoring_batches: scoring_sql.BATCH_MATRIX,
    scoring.fit_then_transform_batches: scoring_sql.REFITTED_BATCH_MATRIX,
    scoring.predict_with_saved_models: scoring_sql.SAVED_MODEL_PREDICTIONS,
    scoring.score_batch_files: scoring_sql.BATCH_PREDICTIONS,
    scoring.batch_outlier_counts: scoring_sql.BATCH_OUTLIERS,
    scoring.feature_drift_by_month: scoring_sql.MONTHLY_DRIFT,
    scoring.prediction_history: scoring_sql.BATCH_HISTORY,
    scoring.score_and_log_all_calls: scoring_sql.CALL_HISTORY,
    scoring.upsert_panel_efficiency: scoring_sql.LATEST_PANEL_EFFICIENCY,
    scoring.read_csv_uploads: scoring_sql.UPLOADED_READINGS,
    scoring.validate_csv_uploads: scoring_sql.CHECKED_UPLOADS,
    scoring.score_csv_uploads: scoring_sql.UPLOAD_PREDICTIONS,
    scoring.parse_request_records: scoring_sql.REQUEST_RECORDS,
    scoring.score_api_requests: scoring_sql.REQUEST_PREDICTIONS,
    saved_models.evaluate_saved_models: saved_models_sql.MODEL_COMPARISON,
    saved_models.saved_feature_importance: saved_models_sql.TOP_IMPORTANCES,
    saved_models.boosting_error_curve: saved_models_sql.ERROR_CURVE,
    saved_models.underperforming_panels: saved_models_sql.UNDERPERFORMING_PANELS,
    prediction_log.upsert_logged_predictions: prediction_log_sql.CURRENT_PREDICTIONS,
    prediction_log.residual_table: prediction_log_sql.RESIDUALS,
    prediction_log.cv_fold_scores: prediction_log_sql.FOLD_SCORES,
    prediction_log.model_leaderboard: prediction_log_sql.LEADERBOARD,
    prediction_log.residual_histogram: prediction_log_sql.RESIDUAL_HISTOGRAM,
    prediction_log.residuals_by_prediction_band: prediction_log_sql.PREDICTION_BANDS,
    prediction_log.errors_by_category: prediction_log_sql.ERRORS_BY_CATEGORY,
    streams.stream_score_readings: streams_sql.READING_PREDICTIONS,
    streams.stream_request_history: streams_sql.REQUEST_HISTORY,
    streams.stream_drop_duplicates: streams_sql.INGESTED_READINGS,
    streams.stream_prediction_summary: streams_sql.HOURLY_PREDICTIONS,
    streams.stream_model_error: streams_sql.DAILY_MODEL_ERROR,
    streams.stream_quality_counts: streams_sql.DAILY_FAULTS,
}

SIZE_DEPENDENT_QUERIES = [
    preprocessing.fit_scaling_per_fold,
    scoring.score_batch_files,
    scoring.score_csv_uploads,
    prediction_log.residuals_by_prediction_band,
    streams.stream_model_error,
]


@pytest.fixture(scope="module", params=["odd_folder", "sample_folder", "empty_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    artifacts = made_up.make_saved_artifacts()
    for name in TABLE_SCHEMAS:
        made_up.write_table(data_dir / f"{name}.parquet", name, artifacts.get(name, []))
    return str(data_dir)


@pytest.fixture(scope="module")
def results(spark, folder, run_ahead):
    return run_ahead(lambda query: query(spark, folder).toArrow())


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_sql(results, folder, query):
    assert_same_rows(results[query].result(), run_sql(REFERENCE_SQL[query], folder))


@pytest.mark.parametrize("job", SIZE_DEPENDENT_QUERIES)
def test_large_table_plan_matches_sql(spark, odd_folder, as_if_huge, job):
    assert_same_rows(job(spark, odd_folder), run_sql(REFERENCE_SQL[job], odd_folder))
