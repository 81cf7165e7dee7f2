"""Tests for the output files written by the reporting queries."""

import json

from heliofit.queries import prediction_log, preprocessing, readings, saved_models
from heliofit.schema import INPUTS
from tests.compare import assert_same_rows, read_csv_parts


def test_leaderboard_overwrites_previous_output_in_rank_order(
    spark, sample_folder, odd_folder, tmp_path
):
    prediction_log.model_leaderboard(spark, sample_folder, str(tmp_path))
    leaderboard_df = prediction_log.model_leaderboard(spark, odd_folder, str(tmp_path))
    written_names = [
        row["model_name"] for row in read_csv_parts(tmp_path / "leaderboard")
    ]
    assert written_names == [
        row.model_name for row in leaderboard_df.orderBy("place").collect()
    ]


def test_residual_output_is_partitioned_by_model(spark, odd_folder, tmp_path):
    residuals_pdf = prediction_log.residual_table(
        spark, odd_folder, str(tmp_path)
    ).toPandas()
    partition_dirs = (tmp_path / "residuals").glob("model_name=*")
    row_counts = [
        len(read_csv_parts(partition_dir)) for partition_dir in partition_dirs
    ]
    assert sorted(row_counts) == sorted(residuals_pdf.model_name.value_counts())


def test_importance_output_lists_all_features_in_descending_order(
    spark, odd_folder, scorer, tmp_path
):
    saved_models.saved_feature_importance(spark, odd_folder, str(tmp_path))
    written_rows = read_csv_parts(tmp_path / "importance" / "model_name=linear")
    importances = [float(row["importance"]) for row in written_rows]
    assert {row["feature"] for row in written_rows} == set(scorer.params.columns)
    assert importances == sorted(importances, reverse=True)


def test_scaler_is_saved(spark, odd_folder, tmp_path):
    scaler_df = preprocessing.fit_robust_scaler(spark, odd_folder, str(tmp_path))
    assert_same_rows(spark.read.parquet(str(tmp_path / "scaler")), scaler_df)


def test_saved_fill_values_match_fully_imputed_row(spark, odd_folder, tmp_path):
    imputed_df = readings.impute_with_training_medians(spark, odd_folder, str(tmp_path))
    fully_imputed_row = (
        imputed_df.where(imputed_df.n_filled == len(INPUTS)).select(*INPUTS).first()
    )
    assert (
        json.loads((tmp_path / "fill_values.json").read_text())
        == fully_imputed_row.asDict()
    )
