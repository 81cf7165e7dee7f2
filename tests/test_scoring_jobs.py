"""Tests for the scorer and the outputs of the scoring jobs."""

import shutil
from pathlib import Path

import numpy as np
import pytest

from heliofit import Scorer
from heliofit.plans import bookkeeping
from heliofit.queries import scoring as queries
from heliofit.queries import scoring_sql
from heliofit.sources.history import CallHistory
from heliofit.sources.requests import explode_records, parse_payloads
from heliofit.sources.stored_table import StoredTable
from heliofit.sources.tables import read_table, create_local_df
from tests import made_up
from tests.compare import assert_same_rows, read_csv_parts, run_sql


@pytest.fixture(scope="module")
def readings(spark, odd_folder):
    return read_table(spark, odd_folder, "scoring_readings")


def test_single_record_prediction_matches_batch_prediction(scorer):
    record = made_up.inputs(1)
    numpy_record = {
        **record,
        "voltage": np.float64(record["voltage"]),
        "unknown": object(),
    }
    non_finite_record = {"voltage": made_up.NAN, "irradiance": made_up.INF}
    predictions = scorer.predict_records(
        [record, numpy_record, non_finite_record, {"irradiance": 1300}]
    )
    assert predictions[0] == predictions[1] == scorer.predict_record(record)
    assert predictions[2] == predictions[3] != predictions[0]
    assert scorer.predict_records([]) == []


def test_score_table_matches_single_batch_predictions(scorer, readings, odd_folder):
    expected_sql = f"""
    SELECT row_id, efficiency AS predicted_efficiency
    FROM ({scoring_sql.BATCH_PREDICTIONS}) WHERE batch_id = 2"""
    scored_df = scorer.score_table(readings.filter("batch_id = 2").drop("batch_id"))
    assert_same_rows(scored_df, run_sql(expected_sql, odd_folder))


def test_scorer_exposes_model_info_and_feature_importance(scorer):
    assert scorer.info["parameters"]["n_trees"] == 12
    shares = [row.share for row in scorer.feature_importance().collect()]
    assert shares == sorted(shares, reverse=True)
    assert sum(shares) == pytest.approx(1)


def test_score_matrix_requires_all_feature_columns(scorer, readings):
    with pytest.raises(ValueError, match="power"):
        scorer.score_matrix(readings)


def test_load_error_identifies_missing_artifact(spark, odd_folder, tmp_path):
    with pytest.raises(FileNotFoundError, match="preprocessing parameters"):
        Scorer.load(spark, str(tmp_path))
    for table in ("saved_scaling.parquet", "saved_indicators.parquet"):
        shutil.copytree(Path(odd_folder, table), tmp_path / table)
    with pytest.raises(FileNotFoundError, match="saved_models"):
        Scorer.load(spark, str(tmp_path))


def test_upload_predictions_preserve_row_order_and_optional_ids(
    spark, odd_folder, tmp_path
):
    scored_df = queries.score_csv_uploads(spark, odd_folder, str(tmp_path))

    with_ids, without_ids, with_edge_case_ids = (
        read_csv_parts(tmp_path / "predictions" / f"file_id={file_id}")
        for file_id in (1, 3, 4)
    )
    assert [row["id"] for row in with_ids] == [f"{i:03}" for i in range(40)]
    assert [row["id"] for row in with_edge_case_ids] == ['a,"b"', "NA", ""]
    assert list(without_ids[0]) == ["predicted_efficiency"]
    assert [float(row["predicted_efficiency"]) for row in without_ids] == [
        row.predicted_efficiency
        for row in sorted(scored_df.filter("file_id = 3").collect())
    ]
    assert {
        row["file_id"]: row["reason"] for row in read_csv_parts(tmp_path / "refused")
    } == {
        "6": "1 unreadable line(s), from line 3",
        "7": "5 unreadable line(s), from line 2",
        "8": "1 unreadable line(s), from line 2",
        "9": "no data lines",
        "10": "no data lines",
    }


def test_overflowing_json_number_parses_as_null(spark):
    payload = '{"voltage": 1e400, "current": -1e400, "string_id": 1e400, "humidity": 2}'
    records_df = explode_records(
        parse_payloads(create_local_df(spark, [(payload,)], "payload string"))
    )
    actual_df = records_df.select("voltage", "current", "string_id", "humidity")
    assert actual_df.collect() == [(None, None, None, 2.0)]


def test_very_long_json_number_does_not_affect_other_fields(spark):
    digits = "1" * 1200
    payload = (
        f'{{"a \\" 5": -1, "voltage": {digits}, "current": 4, "humidity": 0.{digits}e1 , '
        f'"string_id": -{digits}, "error_code": "2{digits}"}}'
    )
    requests_df = create_local_df(
        spark, [(payload,), (f"{{{digits}: 1}}",)], "payload string"
    )
    records_df = explode_records(parse_payloads(requests_df))
    fields = ["voltage", "current", "humidity", "string_id", "error_code"]
    actual_df = records_df.select("record_no", *fields)
    assert actual_df.collect() == [
        (0, None, 4.0, 10 / 9, None, f"2{digits}"),
        (None,) * 6,
    ]


def test_new_call_leaves_existing_history_entries_unchanged(scorer, readings, tmp_path):
    def record_batch(batch_id):
        batch_df = readings.filter(readings.batch_id == batch_id)
        return sorted(
            bookkeeping.record_calls(scorer, batch_df, str(tmp_path)).collect()
        )

    (first_entry,) = record_batch(4)
    assert (
        first_entry.input_rows,
        first_entry.prediction_count,
        first_entry.input_columns,
    ) == (6, 4, 18)
    reloaded_entry, second_entry = record_batch(5)
    assert reloaded_entry == first_entry
    assert second_entry.called_at > first_entry.called_at


def test_restart_between_loads_does_not_duplicate_history(
    spark, odd_folder, tmp_path, monkeypatch
):
    def record_only_once(*args):
        monkeypatch.undo()
        CallHistory.record(*args)
        monkeypatch.setattr(CallHistory, "record", made_up.stop)

    monkeypatch.setattr(CallHistory, "record", record_only_once)
    with pytest.raises(InterruptedError):
        queries.prediction_history(spark, odd_folder, str(tmp_path))
    monkeypatch.undo()
    history_df = queries.prediction_history(spark, odd_folder, str(tmp_path))
    assert_same_rows(history_df, run_sql(scoring_sql.BATCH_HISTORY, odd_folder))


def test_tables_and_records_are_logged_once_per_call(scorer, readings, tmp_path):
    logging_scorer = scorer.logging_to(str(tmp_path))
    for _ in range(2):
        predicted = logging_scorer.predict_record(
            {"voltage": 30, "unknown": None}, call_id="7"
        )
    logging_scorer.score_table(
        readings.filter("batch_id = 4").drop("batch_id"), call_id="7"
    )

    record_entry, table_entry = sorted(logging_scorer.history.read().collect())
    assert (
        record_entry.input_rows,
        record_entry.input_columns,
        record_entry.prediction_mean,
    ) == (1, 2, predicted)
    assert (
        table_entry.input_rows,
        table_entry.input_columns,
        table_entry.prediction_count,
    ) == (6, 18, 4)


def test_merge_resumes_after_interruption(
    scorer, readings, odd_folder, tmp_path, monkeypatch
):
    def run_merge():
        return bookkeeping.merge_panel_efficiency(
            scorer, readings, str(tmp_path), n_loads=2
        )

    def upsert_only_once(*args):
        monkeypatch.undo()
        StoredTable.upsert(*args)
        monkeypatch.setattr(StoredTable, "upsert", made_up.stop)

    merged_batches = bookkeeping.merged_batches_table(scorer.spark, str(tmp_path))
    monkeypatch.setattr(StoredTable, "upsert", upsert_only_once)
    with pytest.raises(InterruptedError):
        run_merge()
    monkeypatch.undo()
    assert 0 < merged_batches.read().count() < 8

    merged_df = run_merge()
    assert_same_rows(
        merged_df, run_sql(scoring_sql.LATEST_PANEL_EFFICIENCY, odd_folder)
    )
    assert merged_batches.read().count() == 8
    assert run_merge().inputFiles() == merged_df.inputFiles()
