"""Streams that are cut into increments, stopped and started again."""

import random
import shutil
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from heliofit.queries import streams, streams_sql
from heliofit.sources.stored_table import StoredTable
from tests import made_up
from tests.compare import assert_same_rows, run_sql

# The table that each query reads as a stream, and its result once all rows have arrived.
STREAMS = {
    streams.stream_score_readings: (
        "scoring_readings",
        streams_sql.READING_PREDICTIONS,
    ),
    streams.stream_request_history: ("scoring_requests", streams_sql.REQUEST_HISTORY),
    streams.stream_drop_duplicates: ("panel_readings", streams_sql.INGESTED_READINGS),
    streams.stream_prediction_summary: (
        "scoring_readings",
        streams_sql.HOURLY_PREDICTIONS,
    ),
    streams.stream_model_error: ("logged_predictions", streams_sql.DAILY_MODEL_ERROR),
    streams.stream_quality_counts: ("scoring_readings", streams_sql.DAILY_FAULTS),
}


def delete_last_commit(output: Path) -> None:
    """As if the stream had stopped after writing its last increment, before noting that it did."""
    commits = output / "progress" / "commits"
    last = max(commits.glob("[0-9]*"), key=lambda commit: int(commit.name))
    last.unlink()
    (commits / f".{last.name}.crc").unlink(missing_ok=True)


@pytest.fixture(scope="module")
def results_after_restarts(spark, odd_folder, tmp_path_factory, run_ahead):
    """Rows arrive in three random groups, and the second is processed twice."""
    root = tmp_path_factory.mktemp("streams")

    def run(query):
        table, _ = STREAMS[query]
        folder = root / query.__name__ / "tables"
        output = root / query.__name__ / "output"
        shutil.copytree(
            odd_folder, folder, ignore=shutil.ignore_patterns(f"{table}.parquet")
        )
        rows = made_up.make_all_tables()[table]
        random.Random(0).shuffle(rows)
        for group in range(3):
            made_up.write_table(folder / f"{table}.parquet", table, rows[group::3])
            result = query(spark, str(folder), str(output))
            if group == 1:
                delete_last_commit(output)
        return result.toArrow()

    return run_ahead(run)


@pytest.mark.parametrize("query", STREAMS)
def test_late_rows_and_restarts_change_nothing(
    results_after_restarts, odd_folder, query
):
    _, sql = STREAMS[query]
    assert_same_rows(results_after_restarts[query].result(), run_sql(sql, odd_folder))


def test_a_stop_between_totals_and_marks_counts_no_entry_twice(
    spark, odd_folder, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(StoredTable, "append", made_up.stop)
        streams.stream_model_error(spark, odd_folder, str(tmp_path))
    result = streams.stream_model_error(spark, odd_folder, str(tmp_path))
    assert_same_rows(result, run_sql(streams_sql.DAILY_MODEL_ERROR, odd_folder))
