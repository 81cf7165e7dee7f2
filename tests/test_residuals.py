"""Tests for joining a prediction log to labels when neither side is small enough to broadcast."""

import pytest

from heliofit.operators.residuals import join_log_to_labels

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
N_ENTRIES = 120_000


@pytest.fixture
def matched(spark):
    """Yield a function that joins a synthetic log to labels with auto-broadcast disabled.

    The function takes a SQL expression for ``row_id``. Each entry's prediction equals its ``id``.
    """

    def join_synthetic_log(row_id_expr):
        log_df = spark.range(N_ENTRIES, numPartitions=4).selectExpr(
            "id AS log_id",
            f"{row_id_expr} AS row_id",
            "string(id % 2) AS model_name",
            "true AS held_out",
            "timestamp_seconds(id div 1000) AS scored_at",
            "double(id) AS predicted",
        )
        return join_log_to_labels(
            log_df,
            spark.range(N_ENTRIES).selectExpr("id AS row_id", "1D AS efficiency"),
        )

    spark.conf.set(BROADCAST_THRESHOLD_KEY, -1)
    yield join_synthetic_log
    spark.conf.unset(BROADCAST_THRESHOLD_KEY)


def test_log_is_shuffled_and_sorted_only_once(matched, capsys):
    matched("id div 4").explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 2 and plan.count("Sort [") == 2


def test_skewed_join_key_is_pre_aggregated(matched, capsys):
    joined_df = matched("CASE WHEN id < 60000 THEN 7 WHEN id < 60008 THEN id div 4 END")
    joined_df.explain()
    assert capsys.readouterr().out.count("partial_max") == 2
    assert sorted(joined_df.select("row_id", "model_name", "predicted").collect()) == [
        (7, "0", 59_998),
        (7, "1", 59_999),
        (15_000, "0", 60_002),
        (15_000, "1", 60_003),
        (15_001, "0", 60_006),
        (15_001, "1", 60_007),
    ]
