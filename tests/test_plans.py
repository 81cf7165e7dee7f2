"""Tests for physical plan properties and session settings that matter on large tables."""

import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from heliofit import session
from heliofit.operators.joins import filter_by_keys
from heliofit.queries import prediction_log, readings
from heliofit.sources.tables import collect_at_most, read_table


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def make_fake_cluster_session(conf):
    """Return a minimal cluster session stub that records checkpoint directories in ``chosen``."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf, chosen=checkpoint_dirs)


def test_scans_use_column_pruning_and_predicate_pushdown(spark, odd_folder, plan_of):
    plan = plan_of(prediction_log.approx_residual_quantiles(spark, odd_folder))
    assert "ReadSchema: struct<row_id:bigint,efficiency:double>" in plan
    assert re.search(r"PushedFilters: .*EqualTo\(held_out,true\)", plan)


def test_filter_by_keys_pushes_down_key_ranges(spark, odd_folder, plan_of):
    readings_df = read_table(spark, odd_folder, "panel_readings")
    sparse_keys_df = spark.sql("VALUES 5L, 9999999L").toDF("row_id")
    plan = plan_of(filter_by_keys(readings_df, sparse_keys_df, ["row_id"]))
    assert re.search(
        r"PushedFilters: .*LessThanOrEqual\(row_id,5\).*OrEqual\(row_id,9999999", plan
    )


def test_deduplication_uses_partial_aggregation_and_one_shuffle(
    spark, odd_folder, plan_of
):
    plan = plan_of(readings.drop_duplicate_readings(spark, odd_folder))
    assert plan.count("hashpartitioning") == 1
    assert "partial_min" in plan


def test_readings_and_requests_are_scored_without_shuffle(
    spark, odd_folder, scorer, plan_of
):
    for scored_df in (
        scorer.score_rows(
            read_table(spark, odd_folder, "scoring_readings"), ["row_id"]
        ),
        scorer.score_payloads(read_table(spark, odd_folder, "scoring_requests")),
    ):
        plan = plan_of(scored_df)
        assert "Exchange" not in plan
        assert "ArrowEvalPython" in plan and "BatchEvalPython" not in plan


def test_checkpoint_writes_files_to_checkpoint_dir(spark):
    checkpoint_dir = Path(urlparse(session.get_checkpoint_dir(spark)).path)
    existing_files = set(checkpoint_dir.rglob("part-*"))
    checkpointed_df = session.checkpoint(spark.range(5))
    assert set(checkpoint_dir.rglob("part-*")) - existing_files
    assert checkpointed_df.count() == 5


def test_cluster_requires_configured_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_checkpoint_dir(make_fake_cluster_session({}))
    cluster_session = make_fake_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert session.new_run_folder(cluster_session).startswith("hdfs:///shared/")
    assert cluster_session.chosen == ["hdfs:///shared"]


def test_method_size_limit_is_set_unless_already_configured(spark):
    new_session = spark.newSession()
    session.limit_generated_methods(new_session)
    assert new_session.conf.get(session.METHOD_SIZE_SETTING) == "8000"
    new_session.conf.set(session.METHOD_SIZE_SETTING, "30000")
    session.limit_generated_methods(new_session)
    assert new_session.conf.get(session.METHOD_SIZE_SETTING) == "30000"


def test_arrow_batch_limit_is_set_unless_already_configured(spark):
    new_session = spark.newSession()
    session.limit_arrow_batches(new_session)
    assert new_session.conf.get(session.BATCH_SIZE_SETTING) == str(
        session.ARROW_BATCH_BYTES
    )
    new_session.conf.set(session.BATCH_SIZE_SETTING, "30000")
    session.limit_arrow_batches(new_session)
    assert new_session.conf.get(session.BATCH_SIZE_SETTING) == "30000"


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(3), 3, "levels")) == 3
    with pytest.raises(ValueError, match="more than 3 levels"):
        collect_at_most(spark.range(4), 3, "levels")
