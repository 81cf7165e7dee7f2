"""End-to-end training tests on raw edge-case readings: held-out accuracy and saved artifacts."""

import inspect
import json
import shutil
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pytest

from heliofit import Settings, Workspace, run_steps
from heliofit.models import settings
from heliofit.plans.training import read_leaderboard
from heliofit.queries import readings_sql, training
from heliofit.sources.tables import read_table
from tests.compare import run_sql

# The synthetic labels are nearly noise-free, so even a few trees must halve the error.
MAX_ERROR_RATIO = 0.5


class TrainingRun(NamedTuple):
    result: pd.DataFrame
    workspace: Workspace


def of(*queries):
    return pytest.mark.parametrize("query", queries)


@pytest.fixture(scope="module")
def labels(odd_folder):
    sql = f"SELECT row_id, fold, efficiency FROM ({readings_sql.FOLDS}) NATURAL JOIN panel_readings"
    return run_sql(sql, odd_folder).to_pandas().set_index("row_id").sort_index()


@pytest.fixture(scope="module")
def error_limit(labels):
    return MAX_ERROR_RATIO * labels.efficiency.std(ddof=0)


def read_json(path):
    return json.loads(Path(path).read_text())


def rmse(df):
    return np.sqrt(np.mean((df.efficiency - df.predicted) ** 2))


def test_fast_mode_is_disabled_by_default():
    queries = inspect.getmembers(training, inspect.isfunction)
    fast_params = (
        inspect.signature(query).parameters.get("fast") for _, query in queries
    )
    defaults = [param.default for param in fast_params if param]
    assert False in defaults and True not in defaults


def test_custom_candidates_train_fully_and_validation_can_be_skipped(
    spark, odd_folder, tmp_path
):
    workspace = Workspace(tmp_path)
    readings_df = read_table(spark, odd_folder, "panel_readings")
    candidates = {"stumps": Settings(n_trees=32, learning_rate=0.6, max_depth=1)}
    options = {"candidates": candidates, "validate": False, "reports": False}

    run_steps(
        spark, workspace, ["preprocess", "train", "evaluate"], readings_df, **options
    )

    assert len(read_json(Path(workspace.candidates, "stumps.json"))["trees"]) == 32
    (entry,) = read_leaderboard(spark, workspace).collect()
    assert entry.cv_rmse is None and entry.train_r2 > 0.8
    with pytest.raises(ValueError, match="no candidates"):
        run_steps(spark, workspace, ["train"], candidates={})


@pytest.mark.parametrize("step", ["train", "evaluate", "select"])
def test_step_reports_missing_inputs(spark, tmp_path, step):
    with pytest.raises(
        FileNotFoundError, match="features.*labels.*preprocessing parameters"
    ):
        run_steps(spark, Workspace(tmp_path), [step])


def test_unknown_step_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="deploy"):
        run_steps(spark, Workspace(tmp_path), ["deploy"])
