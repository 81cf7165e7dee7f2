"""End-to-end CLI tests, from CSV input to CSV output."""

import pandas as pd
import pytest

from heliofit.cli import main
from heliofit.models import settings
from tests import made_up
from tests.compare import read_csv_parts


def run_cli(*args) -> int:
    return main(list(map(str, args)))


def make_readings(seeds) -> pd.DataFrame:
    return pd.DataFrame(made_up.assign_row_ids(map(made_up.reading, seeds), "id"))


@pytest.fixture(scope="module", autouse=True)
def own_session(spark):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("heliofit.cli.build_session", lambda: spark)
        patch.setattr(settings, "FAST_PASSES", 6)
        yield


@pytest.fixture(scope="module")
def workspace(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("cli")
    make_readings(range(300)).to_csv(base_dir / "train.csv", index=False)
    options = (
        "--input",
        base_dir / "train.csv",
        "--workspace",
        base_dir / "new",
        "--trials",
        1,
    )
    reversed_steps = ("--select", "--evaluate", "--train", "--preprocess")
    assert run_cli("train", *reversed_steps, "--fast", *options) == 0
    return base_dir / "new"


@pytest.mark.parametrize("model", [None, "models/candidates/shallow.json"])
def test_scores_csv_with_best_or_specified_model(workspace, tmp_path, model):
    readings_df = make_readings(range(1000, 1050))
    readings_df.drop(columns="efficiency").to_csv(tmp_path / "new.csv", index=False)
    options = ["--input", tmp_path / "new.csv", "--output", tmp_path / "a" / "b"]
    if model:
        options += ["--model", workspace / model]

    assert run_cli("score", "--artifacts", workspace, *options) == 0

    (partition_dir,) = (tmp_path / "a" / "b" / "predictions").glob("batch_id=*")
    predictions_df = pd.DataFrame(read_csv_parts(partition_dir)).astype(float)
    assert (partition_dir.name, len(list(partition_dir.glob("*.csv")))) == (
        "batch_id=new.csv",
        1,
    )
    assert list(predictions_df.id) == list(range(50))
    assert predictions_df.efficiency.corr(readings_df.efficiency) > 0.9


def test_exports_run_as_tables(workspace, tmp_path):
    assert run_cli("export", "--workspace", workspace, "--output", tmp_path) == 0
    models_df = pd.read_parquet(tmp_path / "saved_models.parquet")
    assert sorted(models_df.model_name) == ["best_model", "deep", "shallow"]


# Synthetic files that are intentionally malformed.
@pytest.mark.parametrize(
    ("second_file", "complaint"),
    [
        ("3,1,5,0.4", "b.csv: 3,1,5,0.4"),
        ("x,1,0.4", "b.csv: x,1,0.4"),
        (",1,0.4", "no row_id"),
        ("0,2,0.3", "the same row_id 0"),
    ],
)
def test_rejects_training_rows_that_would_be_mislabelled(
    tmp_path, caplog, second_file, complaint
):
    for name, line in (("a.csv", "0,30,0.5"), ("b.csv", second_file)):
        (tmp_path / name).write_text(f"row_id,voltage,efficiency\n{line}\n")
    assert (
        run_cli("train", "--input", tmp_path, "--csv", "--workspace", tmp_path / "run")
        == 1
    )
    assert complaint in caplog.text


def test_score_uploads_preserves_custom_id_column(odd_folder, tmp_path):
    (tmp_path / "a b+c.csv").write_text("voltage,serial no.\n30,007\n")
    options = (
        "--input",
        tmp_path / "a b+c.csv",
        "--output",
        tmp_path,
        "--artifacts",
        odd_folder,
    )
    assert run_cli("score-uploads", "--id-column", "serial no.", *options) == 0
    (row,) = read_csv_parts(tmp_path / "predictions" / "file_id=a b+c.csv")
    assert row["serial no."] == "007"
    assert list(pd.read_parquet(tmp_path / "call_history" / "data").call_id) == [
        "a b+c.csv"
    ]


def test_scores_requests_from_table(odd_folder, tmp_path):
    options = (
        "--input",
        f"{odd_folder}/scoring_requests.parquet",
        "--output",
        tmp_path,
    )
    assert run_cli("score-requests", "--artifacts", odd_folder, *options) == 0
    predictions_df = pd.read_parquet(tmp_path / "predictions")
    assert predictions_df.request_id.nunique() == len(made_up.VALID_PAYLOADS)


@pytest.mark.parametrize("absent", ["--input", "--artifacts", "--model"])
def test_missing_input_exits_with_error(odd_folder, tmp_path, caplog, absent):
    options = {
        "--input": f"{odd_folder}/scoring_readings.parquet",
        "--output": tmp_path / "output",
        "--artifacts": odd_folder,
        absent: tmp_path / "nowhere",
    }
    assert (
        run_cli("score", *(f"{name}={value}" for name, value in options.items())) == 1
    )
    assert "nowhere" in caplog.text
    assert not (tmp_path / "output").exists()


def test_malformed_line_exits_with_error(odd_folder, tmp_path, caplog):
    (tmp_path / "broken.csv").write_text('voltage\n30\n"31\n')
    options = (
        "--input",
        tmp_path / "broken.csv",
        "--output",
        tmp_path,
        "--artifacts",
        odd_folder,
    )
    assert run_cli("score", *options) == 1
    assert "broken.csv, line 3" in caplog.text


def test_training_without_readings_exits_with_error(tmp_path, caplog):
    assert run_cli("train", "--workspace", tmp_path) == 1
    assert "needs readings" in caplog.text
