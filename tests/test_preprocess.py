"""Tests for cleaning and preprocessing, covering worked examples and saved job outputs."""

import csv
import json
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest

from heliofit import FittedParams, Recipe, Workspace
from heliofit.operators import encoding
from heliofit.operators.cleaning import clean, coerce_types, fill
from heliofit.operators.features import derive_features
from heliofit.operators.scaling import fit_scaling, build_feature_matrix
from heliofit.plans.preprocess import preprocess, read_training_readings
from heliofit.queries import preprocessing, readings_sql
from heliofit.schema import (
    CATEGORIES,
    DERIVED_FEATURES,
    INPUTS,
    MODEL_FEATURES,
    SENSORS,
)
from heliofit.sources.artifacts import load_params
from heliofit.sources.tables import read_table, create_local_df
from tests import made_up
from tests.compare import assert_rank_within, assert_same_rows, run_sql


@pytest.fixture(scope="module")
def workspace(tmp_path_factory):
    return Workspace(tmp_path_factory.mktemp("workspace") / "not there yet")


@pytest.fixture(scope="module")
def result(spark, odd_folder, workspace):
    """Preprocess a subset, then all readings, so the second run must overwrite existing outputs."""
    readings_df = read_table(spark, odd_folder, "panel_readings")
    preprocess(readings_df.where("row_id < 9"), workspace)
    return preprocess(readings_df, workspace)


def test_clean_returns_expected_rows(spark):
    raw_rows = [
        (1, "-2", 5.0),
        (9, "30", 2000.0),
        (3, " 30.0", 2000.0),
        (4, "10", None),
        (5, "?", 70.0),
    ]
    cleaned_df = clean(
        create_local_df(
            spark, raw_rows, "row_id int, voltage string, irradiance double"
        )
    )
    assert sorted(
        cleaned_df.select("row_id", "copies", "voltage", "irradiance").collect()
    ) == [
        (1, 1, 10.0, 20.0),
        (3, 2, 30.0, 1300.0),
        (4, 1, 10.0, None),
        (5, 1, None, 70.0),
    ]


def test_derive_features_returns_expected_values(spark):
    sensor_values = [20.0, None, 50.0, 3.0, 6.0, 0.5, 30.0, 2.0, -1.0, 10.0, 4.0, None]
    raw_df = create_local_df(
        spark, [sensor_values], ", ".join(f"{name} double" for name in SENSORS)
    )
    features_df = derive_features(fill(coerce_types(raw_df))).select(*DERIVED_FEATURES)
    assert features_df.first().asDict() == {
        "power": 60,
        "temp_differential": -21,
        "power_irradiance_ratio": 60_000,
        "soiling_impact": 0,
        "maintenance_frequency": 2,
        "age_efficiency_factor": 1.5,
        "humidity_temperature_interaction": 1000,
        "wind_cooling_effect": -84,
        "performance_efficiency": 15_000,
        "soiling_degradation": 1.5,
        "environmental_stress": 10_000,
        "wind_chill_effect": made_up.INF,
        "pressure_normalized_power": 60,
    }


def test_scaler_fits_clipped_values_on_small_input(spark):
    scaling_df = fit_scaling(
        create_local_df(spark, [(0.0,), (100.0,)], "x double"), ["x"]
    )
    scaling = scaling_df.select("lower_bound", "upper_bound", "center", "scale").first()
    assert list(scaling) == pytest.approx([1, 99, 50, 49])


@pytest.mark.parametrize(
    "choice", [{"outliers": "zscore"}, {"fill": "mean"}, {"rank_error": 0}]
)
def test_recipe_rejects_invalid_options(choice):
    with pytest.raises(ValueError):
        Recipe(**choice)


def test_joining_saved_features_and_labels_reproduces_matrix(spark, result, workspace):
    joined_df = spark.read.parquet(workspace.labels).join(
        spark.read.parquet(workspace.features), "row_id"
    )
    assert_same_rows(joined_df, result.matrix)
    assert result.input_shape == (len(made_up.panel_readings()), 19)
    assert result.output_shape == (joined_df.count(), len(joined_df.columns))


def test_fitted_params_round_trip(spark, result, workspace):
    assert load_params(spark, workspace.params) == result.params
    saved_params = json.loads(Path(workspace.params).read_text())
    assert saved_params["numeric_columns"] == list(MODEL_FEATURES)
    assert saved_params["categorical_columns"] == list(CATEGORIES)
    assert saved_params["target_column"] == "efficiency"
    assert (
        "maintenance_count"
        in saved_params["scaling"].keys() & saved_params["valid_medians"].keys()
    )


def test_similar_category_levels_get_distinct_columns(result):
    features = [f"string_id_{level}" for level in made_up.EDGE_CASE_LEVELS]
    matrix_pdf = result.matrix.toPandas()
    assert [matrix_pdf[result.params.columns[name]].sum() for name in features] == [
        1
    ] * len(features)


def test_missing_and_extra_columns_do_not_change_matrix_schema(spark, result):
    input_df = create_local_df(
        spark, [("x", 1, "30")], "note string, row_id int, voltage string"
    )
    matrix_df = build_feature_matrix(coerce_types(input_df), result.params, ["row_id"])
    assert matrix_df.columns == ["row_id", *result.params.columns.values()]
    assert None not in matrix_df.first()


def test_transform_requires_complete_params(spark, result, tmp_path):
    with pytest.raises(FileNotFoundError, match="preprocessing parameters"):
        load_params(spark, str(tmp_path / "absent.json"))
    with pytest.raises(ValueError, match="Fit or load"):
        build_feature_matrix(result.matrix, None, [])
    with pytest.raises(ValueError, match="temperature"):
        FittedParams(scaling={}, valid_medians={}, indicators=())


def test_csv_and_table_sources_yield_same_typed_readings(spark, tmp_path):
    rows = [
        made_up.reading(seed, **overrides)
        for seed, overrides in enumerate(made_up.EDGE_CASE_INPUTS)
    ]
    columns = [*INPUTS, "efficiency"]
    (tmp_path / "csv").mkdir()
    for name, file_rows in (("a.csv", rows[:20]), ("b.csv", rows[20:])):
        with (tmp_path / "csv" / name).open("w", encoding="utf-8", newline="") as file:
            writer = csv.DictWriter(file, columns, extrasaction="ignore")
            writer.writeheader()
            writer.writerows(file_rows)
    numbered_rows = [{**row, "row_id": position} for position, row in enumerate(rows)]
    made_up.write_table(tmp_path / "table", "panel_readings", numbered_rows)

    csv_df, table_df = (
        coerce_types(
            read_training_readings(spark, str(tmp_path / name), csv=name == "csv")
        )
        for name in ("csv", "table")
    )
    assert_same_rows(
        csv_df.select("row_id", *columns), table_df.select("row_id", *columns)
    )


def test_approx_matrix_is_consistent_with_saved_params(
    spark, odd_folder, result, tmp_path
):
    matrix = preprocessing.approx_preprocess_training_set(
        spark, odd_folder, str(tmp_path)
    )
    matrix = matrix.toPandas().sort_values("row_id")
    features_pdf = (
        run_sql(readings_sql.FEATURES, odd_folder).to_pandas().sort_values("row_id")
    )
    params = load_params(spark, Workspace(tmp_path).params)

    assert params.recipe == replace(result.params.recipe, rank_error=0.001)
    assert params.indicators == result.params.indicators
    for name in MODEL_FEATURES:
        scaling = params.scaling[name]
        values = features_pdf[name]
        estimates = {
            0.01: scaling.lower_bound,
            0.5: scaling.center,
            0.99: scaling.upper_bound,
        }
        for probability, estimate in estimates.items():
            assert_rank_within(estimate, values.dropna(), probability, 0.001)
        expected = (
            values.clip(scaling.lower_bound, scaling.upper_bound) - scaling.center
        ) / scaling.scale
        np.testing.assert_allclose(matrix[name], expected)


def test_one_hot_encode_handles_large_vocabulary(spark):
    def make_levels_df(ids_df):
        return fill(
            coerce_types(ids_df.selectExpr("id", "lpad(id, 5, '0') AS string_id"))
        )

    vocabulary = encoding.build_vocabulary(make_levels_df(spark.range(15_000)))
    rows = (
        encoding.one_hot_encode(make_levels_df(spark.range(14_999, 15_001)), vocabulary)
        .orderBy("id")
        .collect()
    )
    assert [row.flags for row in rows] == [[0] * 14_998 + [1], [0] * 14_999]
    assert [row.n_unseen for row in rows] == [0, 1]
