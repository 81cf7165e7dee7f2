"""Check exact quantiles against NumPy and approximate quantiles against their rank error bound."""

import numpy as np
import pytest
from pyspark.sql.functions import col, exp, randn, when

from heliofit.functions import cells
from heliofit.operators import quantiles
from heliofit.operators.quantiles import (
    TAILS_AND_QUARTILES,
    approx_quantiles,
    exact_quantiles,
    exact_medians,
    exact_medians_by_key,
)
from heliofit.queries import (
    prediction_log,
    prediction_log_sql,
    preprocessing,
    readings_sql,
)
from heliofit.schema import NUMERIC_FEATURES
from heliofit.sources.tables import create_local_df
from tests.compare import assert_rank_within, run_sql
from tests.made_up import INF


def make_edge_case_columns(n_rows):
    rng = np.random.default_rng(0)
    return {
        "normal": rng.normal(size=n_rows),
        "one_hot_value": np.where(
            rng.random(n_rows) < 0.4, 1, rng.normal(1, 1e-3, n_rows)
        ),
        "last_bits": 1 + rng.integers(0, 40, n_rows) * np.finfo(float).eps,
        "all_magnitudes": rng.choice([-1, 1], n_rows)
        * 10 ** rng.uniform(-320, 308, n_rows),
        "nested_clusters": 7
        + 10.0 ** -rng.integers(3, 14, n_rows) * rng.random(n_rows),
        "constant": np.zeros(n_rows),
    }


def test_exact_quantiles_per_group_match_numpy(spark, any_size):
    groups = np.repeat([0, 1, 2, 3], [700, 97, 2, 1])
    columns = make_edge_case_columns(len(groups))
    schema = "batch int, " + ", ".join(f"{name} double" for name in columns)
    df = create_local_df(spark, zip(groups, *columns.values()), schema)

    actual = exact_quantiles(
        df, list(columns), TAILS_AND_QUARTILES, ["batch"]
    ).collect()

    assert len(actual) == 4 * len(columns)
    for row in actual:
        values = columns[row.feature][groups == row.batch]
        assert row.n_values == len(values)
        for name, probability in TAILS_AND_QUARTILES.items():
            assert row[f"{name}_low"] == np.quantile(
                values, probability, method="lower"
            )
            assert row[f"{name}_high"] == np.quantile(
                values, probability, method="higher"
            )
            assert row[name] == pytest.approx(
                np.quantile(values, probability), rel=1e-12
            )


def test_multi_column_quantiles_do_not_unpivot(spark, any_size, monkeypatch):
    monkeypatch.delattr(quantiles, "_long_form")
    monkeypatch.setattr(cells, "VALUES_AT_ONCE", 100)
    columns = {
        name: values.tolist() for name, values in make_edge_case_columns(400).items()
    }
    columns |= {"odd": [None, -INF, -0.0, 0.0, 5e-324, -5e-324, INF, None] * 50}
    schema = ", ".join(f"{name} double" for name in [*columns, "empty"])
    df = create_local_df(
        spark, zip(*columns.values(), [None] * 400), schema
    ).repartition(3)

    quantiles_df = exact_quantiles(df, df.columns, TAILS_AND_QUARTILES)

    rows_by_feature = {row.feature: row for row in quantiles_df.collect()}
    assert (rows_by_feature["empty"].n_values, rows_by_feature["empty"].p50) == (
        0,
        None,
    )
    for feature, values in columns.items():
        row, values = rows_by_feature[feature], [
            value for value in values if value is not None
        ]
        assert row.n_values == len(values)
        for name, probability in TAILS_AND_QUARTILES.items():
            assert row[f"{name}_low"] == np.quantile(
                values, probability, method="lower"
            )
            assert row[f"{name}_high"] == np.quantile(
                values, probability, method="higher"
            )


def test_medians_of_large_and_small_groups(spark, any_size):
    rows = [("large", float(i), None if i % 2 else 1.0) for i in range(100)]
    rows += [("pair", 1.0, None), ("pair", 4.0, None), ("single", -INF, -2.0)]
    medians_df = exact_medians_by_key(
        create_local_df(spark, rows, "name string, a double, b double"),
        ["a", "b"],
        "name",
    )
    expected = [("large", 49.5, 1), ("pair", 2.5, None), ("single", -INF, -2)]
    assert sorted(medians_df.collect()) == expected


def test_medians_include_infinities_and_ignore_nulls(spark):
    rows = [(-INF, None, INF), (1.0, None, INF), (4.0, None, 1.0), (INF, None, None)]
    medians_df = exact_medians(
        create_local_df(spark, rows, "a double, b double, c double"), ["a", "b", "c"]
    )
    assert sorted(medians_df.collect()) == [
        ("a", 4, 2.5),
        ("b", 0, None),
        ("c", 3, INF),
    ]


@pytest.mark.parametrize("rank_error", [0.05, 0.001])
def test_approx_quantiles_are_within_rank_error(spark, rank_error):
    skewed_col = when(col("id") % 3 == 0, 0.0).otherwise(exp(randn(1))).alias("x")
    df = spark.range(100_000, numPartitions=16).select(skewed_col)
    actual = approx_quantiles(
        df, ["x"], TAILS_AND_QUARTILES, rank_error=rank_error
    ).first()
    values = df.toArrow()["x"].to_pylist()
    for name, probability in TAILS_AND_QUARTILES.items():
        assert_rank_within(actual[name], values, probability, rank_error)


def test_approx_feature_quantiles_are_within_rank_error(spark, odd_folder):
    features = run_sql(readings_sql.FEATURES, odd_folder)
    actual = preprocessing.approx_feature_quantiles(spark, odd_folder).collect()
    assert sorted(row.feature for row in actual) == sorted(NUMERIC_FEATURES)
    for row in actual:
        values = features[row.feature].drop_null().to_pylist()
        assert row.n_values == len(values)
        for name, probability in TAILS_AND_QUARTILES.items():
            assert_rank_within(row[name], values, probability, 0.001)


def test_approx_residual_quantiles_are_within_rank_error(spark, odd_folder):
    held_out_records = run_sql(
        f"FROM ({prediction_log_sql.RESIDUALS}) WHERE held_out", odd_folder
    ).to_pylist()
    actual = prediction_log.approx_residual_quantiles(spark, odd_folder).collect()
    assert sum(row.n_rows for row in actual) == len(held_out_records)
    for row in actual:
        residuals = [
            record["residual"]
            for record in held_out_records
            if record["model_name"] == row.model_name
        ]
        for name, probability in TAILS_AND_QUARTILES.items():
            assert_rank_within(row[name], residuals, probability, 0.001)
