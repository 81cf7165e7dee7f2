"""Tests for row numbering, fold assignment and sampling on skewed groups."""

import random
from collections import Counter

import numpy as np
import pytest

from heliofit.operators import ordering
from heliofit.operators.ordering import (
    assign_folds,
    number_rows,
    sample_per_group,
    with_folds,
)
from heliofit.queries import prediction_log, prediction_log_sql
from heliofit.sources.tables import create_local_df
from tests.compare import run_sql

ROW_IDS_BY_GROUP = {
    "hot": range(-900, 900, 3),
    "pair": [5, 2**63 - 1],
    "single": [-(2**63)],
}


def make_grouped_df(spark, seed=0):
    rows = [
        (name, row_id)
        for name, row_ids in ROW_IDS_BY_GROUP.items()
        for row_id in row_ids
    ]
    random.Random(seed).shuffle(rows)
    return create_local_df(spark, rows, "name string, row_id bigint")


def test_row_numbers_are_consecutive_across_partitions(spark, any_size):
    numbered_df = number_rows(make_grouped_df(spark), ["row_id"], ["name"])
    assert sorted(numbered_df.collect()) == [
        (name, row_id, len(row_ids), position)
        for name, row_ids in ROW_IDS_BY_GROUP.items()
        for position, row_id in enumerate(row_ids)
    ]


@pytest.mark.parametrize("add_folds", [assign_folds, with_folds])
@pytest.mark.parametrize(("n_rows", "n_folds"), [(3, 5), (13, 5), (12, 3)])
def test_folds_are_contiguous_with_remainder_in_first_folds(
    spark, add_folds, n_rows, n_folds
):
    df = spark.range(n_rows).selectExpr("id * id AS row_id")
    folds = [row.fold for row in sorted(add_folds(df, n_folds).collect())]
    expected_splits = np.array_split(range(n_rows), n_folds)
    assert folds == [fold for fold, split in enumerate(expected_splits) for _ in split]


def test_assign_folds_rejects_single_fold(spark):
    with pytest.raises(ValueError, match="two folds"):
        assign_folds(make_grouped_df(spark), 1)


def test_sample_depends_on_seed_but_not_row_order(spark):
    def draw_sample(order_seed, seed):
        df = make_grouped_df(spark, order_seed)
        return sorted(sample_per_group(df, ["name"], "row_id", 100, seed).collect())

    sample = draw_sample(order_seed=0, seed=1)
    assert Counter(row.name for row in set(sample)) == {
        "hot": 100,
        "pair": 2,
        "single": 1,
    }
    assert 35 <= sum(row.row_id < 0 for row in sample if row.name == "hot") <= 65
    assert (
        draw_sample(order_seed=1, seed=1) == sample != draw_sample(order_seed=0, seed=2)
    )


def test_scatter_sample_contains_source_pairs_and_their_range(spark, odd_folder):
    training_residuals_sql = f"FROM ({prediction_log_sql.RESIDUALS}) WHERE NOT held_out"
    residuals_pdf = run_sql(training_residuals_sql, odd_folder).to_pandas()
    sample_pdf = prediction_log.actual_vs_predicted_sample(spark, odd_folder).toPandas()

    matched_pdf = sample_pdf.merge(
        residuals_pdf, on=["model_name", "row_id", "actual", "predicted"]
    )
    assert len(matched_pdf) == len(sample_pdf)
    for name, n_pairs in residuals_pdf.model_name.value_counts().items():
        model_pdf = sample_pdf[sample_pdf.model_name == name].sort_values("row_id")
        values = model_pdf[["actual", "predicted"]].to_numpy()
        assert list(model_pdf.sample_no) == list(range(1, min(n_pairs, 100) + 1))
        assert set(model_pdf.n_pairs) == {n_pairs}
        assert set(zip(model_pdf.line_min, model_pdf.line_max)) == {
            (values.min(), values.max())
        }


@pytest.mark.parametrize(
    ("ids", "needs_sort"),
    [
        ([i**3 for i in range(-40, 63)], False),
        ([-(2**63), -(2**63) + 1, -1, 0, 2**53 + 1, 2**63 - 2, 2**63 - 1], False),
        ([1, 1, 2, 2, 3, 3, 4, 4, 5, 5], False),
        ([1, 2, 2, 2, 2, 3, 4], True),
        ([None, 1, 2, 3, 4, 5], True),
        ([7, 8], True),
    ],
)
def test_count_based_folds_match_sort_based_folds(spark, ids, needs_sort, monkeypatch):
    df = spark.createDataFrame([(row_id,) for row_id in ids[::-1]], "row_id bigint")
    expected = (
        assign_folds(df).select("row_id", "fold").orderBy("fold", "row_id").collect()
    )
    monkeypatch.setattr(ordering, "MAX_ROWS_TO_SORT", 0)
    if not needs_sort:
        monkeypatch.delattr(ordering, "number_rows")
    assert (
        ordering.assign_folds_by_counting(df).orderBy("fold", "row_id").collect()
        == expected
    )


def test_single_group_sampling_returns_same_rows_without_sort(spark, capsys):
    df = spark.range(5000, numPartitions=3).selectExpr("'only' AS name", "id AS row_id")
    sample_df = sample_per_group(df, ["name"], "row_id", 20, 42, one_group=True)
    sample_df.explain()
    assert "Sort" not in capsys.readouterr().out
    expected_df = sample_per_group(df, ["name"], "row_id", 20, 42)
    assert sorted(sample_df.collect()) == sorted(expected_df.collect())
