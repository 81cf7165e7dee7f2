"""Tests for size-based broadcast joins, salted joins and key lookups."""

import pytest
from pyspark.sql.functions import spark_partition_id

from heliofit.operators.joins import join_lookup, filter_by_keys, size_in_bytes
from heliofit.sources.tables import create_local_df

SKEWED_ROWS = [
    ("hot" if number % 3 else f"key {number % 30}", number) for number in range(900)
]
LOOKUP = {"hot": 1, "key 3": 2, "unused": 3}


def run_lookup_join(spark, how="inner"):
    skewed_df = create_local_df(spark, SKEWED_ROWS, "key string, number int")
    return join_lookup(
        skewed_df,
        create_local_df(spark, LOOKUP.items(), "key string, fact int"),
        ["key"],
        how,
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_matches_rows_without_duplicates(spark, any_size, how):
    expected = [
        (*row, LOOKUP.get(row[0]))
        for row in SKEWED_ROWS
        if how == "left" or row[0] in LOOKUP
    ]
    assert sorted(run_lookup_join(spark, how).collect()) == sorted(expected)


def test_salted_join_spreads_hot_key_across_partitions(spark, as_if_huge):
    partitions_df = (
        run_lookup_join(spark)
        .select("key", spark_partition_id().alias("task"))
        .toPandas()
    )
    assert (
        partitions_df[partitions_df.key == "hot"]
        .task.value_counts(normalize=True)
        .max()
        < 1 / 3
    )


def test_size_estimate_includes_variable_length_values(spark):
    df = create_local_df(
        spark, [("é" * 1000, [1] * 1000), (None, None)], "a string, b array<int>"
    )
    assert df.agg(size_in_bytes(df)).first()[0] > 10_000


def test_filter_by_keys_is_null_safe(spark, any_size):
    schema = "a int, b string"
    df = create_local_df(
        spark, [(1, "x"), (2, None), (2, "x"), (None, "x"), (9, "x")], schema
    )
    keys_df = create_local_df(
        spark, [(2, None), (None, "x"), (5, "x"), (9, "x")], schema
    )
    actual = filter_by_keys(df, keys_df, ["a", "b"]).collect()
    assert sorted(actual, key=str) == [(2, None), (9, "x"), (None, "x")]
