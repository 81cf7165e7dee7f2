"""Tests for vantage-point trees and sharded nearest-neighbour search against brute force."""

import numpy as np
import pytest
from pyspark.sql.functions import lit, spark_partition_id

from heliofit.llm import neighbours
from heliofit.llm.neighbours import build_index, recall, search
from heliofit.llm.queries import PRUNING_FACTOR
from heliofit.llm.vantage_tree import VantageTree, euclidean
from heliofit.sources.tables import create_local_df

SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_knn(vectors, query_id, k):
    distances = euclidean(vectors, vectors[query_id])
    ids = [i for i in np.argsort(distances, kind="stable") if i != query_id][:k]
    return ids, distances[ids]


def run_neighbour_search(vectors, factor):
    ids = np.arange(len(vectors))
    matches = VantageTree.build(ids, vectors).search(
        ids[::50], vectors[::50], 10, factor
    )
    true_ids, true_distances = zip(
        *(brute_force_knn(vectors, i, 10) for i in ids[::50])
    )
    return matches, np.array(true_ids), np.array(true_distances)


@pytest.mark.parametrize(
    "kind", ["scattered", "grid with ties", "all equal", "far from zero"]
)
def test_search_is_exact_with_pruning_factor_one(kind):
    random_vectors = np.random.default_rng(0).normal(size=(5000, 3))
    vectors = {
        "scattered": random_vectors,
        "grid with ties": np.round(random_vectors, 1),
        "all equal": np.ones_like(random_vectors),
        "far from zero": 1e6 + random_vectors / 1000,
    }[kind]
    matches, true_ids, true_distances = run_neighbour_search(vectors, 1.0)
    assert (matches.ids == true_ids).all() and (
        matches.distances == true_distances
    ).all()


def test_higher_pruning_factor_examines_fewer_rows_within_error_bound():
    vectors = np.random.default_rng(0).normal(size=(20_000, 6))
    mean_examined = []
    for factor in (1.0, 2.0, 8.0):
        matches, _, true_distances = run_neighbour_search(vectors, factor)
        assert (matches.distances <= factor * true_distances).all()
        mean_examined.append(matches.n_examined.mean())
    assert len(vectors) / 2 > mean_examined[0] > mean_examined[1] > mean_examined[2]


def test_matches_from_previous_tree_prune_search_without_losing_neighbours():
    vectors = np.random.default_rng(0).normal(size=(40_000, 4))
    ids = np.arange(40_000)
    first_tree, second_tree = (
        VantageTree.build(part, vectors[part]) for part in np.split(ids, [36_000])
    )
    search_args = ids[::500], vectors[::500], 10, 1.0

    matches = first_tree.search(*search_args)
    examined_before = matches.n_examined.sum()
    second_tree.search(*search_args, matches)

    assert matches.ids.tolist() == [
        brute_force_knn(vectors, i, 10)[0] for i in ids[::500]
    ]
    assert (
        matches.n_examined.sum() - examined_before
        < 0.75 * second_tree.search(*search_args).n_examined.sum()
    )


@pytest.mark.parametrize("length", [4, 64])
def test_sharded_search_is_exact_by_default_and_has_high_recall_when_approximate(
    spark, monkeypatch, length
):
    monkeypatch.setattr(neighbours, "SHARD_VALUES", 1500 * length)
    monkeypatch.setattr(neighbours, "BLOCK_VALUES", 50 * length)
    vectors = np.random.default_rng(1).normal(size=(4000, length))
    df = create_local_df(spark, enumerate(vectors.tolist()), SCHEMA)
    index = build_index(df)
    queries_df = df.filter("vec_id % 50 = 0")

    exact_df = search(index, queries_df)

    assert index.trees.count() == 3
    assert sorted(exact_df.collect()) == [
        (query_id, rank, *match)
        for query_id in range(0, 4000, 50)
        for rank, match in enumerate(zip(*brute_force_knn(vectors, query_id, 10)), 1)
    ]
    assert recall(search(index, queries_df, factor=PRUNING_FACTOR), exact_df) >= 0.9


def test_multiple_float32_trees_per_partition_return_float64_distances(
    spark, monkeypatch, any_size
):
    overrides = {
        "SHARD_VALUES": 1000,
        "BLOCK_VALUES": 600,
        "SWEEP_VALUES": 20,
        "MIN_GROVES": 2,
    }
    for name, value in overrides.items():
        monkeypatch.setattr(neighbours, name, value)
    vectors = (1000 + np.random.default_rng(2).normal(size=(2000, 3))).astype(
        np.float32
    )
    df = create_local_df(
        spark, enumerate(vectors.tolist()), "vec_id bigint, embedding array<float>"
    )
    index = build_index(df)

    matches_df = search(index, df.filter("vec_id % 50 = 0"))

    partition_counts = index.trees.groupBy(spark_partition_id()).count().collect()
    assert sorted(row["count"] for row in partition_counts) == [3, 4]
    assert sorted(matches_df.collect()) == [
        (query_id, rank, *match)
        for query_id in range(0, 2000, 50)
        for rank, match in enumerate(
            zip(*brute_force_knn(vectors.astype(float), query_id, 10)), 1
        )
    ]


def test_search_handles_invalid_duplicate_and_mixed_dimension_vectors(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (3, [1.0, 2.0]),
        (2, [1.0, -2.0]),
        (4, [5.0]),
    ]
    invalid_vectors = [
        [],
        [0.0, -0.0],
        [None, 1.0],
        [np.nan, 1.0],
        [-np.inf, 1.0],
        None,
    ]
    df = create_local_df(
        spark, [*valid_rows, (None, [1.0, 1.0]), *enumerate(invalid_vectors, 5)], SCHEMA
    )
    df = df.withColumns(
        dict.fromkeys(["shard", "length", "rank", "distance"], lit("given"))
    )
    assert sorted(search(build_index(df), df).collect()) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (2, 1, 1, 2.0),
        (2, 2, 3, 4.0),
        (3, 1, 1, 2.0),
        (3, 2, 2, 4.0),
    ]
