"""Tests for transfer matrix sampling and the shuffle that uses it to assign shards."""

from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow.parquet as pq
import pytest

from heliofit.llm import sharding
from heliofit.llm.sharding import (
    assign_shards,
    sample_transfer_matrix,
    sample_shuffle_stages,
    write_shards,
)
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    add_conflicting_columns,
)


def expected_shard_slots(n_rows, n_shards):
    return sorted((i % n_shards, i // n_shards) for i in range(n_rows))


@pytest.mark.parametrize("scale", [1, 10**10])
def test_transfer_matrix_has_exact_marginals_and_hypergeometric_cells(scale):
    sent = scale * np.array([30, 0, 50, 20])
    received = scale * np.array([40, 35, 25])
    rng = np.random.default_rng(0)
    samples = np.array(
        [sample_transfer_matrix(sent, received, rng) for _ in range(1500)]
    )

    assert (samples.sum(axis=2) == sent).all() and (
        samples.sum(axis=1) == received
    ).all()
    total = 100.0 * scale
    mean = np.outer(sent, received / total)
    variance = mean * np.outer(total - sent, 1 - received / total) / (total - 1)
    assert (
        np.abs(samples.mean(axis=0) - mean) <= 4 * np.sqrt(variance / len(samples))
    ).all()
    np.testing.assert_allclose(samples.var(axis=0), variance, rtol=0.15)


def test_multi_stage_shuffle_is_uniform():
    sent = np.array([3, 0, 2])
    received = np.array([1, 2, 0, 1, 1])
    rng = np.random.default_rng(0)

    def simulate_shuffle():
        tasks = np.repeat(np.arange(len(sent)), sent)
        for matrix, first_receivers, stride, _ in sample_shuffle_stages(
            sent, received, 2, rng
        ):
            senders = tasks.copy()
            for sender, counts in enumerate(matrix):
                columns = rng.permutation(np.repeat([0, 1], counts))
                tasks[senders == sender] = first_receivers[sender] + stride * columns
        return tuple(tasks)

    outcomes = Counter(simulate_shuffle() for _ in range(3000))
    assert set(outcomes) == set(permutations([0, 1, 1, 3, 4]))
    assert 30 < sum((count - 50) ** 2 / 50 for count in outcomes.values()) < 100


def test_task_and_matrix_sizes_are_bounded_for_twenty_billion_rows():
    n_tasks, n_stages = sharding._plan_layout(20 * 10**9, 1 << 22)
    assert n_stages == 2 and 20 * 10**9 / n_tasks < 10**6 and n_tasks**1.5 <= 1 << 22


@pytest.mark.parametrize(("max_cells", "n_stages"), [(1 << 22, 1), (100, 2), (64, 3)])
def test_shard_and_slot_are_independent_of_doc_id(
    spark, monkeypatch, max_cells, n_stages
):
    monkeypatch.setattr(sharding, "ROWS_PER_TASK", 1000)
    monkeypatch.setattr(sharding, "TASK_GROWTH", 1)
    rows = assign_shards(
        spark.range(20_003).toDF("doc_id"), 7, max_cells=max_cells
    ).toPandas()

    assert sharding._plan_layout(20_003, max_cells) == (21, n_stages)
    assert sorted(zip(rows.shard, rows.slot)) == expected_shard_slots(20_003, 7)
    for bucket in (rows.shard, rows.slot * 7 // 2858, rows.slot % 7):
        counts = np.bincount(7 * (rows.doc_id * 7 // 20_003) + bucket)
        chi_squared = np.sum((counts - counts.mean()) ** 2) / counts.mean()
        assert 12 < chi_squared < 75


def test_shuffle_depends_on_seed_not_partitioning(odd_docs):
    def collect_assignments(docs, seed):
        sharded_df = assign_shards(add_conflicting_columns(docs), 4, seed)
        return sort_rows(
            sharded_df.select(*odd_docs.columns, "content", "shard", "slot").collect()
        )

    baseline = collect_assignments(odd_docs, 1)
    assert (
        collect_assignments(odd_docs.repartition(5), 1)
        == baseline
        != collect_assignments(odd_docs, 2)
    )
    assert [row[:5] for row in baseline] == sort_rows(
        (*row, "given") for row in make_edge_case_rows()
    )
    assert sorted(row[5:] for row in baseline) == expected_shard_slots(len(baseline), 4)


def test_duplicate_rows_do_not_skew_partitions(spark, monkeypatch):
    monkeypatch.setattr(sharding, "ROWS_PER_TASK", 50)
    docs = documents(spark, [(None, "same")] * 1000)
    assert sharding._assign_partitions(docs, 20)[1].max() < 100
    assert sorted(
        assign_shards(docs, 3).select("shard", "slot").collect()
    ) == expected_shard_slots(1000, 3)


def test_fewer_rows_than_shards_leaves_trailing_shards_empty(spark):
    sharded_df = assign_shards(documents(spark, [(1, "a"), (2, "b")]), 5)
    assert sorted(sharded_df.select("shard", "slot").collect()) == [(0, 0), (1, 0)]


def test_written_shards_read_back_in_slot_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sharding, "ROWS_PER_TASK", 100)
    write_shards(spark.range(600).toDF("doc_id"), str(tmp_path / "shards"), 2)
    for shard in range(2):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert (len(files), slots) == (3, list(range(300)))
