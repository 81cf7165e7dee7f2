"""Uniformly shuffle rows into shards of exact sizes, using only DataFrame functions.

Under a uniform permutation, the row counts sent from each partition to each shard follow a
multivariate hypergeometric distribution (Gustedt, "Efficient sampling of random permutations",
2008). This small transfer matrix is sampled first. Each partition then permutes its rows and
distributes them according to its row of the matrix, and each receiver permutes its input. Since all
counts are known in advance, assigning slots needs no global sort or numbering pass.

A shard too large for one task is split into segments, each with its own matrix column. If there
are too many tasks for one matrix, the shuffle runs in stages: the first routes rows to ranges of
segments, and the next redistributes them within each range, which preserves uniformity.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    xxhash64,
)

from heliofit.functions.sql import quoted
from heliofit.llm.frames import constant, count_at_most, unpack_row, row_struct
from heliofit.session import checkpoint

ROWS_PER_TASK = 100_000
# Tasks may grow to this multiple of ROWS_PER_TASK before another shuffle stage is added.
TASK_GROWTH = 10
MIN_PARTITIONS = 16
# NumPy's hypergeometric sampler requires a population below this limit.
MAX_DIRECT_SAMPLE = 10**9


class ShuffleStage(NamedTuple):
    """The transfer matrix of one shuffle stage, and the mapping from its columns to receivers.

    A sender's column c is routed to task ``first_receivers[sender] + c * stride``.
    """

    matrix: np.ndarray
    first_receivers: np.ndarray
    stride: int
    n_receivers: int


def assign_shards(
    docs: DataFrame, n_shards: int, seed: int = 0, max_cells: int = 1 << 22
) -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous zero-based position within the shard.

    Shard sizes differ by at most one row, with larger shards first; with too few rows, the last
    shards are empty. Every row gets a unique slot regardless of its text, including duplicates and
    rows with null ids. The same rows and seed give the same result under any input partitioning,
    unless the ids are so skewed that rows must be partitioned by their physical position. Existing
    output columns are replaced, and empty input gives empty output. The input is counted first, so
    it must not change between actions.

    Args:
        max_cells: approximate size limit of each stage's matrix, which is embedded in the query
            plan. By default, one stage handles two billion rows and two handle 26 billion.
    """
    if n_shards < 1:
        raise ValueError(f"There must be at least one shard, not {n_shards}")
    n_tasks, n_stages = _plan_layout(docs.count(), max_cells)
    segments_per_shard = max(1, math.ceil(n_tasks / n_shards))
    fan_out = math.ceil((n_shards * segments_per_shard) ** (1 / n_stages))
    partitioned, sender_sizes = _assign_partitions(
        docs, max(MIN_PARTITIONS, min(n_tasks, max_cells // fan_out))
    )

    receiver_sizes = np.array(
        [
            _split_evenly(size, segments_per_shard)
            for size in _split_evenly(sender_sizes.sum(), n_shards)
        ]
    )
    stages = sample_shuffle_stages(
        sender_sizes, receiver_sizes.ravel(), fan_out, np.random.default_rng(seed)
    )
    slot_offsets = constant(
        (receiver_sizes.cumsum(axis=1) - receiver_sizes).ravel().tolist(),
        "array<bigint>",
    )

    # Rows are first indexed in content-hash order, so that a retried task produces the same
    # permutation and duplicate rows still get different random positions.
    def random_sort_keys(salt: str) -> list[Column | str]:
        return [
            xxhash64(lit(f"{salt} {seed}"), "partition", "index"),
            "partition",
            "index",
        ]

    task_col = "partition"
    shuffled = partitioned.repartitionById(len(sender_sizes), task_col).withColumn(
        "index", _place(task_col, ["content"])
    )
    for stage_index, stage in enumerate(stages):
        end_offsets = constant(
            stage.matrix.cumsum(axis=1).tolist(), "array<array<int>>"
        )[col(task_col)]
        first_receiver = constant(stage.first_receivers.tolist(), "array<int>")[
            col(task_col)
        ]
        receiver = first_receiver + stage.stride * count_at_most(
            end_offsets, fan_out, col("place")
        )
        shuffled = shuffled.withColumn(
            "place", _place(task_col, random_sort_keys(f"send {stage_index}"))
        )
        task_col = "receiver"
        shuffled = shuffled.withColumn(task_col, receiver).repartitionById(
            stage.n_receivers, task_col
        )

    shard = floor(col(task_col) / segments_per_shard).cast("int")
    slot = slot_offsets[col(task_col)] + _place(task_col, random_sort_keys("receive"))
    return unpack_row(shuffled.select("row", shard.alias("shard"), slot.alias("slot")))


def write_shards(docs: DataFrame, location: str, n_shards: int, seed: int = 0) -> None:
    """Write a new Parquet directory partitioned by shard, with files and rows in slot order."""
    shuffled = assign_shards(docs, n_shards, seed).sortWithinPartitions("shard", "slot")
    shuffled.write.partitionBy("shard").parquet(location)


def sample_shuffle_stages(
    sender_sizes: np.ndarray,
    receiver_sizes: np.ndarray,
    fan_out: int,
    rng: np.random.Generator,
) -> Iterator[ShuffleStage]:
    """Yield shuffle stages that leave task i with ``receiver_sizes[i]`` rows.

    Each stage splits every range of segments into ``fan_out`` subranges, so each task sends to
    ``fan_out`` receivers. A range has one task per segment, which keeps task sizes roughly constant.
    """
    stride = 1
    while stride * fan_out < len(receiver_sizes):
        stride *= fan_out
    segment_sizes, task_sizes = (
        np.pad(receiver_sizes, (0, stride * fan_out - len(receiver_sizes))),
        sender_sizes[None],
    )
    while True:
        range_sizes = segment_sizes.reshape(len(task_sizes), fan_out, stride).sum(
            axis=2
        )
        matrix = np.vstack(
            [
                sample_transfer_matrix(*margins, rng)
                for margins in zip(task_sizes, range_sizes)
            ]
        )
        range_index, sender = np.indices(task_sizes.shape).reshape(2, -1)
        first_receivers = range_index * fan_out * stride + sender % stride
        yield ShuffleStage(matrix, first_receivers, stride, len(segment_sizes))
        if stride == 1:
            return
        task_sizes = np.zeros_like(segment_sizes)
        np.add.at(
            task_sizes, first_receivers[:, None] + stride * np.arange(fan_out), matrix
        )
        task_sizes, stride = task_sizes.reshape(-1, stride), stride // fan_out


def sample_transfer_matrix(
    sender_sizes: np.ndarray, receiver_sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Sample the row count for each sender-receiver pair under a uniformly random permutation."""
    matrix = np.zeros((len(sender_sizes), len(receiver_sizes)), np.int64)
    capacity = receiver_sizes.copy()
    for sender, n_rows in enumerate(sender_sizes):
        matrix[sender] = _sample_slot_counts(capacity, n_rows, rng)
        capacity -= matrix[sender]
    return matrix


def _sample_slot_counts(
    capacity: np.ndarray, n_rows: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample ``n_rows`` free slots without replacement and return the count per receiver."""
    if capacity.sum() < MAX_DIRECT_SAMPLE:
        return rng.multivariate_hypergeometric(capacity, n_rows)
    # Bernoulli sampling gives a uniform subset of about the right size. The small surplus or
    # shortfall is then corrected by sampling in the same way.
    counts = np.zeros_like(capacity)
    while shortfall := n_rows - counts.sum():
        population = capacity - counts if shortfall > 0 else counts
        counts = counts + np.sign(shortfall) * rng.binomial(
            population, abs(shortfall) / population.sum()
        )
    return counts


def _plan_layout(n_rows: int, max_cells: int) -> tuple[int, int]:
    """Return the task count and the fewest stages that allow enough tasks within ``max_cells``."""
    target_tasks = math.ceil(n_rows / ROWS_PER_TASK)
    for n_stages in range(1, max_cells.bit_length() + 1):
        max_tasks = int(max_cells ** (n_stages / (n_stages + 1)))
        if target_tasks <= TASK_GROWTH * max_tasks:
            break
    return min(target_tasks, max_tasks), n_stages


def _assign_partitions(
    docs: DataFrame, n_partitions: int
) -> tuple[DataFrame, np.ndarray]:
    """Return the rows with a ``partition`` id and ``content`` hash, and the partition sizes."""
    hash_inputs = []
    for name, data_type in docs.dtypes:
        column = col(quoted(name))
        hash_inputs += [
            column.isNull(),
            column.cast("string") if "map<" in data_type else column,
        ]

    def with_partition_id(key: Column) -> DataFrame:
        partition = pmod(xxhash64(key), n_partitions).cast("int").alias("partition")
        return docs.select(
            row_struct(), xxhash64(*hash_inputs).alias("content"), partition
        )

    def count_partition_rows(df: DataFrame) -> np.ndarray:
        counts = dict(df.groupBy("partition").count().collect())
        return np.array([counts.get(partition, 0) for partition in range(n_partitions)])

    partitioned = with_partition_id(col("doc_id"))
    partition_sizes = count_partition_rows(partitioned)
    if partition_sizes.max() > 2 * max(partition_sizes.mean(), ROWS_PER_TASK):
        partitioned = checkpoint(with_partition_id(monotonically_increasing_id()))
        partition_sizes = count_partition_rows(partitioned)
    return partitioned, partition_sizes


def _split_evenly(total: int, n_parts: int) -> np.ndarray:
    return total // n_parts + (np.arange(n_parts) < total % n_parts)


def _place(partition_col: str, order: list[Column | str]) -> Column:
    return row_number().over(Window.partitionBy(partition_col).orderBy(*order)) - 1
