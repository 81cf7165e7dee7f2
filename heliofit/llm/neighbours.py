"""Euclidean k-nearest-neighbour search using one vantage-point tree per shard.

Rows are hash-partitioned into shards of bounded size, and each shard's tree is serialised as one
row. The ``grove`` column assigns trees to checkpointed partitions. Trees are not shuffled again;
queries are sent to them one size-bounded block at a time. Each task keeps a running top-k per query
across its trees, so later trees are pruned more aggressively and only one result list per partition
has to be merged. Disk usage therefore doesn't grow with the number of blocks.

Input tables have an integer ``vec_id`` and an ``embedding``. A row is skipped if its id is null, or
if its vector is null, empty, all zeros, or has a null or non-finite component. Rows are
deduplicated, only vectors of the same dimension are compared, and other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    exists,
    forall,
    lit,
    pmod,
    row_number,
    size,
    xxhash64,
)

from heliofit.llm.batches import from_blob, to_blob
from heliofit.llm.frames import checkpoint_and_free_shuffles
from heliofit.llm.vantage_tree import VantageTree
from heliofit.operators.joins import join_lookup

# Sizes in values of up to 8 bytes: vector components per shard, components plus matches per block.
SHARD_VALUES = 1 << 20
BLOCK_VALUES = 1 << 22
# A block's queries search a tree in chunks of this many values, which bounds the pairs per leaf.
SWEEP_VALUES = 1 << 15
# Trees share partitions above this count. It is fixed so that results don't depend on cluster size.
MIN_GROVES = 64
TREES_PER_TASK = 32


class VectorIndex(NamedTuple):
    """Checkpointed ``trees``, with one serialised ``tree`` per ``shard`` and vector ``length``."""

    trees: DataFrame
    n_shards: int


def build_index(rows: DataFrame) -> VectorIndex:
    """Index all valid rows. Identical vectors are distributed across shards by their ids."""

    def build_tree(shard: pa.Table) -> pa.Table:
        tree = to_blob(VantageTree.build(*_as_matrix(shard)))
        return shard.select(["shard", "length"])[:1].append_column("tree", [[tree]])

    sharded, n_shards = _hash_partition(
        _filter_valid_vectors(rows), "shard", SHARD_VALUES
    )
    n_partitions = max(min(n_shards, MIN_GROVES), math.ceil(n_shards / TREES_PER_TASK))
    trees = (
        sharded.withColumn("grove", col("shard") % n_partitions)
        .repartitionById(n_partitions, "grove")
        .groupBy("grove", "shard", "length")
        .applyInArrow(build_tree, "shard int, length int, tree binary")
    )
    return VectorIndex(checkpoint_and_free_shuffles(trees), n_shards)


def search(
    index: VectorIndex, queries: DataFrame, k: int = 10, factor: float = 1.0
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``distance`` for each query's top k.

    Rows with the query's own id are excluded, and ties are broken by the smaller id. A query with
    fewer than ``k`` candidates returns all of them, and one with none returns no rows. If an id has
    several vectors, each is searched separately. Distances are exact, in double precision. The
    result is empty if either input is empty.

    Args:
        factor: the approximation factor for pruning. 1 gives an exact search. Larger values visit
            fewer nodes, and each distance is at most ``factor`` times the true one at that rank.
    """
    if k < 1 or factor < 1:
        raise ValueError(f"k and factor must be at least 1, not {k} and {factor}")

    def serialise_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("identity")
        blob = to_blob([block["identity"].to_numpy(), *_as_matrix(block)])
        return pa.table({"length": block["length"][:1], "queries": [blob]})

    def search_block(block: DataFrame) -> DataFrame:
        blobs = block.groupBy("length").applyInArrow(
            serialise_block, "length int, queries binary"
        )
        matches = join_lookup(index.trees, blobs, ["length"]).mapInArrow(
            partial(_search_trees, k=k, factor=factor),
            "query_id bigint, identity bigint, vec_id bigint, distance double",
        )
        rank_window = Window.partitionBy("query_id", "identity").orderBy(
            "distance", "vec_id"
        )
        ranked = matches.withColumn("rank", row_number().over(rank_window))
        top_k = ranked.filter(col("rank") <= k)
        return checkpoint_and_free_shuffles(
            top_k.select("query_id", "rank", "vec_id", "distance")
        )

    query_blocks, n_blocks = _hash_partition(
        checkpoint_and_free_shuffles(_filter_valid_vectors(queries)),
        "block",
        BLOCK_VALUES,
        row_values=2 * k,
    )
    results = (
        search_block(query_blocks.filter(col("block") == block))
        for block in range(n_blocks)
    )
    return reduce(DataFrame.union, results)


def recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` matches found in ``approximate``, or 1 if there are none."""
    join_keys = ["query_id", "vec_id"]
    hits = approximate.select(*join_keys, lit(1).alias("hit")).distinct()
    hit_rate = (
        exact.join(hits, join_keys, "left").agg(avg(coalesce("hit", lit(0)))).first()[0]
    )
    return 1.0 if hit_rate is None else hit_rate


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    """Return the valid rows. Single precision is preserved to halve shuffle and storage size."""
    is_float32 = rows.select("embedding").dtypes[0][1] == "array<float>"
    vector = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    is_valid = (
        col("vec_id").isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    )
    return rows.filter(is_valid).select(
        col("vec_id").cast("long"), vector.alias("embedding")
    )


def _hash_partition(
    vectors: DataFrame, part: str, values_per_partition: int, row_values: int = 0
) -> tuple[DataFrame, int]:
    """Return the distinct rows hashed into partitions of bounded size, and the partition count.

    Args:
        row_values: per-row overhead, in values, on top of the vector's components.
    """
    n_values = vectors.agg(F.sum(size("embedding") + row_values)).first()[0]
    n_partitions = (n_values or 0) // values_per_partition + 1
    row_hash = xxhash64("vec_id", "embedding")
    partitioned = vectors.distinct().select(
        "*",
        row_hash.alias("identity"),
        size("embedding").alias("length"),
        pmod(row_hash, n_partitions).cast("int").alias(part),
    )
    return partitioned, n_partitions


def _search_trees(
    batches: Iterator[pa.RecordBatch], k: int, factor: float
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top k over a task's trees, which share one query blob per dimension."""
    blocks, top_k = {}, {}
    for batch in batches:
        for row, length in enumerate(batch["length"].to_pylist()):
            if length not in blocks:
                blocks[length] = tuple(from_blob(batch["queries"][row].as_py()))
            _, ids, vectors = blocks[length]
            tree = VantageTree(*from_blob(batch["tree"][row].as_py()))
            chunk_size = math.ceil(SWEEP_VALUES / length)
            for start in range(0, len(ids), chunk_size):
                chunk = slice(start, start + chunk_size)
                previous = top_k.get((length, start))
                top_k[length, start] = tree.search(
                    ids[chunk], vectors[chunk], k, factor, previous
                )

    for (length, start), matches in top_k.items():
        row_hashes, ids, _ = blocks[length]
        valid = np.nonzero(~np.isnan(matches.distances))
        query_idx = start + valid[0]
        columns = [
            ids[query_idx],
            row_hashes[query_idx],
            matches.ids[valid],
            matches.distances[valid],
        ]
        yield pa.record_batch(columns, ["query_id", "identity", "vec_id", "distance"])


def _as_matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    values = rows["embedding"].combine_chunks().flatten().to_numpy()
    return rows["vec_id"].to_numpy(), values.reshape(len(rows), -1)
