"""Exact verification of similarity join candidates, without materialising the candidate pairs.

Each text is assigned to a few buckets (the ``meeting`` column), along with the posting lists that
it ``probes`` and is ``listed`` in. Two texts in a bucket are candidates if one probes a list that
contains the other. A bucket too large for one task is split into blocks, and each task processes a
tile of one or two blocks.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from heliofit.llm.components import connected_components
from heliofit.llm.frames import checkpoint_and_free_shuffles
from heliofit.llm.segments import Similarity
from heliofit.operators.joins import join_lookup, size_in_bytes
from heliofit.session import checkpoint_with_totals

BLOCK_BYTES = 2 << 20
# Overhead added to each text's size in bytes. It limits a block to about 500 texts.
ASSIGNMENT_BYTES = 4096
_ROWS_PER_BATCH = 64


def find_similar_edges(
    assignments: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return one row per similar pair, with columns ``node``, ``other`` and ``similarity``."""
    singletons = assignments.withColumns({"label": col("node"), "in_core": lit(False)})
    return _verify_candidates(
        _assign_pending_tiles(singletons), texts, similarity, spanning=False
    ).distinct()


def find_similar_components(
    assignments: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the connected components of :func:`find_similar_edges` as ``node`` and ``root``.

    Pairs that are already connected are skipped. Each block is first verified independently,
    together with the bucket's pivot (the text whose ``node`` equals ``meeting``). In a large cluster
    of near-duplicates, this connects most texts to the pivot in linear time, forming the bucket's
    core. Only texts outside the core then need to be compared with the other blocks.
    """
    block_counts = assignments.groupBy("meeting").agg(
        _n_blocks(lit(True)).alias("n_blocks")
    )
    large_buckets, (n_bytes,) = checkpoint_with_totals(
        block_counts.filter("n_blocks > 1"), size_in_bytes(block_counts)
    )
    n_blocks = coalesce("n_blocks", lit(1))
    pivot_blocks = when(col("node") == col("meeting"), sequence(lit(0), n_blocks - 1))
    diagonal_tiles = (
        join_lookup(assignments, large_buckets, ["meeting"], "left", n_bytes)
        .withColumn(
            "block", explode(pivot_blocks.otherwise(array(_block_id(n_blocks))))
        )
        .withColumns({"low": col("block"), "high": col("block"), "label": col("node")})
    )
    roots = connected_components(
        _verify_candidates(diagonal_tiles, texts, similarity).drop("similarity")
    )
    if not n_bytes:
        return roots

    core_roots = large_buckets.join(roots.toDF("meeting", "core"), "meeting", "left")
    labelled = checkpoint_and_free_shuffles(
        join_lookup(assignments, core_roots, ["meeting"])
        .join(roots, "node", "left")
        .withColumn("label", coalesce("root", "node"))
        .withColumn("in_core", col("label") == coalesce("core", "meeting"))
    )
    remaining_edges = _verify_candidates(
        _assign_pending_tiles(labelled), texts, similarity
    ).drop("similarity")
    return connected_components(roots.union(remaining_edges))


def _n_blocks(condition: Column) -> Column:
    row_bytes = least(col("n_bytes") + ASSIGNMENT_BYTES, lit(BLOCK_BYTES))
    return ceil(F.sum(when(condition, row_bytes).otherwise(0)) / BLOCK_BYTES).cast(
        "int"
    )


def _block_id(n_blocks: Column) -> Column:
    return pmod(xxhash64("node"), n_blocks).cast("int")


def _assign_pending_tiles(assignments: DataFrame) -> DataFrame:
    """Replicate texts to their tiles (``low``, ``high`` block pairs), skipping core-only tiles."""
    in_core = col("in_core")
    n_outer = col("n_outer")
    n_core = col("n_core")
    block_counts = assignments.groupBy("meeting").agg(
        _n_blocks(~in_core).alias("n_outer"), _n_blocks(in_core).alias("n_core")
    )
    block = when(in_core, n_outer + _block_id(n_core)).otherwise(_block_id(n_outer))
    n_tiles = n_outer + when(in_core, 0).otherwise(n_core)
    return (
        join_lookup(assignments, block_counts.filter(n_outer > 0), ["meeting"])
        .withColumn("block", block)
        .withColumn("partner", explode(sequence(lit(0), n_tiles - 1)))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
    )


def _verify_candidates(
    assignments: DataFrame,
    texts: DataFrame,
    similarity: Similarity,
    spanning: bool = True,
) -> DataFrame:
    tile_keys = ["meeting", "low", "high"]
    schema = pa.schema(
        {"node": pa.int64(), "other": pa.int64(), "similarity": pa.float64()}
    )

    def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for start in range(0, len(batch), _ROWS_PER_BATCH)
            for row in batch.slice(start, _ROWS_PER_BATCH).to_pylist()
        )
        edges = []
        for _, tile_rows in groupby(rows, itemgetter(*tile_keys)):
            edges += _find_tile_edges(list(tile_rows), similarity, spanning)
            if len(edges) > 10_000:
                yield pa.record_batch(list(zip(*edges)), schema)
                edges = []
        if edges:
            yield pa.record_batch(list(zip(*edges)), schema)

    return (
        assignments.select(*tile_keys, "block", "node", "label", "probes", "listed")
        .join(texts.select("node", col("text").cast("binary")), "node")
        .repartition(*tile_keys)
        .sortWithinPartitions(*tile_keys, col("node") != col("meeting"), "node")
        .mapInArrow(verify_tiles, "node bigint, other bigint, similarity double")
    )


def _find_tile_edges(
    rows: list[dict], similarity: Similarity, spanning: bool
) -> Iterator[tuple[int, int, float | None]]:
    """Yield a tile's similar pairs or, if ``spanning``, link each node to its component's minimum.

    Sets of rows are stored as integer bitmasks. Each shingle set is stored as its symmetric
    difference from the first row's, which is small for near-duplicates and preserves the symmetric
    difference between any two sets.
    """
    numerator, denominator = similarity.ratio.as_integer_ratio()
    posting_lists = defaultdict(int)
    blocks = defaultdict(int)
    components = defaultdict(int)
    sizes, deltas, base_shingles = [], [], None
    for index, row in enumerate(rows):
        shingles = similarity.exact_set(row["text"])
        base_shingles = base_shingles or shingles
        sizes.append(len(shingles))
        deltas.append(shingles ^ base_shingles)
        blocks[row["block"]] |= 1 << index
        components[row["label"]] |= 1 << index
        for key in row["listed"]:
            posting_lists[key] |= 1 << index

    nodes, labels = ([row[name] for row in rows] for name in ("node", "label"))
    visited = 0
    for index in sorted(range(len(rows)), key=sizes.__getitem__):
        row, candidates = rows[index], 0
        for key in row["probes"]:
            candidates |= posting_lists.get(key, 0)
        candidates &= visited & blocks[row["low"] + row["high"] - row["block"]]
        visited |= 1 << index
        while candidates := candidates & ~components[labels[index]]:
            other = next(_iter_set_bits(candidates))
            candidates ^= 1 << other
            delta, other_delta = deltas[index], deltas[other]
            n_different = len(delta) + len(other_delta) - 2 * len(delta & other_delta)
            n_shared = (sizes[index] + sizes[other] - n_different) // 2
            if denominator * n_shared >= numerator * (n_shared + n_different):
                if spanning:
                    _union_groups(components, labels, labels[index], labels[other])
                else:
                    yield *sorted([nodes[index], nodes[other]]), n_shared / (
                        n_shared + n_different
                    )
    for component in components.values():
        root, *others = sorted(nodes[index] for index in _iter_set_bits(component))
        yield from ((root, other, None) for other in others)


def _union_groups(components: dict[int, int], labels: list[int], *pair: int) -> None:
    smaller, larger = sorted(pair, key=lambda label: components[label].bit_count())
    for index in _iter_set_bits(components[smaller]):
        labels[index] = larger
    components[larger] |= components.pop(smaller)


def _iter_set_bits(bits: int) -> Iterator[int]:
    while bits:
        yield (bits & -bits).bit_length() - 1
        bits &= bits - 1
