"""Distributed connected components on Spark DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from heliofit.llm.frames import checkpoint_and_free_shuffles


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``node`` in an integer edge list to ``root``, the smallest id in its component.

    Roots have no output row. Alternating large-star and small-star steps (Kiveris et al.,
    "Connected components in MapReduce and beyond", 2014) converge in about log n iterations, even
    for a long chain. A node's neighbours are only aggregated to their minimum, so no adjacency
    list has to fit in a single task.
    """
    edges = pairs.select(greatest(*pairs.columns), least(*pairs.columns)).toDF(
        "node", "root"
    )
    while True:
        edges = checkpoint_and_free_shuffles(edges.filter("node != root").distinct())
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (node, is_larger)"
    )
    violation_flags = endpoints.groupBy("node").agg(
        (bool_or("is_larger") & (count("*") > 1)).alias("it_is")
    )
    return violation_flags.filter("it_is").count() == 0


def _find_min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    """Return the minimum ``root`` for each ``node``, with the node column renamed to ``join_key``.

    The result is checkpointed so that AQE can split partitions skewed by high-degree nodes in the
    subsequent join.
    """
    return checkpoint_and_free_shuffles(
        edges.groupBy("node").agg(F.min("root")).toDF(join_key, "lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    joined = edges.join(_find_min_neighbours(edges, "root"), "root", "left")
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = edges.join(_find_min_neighbours(edges, "node"), "node")
    source = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return joined.select(source.alias("node"), col("lowest").alias("root"))
