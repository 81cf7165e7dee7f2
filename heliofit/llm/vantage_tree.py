"""A vantage-point tree for batched nearest-neighbour search over one shard of vectors.

Each node splits its rows in half by distance from one of them, the vantage point (Yianilos, "Data
structures and algorithms for nearest neighbor search in general metric spaces", 1993). If a child's
rows lie between ``near`` and ``far`` from that point and a query lies at distance d, the triangle
inequality gives max(near - d, d - far) as a lower bound on their distance from the query.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

LEAF_ROWS = 128
# Relative tolerance subtracted from lower bounds, so that rounding errors never prune a tied row.
_DISTANCE_TOLERANCE = 1e-12


class Matches(NamedTuple):
    """Neighbour distances and ids per query, nearest first, and the number of rows examined."""

    distances: np.ndarray
    ids: np.ndarray
    n_examined: np.ndarray

    @classmethod
    def none(cls, n_queries: int, k: int) -> Matches:
        """Allocate an empty result for ``k`` matches per query."""
        shape = n_queries, k
        return cls(
            np.full(shape, np.nan), np.zeros(shape, np.int64), np.zeros(n_queries, int)
        )


class VantageTree(NamedTuple):
    """A complete binary tree. Node 1 is the root, and node k has children 2k and 2k + 1.

    Attributes:
        ids, vectors: the rows, ordered so that each node covers the slice ``start`` to ``end``.
            Vectors keep their input precision; distances are computed in double precision.
        vantage: the vantage point of each internal node.
        near, far: each node's minimum and maximum distance from its parent's vantage point.
    """

    ids: np.ndarray
    vectors: np.ndarray
    vantage: np.ndarray
    start: np.ndarray
    end: np.ndarray
    near: np.ndarray
    far: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray) -> VantageTree:
        """Build the tree, splitting by distance rank so it stays balanced even with duplicates."""
        n_leaves = 1 << ((len(ids) - 1) // LEAF_ROWS).bit_length()
        vantage = np.zeros((n_leaves, vectors.shape[1]))
        start, end = np.zeros((2, 2 * n_leaves), np.int64)
        near, far = np.zeros((2, 2 * n_leaves))
        order, end[1] = np.argsort(ids, kind="stable"), len(ids)
        for node in range(1, n_leaves):
            rows = order[start[node] : end[node]]
            # The row farthest from the parent's vantage point is on the boundary and splits best.
            vantage[node] = vectors[rows[-1]]
            distances = euclidean(vectors[rows], vantage[node])
            distance_order = np.argsort(distances, kind="stable")
            mid = len(rows) // 2
            rows[:], distances = rows[distance_order], distances[distance_order]
            for child, lo, hi in ((2 * node, 0, mid), (2 * node + 1, mid, len(rows))):
                start[child], end[child] = start[node] + lo, start[node] + hi
                near[child], far[child] = distances[lo], distances[hi - 1]
        return cls(ids[order], vectors[order], vantage, start, end, near, far)

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        factor: float,
        matches: Matches | None = None,
    ) -> Matches:
        """Find each query's ``k`` nearest neighbours, excluding rows with the query's own id.

        Unfilled matches have distance NaN. A node is pruned if ``factor`` times its lower bound
        exceeds the current k-th distance.

        Args:
            matches: results from other trees, used for pruning and updated in place.
        """
        queries, n_leaves = queries.astype(np.float64), len(self.vantage)
        matches = matches or Matches.none(len(queries), k)
        initial_leaves = np.zeros(len(queries), np.int64)

        def search_initial_leaves(node: int, query_indices: np.ndarray) -> None:
            """Search the leaf each query falls into, to get a good initial k-th distance."""
            if node >= n_leaves:
                initial_leaves[query_indices] = node
                self._examine(node, query_indices, query_ids, queries, matches)
            elif len(query_indices):
                inside = (
                    euclidean(queries[query_indices], self.vantage[node])
                    <= self.far[2 * node]
                )
                search_initial_leaves(2 * node, query_indices[inside])
                search_initial_leaves(2 * node + 1, query_indices[~inside])

        def search_remaining_leaves(
            node: int, query_indices: np.ndarray, lower_bounds: np.ndarray
        ) -> None:
            should_visit = ~(
                factor * lower_bounds > matches.distances[query_indices, -1]
            ) & (initial_leaves[query_indices] != node)
            query_indices = query_indices[should_visit]
            lower_bounds = lower_bounds[should_visit]
            if node >= n_leaves:
                self._examine(node, query_indices, query_ids, queries, matches)
            elif len(query_indices):
                distances = euclidean(queries[query_indices], self.vantage[node])
                for child in (2 * node, 2 * node + 1):
                    child_bounds = np.maximum(
                        self.near[child] - distances, distances - self.far[child]
                    )
                    child_bounds -= _DISTANCE_TOLERANCE * (distances + self.far[child])
                    search_remaining_leaves(
                        child, query_indices, np.fmax(lower_bounds, child_bounds)
                    )

        search_initial_leaves(1, np.arange(len(queries)))
        search_remaining_leaves(1, np.arange(len(queries)), np.zeros(len(queries)))
        return matches

    def _examine(
        self,
        leaf: int,
        query_indices: np.ndarray,
        query_ids: np.ndarray,
        queries: np.ndarray,
        matches: Matches,
    ) -> None:
        """Prefilter a leaf with one matrix product, then update matches using exact distances."""
        rows = slice(self.start[leaf], self.end[leaf])
        row_ids = self.ids[rows]
        vectors = self.vectors[rows].astype(float)
        query_vectors = queries[query_indices]
        matches.n_examined[query_indices] += len(row_ids)
        squared_norm_sums = np.square(query_vectors).sum(axis=1)[:, None] + np.square(
            vectors
        ).sum(axis=1)
        too_far = (
            1 - _DISTANCE_TOLERANCE
        ) * squared_norm_sums - 2 * query_vectors @ vectors.T > matches.distances[
            query_indices, -1:
        ] ** 2
        is_candidate = ~too_far & (query_ids[query_indices, None] != row_ids)

        has_candidates = is_candidate.any(axis=1)
        query_indices, (query, row) = query_indices[has_candidates], np.nonzero(
            is_candidate[has_candidates]
        )
        exact_distances = np.full((len(query_indices), len(row_ids)), np.nan)
        exact_distances[query, row] = euclidean(
            queries[query_indices[query]], vectors[row]
        )
        distances = np.hstack([matches.distances[query_indices], exact_distances])
        all_ids = np.hstack(
            [
                matches.ids[query_indices],
                np.broadcast_to(row_ids, exact_distances.shape),
            ]
        )
        top_k = np.lexsort([all_ids, distances])[:, : matches.ids.shape[1]]
        matches.distances[query_indices] = np.take_along_axis(distances, top_k, axis=1)
        matches.ids[query_indices] = np.take_along_axis(all_ids, top_k, axis=1)


def euclidean(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Compute row-wise Euclidean distances from differences, accurate even for very close vectors."""
    return np.sqrt(np.square(vectors - others).sum(axis=1))
