"""Level-wise, histogram-based split finding for regression trees.

As in Spark ML, each node uses the split that most reduces squared error among its sampled columns.
Only the smaller child is aggregated; its sibling is derived by histogram subtraction.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from heliofit.models.binned import SUMS_PER_SCAN, BinnedRows
from heliofit.models.leaves import NodeTotals
from heliofit.models.model import ROOT, Node, Tree
from heliofit.models.settings import Settings


class _PendingNode(NamedTuple):
    node_no: int
    parent_sums: np.ndarray | None


class GrowingTree:
    """Builds ``tree`` until :meth:`wanted` returns no nodes. Leaf values are mean residuals."""

    def __init__(self, rows: BinnedRows, settings: Settings, seed: Sequence[int]):
        self.tree: Tree = {ROOT: Node(None, 0.0, 0.0)}
        self._features = list(rows.columns)
        self._thresholds = rows.thresholds
        self._settings, self._seed = settings, seed
        self._at_once = max(1, SUMS_PER_SCAN // (len(rows.columns) * rows.n_bins))
        self._waiting = [_PendingNode(ROOT, None)]
        # Minimum regularised gain on the path from the root to each split.
        self._least_gain: dict[int, float] = {}

    def wanted(self) -> list[int]:
        """Return the nodes to aggregate next. LIFO order keeps the backlog small in wide trees."""
        return [pending.node_no for pending in self._waiting[-self._at_once :]]

    def grow(self, sums: np.ndarray) -> None:
        """Split the :meth:`wanted` nodes and their siblings, given sums by column, node and bin."""
        batch, self._waiting = (
            self._waiting[-self._at_once :],
            self._waiting[: -self._at_once],
        )
        for (node_no, parent_sums), node_sums in zip(batch, sums.swapaxes(0, 1)):
            self._split(node_no, node_sums)
            if parent_sums is not None:
                self._split(node_no ^ 1, parent_sums - node_sums)
        if self._settings.limits_leaves:
            self._drop_hopeless()

    def _split(self, node_no: int, sums: np.ndarray) -> None:
        settings, total = self._settings, sums[0].sum()
        self.tree[node_no] = _make_leaf(total)
        n_sampled = math.ceil(settings.column_share * len(sums))
        shuffled_cols = np.random.default_rng([node_no, *self._seed]).permutation(
            len(sums)
        )
        sampled_cols = np.sort(shuffled_cols[:n_sampled])
        left = sums[sampled_cols, :-1].cumsum(axis=1)
        right = total - left
        valid = np.minimum(left.real, right.real) >= max(settings.min_leaf_rows, 1)
        numerator = (left.imag * right.real - right.imag * left.real) ** 2
        gains = np.divide(
            numerator, left.real * right.real, out=np.zeros(left.shape), where=valid
        )
        best_idx = np.unravel_index(gains.argmax(), gains.shape)
        if gains[best_idx] <= 0 or settings.max_depth == 0:
            return

        column = sampled_cols[best_idx[0]]
        children = (left[best_idx], right[best_idx])
        threshold = float(self._thresholds[column, best_idx[1]])
        self.tree[node_no] = Node(self._features[column], threshold, 0.0)
        self.tree[2 * node_no], self.tree[2 * node_no + 1] = map(_make_leaf, children)
        scores = [
            NodeTotals(s.real, s.imag).error_removed(settings)
            for s in (*children, total)
        ]
        gain = scores[0] + scores[1] - scores[2]
        self._least_gain[node_no] = min(
            gain, self._least_gain.get(node_no // 2, math.inf)
        )
        if node_no.bit_length() < settings.max_depth:
            self._waiting.append(
                _PendingNode(
                    2 * node_no + int(children[1].real < children[0].real), sums
                )
            )

    def _drop_hopeless(self) -> None:
        """Stop expanding splits that will be pruned because higher-gain ones use up the leaves."""
        max_splits = self._settings.max_leaves - 1
        top_gains = heapq.nlargest(max_splits, self._least_gain.values())
        if 0 < max_splits == len(top_gains) and top_gains[-1] > self._settings.min_gain:
            self._waiting = [
                pending
                for pending in self._waiting
                if self._least_gain[pending.node_no // 2] >= top_gains[-1]
            ]


def _make_leaf(total: complex) -> Node:
    return Node(None, 0.0, float(total.imag / max(total.real, 1)))
