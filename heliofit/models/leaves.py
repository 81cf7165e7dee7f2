"""Leaf value refitting for boosted trees with fixed splits.

Each tree's new values depend on those of all earlier trees, so a naive refit takes one scan per
tree. However, a leaf's residual sum changes only by the earlier leaves' values, each weighted by
the number of rows that reach both leaves. One scan computes these co-occurrence counts for a whole
block of trees, and the block's exact values are then derived from the counts, tree by tree.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, isnotnull

from heliofit.functions.sql import number, with_columns
from heliofit.functions.trees import FlatTree, find_leaf_indices, sum_trees, to_numpy
from heliofit.models.model import ROOT, Model, Tree
from heliofit.models.predict import TreePacker, prediction
from heliofit.models.settings import Settings
from heliofit.schema import LABEL
from heliofit.session import checkpoint

# A block's memory use is quadratic in its leaf count, and its compute cost in its tree count.
BLOCK_LEAVES = 512
BLOCK_TREES = 34
# Each scan re-evaluates the trees already refitted. Checkpoint residuals after this many.
TREES_PER_CHECKPOINT = 200


class NodeTotals(NamedTuple):
    """Row count and residual sum (label minus current prediction) of the rows reaching a node."""

    n_rows: float
    residual: float

    def best_value(self, settings: Settings) -> float:
        """Return the node value that minimises squared error under the L1 and L2 penalties."""
        excess = max(abs(self.residual) - settings.l1, 0.0)
        return (
            math.copysign(excess, self.residual) / (self.n_rows + settings.l2)
            if excess
            else 0.0
        )

    def error_removed(self, settings: Settings) -> float:
        """Return the reduction in penalised squared error achieved by :meth:`best_value`."""
        return self.best_value(settings) ** 2 * (self.n_rows + settings.l2)


# Maps (tree number, tree, terminal node totals) to a tree with new values. It may prune splits.
LeafRule = Callable[[int, Tree, dict[int, NodeTotals]], Tree]


@dataclass
class Refit:
    """State of one model's refit on the rows that match a SQL ``condition``.

    Accumulates the refitted ``trees``, their terminal node ``totals`` and the RMSE after each tree
    (``rmse_after``), all keyed by tree number.
    """

    model: Model
    rule: LeafRule
    condition: str = "true"
    trees: dict[int, Tree] = field(default_factory=dict)
    totals: dict[int, dict[int, NodeTotals]] = field(default_factory=dict)
    rmse_after: dict[int, float] = field(default_factory=dict)

    @property
    def result(self) -> Model:
        """The model with the trees refitted so far."""
        return replace(self.model, trees=self.trees)


class _PackedTree(NamedTuple):
    tree_no: int
    tree: FlatTree
    ends: list[int]


def refit_leaves(
    rows: DataFrame, columns: Mapping[str, str], model: Model, name: str
) -> Refit:
    """Refit a model's leaves on materialised, labelled rows, keeping its splits and renaming it."""
    settings = model.settings
    if settings is None:
        raise ValueError(
            f"The model {model.name!r} has no training settings to refresh it with"
        )

    def update_leaf_values(_: int, tree: Tree, totals: dict[int, NodeTotals]) -> Tree:
        rate = settings.learning_rate
        values = {
            node_no: rate * stats.best_value(settings)
            for node_no, stats in totals.items()
        }
        return {
            no: node._replace(value=values.get(no, 0.0)) for no, node in tree.items()
        }

    mean_label = rows.agg(avg(LABEL)).first()[0]
    if mean_label is None:
        return Refit(replace(model, name=name), update_leaf_values, trees=model.trees)
    refit = Refit(
        replace(model, name=name, base_score=mean_label, weights={}), update_leaf_values
    )
    LeafFitter(rows, columns, [refit]).catch_up()
    return refit


class LeafFitter:
    """Runs several refits on materialised, labelled rows using shared scans.

    Each refit has its own residual column, which is null for the rows it excludes.
    """

    def __init__(
        self, rows: DataFrame, columns: Mapping[str, str], refits: Sequence[Refit]
    ):
        self._columns = columns
        self._refits = {
            f"_residual_{index}": refit for index, refit in enumerate(refits)
        }
        residuals = {
            column: f"IF({refit.condition}, {LABEL} - {number(refit.model.base_score)}, NULL)"
            for column, refit in self._refits.items()
        }
        self._rows = with_columns(rows, residuals)
        # Refitted trees not yet subtracted from each residual column.
        self._recent: dict[str, dict[int, Tree]] = {
            column: {} for column in self._refits
        }

    def left_over(self, index: int) -> DataFrame:
        """Return a refit's rows with the label replaced by the residual of its refitted trees."""
        column = f"_residual_{index}"
        return self._rows.filter(isnotnull(column)).withColumn(
            LABEL, self._residual(column)
        )

    def catch_up(self) -> None:
        """Refit all pending trees of every model."""
        while True:
            packer = TreePacker(self._columns)
            blocks = {
                column: _next_block(refit, packer)
                for column, refit in self._refits.items()
            }
            blocks = {column: block for column, block in blocks.items() if block}
            if not blocks:
                return
            if any(
                len(self._recent[column]) >= TREES_PER_CHECKPOINT for column in blocks
            ):
                residuals = {column: self._residual(column) for column in blocks}
                self._rows = checkpoint(self._rows.withColumns(residuals))
                self._recent |= {column: {} for column in blocks}
            for column, sums in _sum_blocks(
                self._rows, blocks, self._recent, packer
            ).items():
                self._recent[column] |= _fit_block_values(
                    self._refits[column], blocks[column], sums
                )

    def _residual(self, column: str) -> Column:
        delta_model = Model(column, 0.0, trees=self._recent[column])
        return col(column) - prediction(delta_model, self._columns)


def _next_block(refit: Refit, packer: TreePacker) -> list[_PackedTree]:
    block: list[_PackedTree] = []
    n_leaves = 0
    for tree_no, tree in refit.model.trees.items():
        if len(block) == BLOCK_TREES or n_leaves >= BLOCK_LEAVES:
            break
        if tree_no not in refit.trees and ROOT in tree:
            block.append(_PackedTree(tree_no, *packer.pack(tree)))
            n_leaves += len(block[-1].ends)
    return block


def _sum_blocks(
    rows: DataFrame,
    blocks: Mapping[str, list[_PackedTree]],
    recent_trees: Mapping[str, dict[int, Tree]],
    packer: TreePacker,
) -> dict[str, np.ndarray]:
    """Compute each block's vector of sums in one scan. Its length is independent of the row count.

    The vector starts with the squared error before the block. One table per tree follows, with a
    column per terminal node and these rows: row count, residual sum, and co-occurrence count with
    each terminal node of the earlier trees.
    """
    tree_groups = [
        (
            packer.pack_all(recent_trees[column].values()),
            [packed.tree for packed in block],
        )
        for column, block in blocks.items()
    ]

    def aggregate_batch(batch: pa.RecordBatch):
        residuals, all_inputs = np.split(to_numpy(batch.columns), [len(tree_groups)])
        for residual, (refitted, block) in zip(residuals, tree_groups):
            row_indices = np.flatnonzero(~np.isnan(residual))
            inputs = all_inputs.take(row_indices, axis=1)
            residual = residual[row_indices] - sum_trees(refitted, inputs)
            yield [residual @ residual]
            leaf_assignments = []
            for tree in block:
                leaves = find_leaf_indices(tree, inputs)
                n_leaves = len(tree.values)
                yield np.bincount(leaves, minlength=n_leaves)
                yield np.bincount(leaves, residual, minlength=n_leaves)
                for prev_leaves, n_prev in leaf_assignments:
                    yield np.bincount(
                        prev_leaves * n_leaves + leaves, minlength=n_prev * n_leaves
                    )
                leaf_assignments.append((leaves, n_leaves))

    def aggregate_partition(batches):
        total = sum(np.concatenate(list(aggregate_batch(batch))) for batch in batches)
        cells = np.flatnonzero(total)
        if len(cells):
            yield pa.record_batch([cells, total[cells]], names=["cell", "total"])

    cell_totals = (
        rows.selectExpr(*blocks, *packer.inputs)
        .mapInArrow(aggregate_partition, "cell bigint, total double")
        .groupBy("cell")
        .agg(F.sum("total").alias("total"))
        .toArrow()
    )
    lengths = [_vector_length(block) for block in blocks.values()]
    sums = np.zeros(sum(lengths))
    sums[cell_totals["cell"].to_numpy()] = cell_totals["total"].to_numpy()
    return dict(zip(blocks, np.split(sums, np.cumsum(lengths))))


def _vector_length(block: Sequence[_PackedTree]) -> int:
    n_leaves = np.array([len(packed.ends) for packed in block])
    return 1 + int((2 + np.cumsum(n_leaves) - n_leaves) @ n_leaves)


def _fit_block_values(
    refit: Refit, block: Sequence[_PackedTree], sums: np.ndarray
) -> dict[int, Tree]:
    """Refit a block's trees in order, using the vector from :func:`_sum_blocks`."""
    squared_error, sums = sums[0], sums[1:]
    prev_values = np.empty(0)
    for tree_no, _, terminal_nodes in block:
        table, sums = np.split(sums, [(2 + len(prev_values)) * len(terminal_nodes)])
        table = table.reshape(-1, len(terminal_nodes))
        counts = table[0]
        residuals = table[1] - prev_values @ table[2:]
        totals = dict(
            zip(terminal_nodes, map(NodeTotals, counts.tolist(), residuals.tolist()))
        )
        tree = refit.rule(tree_no, refit.model.trees[tree_no], totals)

        values = np.array(
            [
                tree[_nearest_retained_ancestor(tree, node_no)].value
                for node_no in terminal_nodes
            ]
        )
        squared_error += counts @ values**2 - 2 * values @ residuals
        prev_values = np.concatenate([prev_values, values])
        refit.trees[tree_no], refit.totals[tree_no] = tree, totals
        refit.rmse_after[tree_no] = math.sqrt(max(squared_error, 0.0) / counts.sum())
    return {packed.tree_no: refit.trees[packed.tree_no] for packed in block}


def _nearest_retained_ancestor(tree: Tree, node_no: int) -> int:
    while node_no not in tree:
        node_no //= 2
    return node_no
