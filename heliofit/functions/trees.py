"""Vectorised regression tree inference on Arrow batches, run on Spark executors.

Full-size models have about 50,000 nodes, far more than Spark can compile as CASE expressions.
Instead, each tree is traversed for a whole batch at once, with one vectorised step per level.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FlatTree(NamedTuple):
    """A tree stored as parallel arrays indexed by node, with the root at index 0.

    At each node, a row moves to ``left``, or to ``left + 1`` if its ``input`` feature exceeds
    ``threshold``. A leaf points to itself, and its ``end`` is an index into ``values``.
    """

    input: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    end: np.ndarray
    values: np.ndarray
    depth: int


def to_numpy(columns: Sequence) -> np.ndarray:
    """Stack Arrow columns as the rows of a float64 array, converting nulls to NaN."""
    return np.array(
        [column.to_numpy(zero_copy_only=False) for column in columns], np.float64
    )


def find_leaf_indices(tree: FlatTree, features: np.ndarray) -> np.ndarray:
    """Return the leaf index for each row of the batch. NaN values take the left branch."""
    n_rows = features.shape[1]
    if tree.depth == 0:
        return np.zeros(n_rows, np.intp)
    flat_features = features.ravel()
    offsets = tree.input * n_rows
    rows = np.arange(n_rows)
    nodes = tree.left[0] + (features[tree.input[0]] > tree.threshold[0])
    for _ in range(tree.depth - 1):
        nodes = tree.left[nodes] + (
            flat_features[offsets[nodes] + rows] > tree.threshold[nodes]
        )
    return tree.end[nodes]


def sum_trees(trees: Sequence[FlatTree], features: np.ndarray) -> np.ndarray:
    """Sum the leaf values of all trees for each row."""
    total = np.zeros(features.shape[1])
    for tree in trees:
        total += tree.values[find_leaf_indices(tree, features)]
    return total
