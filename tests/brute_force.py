"""Row-by-row reference implementations used to verify the vectorised model code."""

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from statistics import fmean

from heliofit.models.model import Model, Tree


def find_terminal_node(tree: Tree, features: Mapping[str, float | None]) -> int:
    """Traverse the tree for one row and return the number of its terminal node."""
    node_no = 1
    while tree[node_no].feature is not None:
        value = features.get(tree[node_no].feature, 0)
        child = 2 * node_no + (value is not None and value > tree[node_no].threshold)
        if child not in tree:
            break
        node_no = child
    return node_no


def predict(model: Model, features: Mapping[str, float | None]) -> float:
    """Return the model's prediction for one row."""
    linear_score = sum(
        weight * (features.get(name) or 0) for name, weight in model.weights.items()
    )
    tree_score = sum(
        tree[find_terminal_node(tree, features)].value for tree in model.trees.values()
    )
    return model.base_score + linear_score + tree_score


def compute_contributions(
    model: Model, features: Mapping[str, float | None]
) -> dict[str, float]:
    """Compute a row's feature contributions by tracing each decision path back to the root."""
    contributions = defaultdict(float)
    for tree in model.trees.values():
        node_no = find_terminal_node(tree, features)
        while node_no > 1:
            contributions[tree[node_no // 2].feature] += (
                tree[node_no].value - tree[node_no // 2].value
            )
            node_no //= 2
    return contributions


def recompute_leaves(
    model: Model, rows: Sequence[Mapping], labels: Sequence[float]
) -> Iterator[tuple]:
    """Refit leaves tree by tree, yielding (tree, node, row count, value, RMSE after the tree)."""
    settings, mean = model.settings, fmean(labels)
    residuals = [label - mean for label in labels]
    for tree_no, tree in model.trees.items():
        indices_by_node = defaultdict(list)
        for index, row in enumerate(rows):
            indices_by_node[find_terminal_node(tree, row)].append(index)
        leaf_values = {}
        for node_no, indices in indices_by_node.items():
            residual_sum = sum(residuals[index] for index in indices)
            thresholded_sum = math.copysign(
                max(abs(residual_sum) - settings.l1, 0), residual_sum
            )
            leaf_values[node_no] = (
                settings.learning_rate * thresholded_sum / (len(indices) + settings.l2)
            )
            for index in indices:
                residuals[index] -= leaf_values[node_no]
        rmse = math.sqrt(fmean(residual**2 for residual in residuals))
        for node_no in sorted(indices_by_node):
            yield tree_no, node_no, len(indices_by_node[node_no]), leaf_values[
                node_no
            ], rmse
