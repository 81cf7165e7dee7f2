"""Decomposition of predictions into a baseline and per-feature contributions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, inline, lit

from heliofit.functions.sql import array_of, quoted, text
from heliofit.functions.trees import to_numpy
from heliofit.models.model import ROOT, Model


def explain(
    matrix: DataFrame,
    model: Model,
    columns: Mapping[str, str],
    passthrough_columns: Sequence[str],
) -> DataFrame:
    """Compute per-feature contributions to each prediction, without a shuffle.

    Each step on a decision path attributes the change in node value to the split feature, and each
    linear term is attributed to its feature. The baseline and contributions sum to the prediction.

    Returns:
        One row per input row and contributing feature, with ``passthrough_columns``, ``feature``,
        ``contribution``, ``baseline`` and ``predicted``.
    """
    trees = [tree for tree in model.trees.values() if ROOT in tree]
    split_features = {node.feature for tree in trees for node in tree.values()} - {None}
    features = sorted({*split_features, *model.weights})
    index_by_feature = {feature: index for index, feature in enumerate(features)}
    weights = [
        (index_by_feature[feature], weight) for feature, weight in model.weights.items()
    ]
    baseline = model.base_score + sum(tree[ROOT].value for tree in trees)
    indexed_trees = [
        {
            no: (index_by_feature.get(node.feature), node.threshold, node.value)
            for no, node in tree.items()
        }
        for tree in trees
    ]

    def compute_contributions(*batch: pa.Array) -> pa.Array:
        inputs = to_numpy(batch)[1:]
        contributions = np.zeros(inputs.shape)
        is_used = np.zeros(inputs.shape, bool)
        for feature, weight in weights:
            contributions[feature] = weight * np.where(
                np.isnan(inputs[feature]), 0, inputs[feature]
            )
            is_used[feature] = True
        all_rows = np.arange(inputs.shape[1])
        stack = [(tree, ROOT, all_rows) for tree in indexed_trees]
        while stack:
            tree, node_no, rows = stack.pop()
            feature, threshold, value = tree[node_no]
            if feature is None or not len(rows):
                continue
            go_right = inputs[feature, rows] > threshold
            for child, child_rows in (
                (2 * node_no, rows[~go_right]),
                (2 * node_no + 1, rows[go_right]),
            ):
                if child in tree:
                    contributions[feature, child_rows] += tree[child][2] - value
                    is_used[feature, child_rows] = True
                    stack.append((tree, child, child_rows))

        row, feature = np.nonzero(is_used.T)
        fields = [
            feature,
            contributions[feature, row],
            baseline + contributions.sum(axis=0)[row],
        ]
        entries = pa.StructArray.from_arrays(
            fields, ["position", "contribution", "predicted"]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(row, np.arange(len(all_rows) + 1)), entries
        )

    inputs = (
        col(quoted(columns[name])) if name in columns else lit(0) for name in features
    )
    entry_type = "struct<position bigint, contribution double, predicted double>"
    exploded = inline(
        arrow_udf(compute_contributions, f"array<{entry_type}>")(lit(0), *inputs)
    )
    return matrix.select(*passthrough_columns, exploded).select(
        *passthrough_columns,
        expr(f"{array_of(map(text, features), 'STRING')}[position]").alias("feature"),
        "contribution",
        lit(baseline).alias("baseline"),
        "predicted",
    )
