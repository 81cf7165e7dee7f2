"""Model inference on a feature matrix.

Throughout, ``columns`` maps each feature of the matrix to its column, as ``FittedParams.columns``
does. A model feature that is missing from the matrix is treated as 0.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr, lit, sqrt

from heliofit.functions.sql import number, quoted
from heliofit.functions.trees import FlatTree, sum_trees, to_numpy
from heliofit.models.model import ROOT, Model, Tree
from heliofit.operators.reshape import unpivot
from heliofit.schema import LABEL


class TreePacker:
    """Flattens trees into arrays for traversal on executors and tracks their input columns."""

    def __init__(self, columns: Mapping[str, str]):
        self._columns = columns
        self._positions: dict[str, int] = {}

    @property
    def inputs(self) -> list[str]:
        """The quoted input columns of the trees packed so far, ordered by input position."""
        return [quoted(self._columns[feature]) for feature in self._positions]

    def pack_all(self, trees: Iterable[Tree]) -> list[FlatTree]:
        """Flatten the trees, skipping any without a root."""
        return [self.pack(tree)[0] for tree in trees if ROOT in tree]

    def pack(self, tree: Tree) -> tuple[FlatTree, list[int]]:
        """Return the flattened tree and the node number of each of its terminal nodes."""
        queue, flat_nodes = [ROOT], []
        leaf_ids: dict[int, int] = {}
        while len(flat_nodes) < len(queue):
            node_no = self._past_absent_features(tree, queue[len(flat_nodes)])
            node = tree.get(node_no)
            if node is None or node.feature is None:
                leaf = leaf_ids.setdefault(
                    node_no // 2 if node is None else node_no, len(leaf_ids)
                )
                flat_nodes.append((0, np.inf, len(flat_nodes), leaf))
            else:
                position = self._positions.setdefault(
                    node.feature, len(self._positions)
                )
                flat_nodes.append((position, node.threshold, len(queue), 0))
                queue += [2 * node_no, 2 * node_no + 1]
        values = np.array([tree[node_no].value for node_no in leaf_ids])
        depth = max(queue).bit_length() - 1
        return FlatTree(*map(np.array, zip(*flat_nodes)), values, depth), list(leaf_ids)

    def _past_absent_features(self, tree: Tree, node_no: int) -> int:
        while node_no in tree:
            feature, threshold, _ = tree[node_no]
            if feature is None or feature in self._columns:
                break
            node_no = 2 * node_no + (threshold < 0)
        return node_no


def prediction(model: Model, columns: Mapping[str, str]) -> Column:
    """Build a model's prediction column for a batch or streaming DataFrame. It is never null."""
    linear_terms = (
        f"{number(weight)} * coalesce({quoted(columns[feature])}, 0)"
        for feature, weight in model.weights.items()
        if weight and feature in columns
    )
    if not model.trees:
        return expr(_balanced_sum([number(model.base_score), *linear_terms]))
    tree_pred = prediction_by_index([model], lit(0), columns)
    return (
        tree_pred + expr(_balanced_sum(["0D", *linear_terms]))
        if model.weights
        else tree_pred
    )


def prediction_by_index(
    models: Sequence[Model], model_index: Column, columns: Mapping[str, str]
) -> Column:
    """Predict each row with the tree model selected by ``model_index``."""
    packer = TreePacker(columns)
    ensembles = [
        (model.base_score, packer.pack_all(model.trees.values())) for model in models
    ]

    def walk_trees(*batch: pa.Array) -> pa.Array:
        values = to_numpy(batch)
        model_indices, inputs = values[0], values[1:]
        predicted = np.empty(len(model_indices))
        for index, (base_score, trees) in enumerate(ensembles):
            row_idx = np.flatnonzero(model_indices == index)
            if len(row_idx):
                predicted[row_idx] = base_score + sum_trees(
                    trees, inputs.take(row_idx, axis=1)
                )
        return pa.array(predicted)

    return arrow_udf(walk_trees, "double")(model_index, *packer.inputs)


def predict_each(
    matrix: DataFrame,
    models: Sequence[Model],
    columns: Mapping[str, str],
    id_cols: Sequence[str],
) -> DataFrame:
    """Return ``model_name``, ``id_cols`` and ``predicted`` per model and row, in a single scan."""
    if not models:
        return matrix.selectExpr(
            "'' AS model_name", *id_cols, "0D AS predicted"
        ).filter("false")
    by_col = {f"_predicted_{index}": model for index, model in enumerate(models)}
    wide_df = matrix.withColumns(
        {col: prediction(model, columns) for col, model in by_col.items()}
    )
    entries = {model.name: {"predicted": col} for col, model in by_col.items()}
    return unpivot(wide_df, id_cols, "model_name", entries).select(
        "model_name", *id_cols, "predicted"
    )


def error_curve(
    df: DataFrame, models: Sequence[Model], columns: Mapping[str, str]
) -> DataFrame:
    """Compute each tree model's ``rmse`` and ``mae`` on labelled rows for ``n_trees`` = 0, 1, ...

    Each task applies the trees incrementally and emits partial aggregates per step, so the
    whole curve takes a single scan and one traversal per tree.
    """
    packer = TreePacker(columns)
    models = [model for model in models if model.trees]
    steps_by_model = {model.name: _trees_by_step(model, packer) for model in models}

    def sum_errors(batches):
        totals = {
            name: np.zeros((len(steps), 3)) for name, steps in steps_by_model.items()
        }
        for batch in batches:
            residuals, inputs = np.split(to_numpy(batch.columns), [len(steps_by_model)])
            for (name, steps), residual in zip(steps_by_model.items(), residuals):
                for step, trees in enumerate(steps):
                    residual -= sum_trees(trees, inputs)
                    totals[name][step] += (
                        len(batch),
                        residual @ residual,
                        np.abs(residual).sum(),
                    )
        for name, total in totals.items():
            arrays = [
                [name] * len(total),
                np.arange(len(total), dtype=np.int32),
                *total.T,
            ]
            yield pa.record_batch(
                arrays, names=["model_name", "n_trees", "n", "squares", "sizes"]
            )

    initial_residuals = (
        (F.col(LABEL) - prediction(replace(model, trees={}), columns)).alias(
            f"_residual_{index}"
        )
        for index, model in enumerate(models)
    )
    schema = "model_name string, n_trees int, n double, squares double, sizes double"
    return (
        df.select(*initial_residuals, *packer.inputs, LABEL)
        .mapInArrow(sum_errors, schema)
        .filter(F.col("n") > 0)
        .groupBy("model_name", "n_trees")
        .agg(
            sqrt(F.sum("squares") / F.sum("n")).alias("rmse"),
            (F.sum("sizes") / F.sum("n")).alias("mae"),
        )
    )


def _trees_by_step(model: Model, packer: TreePacker) -> list[list[FlatTree]]:
    """Return the trees added at each ``n_trees``. Step 0 and gaps in the numbering are empty."""
    steps = [[] for _ in range(max(*model.trees, 1) + 1)]
    for tree_no, tree in model.trees.items():
        steps[max(tree_no, 1)] += packer.pack_all([tree])
    return steps


def _balanced_sum(terms: Sequence[str]) -> str:
    """Build a SQL sum as a balanced binary tree to keep the expression shallow for many terms."""
    if len(terms) == 1:
        return terms[0]
    mid = len(terms) // 2
    return f"({_balanced_sum(terms[:mid])} + {_balanced_sum(terms[mid:])})"
