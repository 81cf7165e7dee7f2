"""Training of gradient-boosted regression trees.

``GBTRegressor`` grows the trees. It has no L1 or L2 penalty, no leaf limit and no gain threshold on
summed error, and it gives its first tree full weight. Trees are therefore grown in segments, each
on the current model's residuals. After each segment, its trees are pruned and their leaves are
refitted on all training rows and scaled by the learning rate.

For large training sets, the same steps run on histograms of the binned rows, so one scan grows one
tree level for every fit. Row and column sampling then use different random numbers from Spark ML.
"""

from __future__ import annotations

import math
import re
from collections.abc import Generator, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cache, partial

import numpy as np
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor

from heliofit.functions.histograms import Residual, HistogramSpec
from heliofit.models.binned import BinnedRows
from heliofit.models.leaves import LeafFitter, Refit, NodeTotals
from heliofit.models.model import ROOT, Model, Node, Tree
from heliofit.models.settings import Settings
from heliofit.models.splits import GrowingTree
from heliofit.models.training_set import VECTOR_COLUMN, TrainingSet
from heliofit.schema import LABEL
from heliofit.session import run_concurrently

# Histogram memory limit per task. Wide levels of deep trees may take several passes as a result.
HISTOGRAM_MEGABYTES = 16
# Each scan of binned rows re-evaluates a fit's latest trees. Checkpoint residuals after this many.
TREES_PER_STORE = 25

_NODE_LINE = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


@dataclass(frozen=True)
class Fit:
    """Specification of a model to fit, with an optional holdout fold."""

    name: str
    settings: Settings
    without_fold: int | None = None

    @property
    def condition(self) -> str:
        """The SQL predicate that selects this fit's training rows."""
        return "true" if self.without_fold is None else f"fold != {self.without_fold}"


def fit_models(training: TrainingSet, fits: Sequence[Fit]) -> list[Model]:
    """Fit several models concurrently and return them in input order."""
    if training.binner is None:
        return _fit_with_spark_ml(training, fits)
    boosters = [_Booster(training, fit) for fit in fits]
    for n_bins in {fit.settings.max_bins for fit in fits}:
        group = [
            booster for booster in boosters if booster.model.settings.max_bins == n_bins
        ]
        with training.binner.binned(n_bins).cached() as rows:
            _run_boosters(rows, group)
    return [booster.model for booster in boosters]


def _init_model(training: TrainingSet, fit: Fit) -> Model:
    mean_label = training.labels(fit.without_fold).mean
    return Model(
        fit.name, mean_label, settings=fit.settings, fitted_under=training.params_id
    )


class _Booster:
    """Fits one ``model`` on binned rows, requesting histograms via ``wants`` until it is done.

    ``residuals`` tracks two residuals: ``refitted``, after the refitted trees, and ``grown``, which
    uses the current segment's trees as they were before pruning and refitting.
    """

    def __init__(self, training: TrainingSet, fit: Fit):
        self.model = _init_model(training, fit)
        self.residuals = {"refitted": Residual("labels", self.model.base_score)}
        self._fit = fit
        self._rows = training.binner.binned(fit.settings.max_bins)
        label_stats = training.labels(fit.without_fold)
        self._bound = math.ldexp(4, math.frexp(label_stats.n_rows * label_stats.std)[1])
        self._unrefitted: Tree | None = None
        self._steps = self._boost()
        self.take(None)

    def take(self, sums: list[np.ndarray] | None) -> None:
        """Resume training with the requested histograms."""
        try:
            self.wants = self._steps.send(sums)
        except StopIteration:
            self.wants = []

    def _boost(self) -> Generator:
        settings = self._fit.settings
        while (n_fitted := len(self.model.trees)) < settings.n_trees:
            self.residuals["grown"] = self.residuals["refitted"]
            for index in range(_next_segment_size(settings, n_fitted)):
                tree = yield from self._grow(
                    seed=(settings.seed % 2**64, n_fitted + index)
                )
                self._subtract("grown", tree, settings.learning_rate if index else 1.0)
                self._unrefitted = tree
            yield from self._scan()

    def _grow(self, seed: Sequence[int]) -> Generator:
        builder = GrowingTree(self._rows, self._fit.settings, seed)
        sampling = {"row_share": self._fit.settings.row_share, "seed": seed}
        while nodes := builder.wanted():
            spec = self._tally("grown", builder.tree, nodes)._replace(
                by_bin=True, **sampling
            )
            (histogram,) = yield from self._scan(spec)
            builder.grow(histogram)
        return builder.tree

    def _scan(self, *specs: HistogramSpec) -> Generator:
        """Request histograms, using the same scan to prune and refit any pending tree."""
        tree, self._unrefitted = self._unrefitted, None
        if tree is None:
            return (yield specs)
        leaves = [node_no for node_no, node in tree.items() if node.feature is None]
        *histograms, leaf_sums = yield [*specs, self._tally("refitted", tree, leaves)]
        totals = (
            NodeTotals(total.real, total.imag) for total in leaf_sums.ravel().tolist()
        )
        tree_no = len(self.model.trees) + 1
        tree = _regularise(self._fit.settings, tree_no, tree, dict(zip(leaves, totals)))
        self.model.trees[tree_no] = tree
        self._subtract("refitted", tree, 1.0)
        return histograms

    def _tally(
        self, residual_key: str, tree: Tree, nodes: Sequence[int]
    ) -> HistogramSpec:
        flat, terminal_nodes = self._rows.pack(tree)
        index_by_node = {node_no: index for index, node_no in enumerate(terminal_nodes)}
        indices = [index_by_node[node_no] for node_no in nodes]
        return HistogramSpec(
            self.residuals[residual_key],
            self._fit.without_fold,
            self._bound,
            flat,
            indices,
        )

    def _subtract(self, residual_key: str, tree: Tree, weight: float) -> None:
        (flat, _), residual = self._rows.pack(tree), self.residuals[residual_key]
        trees = (*residual.trees, flat._replace(values=weight * flat.values))
        self.residuals[residual_key] = residual._replace(trees=trees)


def _run_boosters(rows: BinnedRows, boosters: Sequence[_Booster]) -> None:
    while boosters := [booster for booster in boosters if booster.wants]:
        histograms = rows.sums([spec for booster in boosters for spec in booster.wants])
        if any(
            len(booster.residuals["refitted"].trees) >= TREES_PER_STORE
            for booster in boosters
        ):
            to_checkpoint = {}
            for index, booster in enumerate(boosters):
                for name, residual in booster.residuals.items():
                    to_checkpoint[f"{name}_{index}"] = residual
                    booster.residuals[name] = Residual(f"{name}_{index}")
            rows = rows.with_residuals(to_checkpoint)
        for booster in boosters:
            booster.take([next(histograms) for _ in booster.wants])


def _fit_with_spark_ml(training: TrainingSet, fits: Sequence[Fit]) -> list[Model]:
    def init_refit(fit: Fit) -> Refit:
        model = _init_model(training, fit)
        return Refit(model, partial(_regularise, fit.settings), fit.condition)

    def fit_segment(index: int) -> None:
        model = refits[index].model
        settings = model.settings
        n_fitted = len(model.trees)
        segment_settings = replace(
            settings,
            n_trees=_next_segment_size(settings, n_fitted),
            seed=settings.seed + n_fitted,
        )
        gbt_model = regressor(segment_settings).fit(
            fitter.left_over(index).select(LABEL, VECTOR_COLUMN)
        )
        for tree_no, tree in extract_trees(gbt_model, list(training.columns)).items():
            model.trees[n_fitted + tree_no] = tree

    refits = list(map(init_refit, fits))
    fitter = LeafFitter(training.rows, training.columns, refits)
    while jobs := [
        partial(fit_segment, index)
        for index, refit in enumerate(refits)
        if len(refit.trees) < refit.model.settings.n_trees
    ]:
        run_concurrently(training.rows.sparkSession, jobs, training.fits_at_once)
        fitter.catch_up()
    return [refit.result for refit in refits]


def _next_segment_size(settings: Settings, n_fitted: int) -> int:
    """Return 1 if the next tree must be refitted before continuing, else the remaining tree count.

    Within a segment, later trees are grown as if the first had full weight and none were pruned.
    That matters until the cumulative learning rate reaches one, and always under a leaf limit.
    """
    needs_refit = settings.limits_leaves or n_fitted * settings.learning_rate < 1
    return (
        1
        if needs_refit and not settings.full_first_tree
        else settings.n_trees - n_fitted
    )


def regressor(settings: Settings) -> GBTRegressor:
    """Build the Spark ML estimator for the given settings."""
    return GBTRegressor(
        featuresCol=VECTOR_COLUMN,
        labelCol=LABEL,
        maxIter=settings.n_trees,
        # Spark fits trees to the gradient of the squared error, which is twice the residual.
        stepSize=settings.learning_rate / 2,
        maxDepth=settings.max_depth,
        maxBins=settings.max_bins,
        maxMemoryInMB=HISTOGRAM_MEGABYTES,
        minInstancesPerNode=settings.min_leaf_rows,
        subsamplingRate=settings.row_share,
        featureSubsetStrategy=repr(float(settings.column_share)),
        seed=settings.seed,
    )


def extract_trees(
    gbt_model: GBTRegressionModel, features: Sequence[str]
) -> dict[int, Tree]:
    """Extract a Spark ML model's trees, numbered from 1, with their unweighted leaf values."""
    matches = iter(_NODE_LINE.findall(gbt_model.toDebugString))

    def parse_subtree(node_no: int) -> Iterator[tuple[int, Node]]:
        feature_index, threshold, value = next(matches)
        if value:
            yield node_no, Node(None, 0.0, float(value))
        else:
            yield node_no, Node(features[int(feature_index)], float(threshold), 0.0)
            yield from parse_subtree(2 * node_no)
            yield from parse_subtree(2 * node_no + 1)

    return {
        index + 1: dict(parse_subtree(ROOT)) for index in range(gbt_model.getNumTrees)
    }


def _regularise(
    settings: Settings, tree_no: int, tree: Tree, ends: dict[int, NodeTotals]
) -> Tree:
    """Prune a tree, keeping splits best-first up to the leaf limit, and shrink its node values.

    A split is eligible if its gain, or that of a descendant, exceeds ``min_gain``.
    """
    rate = 1.0 if tree_no == 1 and settings.full_first_tree else settings.learning_rate

    @cache
    def get_totals(node_no: int) -> NodeTotals:
        if node_no in ends:
            return ends[node_no]
        left = get_totals(2 * node_no)
        right = get_totals(2 * node_no + 1)
        return NodeTotals(left.n_rows + right.n_rows, left.residual + right.residual)

    def loss_reduction(node_no: int) -> float:
        return get_totals(node_no).error_removed(settings)

    @cache
    def gain(node_no: int) -> float:
        return (
            loss_reduction(2 * node_no)
            + loss_reduction(2 * node_no + 1)
            - loss_reduction(node_no)
        )

    @cache
    def should_split(node_no: int) -> bool:
        return node_no not in ends and (
            gain(node_no) > settings.min_gain
            or should_split(2 * node_no)
            or should_split(2 * node_no + 1)
        )

    leaf = Node(None, 0.0, 0.0)
    pruned, leaves = {ROOT: leaf}, [ROOT]
    while len(leaves) < (settings.max_leaves or math.inf) and any(
        map(should_split, leaves)
    ):
        best = max(filter(should_split, leaves), key=gain)
        pruned |= {best: tree[best], 2 * best: leaf, 2 * best + 1: leaf}
        leaves = [*(no for no in leaves if no != best), 2 * best, 2 * best + 1]
    return {
        no: pruned[no]._replace(value=rate * get_totals(no).best_value(settings))
        for no in pruned
    }
