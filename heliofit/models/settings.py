"""Boosted tree hyperparameters: candidate models, their search ranges and fast mode."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import asdict, dataclass, replace

# Budget of data passes per fit in fast mode. Growing a tree takes one pass per level.
FAST_PASSES = 30
# Candidates offset fewer trees with a higher learning rate, up to this cap. Trials keep their rate.
FAST_MAX_LEARNING_RATE = 0.3


@dataclass(frozen=True)
class Settings:
    """Hyperparameters for gradient-boosted regression trees with squared error loss.

    Attributes:
        row_share, column_share: the fractions of rows and columns sampled for split selection.
        l1, l2: regularisation penalties on leaf values.
        min_leaf_rows: the minimum number of rows per leaf.
        min_gain: the minimum reduction in the sum of squared errors required to split.
        max_leaves: the maximum number of leaves per tree, or None for no limit.
        max_bins: the upper limit on candidate split points per column.
        full_first_tree: skip shrinkage on the first tree, which suits models with very few trees.
    """

    n_trees: int
    learning_rate: float
    max_depth: int
    row_share: float = 1.0
    column_share: float = 1.0
    l1: float = 0.0
    l2: float = 0.0
    min_leaf_rows: int = 1
    min_gain: float = 0.0
    max_leaves: int | None = None
    seed: int = 42
    max_bins: int = 64
    full_first_tree: bool = False

    @classmethod
    def from_values(cls, values: Mapping) -> Settings | None:
        """Build settings from stored values, or return None if a required field is missing."""
        kwargs = {name: value for name, value in values.items() if value is not None}
        return (
            cls(**kwargs)
            if {"n_trees", "learning_rate", "max_depth"} <= set(kwargs)
            else None
        )

    def values(self) -> dict:
        """Return all settings as a dict."""
        return asdict(self)

    @property
    def limits_leaves(self) -> bool:
        """Whether a tree of ``max_depth`` could exceed ``max_leaves``."""
        return self.max_leaves is not None and self.max_leaves < 2**self.max_depth

    def with_few_trees(self) -> Settings:
        """Return a copy with the fast mode tree limit and no shrinkage on the first tree."""
        n_trees = min(self.n_trees, max(2, FAST_PASSES // max(self.max_depth, 1)))
        return replace(self, n_trees=n_trees, full_first_tree=True)

    def fast(self) -> Settings:
        """Return a copy for quick runs, with fewer trees and a scaled-up learning rate."""
        capped = self.with_few_trees()
        scaled_lr = min(
            self.learning_rate * self.n_trees / capped.n_trees, FAST_MAX_LEARNING_RATE
        )
        return replace(capped, learning_rate=max(self.learning_rate, scaled_lr))

    def not_honoured(self) -> dict[str, str]:
        """Describe the settings that Spark ML's trees only partly support. Saved with the model."""
        notes = {}
        if self.full_first_tree:
            notes["learning_rate"] = (
                "The first tree counts in full; the rate shrinks all others."
            )
        if self.row_share < 1:
            notes["row_share"] = "Applies to choosing splits; leaf values use all rows."
        if self.column_share < 1:
            notes["column_share"] = (
                "Columns are drawn for each node instead of each tree."
            )
        for penalty in ("l1", "l2"):
            if getattr(self, penalty):
                notes[penalty] = (
                    "Shrinks leaves and prunes splits, but doesn't choose splits."
                )
        return notes


@dataclass(frozen=True)
class Range:
    """An inclusive search range for a hyperparameter. Integer bounds yield integer values."""

    low: float
    high: float
    log: bool = False

    def nearest(self, value: float) -> float:
        """Clamp a value to the range."""
        return min(max(value, self.low), self.high)

    def at(self, fraction: float) -> float:
        """Interpolate between ``low`` and ``high`` at the given fraction."""
        if self.log:
            value = self.low * (self.high / self.low) ** fraction
        else:
            value = self.low + (self.high - self.low) * fraction
        value = self.nearest(value)
        return math.floor(value + 0.5) if isinstance(self.low, int) else value

    def share_of(self, value: float) -> float:
        """Clamp a value to the range and normalise it to [0, 1]; the inverse of :meth:`at`."""
        value = self.nearest(value)
        if self.log:
            return math.log(value / self.low, self.high / self.low)
        return (value - self.low) / (self.high - self.low)


# The two models that the train step fits.
CANDIDATES = {
    "deep": Settings(
        n_trees=800,
        learning_rate=0.008,
        max_depth=5,
        min_leaf_rows=4,
        row_share=0.85,
        column_share=0.8,
        min_gain=0.25,
        l1=2.0,
        l2=4.0,
    ),
    "shallow": Settings(
        n_trees=6509,
        learning_rate=0.0077863,
        max_depth=2,
        max_leaves=39,
        row_share=0.74123,
        column_share=0.86434,
        l1=1.46217,
        l2=3.96298,
    ),
}

# Cheaper settings for selecting between the two model types without tuning.
DEFAULT_MODELS = {
    "deep": Settings(
        n_trees=500,
        learning_rate=0.02,
        max_depth=4,
        row_share=0.7,
        column_share=0.7,
        l1=1.0,
        l2=2.0,
    ),
    "shallow": Settings(
        n_trees=528,
        learning_rate=0.0236137,
        max_depth=2,
        max_leaves=101,
        row_share=0.85355,
        column_share=0.9723,
        l1=0.9723,
        l2=6.29269,
    ),
}

# Search space and number of trials for each candidate.
SEARCH_RANGES = {
    "deep": {
        "n_trees": Range(100, 1200),
        "learning_rate": Range(0.01, 0.3, log=True),
        "max_depth": Range(2, 10),
        "min_leaf_rows": Range(1, 10),
        "row_share": Range(0.6, 1.0),
        "column_share": Range(0.6, 1.0),
        "min_gain": Range(0.0, 5.0),
        "l1": Range(0.0, 10.0),
        "l2": Range(0.5, 10.0),
    },
    "shallow": {
        "n_trees": Range(100, 10000),
        "learning_rate": Range(0.005, 0.3, log=True),
        "max_depth": Range(2, 15),
        "max_leaves": Range(20, 200),
        "row_share": Range(0.6, 1.0),
        "column_share": Range(0.6, 1.0),
        "l1": Range(0.0, 10.0),
        "l2": Range(0.5, 10.0),
    },
}
SEARCH_TRIALS = {"deep": 50, "shallow": 100}
FAST_TRIALS = 3


def settings_for_mode(
    models: Mapping[str, Settings], fast: bool
) -> dict[str, Settings]:
    """Return the settings by model name, scaled down if ``fast`` is set."""
    return {
        name: settings.fast() if fast else settings for name, settings in models.items()
    }
