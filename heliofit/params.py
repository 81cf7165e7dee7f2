"""Preprocessing configuration and fitted parameters."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import cached_property

from heliofit.schema import (
    CATEGORIES,
    LABEL,
    LOW_IMPORTANCE_COLUMNS,
    NUMERIC_FEATURES,
    SENSORS,
)
from heliofit.sources.files import compute_fingerprint

OUTLIER_METHODS = ("none", "iqr", "percentile")
FILL_RULES = ("zero", "median")
ZERO_FILL = {**dict.fromkeys(SENSORS, 0.0), **dict.fromkeys(CATEGORIES, "")}


@dataclass(frozen=True)
class Recipe:
    """Configuration for transforming raw readings into a feature matrix.

    Attributes:
        outliers: ``percentile`` clips to the 1% and 99% quantiles, ``iqr`` to 1.5 interquartile
            ranges beyond the quartiles; ``none`` skips clipping and sets infinite values to null.
        fill: ``zero`` imputes missing values with 0 and '', ``median`` with training medians
            and modes.
        repair: whether to drop duplicates and repair out-of-range sensor values.
        rank_error: if set, fit the bounds and scaler from approximate quantiles with this
            relative rank error.
        dropped: features and indicators to exclude from the matrix.
    """

    outliers: str = "percentile"
    fill: str = "zero"
    repair: bool = True
    rank_error: float | None = None
    dropped: tuple[str, ...] = LOW_IMPORTANCE_COLUMNS

    def __post_init__(self) -> None:
        if self.outliers not in OUTLIER_METHODS:
            raise ValueError(
                f"Unknown outlier method {self.outliers!r}; use {OUTLIER_METHODS}"
            )
        if self.fill not in FILL_RULES:
            raise ValueError(f"Unknown fill rule {self.fill!r}; use {FILL_RULES}")
        if self.rank_error is not None and not 0 < self.rank_error < 1:
            raise ValueError(
                f"The rank error must lie between 0 and 1, not {self.rank_error}"
            )


DEFAULT_RECIPE = Recipe()


@dataclass(frozen=True)
class Scaling:
    """Per-feature scaling parameters: clip to the bounds, then apply ``(x - center) / scale``."""

    lower_bound: float | None
    upper_bound: float | None
    center: float | None
    scale: float | None


@dataclass(frozen=True)
class Indicator:
    """A one-hot column that is 1 where ``category`` equals ``level`` and 0 elsewhere."""

    feature: str
    category: str
    level: str


def build_indicators(
    levels: Mapping[str, Sequence[str]], dropped: Sequence[str] = ()
) -> tuple[Indicator, ...]:
    """Build one indicator per level, except ``dropped`` and each category's first (baseline)."""
    return tuple(
        Indicator(f"{category}_{level}", category, level)
        for category in CATEGORIES
        for level in levels[category][1:]
        if f"{category}_{level}" not in dropped
    )


@dataclass(frozen=True)
class FittedParams:
    """Fitted parameters needed to apply the training preprocessing at scoring time."""

    scaling: dict[str, Scaling]
    valid_medians: dict[str, float]
    indicators: tuple[Indicator, ...]
    levels: dict[str, list[str]] = field(default_factory=dict)
    fill_values: dict[str, float | str] = field(default_factory=ZERO_FILL.copy)
    recipe: Recipe = DEFAULT_RECIPE

    def __post_init__(self) -> None:
        missing = [name for name in self.numeric_features if name not in self.scaling]
        if missing:
            raise ValueError(f"The parameters lack the features {missing}")

    @property
    def numeric_features(self) -> list[str]:
        """Names of the scaled numeric features, in matrix order."""
        return [name for name in NUMERIC_FEATURES if name not in self.recipe.dropped]

    @cached_property
    def columns(self) -> dict[str, str]:
        """Mapping from feature name to matrix column name, in training order.

        Columns are named after their features. Levels are free text and Spark column names are
        case-insensitive, so punctuation is replaced and colliding names get a numeric suffix.
        """
        columns = {name: name for name in self.numeric_features}
        used_names = set(columns)
        for index, indicator in enumerate(self.indicators):
            column = re.sub(r"[^\w -]", "_", indicator.feature)
            while _fold_case(column) in used_names:
                column = f"{column}_{index}"
            used_names.add(_fold_case(column))
            columns[indicator.feature] = column
        return columns

    def fingerprint(self) -> str:
        """Return a short hash that models store to check parameter compatibility."""
        return compute_fingerprint(self.to_document())

    def to_document(self) -> dict:
        """Serialise the parameters to a JSON-compatible dict, including column roles and order."""
        return {
            "numeric_columns": self.numeric_features,
            "categorical_columns": list(CATEGORIES),
            "target_column": LABEL,
            "model_columns": list(self.columns),
            **asdict(self),
        }

    @classmethod
    def from_document(cls, document: Mapping) -> FittedParams:
        """Deserialise the output of :meth:`to_document`."""
        recipe = document["recipe"]
        return cls(
            scaling={
                name: Scaling(**values) for name, values in document["scaling"].items()
            },
            valid_medians=document["valid_medians"],
            indicators=tuple(Indicator(**values) for values in document["indicators"]),
            levels=document["levels"],
            fill_values=document["fill_values"],
            recipe=Recipe(**{**recipe, "dropped": tuple(recipe["dropped"])}),
        )


def _fold_case(name: str) -> str:
    """Fold case one character at a time, as Spark does when it compares column names."""
    return "".join(character.upper()[0].lower()[0] for character in name)
