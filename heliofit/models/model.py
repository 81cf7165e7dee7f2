"""A fitted model as plain data: an intercept, linear weights and regression trees."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from heliofit.models.settings import Settings
from heliofit.sources.files import compute_fingerprint

ROOT = 1


class Node(NamedTuple):
    """A split, or a leaf if ``feature`` is None. ``value`` is the output if traversal ends here."""

    feature: str | None
    threshold: float
    value: float


# Nodes keyed by number. From node k, a value that is null or at most the threshold goes to node 2k
# and any other to node 2k + 1. Traversal stops at the last node that exists (the terminal node).
Tree = dict[int, Node]


@dataclass(frozen=True)
class Model:
    """Predicts ``base_score`` plus the weighted sum of the features plus each tree's output.

    Attributes:
        fitted_under: the fingerprint of the preprocessing parameters used in training.
    """

    name: str
    base_score: float
    weights: dict[str, float] = field(default_factory=dict)
    trees: dict[int, Tree] = field(default_factory=dict)
    settings: Settings | None = None
    fitted_under: str | None = None

    def require_params(self, fingerprint: str | None) -> None:
        """Raise if the model is known to have been fitted with different preprocessing parameters.

        Its thresholds are only valid on the feature scale used in training.
        """
        if self.fitted_under not in (None, fingerprint):
            raise ValueError(
                f"The model {self.name!r} was fitted under other preprocessing parameters; "
                "train it again"
            )

    def fingerprint(self) -> str:
        """Return a short content hash that distinguishes models with the same name."""
        return compute_fingerprint(self.to_document())

    def to_document(self) -> dict:
        """Return the model as a JSON-serialisable dict."""
        return {
            "model_name": self.name,
            "parameters": self.settings.values() if self.settings else None,
            "not_honoured": self.settings.not_honoured() if self.settings else {},
            "fitted_under": self.fitted_under,
            "base_score": self.base_score,
            "weights": self.weights,
            "trees": self.trees,
        }

    @classmethod
    def from_document(cls, document: Mapping) -> Model:
        """Deserialise a model from the output of :meth:`to_document`."""
        return cls(
            name=document["model_name"],
            base_score=document["base_score"],
            weights=document["weights"],
            trees={
                int(tree_no): {
                    int(node_no): Node(*node) for node_no, node in tree.items()
                }
                for tree_no, tree in document["trees"].items()
            },
            settings=Settings.from_values(document["parameters"] or {}),
            fitted_under=document.get("fitted_under"),
        )
