"""Predict solar panel efficiency from sensor readings with Apache Spark."""

from heliofit.models.settings import Settings
from heliofit.params import FittedParams, Recipe
from heliofit.plans.training import run_steps
from heliofit.scorer import Scorer
from heliofit.session import build_session
from heliofit.sources.artifacts import Workspace

__all__ = [
    "FittedParams",
    "Recipe",
    "Scorer",
    "Settings",
    "Workspace",
    "build_session",
    "run_steps",
]
