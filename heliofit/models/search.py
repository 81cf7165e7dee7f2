"""Hyperparameter search that minimises cross-validated error."""

from __future__ import annotations

import logging
import math
import random
from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from heliofit.models.boosting import Fit, fit_models
from heliofit.models.model import Model
from heliofit.models.settings import (
    CANDIDATES,
    FAST_TRIALS,
    SEARCH_RANGES,
    SEARCH_TRIALS,
    Range,
    Settings,
)
from heliofit.models.training_set import TrainingSet
from heliofit.models.validation import Score, validated_scores
from heliofit.sources.tables import create_local_df

log = logging.getLogger(__name__)

TRIALS_PER_ROUND = 4
# Fraction of trials sampled from the whole search space.
EXPLORATION_FRACTION = 1 / 3
# Standard deviation for sampling the remaining trials around the best, as a fraction of each range.
FIRST_SPREAD, LAST_SPREAD = 0.25, 0.03


@dataclass(frozen=True)
class Trial:
    """One evaluated configuration. ``point`` holds its normalised position in each search range."""

    number: int
    point: dict[str, float]
    settings: Settings
    score: Score

    @property
    def parameters(self) -> dict[str, float]:
        """The values of the tuned hyperparameters."""
        return {name: float(getattr(self.settings, name)) for name in self.point}


@dataclass(frozen=True)
class SearchResult:
    """All trials of a search, the best trial, and its model refitted on all rows."""

    trials: list[Trial]
    best: Trial
    model: Model

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per trial."""
        rows = (
            (
                trial.number,
                trial.parameters,
                trial.score.fold_rmse,
                trial.score.mean,
                trial is self.best,
            )
            for trial in self.trials
        )
        schema = (
            "trial_no int, parameters map<string, double>, fold_rmse array<double>, "
            "cv_rmse double, is_best boolean"
        )
        return create_local_df(spark, rows, schema)


def tune(
    training: TrainingSet,
    name: str,
    n_trials: int | None = None,
    fast: bool = False,
    score_folder: str | None = None,
) -> SearchResult:
    """Tune a candidate's hyperparameters to minimise mean fold RMSE, and refit the best trial.

    The first trial uses the candidate's own settings, followed by a random exploration phase.
    The rest are sampled around the best trial so far with decreasing variance. Trials run in
    rounds of concurrent fits. The candidate's seed makes the search reproducible.

    Args:
        fast: cap the number of trees per trial. Other sampled settings are unchanged.
        score_folder: where scores are cached, so that an interrupted search can resume.
    """
    if name not in SEARCH_RANGES:
        raise ValueError(f"There are no search ranges for the model {name!r}")
    if n_trials is None:
        n_trials = FAST_TRIALS if fast else SEARCH_TRIALS[name]
    if n_trials < 1:
        raise ValueError("A search needs at least one trial")
    start = CANDIDATES[name]
    ranges = SEARCH_RANGES[name]
    rng = random.Random(start.seed)
    clamped = {
        param: bounds.nearest(getattr(start, param)) for param, bounds in ranges.items()
    }
    baseline = start.fast() if fast else replace(start, **clamped)
    n_exploration = min(n_trials, max(2, math.floor(EXPLORATION_FRACTION * n_trials)))

    trials: list[Trial] = []
    while len(trials) < n_trials:
        phase_end = n_exploration if len(trials) < n_exploration else n_trials
        trial_nos = range(
            len(trials) + 1, min(len(trials) + TRIALS_PER_ROUND, phase_end) + 1
        )
        history = trials if len(trials) >= n_exploration else []
        points = {
            i: _sample_point(ranges, rng, history, (i - 1) / n_trials)
            for i in trial_nos
        }
        batch = {
            str(i): _point_to_settings(start, ranges, points[i], fast)
            for i in trial_nos
        }
        if not trials:
            points[1], batch["1"] = _settings_to_point(baseline, ranges), baseline
        scores = validated_scores(training, batch, score_folder)
        trials += [
            Trial(i, points[i], batch[str(i)], scores[str(i)]) for i in trial_nos
        ]
        log.info(
            "%s: RMSE %.6f after %d trials",
            name,
            _best_trial(trials).score.mean,
            len(trials),
        )

    best = _best_trial(trials)
    return SearchResult(
        trials, best, fit_models(training, [Fit(name, best.settings)])[0]
    )


def _best_trial(trials: list[Trial]) -> Trial:
    return min(trials, key=lambda trial: (trial.score.mean, trial.number))


def _settings_to_point(
    settings: Settings, ranges: Mapping[str, Range]
) -> dict[str, float]:
    return {
        name: bounds.share_of(getattr(settings, name))
        for name, bounds in ranges.items()
    }


def _sample_point(
    ranges: Mapping[str, Range],
    rng: random.Random,
    trials: list[Trial],
    progress: float,
) -> dict[str, float]:
    if not trials:
        return {name: rng.random() for name in ranges}
    decay_progress = (progress - EXPLORATION_FRACTION) / (1 - EXPLORATION_FRACTION)
    sigma = FIRST_SPREAD + (LAST_SPREAD - FIRST_SPREAD) * decay_progress
    best_point = _best_trial(trials).point
    # Reflect samples at the range bounds, where they would otherwise accumulate.
    return {
        name: 1 - abs(1 - rng.gauss(best_point[name], sigma) % 2) for name in ranges
    }


def _point_to_settings(
    start: Settings, ranges: Mapping[str, Range], point: Mapping[str, float], fast: bool
) -> Settings:
    settings = replace(
        start, **{name: bounds.at(point[name]) for name, bounds in ranges.items()}
    )
    return settings.with_few_trees() if fast else settings
