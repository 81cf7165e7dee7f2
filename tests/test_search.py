"""Tests for model settings and hyperparameter search, with cross-validation stubbed out."""

from dataclasses import replace

import pytest

from heliofit.models import search
from heliofit.models.model import Model
from heliofit.models.settings import CANDIDATES, SEARCH_RANGES, Range
from heliofit.models.validation import Score


@pytest.fixture(autouse=True)
def made_up_training(monkeypatch):
    """Stub training with an error minimised at l1=7, row_share=0.65. Return the trial batches."""
    trial_batches = []

    def compute_score(settings):
        error = abs(settings.l1 - 7) / 10 + abs(settings.row_share - 0.65) / 0.4
        return Score([error] * 5, error, error)

    def fake_validated_scores(_, batch, folder):
        trial_batches.append(list(batch))
        return {name: compute_score(batch[name]) for name in batch}

    def fake_fit_models(_, fits):
        return [Model(fit.name, 0.0, settings=fit.settings) for fit in fits]

    monkeypatch.setattr(search, "validated_scores", fake_validated_scores)
    monkeypatch.setattr(search, "fit_models", fake_fit_models)
    return trial_batches


@pytest.mark.parametrize(("name", "n_trials"), [("deep", 50), ("shallow", 100)])
def test_full_search_stays_in_range_and_converges(name, n_trials):
    result = search.tune(None, name)

    assert [trial.number for trial in result.trials] == list(range(1, n_trials + 1))
    for trial in result.trials:
        assert trial.parameters.keys() == SEARCH_RANGES[name].keys()
        for param_name, search_range in SEARCH_RANGES[name].items():
            value = getattr(trial.settings, param_name)
            assert search_range.low <= value <= search_range.high
            assert isinstance(value, type(search_range.low))
    assert (
        result.best.score.mean
        == min(trial.score.mean for trial in result.trials)
        < 0.05
    )
    assert result.model.settings == result.best.settings
    assert result.model.settings.seed == 42
    assert search.tune(None, name) == result


def test_search_requires_ranges_and_at_least_one_trial():
    with pytest.raises(ValueError, match="no search ranges"):
        search.tune(None, "linear")
    with pytest.raises(ValueError, match="one trial"):
        search.tune(None, "deep", n_trials=0)


def test_log_range_is_uniform_on_log_scale():
    rate_range = Range(0.001, 0.1, log=True)
    assert [rate_range.at(frac) for frac in (0, 0.5, 1)] == pytest.approx(
        [0.001, 0.01, 0.1]
    )
    assert rate_range.share_of(0.01) == pytest.approx(0.5)


@pytest.mark.parametrize("full", CANDIDATES.values())
def test_fast_mode_changes_only_trees_and_learning_rate(full):
    fast = full.fast()
    assert fast.n_trees < full.n_trees and fast.learning_rate > full.learning_rate
    full_params = {"n_trees": full.n_trees, "learning_rate": full.learning_rate}
    assert replace(fast, **full_params, full_first_tree=False) == full
    assert fast.not_honoured().keys() - full.not_honoured().keys() == {"learning_rate"}


@pytest.mark.parametrize("name", CANDIDATES)
def test_fast_search_keeps_sampled_rates_and_runs_last_trial_separately(
    name, made_up_training
):
    first, *others = (
        trial.settings for trial in search.tune(None, name, fast=True).trials
    )
    assert made_up_training == [["1", "2"], ["3"]]
    assert first == CANDIDATES[name].fast()
    assert (
        others[0].learning_rate
        == search.tune(None, name, 2).trials[1].settings.learning_rate
    )
    assert len({settings.learning_rate for settings in (first, *others)}) == 3
