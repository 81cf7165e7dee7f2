"""Tests that recipes reuse shared computations and hyperparameter searches run concurrently."""

from threading import Barrier
from unittest.mock import Mock

from heliofit import Recipe
from heliofit.operators import scaling
from heliofit.plans import experiments
from heliofit.plans.preprocess import fit_params, fit_params_per_recipe, prepare_rows
from heliofit.sources.tables import read_table


def test_recipes_clipping_same_values_reuse_quantiles(spark, odd_folder, monkeypatch):
    prepared_df = prepare_rows(read_table(spark, odd_folder, "panel_readings"))
    recipes = [Recipe("iqr"), Recipe("none", "median"), Recipe("percentile")]
    quantiles_spy = Mock(wraps=scaling.exact_quantiles)
    monkeypatch.setattr(scaling, "exact_quantiles", quantiles_spy)
    fitted_params = fit_params_per_recipe(prepared_df, recipes)
    assert quantiles_spy.call_count == 2
    assert [params.recipe for params in fitted_params] == recipes
    assert fitted_params[0] == fit_params(prepared_df, recipes[0])


def test_searches_on_large_dataset_run_concurrently(spark, monkeypatch):
    barrier = Barrier(2, timeout=10)

    def fake_tune_and_save(training, workspace, name, n_trials, fast):
        barrier.wait()
        return Mock(**{"model.name": name, "best.score.mean": 0.5})

    monkeypatch.setattr(experiments, "tune_and_save", fake_tune_and_save)
    monkeypatch.setattr(experiments, "publish_best", Mock())
    searches = experiments.select_after_tuning_all(Mock(rows=spark.range(1)), Mock())
    assert [search.model.name for search in searches] == ["deep", "shallow"]
