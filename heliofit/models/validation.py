"""Cross-validation on the contiguous folds of a training set."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame

from heliofit.models.boosting import Fit, fit_models
from heliofit.models.model import Model
from heliofit.models.settings import Settings
from heliofit.models.training_set import TrainingSet
from heliofit.operators.reshape import unpivot
from heliofit.operators.residuals import fold_scores, add_residuals
from heliofit.schema import LABEL
from heliofit.sources.files import (
    exists,
    compute_fingerprint,
    join,
    write_json_atomic,
    read_json,
)


@dataclass(frozen=True)
class Score:
    """A model's held-out RMSE per fold, and the pooled and mean RMSE from ``fold_scores``."""

    fold_rmse: list[float]
    pooled: float
    mean: float


@dataclass(frozen=True)
class ValidationResult:
    """The result of :func:`cross_validate`.

    Attributes:
        predictions: out-of-fold predictions, with ``fold``, the label and ``predicted`` for each
            model and training row.
        models: the models fitted on all rows, if requested.
    """

    predictions: DataFrame
    models: dict[str, Model]

    def fold_scores(self) -> DataFrame:
        """Return the scores as a DataFrame with one row per model and fold."""
        return fold_scores(add_residuals(self.predictions))

    def scores(self) -> dict[str, Score]:
        """Return the scores keyed by model name."""
        scores: dict[str, Score] = {}
        for row in sorted(self.fold_scores().collect()):
            score = Score([], row.cv_rmse_pooled, row.cv_rmse_mean)
            scores.setdefault(row.model_name, score).fold_rmse.append(row.rmse)
        return scores


def cross_validate(
    training: TrainingSet, candidates: Mapping[str, Settings], fit_on_all: bool = False
) -> ValidationResult:
    """Fit each candidate once per held-out fold and compute out-of-fold predictions in one scan."""
    folds = range(training.n_folds)
    if len(training.fold_labels) < len(folds):
        raise ValueError(f"{len(folds)} folds need at least as many training rows")
    fits = [
        Fit(name, settings, fold)
        for name, settings in candidates.items()
        for fold in ([*folds, None] if fit_on_all else folds)
    ]
    fitted_models = {
        (fit.name, fit.without_fold): model
        for fit, model in zip(fits, fit_models(training, fits))
    }
    models_by_col, entries = {}, {}
    for index, (name, settings) in enumerate(candidates.items()):
        col = f"_predicted_{index}"
        models_by_col[col] = [fitted_models[name, fold] for fold in folds]
        entries[name] = {"n_trees": str(settings.n_trees), "predicted": col}
    wide_df = training.predictions(models_by_col)
    predictions = unpivot(wide_df, ["row_id", "fold", LABEL], "model_name", entries)
    return ValidationResult(
        predictions.select(
            "model_name", "row_id", "fold", "n_trees", LABEL, "predicted"
        ),
        {name: model for (name, fold), model in fitted_models.items() if fold is None},
    )


def validated_scores(
    training: TrainingSet, candidates: Mapping[str, Settings], folder: str | None = None
) -> dict[str, Score]:
    """Return the :func:`cross_validate` scores, caching them in ``folder`` if one is given.

    Settings with a cached score for the same rows, columns and folds are not refitted.
    """
    if folder is None:
        return cross_validate(training, candidates).scores()
    spark = training.rows.sparkSession
    paths, missing = _score_locations(training, candidates, folder)
    if missing:
        scores = validated_scores(
            training, {name: candidates[name] for name in missing.values()}
        )
        _save_scores(spark, missing, candidates, scores)
    return {
        name: Score(**read_json(spark, path)["score"]) for name, path in paths.items()
    }


def fit_and_validate(
    training: TrainingSet, candidates: Mapping[str, Settings], folder: str
) -> list[Model]:
    """Fit each candidate on all rows, and cache any missing :func:`validated_scores`.

    On binned rows, the cross-validation fits share their scans with the fits on all rows.
    """
    _, missing = _score_locations(training, candidates, folder)
    models = {}
    if missing:
        unscored = {name: candidates[name] for name in missing.values()}
        validation = cross_validate(training, unscored, fit_on_all=True)
        _save_scores(
            training.rows.sparkSession, missing, candidates, validation.scores()
        )
        models |= validation.models
    if remaining_fits := [
        Fit(name, candidates[name]) for name in candidates if name not in models
    ]:
        models |= {model.name: model for model in fit_models(training, remaining_fits)}
    return [models[name] for name in candidates]


def _score_locations(
    training: TrainingSet, candidates: Mapping[str, Settings], folder: str
) -> tuple[dict[str, str], dict[str, str]]:
    """Return each candidate's score path, and a path-to-candidate mapping of the cache misses."""
    spark = training.rows.sparkSession
    key_parts = [training.checksum(), list(training.columns), training.n_folds]
    paths = {
        name: join(
            folder, f"{compute_fingerprint([*key_parts, settings.values()])}.json"
        )
        for name, settings in candidates.items()
    }
    return paths, {
        path: name for name, path in paths.items() if not exists(spark, path)
    }


def _save_scores(
    spark: SparkSession,
    names: Mapping[str, str],
    candidates: Mapping[str, Settings],
    scores: Mapping[str, Score],
) -> None:
    for path, name in names.items():
        record = {
            "parameters": candidates[name].values(),
            "score": asdict(scores[name]),
        }
        write_json_atomic(spark, path, record)
