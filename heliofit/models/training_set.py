"""The labelled feature matrix, split into folds and materialised for iterative training."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cache, partial

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bit_xor, count, expr, lit, var_pop, xxhash64

from heliofit.functions.sql import array_of, quoted
from heliofit.models.binned import (
    BinnedRows,
    Binner,
    PartitionLayout,
    bin_rows,
    finite_inputs,
)
from heliofit.models.model import Model
from heliofit.models.predict import prediction_by_index, predict_each, prediction
from heliofit.operators.cleaning import filter_labelled
from heliofit.operators.ordering import N_FOLDS, assign_folds_by_counting
from heliofit.operators.reshape import unpivot
from heliofit.schema import LABEL
from heliofit.session import checkpoint, checkpoint_with_totals
from heliofit.sources.files import compute_fingerprint, join

log = logging.getLogger(__name__)

# Training runs hundreds of short jobs, so a task needs enough rows to amortise its start-up cost.
MIN_ROWS_PER_TASK = 50_000
MAX_ROWS_PER_TASK = 1_000_000
# Rows per task grow from the minimum to the maximum only after this task count is reached.
TARGET_TASKS = 64
MAX_CONCURRENT_FITS = 16
# Spark ML has low overhead per pass, but each fit bins, caches and scans the rows separately.
# Above this row count, all fits share one binned copy and its scans instead.
MAX_ROWS_FOR_SPARK_ML = 500_000

VECTOR_COLUMN = "_vector"


@dataclass(frozen=True)
class LabelSummary:
    """Count, mean and population variance of a set of labels."""

    n_rows: int
    mean: float
    variance: float

    @property
    def std(self) -> float:
        """The standard deviation, which is the baseline RMSE of always predicting the mean."""
        return math.sqrt(self.variance)


@dataclass(frozen=True)
class TrainingSet:
    """The ``rows`` to train on: ``row_id``, ``fold``, the label and the model's ``columns``.

    A small set checkpoints these rows. A large one materialises only their binned copy, and
    recomputes ``rows`` from its inputs on each use.

    Attributes:
        fold_starts: the first ``row_id`` of each fold after the first.
        checksum: returns a hash of all rows, used to check whether a cached score is still valid.
        binner: provides the binned copy of a large set. A small set has a ``VECTOR_COLUMN``.
        params_id: the fingerprint of the preprocessing parameters, if known.
    """

    rows: DataFrame
    columns: Mapping[str, str]
    n_folds: int
    fold_labels: Mapping[int, LabelSummary]
    fold_starts: Sequence[int]
    n_partitions: int
    checksum: Callable[[], int]
    binner: Binner | None
    params_id: str | None = None

    @classmethod
    def of(
        cls,
        features: DataFrame,
        labels: DataFrame,
        columns: Mapping[str, str],
        n_folds: int = N_FOLDS,
    ) -> TrainingSet:
        """Build a training set by joining materialised features to finite labels on ``row_id``.

        Both sides are shuffled once, directly into the final partition layout. The layout depends
        only on the ids and row count, so a seed gives the same row samples and the same model
        regardless of input order or cluster size.
        """
        valid_df = filter_labelled(labels).select("row_id", LABEL)
        fold_stats = sorted(
            assign_folds_by_counting(valid_df, n_folds)
            .groupBy("fold")
            .agg(F.min("row_id"), count("*"), avg(LABEL), var_pop(LABEL))
            .collect()
        )
        fold_labels = {fold: LabelSummary(*values) for fold, _, *values in fold_stats}
        n_rows = sum(summary.n_rows for summary in fold_labels.values())
        if n_rows == 0:
            raise ValueError(f"There are no training rows: none has a finite {LABEL}")

        n_partitions = max(
            2,
            min(TARGET_TASKS, n_rows // MIN_ROWS_PER_TASK),
            math.ceil(n_rows / MAX_ROWS_PER_TASK),
        )
        fold_starts = [start for _, start, *_ in fold_stats[1:]]
        layout = PartitionLayout(valid_df, fold_starts, n_partitions)

        log.info("Training set: %d rows of %d columns", n_rows, len(columns))
        columns = dict(columns)
        df, checksum, binner = _materialise_training_rows(
            features, valid_df, layout, columns, n_rows
        )
        return cls(
            df,
            columns,
            n_folds,
            fold_labels,
            fold_starts,
            n_partitions,
            checksum,
            binner,
        )

    def with_bins_in(self, folder: str) -> TrainingSet:
        """Return this set with its bins cached in ``folder`` for later runs with any fold count.

        The cache key is a hash of all rows and columns, so bins from other data are never reused.
        """
        if self.binner is None or dict(self.rows.dtypes)["row_id"] != "bigint":
            return self

        def load_or_compute_bins(n_bins: int) -> BinnedRows:
            key_parts = [
                self.checksum(),
                self.labels().n_rows,
                list(self.columns.items()),
            ]
            path = join(
                folder, compute_fingerprint([*key_parts, self.n_partitions, n_bins])
            )
            if cached := BinnedRows.load(self.rows.sparkSession, path, self.columns):
                return cached.cut_at(self.fold_starts, self.n_partitions)
            binned = self.binner.binned(n_bins)
            binned.save(path)
            return binned

        return replace(self, binner=Binner(load_or_compute_bins))

    def stored_rows(self) -> DataFrame:
        """Return ``rows`` for repeated scans, checkpointing them first for a large set."""
        return checkpoint(self.rows) if self.binner else self.rows

    def with_matrix(self, matrix: DataFrame, columns: Mapping[str, str]) -> TrainingSet:
        """Return the same rows and folds with new features, projected from :meth:`stored_rows`."""
        n_rows = self.labels().n_rows
        df, checksum, binner = _materialise_training_rows(
            matrix, matrix, None, dict(columns), n_rows
        )
        return replace(
            self,
            rows=df,
            columns=dict(columns),
            checksum=checksum,
            binner=binner,
            params_id=None,
        )

    def labels(self, without_fold: int | None = None) -> LabelSummary:
        """Return label statistics over all rows, optionally excluding one fold."""
        summaries = [s for fold, s in self.fold_labels.items() if fold != without_fold]
        n_rows = sum(s.n_rows for s in summaries)
        mean = sum(s.n_rows * s.mean for s in summaries) / n_rows
        sum_squares = sum(
            s.n_rows * (s.variance + (s.mean - mean) ** 2) for s in summaries
        )
        return LabelSummary(n_rows, mean, sum_squares / n_rows)

    def without(self, features: Collection[str]) -> TrainingSet:
        """Return this set with the given features excluded from the model inputs."""
        subset = {
            name: column
            for name, column in self.columns.items()
            if name not in features
        }
        if features and self.binner:
            return replace(
                self, columns=subset, binner=self.binner.select(subset), params_id=None
            )
        return self.with_matrix(self.rows, subset) if features else self

    def predictions(self, models_by_col: Mapping[str, Sequence[Model]]) -> DataFrame:
        """Return ``row_id``, ``fold``, the label, and a prediction column per mapping key.

        Each column maps to either a single model for all rows or one model per fold.
        """
        if binned := self._binned_for(
            [m for models in models_by_col.values() for m in models]
        ):
            return binned.predictions(models_by_col)
        pred_cols = {
            col: (
                prediction_by_index(models, F.col("fold"), self.columns)
                if len(models) > 1
                else prediction(models[0], self.columns)
            )
            for col, models in models_by_col.items()
        }
        return self.rows.withColumns(pred_cols).select(
            "row_id", "fold", LABEL, *models_by_col
        )

    def predict_each(self, models: Sequence[Model]) -> DataFrame:
        """Return ``model_name``, ``row_id``, the label and ``predicted`` per model and row."""
        id_cols = ["row_id", LABEL]
        binned = self._binned_for(models)
        if binned is None:
            return predict_each(self.rows, models, self.columns, id_cols)
        models_by_col = {
            f"_predicted_{index}": [model] for index, model in enumerate(models)
        }
        entries = {
            model.name: {"predicted": col} for col, (model,) in models_by_col.items()
        }
        long_df = unpivot(
            binned.predictions(models_by_col), id_cols, "model_name", entries
        )
        return long_df.select("model_name", *id_cols, "predicted")

    @property
    def fits_at_once(self) -> int:
        """The concurrency limit: just enough fits to saturate all cores, as each caches rows."""
        cores = self.rows.sparkSession.sparkContext.defaultParallelism
        return min(MAX_CONCURRENT_FITS, math.ceil(4 * cores / self.n_partitions))

    def _binned_for(self, models: Sequence[Model]) -> BinnedRows | None:
        """Return the binned copy if these models predict identically on it and on ``rows``."""
        if not (self.binner and models and all(model.settings for model in models)):
            return None
        binned = self.binner.binned(models[0].settings.max_bins)
        return binned if all(map(binned.decides, models)) else None


def _materialise_training_rows(
    features: DataFrame,
    labels: DataFrame,
    layout: PartitionLayout | None,
    columns: Mapping[str, str],
    n_rows: int,
) -> tuple[DataFrame, Callable[[], int], Binner | None]:
    """Return the rows and their checksum. Small sets are checkpointed; large sets get a binner."""
    input_cols = list(map(quoted, columns.values()))
    df = layout.rows(features) if layout else features
    if n_rows > MAX_ROWS_FOR_SPARK_ML:
        hashes_df = features.select(_row_hash(input_cols)).union(
            labels.select(_row_hash([LABEL]))
        )
        checksum = cache(lambda: hashes_df.agg(bit_xor("hash")).first()[0])
        binner = Binner(partial(bin_rows, features, layout, columns, n_rows))
        return df, checksum, binner
    vector = array_to_vector(expr(array_of(finite_inputs(columns), "DOUBLE")))
    checkpointed_df, (checksum_value,) = checkpoint_with_totals(
        df.withColumn(VECTOR_COLUMN, vector),
        bit_xor(xxhash64("row_id", "fold", LABEL, *input_cols)),
    )
    return checkpointed_df, lambda: checksum_value, None


def _row_hash(columns: Sequence[str]) -> Column:
    """Hash a row's id and columns, salted with the first column name to distinguish tables."""
    return xxhash64(lit(columns[0] if columns else ""), "row_id", *columns).alias(
        "hash"
    )
