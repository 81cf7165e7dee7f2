"""Predict efficiency for new readings using saved preprocessing parameters and a saved model."""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, when

from heliofit.models.importance import compute_feature_importance
from heliofit.models.model import Model
from heliofit.models.predict import prediction
from heliofit.operators.cleaning import clean, coerce_types, impute_with_values
from heliofit.operators.scaling import build_feature_matrix
from heliofit.params import FittedParams
from heliofit.schema import PREDICTED
from heliofit.session import checkpoint, run_concurrently
from heliofit.sources.artifacts import (
    BEST_MODEL,
    Workspace,
    info_location,
    load_model,
    load_params,
    models_from_tables,
    params_from_tables,
)
from heliofit.sources.files import exists, read_json
from heliofit.sources.history import CallHistory, prediction_summary_aggregates
from heliofit.sources.requests import (
    explode_records,
    parse_payloads,
    explode_and_repair_records,
)
from heliofit.sources.tables import table_location, create_local_df


@dataclass(frozen=True)
class Scorer:
    """Scores readings with fitted preprocessing parameters and a model.

    ``info`` holds the model's metadata (name, score and hyperparameters). If ``history`` is set,
    every scored table, record, batch, file and request is logged.
    """

    spark: SparkSession
    params: FittedParams
    model: Model
    info: Mapping
    history: CallHistory | None = None

    @classmethod
    def load(
        cls, spark: SparkSession, artifacts_dir: str, model_path: str | None = None
    ) -> Scorer:
        """Load a scorer from a training workspace or a data directory with the saved tables.

        Rejects a model that was fitted with different preprocessing parameters.

        Args:
            model_path: path to a model JSON file to use instead of the best model.
        """
        workspace = Workspace(artifacts_dir)
        has_tables = exists(spark, table_location(artifacts_dir, "saved_scaling"))
        if not has_tables or exists(spark, workspace.params):
            params = load_params(spark, workspace.params)
            return cls._with_document(spark, params, model_path or workspace.best_model)
        if model_path:
            return cls._with_document(
                spark, params_from_tables(spark, artifacts_dir), model_path
            )

        read_params = partial(params_from_tables, spark, artifacts_dir)
        read_models = partial(models_from_tables, spark, artifacts_dir, [BEST_MODEL])
        params, models = run_concurrently(spark, [read_params, read_models])
        if not models:
            raise FileNotFoundError(
                f"Missing input: the model {BEST_MODEL} in {artifacts_dir}"
            )
        return cls(spark, params, models[0], _build_default_info(models[0]))

    @classmethod
    def _with_document(
        cls, spark: SparkSession, params: FittedParams, model_path: str
    ) -> Scorer:
        model = load_model(spark, model_path)
        info_path = info_location(model_path)
        model.require_params(params.fingerprint())
        info = (
            read_json(spark, info_path)
            if exists(spark, info_path)
            else _build_default_info(model)
        )
        return cls(spark, params, model, info)

    def logging_to(self, history_dir: str, run_id: str = "") -> Scorer:
        """Return a copy of this scorer that logs to a :class:`CallHistory` in ``history_dir``."""
        return replace(self, history=CallHistory(self.spark, history_dir, run_id))

    def log(self, call_type: str, summaries: DataFrame) -> None:
        """Append summaries of served predictions to the call history, if one is configured."""
        if self.history:
            self.history.record(call_type, self.model.name, summaries)

    def score_matrix(self, matrix: DataFrame) -> DataFrame:
        """Add ``predicted_efficiency`` to a preprocessed feature matrix."""
        if missing := [
            name for name in self.params.columns.values() if name not in matrix.columns
        ]:
            raise ValueError(f"The matrix lacks the columns {missing}")
        return matrix.withColumn(PREDICTED, prediction(self.model, self.params.columns))

    def score_repaired(
        self, readings: DataFrame, passthrough_cols: Sequence[str]
    ) -> DataFrame:
        """Return ``passthrough_cols`` and ``predicted_efficiency`` for typed, cleaned readings."""
        return self.score_matrix(
            build_feature_matrix(readings, self.params, passthrough_cols)
        ).select(*passthrough_cols, PREDICTED)

    def score_table(
        self,
        readings: DataFrame,
        passthrough_cols: Sequence[str] = ("row_id",),
        call_id: str | None = None,
    ) -> DataFrame:
        """Score raw readings as one batch, deduplicating rows and imputing with batch medians.

        Args:
            call_id: idempotency key for the call history, so that a retry isn't logged twice.
        """
        prepared_df = (
            clean(readings) if self.params.recipe.repair else coerce_types(readings)
        )
        scored_df = self.score_repaired(prepared_df, passthrough_cols)
        if self.history:
            scored_df = checkpoint(scored_df)
            input_shape = readings.count(), len(readings.drop("row_id").columns)
            self._log_call("table", call_id, input_shape, scored_df)
        return scored_df

    def score_rows(
        self, readings: DataFrame, passthrough_cols: Sequence[str]
    ) -> DataFrame:
        """Score each raw reading in a batch or streaming DataFrame independently, with no shuffle.

        Negative voltage or current is imputed with the saved training median, not a batch median.
        """
        typed_df = coerce_types(readings)
        if self.params.recipe.repair:
            typed_df = impute_with_values(typed_df, self.params.valid_medians)
        return self.score_repaired(typed_df, passthrough_cols)

    def score_payloads(self, requests: DataFrame) -> DataFrame:
        """Score each request's JSON ``payload`` as a separate batch, with no shuffle.

        Returns one row per record, with ``record_no`` and the request's other columns. A request
        with an invalid payload yields one row with a null ``record_no`` and a null prediction.
        """
        parsed_df = parse_payloads(requests)
        records = (
            explode_and_repair_records(parsed_df)
            if self.params.recipe.repair
            else explode_records(parsed_df)
        )
        passthrough_cols = [name for name in requests.columns if name != "payload"]
        scored_df = self.score_repaired(records, [*passthrough_cols, "record_no"])
        return scored_df.withColumn(
            PREDICTED, when(isnotnull("record_no"), col(PREDICTED))
        )

    def predict_records(
        self, records: Sequence[Mapping], call_id: str | None = None
    ) -> list[float]:
        """Return predictions for a Python list of readings, in input order."""
        payload = json.dumps(
            [
                {name: _to_strict_json(value) for name, value in record.items()}
                for record in records
            ],
            default=str,
        )
        scored_df = self.score_payloads(
            create_local_df(self.spark, [(payload,)], "payload string")
        )
        rows = sorted(scored_df.dropna().collect())
        if self.history and rows:
            input_shape = len(records), len(
                {name for record in records for name in record}
            )
            predictions = create_local_df(
                self.spark, rows, f"record_no int, {PREDICTED} double"
            )
            self._log_call("records", call_id, input_shape, predictions)
        return [row[PREDICTED] for row in rows]

    def predict_record(self, record: Mapping, call_id: str | None = None) -> float:
        """Return the prediction for a single reading."""
        return self.predict_records([record], call_id)[0]

    def feature_importance(self) -> DataFrame:
        """Return the model's features in descending order of importance."""
        return compute_feature_importance(
            self.spark, [self.model], self.params.columns
        ).orderBy("place")

    def _log_call(
        self,
        call_type: str,
        call_id: str | None,
        input_shape: tuple[int, int],
        scored_df: DataFrame,
    ) -> None:
        summary = scored_df.agg(
            lit(call_id or uuid.uuid4().hex).alias("call_id"),
            lit(input_shape[0]).cast("bigint").alias("input_rows"),
            lit(input_shape[1]).alias("input_columns"),
            *prediction_summary_aggregates(),
        )
        self.log(call_type, summary)


def _build_default_info(model: Model) -> dict:
    settings = model.settings.values() if model.settings else None
    return {"model_name": model.name, "cv_rmse": None, "parameters": settings}


def _to_strict_json(value):
    """Convert NaN to None and infinity to a string, since JSON supports neither.

    The sensor value parser accepts the string form of infinity.
    """
    if isinstance(value, float) and not math.isfinite(value):
        return None if math.isnan(value) else str(value)
    return value
