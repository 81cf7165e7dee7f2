"""The scoring call history, shared by all scoring modes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, current_timestamp, lit

from heliofit.schema import PREDICTED
from heliofit.sources.files import join
from heliofit.sources.stored_table import StoredTable

SUMMARY_SCHEMA = "prediction_count bigint, prediction_mean double, prediction_min double, prediction_max double"


def prediction_summary_aggregates() -> list[Column]:
    """Return the ``SUMMARY_SCHEMA`` aggregates stored with each history or ledger entry."""
    return [
        count(PREDICTED).alias("prediction_count"),
        avg(PREDICTED).alias("prediction_mean"),
        F.min(PREDICTED).alias("prediction_min"),
        F.max(PREDICTED).alias("prediction_max"),
    ]


class CallHistory:
    """An append-only table with one entry for each call that returned predictions.

    Entries are keyed by ``call_kind``, ``call_id`` and ``run_id``. Writes are idempotent, so a job
    can safely be rerun after failing at any point. Jobs that reuse ids for different calls, such
    as a daily file with a fixed name, must each use a unique run id.
    """

    def __init__(self, spark: SparkSession, base_dir: str, run_id: str = ""):
        schema = (
            "call_kind string, call_id string, run_id string, called_at timestamp, "
            f"model_name string, input_rows bigint, input_columns int, {SUMMARY_SCHEMA}"
        )
        self._table = StoredTable(
            spark, join(base_dir, "call_history"), schema, "call_id"
        )
        self._run_id = run_id

    def read(self) -> DataFrame:
        """Return the entries from all runs."""
        return self._table.read()

    def record(self, call_kind: str, model_name: str, calls: DataFrame) -> None:
        """Append calls not yet logged. Each needs a ``call_id``, input shape and summary."""
        metadata = {
            "call_kind": call_kind,
            "run_id": self._run_id,
            "model_name": model_name,
        }
        entries = calls.withColumns(
            {
                "call_id": col("call_id").cast("string"),
                "called_at": current_timestamp(),
                **{name: lit(value) for name, value in metadata.items()},
            }
        )
        self._table.append(
            self._table.unseen(entries, ["call_id", "call_kind", "run_id"])
        )
