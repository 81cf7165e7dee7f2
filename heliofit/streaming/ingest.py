"""Build the training table from a stream of labelled readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from heliofit.operators.cleaning import coerce_types, deduplicate_readings
from heliofit.schema import INPUTS, LABEL, TYPED_READINGS_SCHEMA
from heliofit.sources.files import join
from heliofit.sources.stored_table import StoredTable
from heliofit.streaming.runtime import each_increment, start

# Duplicates share a timestamp, so listing it first lets lookups prune the table's blocks by time.
_DEDUP_COLUMNS = ("measured_at", "panel_id", *INPUTS, LABEL)


def ingest_readings(
    readings: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append typed, deduplicated readings to :func:`ingested_readings_table`.

    Each reading keeps the ``row_id`` of whichever duplicate arrives first.
    """
    table = ingested_readings_table(readings.sparkSession, output_dir)

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        new_readings = table.unseen(deduplicate_readings(batch_df), _DEDUP_COLUMNS)
        table.append(new_readings.sortWithinPartitions("measured_at"), load_id)

    return start(
        each_increment(
            coerce_types(readings).select("row_id", *_DEDUP_COLUMNS), process_batch
        ),
        output_dir,
        trigger_interval,
    )


def ingested_readings_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the typed training table built by :func:`ingest_readings`."""
    return StoredTable(
        spark, join(output_dir, "readings"), TYPED_READINGS_SCHEMA, _DEDUP_COLUMNS[0]
    )
