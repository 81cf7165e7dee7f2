"""Batch and streaming readers for the queries' raw input tables.

Each query is a complete job, so it tunes the session for the wide readings schema. Operators
never change the session configuration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from heliofit.schema import TABLE_SCHEMAS
from heliofit.session import limit_generated_methods
from heliofit.sources.tables import read_table, table_location
from heliofit.streaming.runtime import parquet_stream


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    limit_generated_methods(spark)
    return read_table(spark, data_dir, table_name)


def stream_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table's files as a streaming DataFrame."""
    limit_generated_methods(spark)
    return parquet_stream(
        spark, table_location(data_dir, table_name), TABLE_SCHEMAS[table_name]
    )
