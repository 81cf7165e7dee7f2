"""Parquet and CSV table I/O, and conversion between small DataFrames and Python values."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, StructType

from heliofit.schema import TABLE_SCHEMAS
from heliofit.sources.files import join

# RFC 4180 with a header. Spark's defaults would escape with backslashes and trim written values.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# On a local file system, Hadoop writes a hidden checksum file per output file and may spawn a process
# to set each file's permissions. With a directory per batch, that costs more than writing the rows.
_FILE_SYSTEM_SETTING = "fs.file.impl"
_NO_CHECKSUM_OPTIONS = {
    _FILE_SYSTEM_SETTING: "org.apache.hadoop.fs.RawLocalFileSystem",
    f"{_FILE_SYSTEM_SETTING}.disable.cache": True,
}


def table_location(data_dir: str, name: str) -> str:
    """Return the path of a named table in a data directory."""
    return join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a named table from a data directory using its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        table_location(data_dir, name)
    )


def parquet_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a Parquet writer with dictionary encoding off for doubles, which rarely repeat."""
    double_columns = (
        column.name for column in rows.schema if column.dataType == DoubleType()
    )
    options = {f"parquet.enable.dictionary#{name}": False for name in double_columns}
    return rows.write.format("parquet").options(**options)


def write_parquet(rows: DataFrame, location: str) -> DataFrame:
    """Write a job output as Parquet, overwriting any existing data, and read it back."""
    parquet_writer(rows).save(location, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


def write_csv(
    rows: DataFrame,
    location: str,
    partition_by: Sequence[str] = (),
    mode: str = "overwrite",
) -> None:
    """Write a job output as CSV files with a header."""
    writer = rows.write.partitionBy(list(partition_by)).option(
        "partitionOverwriteMode", "static"
    )
    config_keys = (_FILE_SYSTEM_SETTING, f"spark.hadoop.{_FILE_SYSTEM_SETTING}")
    if partition_by and not any(
        rows.sparkSession.conf.get(key, None) for key in config_keys
    ):
        writer = writer.options(**_NO_CHECKSUM_OPTIONS)
    writer.csv(location, mode=mode, **CSV_OPTIONS)


def write_report(
    summary: DataFrame, location: str, order: str, partition_by: Sequence[str] = ()
) -> None:
    """Write a small summary, such as a leaderboard, as one sorted CSV file per partition."""
    sorted_df = summary.coalesce(1).sortWithinPartitions(*partition_by, order)
    write_csv(sorted_df, location, partition_by)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python tuples, using Arrow to avoid Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def collect_at_most(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect up to ``limit`` rows; raise if there are more, rather than exhaust driver memory."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"There are more than {limit:,} {description}")
    return collected
