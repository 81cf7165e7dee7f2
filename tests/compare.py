"""Helpers for comparing Spark results with DuckDB and reading job outputs."""

from __future__ import annotations

import csv
import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from heliofit.schema import TABLE_SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in a data directory."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            table_path = Path(data_dir, f"{name}.parquet")
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows, ignoring row order; float tolerance is 1e-9."""
    actual, expected = (
        table if isinstance(table, pa.Table) else table.toArrow()
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert list(map(_normalise_type, actual.schema.types)) == list(
        map(_normalise_type, expected.schema.types)
    )
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in expected.column_names:
        if pa.types.is_floating(expected[name].type):
            assert (
                actual[name].is_null().to_pylist()
                == expected[name].is_null().to_pylist()
            ), name
            np.testing.assert_allclose(
                actual[name].to_numpy(),
                expected[name].to_numpy(),
                1e-9,
                1e-9,
                err_msg=name,
            )
        else:
            assert actual[name].to_pylist() == expected[name].to_pylist(), name


def assert_rank_within(
    estimate: float, values: Iterable[float], probability: float, relative_error: float
) -> None:
    """Assert that a quantile estimate's rank is within ``relative_error``, plus or minus one rank."""
    sorted_values = sorted(values)
    min_rank = max(
        math.floor((probability - relative_error) * len(sorted_values)) - 1, 1
    )
    max_rank = min(
        math.ceil((probability + relative_error) * len(sorted_values)) + 1,
        len(sorted_values),
    )
    assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def read_csv_parts(directory: Path | str) -> list[dict[str, str]]:
    """Read the rows of all CSV files in a directory, in file name order."""
    rows = []
    for part in sorted(Path(directory).glob("*.csv")):
        with part.open(encoding="utf-8", newline="") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def _normalise_type(column_type: pa.DataType) -> str:
    if pa.types.is_list(column_type):
        return f"list of {column_type.value_type}"
    return "timestamp" if pa.types.is_timestamp(column_type) else str(column_type)


def _sort_table(table: pa.Table) -> pa.Table:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
