"""Helpers to escape SQL identifiers and literals, and apply many expressions in one projection."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame


def quoted(column: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + column.replace("`", "``") + "`"


def text(value: str) -> str:
    """Build a string literal, hex-encoding text that the parser would unescape or substitute."""
    if re.search(r"['\\$]", value):
        return f"CAST(X'{value.encode().hex()}' AS STRING)"
    return f"'{value}'"


def number(value: float | None) -> str:
    """Build a full-precision double literal. None and NaN become null."""
    if value is None or math.isnan(value):
        return "CAST(NULL AS DOUBLE)"
    if math.isinf(value):
        return f"CAST('{value}' AS DOUBLE)"
    return f"({float(value)!r}D)"


def array_of(items: Iterable[str], item_type: str) -> str:
    """Build an array expression that keeps its element type even when empty."""
    return f"CAST(array({', '.join(items)}) AS ARRAY<{item_type}>)"


def project(
    df: DataFrame, keep_columns: Sequence[str], expressions: Mapping[str, str]
) -> DataFrame:
    """Select ``keep_columns``, followed by each expression aliased to its key."""
    aliased = (
        f"{expression} AS {quoted(name)}" for name, expression in expressions.items()
    )
    return df.selectExpr(*map(quoted, keep_columns), *aliased)


def with_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """``DataFrame.withColumns`` for SQL strings: replace columns in place and append new ones."""
    names_by_lower = {name.lower(): name for name in expressions}
    passthrough = {
        names_by_lower.get(name.lower(), name): quoted(name) for name in df.columns
    }
    return project(df, (), {**passthrough, **expressions})
