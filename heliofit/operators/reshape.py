"""Helpers for unpivoting DataFrames from wide to long format."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from heliofit.functions.sql import quoted, text
from heliofit.schema import CATEGORIES


def unpivot(
    rows: DataFrame,
    id_cols: Sequence[str],
    variable_col: str,
    variables: Mapping[str, Mapping[str, str]],
) -> DataFrame:
    """Emit a row per input row and variable: its name in ``variable_col``, then its expressions."""
    structs = (
        f"struct({text(name)} AS {variable_col}, "
        + ", ".join(f"{sql} AS {column}" for column, sql in exprs.items())
        + ")"
        for name, exprs in variables.items()
    )
    return rows.selectExpr(
        *map(quoted, id_cols), f"inline(array({', '.join(structs)}))"
    )


def unpivot_categories(rows: DataFrame, id_cols: Sequence[str] = ()) -> DataFrame:
    """Emit a row per input row and ``category``, replacing a null ``category_level`` with ''."""
    level_exprs = {
        name: {"category_level": f"coalesce({name}, '')"} for name in CATEGORIES
    }
    return unpivot(rows, id_cols, "category", level_exprs)


def aggregate_and_unpivot(
    rows: DataFrame,
    keys: Sequence[str],
    variable_col: str,
    variables: Mapping[str, Mapping[str, str]],
) -> DataFrame:
    """Return one row per group and variable with that variable's aggregates.

    All aggregates are computed in a single aggregation and only the results are unpivoted, so the
    input rows are not replicated for each variable.
    """
    unique_exprs = dict.fromkeys(
        sql for exprs in variables.values() for sql in exprs.values()
    )
    aliases = {sql: f"_total_{index}" for index, sql in enumerate(unique_exprs)}
    aggregated = rows.groupBy(*keys).agg(
        *(expr(f"{sql} AS {alias}") for sql, alias in aliases.items())
    )
    unpivot_exprs = {
        name: {column: aliases[sql] for column, sql in exprs.items()}
        for name, exprs in variables.items()
    }
    return unpivot(aggregated, keys, variable_col, unpivot_exprs)
