"""Exact and approximate quantiles of multiple columns, globally or per group.

Spark's exact ``percentile`` holds all values of a group in one task, and a full sort shuffles
every value. The exact method here avoids both, and scans the table twice regardless of its size:

1. Build a histogram over the cells (bins) of a fixed, order-preserving grid. Counts are aggregated
   map-side before the shuffle, and cumulative counts identify the few cells with the target ranks.
2. Filter to the values in those cells. Subdivide the cells until each is small enough for one
   task, then sort the remaining values.

A heavily repeated value, such as one in a third of the rows, is resolved from its count alone. For
global quantiles of a wide table, tasks count and filter values column by column instead of
exploding them into rows.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    collect_list,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    sort_array,
)

from heliofit.functions.cells import (
    COUNTS_SCHEMA,
    VALUES_SCHEMA,
    count_cells,
    count_values_in_ranges,
)
from heliofit.functions.numbers import interpolate, median_of_sorted
from heliofit.functions.sql import array_of, number, project, quoted, text
from heliofit.operators.joins import join_lookup, size_in_bytes
from heliofit.operators.reshape import aggregate_and_unpivot
from heliofit.session import checkpoint, checkpoint_with_totals

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
TAILS_AND_QUARTILES = {"p01": 0.01, **QUARTILES, "p99": 0.99}
DEFAULT_RANK_ERROR = 0.001

# Maximum number of values per cell or group to sort in a single task.
SORTABLE_ROWS = 100_000
SUBCELLS = 4096
# With at least this many columns, Python workers are cheaper than exploding to one row per value.
WIDE_TABLE_THRESHOLD = 8

# Log-scale cells, each about 0.4% wide. The logarithm of a double is greater than -750, so the
# grid preserves the order of all doubles and has at most 768,001 cells regardless of table size.
# Nulls map to a sentinel cell below all others. If the expression were nullable, a join's null
# check would evaluate it a second time.
_GRID_CELL = "int(coalesce(floor(signum(value) * (least(ln(abs(value)), 750) + 750) * 256), -1000000))"


def exact_quantiles(
    rows: DataFrame,
    columns: Sequence[str],
    probabilities: Mapping[str, float],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Compute linearly interpolated quantiles of double columns, which must not contain NaN.

    ``rows`` is scanned twice, so pass a materialized DataFrame or a projection of one.

    Args:
        probabilities: mapping of output column name to probability.
        keys: grouping columns, which must not be null.

    Returns:
        One row per group and ``feature`` with the non-null count ``n_values``, each quantile, and
        the two values it is interpolated between as ``<name>_low`` and ``<name>_high``.
    """
    if not keys and len(columns) >= WIDE_TABLE_THRESHOLD:
        return _quantiles_by_column(rows, columns, probabilities)
    series_keys = [*keys, "_column"]
    values = _long_form(rows, columns, keys)
    cells = _count_by_cell(values, [*series_keys, "cell"])
    if not keys:
        global_group = rows.sparkSession.range(1, numPartitions=1).select()
        cells = _with_empty_cells(cells, global_group, len(columns))
    candidates = _refine_target_cells(
        values,
        _find_initial_target_cells(cells, series_keys, probabilities),
        series_keys,
        probabilities,
    )
    return _select_quantiles(candidates, columns, probabilities, keys)


def leave_fold_out_quantiles(
    rows: DataFrame,
    columns: Sequence[str],
    probabilities: Mapping[str, float],
    n_folds: int,
) -> DataFrame:
    """Compute :func:`exact_quantiles` for each ``fold`` over the rows of all other folds.

    Each row contributes to several folds, but only cell counts and rows in target cells are
    replicated, so computing all folds costs little more than computing one.
    """
    series_keys = ["fold", "_column"]
    other_folds = explode(array_remove(lit(list(range(n_folds))), col("fold")))
    values = _long_form(rows, columns, ["fold"])
    fold_counts = _count_by_cell(values, [*series_keys, "cell"]).withColumn(
        "fold", other_folds
    )
    cells = _merge_cell_counts(fold_counts, [*series_keys, "cell"])
    folds = rows.sparkSession.range(n_folds, numPartitions=1).selectExpr(
        "int(id) AS fold"
    )
    targets = _find_initial_target_cells(
        _with_empty_cells(cells, folds, len(columns)), series_keys, probabilities
    )

    distinct_cells = targets.mixed.select("_column", "cell").distinct()
    values = join_lookup(
        values, distinct_cells, ["_column", "cell"], lookup_bytes=targets.n_bytes
    )
    candidates = _refine_target_cells(
        values.withColumn("fold", other_folds), targets, series_keys, probabilities
    )
    return _select_quantiles(candidates, columns, probabilities, ["fold"])


def approx_quantiles(
    rows: DataFrame,
    columns: Sequence[str],
    probabilities: Mapping[str, float],
    keys: Sequence[str] = (),
    rank_error: float = DEFAULT_RANK_ERROR,
) -> DataFrame:
    """Approximate :func:`exact_quantiles` in a single scan using mergeable sketches.

    Each estimate is a value whose rank is off by at most ``rank_error`` times ``n_values``.
    """
    if not 0 < rank_error < 1:
        raise ValueError(f"The rank error must lie between 0 and 1, not {rank_error}")
    probabilities_sql = array_of(map(number, probabilities.values()), "DOUBLE")
    # Half the error budget goes to the sketch; the rest covers fractional ranks.
    accuracy = math.ceil(2 / rank_error)
    agg_exprs = {
        name: {
            "n_values": f"count({quoted(name)})",
            "estimates": f"percentile_approx({quoted(name)}, {probabilities_sql}, {accuracy})",
        }
        for name in columns
    }
    estimates = {
        name + suffix: f"estimates[{index}]"
        for index, name in enumerate(probabilities)
        for suffix in ("", "_low", "_high")
    }
    aggregated = aggregate_and_unpivot(rows, keys, "feature", agg_exprs)
    return project(aggregated, [*keys, "feature", "n_values"], estimates)


def exact_medians(
    rows: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact ``median`` and ``n_values`` per group and ``feature``."""
    quantiles = exact_quantiles(rows, columns, {"median": 0.5}, keys)
    return quantiles.select(*keys, "feature", "n_values", "median")


def exact_medians_by_key(
    rows: DataFrame, columns: Sequence[str], key: str
) -> DataFrame:
    """Aggregate materialized rows to one row per ``key`` with the exact median of each column.

    Intended for high-cardinality keys with mostly small groups, where a histogram saves no work.
    Groups are counted first. Those with up to ``SORTABLE_ROWS`` rows are sorted directly, and only
    larger ones use :func:`exact_medians`.
    """
    hot_keys = rows.groupBy(key).count().filter(col("count") > SORTABLE_ROWS)
    hot_keys, (n_hot_keys, n_bytes) = checkpoint_with_totals(
        hot_keys, count("*"), size_in_bytes(hot_keys)
    )
    if n_hot_keys == 0:
        return _medians_of_small_groups(rows, columns, key)

    joined = join_lookup(rows, hot_keys, [key], "left", n_bytes)
    small_group_medians = _medians_of_small_groups(
        joined.filter(isnull("count")), columns, key
    )
    large_group_medians = exact_medians(
        joined.filter(isnotnull("count")), columns, [key]
    )
    pivoted = (
        large_group_medians.groupBy(key).pivot("feature", list(columns)).max("median")
    )
    return small_group_medians.unionByName(pivoted)


def interpolate_quantile(name: str, probability: float) -> str:
    """Return SQL interpolating a quantile from ``<name>_low``, ``<name>_high`` and ``n_values``."""
    rank = _rank(probability)
    return interpolate(f"{name}_low", f"{name}_high", f"{rank} - floor({rank})")


def _quantiles_by_column(
    rows: DataFrame, columns: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute global :func:`exact_quantiles`, emitting rows only for values in target cells.

    The target cells' bounds, at most two cells per column and quantile, go in the task closure.
    """
    series_keys = ["_column"]
    inputs = rows.selectExpr(array_of(map(quoted, columns), "DOUBLE"))
    cells = _merge_cell_counts(
        inputs.mapInArrow(count_cells, COUNTS_SCHEMA), [*series_keys, "cell"]
    )
    global_group = rows.sparkSession.range(1, numPartitions=1).select()
    cells = _with_empty_cells(cells, global_group, len(columns))
    targets = _find_initial_target_cells(cells, series_keys, probabilities)
    ranges: dict[int, list[tuple[float, float]]] = {}
    for column_index, low, high in targets.mixed.select(
        "_column", "low", "high"
    ).collect():
        ranges.setdefault(column_index, []).append((low, high))
    values = inputs.mapInArrow(
        lambda batches: count_values_in_ranges(batches, ranges), VALUES_SCHEMA
    )
    return _select_quantiles(
        _refine_target_cells(values, targets, series_keys, probabilities),
        columns,
        probabilities,
        (),
    )


def _medians_of_small_groups(
    rows: DataFrame, columns: Sequence[str], key: str
) -> DataFrame:
    sorted_arrays = (sort_array(collect_list(name)).alias(name) for name in columns)
    groups = rows.groupBy(key).agg(*sorted_arrays)
    return project(
        groups, [key], {name: median_of_sorted(quoted(name)) for name in columns}
    )


def _rank(probability: float) -> str:
    return f"(n_values - 1) * {number(probability)}"


def _contains_target_rank(probabilities: Mapping[str, float]) -> str:
    """Return SQL matching empty series and ranges containing a quantile's floor or ceiling rank."""
    predicates = (
        f"(first_rank <= ceil({rank}) AND floor({rank}) < first_rank + n_rows)"
        for rank in map(_rank, probabilities.values())
    )
    return " OR ".join(["n_values = 0", *predicates])


class _TargetCells(NamedTuple):
    """Checkpointed cells containing a target rank, split into single-valued and multi-valued."""

    constant: DataFrame
    mixed: DataFrame
    n_bytes: int
    most_mixed_rows: int


def _wanted(cells: DataFrame, probabilities: Mapping[str, float]) -> _TargetCells:
    cells, metrics = checkpoint_with_totals(
        cells.filter(_contains_target_rank(probabilities)),
        size_in_bytes(cells),
        expr("coalesce(max(IF(low < high, n_rows, 0)), 0)"),
    )
    return _TargetCells(
        cells.filter("low <=> high"), cells.filter("low < high"), *metrics
    )


def _find_initial_target_cells(
    cells: DataFrame, series_keys: list[str], probabilities: Mapping[str, float]
) -> _TargetCells:
    rank_exprs = {
        "first_rank": _count_preceding_rows(series_keys, "cell"),
        "n_values": F.sum("n_rows").over(Window.partitionBy(series_keys)),
    }
    return _wanted(cells.withColumns(rank_exprs), probabilities)


def _long_form(
    rows: DataFrame, columns: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per value. ``_origin`` is pruned unless needed to salt equal values."""
    values = rows.selectExpr(
        *keys,
        f"xxhash64({', '.join(map(quoted, rows.columns))}) AS _origin",
        f"posexplode(array({', '.join(map(quoted, columns))})) AS (_column, value)",
    )
    return values.selectExpr("*", f"{_GRID_CELL} AS cell", "1L AS n_rows")


def _count_by_cell(values: DataFrame, cell: list[str]) -> DataFrame:
    return values.groupBy(cell).agg(
        F.sum(expr("IF(value IS NULL, 0, n_rows)")).alias("n_rows"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )


def _merge_cell_counts(counts: DataFrame, cell: list[str]) -> DataFrame:
    return counts.groupBy(cell).agg(
        F.sum("n_rows").alias("n_rows"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
    )


def _with_empty_cells(cells: DataFrame, groups: DataFrame, n_columns: int) -> DataFrame:
    """Add zero-count cells so that every group and column is reported, even with no rows."""
    empty_cell = {"_column": f"explode(sequence(0, {n_columns - 1}))", "n_rows": "0L"}
    return cells.unionByName(
        project(groups, groups.columns, empty_cell), allowMissingColumns=True
    )


def _refine_target_cells(
    values: DataFrame,
    targets: _TargetCells,
    series_keys: list[str],
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Subdivide target cells until no mixed cell exceeds ``SORTABLE_ROWS``; return their values.

    Each output row represents ``n_rows`` equal values; ``offset`` is the first rank of its cell.
    """
    cell_keys = [*series_keys, "cell"]
    parent_keys = [*series_keys, "n_values", "offset"]
    base_cols = [*series_keys, "n_values", "first_rank AS offset", "n_rows"]
    resolved = []
    while True:
        resolved.append(targets.constant.selectExpr(*base_cols, "low AS value"))
        cell_stats = targets.mixed.drop("n_rows")
        values = join_lookup(
            values, cell_stats, cell_keys, lookup_bytes=targets.n_bytes
        )
        if targets.most_mixed_rows <= SORTABLE_ROWS:
            return reduce(
                DataFrame.union, [*resolved, values.selectExpr(*base_cols, "value")]
            )

        subcell = f"floor((value - low) / (high - low) * {SUBCELLS}) AS cell"
        cell_keys = [*parent_keys, "cell"]
        grouped = values.selectExpr(*base_cols, "value", subcell).groupBy(
            *cell_keys, "value"
        )
        values = checkpoint(grouped.agg(F.sum("n_rows").alias("n_rows")))
        first_rank = col("offset") + _count_preceding_rows(parent_keys, "cell")
        targets = _wanted(
            _count_by_cell(values, cell_keys).withColumn("first_rank", first_rank),
            probabilities,
        )


def _select_quantiles(
    candidates: DataFrame,
    columns: Sequence[str],
    probabilities: Mapping[str, float],
    keys: Sequence[str],
) -> DataFrame:
    """Sort the output of :func:`_refine_target_cells` and interpolate at the target ranks."""
    series_keys = [*keys, "_column"]
    first_rank = col("offset") + _count_preceding_rows(
        [*series_keys, "offset"], "value"
    )
    agg_exprs = {"n_values": "max(n_values)"}
    for name, probability in probabilities.items():
        for suffix, round_fn in (("low", "floor"), ("high", "ceil")):
            predicate = f"first_rank <= {round_fn}({_rank(probability)})"
            agg_exprs[f"{name}_{suffix}"] = f"max(IF({predicate}, value, NULL))"
    bounds = (
        candidates.repartition(*series_keys)
        .withColumn("first_rank", first_rank)
        .filter(_contains_target_rank(probabilities))
        .groupBy(series_keys)
        .agg(*(expr(f"{sql} AS {name}") for name, sql in agg_exprs.items()))
    )
    quantiles = {
        name: interpolate_quantile(name, prob) for name, prob in probabilities.items()
    }
    feature = f"{array_of(map(text, columns), 'STRING')}[_column]"
    return project(bounds, [*keys, *agg_exprs], {"feature": feature, **quantiles})


def _count_preceding_rows(partition_cols: list[str], order: str) -> Column:
    window = (
        Window.partitionBy(partition_cols)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("n_rows").over(window) - col("n_rows")
