"""Aliased aggregate expressions. Error metrics read the ``actual`` and ``residual`` columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    isnotnull,
    sqrt,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)


def n_rows() -> Column:
    """Return the number of rows that the metrics are computed over."""
    return count("*").alias("n_rows")


def mse() -> Column:
    """Return the mean squared error."""
    return avg(col("residual") * col("residual")).alias("mse")


def rmse() -> Column:
    """Return the root mean squared error."""
    return sqrt(mse()).alias("rmse")


def mae() -> Column:
    """Return the mean absolute error."""
    return avg(F.abs("residual")).alias("mae")


def bias() -> Column:
    """Return the mean residual, which is positive when the model underpredicts."""
    return avg("residual").alias("bias")


def r2() -> Column:
    """Return the coefficient of determination (R-squared).

    The result is null for fewer than two rows. Constant labels have zero variance, so a perfect
    fit then scores 1 and any other fit scores 0.
    """
    return (
        when(count("residual") < 2, None)
        .when(F.min("actual") == F.max("actual"), (mse() == 0).cast("double"))
        .otherwise(1 - try_divide(mse(), var_pop("actual")))
        .alias("r2")
    )


def correlation(x_col: str, y_col: str) -> Column:
    """Return the Pearson correlation over non-null pairs, or null if either side is constant.

    For a constant column, the built-in ``corr`` would raise or return floating-point noise.
    """
    both_non_null = isnotnull(x_col) & isnotnull(y_col)
    x, y = (when(both_non_null, col(name)) for name in (x_col, y_col))
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    coefficient = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(both_vary, coefficient).alias("correlation")
