"""Data profiling reports for readings: quality, distributions, outliers and drift."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, stddev_samp, trunc

from heliofit.functions.metrics import correlation
from heliofit.functions.numbers import INFINITY, finite_or_null
from heliofit.functions.sql import number, project, with_columns
from heliofit.functions.strings import is_missing_marker
from heliofit.functions.times import utc_date
from heliofit.operators.cleaning import coerce_types
from heliofit.operators.encoding import LEVEL_KEYS
from heliofit.operators.quantiles import QUARTILES, exact_quantiles, exact_medians
from heliofit.operators.reshape import aggregate_and_unpivot, unpivot_categories
from heliofit.params import Scaling
from heliofit.schema import (
    LABEL,
    MODEL_FEATURES,
    NUMERIC_FEATURES,
    SENSOR_LIMITS,
    SENSORS,
)

_NO_LIMITS = (None, None)


def build_quality_report(raw_readings: DataFrame) -> DataFrame:
    """Count missing, unparsable, infinite and out-of-range raw values per sensor."""
    dtypes = dict(raw_readings.dtypes)
    flags = {
        f"_missing_{name}": _is_missing(name, dtypes.get(name)) for name in SENSORS
    }
    counts = {
        name: {
            "n_rows": "count(*)",
            "n_missing": f"count_if(_missing_{name})",
            "n_unparsable": f"count_if({name} IS NULL AND NOT _missing_{name})",
            "n_infinite": f"count_if(abs({name}) = {INFINITY})",
            **_count_out_of_range(name, *SENSOR_LIMITS.get(name, _NO_LIMITS)),
        }
        for name in SENSORS
    }
    return aggregate_and_unpivot(
        coerce_types(with_columns(raw_readings, flags)), [], "sensor", counts
    )


def compute_daily_quality(typed_readings: DataFrame) -> DataFrame:
    """Count null and out-of-range values per UTC day and sensor. Supports streaming input."""
    counts = {}
    for name in SENSORS:
        out_of_range = _count_out_of_range(name, *SENSOR_LIMITS.get(name, _NO_LIMITS))
        counts[name] = {
            "n_rows": "count(*)",
            "n_null": f"count(*) - count({name})",
            "n_out_of_range": " + ".join(out_of_range.values()),
        }
    timestamped = typed_readings.filter(col("measured_at").isNotNull())
    with_date = timestamped.withColumn("measured_on", utc_date("measured_at"))
    return aggregate_and_unpivot(with_date, ["measured_on"], "sensor", counts)


def profile_features(features: DataFrame) -> DataFrame:
    """Compute summary statistics and label correlation over each feature's finite values."""
    columns = [*NUMERIC_FEATURES, LABEL]
    finite = project(
        features, ["row_id"], {name: finite_or_null(name) for name in columns}
    )
    stats = (
        finite.unpivot(LABEL, list(NUMERIC_FEATURES), "feature", "value")
        .groupBy("feature")
        .agg(
            avg("value").alias("mean_value"),
            stddev_samp("value").alias("std_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            correlation("value", LABEL),
        )
    )
    profile = exact_medians(finite, NUMERIC_FEATURES).join(stats, "feature", "left")
    return profile.select(
        "feature",
        "n_values",
        "mean_value",
        "std_value",
        "min_value",
        col("median").alias("median_value"),
        "max_value",
        "correlation",
    )


def profile_label(rows: DataFrame) -> DataFrame:
    """Compute the label's mean and quartiles per category level from materialized labelled rows."""
    levels = unpivot_categories(rows, ["row_id", LABEL])
    means = levels.groupBy(LEVEL_KEYS).agg(
        count("*").alias("n_rows"), avg(LABEL).alias("mean_efficiency")
    )
    quartiles = exact_quantiles(levels, [LABEL], QUARTILES, LEVEL_KEYS)
    return means.join(
        quartiles.selectExpr(*LEVEL_KEYS, "p25 AS q1", "p50 AS q2", "p75 AS q3"),
        LEVEL_KEYS,
    )


def count_outliers(
    features: DataFrame, scaling: Mapping[str, Scaling], batch_col: str
) -> DataFrame:
    """Count null and out-of-bounds values per batch and model feature, before clipping."""
    counts = {
        name: {
            "n_rows": "count(*)",
            "n_null": f"count(*) - count({name})",
            **_count_out_of_range(
                name, scaling[name].lower_bound, scaling[name].upper_bound
            ),
        }
        for name in MODEL_FEATURES
    }
    return aggregate_and_unpivot(features, [batch_col], "feature", counts)


def compute_monthly_drift(matrix: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each scaled feature's monthly median and IQR, which are 0 and 1 without drift."""
    timestamped = matrix.filter(col("measured_at").isNotNull())
    with_month = timestamped.withColumn(
        "month_start", trunc(utc_date("measured_at"), "month")
    )
    return exact_quantiles(with_month, features, QUARTILES, ["month_start"]).selectExpr(
        "month_start",
        "feature",
        "n_values",
        "p50 AS scaled_median",
        "p75 - p25 AS scaled_iqr",
    )


def _is_missing(sensor: str, raw_type: str | None) -> str:
    if raw_type is None:
        return "true"
    is_sentinel = (
        is_missing_marker(sensor) if raw_type == "string" else f"isnan({sensor})"
    )
    return f"{sensor} IS NULL OR {is_sentinel}"


def _count_out_of_range(
    column: str, low: float | None, high: float | None
) -> dict[str, str]:
    return {
        "n_below": "0L" if low is None else f"count_if({column} < {number(low)})",
        "n_above": "0L" if high is None else f"count_if({column} > {number(high)})",
    }
