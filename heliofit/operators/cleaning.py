"""Cleaning of raw readings: type coercion, deduplication, range enforcement and imputation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, min_by, struct

from heliofit.functions.numbers import clip, is_finite, normalise_double, parse_number
from heliofit.functions.sql import number, project, quoted, text, with_columns
from heliofit.functions.strings import parse_level
from heliofit.operators.encoding import count_levels
from heliofit.operators.joins import join_lookup_where
from heliofit.operators.quantiles import exact_medians, exact_medians_by_key
from heliofit.params import ZERO_FILL
from heliofit.schema import (
    CATEGORIES,
    INPUTS,
    LABEL,
    MEDIAN_REPAIRED_SENSORS,
    SENSOR_LIMITS,
    SENSORS,
)
from heliofit.session import checkpoint, run_concurrently


def coerce_types(readings: DataFrame) -> DataFrame:
    """Cast sensors, categories and the label to their types. Unparseable values become null.

    Any sensor may arrive as a string or a number. Missing input columns are added as nulls, and
    other columns pass through.
    """
    dtypes = dict(readings.dtypes)
    numeric_cols = [*SENSORS, LABEL] if LABEL in dtypes else SENSORS
    exprs = {}
    for name in numeric_cols:
        if name not in dtypes:
            exprs[name] = number(None)
        else:
            exprs[name] = (
                parse_number(name)
                if dtypes[name] == "string"
                else normalise_double(name)
            )
    for name in CATEGORIES:
        exprs[name] = (
            parse_level(f"string({name})") if name in dtypes else "string(NULL)"
        )
    return with_columns(readings, exprs)


def deduplicate_readings(readings: DataFrame, id_col: str = "row_id") -> DataFrame:
    """Deduplicate on all columns but ``id_col``, keeping the lowest id and a ``copies`` count.

    Duplicates are partially aggregated before the shuffle, so a reading sent millions of times
    shuffles only one row per task.
    """
    key_cols = [quoted(name) for name in readings.columns if name != id_col]
    return (
        readings.groupBy(key_cols)
        .agg(F.min(id_col).alias(id_col), count("*").alias("copies"))
        .selectExpr(id_col, "copies", *key_cols)
    )


def filter_labelled(df: DataFrame) -> DataFrame:
    """Keep the rows with a finite label, as required for training and evaluation."""
    return df.filter(is_finite(LABEL))


def repair(readings: DataFrame, replacements: Mapping[str, str]) -> DataFrame:
    """Clamp sensors to their limits, and replace negative voltage or current with the given SQL."""
    exprs = {}
    for sensor, (low, high) in SENSOR_LIMITS.items():
        if sensor in MEDIAN_REPAIRED_SENSORS:
            exprs[sensor] = (
                f"IF({sensor} < {number(low)}, {replacements[sensor]}, {sensor})"
            )
        else:
            exprs[sensor] = clip(sensor, number(low), number(high))
    return with_columns(readings, exprs)


def impute_with_values(
    readings: DataFrame, values: Mapping[str, float | None]
) -> DataFrame:
    """Repair each row independently using fixed replacement values, which default to 0."""
    replacements = {
        name: number(values.get(name, 0.0)) for name in MEDIAN_REPAIRED_SENSORS
    }
    return repair(readings, replacements)


def impute_by_batch(
    readings: DataFrame, batch_col: str, reference_df: DataFrame
) -> DataFrame:
    """Repair each batch with its medians from ``reference_df``, which must be materialised."""
    median_cols = {sensor: f"_median_{sensor}" for sensor in MEDIAN_REPAIRED_SENSORS}
    medians = exact_medians_by_key(
        reference_df, MEDIAN_REPAIRED_SENSORS, batch_col
    ).withColumnsRenamed(median_cols)
    is_invalid = least(*MEDIAN_REPAIRED_SENSORS) < 0
    repaired_df = repair(
        join_lookup_where(readings, is_invalid, medians, [batch_col]), median_cols
    )
    return project(repaired_df, readings.columns, {})


def clean(readings: DataFrame) -> DataFrame:
    """Cast and deduplicate raw readings, then repair them with the global medians.

    The deduplicated rows are checkpointed, so the result is cheap to scan again.
    """
    deduped_df = checkpoint(deduplicate_readings(coerce_types(readings)))
    medians = exact_medians(deduped_df, MEDIAN_REPAIRED_SENSORS).collect()
    return impute_with_values(deduped_df, {row.feature: row.median for row in medians})


def clean_batches(readings: DataFrame, apply_repair: bool = True) -> DataFrame:
    """:func:`clean` each ``batch_id`` independently, so that no batch affects another.

    Columns unused downstream are part of the deduplication key, and are then dropped. Unused
    string columns may be long, so they are hashed with SHA-256 before the shuffle.
    """
    output_cols = ("row_id", "copies", "batch_id", "panel_id", "measured_at", *INPUTS)
    typed_df = coerce_types(readings)
    text_cols = (
        c for c, dtype in typed_df.dtypes if dtype == "string" and c not in output_cols
    )
    digests = {name: f"unhex(sha2({quoted(name)}, 256))" for name in text_cols}
    deduped_df = deduplicate_readings(with_columns(typed_df, digests))
    df = checkpoint(
        deduped_df.selectExpr(*(c for c in output_cols if c in deduped_df.columns))
    )
    return impute_by_batch(df, "batch_id", df) if apply_repair else df


def valid_medians(cleaned_df: DataFrame) -> DataFrame:
    """Compute each range-checked sensor's median after repair and before filling; 0 if all null."""
    return exact_medians(cleaned_df, list(SENSOR_LIMITS)).selectExpr(
        "feature AS sensor", "n_values", "coalesce(median, 0D) AS valid_median"
    )


def fit_fill_values(cleaned_df: DataFrame) -> dict[str, float | str]:
    """Compute each sensor's median and each category's mode, breaking ties by sort order."""
    modes = (
        count_levels(cleaned_df)
        .filter(col("category_level") != "")
        .groupBy("category")
        .agg(min_by("category_level", struct(-col("n_rows"), "category_level")))
    )
    numeric, categorical = run_concurrently(
        cleaned_df.sparkSession,
        [
            lambda: exact_medians(cleaned_df, SENSORS)
            .select("feature", "median")
            .collect(),
            modes.collect,
        ],
    )
    return ZERO_FILL | {
        name: value for name, value in numeric + categorical if value is not None
    }


def fill(
    readings: DataFrame, values: Mapping[str, float | str] = ZERO_FILL
) -> DataFrame:
    """Replace nulls in each input column with its fill value."""
    exprs = {name: f"coalesce({name}, {number(values[name])})" for name in SENSORS}
    exprs |= {name: f"coalesce({name}, {text(values[name])})" for name in CATEGORIES}
    return with_columns(readings, exprs)
