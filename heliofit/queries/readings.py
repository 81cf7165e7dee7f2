"""Queries for each stage of cleaning and profiling the readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from heliofit.operators import cleaning, encoding, profiling
from heliofit.operators.features import derive_features, derive_time_features
from heliofit.operators.ordering import N_FOLDS, assign_folds
from heliofit.queries.inputs import read_input
from heliofit.schema import CATEGORIES, DERIVED_FEATURES, INPUTS, LABEL
from heliofit.session import checkpoint, new_run_folder
from heliofit.sources.files import join, write_json


def coerce_readings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cast the training readings, setting unparseable values and missing-value tokens to null."""
    return cleaning.coerce_types(read_input(spark, sf_dir, "panel_readings"))


def drop_duplicate_readings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the typed readings, keeping the first occurrence and an occurrence count."""
    return cleaning.deduplicate_readings(coerce_readings(spark, sf_dir))


def clean_readings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the readings and repair physically impossible sensor values."""
    return cleaning.clean(read_input(spark, sf_dir, "panel_readings")).drop("copies")


def fit_valid_medians(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the medians of the six repaired sensor columns, used to replace invalid values."""
    return cleaning.valid_medians(clean_readings(spark, sf_dir))


def impute_with_training_medians(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Impute nulls in scoring readings with training medians and modes, and save those values."""
    fill_values = cleaning.fit_fill_values(clean_readings(spark, sf_dir))
    write_json(
        spark, join(output or new_run_folder(spark), "fill_values.json"), fill_values
    )
    null_count = sum(isnull(name).cast("int") for name in INPUTS)
    scoring_df = _read_typed_scoring_readings(spark, sf_dir).withColumn(
        "n_filled", null_count
    )
    return cleaning.fill(scoring_df, fill_values).selectExpr(
        "row_id", *INPUTS, "n_filled"
    )


def engineer_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Zero-fill the cleaned readings and add the 13 derived features."""
    features_df = derive_features(cleaning.fill(clean_readings(spark, sf_dir)))
    return features_df.selectExpr("row_id", *INPUTS, *DERIVED_FEATURES, LABEL)


def temporal_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the hour, day of month and season of each training reading, in UTC."""
    features_df = derive_time_features(read_input(spark, sf_dir, "panel_readings"))
    return features_df.select("row_id", "hour_of_day", "day_of_month", "season")


def assign_cv_folds(
    spark: SparkSession, sf_dir: str, n_folds: int = N_FOLDS
) -> DataFrame:
    """Number the deduplicated labelled readings in file order and assign contiguous folds."""
    labelled_df = cleaning.filter_labelled(
        drop_duplicate_readings(spark, sf_dir)
    ).select("row_id")
    return assign_folds(labelled_df, n_folds).selectExpr(
        "row_id", "position AS row_no", "fold"
    )


def fit_category_levels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each category's levels, its baseline level and the indicators used by the models."""
    deduplicated_df = drop_duplicate_readings(spark, sf_dir)
    return encoding.build_vocabulary(deduplicated_df)


def one_hot_encode_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One-hot encode the scoring readings' categorical columns using the training vocabulary."""
    vocabulary_df = encoding.build_vocabulary(coerce_readings(spark, sf_dir))
    encoded_df = encoding.one_hot_encode(
        cleaning.fill(_read_typed_scoring_readings(spark, sf_dir)), vocabulary_df
    )
    return encoded_df.select("row_id", "flags", "n_unseen")


def unseen_category_levels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find category levels in scoring data that are unseen in training and unusable by models."""
    scoring_df = _read_typed_scoring_readings(spark, sf_dir)
    return encoding.find_unseen_levels(scoring_df, coerce_readings(spark, sf_dir))


def data_quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report missing, unparseable and out-of-range values per sensor in the raw training data."""
    return profiling.build_quality_report(read_input(spark, sf_dir, "panel_readings"))


def feature_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile each unscaled feature's distribution and its correlation with efficiency."""
    return profiling.profile_features(engineer_features(spark, sf_dir))


def efficiency_by_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute efficiency mean and quartiles per panel string, error code and installation type."""
    labelled_df = cleaning.filter_labelled(drop_duplicate_readings(spark, sf_dir))
    return profiling.profile_label(
        checkpoint(labelled_df.select("row_id", *CATEGORIES, LABEL))
    )


def _read_typed_scoring_readings(spark: SparkSession, sf_dir: str) -> DataFrame:
    return cleaning.coerce_types(read_input(spark, sf_dir, "scoring_readings"))
