"""Category vocabularies and one-hot encoding.

The vocabulary is fitted once on the training readings. The output schema never depends on the
scoring batch, so a single-row batch is encoded like any other and unseen levels are all zeros.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_insert,
    array_repeat,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    when,
)

from heliofit.functions.sql import array_of, quoted, text
from heliofit.operators.joins import join_lookup, size_in_bytes
from heliofit.operators.ordering import number_rows
from heliofit.operators.reshape import unpivot_categories
from heliofit.params import FittedParams, Indicator
from heliofit.schema import CATEGORIES, LOW_IMPORTANCE_COLUMNS
from heliofit.session import checkpoint_with_totals
from heliofit.sources.tables import collect_at_most

# Each level becomes a column. A higher cardinality indicates that a category contains free text.
MAX_LEVELS = 10_000

LEVEL_KEYS = ["category", "category_level"]


def count_levels(readings: DataFrame) -> DataFrame:
    """Count typed readings per ``category`` and ``category_level`` as ``n_rows``."""
    return (
        unpivot_categories(readings).groupBy(LEVEL_KEYS).agg(count("*").alias("n_rows"))
    )


def build_vocabulary(
    readings: DataFrame, dropped_features: Sequence[str] = LOW_IMPORTANCE_COLUMNS
) -> DataFrame:
    """Build a table of each level's index, row count and indicator name, with no size limit."""
    has_indicator = col("position") > 0
    feature = concat_ws("_", *LEVEL_KEYS)
    return number_rows(count_levels(readings), ["category_level"], ["category"]).select(
        *LEVEL_KEYS,
        col("position").cast("int").alias("level_no"),
        "n_rows",
        when(has_indicator, feature).alias("feature"),
        (has_indicator & ~feature.isin(list(dropped_features))).alias("kept"),
    )


def fit_levels(readings: DataFrame) -> dict[str, list[str]]:
    """Return each category's levels sorted by code point. The first level is the baseline."""
    level_counts = collect_at_most(
        count_levels(readings), MAX_LEVELS, "category levels"
    )
    return {
        category: sorted(
            row.category_level for row in level_counts if row.category == category
        )
        for category in CATEGORIES
    }


def indicator_value(indicator: Indicator) -> str:
    """Return SQL that evaluates to 1 if an imputed reading has the indicator's level, else 0."""
    if indicator.category not in CATEGORIES:
        return "0"
    return f"int({indicator.category} = {text(indicator.level)})"


def one_hot_encode(imputed: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add ``flags``, one per non-baseline level, and ``n_unseen``, the count of unseen levels.

    The vocabulary comes from :func:`build_vocabulary`. It is joined, so it has no size limit.
    """
    vocabulary = vocabulary.select(*LEVEL_KEYS, "level_no")
    count_exprs = (count_if(col("category") == category) for category in CATEGORIES)
    vocabulary, (n_bytes, *n_levels) = checkpoint_with_totals(
        vocabulary, size_in_bytes(vocabulary), *count_exprs
    )
    index_cols = [f"_{category}_no" for category in CATEGORIES]
    for category, index_col in zip(CATEGORIES, index_cols):
        lookup = vocabulary.filter(col("category") == category).drop("category")
        imputed = join_lookup(
            imputed, lookup.toDF(category, index_col), [category], "left", n_bytes
        )
    flags = concat(
        *(_one_hot_flags(col(name), n - 1) for name, n in zip(index_cols, n_levels))
    )
    n_unseen = sum(isnull(name).cast("int") for name in index_cols)
    return imputed.withColumns({"flags": flags, "n_unseen": n_unseen}).drop(*index_cols)


def _one_hot_flags(level_index: Column, n_flags: int) -> Column:
    """Build a one-hot array of any length. Baseline and unseen levels are all zeros."""
    zeros = array_repeat(lit(0), n_flags - 1)
    one_hot = array_insert(zeros, level_index, lit(1))
    return when(level_index > 0, one_hot).otherwise(array_repeat(lit(0), n_flags))


def collapse_indicators(
    matrix: DataFrame,
    params: FittedParams,
    leading_cols: Sequence[str],
    trailing_cols: Sequence[str] = (),
) -> DataFrame:
    """Collapse the indicator columns into an array so the schema is independent of the vocabulary.

    The output columns are ``leading_cols``, the numeric features, ``indicators`` and
    ``trailing_cols``. ``indicators`` holds the sorted names of the indicators that are 1.
    """
    features = sorted(indicator.feature for indicator in params.indicators)
    name_exprs = (
        f"IF({quoted(params.columns[name])} = 1, {text(name)}, '')" for name in features
    )
    indicators_expr = (
        f"array_remove({array_of(name_exprs, 'STRING')}, '') AS indicators"
    )
    return matrix.selectExpr(
        *leading_cols, *params.numeric_features, indicators_expr, *trailing_cols
    )


def find_unseen_levels(scoring: DataFrame, training: DataFrame) -> DataFrame:
    """Report scoring levels absent from training, and where they occur. Inputs must be typed."""
    scoring_levels = (
        unpivot_categories(scoring, ["row_id", "batch_id"])
        .groupBy(LEVEL_KEYS)
        .agg(
            count("*").alias("n_rows"),
            count_distinct("batch_id").alias("n_batches"),
            F.min("row_id").alias("first_row_id"),
        )
    )
    return scoring_levels.join(
        unpivot_categories(training).distinct(), LEVEL_KEYS, "left_anti"
    )
