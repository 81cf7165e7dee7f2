"""DuckDB reference queries for :mod:`heliofit.queries.preprocessing`."""

from heliofit.queries.common_sql import (
    unpivot_values_padded,
    render_each,
    add_derived_features,
    build_matrix_sql,
    build_scaling_sql,
    unpivot_values,
)
from heliofit.queries.readings_sql import (
    CATEGORY_LEVELS,
    CATEGORY_ORDER,
    CLEAN_READINGS,
    FEATURES,
    FOLDS,
    TYPED_READINGS,
    VALID_MEDIANS,
    impute_medians_and_modes,
    build_vocabulary_sql,
)
from heliofit.schema import MODEL_FEATURES, NUMERIC_FEATURES

_Q1 = "quantile_cont(value, 0.25)"
_Q3 = "quantile_cont(value, 0.75)"
_PERCENTILES = ("quantile_cont(value, 0.01)", "quantile_cont(value, 0.99)")
_IQR_FENCES = (f"{_Q1} - 1.5 * ({_Q3} - {_Q1})", f"{_Q3} + 1.5 * ({_Q3} - {_Q1})")
_NO_BOUNDS = ("NULL::DOUBLE", "NULL::DOUBLE")

PERCENTILE_BOUNDS = f"""
SELECT feature, count(value) AS n_values, {_PERCENTILES[0]} AS lower_bound,
       {_PERCENTILES[1]} AS upper_bound
FROM ({unpivot_values_padded(FEATURES, NUMERIC_FEATURES)}) GROUP BY feature
"""

IQR_BOUNDS = f"""
SELECT feature, {_Q1} AS q1, {_Q3} AS q3, {_IQR_FENCES[0]} AS lower_bound, {_IQR_FENCES[1]} AS upper_bound
FROM ({unpivot_values_padded(FEATURES, NUMERIC_FEATURES)}) GROUP BY feature
"""

FITTED_SCALING = build_scaling_sql(
    unpivot_values_padded(FEATURES, MODEL_FEATURES), *_PERCENTILES
)
KEPT_INDICATORS = f"FROM ({CATEGORY_LEVELS}) WHERE kept"

ROBUST_SCALER = f"SELECT feature, center, scale FROM ({FITTED_SCALING})"

_TRAINING_SPLITS = f"""
SELECT * EXCLUDE (fold), unnest([other FOR other IN [0, 1, 2, 3, 4] IF other != fold]) AS fold
FROM ({FEATURES}) JOIN ({FOLDS}) USING (row_id)
"""
_VALUES_PER_FOLD = f"""
{unpivot_values(_TRAINING_SPLITS, MODEL_FEATURES)}
UNION ALL BY NAME
SELECT range::INT AS fold, unnest([{render_each("'@'", MODEL_FEATURES)}]) AS feature FROM range(5)
"""
SCALING_PER_FOLD = build_scaling_sql(
    _VALUES_PER_FOLD, *_PERCENTILES, keys="fold, feature"
)


def _build_training_matrix_sql(features_sql: str, bounds: tuple[str, str]) -> str:
    scaling_sql = build_scaling_sql(
        unpivot_values("FROM features", MODEL_FEATURES), *bounds
    )
    indicators_sql = f"FROM ({build_vocabulary_sql('FROM features')}) WHERE kept"
    matrix_sql = build_matrix_sql(
        "FROM features", scaling_sql, indicators_sql, "row_id", "efficiency"
    )
    return f"WITH features AS MATERIALIZED ({features_sql}) {matrix_sql}"


TRAINING_MATRIX = _build_training_matrix_sql(FEATURES, _PERCENTILES)
IQR_CLIPPED_MATRIX = _build_training_matrix_sql(FEATURES, _IQR_FENCES)
MEDIAN_FILLED_MATRIX = _build_training_matrix_sql(
    add_derived_features(impute_medians_and_modes(CLEAN_READINGS)), _PERCENTILES
)

_FINITE_FEATURES = render_each(
    'CASE WHEN isfinite("@") THEN "@" END AS "@"', NUMERIC_FEATURES
)
UNREPAIRED_MATRIX = _build_training_matrix_sql(
    f"SELECT * REPLACE ({_FINITE_FEATURES}) FROM ({add_derived_features(TYPED_READINGS)})",
    _NO_BOUNDS,
)

MODEL_COLUMNS = f"""
SELECT feature, (list_position([{render_each("'@'", MODEL_FEATURES)}], feature) - 1)::INT AS column_no,
       lower_bound, upper_bound, center, scale, valid_median
FROM ({FITTED_SCALING}) LEFT JOIN ({VALID_MEDIANS}) ON feature = sensor
UNION ALL BY NAME
SELECT feature,
       ({len(MODEL_FEATURES)} + row_number() OVER (ORDER BY {CATEGORY_ORDER}) - 1)::INT AS column_no
FROM ({KEPT_INDICATORS})
"""
