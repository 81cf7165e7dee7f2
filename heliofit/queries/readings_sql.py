"""DuckDB SQL equivalents of the queries in :mod:`heliofit.queries.readings`."""

from heliofit.queries.common_sql import (
    LIMITS,
    MISSING,
    unpivot_values_padded,
    cast_to_double,
    render_each,
    add_derived_features,
    unpivot_levels,
    repair_with_batch_medians,
    coerce_readings,
    unpivot_values,
    nan_to_null,
)
from heliofit.schema import (
    CATEGORIES,
    DERIVED_FEATURES,
    INPUTS,
    LOW_IMPORTANCE_COLUMNS,
    NUMERIC_FEATURES,
    SENSORS,
)

TYPED_READINGS = coerce_readings(
    f"SELECT * REPLACE ({nan_to_null('efficiency')} AS efficiency) FROM panel_readings"
)
TYPED_SCORING_READINGS = coerce_readings("FROM scoring_readings")

DISTINCT_READINGS = f"""
SELECT min(row_id) AS row_id, count(*) AS copies, * EXCLUDE (row_id)
FROM ({TYPED_READINGS}) GROUP BY ALL
"""

CLEAN_READINGS = repair_with_batch_medians(
    f"SELECT * EXCLUDE (copies) FROM ({DISTINCT_READINGS})", "true"
)

VALID_MEDIANS = f"""
SELECT sensor, count(value) AS n_values, coalesce(median(value), 0) AS valid_median
FROM ({LIMITS}) LEFT JOIN ({unpivot_values(CLEAN_READINGS, SENSORS)}) ON sensor = feature
GROUP BY sensor
"""


def impute_medians_and_modes(readings_sql: str) -> str:
    """Build SQL that imputes nulls in typed readings with the clean readings' medians and modes."""
    medians = render_each(
        'coalesce("@", (SELECT median("@") FROM clean), 0) AS "@"', SENSORS
    )
    mode_sql = "SELECT @ FROM clean WHERE @ IS NOT NULL GROUP BY @ ORDER BY count(*) DESC, @ LIMIT 1"
    modes = render_each(f"coalesce(@, ({mode_sql}), '') AS @", CATEGORIES)
    return f"""
    WITH clean AS MATERIALIZED ({CLEAN_READINGS})
    SELECT * REPLACE ({medians}, {modes}) FROM ({readings_sql})"""


_INPUTS = render_each('"@"', INPUTS)
_NULL_INPUT_COUNT = render_each('("@" IS NULL)::INT', INPUTS, " + ")

IMPUTED_READINGS = impute_medians_and_modes(
    f"SELECT row_id, {_INPUTS}, {_NULL_INPUT_COUNT} AS n_filled FROM ({TYPED_SCORING_READINGS})"
)

FEATURES = f"""
SELECT row_id, {_INPUTS}, {render_each("@", DERIVED_FEATURES)}, efficiency
FROM ({add_derived_features(CLEAN_READINGS)})
"""

TIME_FEATURES = """
SELECT row_id, hour(utc)::INT AS hour_of_day, day(utc)::INT AS day_of_month,
       ['winter', 'spring', 'summer', 'autumn', 'winter'][month(utc) // 3 + 1] AS season
FROM (SELECT row_id, make_timestamp(epoch_us(measured_at)) AS utc FROM panel_readings)
"""

FOLDS = f"""
SELECT row_id, row_number() OVER (ORDER BY row_id) - 1 AS row_no,
       (ntile(5) OVER (ORDER BY row_id) - 1)::INT AS fold
FROM ({DISTINCT_READINGS}) WHERE isfinite(efficiency)
"""


def build_vocabulary_sql(readings_sql: str) -> str:
    """Build SQL that indexes the category levels of typed readings and names their indicators."""
    return f"""
    SELECT category, category_level,
           (row_number() OVER (PARTITION BY category ORDER BY category_level) - 1)::INT AS level_no,
           count(*) AS n_rows,
           CASE WHEN level_no > 0 THEN category || '_' || category_level END AS feature,
           coalesce(feature NOT IN ({render_each("'@'", LOW_IMPORTANCE_COLUMNS)}), false) AS kept
    FROM ({unpivot_levels(readings_sql)}) GROUP BY category, category_level"""


CATEGORY_LEVELS = build_vocabulary_sql(DISTINCT_READINGS)
CATEGORY_ORDER = (
    f"""list_position([{render_each("'@'", CATEGORIES)}], category), level_no"""
)

ONE_HOT_FLAGS = f"""
WITH vocabulary AS MATERIALIZED ({CATEGORY_LEVELS})
SELECT row_id, [list_contains(own, name)::INT FOR name IN names] AS flags, n_unseen
FROM (
    SELECT row_id, list(coalesce(feature, '')) AS own, (3 - count(level_no))::INT AS n_unseen,
           (SELECT coalesce(list(feature ORDER BY {CATEGORY_ORDER}), [])
            FROM vocabulary WHERE level_no > 0) AS names
    FROM ({unpivot_levels(TYPED_SCORING_READINGS)}) LEFT JOIN vocabulary USING (category, category_level)
    GROUP BY row_id)
"""

UNSEEN_LEVELS = f"""
SELECT category, category_level, count(*) AS n_rows, count(DISTINCT batch_id) AS n_batches,
       min(row_id) AS first_row_id
FROM ({unpivot_levels(TYPED_SCORING_READINGS)})
ANTI JOIN ({unpivot_levels(TYPED_READINGS)}) USING (category, category_level)
GROUP BY ALL
"""

_RAW_TEXT = f"""SELECT {render_each('CAST("@" AS VARCHAR) AS "@"', SENSORS)} FROM panel_readings"""

QUALITY_REPORT = f"""
SELECT sensor, count(feature) AS n_rows,
       count(feature) FILTER (WHERE value IS NULL OR value IN {MISSING}) AS n_missing,
       count(*) FILTER (WHERE value NOT IN {MISSING} AND x IS NULL) AS n_unparsable,
       count(*) FILTER (WHERE isinf(x)) AS n_infinite,
       count(*) FILTER (WHERE x < low) AS n_below,
       count(*) FILTER (WHERE x > high) AS n_above
FROM (SELECT unnest([{render_each("'@'", SENSORS)}]) AS sensor)
LEFT JOIN ({LIMITS}) USING (sensor)
LEFT JOIN (SELECT *, {cast_to_double("value")} AS x FROM ({unpivot_values(_RAW_TEXT, SENSORS)}))
  ON sensor = feature
GROUP BY sensor
"""

FEATURE_PROFILE = f"""
SELECT feature, count(x) AS n_values, avg(x) AS mean_value, stddev_samp(x) AS std_value,
       min(x) AS min_value, median(x) AS median_value, max(x) AS max_value,
       {nan_to_null("corr(x, y)")} AS correlation
FROM (
    SELECT feature, CASE WHEN isfinite(value) THEN value END AS x,
           CASE WHEN isfinite(efficiency) THEN efficiency END AS y
    FROM ({unpivot_values_padded(FEATURES, NUMERIC_FEATURES)}))
GROUP BY feature
"""

EFFICIENCY_BY_CATEGORY = f"""
SELECT category, category_level, count(*) AS n_rows, avg(efficiency) AS mean_efficiency,
       quantile_cont(efficiency, 0.25) AS q1, quantile_cont(efficiency, 0.5) AS q2,
       quantile_cont(efficiency, 0.75) AS q3
FROM ({unpivot_levels(DISTINCT_READINGS)}) WHERE isfinite(efficiency) GROUP BY ALL
"""
