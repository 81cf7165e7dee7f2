"""DuckDB SQL that reproduces the final results of :mod:`heliofit.queries.streams`."""

from heliofit.queries.common_sql import (
    ERROR_METRICS,
    LIMITS,
    SUMMARY_AGGREGATES,
    repair_readings,
    build_scoring_sql,
    unpivot_values,
)
from heliofit.queries.readings_sql import DISTINCT_READINGS, TYPED_SCORING_READINGS
from heliofit.queries.scoring_sql import REQUEST_PREDICTIONS
from heliofit.schema import SENSORS

_SAVED_MEDIAN = (
    "coalesce((SELECT valid_median FROM saved_scaling WHERE feature = '{}'), 0)"
)
_SCORED_READINGS = build_scoring_sql(
    repair_readings(
        TYPED_SCORING_READINGS, *map(_SAVED_MEDIAN.format, ("voltage", "current"))
    ),
    "row_id, panel_id, measured_at",
)

READING_PREDICTIONS = f"SELECT * EXCLUDE (measured_at) FROM ({_SCORED_READINGS})"

REQUEST_HISTORY = f"""
SELECT request_id, received_at, count(record_no) > 0 AS accepted, {SUMMARY_AGGREGATES}
FROM (SELECT DISTINCT request_id, received_at FROM scoring_requests)
LEFT JOIN ({REQUEST_PREDICTIONS}) USING (request_id)
GROUP BY request_id, received_at
"""

INGESTED_READINGS = f"SELECT * EXCLUDE (row_id, copies) FROM ({DISTINCT_READINGS})"

HOURLY_PREDICTIONS = f"""
SELECT to_timestamp(floor(epoch(measured_at) / 3600) * 3600) AS hour_start, {SUMMARY_AGGREGATES}
FROM ({_SCORED_READINGS}) WHERE measured_at IS NOT NULL GROUP BY ALL
"""

DAILY_MODEL_ERROR = f"""
SELECT model_name, make_timestamp(epoch_us(scored_at))::DATE AS scored_on, {ERROR_METRICS},
       avg(residual) AS bias
FROM (
    SELECT *, efficiency - predicted AS residual
    FROM (SELECT DISTINCT * FROM logged_predictions) JOIN panel_readings USING (row_id))
WHERE held_out AND isfinite(predicted) AND isfinite(efficiency) GROUP BY ALL
"""

DAILY_FAULTS = f"""
SELECT make_timestamp(epoch_us(measured_at))::DATE AS measured_on, feature AS sensor,
       count(*) AS n_rows, count(*) - count(value) AS n_null,
       count(*) FILTER (WHERE value < low OR value > high) AS n_out_of_range
FROM ({unpivot_values(TYPED_SCORING_READINGS, SENSORS)}) LEFT JOIN ({LIMITS}) ON feature = sensor
WHERE measured_at IS NOT NULL GROUP BY measured_on, feature
"""
