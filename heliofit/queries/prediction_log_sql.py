"""DuckDB reference queries for :mod:`heliofit.queries.prediction_log`."""

from heliofit.queries.common_sql import (
    ERROR_METRICS,
    R2,
    RMSE,
    unpivot_levels,
    nan_to_null,
)
from heliofit.queries.readings_sql import TYPED_READINGS

CURRENT_PREDICTIONS = f"""
SELECT model_name, held_out, row_id, log_id, scored_at,
       {nan_to_null("predicted")} AS predicted
FROM logged_predictions
QUALIFY row_number() OVER (
    PARTITION BY model_name, held_out, row_id ORDER BY scored_at DESC, log_id DESC) = 1
"""

RESIDUALS = f"""
SELECT model_name, held_out, row_id, efficiency AS actual, predicted,
       efficiency - predicted AS residual
FROM ({CURRENT_PREDICTIONS}) JOIN panel_readings USING (row_id)
WHERE isfinite(predicted) AND isfinite(efficiency)
"""

FOLD_SCORES = f"""
SELECT *, sqrt(avg(rmse * rmse) OVER (PARTITION BY model_name)) AS cv_rmse_pooled,
       avg(rmse) OVER (PARTITION BY model_name) AS cv_rmse_mean
FROM (
    SELECT model_name, fold, count(*) AS n_rows, min(row_id) AS first_row_id, {RMSE} AS rmse
    FROM (
        SELECT *, (ntile(5) OVER (PARTITION BY model_name ORDER BY row_id) - 1)::INT AS fold
        FROM ({RESIDUALS}) WHERE held_out QUALIFY count(*) OVER (PARTITION BY model_name) >= 5)
    GROUP BY ALL)
"""

LEADERBOARD = f"""
SELECT model_name, row_number() OVER (ORDER BY cv_rmse NULLS LAST, model_name)::INT AS place,
       coalesce(n_rows, 0) AS n_train, rmse AS train_rmse, mae AS train_mae, r2 AS train_r2, cv_rmse
FROM (
    SELECT model_name, {ERROR_METRICS}, {R2} AS r2
    FROM ({RESIDUALS}) WHERE NOT held_out GROUP BY model_name)
FULL JOIN (SELECT model_name, cv_rmse_pooled AS cv_rmse FROM ({FOLD_SCORES}) WHERE fold = 0)
USING (model_name)
"""

RESIDUAL_HISTOGRAM = f"""
WITH pairs AS MATERIALIZED (FROM ({RESIDUALS}) WHERE NOT held_out),
ranges AS (
    SELECT model_name, CASE WHEN min(residual) = max(residual) THEN 0.5 ELSE 0 END AS margin,
           min(residual) - margin AS low, max(residual) + margin AS high
    FROM pairs GROUP BY model_name),
bins AS (
    SELECT model_name, bin_no, low + bin_no * (high - low) / 30 AS bin_low,
           low + (bin_no + 1) * (high - low) / 30 AS bin_high
    FROM (SELECT *, unnest(range(30))::INT AS bin_no FROM ranges))
SELECT bins.*, count(residual) AS n_rows
FROM bins LEFT JOIN pairs
  ON pairs.model_name = bins.model_name AND residual >= bin_low
 AND residual < CASE WHEN bin_no = 29 THEN 'Infinity'::DOUBLE ELSE bin_high END
GROUP BY ALL
"""

PREDICTION_BANDS = f"""
SELECT model_name, band, count(*) AS n_rows, min(predicted) AS min_predicted,
       max(predicted) AS max_predicted, avg(residual) AS mean_residual, {RMSE} AS rmse
FROM (
    SELECT *, ntile(10) OVER (PARTITION BY model_name ORDER BY predicted, row_id)::INT AS band
    FROM ({RESIDUALS}) WHERE NOT held_out)
GROUP BY ALL
"""

ERRORS_BY_CATEGORY = f"""
SELECT model_name, category, category_level, {ERROR_METRICS}, avg(residual) AS bias
FROM ({RESIDUALS}) JOIN ({unpivot_levels(TYPED_READINGS)}) USING (row_id)
WHERE held_out GROUP BY ALL
"""
