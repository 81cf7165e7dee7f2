"""DuckDB SQL equivalents of the queries in :mod:`heliofit.queries.saved_models`."""

from heliofit.queries.common_sql import (
    ERROR_METRICS,
    R2,
    RMSE,
    build_model_ctes,
    predicted,
    build_saved_matrix_sql,
)
from heliofit.queries.readings_sql import CLEAN_READINGS

LABELLED_MATRIX = f"""
FROM ({build_saved_matrix_sql(CLEAN_READINGS, "panel_id, efficiency")}) WHERE isfinite(efficiency)
"""

MODEL_COMPARISON = f"""
SELECT model_name, row_number() OVER (ORDER BY {RMSE}, model_name)::INT AS place, {ERROR_METRICS},
       {R2} AS r2
FROM (
    SELECT model_name, efficiency AS actual, efficiency - predicted AS residual
    FROM ({predicted(LABELLED_MATRIX)}))
GROUP BY model_name
"""

TOP_IMPORTANCES = """
WITH features AS (SELECT feature FROM saved_scaling UNION SELECT feature FROM saved_indicators),
candidates AS (
    SELECT model_name, weights, unnest((SELECT list(feature) FROM features)) AS feature,
           model_name IN (SELECT model_name FROM model_nodes) AS has_nodes
    FROM saved_models),
splits AS (SELECT model_name, feature, count(*) AS n_splits FROM model_nodes GROUP BY ALL),
measured AS (
    SELECT model_name, feature, coalesce(
               CASE WHEN has_nodes THEN n_splits
                    ELSE abs([term.weight FOR term IN weights IF term.feature = feature][1]) END,
               0) AS importance
    FROM candidates LEFT JOIN splits USING (model_name, feature)
    WHERE has_nodes OR len(weights) > 0)
SELECT model_name,
       row_number() OVER (PARTITION BY model_name ORDER BY importance DESC, feature)::INT AS place,
       feature, importance
FROM measured QUALIFY place <= 20
"""

ERROR_CURVE = f"""
WITH RECURSIVE {build_model_ctes(LABELLED_MATRIX)},
steps AS (
    SELECT model_name, unnest(range(max(tree_no) + 1))::INT AS tree_no
    FROM model_nodes GROUP BY model_name)
SELECT model_name, tree_no AS n_trees, {RMSE} AS rmse, avg(abs(residual)) AS mae
FROM (
    SELECT model_name, tree_no,
           efficiency - starts.part - sum(coalesce(ends.part, 0))
               OVER (PARTITION BY model_name, item ORDER BY tree_no) AS residual
    FROM starts JOIN matrix USING (item) JOIN steps USING (model_name)
    LEFT JOIN ends USING (model_name, item, tree_no))
GROUP BY ALL
"""

UNDERPERFORMING_PANELS = f"""
SELECT panel_id,
       row_number() OVER (ORDER BY avg(efficiency - predicted), panel_id)::INT AS place,
       count(*) AS n_rows, avg(efficiency) AS mean_efficiency, avg(predicted) AS mean_predicted,
       avg(efficiency - predicted) AS mean_residual
FROM ({predicted(LABELLED_MATRIX, "model_name = 'best_model'")})
WHERE panel_id IS NOT NULL GROUP BY panel_id QUALIFY place <= 100
"""
