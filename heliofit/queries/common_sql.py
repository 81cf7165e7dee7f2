"""Shared SQL builders for the DuckDB reference queries.

The helpers take and return SQL strings. They are written for clarity, and share no logic with
the Spark code that they verify.
"""

from __future__ import annotations

from collections.abc import Iterable

from heliofit.schema import CATEGORIES, MISSING_SPELLINGS, MODEL_FEATURES, SENSORS

MISSING = "(" + ", ".join(f"'{token}'" for token in MISSING_SPELLINGS) + ")"

LIMITS = """
SELECT * FROM (VALUES
    ('irradiance', 20, 1300), ('humidity', 0, 100), ('panel_age', 0, 30),
    ('maintenance_count', 0, NULL), ('voltage', 0, NULL), ('current', 0, NULL)
) AS limits(sensor, low, high)
"""


def render_each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``@`` in the template and join the results."""
    return separator.join(template.replace("@", name) for name in names)


def nan_to_null(expr: str) -> str:
    """Build an expression that replaces NaN with null in a double."""
    return f"CASE WHEN NOT isnan({expr}) THEN {expr} END"


def cast_to_double(expr: str) -> str:
    """Build an expression that casts a raw sensor value, numeric or string, to double."""
    whitespace = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
    trimmed = f"trim(CAST({expr} AS VARCHAR), {whitespace})"
    return rf"""CASE
        WHEN regexp_full_match({trimmed}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             AND isfinite(TRY_CAST({trimmed} AS DOUBLE))
          OR regexp_full_match(lower({trimmed}), '[+-]?inf(inity)?')
        THEN TRY_CAST({trimmed} AS DOUBLE) END"""


def coerce_readings(query: str) -> str:
    """Build a query that casts raw sensor values and replaces missing-value tokens with null."""
    sensor_exprs = render_each(cast_to_double('"@"') + ' AS "@"', SENSORS)
    category_exprs = render_each(
        f"CASE WHEN @ NOT IN {MISSING} THEN @ END AS @", CATEGORIES
    )
    return f"SELECT * REPLACE ({sensor_exprs}, {category_exprs}) FROM ({query})"


def repair_readings(query: str, voltage_fill: str, current_fill: str) -> str:
    """Build a query that clips typed readings and replaces negative voltage and current."""
    return f"""
    SELECT * REPLACE (
        {_clip("irradiance", "20", "1300")} AS irradiance,
        {_clip("humidity", "0", "100")} AS humidity,
        {_clip("panel_age", "0", "30")} AS panel_age,
        {_clip("maintenance_count", "0", "NULL")} AS maintenance_count,
        CASE WHEN voltage < 0 THEN {voltage_fill} ELSE voltage END AS voltage,
        CASE WHEN "current" < 0 THEN {current_fill} ELSE "current" END AS "current")
    FROM ({query})"""


def repair_with_batch_medians(
    query: str, batch_key: str, median_filter: str = "true"
) -> str:
    """Repair typed readings using per-batch medians of the rows matching ``median_filter``."""
    window_clause = f"FILTER (WHERE {median_filter}) OVER (PARTITION BY {batch_key})"
    return repair_readings(
        query, f"median(voltage) {window_clause}", f'median("current") {window_clause}'
    )


def add_derived_features(query: str) -> str:
    """Build a query that zero-fills repaired readings and adds the derived features."""
    sensor_exprs = render_each('coalesce("@", 0) AS "@"', SENSORS)
    category_exprs = render_each("coalesce(@, '') AS @", CATEGORIES)
    nonzero_irradiance = "coalesce(nullif(irradiance, 0), 0.001)"
    formulas = {
        "power": 'voltage * "current"',
        "temp_differential": "module_temperature - temperature",
        "power_irradiance_ratio": f"power / {nonzero_irradiance}",
        "soiling_impact": "soiling_ratio * irradiance",
        "maintenance_frequency": "maintenance_count / coalesce(nullif(panel_age, 0), 0.0001)",
        "age_efficiency_factor": "panel_age * soiling_ratio",
        "humidity_temperature_interaction": "humidity * temperature",
        "wind_cooling_effect": "wind_speed * temp_differential",
        "performance_efficiency": f"power / ({nonzero_irradiance} * (1 + panel_age))",
        "soiling_degradation": "soiling_ratio * panel_age",
        "environmental_stress": "humidity * temperature * cloud_coverage",
        "wind_chill_effect": "wind_speed / (module_temperature + 1)",
        "pressure_normalized_power": "power / coalesce(nullif(pressure, 0), 1)",
    }
    derived_exprs = ", ".join(
        f"{nan_to_null(expr)} AS {name}" for name, expr in formulas.items()
    )
    return f"SELECT *, {derived_exprs} FROM (SELECT * REPLACE ({sensor_exprs}, {category_exprs}) FROM ({query}))"


def unpivot_values(query: str, columns: Iterable[str]) -> str:
    """Unpivot ``columns`` into ``feature`` and ``value``, keeping the original columns."""
    names = render_each("'@'", columns)
    values = render_each('"@"', columns)
    return f"SELECT *, unnest([{names}]) AS feature, unnest([{values}]) AS value FROM ({query})"


def unpivot_values_padded(query: str, columns: Iterable[str]) -> str:
    """Add a null row per ``feature`` to :func:`unpivot_values`, so all appear for empty input."""
    padding_sql = f"""SELECT unnest([{render_each("'@'", columns)}]) AS feature"""
    return f"{unpivot_values(query, columns)} UNION ALL BY NAME {padding_sql}"


def unpivot_levels(query: str) -> str:
    """Unpivot the categorical columns into ``category`` and ``category_level``."""
    return f"""
    SELECT * EXCLUDE (feature, value), feature AS category, coalesce(value, '') AS category_level
    FROM ({unpivot_values(query, CATEGORIES)})"""


def build_scaling_sql(
    values_sql: str, lower_expr: str, upper_expr: str, keys: str = "feature"
) -> str:
    """Compute bounds from the given ``value`` aggregates and fit a scaler on the clipped values."""
    return f"""
    WITH raw AS MATERIALIZED (SELECT {keys}, value FROM ({values_sql})),
    bounds AS (
        SELECT {keys}, {lower_expr} AS lower_bound, {upper_expr} AS upper_bound FROM raw GROUP BY {keys}),
    clipped AS (
        SELECT *, {_clip("value", "lower_bound", "upper_bound")} AS x
        FROM raw JOIN bounds USING ({keys}))
    SELECT {keys}, count(x) AS n_values, lower_bound, upper_bound, median(x) AS center,
           CASE WHEN quantile_cont(x, 0.75) = quantile_cont(x, 0.25) THEN 1
                ELSE quantile_cont(x, 0.75) - quantile_cont(x, 0.25) END AS scale
    FROM clipped GROUP BY {keys}, lower_bound, upper_bound"""


def build_matrix_sql(
    features_sql: str,
    scaling_sql: str,
    indicators_sql: str,
    leading_cols: str,
    trailing_cols: str = "",
) -> str:
    """Select ``leading_cols``, the scaled model features, ``indicators`` and ``trailing_cols``."""
    clipped_expr = _clip('"@"', "fit['@'].lower_bound", "fit['@'].upper_bound")
    scaled_exprs = render_each(
        f"""({clipped_expr} - fit['@'].center) / fit['@'].scale AS "@\"""",
        MODEL_FEATURES,
    )
    return f"""
    SELECT {leading_cols}, {scaled_exprs},
           [item.feature FOR item IN items
            IF item.category_level
               = CASE item.category {render_each("WHEN '@' THEN @", CATEGORIES, " ")} END
           ] AS indicators, {trailing_cols}
    FROM (
        SELECT *,
               (SELECT map(list(feature), list(s)) FROM ({scaling_sql}) AS s) AS fit,
               (SELECT coalesce(list(i ORDER BY feature), []) FROM ({indicators_sql}) AS i) AS items
        FROM ({features_sql}))"""


def build_saved_matrix_sql(query: str, leading_cols: str) -> str:
    """Apply :func:`build_matrix_sql` to repaired readings using the saved parameters."""
    return build_matrix_sql(
        add_derived_features(query),
        "FROM saved_scaling",
        "FROM saved_indicators",
        leading_cols,
    )


def build_model_ctes(matrix_sql: str, model_filter: str = "true") -> str:
    """Build CTEs that apply the saved models matching ``model_filter`` to a feature matrix.

    ``matrix`` numbers the rows as ``item``. Per model and item, ``part`` is the intercept plus
    the linear terms in ``starts``, and each tree's leaf value in ``ends``.
    """
    return f"""
    matrix AS MATERIALIZED (SELECT *, row_number() OVER () AS item FROM ({matrix_sql})),
    cells AS MATERIALIZED (
        SELECT item, feature, value FROM ({unpivot_values("FROM matrix", MODEL_FEATURES)})
        UNION ALL SELECT item, unnest(indicators), 1 FROM matrix),
    terms AS (SELECT model_name, unnest(weights, recursive := true) FROM saved_models),
    linear AS (
        SELECT model_name, item, sum(weight * value) AS part
        FROM terms JOIN cells USING (feature) GROUP BY ALL),
    starts AS (
        SELECT model_name, item, base_score + coalesce(part, 0) AS part
        FROM (
            SELECT *, unnest((SELECT list(item) FROM matrix)) AS item
            FROM saved_models WHERE {model_filter})
        LEFT JOIN linear USING (model_name, item)),
    walk AS (
        SELECT item, model_nodes.* FROM starts JOIN model_nodes USING (model_name) WHERE node_no = 1
        UNION ALL
        SELECT step.item, model_nodes.*
        FROM (
            SELECT walk.item, model_name, tree_no,
                   2::BIGINT * node_no + coalesce(
                       CASE WHEN cells.item IS NULL THEN 0 ELSE value END > threshold, false
                   )::INT AS node_no
            FROM walk LEFT JOIN cells ON cells.item = walk.item AND cells.feature = walk.feature
            WHERE walk.feature IS NOT NULL) AS step
        JOIN model_nodes USING (model_name, tree_no, node_no)),
    ends AS (
        SELECT model_name, item, tree_no, arg_max(node_value, node_no) AS part
        FROM walk GROUP BY ALL)"""


def predicted(matrix_sql: str, model_filter: str = "true") -> str:
    """Score each matrix row with each matching model, adding ``model_name`` and ``predicted``."""
    return f"""
    WITH RECURSIVE {build_model_ctes(matrix_sql, model_filter)}
    SELECT * EXCLUDE (item) FROM matrix JOIN (
        SELECT model_name, item, sum(part) AS predicted
        FROM (FROM starts UNION ALL BY NAME FROM ends) GROUP BY ALL) USING (item)"""


def build_scoring_sql(query: str, keep_cols: str) -> str:
    """Select ``keep_cols`` and the best model's ``predicted_efficiency`` for repaired readings."""
    predictions_sql = predicted(
        build_saved_matrix_sql(query, keep_cols), "model_name = 'best_model'"
    )
    return f"SELECT {keep_cols}, predicted AS predicted_efficiency FROM ({predictions_sql})"


def _clip(expr: str, lower: str, upper: str) -> str:
    return f"CASE WHEN {expr} < {lower} THEN {lower} WHEN {expr} > {upper} THEN {upper} ELSE {expr} END"


SUMMARY_AGGREGATES = """
    count(predicted_efficiency) AS prediction_count, avg(predicted_efficiency) AS prediction_mean,
    min(predicted_efficiency) AS prediction_min, max(predicted_efficiency) AS prediction_max"""

RMSE = "sqrt(avg(residual * residual))"
ERROR_METRICS = f"count(*) AS n_rows, {RMSE} AS rmse, avg(abs(residual)) AS mae"
R2 = """
    CASE WHEN count(*) < 2 THEN NULL
         WHEN min(actual) = max(actual) THEN (max(abs(residual)) = 0)::DOUBLE
         ELSE 1 - avg(residual * residual) / var_pop(actual) END"""
