"""Column groups, physical sensor limits and input table schemas."""

SENSORS = (
    "temperature",
    "irradiance",
    "humidity",
    "panel_age",
    "maintenance_count",
    "soiling_ratio",
    "voltage",
    "current",
    "module_temperature",
    "cloud_coverage",
    "wind_speed",
    "pressure",
)
CATEGORIES = ("string_id", "error_code", "installation_type")
INPUTS = SENSORS + CATEGORIES
LABEL = "efficiency"
PREDICTED = "predicted_efficiency"

DERIVED_FEATURES = (
    "power",
    "temp_differential",
    "power_irradiance_ratio",
    "soiling_impact",
    "maintenance_frequency",
    "age_efficiency_factor",
    "humidity_temperature_interaction",
    "wind_cooling_effect",
    "performance_efficiency",
    "soiling_degradation",
    "environmental_stress",
    "wind_chill_effect",
    "pressure_normalized_power",
)
NUMERIC_FEATURES = SENSORS + DERIVED_FEATURES

# Columns with low feature importance, excluded from the feature matrix by default.
LOW_IMPORTANCE_COLUMNS = (
    "maintenance_count",
    "error_code_E01",
    "error_code_E02",
    "installation_type_fixed",
    "installation_type_tracking",
    "string_id_B2",
    "string_id_C3",
    "string_id_D4",
)
MODEL_FEATURES = tuple(
    name for name in NUMERIC_FEATURES if name not in LOW_IMPORTANCE_COLUMNS
)

# Physically possible (min, max) range of each validated sensor; None means unbounded.
SENSOR_LIMITS = {
    "irradiance": (20.0, 1300.0),
    "humidity": (0.0, 100.0),
    "panel_age": (0.0, 30.0),
    "maintenance_count": (0.0, None),
    "voltage": (0.0, None),
    "current": (0.0, None),
}
# Negative values here indicate a wiring fault, so they are imputed with the median, not clipped.
MEDIAN_REPAIRED_SENSORS = ("voltage", "current")

# Null markers that spreadsheets and data loggers write for missing values.
MISSING_SPELLINGS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#NA",
    "#N/A N/A",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_RAW_INPUTS = (
    "temperature double, irradiance double, humidity string, panel_age double, "
    "maintenance_count double, soiling_ratio double, voltage double, current double, "
    "module_temperature double, cloud_coverage double, wind_speed string, pressure string, "
    "string_id string, error_code string, installation_type string"
)

TYPED_READINGS_SCHEMA = ", ".join(
    [
        "row_id bigint, panel_id bigint, measured_at timestamp",
        *(f"{name} double" for name in SENSORS),
        *(f"{name} string" for name in CATEGORIES),
        f"{LABEL} double",
    ]
)

TABLE_SCHEMAS = {
    "panel_readings": (
        f"row_id bigint, panel_id bigint, measured_at timestamp, {_RAW_INPUTS}, efficiency double"
    ),
    "scoring_readings": (
        "row_id bigint, batch_id bigint, panel_id bigint, measured_at timestamp, "
        f"{_RAW_INPUTS}, note string"
    ),
    "upload_lines": "file_id bigint, line_no int, line_text string",
    "scoring_requests": "request_id bigint, received_at timestamp, payload string",
    "logged_predictions": (
        "log_id bigint, row_id bigint, model_name string, held_out boolean, "
        "scored_at timestamp, predicted double"
    ),
    "saved_scaling": (
        "feature string, lower_bound double, upper_bound double, center double, scale double, "
        "valid_median double"
    ),
    "saved_indicators": "feature string, category string, category_level string",
    "saved_models": (
        "model_name string, base_score double, "
        "weights array<struct<feature: string, weight: double>>, "
        "parameters struct<n_trees: int, learning_rate: double, max_depth: int, "
        "row_share: double, column_share: double, l1: double, l2: double>"
    ),
    "model_nodes": (
        "model_name string, tree_no int, node_no int, feature string, threshold double, "
        "node_value double"
    ),
}
