"""DuckDB SQL equivalents of the queries in :mod:`heliofit.queries.scoring`."""

from heliofit.queries.common_sql import (
    SUMMARY_AGGREGATES,
    cast_to_double,
    render_each,
    add_derived_features,
    build_matrix_sql,
    predicted,
    repair_with_batch_medians,
    build_saved_matrix_sql,
    build_scoring_sql,
    coerce_readings,
    unpivot_values,
)
from heliofit.queries.preprocessing_sql import FITTED_SCALING, KEPT_INDICATORS
from heliofit.queries.readings_sql import TYPED_SCORING_READINGS
from heliofit.schema import CATEGORIES, INPUTS, MODEL_FEATURES, SENSORS

_INPUTS = render_each('"@"', INPUTS)
_INPUT_NAMES = f"""[{render_each("'@'", INPUTS)}]"""

_DISTINCT_IN_BATCH = f"""
SELECT min(row_id) AS row_id, * EXCLUDE (row_id) FROM ({TYPED_SCORING_READINGS}) GROUP BY ALL
"""
_CLEAN_BATCHES = repair_with_batch_medians(_DISTINCT_IN_BATCH, "batch_id")

BATCH_MATRIX = build_saved_matrix_sql(_CLEAN_BATCHES, "row_id, batch_id")

REFITTED_BATCH_MATRIX = build_matrix_sql(
    add_derived_features(_CLEAN_BATCHES),
    FITTED_SCALING,
    KEPT_INDICATORS,
    "row_id, batch_id",
)

SAVED_MODEL_PREDICTIONS = (
    f"SELECT model_name, row_id, predicted FROM ({predicted(BATCH_MATRIX)})"
)

_SCORED_BATCHES = build_scoring_sql(
    _CLEAN_BATCHES, "row_id, batch_id, panel_id, measured_at"
)

BATCH_PREDICTIONS = f"""
SELECT batch_id, row_number() OVER (PARTITION BY batch_id ORDER BY row_id) - 1 AS id, row_id,
       predicted_efficiency AS efficiency
FROM ({_SCORED_BATCHES})
"""

BATCH_OUTLIERS = f"""
SELECT batch_id, feature, count(*) AS n_rows, count(*) - count(value) AS n_null,
       count(*) FILTER (WHERE value < lower_bound) AS n_below,
       count(*) FILTER (WHERE value > upper_bound) AS n_above
FROM ({unpivot_values(add_derived_features(_CLEAN_BATCHES), MODEL_FEATURES)}) JOIN saved_scaling USING (feature)
GROUP BY batch_id, feature
"""

MONTHLY_DRIFT = f"""
SELECT date_trunc('month', make_timestamp(epoch_us(measured_at)))::DATE AS month_start, feature,
       count(value) AS n_values, median(value) AS scaled_median,
       quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS scaled_iqr
FROM ({unpivot_values(build_saved_matrix_sql(_CLEAN_BATCHES, "measured_at"), MODEL_FEATURES)})
WHERE measured_at IS NOT NULL GROUP BY ALL
"""

BATCH_HISTORY = f"""
SELECT batch_id, input_rows, {SUMMARY_AGGREGATES}
FROM ({_SCORED_BATCHES})
JOIN (SELECT batch_id, count(*) AS input_rows FROM scoring_readings GROUP BY ALL) USING (batch_id)
GROUP BY ALL
"""

LATEST_PANEL_EFFICIENCY = f"""
SELECT panel_id, measured_at, row_id, batch_id, predicted_efficiency AS efficiency
FROM ({_SCORED_BATCHES}) WHERE panel_id IS NOT NULL AND measured_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY panel_id ORDER BY measured_at DESC, row_id DESC) = 1
"""

_CSV_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'
_SPLIT_LINES = rf"""
SELECT file_id, line_no,
       CASE WHEN regexp_full_match(content || ',', '(?:(?:{_CSV_FIELD_PATTERN}),)+') THEN [
           CASE WHEN field LIKE '"%' THEN replace(substr(field, 2, length(field) - 2), '""', '"')
                ELSE field END
           FOR field IN regexp_extract_all(content || ',', '({_CSV_FIELD_PATTERN}),', 1)
       ] END AS fields,
       line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header
FROM (
    SELECT *, regexp_replace(regexp_replace(line_text, '^\x{{FEFF}}', ''), '\r$', '') AS content
    FROM upload_lines)
WHERE regexp_matches(content, '[^ \t]')
"""
_HEADERS = f"SELECT file_id, fields AS names FROM ({_SPLIT_LINES}) WHERE is_header"
_FIELD_BY_NAME = "CASE WHEN NOT bad THEN fields[list_position(names, '@')] END"

UPLOADED_READINGS = coerce_readings(f"""
SELECT file_id, line_no, NOT coalesce(len(fields) <= len(names), false) AS bad,
       nullif({render_each(_FIELD_BY_NAME, ["id"])}, '') AS id, {render_each(_FIELD_BY_NAME + ' AS "@"', INPUTS)}
FROM ({_SPLIT_LINES}) JOIN ({_HEADERS}) USING (file_id) WHERE NOT is_header
""")

CHECKED_UPLOADS = f"""
SELECT file_id, count(line_no) AS n_rows, len(names)::INT AS n_columns,
       count(*) FILTER (WHERE bad) AS n_bad_lines,
       min(line_no) FILTER (WHERE bad) AS first_bad_line,
       list_sort([name FOR name IN {_INPUT_NAMES} IF NOT list_contains(names, name)])
           AS missing_columns,
       list_sort(list_distinct(
           [name FOR name IN names IF name != 'id' AND NOT list_contains({_INPUT_NAMES}, name)]
       )) AS extra_columns,
       n_rows > 0 AND n_bad_lines = 0 AS accepted
FROM (
    SELECT file_id, coalesce(names, []) AS names
    FROM (SELECT DISTINCT file_id FROM upload_lines) LEFT JOIN ({_HEADERS}) USING (file_id))
LEFT JOIN ({UPLOADED_READINGS}) USING (file_id)
GROUP BY file_id, names
"""

_ACCEPTED_LINES = f"""
SELECT *, line_no = min(line_no) OVER (PARTITION BY file_id, id, {_INPUTS}) AS is_first
FROM ({UPLOADED_READINGS}) QUALIFY NOT bool_or(bad) OVER (PARTITION BY file_id)
"""
UPLOAD_PREDICTIONS = build_scoring_sql(
    repair_with_batch_medians(_ACCEPTED_LINES, "file_id", "is_first"),
    "file_id, line_no, id",
)

# DuckDB's JSON parser accepts trailing commas, NaN and Infinity, so explicitly reject payloads
# that contain them outside string literals.
_RECORDS = r"""
SELECT request_id, unnest(range(len(records)))::INT AS record_no, unnest(records) AS record
FROM (
    SELECT request_id,
           CASE WHEN json_valid(payload) AND NOT regexp_matches(
                    regexp_replace(payload, '"(?:[^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[\]}]|nan|inf')
                THEN CASE json_type(payload) WHEN 'OBJECT' THEN [payload::JSON]
                                             WHEN 'ARRAY' THEN json_extract(payload, '$[*]') END
           END AS records
    FROM (SELECT DISTINCT * FROM scoring_requests))
WHERE list_bool_and([coalesce(json_type(item) = 'OBJECT', false) FOR item IN records])
"""
_LAST_VALUE = """
arg_max_null(CASE WHEN entry.type IN ({kinds}) THEN entry.value ->> '$' END, entry.id)
FILTER (WHERE entry.key = '@') AS "@"
"""
_RECORD_TEXT = f"""
SELECT request_id, record_no,
       {render_each(_LAST_VALUE.format(kinds="'VARCHAR', 'DOUBLE', 'BIGINT', 'UBIGINT'"), SENSORS)},
       {render_each(_LAST_VALUE.format(kinds="'VARCHAR'"), CATEGORIES)}
FROM ({_RECORDS}) LEFT JOIN LATERAL (FROM json_each(record)) AS entry ON true GROUP BY ALL
"""

REQUEST_RECORDS = f"""
SELECT * REPLACE ({render_each(cast_to_double('"@"') + ' AS "@"', SENSORS)}) FROM ({_RECORD_TEXT})
"""

_RECORDS_WITH_DEDUP_FLAG = f"""
SELECT *, record_no = min(record_no) OVER (PARTITION BY request_id, {_INPUTS}) AS is_first
FROM ({REQUEST_RECORDS})
"""
REQUEST_PREDICTIONS = build_scoring_sql(
    repair_with_batch_medians(_RECORDS_WITH_DEDUP_FLAG, "request_id", "is_first"),
    "request_id, record_no",
)

_REQUEST_SHAPES = f"""
SELECT request_id, count(*) AS n_rows,
       len(list_distinct(flatten(list(json_keys(record)))))::INT AS n_columns
FROM ({_RECORDS}) GROUP BY request_id
"""
_BATCH_COLUMN_COUNT = """
SELECT count(*)::INT FROM (DESCRIBE scoring_readings)
WHERE column_name NOT IN ('row_id', 'batch_id')
"""
CALL_HISTORY = f"""
SELECT 'batch' AS call_kind, batch_id AS call_id, input_rows, ({_BATCH_COLUMN_COUNT}) AS input_columns,
       * EXCLUDE (batch_id, input_rows)
FROM ({BATCH_HISTORY})
UNION ALL
SELECT 'upload', file_id, n_rows, n_columns, {SUMMARY_AGGREGATES}
FROM ({CHECKED_UPLOADS}) JOIN ({UPLOAD_PREDICTIONS}) USING (file_id) GROUP BY ALL
UNION ALL
SELECT 'request', request_id, n_rows, n_columns, {SUMMARY_AGGREGATES}
FROM ({_REQUEST_SHAPES}) JOIN ({REQUEST_PREDICTIONS}) USING (request_id) GROUP BY ALL
"""
