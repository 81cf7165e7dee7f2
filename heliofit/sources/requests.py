"""Parse scoring requests whose JSON ``payload`` holds one record or an array of records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    flatten,
    format_string,
    from_json,
    map_keys,
    octet_length,
    regexp_replace,
    size,
    transform,
    when,
)

from heliofit.functions.numbers import median_of_sorted, parse_number
from heliofit.functions.sql import project, quoted, with_columns
from heliofit.operators.cleaning import repair
from heliofit.schema import CATEGORIES, MEDIAN_REPAIRED_SENSORS, SENSORS

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)

# Read sensors as text so that JSON numbers and strings follow the same parsing rules.
# Read categories as variants to distinguish the string "5" from the number 5.
_RECORD_FIELDS = [
    *(f"{name}: string" for name in SENSORS),
    *(f"{name}: variant" for name in CATEGORIES),
]
_RECORDS = f"from_json(payload, 'array<struct<{', '.join(_RECORD_FIELDS)}>>', {_STRICT_JSON_OPTIONS})"

# ``from_json`` ignores trailing content after the first value. To detect it, wrap the payload in an
# array: only a single JSON value counts as one element both alone and with another appended.
_IS_SINGLE_JSON_VALUE = (
    "json_array_length(concat('[', payload, ']')) = 1 "
    "AND json_array_length(concat('[', payload, ',0]')) = 2"
)

# The parser rejects the whole payload if a number has 1,000+ characters, but accepts it if quoted.
# Group 1 skips strings and short numbers; group 2 captures a long number in a value position.
_LONG_NUMBER_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++|[-+.\deE]{1,999}+(?![-+.\deE]))*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][-+]?\d++)?+)(?=\s*+[,}\]])"
)


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate by ``request_id``; retries are assumed to be identical to the original."""
    return requests.dropDuplicates(["request_id"])


def parse_payloads(requests: DataFrame) -> DataFrame:
    """Replace ``payload`` with a typed ``records`` array, which is null for invalid payloads.

    A valid payload is strict JSON: one object, or a non-empty array containing only objects.
    Keys must match exactly, duplicate keys use the last value, and mistyped values become null.
    """
    fields = [f"{parse_number(f'record.{name}')} AS {name}" for name in SENSORS]
    fields += [
        f"{_variant_string_or_null(f'record.{name}')} AS {name}" for name in CATEGORIES
    ]
    has_only_objects = (
        "array_size(records) > 0 AND forall(records, record -> record IS NOT NULL)"
    )
    typed_records = f"transform(records, record -> struct({', '.join(fields)}))"
    prepared_df = requests.withColumns(
        {"_as_sent": col("payload"), "payload": _quote_long_numbers()}
    )
    parsed_df = with_columns(
        prepared_df, {"records": f"IF({_IS_SINGLE_JSON_VALUE}, {_RECORDS}, NULL)"}
    )
    validated_df = with_columns(
        parsed_df, {"records": f"IF({has_only_objects}, {typed_records}, NULL)"}
    )
    return validated_df.drop("payload", "_as_sent")


def count_keys() -> Column:
    """Count the distinct keys in the records of a valid ``payload``, including unknown keys."""
    payload = _quote_long_numbers()
    json_array = when(
        payload.rlike(r"^\s*\{"), format_string("[%s]", payload)
    ).otherwise(payload)
    records = from_json(json_array, "array<map<string, string>>")
    return size(
        array_distinct(flatten(transform(records, lambda record: map_keys(record))))
    )


def explode_records(parsed_df: DataFrame) -> DataFrame:
    """Return one row per record, numbered from 0; an invalid request gets one unnumbered row."""
    other_columns = [name for name in parsed_df.columns if name != "records"]
    exploded_df = parsed_df.selectExpr(
        *map(quoted, other_columns), "posexplode_outer(records) AS (record_no, record)"
    )
    return exploded_df.selectExpr(*map(quoted, other_columns), "record_no", "record.*")


def explode_and_repair_records(parsed_df: DataFrame) -> DataFrame:
    """Apply :func:`explode_records` and repair each request as an independent batch.

    A request's records are in a single array, so the medians over its distinct records are computed
    without a shuffle. Medians are skipped for requests that have no values to replace.
    """
    needs_repair = " OR ".join(
        f"array_min(records.{sensor}) < 0" for sensor in MEDIAN_REPAIRED_SENSORS
    )
    with_sorted = with_columns(
        parsed_df, {"_sorted": f"IF({needs_repair}, sort_array(records), NULL)"}
    )
    dedup_expr = (
        "filter(_sorted, (record, place) -> NOT (record <=> get(_sorted, place - 1)))"
    )
    with_distinct = with_columns(with_sorted, {"_distinct": dedup_expr})

    median_columns = {sensor: f"_median_{sensor}" for sensor in MEDIAN_REPAIRED_SENSORS}
    value_exprs = {
        column: f"sort_array(array_compact(_distinct.{sensor}))"
        for sensor, column in median_columns.items()
    }
    with_values = project(with_distinct, parsed_df.columns, value_exprs)
    with_medians = with_columns(
        with_values, {name: median_of_sorted(name) for name in value_exprs}
    )
    return repair(explode_records(with_medians), median_columns).drop(*value_exprs)


def _quote_long_numbers() -> Column:
    quoted_payload = regexp_replace("payload", _LONG_NUMBER_PATTERN, '$1"$2"')
    return when(octet_length("payload") >= 1000, quoted_payload).otherwise(
        col("payload")
    )


def _variant_string_or_null(variant: str) -> str:
    """Build SQL for a variant's string value; other types and auto-quoted numbers become null."""
    value = f"string({variant})"
    was_number = (
        f"length({value}) >= 1000 AND {value} RLIKE '^[-+.0-9eE]+$' "
        f"AND NOT contains(_as_sent, concat('\"', {value}, '\"'))"
    )
    return f"IF(schema_of_variant({variant}) = 'STRING' AND NOT ({was_number}), {value}, NULL)"
