"""Tests for row-level expressions on synthetic edge-case strings."""

import csv
import itertools
import math
from datetime import datetime, timezone

import pytest

from heliofit.functions.metrics import correlation, r2
from heliofit.functions.numbers import clip, divide, normalise_double, parse_number
from heliofit.functions.sql import number, text, with_columns
from heliofit.functions.strings import (
    csv_fields,
    parse_level,
    strip_line,
    unescape_field,
)
from heliofit.operators.features import derive_time_features
from heliofit.sources.tables import create_local_df
from tests.made_up import INF, NAN, EDGE_CASE_LEVELS


def evaluate_expression(spark, expression, schema, rows):
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        row[0]
        for row in create_local_df(spark, rows, schema).selectExpr(expression).collect()
    ]


def fields_by_hand(line):
    """Parse a CSV line per RFC 4180, returning None for a misplaced or unclosed quote."""
    transitions = {
        "start": {'"': "quoted", ",": "start", "other": "plain"},
        "plain": {",": "start", "other": "plain"},
        "quoted": {'"': "closed", ",": "quoted", "other": "quoted"},
        "closed": {'"': "quoted", ",": "start"},
    }
    state = "start"
    for character in line:
        state = transitions[state].get(character if character in '",' else "other")
        if state is None:
            return None
    return None if state == "quoted" else next(csv.reader([line]))


def test_parse_number_accepts_only_decimal_literals_and_infinities(spark):
    expected = {
        "12": 12.0,
        "\t1.5 ": 1.5,
        "+5": 5.0,
        ".5": 0.5,
        "5.": 5.0,
        "-1E-3": -0.001,
    }
    expected |= {"inf": INF, " -Infinity": -INF, "1e-400": 0.0}
    expected |= dict.fromkeys(
        ["", ".", "-", "1d", "2f", "0x1F", "1,5", "1e400", "NaN", "٣", None]
    )
    expected |= dict.fromkeys(["9" * 400, "1e", "1 2", "\x001", "ınf"])
    assert evaluate_expression(spark, parse_number("x"), "x string", expected) == list(
        expected.values()
    )


def test_normalises_negative_zero_to_zero_and_nan_to_null(spark):
    zero, nan_result = evaluate_expression(
        spark, normalise_double("x"), "x double", [-0.0, NAN]
    )
    (parsed_zero,) = evaluate_expression(spark, parse_number("x"), "x string", ["-0.0"])
    assert (math.copysign(1, zero), math.copysign(1, parsed_zero), nan_result) == (
        1,
        1,
        None,
    )


def test_parse_level_matches_null_markers_exactly(spark):
    levels = ["", "NA", "#N/A N/A", " NA", "na", "NONE"]
    assert (
        evaluate_expression(spark, parse_level("x"), "x string", levels)
        == [None] * 3 + levels[3:]
    )


def test_clip_preserves_null_and_treats_null_bound_as_unbounded(spark):
    values = [None, -INF, 0.5, INF]
    assert evaluate_expression(spark, clip("x", "0D", "1D"), "x double", values) == [
        None,
        0,
        0.5,
        1,
    ]
    assert evaluate_expression(
        spark, clip("x", "0D", number(None)), "x double", values
    ) == [None, 0, 0.5, INF]


def test_division_by_zero_follows_ieee(spark):
    pairs = [(1.0, 0.0), (-1.0, 0.0), (1.0, -0.0), (6.0, 3.0), (0.0, 0.0)]
    *defined, undefined = evaluate_expression(
        spark, divide("a", "b"), "a double, b double", pairs
    )
    assert defined == [INF, -INF, -INF, 2.0]
    assert math.isnan(undefined)


def test_sql_literals_round_trip(spark):
    strings = [*EDGE_CASE_LEVELS, "", "\n\x00", "'; --", "${spark.app.name}"]
    numbers = [0.1 + 0.2, -5e-324, 1.7976931348623157e308, INF, -INF, None]
    row = spark.range(1).selectExpr(*map(text, strings), *map(number, numbers)).first()
    assert list(row) == [*strings, *numbers]


def test_with_columns_replaces_in_place_and_preserves_dotted_names(spark):
    df = create_local_df(spark, [(1, 2)], "a int, `b.c` int")
    assert with_columns(df, {"d": "a", "a": "a + 5"}).first().asDict() == {
        "a": 6,
        "b.c": 2,
        "d": 1,
    }


def test_csv_fields_matches_reference_parser_on_all_short_lines(spark):
    lines = [
        "".join(line)
        for n in range(1, 8)
        for line in itertools.product('a,"', repeat=n)
    ]
    fields_expr = f"transform({csv_fields('line')}, field -> {unescape_field('field')})"
    assert evaluate_expression(spark, fields_expr, "line string", lines) == list(
        map(fields_by_hand, lines)
    )


def test_csv_fields_handles_very_long_lines(spark):
    lines = [",".join(['"a"'] * 100_000), '"' + 'x""' * 100_000 + '"']
    assert evaluate_expression(
        spark, f"size({csv_fields('line')})", "line string", lines
    ) == [100_000, 1]


def test_strip_line_removes_one_bom_and_one_carriage_return(spark):
    lines = ["\ufeff\ufeffé\r\r", "a\rb", "\ufeff\r"]
    assert evaluate_expression(spark, strip_line("line"), "line string", lines) == [
        "\ufeffé\r",
        "a\rb",
        "",
    ]


def test_time_features_are_in_utc(spark):
    timestamps = [
        datetime(2024, 2, 29, 23, 59),
        datetime(2024, 3, 1),
        datetime(1969, 11, 30, 23, 30),
    ]
    rows = [(timestamp.replace(tzinfo=timezone.utc),) for timestamp in timestamps] + [
        (None,)
    ]
    features_df = derive_time_features(
        create_local_df(spark, rows, "measured_at timestamp")
    )
    assert features_df.drop("measured_at").collect() == [
        (23, 29, "winter"),
        (0, 1, "spring"),
        (23, 30, "autumn"),
        (None, None, None),
    ]


def test_correlation_is_null_when_paired_values_are_constant(spark):
    df = spark.range(100, numPartitions=7).selectExpr(
        "IF(id = 0, NULL, double(id)) AS x",
        "IF(id = 0, 9D, 0.1D) AS flat",
        "-2D * id AS falling",
    )
    actual = df.agg(correlation("x", "flat"), correlation("x", "falling")).first()
    assert list(actual) == [None, pytest.approx(-1)]


def test_r2_handles_single_row_and_constant_labels(spark):
    rows = [("lone", 0.1, 0.0), ("perfect", 0.1, 0.0), ("perfect", 0.1, 0.0)]
    rows += [
        ("off", 0.1, 0.0),
        ("off", 0.1, 0.2),
        ("usual", 0.0, 0.5),
        ("usual", 2.0, -0.5),
    ]
    df = create_local_df(spark, rows, "name string, actual double, residual double")
    actual = dict(df.groupBy("name").agg(r2()).collect())
    assert actual == {"lone": None, "perfect": 1, "off": 0, "usual": 0.75}
