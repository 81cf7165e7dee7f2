"""SQL expressions for arithmetic on doubles, with null as the only missing value.

Spark orders NaN above every number, skips nulls in ``least`` and ``greatest``, and raises on
division by zero. These expressions replace those semantics, which don't suit sensor data.
"""

from __future__ import annotations

import math

from heliofit.functions.sql import number, text

INFINITY = number(math.inf)

# Fast path: nearly all sensor strings are plain decimals, cheap to match and too short to overflow.
_PLAIN_NUMBER_PATTERN = text(r"\A-?\d{1,99}+\.?\d{0,99}+\z")
_DECIMAL_PATTERN = text(r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z")
_INFINITY_PATTERN = text(r"(?i)\A\s*+[+-]?inf(?:inity)?\s*+\z")


def is_finite(value: str) -> str:
    """Check whether a number is neither NaN nor infinite."""
    return f"abs({value}) < {INFINITY}"


def finite_or_null(value: str) -> str:
    """Replace non-finite values with null."""
    return f"IF({is_finite(value)}, {value}, NULL)"


def nan_to_null(value: str) -> str:
    """Replace NaN with null."""
    return f"nanvl({value}, NULL)"


def normalise_double(value: str) -> str:
    """Cast a numeric column to double and replace NaN with null; adding zero maps -0.0 to 0.0."""
    return f"{nan_to_null(f'CAST({value} AS DOUBLE)')} + 0D"


def parse_number(value: str) -> str:
    """Parse an in-range decimal string or an explicit infinity as a double; anything else is null.

    A bare cast would also accept Java literals such as ``1d`` and would overflow to infinity.
    """
    return (
        f"CASE WHEN {value} RLIKE {_PLAIN_NUMBER_PATTERN} THEN double({value}) "
        f"WHEN {value} RLIKE {_DECIMAL_PATTERN} THEN {finite_or_null(f'double({value})')} "
        f"WHEN {value} RLIKE {_INFINITY_PATTERN} THEN IF(contains({value}, '-'), -{INFINITY}, {INFINITY}) "
        "END + 0D"
    )


def clip(value: str, low: str, high: str) -> str:
    """Clip a value to the bounds. Nulls are preserved, and a null bound means unbounded."""
    return f"IF({value} < {low}, {low}, IF({value} > {high}, {high}, {value}))"


def replace_zero(value: str, replacement: float) -> str:
    """Replace an exact zero so that the value is safe to use as a divisor."""
    return f"IF({value} = 0, {number(replacement)}, {value})"


def divide(numerator: str, denominator: str) -> str:
    """Divide with IEEE 754 semantics; ``pow`` maps a zero divisor to infinity of the same sign."""
    return (
        f"IF({denominator} = 0, ({numerator}) * pow({denominator}, -1), "
        f"({numerator}) / ({denominator}))"
    )


def interpolate(low: str, high: str, weight: str) -> str:
    """Linearly interpolate between two values at ``weight``; exact when they are equal."""
    interpolated = nan_to_null(f"({low}) * (1 - ({weight})) + ({high}) * ({weight})")
    return f"IF({low} = {high}, {low}, {interpolated})"


def median_of_sorted(sorted_values: str) -> str:
    """Compute the median of a sorted array without nulls; null if the array is empty."""
    size = f"array_size({sorted_values})"
    low, high = (
        f"get({sorted_values}, int({index} div 2))" for index in (f"({size} - 1)", size)
    )
    return interpolate(low, high, "0.5D")
