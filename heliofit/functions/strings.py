"""SQL expressions for missing-value detection and CSV line parsing."""

from __future__ import annotations

from heliofit.functions.sql import text
from heliofit.schema import MISSING_SPELLINGS

# Quantifiers are possessive, so a line of any length matches in one pass and without recursion.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_CONTENT}"|[^",]*+)'
_WELL_FORMED_LINE = text(rf"\A{_FIELD}(?:,{_FIELD})*+\z")
_FIELD_CONTENT = text(rf'"?+((?<="){_QUOTED_CONTENT}|[^",]*+)"?+,')
_BLANK_LINE = text(r"\A\x{FEFF}?[ \t]*+\r?\z")
_BYTE_ORDER_MARK = text("\ufeff")
_CARRIAGE_RETURN = text("\r")


def is_missing_marker(value: str) -> str:
    """Check whether a string exactly matches a missing-value marker."""
    return f"{value} IN ({', '.join(map(text, MISSING_SPELLINGS))})"


def parse_level(value: str) -> str:
    """Return a categorical value unchanged, or null if it is a missing-value marker."""
    return f"IF({is_missing_marker(value)}, NULL, {value})"


def strip_line(line: str) -> str:
    """Remove one leading byte order mark and one trailing carriage return, if present."""
    leading = f"int(startswith({line}, {_BYTE_ORDER_MARK}))"
    trailing = f"int(endswith({line}, {_CARRIAGE_RETURN}))"
    stripped = f"substr({line}, 1 + {leading}, length({line}) - {leading} - {trailing})"
    return f"IF({leading} + {trailing} = 0, {line}, {stripped})"


def has_content(line: str) -> str:
    """Check whether a line contains more than spaces and tabs after :func:`strip_line`."""
    return f"NOT ({line} RLIKE {_BLANK_LINE})"


def csv_fields(line: str) -> str:
    """Split an RFC 4180 line into fields, or return null if it has a stray or unclosed quote.

    ``from_csv`` would accept such malformed lines. Enclosing quotes are removed here; doubled
    quotes are left to :func:`unescape_field`, so only the fields in use need to be unescaped.
    """
    return (
        f"""CASE WHEN NOT contains({line}, '"') THEN split({line}, ',') """
        f"WHEN {line} RLIKE {_WELL_FORMED_LINE} "
        f"THEN regexp_extract_all(concat({line}, ','), {_FIELD_CONTENT}, 1) END"
    )


def unescape_field(field: str) -> str:
    """Unescape doubled quotes in a field returned by :func:`csv_fields`."""
    return f"""replace({field}, '""', '"')"""
