"""UTC date and time expressions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import date_from_unix_date, floor, pmod, unix_seconds, when

_SECONDS_PER_HOUR = 3600
_SECONDS_PER_DAY = 86400


def utc_date(ts_col: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return date_from_unix_date(
        floor(unix_seconds(ts_col) / _SECONDS_PER_DAY).cast("int")
    )


def utc_hour(ts_col: str) -> Column:
    """Return the UTC hour (0 to 23) of a timestamp column."""
    return (pmod(unix_seconds(ts_col), _SECONDS_PER_DAY) / _SECONDS_PER_HOUR).cast(
        "int"
    )


def season(date: Column) -> Column:
    """Return the meteorological season of a date in the northern hemisphere."""
    month = F.month(date)
    return (
        when(month.isin(12, 1, 2), "winter")
        .when(month.isin(3, 4, 5), "spring")
        .when(month.isin(6, 7, 8), "summer")
        .when(month.isin(9, 10, 11), "autumn")
    )
