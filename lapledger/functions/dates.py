"""Date and calendar expressions. Timestamps are ``timestamp_ntz`` values in UTC."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day and month names are right-padded with spaces to the length of the longest name.
_NAME_WIDTH = 9


def utc_time(timestamp: datetime) -> Column:
    """Convert a naive UTC datetime to a literal that is unaffected by the session time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return timestamp.cast("date")


def date_key(date_col: Column) -> Column:
    """Convert a date or timestamp to an integer key in YYYYMMDD format."""
    return F.year(date_col) * 10000 + F.month(date_col) * 100 + F.dayofmonth(date_col)


def calendar_parts(date_col: Column) -> dict[str, Column]:
    """Return the day of month, month, quarter and year columns."""
    return {
        "day_of_month": F.dayofmonth(date_col).cast("smallint"),
        "month_number": F.month(date_col).cast("smallint"),
        "quarter": F.quarter(date_col).cast("smallint"),
        "year": F.year(date_col),
    }


def calendar_names(date_col: Column) -> dict[str, Column]:
    """Return fixed-width English day and month names."""
    return {
        "day_of_week": F.rpad(F.date_format(date_col, "EEEE"), _NAME_WIDTH, " "),
        "month_name": F.rpad(F.date_format(date_col, "MMMM"), _NAME_WIDTH, " "),
    }


def is_weekend(date_col: Column) -> Column:
    """Return whether a date is a Saturday or a Sunday."""
    return F.weekday(date_col) >= 5


def period_start(timestamp: Column, days: int) -> Column:
    """Return the start of the tumbling window containing ``timestamp``, aligned to 1970-01-01."""
    date_col = utc_date(timestamp)
    return F.date_sub(date_col, F.pmod(F.unix_date(date_col), F.lit(days))).cast(
        "timestamp_ntz"
    )
