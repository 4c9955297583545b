"""Date and `timestamp_ntz` arithmetic that is independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardstar.functions.columns import ColumnOrName, as_column, integer_divide

SECONDS_PER_DAY = 86_400


def time_literal(time: datetime | None) -> Column:
    """Build a `timestamp_ntz` literal. Plain `lit` would apply the system time zone."""
    return F.lit(time and time.isoformat()).cast("timestamp_ntz")


def as_date(time: ColumnOrName) -> Column:
    return as_column(time).cast("date")


def month_of(time: ColumnOrName) -> Column:
    """Truncate to the first day of the month, a cheap grouping key to format after aggregation."""
    return F.trunc(as_date(time), "month")


def month_label(time: ColumnOrName) -> Column:
    """Format the month as 'YYYY-MM'."""
    return F.date_format(month_of(time), "yyyy-MM")


def month_name(time: ColumnOrName) -> Column:
    """Return the full English month name."""
    return F.date_format(month_of(time), "MMMM")


def date_key(time: ColumnOrName) -> Column:
    """Convert a date or timestamp to a YYYYMMDD integer key."""
    date_column = as_date(time)
    return (
        F.year(date_column) * 10_000
        + F.month(date_column) * 100
        + F.dayofmonth(date_column)
    )


def date_from_key(key: ColumnOrName) -> Column:
    """Convert a YYYYMMDD integer key to a date."""
    key = as_column(key)
    return F.make_date(
        integer_divide(key, 10_000), integer_divide(key, 100) % 100, key % 100
    )


def age_years(birth_date: ColumnOrName, as_of_date: ColumnOrName) -> Column:
    """Return the age in completed years, which can be negative for a birth after `as_of_date`.

    A leap-day birthday falls on 1 March in non-leap years.
    """
    return integer_divide(date_key(as_of_date) - date_key(birth_date), 10_000).cast(
        "int"
    )


def elapsed_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of whole seconds between two timestamps.

    `timestamp_diff` would interpret them in the session time zone and omit daylight-saving gaps.
    """
    return (as_column(end) - as_column(start)).cast("long")


def add_days(time: ColumnOrName, days: int) -> Column:
    """Add days to a date or timestamp. Unlike `date_add`, this preserves the time of day."""
    return as_column(time) + F.expr(f"INTERVAL '{days:d}' DAY")
