"""Date, week, month and timestamp helpers.

Weeks start on Monday and are split at the year boundary. Days before a year's first Monday form
week ``00``. These are not ISO weeks, so Spark's ``weekofyear`` does not apply.
"""

from __future__ import annotations

from calendar import monthrange
from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_format,
    dayofyear,
    expr,
    greatest,
    lit,
    lpad,
    overlay,
    trunc,
    weekday,
    year,
)

MICROS_PER_DAY = 24 * 60 * 60 * 1_000_000

Month = tuple[int, int]


def as_date(day: date | str) -> date:
    """Convert a date, datetime or ``yyyy-MM-dd`` string to a date, dropping any time component."""
    return (
        date.fromisoformat(day)
        if isinstance(day, str)
        else date(day.year, day.month, day.day)
    )


def date_literal(day: date) -> Column:
    """Return a date literal column. Unlike ``lit``, this supports years before 1000."""
    return expr(f"DATE '{day.isoformat()}'")


def day_label(day: Column | str) -> Column:
    """Format a date as ``yyyy-MM-dd``."""
    return date_format(day, "yyyy-MM-dd")


def week_number(day: Column | str) -> Column:
    """Return the week as the integer ``YYYYWW``, a cheaper grouping key than its string label."""
    week_of_year = ((dayofyear(day) + 6 - weekday(day)) / 7).cast("int")
    return year(day) * 100 + week_of_year


def week_number_of(day: date) -> int:
    """Return the ``week_number`` of a Python date."""
    return day.year * 100 + int(day.strftime("%W"))


def week_label(year_week: Column) -> Column:
    """Format a ``week_number`` as ``YYYY-WW``."""
    return overlay(lpad(year_week.cast("string"), 6, "0"), lit("-"), 5, 0)


def week_start(day: Column | str) -> Column:
    """Return the first day of a date's week: Monday or January 1, whichever is later."""
    return greatest(trunc(day, "week"), trunc(day, "year"))


def expand_to_full_weeks(start: date | str, end: date | str) -> tuple[date, date]:
    """Expand a date range to the first day of ``start``'s week and the last day of ``end``'s."""
    start, end = as_date(start), as_date(end)
    start_ordinal = max(
        start.toordinal() - start.weekday(), date(start.year, 1, 1).toordinal()
    )
    end_ordinal = min(
        end.toordinal() + 6 - end.weekday(), date(end.year, 12, 31).toordinal()
    )
    return date.fromordinal(start_ordinal), date.fromordinal(end_ordinal)


def get_distinct_months(days: Iterable[date]) -> list[Month]:
    """Return the sorted, distinct ``(year, month)`` pairs of the given dates."""
    return sorted({(day.year, day.month) for day in days})


def get_days_in_months(months: Iterable[Month]) -> list[date]:
    """Return every date in the given months."""
    return [
        date(*month, day + 1)
        for month in months
        for day in range(monthrange(*month)[1])
    ]


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a datetime as a ``timestamp_ntz`` literal, ignoring any time zone."""
    return lit(timestamp.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def timestamp_ntz_to_micros(timestamp: Column | str) -> Column:
    """Convert a ``timestamp_ntz`` to epoch microseconds, independent of the session time zone."""
    # timestamp_diff would convert via the session time zone and shift timestamps in a DST gap.
    timestamp = col(timestamp) if isinstance(timestamp, str) else timestamp
    epoch_seconds = (timestamp - expr("TIMESTAMP_NTZ '1970-01-01'")).cast(
        "decimal(18, 6)"
    )
    return (epoch_seconds * 1_000_000).cast("long")
