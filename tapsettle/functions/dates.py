"""Date helpers: half-open day ranges on raw timestamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(day: dt.date | str) -> dt.date:
    """A date from a date, an ISO text (``2025-03-14``) or ``DD-MON-YYYY`` (``14-MAR-2025``)."""
    if isinstance(day, dt.datetime):
        return day.date()
    if isinstance(day, dt.date):
        return day
    try:
        return dt.date.fromisoformat(day)
    except ValueError:
        return dt.datetime.strptime(day.strip().title(), "%d-%b-%Y").date()


def ntz(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal, so comparisons stay on the raw column."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")


def day_bounds(day: dt.date | str) -> tuple[dt.datetime, dt.datetime]:
    """``[day 00:00:00, next day 00:00:00)``."""
    d = as_date(day)
    start = dt.datetime.combine(d, dt.time())
    return start, start + dt.timedelta(days=1)


def on_day(ts: Column, day: dt.date | str) -> Column:
    """True when ``ts`` falls on ``day``; a range on the raw column prunes row groups."""
    start, end = day_bounds(day)
    return (ts >= ntz(start)) & (ts < ntz(end))


def is_month_end(day: dt.date | str) -> bool:
    d = as_date(day)
    return (d + dt.timedelta(days=1)).month != d.month


def month_start(day: dt.date | str) -> dt.datetime:
    d = as_date(day)
    return dt.datetime(d.year, d.month, 1)


def day_range(first: dt.date | str, last: dt.date | str) -> list[dt.date]:
    a, b = as_date(first), as_date(last)
    return [a + dt.timedelta(days=i) for i in range((b - a).days + 1)]
