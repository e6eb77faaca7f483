"""Business dates and the change test of the daily refresh."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def business_date(today: dt.date | None = None) -> dt.date:
    """The nightly run reports on yesterday: the day before ``today`` (UTC by default)."""
    if today is None:
        today = dt.datetime.now(dt.timezone.utc).date()
    return today - dt.timedelta(days=1)


def day_bounds(day: dt.date) -> tuple[dt.datetime, dt.datetime]:
    start = dt.datetime(day.year, day.month, day.day)
    return start, start + dt.timedelta(days=1)


def changed_on(ts: Column | str, day: dt.date) -> Column:
    """True when a zone-free timestamp falls on ``day``; NULL for a NULL timestamp.

    Written as a plain half-open range on the raw column, so that a filter on it
    reaches the Parquet scan. Its opposite is :func:`unchanged_on`, not ``~``.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    start, end = day_bounds(day)
    lo = F.lit(start).cast("timestamp_ntz")
    hi = F.lit(end).cast("timestamp_ntz")
    return (c >= lo) & (c < hi)


def unchanged_on(ts: Column, day: dt.date) -> Column:
    """True when a zone-free timestamp falls on another day or is NULL."""
    return ts.isNull() | ~changed_on(ts, day)


def calendar_day(ts: Column | str) -> Column:
    """The calendar date of a zone-free timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(c)


def month_start(ts: Column | str) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.trunc(F.to_date(c), "month")
