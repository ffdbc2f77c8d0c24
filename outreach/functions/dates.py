"""Date and instant expressions.

Cutoffs are computed once from an explicit run instant ``as_of`` rather than
the clock, so a query gives the same rows whenever it runs. Instants are
timezone-aware UTC datetimes; day arithmetic on instants is exact 24-hour days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = dt.timezone.utc


def as_utc(instant: dt.datetime) -> dt.datetime:
    """Attach UTC to a naive datetime, or convert an aware one to UTC."""
    if instant.tzinfo is None:
        return instant.replace(tzinfo=UTC)
    return instant.astimezone(UTC)


#: The hour (UTC) of the daily run.
RUN_HOUR = 5


def run_instant(day: dt.date, hour: int = RUN_HOUR) -> dt.datetime:
    """The daily run instant of ``day``, 05:00 UTC by default."""
    return dt.datetime(day.year, day.month, day.day, hour, tzinfo=UTC)


def days_before(as_of: dt.datetime, days: int) -> dt.datetime:
    """The instant ``days`` whole days of 24 hours before ``as_of``."""
    return as_utc(as_of) - dt.timedelta(days=days)


def ts_lit(instant: dt.datetime) -> Column:
    return F.lit(as_utc(instant)).cast("timestamp")


def day_start(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, tzinfo=UTC)


def on_utc_day(col: str | Column, day: dt.date) -> Column:
    """True when an instant falls on ``day`` in UTC, written as a half-open range.

    A range on the raw column reaches the parquet scan as a pushed filter.
    """
    c = F.col(col) if isinstance(col, str) else col
    return (c >= ts_lit(day_start(day))) & (c < ts_lit(day_start(day + dt.timedelta(days=1))))


def utc_date(col: str | Column) -> Column:
    """The UTC calendar date of an instant (the session zone is UTC)."""
    return F.to_date(F.col(col) if isinstance(col, str) else col)


def days_since(run_date: dt.date | Column, col: str | Column) -> Column:
    """Whole calendar days from the UTC date of ``col`` to ``run_date``, as BIGINT."""
    end = F.lit(run_date) if isinstance(run_date, dt.date) else run_date
    return F.datediff(end, utc_date(col)).cast("bigint")
