"""Arithmetic on ``timestamp_ntz`` values, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, date_sub, floor, lit, when

from ledgerhound.functions.values import as_column

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)


def timestamp_literal(value: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def count_whole_steps(interval: Column, step: timedelta) -> Column:
    """Divide an interval by ``step``, discarding the remainder."""
    return call_function("div", interval, lit(step))


def time_bucket(ts: Column | str, width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket that contains ``ts``."""
    return count_whole_steps(as_column(ts) - timestamp_literal(datetime.min), width)


def add_seconds(start: datetime, seconds: Column) -> Column:
    """Add ``seconds``, rounded down, to ``start``; return null outside the years 1 to 9999."""
    lower_bound = (datetime.min - start) // SECOND
    upper_bound = (datetime.max - start) // SECOND + 1
    ts = timestamp_literal(start) + lit(SECOND) * floor(seconds)
    return when((seconds >= lower_bound) & (seconds < upper_bound), ts)


def day_of(ts: Column | str) -> Column:
    """Return the date of a timestamp."""
    return as_column(ts).cast("date")


def weekday(ts: Column | str) -> Column:
    """Return the day of the week, from 0 (Monday) to 6 (Sunday)."""
    return F.weekday(day_of(ts))


def week_start(ts: Column | str) -> Column:
    """Return the Monday on or before a timestamp."""
    return date_sub(day_of(ts), weekday(ts))
