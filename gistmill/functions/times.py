"""UTC calendar arithmetic that does not depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
QUARTER_HOUR = 15 * 60
HOUR = 60 * 60
DAY = 24 * HOUR


def period_number(timestamp: Column, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing the timestamp, counted from the Unix epoch."""
    micros = F.unix_micros(timestamp)
    period_micros = F.lit(period_seconds * MICROS_PER_SECOND)
    return F.call_function("div", micros - F.pmod(micros, period_micros), period_micros)


def period_start(period_idx: Column, period_seconds: int) -> Column:
    """Return the start timestamp of the period with the given index."""
    return F.timestamp_seconds(period_idx * period_seconds)


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def utc_week(timestamp: Column) -> Column:
    """Return the Monday that starts the timestamp's UTC week."""
    day = utc_day(timestamp)
    return F.date_sub(day, F.weekday(day))
