"""UTC calendar helpers that do not depend on the session time zone.

All arithmetic is on epoch microseconds, so a job gives the same days and
hours whatever ``spark.sql.session.timeZone`` the cluster runs with.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def truncate_micros(ts: Column, step_micros: int) -> Column:
    """Start of the epoch-aligned interval of ``step_micros`` that holds ``ts``."""
    step = F.lit(step_micros)
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / step) * step)


def utc_hour(ts: Column) -> Column:
    """Timestamp truncated to the UTC hour."""
    return truncate_micros(ts, MICROS_PER_HOUR)


def utc_second(ts: Column) -> Column:
    """Timestamp truncated (not rounded) to the whole second."""
    return truncate_micros(ts, MICROS_PER_SECOND)


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, microseconds as the fraction."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS_PER_SECOND))


def wall_clock_as_utc(ntz: Column) -> Column:
    """A zone-less date-time read as a UTC instant (whole seconds), without the session zone."""
    seconds_of_day = (F.hour(ntz) * 3600 + F.minute(ntz) * 60 + F.second(ntz)).cast("long")
    return F.timestamp_micros(
        F.unix_date(F.to_date(ntz)).cast("long") * F.lit(MICROS_PER_DAY) + seconds_of_day * F.lit(MICROS_PER_SECOND)
    )
