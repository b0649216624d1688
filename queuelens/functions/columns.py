"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Times are handled as epoch microseconds, which keeps window
alignment in UTC whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECOND_US = MICROS_PER_SECOND
MINUTE_US = 60 * SECOND_US
HOUR_US = 60 * MINUTE_US


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def code_points(c: str | Column) -> Column:
    """Number of Unicode code points, as stored: no trimming or normalization.

    Spark's ``length`` counts code points of a UTF-8 string, so a letter with a
    combining accent counts 2 and an emoji beyond the BMP counts 1. Null stays
    null.
    """
    return F.length(col(c))


def length_or_zero(c: str | Column) -> Column:
    """Code-point length with null read as 0, as an int."""
    return F.coalesce(code_points(c), F.lit(0))


def add_millis(ts: str | Column, ms: str | Column) -> Column:
    """``ts`` plus ``ms`` milliseconds (negative moves back), exact to the microsecond."""
    return F.timestamp_micros(F.unix_micros(col(ts)) + col(ms).cast("long") * F.lit(1000))


def micros_between(end: str | Column, start: str | Column) -> Column:
    """``end - start`` in whole microseconds as a long; negative values are kept."""
    return F.unix_micros(col(end)) - F.unix_micros(col(start))


def floor_time(ts: str | Column, size_us: int) -> Column:
    """Start of the ``size_us`` tumbling window holding ``ts``, aligned to the UTC epoch."""
    us = F.unix_micros(col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(size_us)))


def window_end(ts: str | Column, size_us: int) -> Column:
    """End of the ``size_us`` tumbling window holding ``ts``."""
    us = F.unix_micros(col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(size_us)) + F.lit(size_us))


def deadline(
    submitted_at: str | Column = "submitted_at",
    timeout_ms: str | Column = "timeout_ms",
    rejected: str | Column = "rejected",
) -> Column:
    """Submit time plus timeout for admitted requests with a non-zero timeout.

    A timeout of 0 means none (null deadline) and a negative timeout gives a
    deadline before submission, already expired. Queue time counts.
    """
    return F.when(
        ~col(rejected) & (col(timeout_ms) != 0),
        add_millis(submitted_at, timeout_ms),
    )


def utc_micros(value) -> int:
    """Epoch microseconds of a UTC time given as ISO text or a datetime.

    Naive datetimes and text without an offset are read as UTC.
    """
    import datetime as dt

    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace(" UTC", "").replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    delta = value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * MICROS_PER_SECOND + delta.microseconds


def utc_timestamp(value) -> Column:
    """A timestamp literal for a UTC time, independent of the session time zone."""
    return F.timestamp_micros(F.lit(utc_micros(value)))
