"""Time conversions on epoch numbers and timestamps.

All helpers work from epoch values, so results do not depend on the session
time zone; a ``tz`` argument names the zone used for local hours and folder
names.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Supported rollup grains and their length in seconds.
GRAIN_SECONDS = {"second": 1, "10 seconds": 10, "minute": 60, "10 minutes": 600,
                 "hour": 3600, "day": 86400}


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def floor_div(col: str | Column, divisor: int) -> Column:
    """Integer division rounding toward minus infinity (Java's ``/`` rounds toward zero)."""
    return F.floor(_c(col).cast("decimal(20,0)") / F.lit(divisor)).cast("bigint")


def has_timestamp(ms: str | Column) -> Column:
    """Whether epoch milliseconds fall in the years 1 to 9999, which a TIMESTAMP can hold and print."""
    return _c(ms).between(-62_135_596_800_000, 253_402_300_799_999)


def epoch_second(ms: str | Column) -> Column:
    """Epoch milliseconds cut to whole epoch seconds (BIGINT)."""
    return floor_div(ms, 1000).cast("bigint")


def event_time_from_millis(ms: str | Column) -> Column:
    """Epoch milliseconds to a TIMESTAMP, dropping the milliseconds; null outside the years 1 to 9999."""
    return F.timestamp_seconds(epoch_second(F.when(has_timestamp(ms), _c(ms))))


def tumble_start(seconds: str | Column, size_seconds: int) -> Column:
    """Start, in epoch seconds, of the tumbling window holding ``seconds``."""
    c = _c(seconds)
    return c - F.pmod(c, F.lit(size_seconds))


def floor_timestamp(ts: str | Column, grain_seconds: int) -> Column:
    """A TIMESTAMP floored to a grain measured in seconds from the epoch (UTC)."""
    micros = F.unix_micros(_c(ts))
    step = grain_seconds * 1_000_000
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def _utc_wall_clock(seconds: Column) -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'") + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), seconds.cast("decimal(18,6)"))


def local_wall_clock(seconds: str | Column, tz: str) -> Column:
    """Local date-time (TIMESTAMP_NTZ) in ``tz`` of an epoch-second value."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), _utc_wall_clock(_c(seconds)))


def local_hour(seconds: str | Column, tz: str = "UTC") -> Column:
    """Hour of day (0-23) in ``tz`` of an epoch-second value."""
    return F.hour(local_wall_clock(seconds, tz))


def format_local(ms: str | Column, pattern: str, tz: str = "UTC") -> Column:
    """Epoch milliseconds formatted with a date pattern in ``tz``."""
    seconds = _c(ms).cast("decimal(20,0)") / F.lit(1000)
    return F.date_format(local_wall_clock(seconds, tz), pattern)


def bucket_folder(ms: str | Column, pattern: str = "yyyyMMdd/HH", tz: str = "UTC") -> tuple[Column, Column]:
    """Date and hour folder parts of an epoch-millisecond value.

    ``pattern`` has a date part and an hour part separated by ``/``; the parts
    become the ``dt`` and ``hr`` partition values.
    """
    date_part, _, hour_part = pattern.partition("/")
    return format_local(ms, date_part, tz), format_local(ms, hour_part or "HH", tz)
