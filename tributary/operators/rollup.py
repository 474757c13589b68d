"""Pre-aggregation of news metrics at a time grain, and acceptance by event time.

A rollup row holds a time bucket, the dimensions and summed metrics plus a
``count`` of messages.  Rollups merge by summing every metric, ``count``
included, so a coarser grain can be built from a finer one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.functions.numbers import whole_sum
from tributary.functions.time import GRAIN_SECONDS, floor_timestamp

DIMENSIONS = ["news_entry_id", "country", "language"]
METRICS = {"impression_cnt": "impression", "click_cnt": "click"}


def grain_seconds(grain: str | int) -> int:
    """Seconds in a grain given by name (``minute``, ``hour`` ...) or as seconds."""
    if isinstance(grain, int):
        return grain
    try:
        return GRAIN_SECONDS[grain]
    except KeyError:
        raise ValueError(f"unknown grain {grain!r}; use one of {sorted(GRAIN_SECONDS)}") from None


def rollup(events: DataFrame, time_col: str, grain: str | int = "minute", out: str = "minute",
           dimensions: list[str] = DIMENSIONS, metrics: dict[str, str] = METRICS) -> DataFrame:
    """Sum metrics (missing counts as 0, null beyond 64 bits) and count messages per time bucket and dimensions."""
    bucket = floor_timestamp(time_col, grain_seconds(grain)).alias(out)
    sums = [whole_sum(src).alias(name) for name, src in metrics.items()]
    return events.groupBy(bucket, *dimensions).agg(*sums, F.count(F.lit(1)).alias("count"))


def regrain(rolled: DataFrame, time_col: str, grain: str | int, out: str = "bucket",
            dimensions: list[str] = DIMENSIONS, metrics: list[str] = list(METRICS)) -> DataFrame:
    """Merge rollup rows into a coarser grain by summing every metric and the count; one that is null stays null."""
    bucket = floor_timestamp(time_col, grain_seconds(grain)).alias(out)
    sums = [F.when(F.count(m) == F.count(F.lit(1)), whole_sum(m)).alias(m) for m in metrics + ["count"]]
    return rolled.groupBy(bucket, *dimensions).agg(*sums)


def acceptance(event_ms: str | Column, arrival: str | Column, period_seconds: float = 60) -> tuple[Column, Column]:
    """``accepted`` and ``reason`` for an event time checked against arrival time.

    Accepted when ``arrival - period <= event <= arrival + period`` (bounds
    included, compared in microseconds); otherwise the reason is ``no_time``,
    ``too_old`` or ``too_new``.
    """
    ev = F.col(event_ms) if isinstance(event_ms, str) else event_ms
    ar = F.col(arrival) if isinstance(arrival, str) else arrival
    event_us = ev.cast("decimal(20,0)") * F.lit(1000)  # a BIGINT would overflow on far-off times
    arrival_us = F.unix_micros(ar)
    period_us = F.lit(int(period_seconds * 1_000_000))
    reason = (F.when(ev.isNull(), F.lit("no_time"))
              .when(event_us < arrival_us - period_us, F.lit("too_old"))
              .when(event_us > arrival_us + period_us, F.lit("too_new")))
    return reason.isNull().alias("accepted"), reason.alias("reason")
