"""Tumbling-window counts on event time and arrival time.

Event-time counts follow a bounded-disorder watermark: the watermark a row
sees is the largest event time of the rows that arrived before it, minus the
allowed delay.  A row whose window already ended at or before that watermark
is late and dropped; a window is emitted once the final watermark passes its
end.  Windows report the hour of their start, so two windows of one key in
the same hour give identical rows, and both are kept.

The batch functions reproduce that per-row model exactly over a whole
history; :func:`streaming_window_counts` is the Structured Streaming job,
whose watermark advances between micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.functions.time import local_hour, tumble_start
from tributary.operators.ordering import prior_max_by_time
from tributary.sources.topics import ARRIVAL_ORDER


def with_windows(df: DataFrame, event_ms: str, size_ms: int) -> DataFrame:
    """Add ``window_start_ms`` and ``window_end_ms`` of the tumbling window holding ``event_ms``."""
    start = tumble_start(F.col(event_ms), size_ms)
    return df.withColumn("window_start_ms", start).withColumn("window_end_ms", start + F.lit(size_ms))


def with_arrival_watermark(df: DataFrame, event_ms: str, delay_ms: int, final: bool = False) -> DataFrame:
    """Add ``watermark_ms``: largest earlier-arriving event time minus ``delay_ms`` (null first).

    With ``final`` also add ``final_watermark_ms``, the watermark after the last row.
    """
    scanned = prior_max_by_time(df, ARRIVAL_ORDER[0], ARRIVAL_ORDER, event_ms, "_prior_max",
                                total_out="_total_max" if final else None)
    marked = scanned.withColumn("watermark_ms", F.col("_prior_max") - F.lit(delay_ms)).drop("_prior_max")
    if final:
        marked = marked.withColumn("final_watermark_ms", F.col("_total_max") - F.lit(delay_ms)).drop("_total_max")
    return marked


def late_rows(used: DataFrame, event_ms: str = "event_ms", size_ms: int = 10_000,
              delay_ms: int = 5_000) -> DataFrame:
    """Rows the window count drops: window end at or before the row's watermark."""
    marked = with_arrival_watermark(with_windows(used, event_ms, size_ms), event_ms, delay_ms)
    return marked.where(F.col("window_end_ms") <= F.col("watermark_ms"))


def closed_window_counts(used: DataFrame, key: str = "news_entry_id", event_ms: str = "event_ms",
                         size_ms: int = 10_000, delay_ms: int = 5_000, tz: str = "UTC") -> DataFrame:
    """Counts per key and closed window, late rows dropped.

    ``used`` holds one row per message with ``key``, ``event_ms`` and the
    arrival-order columns.  Returns ``key, window_start_ms, hr, cnt`` for the
    windows whose end is at or before the final watermark.
    """
    marked = with_arrival_watermark(with_windows(used, event_ms, size_ms), event_ms, delay_ms, final=True)
    kept = marked.where(F.col("watermark_ms").isNull() | (F.col("window_end_ms") > F.col("watermark_ms")))
    counts = (kept.groupBy(key, "window_start_ms", "window_end_ms")
              .agg(F.count(F.lit(1)).alias("cnt"), F.max("final_watermark_ms").alias("_final")))
    return (counts.where(F.col("window_end_ms") <= F.col("_final"))
            .select(key, "window_start_ms",
                    local_hour(F.floor(F.col("window_start_ms") / 1000), tz).alias("hr"), "cnt"))


def window_counts_all(used: DataFrame, key: str = "news_entry_id", event_ms: str = "event_ms",
                      size_ms: int = 10_000) -> DataFrame:
    """Counts per key and window over the whole history, nothing dropped as late."""
    return (with_windows(used, event_ms, size_ms)
            .groupBy(key, "window_start_ms").agg(F.count(F.lit(1)).alias("cnt")))


def arrival_window_counts(used: DataFrame, key: str = "news_entry_id", arrival: str = "broker_ts",
                          size_seconds: int = 10, tz: str = "UTC", clock: DataFrame | None = None) -> DataFrame:
    """Counts per key and window of arrival time, for windows ended by the latest arrival.

    Arrival time only moves forward, so no row is late.  The clock is the
    latest ``arrival`` in ``clock`` (default: ``used``), e.g. all messages of the
    topic including those not counted.  Returns ``key, window_start, hr, cnt``.
    """
    micros = F.unix_micros(F.col(arrival))
    start = micros - F.pmod(micros, F.lit(size_seconds * 1_000_000))
    latest = (clock if clock is not None else used).select(F.unix_micros(F.max(arrival))).scalar()
    counts = (used.withColumn("_start", start).groupBy(key, "_start")
              .agg(F.count(F.lit(1)).alias("cnt"))
              .where(F.col("_start") + F.lit(size_seconds * 1_000_000) <= latest))
    return counts.select(key, F.timestamp_micros("_start").alias("window_start"),
                         local_hour(F.floor(F.col("_start") / 1_000_000), tz).alias("hr"), "cnt")


def streaming_window_counts(events: DataFrame, key: str, event_time: str, size: str = "10 seconds",
                            delay: str = "5 seconds", tz: str = "UTC") -> DataFrame:
    """Structured Streaming form: watermark, tumbling window, count; emit closed windows.

    ``events`` is a streaming DataFrame with a TIMESTAMP ``event_time`` column
    and the topic position columns, used to drop re-delivered copies within
    the watermark.
    """
    deduped = (events.withWatermark(event_time, delay)
               .dropDuplicates(["topic_partition", "topic_offset", event_time]))
    counts = deduped.groupBy(key, F.window(event_time, size).alias("w")).agg(F.count(F.lit(1)).alias("cnt"))
    return counts.select(key, local_hour(F.unix_seconds(F.col("w.start")), tz).alias("hr"), "cnt")
