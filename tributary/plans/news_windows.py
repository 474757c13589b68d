"""Windowed and running counts over the news topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.functions.time import epoch_second, floor_timestamp, has_timestamp, local_hour
from tributary.operators import windows as W
from tributary.plans import table_path
from tributary.session import job_paths
from tributary.sinks import files as FS
from tributary.sources.news import keep_rows, parse_news
from tributary.sources.topics import once_per_position, read_table
from tributary.streaming.arrival_order import run_epoch_window_counts_exact
from tributary.streaming.jobs import run_arrival_window_counts, run_running_impression_count
from tributary.streaming.keyed_counts import standing_counts
from tributary.streaming.runner import print_batch


def news(spark: SparkSession, source_dir: str, fields: list[str]) -> DataFrame:
    """The news topic with typed fields, one row per topic position."""
    return parse_news(read_table(spark, table_path(source_dir, "news_topic"), spread=True), fields)


def epoch_second_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Messages with a string id and a whole-number ``ts``, at whole-second event time.

    A ``ts`` outside the years 1 to 9999 is no event time: it would close every window at once.
    """
    parsed = news(spark, source_dir, ["is_object", "news_entry_id", "ts"])
    used = keep_rows(parsed, F.col("is_object") & F.col("news_entry_id").isNotNull() & has_timestamp("ts"),
                     ["topic_partition", "topic_offset", "broker_ts", "news_entry_id",
                      (epoch_second("ts") * F.lit(1000)).alias("event_ms")])
    return once_per_position(used)


def epoch_window_counts_job(spark: SparkSession, source_dir: str, tz: str = "UTC", target: str | None = None,
                            state: str | None = None, checkpoint: str | None = None, console: bool = False,
                            messages_per_batch: int | None = None) -> DataFrame:
    """Per entry, 10 s windows of whole-second event time with a 5 s watermark: closed windows only.

    Runs as a stream in arrival order and returns the rows it appended to ``target``: ``news_entry_id, hr, cnt``,
    ``hr`` being the hour of the window start in ``tz``.  The result does not depend on ``messages_per_batch``.
    """
    if target and not state:
        state = f"{target.rstrip('/')}/_open"
    paths = job_paths(spark, "epoch-windows", {"target": target, "state": state, "checkpoint": checkpoint})
    run_epoch_window_counts_exact(spark, table_path(source_dir, "news_topic"), paths["checkpoint"], paths["target"],
                                  paths["state"], tz, console=console, messages_per_batch=messages_per_batch)
    return FS.read_batches(spark, paths["target"]).select("news_entry_id", "hr", "cnt")


def timestamp_window_counts_job(spark: SparkSession, source_dir: str, tz: str = "UTC", target: str | None = None,
                                state: str | None = None, checkpoint: str | None = None, console: bool = False,
                                messages_per_batch: int | None = None) -> DataFrame:
    """As :func:`epoch_window_counts_job` on millisecond event time, as an add-only retract stream."""
    if target and not state:
        state = f"{target.rstrip('/')}/_open"
    paths = job_paths(spark, "timestamp-windows", {"target": target, "state": state, "checkpoint": checkpoint})
    run_epoch_window_counts_exact(spark, table_path(source_dir, "news_topic"), paths["checkpoint"], paths["target"], paths["state"],
                                  tz, console=console, messages_per_batch=messages_per_batch, milliseconds=True)
    return FS.read_batches(spark, paths["target"]).select(F.lit(True).alias("is_add"), "news_entry_id", "hr", "cnt")


def late_rows_dropped(spark: SparkSession, source_dir: str) -> DataFrame:
    """Messages the whole-second window count drops as late, with the watermark each one saw."""
    late = W.late_rows(epoch_second_events(spark, source_dir))
    return late.select("topic_partition", "topic_offset", "news_entry_id",
                       F.timestamp_millis("event_ms").alias("event_time"),
                       F.timestamp_millis("watermark_ms").alias("watermark"))


def window_counts_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per entry and 10 s event-time window over the whole history, nothing dropped as late."""
    counts = W.window_counts_all(epoch_second_events(spark, source_dir))
    return counts.select("news_entry_id", F.timestamp_millis("window_start_ms").alias("window_start"), "cnt")


def arrival_window_counts_job(spark: SparkSession, source_dir: str, tz: str = "UTC", target: str | None = None,
                              checkpoint: str | None = None, console: bool = False,
                              messages_per_batch: int | None = None) -> DataFrame:
    """Per entry (null included), 10 s windows of arrival time: the counts that stand once a window has ended.

    Runs as a retract stream into ``target``; ``console`` prints every withdrawal and addition.
    """
    paths = job_paths(spark, "arrival-windows", {"target": target, "checkpoint": checkpoint})
    source = table_path(source_dir, "news_topic")
    run_arrival_window_counts(spark, source, paths["checkpoint"], paths["target"], console=console,
                              messages_per_batch=messages_per_batch)
    latest = read_table(spark, source).agg(F.unix_seconds(F.max("broker_ts")).alias("latest"))
    ended = standing_counts(spark, paths["target"]).join(F.broadcast(latest), F.col("window") + 10 <= F.col("latest"))
    return ended.select(F.lit(True).alias("is_add"), F.col("key").alias("news_entry_id"), local_hour(F.col("window"), tz).alias("hr"), "cnt")


def arrival_window_retractions(spark: SparkSession, source_dir: str, batch_seconds: int = 2, tz: str = "UTC",
                               console: bool = False) -> DataFrame:
    """What the arrival-time window count prints: per micro-batch, old counts withdrawn and new ones added.

    A micro-batch holds the messages of ``batch_seconds`` of arrival time.  ``console`` prints the rows in
    order, each withdrawal before the addition that replaces it.
    """
    parsed = news(spark, source_dir, ["is_object", "news_entry_id"])
    used = once_per_position(keep_rows(parsed, F.col("is_object"),
                                       ["topic_partition", "topic_offset", "broker_ts", "news_entry_id"]))
    added = (used.groupBy(floor_timestamp("broker_ts", batch_seconds).alias("batch_start"), "news_entry_id",
                          floor_timestamp("broker_ts", 10).alias("window_start"))
             .agg(F.count(F.lit(1)).alias("_new")))
    # A window meets few batches, so a busy entry spreads over its windows.
    so_far = Window.partitionBy("news_entry_id", "window_start").orderBy("batch_start")
    counted = added.withColumn("_cnt", F.sum("_new").over(so_far.rowsBetween(Window.unboundedPreceding, 0)))
    rows = F.array(F.struct(F.lit(False).alias("is_add"), (F.col("_cnt") - F.col("_new")).alias("cnt")),
                   F.struct(F.lit(True).alias("is_add"), F.col("_cnt").alias("cnt")))
    emitted = (counted.select("batch_start", "news_entry_id", "window_start", F.inline(rows)).where(F.col("cnt") > 0)
               .select("batch_start", "is_add", "news_entry_id", "window_start",
                       local_hour(F.unix_seconds("window_start"), tz).cast("int").alias("hr"), "cnt"))
    if console:
        print_batch(emitted.orderBy("batch_start", "window_start", "news_entry_id", "is_add"), label="windows")
    return emitted


def running_impression_count(spark: SparkSession, source_dir: str, target: str | None = None, checkpoint: str | None = None,
                             console: bool = False, messages_per_batch: int | None = None) -> DataFrame:
    """Per entry (null included), how many messages carry a whole-number impression.

    Runs as a retract stream into ``target`` and returns the counts that stand.
    """
    paths = job_paths(spark, "running-count", {"target": target, "checkpoint": checkpoint})
    run_running_impression_count(spark, table_path(source_dir, "news_topic"), paths["checkpoint"], paths["target"],
                                 console=console, messages_per_batch=messages_per_batch)
    return standing_counts(spark, paths["target"]).select(F.col("key").alias("news_entry_id"), "cnt")


def late_share_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per arrival hour: messages the window count uses, how many it drops as late, and their share."""
    marked = W.with_arrival_watermark(W.with_windows(epoch_second_events(spark, source_dir), "event_ms", 10_000),
                                      "event_ms", 5_000)
    late = F.coalesce(F.col("window_end_ms") <= F.col("watermark_ms"), F.lit(False))
    counts = (marked.groupBy(floor_timestamp("broker_ts", 3600).alias("hour"))
              .agg(F.count(F.lit(1)).alias("messages"), F.count_if(late).alias("late")))
    return counts.withColumn("late_share", F.col("late") / F.col("messages"))
