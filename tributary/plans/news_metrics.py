"""Rollups, acceptance, validation, drift and summaries over the news topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions.time import floor_timestamp, has_timestamp
from tributary.operators import quality as Q
from tributary.operators import rollup as R
from tributary.operators import sketches as S
from tributary.sinks import files as FS
from tributary.plans import table_path
from tributary.plans.news_windows import news
from tributary.session import fresh_dir, job_paths
from tributary.sources.news import keep_rows
from tributary.sources.topics import POSITION, once_per_position
from tributary.streaming.jobs import run_news_minute_rollup

HOUR = 3600


def _objects(spark: SparkSession, source_dir: str, fields: list[str], extra: list[str] = ()) -> DataFrame:
    """JSON-object messages once per position with the given fields (filtered after deduplication)."""
    parsed = news(spark, source_dir, ["is_object", *fields])
    return once_per_position(keep_rows(parsed, F.col("is_object"), [*POSITION, "broker_ts", *extra, *fields]))


def minute_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrival-stamped minute rollup of impressions, clicks and messages per entry, country and language."""
    events = _objects(spark, source_dir, ["news_entry_id", "country", "language", "impression", "click"])
    stamped = events.withColumn("stamp", F.date_trunc("millisecond", "broker_ts"))
    return R.rollup(stamped, "stamp", "minute", out="minute")


def news_minute_rollup_load_job(spark: SparkSession, source_dir: str, target: str | None = None,
                                rejects: str | None = None, checkpoint: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Load the minute rollup of arrival-stamped messages into a table of one-minute segments, and read it back.

    Runs as a stream (:func:`tributary.streaming.jobs.run_news_minute_rollup`): a second run with the
    same ``target`` adds only new messages.
    """
    paths = job_paths(spark, "minute-rollup", {"target": target, "rejects": rejects, "checkpoint": checkpoint})
    run_news_minute_rollup(spark, table_path(source_dir, "news_topic"), paths["checkpoint"], paths["target"],
                           paths["rejects"], max_files_per_trigger=max_files_per_trigger)
    return read_segments(spark, paths["target"], "minute")


def rollup_regrain(spark: SparkSession, source_dir: str, grain: str = "hour", output: str | None = None,
                   minute_segments: str | None = None) -> DataFrame:
    """Minute rollup segments merged into ``grain`` buckets (10 minutes, hour or day).

    ``minute_segments`` reads a segment table written by
    :func:`write_segments` (default: roll the topic up first).  With
    ``output`` the coarser segments are written partitioned by bucket and
    read back.
    """
    if grain not in ("10 minutes", "hour", "day"):
        raise ValueError("grain must be '10 minutes', 'hour' or 'day'")
    minutes = read_segments(spark, minute_segments, "minute") if minute_segments else minute_rollup(spark, source_dir)
    coarse = R.regrain(minutes, "minute", grain, out="bucket").select(
        "bucket", "news_entry_id", "country", "language", "impression_cnt", "click_cnt", "count")
    if output is None:
        return coarse
    write_segments(coarse, output, "bucket")
    return read_segments(spark, output, "bucket")


def segment_rows(rolled: DataFrame, time_col: str) -> DataFrame:
    """A rollup with its ``segment`` folder, arranged for the write.

    A folder holds the segments that start in one hour and is named by its start (yyyyMMddHHmm): a folder
    for every minute would hold a few rows each, and cost more to list than to read.
    """
    hour = F.date_format(F.date_trunc("hour", F.col(time_col)), "yyyyMMddHHmm")
    return FS.spread_by_folder(rolled.withColumn("segment", hour), ["segment"],
                               [time_col, "news_entry_id", "country", "language"])


def write_segments(rolled: DataFrame, path: str, time_col: str) -> None:
    """A rollup as a new Parquet table partitioned by segment start."""
    segment_rows(rolled, time_col).write.mode("errorifexists").partitionBy("segment").parquet(path)


def read_segments(spark: SparkSession, path: str, time_col: str) -> DataFrame:
    """Rollup segments merged back to one row per key: every metric, ``count`` included, is summed."""
    rows = spark.read.parquet(path).drop("segment", "_batch")
    return R.regrain(rows, time_col, 1, out=time_col).select(
        time_col, "news_entry_id", "country", "language", "impression_cnt", "click_cnt", "count")


def acceptance_window_split(spark: SparkSession, source_dir: str, period_seconds: float = 60) -> DataFrame:
    """Every message, accepted when its event time lies within ``period_seconds`` of arrival, else a reason."""
    parsed = news(spark, source_dir, ["is_object", "event_ms"])
    event = F.when(F.col("is_object"), F.col("event_ms")).alias("event_ms")
    once = once_per_position(parsed.select(*POSITION, "broker_ts", event))
    accepted, reason = R.acceptance("event_ms", "broker_ts", period_seconds)
    return once.select(*POSITION, accepted, reason)


def event_time_minute_rollup(spark: SparkSession, source_dir: str, period_seconds: float = 60,
                             output: str | None = None, rejects: str | None = None) -> DataFrame:
    """Minute rollup on event time of the messages accepted within ``period_seconds`` of arrival.

    With ``rejects`` the refused messages are written there with their
    reason; with ``output`` the rollup is written partitioned by segment
    start and read back.
    """
    events = _objects(spark, source_dir, ["news_entry_id", "country", "language", "impression", "click", "event_ms"])
    accepted, reason = R.acceptance("event_ms", "broker_ts", period_seconds)
    if rejects is not None:
        refused = events.select(*POSITION, "broker_ts", "event_ms", reason).where(F.col("reason").isNotNull())
        refused.write.mode("errorifexists").parquet(rejects)
    kept = events.where(accepted).withColumn("event_time", F.timestamp_millis("event_ms"))
    rolled = R.rollup(kept, "event_time", "minute", out="minute").select(
        "minute", "news_entry_id", "country", "language", "impression_cnt", "click_cnt", "count")
    if output is None:
        return rolled
    write_segments(rolled, output, "minute")
    return read_segments(spark, output, "minute")


def late_segment_backfill_job(spark: SparkSession, source_dir: str, period_seconds: float = 60,
                              corrections: str | None = None) -> DataFrame:
    """Whole minutes of the event-time rollup again, where messages came too late or too early for it.

    A minute that lost no message gives no rows.  ``added`` counts the messages of a row that the live
    rollup had refused.  The rebuilt minutes are written to ``corrections`` (default: a new folder), a
    table in folders by minute; :func:`corrected_segments` puts them in the place of the live ones.
    """
    fields = ["news_entry_id", "country", "language", "impression", "click", "event_ms"]
    events = _objects(spark, source_dir, fields).where(has_timestamp("event_ms"))
    accepted, _ = R.acceptance("event_ms", "broker_ts", period_seconds)
    marked = (events.withColumn("missed", (~accepted).cast("int"))
              .withColumn("event_time", F.timestamp_millis("event_ms")))
    rolled = R.rollup(marked, "event_time", "minute", out="minute", metrics={**R.METRICS, "added": "missed"}).persist()
    incomplete = rolled.where(F.col("added") > 0).select("minute").distinct()
    path = corrections or fresh_dir(spark, "late-segments")
    write_segments(rolled.join(incomplete, "minute", "left_semi"), path, "minute")
    rolled.unpersist()
    return spark.read.schema(rolled.schema).parquet(path).select(
        "minute", "news_entry_id", "country", "language", "impression_cnt", "click_cnt", "count", "added")


def corrected_segments(live: DataFrame, corrections: DataFrame) -> DataFrame:
    """Minute segments with every rebuilt minute in the place of the live one, as a whole."""
    rebuilt = corrections.select("minute").distinct()
    return live.join(rebuilt, "minute", "left_anti").unionByName(corrections.select(*live.columns))


def message_quarantine(spark: SparkSession, source_dir: str, quarantine: str | None = None) -> DataFrame:
    """Every message with the first reason it cannot become an (id, ts) record, and its raw value.

    With ``quarantine`` the invalid messages are also written there.
    """
    parsed = news(spark, source_dir, ["is_json", "is_object", "news_entry_id", "ts"])
    checked = parsed.select(*POSITION, Q.record_problem("value", "is_json", "is_object", "news_entry_id", "ts")
                            .alias("reason"), F.col("value").alias("raw"))
    once = once_per_position(checked)
    if quarantine is not None:
        once.where(F.col("reason").isNotNull()).write.mode("errorifexists").parquet(quarantine)
    return once


def json_field_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each top-level field with a non-null value: messages carrying it, first and last arrival."""
    events = _objects(spark, source_dir, ["fields"])
    return Q.field_drift(events, "fields", "broker_ts")


def arrival_delay_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per arrival hour: count, min, approximate p50/p95/p99 and max of arrival minus event time (ms)."""
    events = _objects(spark, source_dir, ["event_ms"]).where(has_timestamp("event_ms"))
    delays = events.select(floor_timestamp("broker_ts", HOUR).alias("hour"),
                           (F.floor(F.unix_micros("broker_ts") / 1000).cast("bigint") - F.col("event_ms")).alias("delay"))
    return S.delay_percentiles(delays, ["hour"], "delay", {"p50": 0.5, "p95": 0.95, "p99": 0.99})


def approx_distinct_entries_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct entries per event-time hour and country (counted exactly, see ``distinct_estimate``)."""
    events = _objects(spark, source_dir, ["news_entry_id", "country", "ts"])
    used = events.where(F.col("news_entry_id").isNotNull() & has_timestamp("ts"))
    hours = used.select(floor_timestamp(F.timestamp_millis("ts"), HOUR).alias("hour"), "country", "news_entry_id")
    return S.distinct_estimate(hours, ["hour", "country"], "news_entry_id")


def approx_top_entries_hourly(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most-viewed entries per arrival hour with their message counts."""
    events = _objects(spark, source_dir, ["news_entry_id"]).where(F.col("news_entry_id").isNotNull())
    hours = events.select(floor_timestamp("broker_ts", HOUR).alias("hour"), "news_entry_id")
    return S.top_k_per_group(hours, ["hour"], "news_entry_id", k)
