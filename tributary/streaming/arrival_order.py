"""Event-time window counts as a stream, with the per-row watermark of the batch jobs.

Spark's own watermark advances between micro-batches.  This job instead
keeps, in versioned state tables, the largest event time seen so far and
the counts of windows still open.  Each micro-batch computes every row's
watermark from that state and the rows that arrived before it in the batch
(the skew-safe scan of :mod:`tributary.operators.ordering`), drops the late
rows, adds the rest to the open windows and emits the windows the new
watermark closes.  Micro-batches follow arrival order, so the emitted rows
equal :func:`tributary.operators.windows.closed_window_counts` over the
whole history, however the input is cut into batches or restarted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tributary.functions.time import epoch_second, has_timestamp, local_hour
from tributary.operators.windows import with_arrival_watermark, with_windows
from tributary.sinks import files as FS
from tributary.sources.news import keep_rows, parse_news
from tributary.sources.topic_reader import ordered_topic
from tributary.sources.topics import POSITION
from tributary.streaming.runner import print_batch, run_batches

#: Open windows; the row without a window carries the largest event time seen so far as its end.
STATE_SCHEMA = "news_entry_id string, window_start_ms bigint, window_end_ms bigint, cnt bigint"


def run_exact_window_counts(topic: DataFrame, used: Callable[[DataFrame], DataFrame], output: str, state: str,
                            checkpoint: str, tz: str = "UTC", size_ms: int = 10_000, delay_ms: int = 5_000,
                            console: bool = False, available_now: bool = True) -> StreamingQuery:
    """Run the count over a topic stream in arrival order, see :func:`tributary.sources.topic_reader.ordered_topic`.

    ``used`` reads ``topic_partition, topic_offset, broker_ts, news_entry_id, event_ms`` from its messages.
    Writes ``news_entry_id, window_start_ms, hr, cnt`` for each window when it
    closes.  ``state`` holds the open windows and the largest event time, one
    version per micro-batch.
    """
    spark = topic.sparkSession
    window = ["news_entry_id", "window_start_ms", "window_end_ms"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = with_windows(used(batch), "event_ms", size_ms).persist()
        marked = with_arrival_watermark(rows, "event_ms", delay_ms)
        latest, held = rows.select(F.max("event_ms")).first()[0], None
        if batch_id > 0:
            held = spark.read.schema(STATE_SCHEMA).parquet(FS.batch_folder(state, batch_id - 1))
            seen = held.where("window_start_ms is null").first()["window_end_ms"]
            if seen is not None:
                marked = marked.withColumn("watermark_ms", F.greatest("watermark_ms", F.lit(seen - delay_ms)))
                latest = max(seen, latest) if latest is not None else seen
        kept = marked.where(F.col("watermark_ms").isNull() | (F.col("window_end_ms") > F.col("watermark_ms")))
        counts = kept.groupBy(*window).agg(F.count(F.lit(1)).alias("cnt"))
        if held is not None:
            counts = (held.where("window_start_ms is not null").unionByName(counts)
                      .groupBy(*window).agg(F.sum("cnt").alias("cnt")))
        counts = counts.persist()
        closed = F.col("window_end_ms") <= F.lit(latest - delay_ms if latest is not None else None)
        emitted = counts.where(closed).select(
            "news_entry_id", "window_start_ms", local_hour(F.floor(F.col("window_start_ms") / 1000), tz).alias("hr"), "cnt")
        FS.append_batch(emitted, output, batch_id)
        mark = spark.range(1).select(F.lit(None).cast("string").alias(window[0]), F.lit(None).cast("bigint").alias(window[1]),
                                     F.lit(latest).cast("bigint").alias(window[2]), F.lit(0).cast("bigint").alias("cnt"))
        FS.append_batch(counts.where(~closed).unionByName(mark), state, batch_id)
        if console:
            print_batch(emitted, label="windows")
        counts.unpersist()
        rows.unpersist()

    return run_batches(topic, handle, checkpoint, available_now=available_now, in_order=True)


def run_epoch_window_counts_exact(spark: SparkSession, source: str, checkpoint: str, output: str, state: str,
                                  tz: str = "UTC", console: bool = False, available_now: bool = True,
                                  messages_per_batch: int | None = None, milliseconds: bool = False) -> StreamingQuery:
    """The event-time window count of the news topic as an exact stream.

    Event time is a whole number ``ts`` cut to the second, or with ``milliseconds`` any readable ``ts`` as it is.
    """
    field = "event_ms" if milliseconds else "ts"
    event_ms = F.col(field) if milliseconds else epoch_second(field) * F.lit(1000)

    def used(messages: DataFrame) -> DataFrame:
        parsed = parse_news(messages, ["is_object", "news_entry_id", field])
        return keep_rows(parsed, F.col("is_object") & F.col("news_entry_id").isNotNull() & has_timestamp(field),
                         [*POSITION, "broker_ts", "news_entry_id", event_ms.alias("event_ms")])

    return run_exact_window_counts(ordered_topic(spark, source, messages_per_batch), used, output, state, checkpoint,
                                   tz, console=console, available_now=available_now)
