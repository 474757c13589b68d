"""Long-running forms of the jobs: Structured Streaming queries with checkpoints.

Each entry point takes the source folder, a checkpoint location and an
output folder, runs until the available input is processed (or keeps
running with ``available_now=False``), and can print every result batch.
Results land through replay-safe batch writes, so a restart from the
checkpoint loses nothing and counts nothing twice.

Spark advances the watermark between micro-batches, so which late rows a
stream drops depends on how the input was cut into batches; the batch jobs in
:mod:`tributary.plans.news_windows` give the per-row result for a whole
history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tributary.functions.time import event_time_from_millis, has_timestamp
from tributary.operators.windows import streaming_window_counts
from tributary.sinks import files as FS
from tributary.sinks.keyed_buckets import merge_rows, read_buckets, touched_buckets
from tributary.sources.changes import latest_change_per_row
from tributary.sources.news import keep_rows, parse_news
from tributary.sources.topic_reader import ordered_topic
from tributary.sources.topics import POSITION, stream_table
from tributary.streaming.keyed_counts import run_retracting_counts
from tributary.streaming.retract import run_change_retractions
from tributary.streaming.runner import print_batch, run_batches, run_topic_batches, topic_stream


def _sink(output: str, console: bool):
    def handle(batch: DataFrame, batch_id: int) -> None:
        FS.append_batch(batch, output, batch_id)
        if console:
            print_batch(batch)
    return handle


def _start(result: DataFrame, output: str, checkpoint: str, console: bool, available_now: bool,
           mode: str = "append") -> StreamingQuery:
    writer = (result.writeStream.outputMode(mode).foreachBatch(_sink(output, console))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def run_epoch_window_counts(spark: SparkSession, source: str, checkpoint: str, output: str, tz: str = "UTC",
                            console: bool = False, available_now: bool = True,
                            max_files_per_trigger: int | None = None) -> StreamingQuery:
    """10 s windows of whole-second event time with a 5 s watermark; closed windows appended."""
    parsed = parse_news(stream_table(spark, source, max_files_per_trigger), ["is_object", "news_entry_id", "ts"])
    used = keep_rows(parsed, F.col("is_object") & F.col("news_entry_id").isNotNull() & has_timestamp("ts"),
                     [*POSITION, "news_entry_id", event_time_from_millis("ts").alias("ts1")])
    counts = streaming_window_counts(used, "news_entry_id", "ts1", tz=tz)
    return _start(counts, output, checkpoint, console, available_now)


def run_timestamp_window_counts(spark: SparkSession, source: str, checkpoint: str, output: str, tz: str = "UTC",
                                console: bool = False, available_now: bool = True,
                                max_files_per_trigger: int | None = None) -> StreamingQuery:
    """The same count on millisecond event time, emitted as add-only retract rows."""
    parsed = parse_news(stream_table(spark, source, max_files_per_trigger),
                        ["is_object", "news_entry_id", "event_ms"])
    used = keep_rows(parsed, F.col("is_object") & F.col("news_entry_id").isNotNull() & has_timestamp("event_ms"),
                     [*POSITION, "news_entry_id", F.timestamp_millis("event_ms").alias("ts")])
    counts = streaming_window_counts(used, "news_entry_id", "ts", tz=tz)
    return _start(counts.select(F.lit(True).alias("is_add"), "*"), output, checkpoint, console, available_now)


def run_cdc_country_count_upsert(spark: SparkSession, source: str, checkpoint: str, target: str,
                                 replica: str, trigger: str = "60 seconds", available_now: bool = True,
                                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep ``(country, cnt)`` current from a change stream.

    ``replica`` holds the last change of every row, deletes included, so changes delivered late or
    again alter nothing.  It is kept in buckets, and a micro-batch reads and writes only those it touches.  The counts
    move by what the touched rows held before and hold now, and are written as one small version per batch, before
    the replica: a batch that is replayed after a crash between the two finds them there.
    """
    changes = stream_table(spark, source, max_files_per_trigger)
    countries = "country STRING, cnt BIGINT"

    def held(rows: DataFrame, weight: int) -> DataFrame:
        return rows.where(F.col("op") != "d").select(F.col("after.country").alias("country"),
                                                     F.lit(weight).cast("bigint").alias("cnt"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        fresh = latest_change_per_row(batch.select("row_id", "op", "after", "log_pos", "commit_ts")).persist()
        touched = touched_buckets(fresh, "row_id")
        now, counts = fresh, spark.createDataFrame([], countries)
        if batch_id > 0:
            before = read_buckets(spark, replica, fresh.schema, touched).join(fresh.select("row_id"), "row_id", "left_semi")
            now = latest_change_per_row(before.unionByName(fresh))
            counts = spark.read.schema(countries).parquet(FS.batch_folder(target, batch_id - 1)).unionByName(held(before, -1))
        # A country without rows keeps a zero, so that every version has rows; readers leave it out.
        FS.append_batch(counts.unionByName(held(now, 1)).groupBy("country").agg(F.sum("cnt").alias("cnt")), target, batch_id)
        merge_rows(fresh, replica, "row_id", "log_pos", touched=touched)
        fresh.unpersist()

    writer = changes.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def current_counts(spark: SparkSession, target: str) -> DataFrame:
    """The target of :func:`run_cdc_country_count_upsert`; a country whose rows all left has no row."""
    return latest_version(spark, target).where(F.col("cnt") > 0)


def latest_version(spark: SparkSession, table: str) -> DataFrame:
    """The newest version of a table that is written as one version per micro-batch."""
    versions = spark.read.parquet(table).select(F.max("_batch")).first()[0]
    return spark.read.parquet(table).where(F.col("_batch") == versions).drop("_batch")


def run_running_impression_count(spark: SparkSession, source: str, checkpoint: str, output: str, console: bool = False,
                                 available_now: bool = True, messages_per_batch: int | None = None) -> StreamingQuery:
    """Per entry (``key``), messages with a whole-number impression, as a retract stream of count changes."""
    parsed = parse_news(ordered_topic(spark, source, messages_per_batch), ["is_object", "news_entry_id", "impression"])
    used = keep_rows(parsed, F.col("is_object"), [F.col("news_entry_id").alias("key"), F.lit(0).alias("window"),
                                                  F.col("impression").isNotNull().cast("int").alias("added")])
    return run_retracting_counts(used, checkpoint, output, console, available_now, windows=False)


def run_arrival_window_counts(spark: SparkSession, source: str, checkpoint: str, output: str, wall_clock: bool = False,
                              console: bool = False, available_now: bool = True,
                              messages_per_batch: int | None = None) -> StreamingQuery:
    """Per entry (``key``), 10 s windows of processing time, with every count change shown as a retraction and an addition.

    ``window`` is the second a window starts at.  The processing time is the broker's arrival time, or the wall clock of
    each micro-batch when ``wall_clock`` is set.
    """
    parsed = parse_news(ordered_topic(spark, source, messages_per_batch), ["is_object", "news_entry_id"])
    second = F.unix_seconds(F.current_timestamp() if wall_clock else F.col("broker_ts"))
    used = keep_rows(parsed, F.col("is_object"), [F.col("news_entry_id").alias("key"), F.lit(1).alias("added"),
                                                  (second - F.pmod(second, F.lit(10))).alias("window")])
    return run_retracting_counts(used, checkpoint, output, console, available_now)


def run_cdc_retract_changelog(spark: SparkSession, source: str, checkpoint: str, output: str, state: str,
                              available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Retract stream of the per-country row count over a change stream."""
    changes = stream_table(spark, source, max_files_per_trigger).dropDuplicates(["log_pos"])
    return run_change_retractions(changes, output, state, checkpoint, available_now=available_now)


def run_news_minute_rollup(spark: SparkSession, source: str, checkpoint: str, segments: str, rejects: str,
                           period_seconds: float = 60, wall_clock: bool = False, available_now: bool = True,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Minute rollup of arrival-stamped messages, written per micro-batch as partial segments.

    Each message is stamped with its arrival time (or the batch's wall clock)
    cut to the millisecond; messages whose stamp falls outside ``period_seconds``
    of the processing clock are kept apart as rejects.  Partial rollups of
    different batches merge by summing (:func:`tributary.plans.news_metrics.read_segments`).
    """
    from tributary.operators.rollup import acceptance, rollup
    from tributary.plans.news_metrics import segment_rows

    fields = ["is_object", "news_entry_id", "country", "language", "impression", "click"]
    clock = F.current_timestamp() if wall_clock else F.col("broker_ts")

    def stamped(batch: DataFrame) -> DataFrame:
        return keep_rows(parse_news(batch, fields), F.col("is_object"),
                         [*POSITION, *fields[1:], F.date_trunc("millisecond", clock).alias("stamp"), "broker_ts"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        accepted, reason = acceptance(F.unix_millis("stamp"), "broker_ts", period_seconds)
        FS.append_batch(batch.where(~accepted).select(*POSITION, "stamp", reason), rejects, batch_id)
        partial = rollup(batch.where(accepted), "stamp", "minute", out="minute")
        FS.append_batch(segment_rows(partial, "minute"), segments, batch_id, partition_by=["segment"])
        batch.unpersist()

    return run_topic_batches(stream_table(spark, source, max_files_per_trigger), handle, checkpoint, prepare=stamped,
                             available_now=available_now, processing_time="1 minute")


def run_change_print(spark: SparkSession, source: str, checkpoint: str, output: str, db: str = "newsdb",
                     console: bool = True, available_now: bool = True,
                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Every change of every table in ``db`` as a text record, printed per micro-batch in log order."""
    changes = stream_table(spark, source, max_files_per_trigger).where(F.col("source_db") == db) \
        .dropDuplicates(["log_pos"])
    record = F.to_json(F.struct("log_pos", "op", "before", "after", "source_db", "source_table"),
                       {"ignoreNullFields": "false"})
    lines = changes.select("log_pos", "op", "source_db", "source_table", record.alias("line"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        FS.append_batch(batch, output, batch_id)
        if console:
            print_batch(batch.orderBy("log_pos"), label="changes")

    return run_batches(lines, handle, checkpoint, available_now=available_now)


def run_sql_over_news(spark: SparkSession, source: str, sql: str, checkpoint: str, output: str,
                      view: str = "news_records", console: bool = False, available_now: bool = True,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """A SQL query over the news records stream (``news_entry_id, ts, ts1``), appended to ``output``.

    Functions registered with :mod:`tributary.functions.registry` can be
    called in ``sql``; the view holds the messages with a whole-number ``ts``.
    """
    parsed = parse_news(topic_stream(spark, source, max_files_per_trigger), ["is_object", "news_entry_id", "ts"])
    records = keep_rows(parsed, F.col("is_object") & F.col("ts").isNotNull(),
                        ["news_entry_id", "ts", event_time_from_millis("ts").alias("ts1")])
    records.createOrReplaceTempView(view)
    return _start(spark.sql(sql), output, checkpoint, console, available_now)


def run_rules_current(spark: SparkSession, source: str, checkpoint: str, table: str,
                      seed: list[tuple[str, str]] | None = None, available_now: bool = True,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the current rule per key from a rule stream; the highest version wins, nothing is deleted.

    The table starts from ``seed`` rules (version 0) and every micro-batch
    writes the next version of it.
    """
    from tributary.operators.enrich import latest_rules
    from tributary.sources.rules import RULE_SCHEMA, seed_rules

    updates = stream_table(spark, source, max_files_per_trigger).select(
        "rule_key", "rule_value", "version", "updated_at")

    def handle(batch: DataFrame, batch_id: int) -> None:
        previous = (spark.read.schema(RULE_SCHEMA).parquet(FS.batch_folder(table, batch_id - 1)) if batch_id > 0
                    else seed_rules(spark, seed or []))
        FS.append_batch(latest_rules(previous.unionByName(batch.distinct())), table, batch_id)

    return run_batches(updates, handle, checkpoint, available_now=available_now)
