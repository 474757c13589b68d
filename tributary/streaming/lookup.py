"""Rule lookup as a stream, with a retry loop and a dead-letter table.

The input is the topic unioned with a retry stream.  Every micro-batch
re-reads the rule table (seed rules plus published versions), so a rule
published after a message first missed is found on a later attempt.  Attempt
``k`` of a message looks the rules up as they stood at ``broker_ts + k *
delay``.  Hits emit only the rule value; misses are written to the retry
folder with the next attempt number, which the same job reads back; a
message still unmatched after ``max_retries`` retries is dead-lettered.

A past topic is worked through at once.  In a running stream a miss waits until its next attempt is due, with a
timer of its own in Spark's state, so a rule published meanwhile is found.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from tributary.operators.enrich import rule_intervals, value_at
from tributary.sinks import files as FS
from tributary.sources.news import parse_news
from tributary.sources.rules import rule_feed
from tributary.sources.topics import POSITION
from tributary.streaming.runner import run_batches, topic_stream

RETRY_SCHEMA = "topic_partition int, topic_offset bigint, broker_ts timestamp, value string, attempt int"


_WAITING = ["broker_us", "value", "attempt"]


class _UntilDue(StatefulProcessor):
    """Passes each missed message on once its next attempt is due.  A message has one attempt pending at most."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.waiting = handle.getValueState("waiting", "broker_us bigint, value string, attempt int")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        row = pd.concat(list(rows)).iloc[:1]
        due = int(row["due_ms"].iloc[0])
        if due <= timerValues.getCurrentProcessingTimeInMs():
            yield row[[*POSITION, *_WAITING]]
            return
        broker_us, value, attempt = row[_WAITING].iloc[0]
        self.waiting.update((int(broker_us), value, int(attempt)))
        self.handle.registerTimer(due)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        if self.waiting.exists():
            yield pd.DataFrame([(*key, *self.waiting.get())], columns=[*POSITION, *_WAITING])
            self.waiting.clear()

    def close(self) -> None:
        pass


def _when_due(retries: DataFrame, delay_seconds: int) -> DataFrame:
    """The stream of retries, each held back until ``attempt * delay_seconds`` after its message arrived."""
    timed = retries.select(*POSITION, F.unix_micros("broker_ts").alias("broker_us"), "value", "attempt",
                           (F.unix_millis("broker_ts") + F.col("attempt") * F.lit(delay_seconds * 1000)).alias("due_ms"))
    due = timed.groupBy(*POSITION).transformWithStateInPandas(
        _UntilDue(), "topic_partition int, topic_offset bigint, broker_us bigint, value string, attempt int", "Append", "ProcessingTime")
    return due.select(*POSITION, F.timestamp_micros("broker_us").alias("broker_ts"), "value", "attempt")


def _lookup(spark: SparkSession, rules: str, paths: dict[str, str], seed: list[tuple[str, str]] | None,
            max_retries: int, retry_delay_seconds: int):
    """The handler of a micro-batch: one attempt for each of its messages."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_news(batch, ["is_object", "news_entry_id"]).persist()
        if parsed.isEmpty():  # timers run a batch at every trigger
            parsed.unpersist()
            return
        entry = F.when(F.col("is_object"), F.col("news_entry_id"))
        at = F.col("broker_ts") + F.make_dt_interval(
            F.lit(0), F.lit(0), F.lit(0), (F.col("attempt") * F.lit(retry_delay_seconds)).cast("decimal(18,6)"))
        timed = parsed.select(*POSITION, "broker_ts", "value", "attempt", entry.alias("news_entry_id"),
                              at.alias("_at"))
        looked = value_at(timed, rule_intervals(rule_feed(spark, rules, seed)), "news_entry_id", "_at").persist()
        hit = F.col("rule_value").isNotNull()
        FS.append_batch(looked.where(hit).select(*POSITION, "rule_value",
                                                 (F.col("attempt") + 1).alias("attempts")), paths["hits"], batch_id)
        FS.append_batch(looked.where(~hit & (F.col("attempt") < max_retries))
                        .select(*POSITION, "broker_ts", "value", (F.col("attempt") + 1).alias("attempt")),
                        paths["retries"], batch_id)
        FS.append_batch(looked.where(~hit & (F.col("attempt") >= max_retries))
                        .select(*POSITION, "news_entry_id", "value"), paths["dead"], batch_id)
        looked.unpersist()
        parsed.unpersist()
    return handle


def _with_retries(spark: SparkSession, topic: str, workdir: str) -> tuple[dict[str, str], DataFrame, DataFrame]:
    """The folders of a lookup, its topic as first attempts, and its retries as a stream."""
    paths = {name: f"{workdir}/{name}" for name in ("hits", "retries", "dead", "checkpoint")}
    spark.createDataFrame([], RETRY_SCHEMA).write.mode("append").parquet(paths["retries"] + "/_batch=seed")
    news = topic_stream(spark, topic).select(*POSITION, "broker_ts", "value", F.lit(0).alias("attempt"))
    retries = spark.readStream.schema(RETRY_SCHEMA).option("recursiveFileLookup", "true").parquet(paths["retries"])
    return paths, news, retries


def run_rule_lookup(spark: SparkSession, topic: str, rules: str, workdir: str,
                    seed: list[tuple[str, str]] | None = None, max_retries: int = 3,
                    retry_delay_seconds: int = 60) -> dict[str, str]:
    """Run the lookup of a past topic until no retries are pending; returns the folders of hits, retries and dead letters.

    Each round is one ``availableNow`` run of the same checkpointed query, so
    it picks up the retries the previous round wrote.
    """
    for _ in range(max_retries + 2):
        paths, news, retries = _with_retries(spark, topic, workdir)
        run_batches(news.unionByName(retries), _lookup(spark, rules, paths, seed, max_retries, retry_delay_seconds),
                    paths["checkpoint"])
    return paths


def start_rule_lookup(spark: SparkSession, topic: str, rules: str, workdir: str,
                      seed: list[tuple[str, str]] | None = None, max_retries: int = 3, retry_delay_seconds: int = 60,
                      processing_time: str = "1 second") -> tuple[StreamingQuery, dict[str, str]]:
    """Start the lookup of a live topic; returns the running query and its folders.

    A miss is tried again ``retry_delay_seconds`` after the attempt before it, with the rules published by then.  A stopped
    lookup goes on from its ``workdir``, waiting messages included.  The folder can't be shared with :func:`run_rule_lookup`.
    """
    paths, news, retries = _with_retries(spark, topic, workdir)
    handler = _lookup(spark, rules, paths, seed, max_retries, retry_delay_seconds)
    query = run_batches(news.unionByName(_when_due(retries, retry_delay_seconds)), handler, paths["checkpoint"],
                        available_now=False, processing_time=processing_time)
    return query, paths


def lookup_outcome(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """One row per message: ``status`` hit or dead, the rule value and the attempts made."""
    hits = spark.read.parquet(paths["hits"]).select(*POSITION, F.lit("hit").alias("status"), "rule_value",
                                                    F.col("attempts").cast("int"))
    dead = spark.read.parquet(paths["dead"]).select(*POSITION, F.lit("dead").alias("status"),
                                                    F.lit(None).cast("string").alias("rule_value"),
                                                    F.lit(None).cast("int").alias("attempts"))
    return hits.unionByName(dead)
