"""Enrichment of news messages with versioned lookup rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions.numbers import whole_sum
from tributary.functions.time import floor_timestamp
from tributary.operators import enrich as E
from tributary.plans import table_path
from tributary.plans.news_windows import news
from tributary.session import job_paths
from tributary.sinks import files as FS
from tributary.sources.news import keep_rows
from tributary.sources.rules import rule_feed
from tributary.sources.topics import POSITION, once_per_position


def rules_current_table(spark: SparkSession, source_dir: str,
                        seed: list[tuple[str, str]] | None = None) -> DataFrame:
    """Current rule per key: the highest version wins and nothing is deleted.

    ``seed`` rules, if given, start the table as version 0 and lose to any
    published version.
    """
    rules = rule_feed(spark, table_path(source_dir, "lookup_rules"), seed)
    return E.latest_rules(rules).select("rule_key", "rule_value", "version", "updated_at")


def _messages(spark: SparkSession, source_dir: str, fields: list[str], with_id_only: bool = False,
              keep_value: bool = False) -> DataFrame:
    """Messages once per position; ``news_entry_id`` is null unless the value is a JSON object."""
    parsed = news(spark, source_dir, ["is_object", "news_entry_id", *fields])
    entry = F.when(F.col("is_object"), F.col("news_entry_id"))
    keep = entry.isNotNull() if with_id_only else F.lit(True)
    columns = [*POSITION, "broker_ts", entry.alias("news_entry_id"), *fields] + (["value"] if keep_value else [])
    return once_per_position(keep_rows(parsed, keep, columns))


def rule_enrichment_batch(spark: SparkSession, source_dir: str, side_table: str | None = None) -> DataFrame:
    """Every message with the final rule value of its entry; misses are the rows with ``hit`` false.

    With ``side_table`` the misses are also written there with their raw value.
    """
    rules = E.latest_rules(rule_feed(spark, table_path(source_dir, "lookup_rules")))
    final = rules.where(F.col("rule_value").isNotNull()).select(
        F.col("rule_key").alias("_k"), F.col("rule_value").alias("_v"))
    fields = ["value"] if side_table is not None else []
    joined = _messages(spark, source_dir, [], keep_value=side_table is not None).join(
        final, F.col("news_entry_id") == F.col("_k"), "left")
    enriched = joined.select(*POSITION, "news_entry_id", F.col("_v").isNotNull().alias("hit"),
                             F.col("_v").alias("rule_value"), *fields)
    if side_table is None:
        return enriched
    enriched = enriched.persist()
    enriched.where(~F.col("hit")).select(*POSITION, "news_entry_id", "value") \
        .write.mode("errorifexists").parquet(side_table)
    return enriched.drop("value")


def category_hourly_impressions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Impressions, clicks and messages per arrival hour and the rule value each entry had on arrival."""
    messages = _messages(spark, source_dir, ["impression", "click"], with_id_only=True)
    intervals = E.rule_intervals(rule_feed(spark, table_path(source_dir, "lookup_rules")))
    valued = E.value_at(messages, intervals, "news_entry_id", "broker_ts")
    return (valued.groupBy(floor_timestamp("broker_ts", 3600).alias("hour"), "rule_value")
            .agg(whole_sum("impression").alias("impressions"),
                 whole_sum("click").alias("clicks"),
                 F.count(F.lit(1)).alias("messages")))


def rule_lookup_retry_job(spark: SparkSession, source_dir: str, max_retries: int = 3,
                          retry_delay_seconds: int = 60) -> DataFrame:
    """Each message looked up at arrival and retried ``max_retries`` times, ``retry_delay_seconds`` apart.

    The first attempt whose rule state holds a value is a hit; messages that
    never hit are dead-lettered.  Returns ``topic_partition, topic_offset,
    news_entry_id, status, rule_value, attempts``.
    """
    messages = _messages(spark, source_dir, [])
    intervals = E.rule_intervals(rule_feed(spark, table_path(source_dir, "lookup_rules")))
    looked = E.first_value_of_attempts(messages, intervals, "news_entry_id", "broker_ts", max_retries,
                                       retry_delay_seconds)
    hit = F.col("hit").isNotNull()
    return looked.select(
        *POSITION, "news_entry_id", F.when(hit, F.lit("hit")).otherwise(F.lit("dead")).alias("status"),
        F.col("hit.rule_value").alias("rule_value"),
        F.coalesce(F.col("hit.k") + 1, F.lit(max_retries + 1)).cast("int").alias("attempts"))


def replay_dead_letters(dead: DataFrame, rules: DataFrame, recovered: str, unmatched: str, replay: int | None = None) -> DataFrame:
    """Look dead messages up in the rules as they stand now, but for those that an earlier replay has recovered.

    Those with a rule value are appended to ``recovered``; the others become the newest batch of ``unmatched``.  ``replay``
    numbers the run, by default the next one; running a number again changes nothing.  Returns every dead message once.
    """
    spark = dead.sparkSession
    replay = FS.next_batch(spark, unmatched) if replay is None else replay
    if replay > 0:
        earlier = spark.read.parquet(*(FS.batch_folder(recovered, n) for n in range(replay)))
        dead = dead.join(earlier.select(*POSITION), POSITION, "left_anti")
    current = E.latest_rules(rules).select(F.col("rule_key").alias("_k"), "rule_value")
    looked = (dead.join(current, F.col("news_entry_id") == F.col("_k"), "left")
              .select(*POSITION, "news_entry_id", F.col("rule_value").isNotNull().alias("recovered"), "rule_value").persist())
    FS.append_batch(looked.where("recovered"), recovered, replay)
    FS.append_batch(looked.where("NOT recovered"), unmatched, replay)
    looked.unpersist()
    return spark.read.parquet(*(FS.batch_folder(recovered, n) for n in range(replay + 1)), FS.batch_folder(unmatched, replay))


def dead_letter_replay_job(spark: SparkSession, source_dir: str, max_retries: int = 3, retry_delay_seconds: int = 60,
                           recovered: str | None = None, unmatched: str | None = None) -> DataFrame:
    """The messages that :func:`rule_lookup_retry_job` gave up, looked up again after the last rule update."""
    paths = job_paths(spark, "dead-letters", {"recovered": recovered, "unmatched": unmatched})
    looked = rule_lookup_retry_job(spark, source_dir, max_retries, retry_delay_seconds)
    dead = looked.where(F.col("status") == "dead").select(*POSITION, "news_entry_id")
    return replay_dead_letters(dead, rule_feed(spark, table_path(source_dir, "lookup_rules")),
                               paths["recovered"], paths["unmatched"])


def rule_coverage_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per arrival hour: messages with an entry id, how many had a rule value on arrival, and their share."""
    messages = _messages(spark, source_dir, [], with_id_only=True)
    intervals = E.rule_intervals(rule_feed(spark, table_path(source_dir, "lookup_rules")))
    valued = E.value_at(messages, intervals, "news_entry_id", "broker_ts")
    counts = (valued.groupBy(floor_timestamp("broker_ts", 3600).alias("hour"))
              .agg(F.count(F.lit(1)).alias("messages"), F.count("rule_value").alias("with_rule")))
    return counts.withColumn("coverage", F.col("with_rule") / F.col("messages"))
