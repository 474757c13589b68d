"""Reports over the news topic for the people who read and guard its figures."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.functions.aggregates import UserAggregate, aggregate_so_far
from tributary.functions.hashes import murmur2
from tributary.functions.time import has_timestamp
from tributary.plans import table_path
from tributary.operators.ordering import prior_running_sum
from tributary.plans.news_windows import news
from tributary.session import job_paths
from tributary.sources.news import keep_rows
from tributary.sources.topics import ARRIVAL_ORDER, POSITION, once_per_position, read_table

WIDE = "decimal(38,0)"


def _entry_messages(spark: SparkSession, source_dir: str, fields: list[str], wanted: Column | None = None) -> DataFrame:
    """Messages with a string entry id, once per position."""
    parsed = news(spark, source_dir, ["is_object", "news_entry_id", *fields])
    used = F.col("is_object") & F.col("news_entry_id").isNotNull()
    used = used if wanted is None else used & wanted
    return once_per_position(keep_rows(parsed, used, [*POSITION, "broker_ts", "news_entry_id", *fields]))


def _wide_sum(column: str) -> Column:
    return F.sum(F.coalesce(F.col(column), F.lit(0)).cast(WIDE)).cast(WIDE).alias(column)


def daily_audience_report_job(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Impressions, clicks and distinct entries per day, country and language, with subtotals, as a table.

    Sums are taken once per entry and level first, so that distinct entries are rows to count and
    the total of a busy day is never gathered from single messages.
    """
    tidy = lambda c: F.translate(F.trim(c), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz").alias(c)
    messages = _entry_messages(spark, source_dir, ["country", "language", "impression", "click"])
    entries = (messages.select(F.to_date("broker_ts").alias("day"), tidy("country"), tidy("language"), "news_entry_id", "impression", "click")
               .groupBy("day", "country", "language", "news_entry_id").agg(_wide_sum("impression"), _wide_sum("click")))
    none = F.lit(None).cast("string")
    level = lambda name, country, language: F.struct(
        F.lit(name).alias("level"), country.alias("country"), language.alias("language"))
    country, language = F.col("country"), F.col("language")
    levels = F.array(level("detail", country, language), level("country", country, none), level("language", none, language),
                     level("day", none, none))
    group = ["day", "level", "country", "language"]
    report = (entries.select("day", "news_entry_id", "impression", "click", F.inline(levels))
              .groupBy(*group, "news_entry_id").agg(_wide_sum("impression"), _wide_sum("click"))
              .groupBy(*group).agg(_wide_sum("impression"), _wide_sum("click"), F.count(F.lit(1)).alias("entries")))
    path = job_paths(spark, "daily-audience", {"target": target})["target"]
    (report.select(*group, F.col("impression").try_cast("bigint").alias("impressions"),
                   F.col("click").try_cast("bigint").alias("clicks"), "entries")
     .write.mode("overwrite").parquet(path))
    return spark.read.parquet(path)


def implausible_impressions_job(spark: SparkSession, source_dir: str, factor: int = 100, held: str | None = None,
                                passed: str | None = None) -> DataFrame:
    """Messages whose impression is over ``factor`` times what is usual for their entry, the lower median.

    They are kept apart in ``held`` with their raw value; all other messages go to ``passed``.  The median comes
    from counts per impression value, so no entry's messages are gathered.
    """
    paths = job_paths(spark, "implausible", {"held": held, "passed": passed})
    judged = _entry_messages(spark, source_dir, ["impression"], F.col("impression").isNotNull())
    values = judged.groupBy("news_entry_id", "impression").count()
    entry = Window.partitionBy("news_entry_id")
    up_to = F.sum("count").over(entry.orderBy("impression"))
    usual = (values.withColumn("middle", 2 * up_to >= F.sum("count").over(entry)).where("middle")
             .groupBy("news_entry_id").agg(F.min("impression").alias("usual")))
    limit = F.greatest("usual", F.lit(1)).cast("decimal(20,0)") * F.lit(factor)
    found = judged.join(usual, "news_entry_id").where(F.col("impression") > limit).select(*POSITION, "news_entry_id", "impression", "usual")
    messages = once_per_position(read_table(spark, table_path(source_dir, "news_topic")).select(*POSITION, "value"))
    found.join(messages, POSITION).write.mode("errorifexists").parquet(paths["held"])
    apart = spark.read.parquet(paths["held"])
    messages.join(apart.select(*POSITION), POSITION, "left_anti").write.mode("errorifexists").parquet(paths["passed"])
    return apart.drop("value")


def entry_activity_sessions(spark: SparkSession, source_dir: str, gap_minutes: float = 30) -> DataFrame:
    """Bursts of activity of each entry, apart by more than ``gap_minutes`` without a message.

    Sessions are found inside each day first and then joined across days, so a busy entry is spread over its days.
    """
    gap = int(gap_minutes * 60_000)
    messages = _entry_messages(spark, source_dir, ["event_ms", "impression"], F.coalesce(has_timestamp("event_ms"), F.lit(False)))
    times = (messages.groupBy("news_entry_id", F.col("event_ms").alias("first"))
             .agg(F.count(F.lit(1)).alias("messages"), _wide_sum("impression"))
             .withColumn("last", F.col("first")).withColumn("day", F.floor(F.col("first") / 86_400_000)))

    def joined(parts: DataFrame, keys: list[str]) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy("first")
        fresh = F.coalesce(F.col("first") - F.lag("last").over(order) > gap, F.lit(True)).cast("int")
        return (parts.withColumn("fresh", fresh).withColumn("session", F.sum("fresh").over(order)).groupBy(*keys, "session")
                .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("messages").alias("messages"),
                     _wide_sum("impression")).drop("session"))

    sessions = joined(joined(times, ["news_entry_id", "day"]), ["news_entry_id"])
    return sessions.select("news_entry_id", F.timestamp_millis("first").alias("session_start"), F.timestamp_millis("last").alias("session_end"),
                           "messages", F.col("impression").try_cast("bigint").alias("impressions"))


class ClickRate(UserAggregate):
    """Clicks for each impression; nothing while there are no impressions."""

    def create(self):
        return 0, 0

    def accumulate(self, state, impression, click):
        return state[0] + int(impression or 0), state[1] + int(click or 0)

    def merge(self, state, later):
        return state[0] + later[0], state[1] + later[1]

    def finish(self, state):
        return state[1] / state[0] if state[0] else None


def user_aggregate_job(spark: SparkSession, source_dir: str, aggregate: UserAggregate = ClickRate()) -> DataFrame:
    """An aggregate of the user's own over each entry's messages so far, by arrival; by default its click rate."""
    messages = _entry_messages(spark, source_dir, ["impression", "click"]).fillna(0, ["impression", "click"])
    return aggregate_so_far(messages, "news_entry_id", ARRIVAL_ORDER, aggregate, ["impression", "click"], "click_rate double").select(
        *POSITION, "news_entry_id", "click_rate")


def topic_repartition_job(spark: SparkSession, source_dir: str, partitions: int = 24, output: str | None = None) -> DataFrame:
    """The news topic dealt to ``partitions`` topic partitions, each key to the one where a live producer would send it.

    Messages without a key go round by their old place.  New offsets count the messages of a new partition
    in order of arrival.  The messages are written to ``output`` with key and value unchanged.
    """
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("hash", pa.array(murmur2(batch.column("msg_key"))))

    topic = once_per_position(read_table(spark, table_path(source_dir, "news_topic")).select(*POSITION, "broker_ts", "msg_key"))
    places = topic.mapInArrow(hashed, "topic_partition int, topic_offset long, broker_ts timestamp, msg_key string, hash long")
    turn = F.when(F.col("msg_key").isNull(), F.col("topic_partition") + F.col("topic_offset")).otherwise(F.col("hash").bitwiseAND(F.lit(2**31 - 1)))
    dealt = places.select(*POSITION, "broker_ts", F.pmod(turn, F.lit(partitions)).cast("int").alias("new_partition"), F.lit(1).alias("one"))
    placed = prior_running_sum(dealt, ARRIVAL_ORDER, "one", "new_offset", keys=["new_partition"])
    path = job_paths(spark, "repartition", {"output": output})["output"]
    messages = once_per_position(read_table(spark, table_path(source_dir, "news_topic")).select(*POSITION, "msg_key", "value"))
    placed.select(*POSITION, "new_partition", "new_offset").join(messages, POSITION).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).select(*POSITION, "new_partition", F.col("new_offset").cast("bigint").alias("new_offset"))
