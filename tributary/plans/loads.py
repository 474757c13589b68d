"""Sharded, schema-evolving and buffered loads, the CSV catalog table and topic replay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions.time import floor_timestamp
from tributary.plans import table_path
from tributary.session import fresh_dir, job_paths
from tributary.sinks import files as FS
from tributary.sources.catalog import (TableDefinition, csv_problem, load_definition, open_table, register_view,
                                      save_definition)
from tributary.sources.json_tables import SECONDS_OF_TS, open_json_table
from tributary.sources.news import keep_rows, parse_news
from tributary.sources.topics import INPUT_PARTITIONS, POSITION, once_per_position, read_table, stream_table
from tributary.streaming import buffering
from tributary.streaming.runner import run_topic_batches, topic_stream

SHARD_COLUMNS = ["news_entry_id", "country", "language", "impression", "click", "ts"]
ADDED_STRING_COLUMNS = ["device", "channel"]
#: Columns of the stream table ``user_behavior``.
USER_BEHAVIOR = "news_entry_id STRING, country STRING, impression BIGINT, ts BIGINT"
#: A JSON string literal, and a character written as two escapes.
JSON_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
SURROGATES = r"\\u[dD][89abAB][0-9a-fA-F]{2}\\u[dD][c-fC-F][0-9a-fA-F]{2}"
#: Matches a JSON string literal (kept as written) or a run of whitespace outside strings.
JSON_STRING_OR_SPACE = rf"({JSON_STRING})|\s+"


def shard_of(key: str, shards: int) -> F.Column:
    """Shard number of a key column: equal keys, and replays, always land on the same shard."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(shards)).cast("int")


def _shard_rows(batch: DataFrame) -> DataFrame:
    parsed = parse_news(batch, ["is_object", *SHARD_COLUMNS, *ADDED_STRING_COLUMNS]).where("is_object")
    filled = [F.coalesce(F.col(c), F.lit("null")).alias(c) for c in ("news_entry_id", "country", "language")]
    return parsed.select(*filled, "impression", "click", "ts", *ADDED_STRING_COLUMNS)


def sharded_olap_load_job(spark: SparkSession, source_dir: str, shards: int = 2, output: str | None = None,
                          checkpoint: str | None = None, flush_rows: int = 10_000, continuous: bool = False):
    """Typed records spread over ``shards`` tables by a hash of the entry id; returns their union.

    Each shard table is created on its first write.  A batch writes the six
    base columns plus ``device`` and ``channel`` once any record carries
    them; readers merge the schemas, so later columns append after the last.
    Null strings of the first three columns are written as the text null.
    Files hold at most ``flush_rows`` rows; a continuous run flushes every 4 s.
    """
    root = fresh_dir(spark, "sharded") if output is None or checkpoint is None else None
    output = output or f"{root}/shards"
    checkpoint = checkpoint or f"{root}/checkpoint"

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = _shard_rows(batch).withColumn("shard", shard_of("news_entry_id", shards)).persist()
        present = rows.select(*[F.max(F.col(c).isNotNull().cast("int")).alias(c) for c in ADDED_STRING_COLUMNS]).first()
        columns = SHARD_COLUMNS + [c for c in ADDED_STRING_COLUMNS if present[c]]
        for shard in range(shards):
            part = rows.where(F.col("shard") == shard).select(*columns)
            FS.append_batch(part, f"{output}/shard={shard}", batch_id, max_records_per_file=flush_rows)
        rows.unpersist()

    query = run_topic_batches(stream_table(spark, table_path(source_dir, "news_topic")), handle, checkpoint,
                              available_now=not continuous, processing_time="4 seconds")
    if continuous:
        return query
    loaded = spark.read.option("mergeSchema", "true").parquet(output)
    for column in ADDED_STRING_COLUMNS:
        if column not in loaded.columns:
            loaded = loaded.withColumn(column, F.lit(None).cast("string"))
    return loaded.select(F.col("shard").cast("int"), *SHARD_COLUMNS, *ADDED_STRING_COLUMNS)


def evolving_parquet_events(spark: SparkSession, source_dir: str, output: str | None = None) -> DataFrame:
    """Typed records appended to one Parquet table per arrival hour, adding string columns as they appear.

    The records are first written once to a staging table partitioned by
    arrival hour, so each hourly append reads only its own folder.  An hour that ``output``
    has already is not appended again.  Earlier
    files keep their schema; reading merges the schemas of all files.
    """
    root = fresh_dir(spark, "evolving")
    path = output or root + "/table"
    parsed = parse_news(read_table(spark, table_path(source_dir, "news_topic"), spread=True),
                        ["is_object", *SHARD_COLUMNS, *ADDED_STRING_COLUMNS])
    records = (once_per_position(keep_rows(parsed, F.col("is_object"),
                                           [*POSITION, "broker_ts", *SHARD_COLUMNS, *ADDED_STRING_COLUMNS]))
               .withColumn("_hour", F.date_format(floor_timestamp("broker_ts", 3600), "yyyyMMddHH")))
    FS.spread_by_folder(records, ["_hour"], POSITION).write.mode("errorifexists") \
        .partitionBy("_hour").parquet(root + "/staging")
    staged = spark.read.parquet(root + "/staging")
    # One row per arrival hour: the batches and the columns each one introduces.
    plan = (staged.groupBy("_hour")
            .agg(*[F.max(F.col(c).isNotNull()).alias(c) for c in ADDED_STRING_COLUMNS])
            .orderBy("_hour").collect())
    columns = list(SHARD_COLUMNS)
    for batch in plan:
        columns += [c for c in ADDED_STRING_COLUMNS if batch[c] and c not in columns]
        FS.append_batch(staged.where(F.col("_hour") == batch["_hour"]).select(*columns), path, int(batch["_hour"]))
    table = FS.read_batches(spark, path, merge_schema=True)
    for column in ADDED_STRING_COLUMNS:
        if column not in table.columns:
            table = table.withColumn(column, F.lit(None).cast("string"))
    return table.select(*SHARD_COLUMNS, *ADDED_STRING_COLUMNS)


def count_buffered_sink_job(spark: SparkSession, source_dir: str, threshold: int = 1000) -> DataFrame:
    """Messages released in groups of exactly ``threshold`` per topic partition, with their flush number."""
    topic = once_per_position(read_table(spark, table_path(source_dir, "news_topic")).select(*POSITION))
    return buffering.released_batch(topic, threshold)


def run_count_buffered(spark: SparkSession, source_path: str, output: str, checkpoint: str,
                       threshold: int = 1000, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming form: pending messages live in checkpointed state; released rows go to ``output``."""
    released = buffering.released_stream(topic_stream(spark, source_path, max_files_per_trigger), threshold)
    query = (released.writeStream.format("parquet").option("path", output)
             .option("checkpointLocation", checkpoint).outputMode("append").trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(buffering.OUTPUT_SCHEMA).parquet(output)


def csv_topic_catalog_job(spark: SparkSession, source_dir: str, catalog: str | None = None,
                          database: str = "newsdb") -> DataFrame:
    """Store ``mykafka(name STRING, age INT)`` over the profile topic in a catalog, reopen it in a new session.

    The definition is written to the catalog folder and registered as a view
    with its properties in Spark's catalog; a new session opens the view by
    name.  ``open_table`` rebuilds it from the folder in any later application.
    """
    catalog = catalog or fresh_dir(spark, "catalog")
    definition = TableDefinition(
        database=database, name="mykafka", columns="name STRING, age INT",
        topic_path=table_path(source_dir, "profile_topic"), value_format="csv",
        properties={"topic": "profile_topic", "format": "csv"})
    save_definition(spark, catalog, definition)
    register_view(spark, load_definition(spark, catalog, database, "mykafka"), location=f"{catalog}/{database}.db")
    return spark.newSession().table(f"{database}.mykafka")


def stream_table_catalog_job(spark: SparkSession, source_dir: str, columns: str = USER_BEHAVIOR,
                             computed: dict[str, str] | None = None, catalog: str | None = None,
                             quarantine: str | None = None, database: str = "newsdb") -> DataFrame:
    """Store the JSON stream table ``user_behavior`` in a catalog and read it by name in a new session.

    ``columns`` and ``computed`` (name to SQL expression) are free to choose.  Values that are not JSON
    objects are written to ``quarantine``.
    """
    paths = job_paths(spark, "stream-tables", {"catalog": catalog, "quarantine": quarantine})
    computed = {"ts1": SECONDS_OF_TS} if computed is None else computed
    watermark = {"column": "ts1", "delay": "5 seconds"} if "ts1" in computed else None
    save_definition(spark, paths["catalog"], TableDefinition(
        database=database, name="user_behavior", columns=columns, topic_path=table_path(source_dir, "news_topic"),
        value_format="json", properties={"topic": "news_topic", "computed": computed, "watermark": watermark}))
    session = spark.newSession()
    for key in ("spark.sql.session.timeZone", INPUT_PARTITIONS):  # a new session starts from the cluster's settings
        if spark.conf.get(key, None):
            session.conf.set(key, spark.conf.get(key))
    rows, others = open_json_table(session, load_definition(session, paths["catalog"], database, "user_behavior"))
    others.write.mode("errorifexists").parquet(paths["quarantine"])
    return rows


def compact_json(value: F.Column) -> F.Column:
    """JSON text without whitespace between tokens; members, order and numbers as written, characters not escaped.

    Only quotes, backslashes and control characters keep an escape.
    """
    text = F.regexp_replace(value, JSON_STRING_OR_SPACE, "$1")
    return F.when(~F.contains(text, F.lit("\\")), text).otherwise(_plain_characters(text))


def _plain_characters(text: F.Column) -> F.Column:
    """JSON text with each string read and written again; one with half a surrogate pair stays as it is."""
    def plain(literal: F.Column) -> F.Column:
        read = F.from_json(F.concat(F.lit("["), literal, F.lit("]")), "array<string>")
        return F.when(F.regexp_replace(literal, SURROGATES, "").rlike(r"\\u[dD][89a-fA-F]"), literal).otherwise(
            F.regexp_replace(F.to_json(read), r"^\[|\]\z", ""))

    strings = F.concat(F.transform(F.regexp_extract_all(text, F.lit(JSON_STRING), F.lit(0)), plain), F.array(F.lit("")))
    return F.array_join(F.zip_with(F.split(text, JSON_STRING, -1), strings, lambda between, string: F.concat(between, string)), "")


def topic_replay_backfill(spark: SparkSession, source_dir: str, copies: int = 100_001,
                          output: str | None = None, spread: int | None = None) -> DataFrame:
    """Each JSON-object line of the news topic published ``copies`` times, keyed and valued by its compact form.

    Lines are spread over ``spread`` tasks before they are multiplied, so
    every task emits a similar share of the copies.  Writes key/value Parquet
    files (use the Kafka writer with the same columns to publish) and returns
    them read back.
    """
    parsed = parse_news(read_table(spark, table_path(source_dir, "news_topic"), spread=True), ["is_object"])
    lines = once_per_position(keep_rows(parsed, F.col("is_object"), [*POSITION, "value"]))
    n = spread or int(spark.conf.get("spark.sql.shuffle.partitions"))
    compact = lines.select(compact_json(F.col("value")).alias("value")).repartition(n)
    published = compact.select(F.col("value").alias("key"), "value",
                               F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias("_copy")).drop("_copy")
    path = output or fresh_dir(spark, "replay")
    published.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def profile_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every profile message with the first reason it is not a ``(name, age)`` record (null when it is)."""
    topic = once_per_position(read_table(spark, table_path(source_dir, "profile_topic"), spread=True).select(*POSITION, "value"))
    return topic.select(*POSITION, csv_problem("value").alias("reason"), F.col("value").alias("raw"))
