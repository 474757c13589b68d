"""Jobs that call the function library over the news topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.functions import library as L
from tributary.functions.registry import dollar_prefix, over_window_one, register_by_name, register_instance
from tributary.functions.time import event_time_from_millis, local_wall_clock
from tributary.operators.ordering import in_ranges
from tributary.plans.news_windows import news
from tributary.session import fresh_dir
from tributary.sources.news import keep_rows
from tributary.sources.topics import POSITION, once_per_position


def _objects(spark: SparkSession, source_dir: str, fields: list[str]) -> DataFrame:
    parsed = news(spark, source_dir, ["is_object", *fields])
    return once_per_position(keep_rows(parsed, F.col("is_object"), [*POSITION, *fields]))


def epoch_records_view(spark: SparkSession, source_dir: str, view: str = "news_records") -> DataFrame:
    """Messages with a whole-number ``ts`` as a temp view: ``news_entry_id, ts, ts1``."""
    records = _objects(spark, source_dir, ["news_entry_id", "ts"]).where(F.col("ts").isNotNull())
    records = records.withColumn("ts1", event_time_from_millis("ts"))
    records.createOrReplaceTempView(view)
    return records


def udf_hash_code_job(spark: SparkSession, source_dir: str, factor: int = 10) -> DataFrame:
    """SQL over the news records calling ``hashCode``, registered with its factor."""
    epoch_records_view(spark, source_dir)
    register_instance(spark, "hashCode", L.hash_code(factor))
    return spark.sql("SELECT news_entry_id, hashCode(news_entry_id) AS hash, ts, ts1 FROM news_records")


def udf_by_name_text_job(spark: SparkSession, source_dir: str, output: str | None = None,
                         function: str = "tributary.functions.library.increment") -> DataFrame:
    """SQL calling a function loaded by qualified name; rows written as comma-joined text and read back."""
    epoch_records_view(spark, source_dir)
    register_by_name(spark, "f1", function)
    rows = spark.sql("SELECT news_entry_id, f1(CAST(123 AS BIGINT)) AS f, ts, ts1 FROM news_records")
    stamp = F.date_format(local_wall_clock(F.unix_seconds("ts1"), "UTC"), "yyyy-MM-dd'T'HH:mm:ss")
    line = F.concat_ws(",", *[F.coalesce(c, F.lit("null")) for c in
                              (F.col("news_entry_id"), F.col("f").cast("string"), F.col("ts").cast("string"), stamp)])
    line = F.replace(F.replace(line, F.lit("\r"), F.lit("\\r")), F.lit("\n"), F.lit("\\n"))  # one row, one line
    path = output or fresh_dir(spark, "udf-text")
    rows.select(line.alias("line")).write.mode("errorifexists").text(path)
    return spark.read.text(path).select(F.col("value").alias("line"))


def udf_join_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """``'impression and click and ts'`` per message, nulls printed as null."""
    rows = _objects(spark, source_dir, ["impression32", "click32", "ts"])
    return rows.select(*POSITION, L.join_values(F.col("impression32"), F.col("click32"), F.col("ts")).alias("out"))


def udf_append_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Entry id followed by the 32-bit wrapped product of impression and click."""
    rows = _objects(spark, source_dir, ["news_entry_id", "impression32", "click32"])
    return rows.select(*POSITION, L.append_product(F.col("news_entry_id"), F.col("impression32"),
                                                   F.col("click32")).alias("out"))


def udf_overloaded(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both forms of one function: the integer count and the string identity."""
    rows = _objects(spark, source_dir, ["news_entry_id", "impression32", "click32"])
    return rows.select(*POSITION,
                       L.overloaded(F.col("news_entry_id"), F.col("impression32"), F.col("click32")).alias("n_args"),
                       L.overloaded(F.col("news_entry_id")).alias("same"))


def udf_arrays_to_string(spark: SparkSession, source_dir: str) -> DataFrame:
    """Slot and tag arrays rendered as ``'[...] and [...]'``."""
    rows = _objects(spark, source_dir, ["slots", "tags"])
    return rows.select(*POSITION, L.arrays_to_string(F.col("slots"), F.col("tags")).alias("out"))


def udf_with_setup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Country prefixed with ``$`` by a function whose setup runs once per task."""
    rows = _objects(spark, source_dir, ["country"])
    return rows.select(*POSITION, dollar_prefix(F.col("country")).alias("out"))


def udaf_over_window(spark: SparkSession, source_dir: str) -> DataFrame:
    """The window-only aggregate over each entry's messages ordered by ts and position."""
    rows = _objects(spark, source_dir, ["news_entry_id", "ts", "click"])
    # The value does not depend on the frame, so a busy entry may be cut into ranges of its order.  Other entries
    # stay whole: over a whole partition Spark evaluates the aggregate once, which costs a Python call each time.
    ranges = in_ranges(rows, ["news_entry_id"], ["ts", *POSITION])
    window = (Window.partitionBy("news_entry_id", "_part").orderBy("ts", *POSITION)
              .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return ranges.select(*POSITION, over_window_one.over(window, "ts", "click").alias("agg"))
