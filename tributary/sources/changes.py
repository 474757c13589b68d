"""Row-change feeds of a source table.

A feed row carries ``log_pos`` (orders all changes), ``op`` (``r`` snapshot
read, ``c`` insert, ``u`` update, ``d`` delete), ``row_id``, the ``before`` and
``after`` row images, ``source_db``, ``source_table`` and ``commit_ts``.
Deliveries can repeat: rows with equal ``log_pos`` are copies and count once,
and file order is arrival order, so every consumer orders by ``log_pos``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def once_per_change(changes: DataFrame) -> DataFrame:
    """One row per log position (repeated deliveries are identical rows)."""
    return changes.distinct()


def signed_images(changes: DataFrame, column: str = "country") -> DataFrame:
    """Each change as signed row images: ``+after`` for r and c, ``-before`` then ``+after`` for u, ``-before`` for d.

    Returns the change columns plus ``image_no`` (0 or 1, order inside the
    change), ``weight`` (+1 or -1) and ``column`` (the image's value).
    """
    before = F.struct(F.lit(0).alias("image_no"), F.lit(-1).alias("weight"),
                      F.col("before")[column].alias(column))
    after_first = F.struct(F.lit(0).alias("image_no"), F.lit(1).alias("weight"),
                           F.col("after")[column].alias(column))
    after_second = F.struct(F.lit(1).alias("image_no"), F.lit(1).alias("weight"),
                            F.col("after")[column].alias(column))
    # An unknown op yields no image (inline of null emits no rows).
    images = (F.when(F.col("op").isin("r", "c"), F.array(after_first))
              .when(F.col("op") == "u", F.array(before, after_second))
              .when(F.col("op") == "d", F.array(before)))
    return changes.select(*changes.columns, F.inline(images))


def latest_change_per_row(changes: DataFrame) -> DataFrame:
    """The last change of every row id in log order (a partial aggregate, so hot ids stay spread)."""
    last = F.max_by(F.struct("op", "after", "log_pos", "commit_ts"), "log_pos")
    return changes.groupBy("row_id").agg(last.alias("_last")).select("row_id", "_last.*")


def current_rows(changes: DataFrame) -> DataFrame:
    """The source table after the last change: ``id, country, last_log_pos, last_commit_ts``."""
    last = latest_change_per_row(changes)
    return last.where(F.col("op") != "d").select(
        F.col("row_id").alias("id"), F.col("after.country").alias("country"),
        F.col("log_pos").alias("last_log_pos"), F.col("commit_ts").alias("last_commit_ts"))


#: Schema of a JSON change envelope: operation, row images, source position and commit time.
ENVELOPE_SCHEMA = ("op STRING, before STRUCT<id: BIGINT, country: STRING>, after STRUCT<id: BIGINT, country: STRING>, "
                   "source STRUCT<db: STRING, table: STRING, pos: BIGINT>, ts_ms BIGINT")


def changes_from_envelopes(messages: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """Change records from a topic of JSON envelopes, in the columns of the change feed.

    ``value`` holds ``{"op", "before", "after", "source": {"db", "table", "pos"}, "ts_ms"}``;
    ``key`` holds the row id.  Unparsable envelopes yield null columns and
    should be quarantined by the caller.
    """
    env = F.from_json(F.col(value), ENVELOPE_SCHEMA)
    return messages.select(
        env["source"]["pos"].alias("log_pos"), env["op"].alias("op"),
        F.col(key).cast("bigint").alias("row_id"), env["before"].alias("before"), env["after"].alias("after"),
        env["source"]["db"].alias("source_db"), env["source"]["table"].alias("source_table"),
        F.timestamp_millis(env["ts_ms"]).alias("commit_ts"))


def changes_to_envelopes(changes: DataFrame) -> DataFrame:
    """The inverse of :func:`changes_from_envelopes`: ``key, value`` messages for a change topic."""
    envelope = F.struct(
        "op", "before", "after",
        F.struct(F.col("source_db").alias("db"), F.col("source_table").alias("table"),
                 F.col("log_pos").alias("pos")).alias("source"),
        F.unix_millis("commit_ts").alias("ts_ms"))
    return changes.select(F.col("row_id").cast("string").alias("key"),
                          F.to_json(envelope, {"ignoreNullFields": "false"}).alias("value"))


def snapshot_changes(spark, url: str, table: str, key: str, lower: int, upper: int, partitions: int,
                     properties: dict[str, str], snapshot_pos: int, db: str) -> DataFrame:
    """A source table read over JDBC in ``partitions`` key ranges, as ``r`` (snapshot read) changes.

    Every executor reads its own key range; the rows become the snapshot that
    starts a change feed at ``snapshot_pos``.
    """
    rows = spark.read.jdbc(url, table, column=key, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties)
    return rows.select(
        F.lit(snapshot_pos).cast("bigint").alias("log_pos"), F.lit("r").alias("op"),
        F.col(key).cast("bigint").alias("row_id"),
        F.lit(None).cast("struct<id:bigint,country:string>").alias("before"),
        F.struct(F.col(key).cast("bigint").alias("id"), F.col("country").cast("string").alias("country")).alias("after"),
        F.lit(db).alias("source_db"), F.lit(table).alias("source_table"), F.current_timestamp().alias("commit_ts"))
