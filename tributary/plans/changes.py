"""Jobs over the row-change feed of the ``user_country`` source table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators import changelog as C
from tributary.plans import table_path
from tributary.session import job_paths
from tributary.sinks import files as FS
from tributary.sinks.keyed_buckets import bucket
from tributary.sinks.mysql import delete_statement, upsert_statement
from tributary.sources.changes import current_rows, latest_change_per_row, once_per_change
from tributary.sources.topics import read_table, stream_table
from tributary.streaming.jobs import current_counts, run_cdc_country_count_upsert
from tributary.streaming.runner import run_batches


def change_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """The change feed, one row per log position."""
    return once_per_change(read_table(spark, table_path(source_dir, "country_changes")))


def cdc_country_count_upsert_job(spark: SparkSession, source_dir: str, target: str | None = None,
                                 replica: str | None = None, checkpoint: str | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Apply the change stream to table ``(country, cnt)`` and read it back; emptied countries are gone.

    A second run with the same paths goes on where the first one stopped.
    """
    if target and not replica:
        replica = f"{target.rstrip('/')}/_replica"
    paths = job_paths(spark, "country-counts", {"target": target, "replica": replica, "checkpoint": checkpoint})
    run_cdc_country_count_upsert(spark, table_path(source_dir, "country_changes"), paths["checkpoint"], paths["target"],
                                 paths["replica"], max_files_per_trigger=max_files_per_trigger)
    return current_counts(spark, paths["target"])


def cdc_database_change_print_job(spark: SparkSession, source_dir: str, db: str = "newsdb") -> DataFrame:
    """Every change of every table in ``db`` as a text record, ordered by log position."""
    feed = change_feed(spark, source_dir).where(F.col("source_db") == db)
    record = F.to_json(F.struct("log_pos", "op", "before", "after", "source_db", "source_table"),
                       {"ignoreNullFields": "false"})
    return (feed.select("log_pos", "op", "source_db", "source_table", record.alias("line"))
            .orderBy("log_pos"))


def cdc_retract_changelog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Retract stream of the per-country row count: withdraw the old count, add the new one."""
    return C.retract_changelog(change_feed(spark, source_dir))


def cdc_table_replica(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replica of the source table keyed by row id, with the position and time of each row's last change."""
    return current_rows(change_feed(spark, source_dir))


def cdc_country_count_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per country at the end of every hour the feed covers."""
    return C.hourly_counts(change_feed(spark, source_dir))


def cdc_row_history_job(spark: SparkSession, source_dir: str, target: str | None = None, checkpoint: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Every country each source row has held, with the time span, kept up to date as changes arrive.

    A micro-batch adds its changes to a log and writes the history of the rows they touch anew, so
    changes may arrive in any order and more than once.  The newest history of each row counts.  The log is
    kept in buckets of row ids, and only the buckets touched are read again.
    """
    paths = job_paths(spark, "row-history", {"target": target, "checkpoint": checkpoint})
    log, history = f"{paths['target']}/changes", f"{paths['target']}/history"

    def handle(batch: DataFrame, batch_id: int) -> None:
        changes = batch.select("log_pos", "row_id", "op", "after", "commit_ts", bucket("row_id").alias("bucket"))
        FS.append_batch(changes.distinct().repartition("bucket"), log, batch_id, partition_by=["bucket"])
        touched = spark.read.parquet(FS.batch_folder(log, batch_id)).select("row_id", "bucket").distinct()
        buckets = [r.bucket for r in touched.select("bucket").distinct().collect()]
        known = FS.read_batches(spark, log).where(F.col("bucket").isin(buckets)).drop("bucket")
        FS.append_batch(C.row_versions(once_per_change(known.join(touched, "row_id", "left_semi").drop("bucket"))), history, batch_id)

    run_batches(stream_table(spark, table_path(source_dir, "country_changes"), max_files_per_trigger), handle,
                paths["checkpoint"])
    versions = spark.read.parquet(history)
    newest = versions.groupBy("id").agg(F.max("_batch").alias("_batch"))
    return versions.join(newest, ["id", "_batch"], "left_semi").select("id", "version", "country", "valid_from", "valid_to")


def cdc_feed_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Changes that contradict the rows current before them, with the first failed check."""
    return C.integrity_problems(change_feed(spark, source_dir))


def cdc_change_rate_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Changes per commit hour (UTC) and operation, counting each log position once."""
    from tributary.functions.time import floor_timestamp

    return (change_feed(spark, source_dir)
            .groupBy(floor_timestamp("commit_ts", 3600).alias("hour"), "op")
            .agg(F.count(F.lit(1)).alias("changes")))


def mysql_sync_script_job(spark: SparkSession, source_dir: str, after_pos: int | None = None, target: str = "user_country",
                          script: str | None = None) -> DataFrame:
    """One MySQL statement for each source row changed after ``after_pos``, to bring a copy of the table up to date.

    The statements may run in any order and more than once.  ``script`` gets them as text files, each ended by a semicolon.
    """
    feed = change_feed(spark, source_dir).select("row_id", "op", "after", "log_pos", "commit_ts")
    last = latest_change_per_row(feed if after_pos is None else feed.where(F.col("log_pos") > after_pos))
    path = job_paths(spark, "sync-script", {"script": script})["script"]
    statement = F.when(F.col("op") == "d", delete_statement(target, "id", F.col("row_id"))).otherwise(
        upsert_statement(target, "id", F.col("row_id"), {"country": F.col("after.country")}))
    statements = last.select("row_id", statement.alias("statement"))
    statements.select(F.concat("statement", F.lit(";"))).write.mode("errorifexists").text(path)
    return statements
