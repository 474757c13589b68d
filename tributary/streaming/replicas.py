"""Copies of all tables of a source database, kept current from one feed of row changes.

A change names its table and carries the row after it as a VARIANT object, so tables with any columns share
the feed: ``log_pos`` orders all changes, ``op`` is r (snapshot read), c, u or d, ``source_table`` and ``row_id`` find the
row, ``columns`` declares the table's other columns (``"country STRING"``) and ``after`` holds their values.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tributary.sinks import files as FS
from tributary.sinks.keyed_buckets import BUCKETS, merge_rows, read_buckets
from tributary.sources.topics import stream_table
from tributary.streaming.runner import run_batches

#: What a copy holds besides the table's own columns.  Deleted rows stay, marked, so that late changes cannot revive them.
_HEAD = "_row_id BIGINT, _log_pos BIGINT, _deleted BOOLEAN"


def row_changes(changes: DataFrame, table: str, key: str, columns: list[str]) -> DataFrame:
    """Changes of one table as rows of the shared feed.

    ``changes`` has ``log_pos``, ``op``, the ``key`` and the named columns as they are after the change.
    """
    types = StructType([changes.schema[c] for c in columns])
    declared = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in types)
    return changes.select("log_pos", "op", F.lit(table).alias("source_table"), F.col(key).cast("bigint").alias("row_id"),
                          F.lit(declared).alias("columns"),
                          F.when(F.col("op") != "d", F.to_variant_object(F.struct(*columns))).alias("after"))


def run_database_replica(spark: SparkSession, feed: str, checkpoint: str, target: str, buckets: int = BUCKETS,
                         available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Apply a feed of row changes to one copy per source table, in ``target``.

    A table gets its copy with its first change.  Changes may come in any order and more than once.  Later changes may
    add columns to a table or widen their types; the newest declaration in a micro-batch counts.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        tables = batch.groupBy("source_table").agg(F.max_by("columns", "log_pos").alias("columns")).collect()
        for table in tables:
            own = StructType.fromDDL(table["columns"])
            value = lambda f: F.try_variant_get("after", f"$['{f.name}']", f.dataType.simpleString()).alias(f.name)
            rows = batch.where(F.col("source_table") == table.source_table).select(
                F.col("row_id").alias("_row_id"), F.col("log_pos").alias("_log_pos"),
                (F.col("op") == "d").alias("_deleted"), *map(value, own))
            merge_rows(rows, f"{target.rstrip('/')}/{quote(table.source_table, safe='')}", "_row_id", "_log_pos", buckets)
            # Written after the rows: readers see a new column once its values are there.
            FS.append_batch(spark.createDataFrame([(table["columns"],)], "columns string").coalesce(1),
                            f"{target.rstrip('/')}/_columns/{quote(table.source_table, safe='')}", batch_id)
        batch.unpersist()

    return run_batches(stream_table(spark, feed, max_files_per_trigger), handle, checkpoint, available_now=available_now)


def replica_tables(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """The current rows of every copied table by its name: ``_row_id`` and the table's own columns."""
    pattern, fs = FS.hadoop_path(spark, f"{target.rstrip('/')}/_columns/*")
    copies = {}
    for found in fs.globStatus(pattern) or []:
        name = found.getPath().getName()
        path = f"{target.rstrip('/')}/_columns/{name}"
        newest = FS.batch_folder(path, FS.next_batch(spark, path) - 1)
        declared = spark.read.parquet(newest).first()["columns"]
        rows = read_buckets(spark, f"{target.rstrip('/')}/{name}", StructType.fromDDL(f"{_HEAD}, {declared}"))
        copies[unquote(name)] = rows.where("NOT _deleted").drop("_log_pos", "_deleted")
    return copies


def replica_fields(spark: SparkSession, target: str) -> DataFrame:
    """All copies in one table: ``source_table, row_id, field, value``, a row for each field, its value as text."""
    empty = spark.createDataFrame([], "source_table string, row_id bigint, field string, value string")

    def fields(name: str, rows: DataFrame) -> DataFrame:
        pairs = [F.struct(F.lit(c).alias("field"), F.col(f"`{c}`").cast("string").alias("value"))
                 for c in rows.columns if c != "_row_id"]
        return rows.select(F.lit(name).alias("source_table"), F.col("_row_id").alias("row_id"), F.inline(F.array(*pairs)))

    return reduce(DataFrame.unionByName, (fields(*copy) for copy in replica_tables(spark, target).items()), empty)
