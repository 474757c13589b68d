"""Counts kept by Spark's streaming aggregation, with every change shown as a withdrawal and an addition.

A micro-batch is first summed to one row per key and window.  The state holds the count of each together with
what the latest micro-batch added, from which follows the count that stood before.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tributary.sinks import files as FS
from tributary.streaming.runner import print_batch, run_batches

#: Rows that a task collects before it sums them.
_SUM_ROWS = 200_000


def _sum_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per key and window of a task; it holds the sums and about as many rows that wait for theirs."""
    parts, waiting, most, schema = [], 0, _SUM_ROWS, None

    def summed() -> list[pa.RecordBatch]:
        table = pa.Table.from_batches(parts).group_by(["key", "window"]).aggregate([("added", "sum")])
        return table.rename_columns(schema.names).cast(schema).to_batches(max_chunksize=10_000)

    for batch in batches:
        schema = batch.schema
        parts.append(batch)
        waiting += batch.num_rows
        if waiting > most:
            parts = summed()
            waiting = sum(part.num_rows for part in parts)
            most = max(_SUM_ROWS, 2 * waiting)
    if parts:
        yield from summed()


def retracting_counts(rows: DataFrame, windows: bool = True) -> DataFrame:
    """A stream of ``is_add, key, window, cnt``: what each micro-batch changes in the counts of a key's windows.

    ``rows`` is a stream of ``key`` (text or null), ``window`` (the second it starts at) and ``added``.  Windows must not
    go back from one micro-batch to the next, so only the latest ones stay in the state; without ``windows``, ``window``
    is a constant and every key stays.  A count is added on its first row, even if it is 0, and shown again only when it changes.
    """
    kinds = "key string, window bigint, added bigint"
    parts = rows.select("key", F.col("window").cast("bigint").alias("window"), F.col("added").cast("bigint").alias("added"))
    once = parts.mapInArrow(_sum_parts, kinds).repartition("key", "window").mapInArrow(_sum_parts, kinds)
    once = once.select("key", F.timestamp_seconds("window").alias("start"), "added", F.current_timestamp().alias("batch"))
    if windows:
        once = once.withWatermark("start", "1 second")
    counts = once.groupBy("key", "start").agg(F.sum("added").alias("cnt"), F.max_by("added", "batch").alias("new"),
                                              F.count(F.lit(1)).alias("batches"))
    changes = F.array(F.when(F.col("batches") > 1, F.struct(F.lit(False).alias("is_add"), (F.col("cnt") - F.col("new")).alias("cnt"))),
                      F.struct(F.lit(True).alias("is_add"), F.col("cnt")))
    changed = (F.col("batches") == 1) | (F.col("new") != 0)
    return (counts.where(changed).select("key", F.unix_seconds("start").alias("window"), F.explode(changes).alias("_c"))
            .where(F.col("_c").isNotNull()).select("_c.is_add", "key", "window", "_c.cnt"))


def run_retracting_counts(rows: DataFrame, checkpoint: str, output: str, console: bool = False,
                          available_now: bool = True, windows: bool = True) -> StreamingQuery:
    """Append what :func:`retracting_counts` emits to ``output``, and print it if ``console`` is set."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        FS.append_batch(batch, output, batch_id)
        if console:
            print_batch(spark.read.parquet(FS.batch_folder(output, batch_id)).orderBy("window", "key", "is_add"), label="counts")

    spark = rows.sparkSession
    return run_batches(retracting_counts(rows, windows), handle, checkpoint, available_now, in_order=True, mode="update")


def standing_counts(spark: SparkSession, output: str) -> DataFrame:
    """``key, window, cnt``: the counts that were added last and not withdrawn since."""
    return (spark.read.parquet(output).where("is_add").groupBy("key", "window")
            .agg(F.max_by("cnt", "_batch").alias("cnt")))
