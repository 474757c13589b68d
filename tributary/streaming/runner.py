"""Running streaming jobs over exported topics.

Jobs read a topic folder as a file stream (a Kafka topic in production; see
:func:`kafka_topic_stream`), keep one row per topic position (:func:`run_topic_batches`), and hand each
micro-batch to a handler inside ``foreachBatch``.  Handlers write with
:func:`tributary.sinks.files.append_batch` or an idempotent JDBC write, so a
batch replayed after a restart changes nothing.  Progress lives in the
checkpoint folder: a restarted job resumes after the last committed batch.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tributary.operators.offsets import joined_runs, offset_runs
from tributary.sinks import files as FS
from tributary.sources.topics import POSITION, spread_rows, stream_table

RUNS_SCHEMA = "topic_partition INT, first_offset BIGINT, last_offset BIGINT"


def topic_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A topic export as a stream, one row per position.

    Deduplication keeps every position seen in the state store (use the RocksDB
    provider for large topics) and never drops a row as late.
    """
    stream = stream_table(spark, path, max_files_per_trigger)
    return stream.dropDuplicates(POSITION)


def kafka_topic_stream(spark: SparkSession, servers: str, topic: str,
                       committed: dict[int, int] | None = None, start: str = "earliest") -> DataFrame:
    """A Kafka topic with the columns of a topic export, starting at committed positions.

    Partitions without a committed position start at ``start``.  Once the
    query has a checkpoint, Spark resumes from the positions stored there.
    """
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic))
    if committed:
        offsets = {topic: {str(p): int(o) for p, o in committed.items()}}
        reader = reader.option("startingOffsets", json.dumps(offsets))
    else:
        reader = reader.option("startingOffsets", start)
    return reader.load().selectExpr(
        "partition AS topic_partition", "offset AS topic_offset", "timestamp AS broker_ts",
        "CAST(key AS STRING) AS msg_key", "CAST(value AS STRING) AS value")


def run_batches(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                available_now: bool = True, processing_time: str | None = None, in_order: bool = False,
                mode: str = "append") -> StreamingQuery:
    """Run ``handler(batch, batch_id)`` for every micro-batch; waits when ``available_now``.

    ``in_order`` is for :func:`tributary.sources.topic_reader.ordered_topic`, which cuts what is available into
    several micro-batches, where the ``availableNow`` trigger would stop after the first.
    """
    writer = stream.writeStream.outputMode(mode).foreachBatch(handler).option("checkpointLocation", checkpoint)
    if available_now and in_order:
        return run_to_end(writer)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def run_to_end(writer: DataStreamWriter) -> StreamingQuery:
    """Run a query over an ordered topic until all that is there has been read, then stop it."""
    query = writer.start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return query


def run_topic_batches(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                      prepare: Callable[[DataFrame], DataFrame] | None = None, **options) -> StreamingQuery:
    """As :func:`run_batches` for a topic; the handler gets every message once, however often it is delivered.

    What was read is remembered as unbroken runs of offsets per topic partition, next to the checkpoint,
    one version per micro-batch.  Offsets have few gaps, so this record stays small however many
    messages pass.  ``prepare`` narrows a batch before copies are dropped; it keeps the position columns.
    """
    seen = f"{checkpoint.rstrip('/')}/positions"

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = (prepare(spread_rows(batch)) if prepare else batch).distinct()
        positions = batch.select(*POSITION)
        known = None
        if batch_id > 0:
            known = spark.read.schema(RUNS_SCHEMA).parquet(FS.batch_folder(seen, batch_id - 1))
            fresh, positions = _outside(fresh, known), _outside(positions, known)
        handler(fresh, batch_id)
        runs = offset_runs(positions, ["topic_partition"]).select("topic_partition", "first_offset", "last_offset")
        FS.append_batch(joined_runs(runs.unionByName(known), ["topic_partition"]) if known is not None else runs, seen, batch_id)

    return run_batches(stream, handle, checkpoint, **options)


def _outside(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """The rows whose position lies in none of the runs."""
    known = runs.select(F.col("topic_partition").alias("_p"), "first_offset", "last_offset")
    inside = (F.col("topic_partition") == F.col("_p")) & F.col("topic_offset").between(F.col("first_offset"), F.col("last_offset"))
    return rows.join(known, inside, "left_anti")


def with_retries(action: Callable[[], None], retries: int = 3) -> None:
    """Run a replay-safe write; after a failure, try again up to ``retries`` times."""
    for left in range(retries, -1, -1):
        try:
            action()
            return
        except Exception:
            if not left:
                raise


def print_batch(batch: DataFrame, label: str | None = None) -> None:
    """Print every row of a micro-batch in order, each line prefixed with ``label>`` when given.

    The rows come to the console one partition at a time.
    """
    shown = batch.select(F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("null"))
                                             for c in batch.columns]).alias("row"))
    for row in shown.toLocalIterator():
        print(f"{label}> {row.row}" if label else row.row)
