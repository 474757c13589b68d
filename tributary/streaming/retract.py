"""Updating results emitted as retract streams: ``(false, old row)`` then ``(true, new row)``.

Each micro-batch is first aggregated per key with an ordinary ``groupBy``
(combined map-side, so a hot key costs one partial row per task), then
joined with the previous version of a keyed state table.  Keys whose value
changed emit the withdrawal of the old row and the addition of the new one;
the merged state is written as the next version.  State and output are
versioned by batch id, so a replayed batch reads the same input state and
writes the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tributary.operators.changelog import retract_changelog
from tributary.sinks import files as FS
from tributary.sources.changes import signed_images


def _previous_state(spark: SparkSession, state: str, batch_id: int, schema: str) -> DataFrame:
    if batch_id == 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(FS.batch_folder(state, batch_id - 1))


def retract_rows(previous: DataFrame, deltas: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """Merge per-key count deltas into counts; returns (emitted retract rows, new state).

    ``previous`` has ``keys + [cnt]``; ``deltas`` has ``keys + [delta]``.  A key
    seen for the first time is added even when its count is 0; an unchanged
    count emits nothing.
    """
    old = previous.select(*keys, F.col("cnt").alias("_old"))
    on = [F.col(f"o.{k}").eqNullSafe(F.col(f"d.{k}")) for k in keys]
    merged = old.alias("o").join(deltas.alias("d"), on, "full")
    key_cols = [F.coalesce(F.col(f"o.{k}"), F.col(f"d.{k}")).alias(k) for k in keys]
    seen = F.col("o._old").isNotNull() | F.col("d.delta").isNotNull()
    new = merged.select(*key_cols, F.col("o._old").alias("_old"),
                        (F.coalesce(F.col("o._old"), F.lit(0)) + F.coalesce(F.col("d.delta"), F.lit(0)))
                        .cast("bigint").alias("cnt"),
                        F.col("d.delta").isNotNull().alias("_touched")).where(seen)
    changed = F.col("_touched") & (F.col("_old").isNull() | (F.col("_old") != F.col("cnt")))
    rows = F.array(
        F.struct(F.lit(0).alias("_step"), F.lit(False).alias("is_add"), F.col("_old").alias("_v")),
        F.struct(F.lit(1).alias("_step"), F.lit(True).alias("is_add"), F.col("cnt").alias("_v")))
    emitted = (new.where(changed).select(*keys, F.inline(rows))
               .where(F.col("is_add") | F.col("_v").isNotNull())
               .select("is_add", *keys, F.col("_v").alias("cnt")))
    return emitted, new.select(*keys, "cnt")


def run_change_retractions(changes: DataFrame, output: str, state: str, checkpoint: str,
                           column: str = "country", available_now: bool = True) -> StreamingQuery:
    """Retract stream of the per-value row count over a change stream, continuing counts across batches.

    Within a batch, changes apply in log order; counts carried from earlier
    batches start each value's running count.
    """
    state_schema = f"{column} string, cnt bigint"

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        previous = _previous_state(spark, state, batch_id, state_schema)
        emitted = retract_changelog(batch.distinct(), column, initial=previous)
        deltas = (signed_images(batch.distinct(), column)
                  .groupBy(column).agg(F.sum("weight").cast("bigint").alias("delta")))
        _, merged = retract_rows(previous, deltas, [column])
        FS.append_batch(merged, state, batch_id)
        FS.append_batch(emitted, output, batch_id)

    writer = changes.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="60 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query

