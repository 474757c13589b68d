"""Jobs stopped and started again: nothing is lost, nothing counts twice, what they remember stays small."""

import pytest
from pyspark.sql import functions as F
from tributary.sinks import files as FS
from tributary.streaming.runner import run_topic_batches
from tributary.sources.topics import stream_table


def test_read_positions_stay_one_run(spark, tmp_path):
    """Six batches of made-up messages, each repeating the last message of the one before."""
    topic, checkpoint, seen = str(tmp_path / "topic"), str(tmp_path / "checkpoint"), []
    for n in range(6):
        (spark.range(n * 10 - (n > 0), n * 10 + 10).select(F.lit(0).alias("topic_partition"), F.col("id").alias("topic_offset"))
         .coalesce(1).write.mode("append").parquet(topic))
        run_topic_batches(stream_table(spark, topic), lambda batch, _: seen.extend(r.topic_offset for r in batch.collect()),
                          checkpoint)
    assert sorted(seen) == list(range(60))
    runs = spark.read.parquet(FS.batch_folder(f"{checkpoint}/positions", 5)).collect()
    assert [tuple(r) for r in runs] == [(0, 0, 59)]
