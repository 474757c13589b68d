"""Shared folders and input spreading."""

import os

from tributary.session import checkpoint_root, fresh_dir
from tributary.sources.topics import INPUT_PARTITIONS, read_table


def test_fresh_dirs_are_new_and_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    first, second = fresh_dir(spark, "job"), fresh_dir(spark, "job")
    assert first != second
    assert first.startswith(root + "/") and second.startswith(root + "/")
    assert spark.sparkContext.getCheckpointDir() is not None


def test_topics_are_dealt_to_the_partitions_the_session_names(spark, sf_small):
    path = os.path.join(sf_small, "news_topic.parquet")
    assert read_table(spark, path, spread=True).rdd.getNumPartitions() == read_table(spark, path).rdd.getNumPartitions()
    spark.conf.set(INPUT_PARTITIONS, "7")
    try:
        spread = read_table(spark, path, spread=True)
        assert spread.rdd.getNumPartitions() == 7
        assert spread.count() == read_table(spark, path).count()
    finally:
        spark.conf.unset(INPUT_PARTITIONS)
