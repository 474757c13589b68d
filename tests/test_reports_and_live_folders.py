"""Live folders through crashes and repeats, user aggregates, topic partitions and MySQL text."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tributary.functions.aggregates import UserAggregate, aggregate_groups, aggregate_so_far
from tributary.functions.hashes import murmur2
from tributary.plans import reports as RP
from tributary.sinks.mysql import quoted


def total():
    """A sum, to be held against the built-in one; a local class travels to the tasks by value."""
    class Total(UserAggregate):
        def create(self):
            return 0

        def accumulate(self, state, value):
            return state + int(value or 0)

        def merge(self, state, later):
            return state + later

        def finish(self, state):
            return state

    return Total()


def test_user_aggregate_equals_the_built_in_sum(spark):
    """One made-up key holds most rows, so it crosses several ranges."""
    rows = spark.range(6000).select(F.when(F.col("id") % 10 == 0, F.col("id") % 7).otherwise(-1).alias("key"),
                                    F.xxhash64("id").alias("turn"), (F.col("id") % 97).alias("n"))
    got = aggregate_so_far(rows, "key", ["turn"], total(), ["n"], "total bigint")
    expected = rows.withColumn("total", F.expr("sum(n) OVER (PARTITION BY key ORDER BY turn)"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
    groups = aggregate_groups(rows, ["key"], total(), ["n"], "total bigint")
    assert sorted(map(tuple, groups.collect())) == sorted(map(tuple, rows.groupBy("key").agg(F.sum("n")).collect()))


def test_topic_partitions_follow_keys_and_arrival(spark, sf_small):
    assert murmur2(pa.array(["foobar"]))[0] == -790332482
    assert murmur2(pa.array([""]))[0] % 2**31 % 24 == 9
    placed = RP.topic_repartition_job(spark, sf_small)
    topic = (spark.read.parquet(f"{sf_small}/news_topic.parquet")
             .select("topic_partition", "topic_offset", "broker_ts", "msg_key").distinct())
    rows = placed.join(topic, ["topic_partition", "topic_offset"]).collect()
    assert len(rows) == placed.count() == topic.count()
    taken, of_key = {}, {}
    for r in sorted(rows, key=lambda r: (r.broker_ts, r.topic_partition, r.topic_offset)):
        assert r.new_offset == taken.get(r.new_partition, 0)
        taken[r.new_partition] = r.new_offset + 1
        by_place = (r.topic_partition + r.topic_offset) % 24
        assert r.new_partition == (by_place if r.msg_key is None else of_key.setdefault(r.msg_key, r.new_partition))


def test_mysql_strings(spark):
    texts = {"ng": "'ng'", "it's": r"'it\'s'", "a\\b\n\r": r"'a\\b\n\r'", None: "NULL"}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r.t: r.q for r in df.select("t", quoted(df.t).alias("q")).collect()} == texts
