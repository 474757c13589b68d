"""Messages with far-off times, offsets with gaps, and batches replayed after a crash."""

import datetime as dt
import json
import os
import tempfile

import pytest
from tributary.plans import enrichment as EN
from tributary.plans import loads as LD
from tributary.sinks import files as FS
from tributary.sources.topics import from_committed_positions

TOPIC = "topic_partition int, topic_offset bigint, broker_ts timestamp, msg_key string, value string"
ARRIVAL = dt.datetime(2026, 3, 2, 0, 0, 1)
NANOSECONDS = 1772409600000000000  # a time in nanoseconds, where milliseconds are expected


@pytest.fixture(scope="module")
def far_dir(spark):
    """A topic made up for the test: ordinary messages, one with a far-off time, one that spans two lines."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    values = [json.dumps({"news_entry_id": f"e{i}", "ts": 1772409600000 + i * 20000}) for i in range(4)]
    values.insert(1, json.dumps({"news_entry_id": "far", "ts": NANOSECONDS}))
    values.append('{"news_entry_id":"two\\nlines",\n"ts":1772409600000}')
    rows = [(0, i, ARRIVAL + dt.timedelta(seconds=i), None, v) for i, v in enumerate(values)]
    spark.createDataFrame(rows, TOPIC).coalesce(1).write.parquet(os.path.join(folder, "news_topic.parquet"))
    return folder


def test_unfinished_batch_is_replayed_without_doubling(spark):
    table = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t"
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "id string, ts bigint")
    # What a crash in the middle of a write may leave: files, but no marker.
    rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(FS.batch_folder(table, 0))
    assert not FS.is_committed(spark, FS.batch_folder(table, 0))
    FS.append_batch(rows, table, 0)
    FS.append_batch(rows, table, 0)
    assert spark.read.parquet(table).count() == 2


def test_committed_positions_reach_the_scan(spark, far_dir):
    topic = spark.read.parquet(os.path.join(far_dir, "news_topic.parquet"))
    wanted = from_committed_positions(topic, {0: 3, 7: 1})
    assert [r.topic_offset for r in wanted.orderBy("topic_offset").collect()] == [3, 4, 5]
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        plan = wanted.select("*")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "GreaterThanOrEqual(topic_offset,3)" in plan.split("PushedFilters:")[1]


def test_whole_sums(spark):
    from tributary.functions.numbers import whole_sum

    for numbers in ([2**63 - 1, -5, 4], [-2**63, 2**63 - 1, 7], [-2**63, 0], [None, 3], [2**63 - 1, 2**63 - 1, -2**63 + 1], [-2**63, -1]):
        exact = sum(n or 0 for n in numbers)
        got = spark.createDataFrame([(n,) for n in numbers], "n bigint").agg(whole_sum("n")).first()[0]
        assert got == (exact if -2**63 <= exact < 2**63 else None)


def test_a_later_replay_recovers_what_a_new_rule_matches(spark, tmp_path):
    dead = spark.createDataFrame([(0, 1, "a"), (0, 2, "b"), (0, 3, None)], "topic_partition int, topic_offset bigint, news_entry_id string")
    rule = lambda key: (key, "v", 1, ARRIVAL)
    kind = "rule_key string, rule_value string, version bigint, updated_at timestamp"
    tables = str(tmp_path / "recovered"), str(tmp_path / "unmatched")
    for rules, matched in (([rule("a")], {1}), ([rule("a"), rule("b")], {1, 2}), ([rule("b")], {1, 2})):
        got = EN.replay_dead_letters(dead, spark.createDataFrame(rules, kind), *tables).collect()
        assert len(got) == 3 and {r.topic_offset for r in got if r.recovered} == matched


def test_compact_json_writes_characters(spark):
    lines = {r'{"a" : "\u00e9\/\ud83d\ude00", "b":[1.50 , "\"\\u00e9\n"]}': '{"a":"é/😀","b":[1.50,"\\"\\\\u00e9\\n"]}',
             r'{"half":"\ud83d"}': r'{"half":"\ud83d"}', '{"é": " "}': '{"é":" "}'}
    df = spark.createDataFrame([(line,) for line in lines], "v string")
    assert {r.v: r.c for r in df.select("v", LD.compact_json(df.v).alias("c")).collect()} == lines
