"""Lookups that wait for later rules, and releases counted in runs of offsets.  All messages are made up."""

import time
from datetime import datetime, timezone

import numpy as np

from tributary.sinks import files as FS
from tributary.streaming import buffering, lookup


def test_a_rule_published_between_two_attempts_is_found(spark, tmp_path):
    topic, rules, work = (str(tmp_path / n) for n in ("topic", "rules", "work"))
    now = lambda: datetime.now(timezone.utc)
    publish = lambda key: spark.createDataFrame(
        [(key, f"about {key}", 1, now())], "rule_key string, rule_value string, version long, updated_at timestamp") \
        .coalesce(1).write.mode("append").parquet(rules)
    publish("early")
    spark.createDataFrame([(0, i, now(), f'{{"news_entry_id": "{key}"}}') for i, key in enumerate(["early", "late", "never"])],
                          "topic_partition int, topic_offset long, broker_ts timestamp, value string").coalesce(1).write.parquet(topic)
    query, paths = lookup.start_rule_lookup(spark, topic, rules, work, max_retries=1, retry_delay_seconds=25)

    def rows_in(table):
        folder, fs = FS.hadoop_path(spark, f"{paths[table]}/_batch=*/_SUCCESS")
        return spark.read.parquet(paths[table]).count() if fs.globStatus(folder) else 0

    def wait_for(table):
        for _ in range(240):
            if query.exception() is not None:
                raise query.exception()
            if rows_in(table):
                return
            time.sleep(0.5)
        raise AssertionError(f"nothing in {table}")

    try:
        wait_for("retries")
        assert rows_in("dead") == 0
        publish("late")
        wait_for("dead")
    finally:
        query.stop()
    got = {r.topic_offset: (r.status, r.rule_value, r.attempts) for r in lookup.lookup_outcome(spark, paths).collect()}
    assert got == {0: ("hit", "about early", 1), 1: ("hit", "about late", 2), 2: ("dead", None, None)}


def test_runs_are_cut_where_a_group_is_complete():
    rng = np.random.default_rng(4)
    for threshold in (1, 3, 10, 1000):
        offsets = np.flatnonzero(rng.random(500) < 0.8)
        opens = np.append(True, np.diff(offsets) > 1)
        ends = np.append(opens[1:], True)
        shuffled = rng.permutation(opens.sum())
        first, last, group = buffering.cut_runs(offsets[opens][shuffled], offsets[ends][shuffled], threshold)
        got = [(o, g) for a, b, g in zip(first, last, group) for o in range(a, b + 1)]
        assert got == [(o, i // threshold) for i, o in enumerate(offsets)]
