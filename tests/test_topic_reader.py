"""Streams in arrival order: any number of micro-batches and restarts give the rows of one pass."""

import datetime as dt

import pytest

from compare import assert_same_rows
from tributary.plans import expected_sql as R
from tributary.plans import news_windows as NW
from tributary.sources import topic_reader
from tributary.sources.topic_reader import TopicReader

JOBS = [(NW.timestamp_window_counts_job, R.TIMESTAMP_WINDOW_COUNTS_SQL), (NW.arrival_window_counts_job, R.ARRIVAL_WINDOW_COUNTS_SQL),
        (NW.running_impression_count, R.RUNNING_IMPRESSION_COUNT_SQL)]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j[0].__name__ for j in JOBS])
def test_restarted_stream_equals_one_pass(spark, sf_small, tmp_path, job, sql):
    """The topic grows between two runs; each run reads it in several micro-batches."""
    rows = spark.read.parquet(f"{sf_small}/news_topic.parquet")
    half = dt.datetime(2026, 3, 3)
    for part in (rows.where(rows.broker_ts < half), rows.where(rows.broker_ts >= half)):
        part.coalesce(1).write.mode("append").parquet(str(tmp_path / "news_topic.parquet"))
        result = job(spark, str(tmp_path), target=str(tmp_path / "target"), messages_per_batch=500)
    assert_same_rows(result, sql, sf_small)


def test_reader_keeps_next_offsets(spark, tmp_path):
    """Made-up messages: two topic partitions that arrive side by side, some delivered twice."""
    start, path = dt.datetime(2026, 3, 2), str(tmp_path / "topic")
    rows = [(p, 100 * p + i, start + dt.timedelta(seconds=i), "x") for p in (0, 1) for i in range(40)]
    schema = "topic_partition int, topic_offset bigint, broker_ts timestamp, value string"
    spark.createDataFrame(rows + rows[5:9], schema).coalesce(1).write.parquet(path)
    reader, at, seen = TopicReader({"path": path, "messagesPerBatch": "20"}), None, []
    while (end := reader.latestOffset()) != at:
        begin, at = at or reader.initialOffset(), end
        for part in reader.partitions(begin, end):
            batch = [r for b in reader.read(part) for r in b.to_pylist()]
            assert all(r["broker_ts"].replace(tzinfo=None) < start + dt.timedelta(microseconds=end["until"] - 1772409600000000) for r in batch)
            seen += [(r["topic_partition"], r["topic_offset"]) for r in batch]
    assert at["next"] == {"0": 40, "1": 140}
    assert sorted(seen) == sorted((r[0], r[1]) for r in rows)
    again = TopicReader({"path": path})
    again.partitions(begin, at)  # what Spark asks for after a restart
    assert again.latestOffset() == at


@pytest.mark.parametrize("job,sql", JOBS[1:], ids=[j[0].__name__ for j in JOBS[1:]])
def test_counts_run_with_sparks_default_state_store(spark, sf_small, tmp_path, job, sql):
    setting = "spark.sql.streaming.stateStore.providerClass"
    chosen = spark.conf.get(setting)
    spark.conf.set(setting, "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider")
    try:
        assert_same_rows(job(spark, sf_small, messages_per_batch=500), sql, sf_small)
    finally:
        spark.conf.set(setting, chosen)


def _long_topic(spark, path, rows):
    start = dt.datetime(2026, 3, 2)
    messages = spark.range(rows).selectExpr("cast(id % 2 as int) AS topic_partition", "id div 2 AS topic_offset",
                                            f"timestamp '{start}' + make_interval(0, 0, 0, 0, 0, 0, id) AS broker_ts", "'x' AS value")
    messages.coalesce(1).sortWithinPartitions("topic_partition", "topic_offset").write.parquet(path)


def test_long_topics_are_read_in_few_batches(spark, tmp_path, monkeypatch):
    """Every micro-batch opens most row groups again, so their number must not grow with the topic."""
    monkeypatch.setattr(topic_reader, "BATCH_MESSAGES", 50)
    _long_topic(spark, str(tmp_path / "topic"), 4000)
    reader, ends = TopicReader({"path": str(tmp_path / "topic")}), []
    while not ends or ends[-1] != reader.at:
        ends.append(reader.at)
        reader.latestOffset()
    assert 2 < len(ends) <= 6
    assert ends[-1]["next"] == {"0": 2000, "1": 2000}


def test_row_groups_are_read_by_few_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(topic_reader, "TASK_OFFSETS", 10)
    monkeypatch.setattr(topic_reader, "READ_ROWS", 100)
    _long_topic(spark, str(tmp_path / "topic"), 4000)
    reader = TopicReader({"path": str(tmp_path / "topic"), "messagesPerBatch": "10000"})
    slices = reader.partitions(reader.initialOffset(), reader.latestOffset())
    assert len(slices) == 2
    sizes = [batch.num_rows for part in slices for batch in reader.read(part)]
    assert sum(sizes) == 4000 and max(sizes) <= 100
