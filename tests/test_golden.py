"""Golden values: the three sample records and a late-data case, built by the tests."""

import datetime as dt

from pyspark.sql import functions as F

from tributary.operators import windows as W

SCHEMA = "topic_partition int, topic_offset bigint, broker_ts timestamp, news_entry_id string, event_ms bigint"


def _rows(spark, events):
    """Made-up topic positions for (entry, event ms) pairs, arriving one second apart in list order."""
    start = dt.datetime(2020, 4, 25, 6, 0, 0)
    rows = [(0, i, start + dt.timedelta(seconds=i), key, ms) for i, (key, ms) in enumerate(events)]
    return spark.createDataFrame(rows, SCHEMA)


def test_sample_records_in_shanghai_time(spark):
    used = _rows(spark, [("e1", 1587796685000), ("e1", 1587796686000), ("e2", 1587801554000)])
    got = W.closed_window_counts(used, tz="Asia/Shanghai").select("news_entry_id", "hr", "cnt").collect()
    assert [tuple(r) for r in got] == [("e1", 14, 2)]  # the e2 window is still open at the end
    utc = W.window_counts_all(used).orderBy("window_start_ms").collect()
    assert [(r.news_entry_id, r.cnt) for r in utc] == [("e1", 2), ("e2", 1)]


def test_late_rows_follow_arrival_order(spark):
    seconds = [("a", 1), ("a", 9), ("a", 27), ("b", 2), ("c", 3), ("d", 21), ("z", 60)]
    used = _rows(spark, [(k, s * 1000) for k, s in seconds])
    late = {r.news_entry_id for r in W.late_rows(used).collect()}
    assert late == {"b", "c"}  # both arrive after (a, 27) moved the watermark to 22 s; d's window is open
    counts = {(r.news_entry_id, r.window_start_ms // 1000): r.cnt for r in W.closed_window_counts(used).collect()}
    assert counts == {("a", 0): 2, ("a", 20): 1, ("d", 20): 1}  # z's window [60, 70) stays open


def test_hour_uses_the_given_zone(spark):
    df = spark.range(1).select(F.lit(1587796685).alias("s"))
    from tributary.functions.time import local_hour

    assert df.select(local_hour("s", "UTC"), local_hour("s", "Asia/Shanghai"),
                     local_hour("s", "America/New_York")).first() == (6, 14, 2)
