"""Queries whose result is not one exact SQL answer: checked against brute force, round trips and bounds."""

import json
import math

from compare import duckdb_rows
from tributary.plans import changes as CH
from tributary.plans import functions as FN
from tributary.plans import news_metrics as NM
from tributary.plans import expected_sql as R

_HOUR = "make_timestamp(epoch_us(broker_ts) - epoch_us(broker_ts) % 3600000000)"


def test_delay_percentiles_within_rank_bounds(spark, sf_mid):
    got = {r.hour: r for r in NM.arrival_delay_quantiles(spark, sf_mid).collect()}
    sql = ("WITH " + R.NEWS_PARSED + f"""
    SELECT {_HOUR} AS hour, list(epoch_us(broker_ts) // 1000 - event_ms ORDER BY epoch_us(broker_ts) // 1000 - event_ms)
    FROM parsed WHERE is_object AND event_ms IS NOT NULL GROUP BY 1""")
    _, rows = duckdb_rows(sql, sf_mid)
    assert len(rows) == len(got)
    for hour, delays in rows:
        r = got[hour]
        n = len(delays)
        assert (r.n, r.min_delay, r.max_delay) == (n, delays[0], delays[-1])
        for q, value in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            ranks = [i + 1 for i, d in enumerate(delays) if d == value]
            assert ranks and min(abs(k - q * n) for k in ranks) <= max(1.0, n / 100), (hour, q)


def test_distinct_estimates_within_five_percent(spark, sf_mid):
    got = {(r.hour, r.country): r.approx_entries for r in NM.approx_distinct_entries_hourly(spark, sf_mid).collect()}
    sql = ("WITH " + R.NEWS_PARSED + """
    SELECT make_timestamp((ts - ((ts % 3600000) + 3600000) % 3600000) * 1000) AS hour, country,
           count(DISTINCT news_entry_id)
    FROM parsed WHERE is_object AND news_entry_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2""")
    _, rows = duckdb_rows(sql, sf_mid)
    assert len(rows) == len(got)
    for hour, country, exact in rows:
        assert abs(got[(hour, country)] - exact) <= 0.05 * exact


def _java_hash(s, factor=10):
    h = 0
    data = s.encode("utf-16-be")
    for i in range(0, len(data), 2):
        h = (31 * h + int.from_bytes(data[i:i + 2], "big")) & 0xFFFFFFFF
    h = h - (1 << 32) if h >= 1 << 31 else h
    x = (h * factor) & 0xFFFFFFFF
    return x - (1 << 32) if x >= 1 << 31 else x


def test_hash_job_matches_brute_force(spark, odd_dir):
    rows = FN.udf_hash_code_job(spark, odd_dir).collect()
    _, expected = duckdb_rows("WITH " + R.NEWS_PARSED + " SELECT count(*) FROM parsed WHERE is_object AND ts IS NOT NULL",
                              odd_dir)
    assert len(rows) == expected[0][0]
    for r in rows:
        assert r.hash == (None if r.news_entry_id is None else _java_hash(r.news_entry_id))
        assert r.ts1.timestamp() == math.floor(r.ts / 1000)


def _render(values):
    if values is None:
        return "null"
    return "[" + ", ".join("null" if v is None else str(v) for v in values) + "]"


def test_arrays_job_matches_python_rendering(spark, odd_dir):
    got = {(r.topic_partition, r.topic_offset): r.out for r in FN.udf_arrays_to_string(spark, odd_dir).collect()}
    _, rows = duckdb_rows("WITH " + R.NEWS_PARSED + " SELECT topic_partition, topic_offset, value FROM parsed "
                          "WHERE is_object", odd_dir)
    assert len(rows) == len(got)
    for p, o, value in rows:
        doc = json.loads(value)
        slots, tags = doc.get("slots"), doc.get("tags")
        slots = slots if isinstance(slots, list) else None
        tags = tags if isinstance(tags, list) else None
        assert got[(p, o)] == _render(slots) + " and " + _render(tags)


def test_change_print_lines_round_trip(spark, odd_dir):
    printed = CH.cdc_database_change_print_job(spark, odd_dir).collect()
    assert [r.log_pos for r in printed] == sorted(r.log_pos for r in printed)
    assert len({r.line for r in printed}) == len(printed)
    _, feed = duckdb_rows("SELECT DISTINCT log_pos, op, before, after, source_db, source_table FROM country_changes "
                          "WHERE source_db = 'newsdb'", odd_dir)
    assert len(feed) == len(printed)
    by_pos = {r[0]: r for r in feed}
    for r in printed:
        record = json.loads(r.line)
        log_pos, op, before, after, db, table = by_pos[r.log_pos]
        assert (record["op"], record["source_db"], record["source_table"]) == (op, db, table) == (r.op, r.source_db,
                                                                                                 r.source_table)
        assert record["before"] == before and record["after"] == after
