"""Typing rules of news message fields, on made-up messages that cover the odd cases."""

import pytest

from tributary.sources.catalog import csv_problem, parse_name_age_csv
from tributary.sources.news import parse_news

# Made-up messages for the test.
CASES = [
    ('{"news_entry_id":"nw1","ts":1772409600175,"impression":"12","click":3}',
     dict(is_object=True, news_entry_id="nw1", ts=1772409600175, event_ms=1772409600175, impression=12, click=3)),
    ('{"news_entry_id":123,"ts":"1772409600175"}',
     dict(is_object=True, news_entry_id=None, ts=1772409600175, event_ms=1772409600175)),
    ('{"news_entry_id":" NW1 ","ts":"2026-03-02T05:17:54.940Z"}',
     dict(is_object=True, news_entry_id=" NW1 ", ts=None, event_ms=1772428674940)),
    ('{"news_entry_id":"a","ts":"2026-03-02T05:17:54.940123+02:00"}',
     dict(is_object=True, ts=None, event_ms=1772421474940)),
    ('{"news_entry_id":"a","ts":"2026-03-02T05:17:54"}', dict(is_object=True, ts=None, event_ms=None)),
    ('{"news_entry_id":"a","ts":1.5,"impression":-4,"click":"x"}',
     dict(is_object=True, ts=None, event_ms=None, impression=-4, click=None)),
    ('{"news_entry_id":null,"ts":null,"impression":"-4"}',
     dict(is_object=True, news_entry_id=None, ts=None, impression=None)),
    ('{"ts":99999999999999999999}', dict(is_object=True, ts=None)),
    ('  {"news_entry_id":"sp"}  ', dict(is_object=True, news_entry_id="sp")),
    ('[{"news_entry_id":"nw1","ts":1}]', dict(is_object=False, news_entry_id=None, ts=None)),
    ('"text"', dict(is_object=False)),
    ('{"news_entry_id":"nw1","ts":17', dict(is_object=False, ts=None)),
    ('', dict(is_object=False)),
    ('{"news_entry_id":"nw1"} junk', dict(is_json=False, is_object=False)),
    ('[1] x', dict(is_json=False, is_object=False)),
    (' [1, "a"] ', dict(is_json=True, is_object=False)),
    ('12', dict(is_json=True, is_object=False)),
    ('null', dict(is_json=True, is_object=False)),
    ('{"a":1}', dict(is_json=True, is_object=True)),
    ('nul', dict(is_json=False, is_object=False)),
    (' {"news_entry_id":"nw1"}\n', dict(is_object=True, news_entry_id="nw1")),
    (None, dict(is_object=False, news_entry_id=None)),
    ('{"slots":[1,null,"3"],"tags":["é","🔥hot",null]}', dict(is_object=True, slots=[1, None, 3], tags=["é", "🔥hot", None])),
    ("{'ts':1}", dict(is_json=False, is_object=False, ts=None)),
    ('{"ts":NaN}', dict(is_json=False, is_object=False)),
    ('{"ts":1}{"ts":2}', dict(is_json=False, is_object=False)),
    ('{"ts":1},{"ts":2}', dict(is_json=False, is_object=False)),
    ('{"ts":1} junk}', dict(is_json=False, is_object=False)),
    ('{"ts":1}]', dict(is_json=False, is_object=False)),
    ('{"ts":1,}', dict(is_json=False, is_object=False)),
    ('[1] 5', dict(is_json=False, is_object=False)),
    ('{}', dict(is_json=True, is_object=True, fields=[])),
    ('{"ts":1,"ts":2}', dict(is_object=True, ts=2, fields=["ts"])),
    ('{"ts":1,"b":{"c":1,"c":2},"d":null}', dict(is_object=True, ts=1, fields=["ts", "b"])),
    ('{"ts":"12\\n"}', dict(is_object=True, ts=None, event_ms=None)),
    ('{"impression":2147483648,"click":-2147483648}', dict(impression32=None, click32=-2147483648,
                                                           impression=2147483648)),
]


@pytest.mark.parametrize("value,expected", CASES, ids=[str(i) for i in range(len(CASES))])
def test_news_field_typing(spark, value, expected):
    df = spark.createDataFrame([(value,)], "value string")
    row = parse_news(df, list(expected)).first()
    assert {k: row[k] for k in expected} == expected


def test_name_age_csv(spark):
    # Made-up profile lines for the test.
    lines = ['Ana,30', '"Doe, Jane",41', ' Spaced ,7', 'Émile,', '"Say ""hi""",5', 'Neg,-3',
             'Big,2147483648', 'Space, 30', 'Extra,1,2', 'NoComma 3', '', None, 'Q"x,3', ',9', 'Quoted,"12"', 'Break,12\n',
             '"' + "long " * 4000 + '",8']
    df = spark.createDataFrame([(x,) for x in lines], "value string")
    ok, bad = parse_name_age_csv(df)
    assert sorted((r.name, r.age) for r in ok.collect()) == sorted([
        ("Ana", 30), ("Doe, Jane", 41), (" Spaced ", 7), ("Émile", None), ('Say "hi"', 5), ("Neg", -3),
        ('Q"x', 3), ("", 9), ("Quoted", 12), ("long " * 4000, 8)])
    assert bad.count() == 7
    reasons = [r.reason for r in df.select(csv_problem("value").alias("reason")).collect()]
    assert sum(r is None for r in reasons) == ok.count()


def test_required_fields_fail_the_job(spark):
    from pyspark.errors import PySparkException

    from tributary.sources.news import require_fields

    # Made-up messages for the test: the second lacks ts.
    df = spark.createDataFrame([(0, 1, '{"news_entry_id":"a","ts":1}'), (0, 2, '{"news_entry_id":"b"}')],
                               "topic_partition int, topic_offset bigint, value string")
    parsed = parse_news(df, ["news_entry_id", "ts"])
    assert require_fields(parsed.where("topic_offset = 1"), ["news_entry_id", "ts"]).count() == 1
    with pytest.raises(PySparkException, match="required field ts is missing in message at 0/2"):
        require_fields(parsed, ["news_entry_id", "ts"]).collect()


def test_print_batch_label(spark, capsys):
    from tributary.streaming.runner import print_batch

    print_batch(spark.createDataFrame([("e1", None)], "a string, b int"), "news")
    assert capsys.readouterr().out.strip() == "news> e1,null"


def test_print_batch_prints_every_row(spark, capsys):
    from tributary.streaming.runner import print_batch

    print_batch(spark.range(50).orderBy("id"))
    assert capsys.readouterr().out.split() == [str(i) for i in range(50)]


def test_write_is_retried_three_times():
    from tributary.streaming.runner import with_retries

    calls = []

    def fails_three_times():
        calls.append(1)
        if len(calls) < 4:
            raise OSError

    with_retries(fails_three_times)
    assert len(calls) == 4


def test_text_that_imitates_the_end_mark_is_no_object(spark):
    """Corrupted on purpose: an object followed by what once passed for the end of the text."""
    from tributary.sources.news import parse_news

    df = spark.createDataFrame([('{"x":1},{"_end":1}] junk',), ('{"x":1}',)], "value string")
    assert [(r.is_object, r.is_json) for r in parse_news(df, ["is_object", "is_json"]).collect()] == [(False, False), (True, True)]
