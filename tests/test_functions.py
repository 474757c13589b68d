"""Function library vectors, registration, per-task setup and the window-only aggregate."""

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tributary.functions import library as L
from tributary.functions.registry import (DollarPrefix, dollar_prefix, over_window_one, register_by_name,
                                          register_instance)
from tributary.plans import functions as FN


def test_hash_code_vectors(spark):
    register_instance(spark, "hashCode", L.hash_code(10))
    words = ["e1", "e2", "", "purchase", "中文", "\U0001F600", None]
    df = spark.createDataFrame([(w,) for w in words], "s string")
    got = [r[0] for r in df.selectExpr("hashCode(s)").collect()]
    assert got == [31800, 31810, 0, 253374986, 6463940, 17728990, None]


def test_hash_code_matches_java_string_hash(spark):
    def java_hash(s):
        h = 0
        data = s.encode("utf-16-be")
        for i in range(0, len(data), 2):
            h = (31 * h + int.from_bytes(data[i:i + 2], "big")) & 0xFFFFFFFF
        h = h - (1 << 32) if h >= 1 << 31 else h
        x = (h * 7) & 0xFFFFFFFF
        return x - (1 << 32) if x >= 1 << 31 else x

    register_instance(spark, "hash7", L.hash_code(7))
    words = ["nw0000007", " NW0000007 ", "économie", "🔥hot", "a" * 300]
    df = spark.createDataFrame([(w,) for w in words], "s string")
    assert [r[0] for r in df.selectExpr("hash7(s)").collect()] == [java_hash(w) for w in words]


def test_register_by_name_adds_one(spark):
    register_by_name(spark, "f1", "tributary.functions.library.increment")
    assert spark.sql("SELECT f1(CAST(123 AS BIGINT))").collect()[0][0] == 124
    with pytest.raises(TypeError):
        register_by_name(spark, "f2", "tributary.functions.library.wrap32")


def test_append_product_vectors(spark):
    df = spark.createDataFrame([("s",)], "s string")
    cases = [((2, 3, 4), "s24"), ((), "s1"), ((65536, 65536), "s0"), ((2147483647, 2), "s-2"), ((None, 2), None)]
    for factors, expected in cases:
        cols = [F.lit(x).cast("int") for x in factors]
        assert df.select(L.append_product(F.col("s"), *cols)).collect()[0][0] == expected
    assert df.select(L.append_product(F.lit(None).cast("string"), F.lit(3))).collect()[0][0] == "null3"


def test_join_overloaded_and_arrays(spark):
    df = spark.createDataFrame([(1, 2, 3), (None, 2, 3)], "a int, b int, c bigint")
    assert [r[0] for r in df.select(L.join_values(F.col("a"), F.col("b"), F.col("c"))).collect()] == [
        "1 and 2 and 3", "null and 2 and 3"]
    one = spark.range(1)
    assert one.select(L.overloaded(F.lit("a"), F.lit(1), F.lit(2), F.lit(3))).collect()[0][0] == 3
    assert one.select(L.overloaded(F.lit("a"))).collect()[0][0] == "a"
    arrays = spark.createDataFrame([([1, None, 3], ["a", "b"]), (None, [])], "x array<int>, y array<string>")
    assert [r[0] for r in arrays.select(L.arrays_to_string(F.col("x"), F.col("y"))).collect()] == [
        "[1, null, 3] and [a, b]", "null and []"]


def test_setup_runs_before_rows(spark):
    with pytest.raises(RuntimeError):
        DollarPrefix().eval(pd.Series(["a"]))
    df = spark.createDataFrame([("a",), (None,)], "c string").repartition(2)
    assert sorted(r[0] for r in df.select(dollar_prefix("c")).collect()) == ["$a", "$null"]


def test_window_only_aggregate(spark):
    with pytest.raises(TypeError):
        over_window_one(F.col("x"))
    df = spark.createDataFrame([("k", 1, 5), ("k", 2, 6), ("j", 3, None)], "k string, ts bigint, click bigint")
    w = Window.partitionBy("k").orderBy("ts").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    assert [r[0] for r in df.select(over_window_one.over(w, "ts", "click")).collect()] == [1, 1, 1]


def test_window_only_aggregate_gets_whole_entries(spark, sf_small, monkeypatch):
    """Only entries that cross a border between ranges are cut; the others are one call each."""
    class Counting:
        def over(self, window, *columns):
            return F.count(F.lit(1)).over(window)

    monkeypatch.setattr(FN, "over_window_one", Counting())
    sizes = [r.agg for r in FN.udaf_over_window(spark, sf_small).collect()]
    calls = round(sum(1 / size for size in sizes))
    entries = FN._objects(spark, sf_small, ["news_entry_id"]).select("news_entry_id").distinct().count()
    assert calls <= entries + int(spark.conf.get("spark.sql.shuffle.partitions"))
