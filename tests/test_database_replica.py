"""Copies of source tables in buckets: restarts, late changes, new tables and columns.  All rows are made up."""

import pytest
from tributary.streaming.replicas import replica_fields, replica_tables, row_changes, run_database_replica


def changes(spark, table, rows, columns):
    df = spark.createDataFrame(rows, "log_pos long, op string, id long, " + columns)
    return row_changes(df, table, "id", df.columns[3:])


def copies(spark, target):
    return sorted(tuple(r) for r in replica_fields(spark, target).collect())


def test_tables_with_other_columns_share_a_feed(spark, tmp_path):
    feed, checkpoint, target = (str(tmp_path / n) for n in ("feed", "checkpoint", "copies"))
    run = lambda: run_database_replica(spark, feed, checkpoint, target)
    first = changes(spark, "a/b", [(1, "r", 1, "x"), (2, "c", 2, None), (5, "d", 3, None)], "name string")
    first.write.parquet(feed)
    run()
    before = [("a/b", 1, "name", "x"), ("a/b", 2, "name", None)]
    assert copies(spark, target) == before
    first.write.mode("append").parquet(feed)  # delivered again, and an older change of the deleted row
    changes(spark, "a/b", [(3, "c", 3, "late")], "name string").write.mode("append").parquet(feed)
    run()
    assert copies(spark, target) == before
    # A second table with the same key, and a new column in the first one.
    changes(spark, "n", [(6, "c", 1, 7, 0.5)], "size long, share double").write.mode("append").parquet(feed)
    changes(spark, "a/b", [(7, "u", 2, "y", 4)], "name string, `the age` long").write.mode("append").parquet(feed)
    run()
    run()
    assert copies(spark, target) == sorted([
        ("a/b", 1, "name", "x"), ("a/b", 1, "the age", None), ("a/b", 2, "name", "y"), ("a/b", 2, "the age", "4"),
        ("n", 1, "size", "7"), ("n", 1, "share", "0.5")], key=lambda r: r[:3])
    assert dict(replica_tables(spark, target)["n"].dtypes) == {"_row_id": "bigint", "size": "bigint", "share": "double"}
