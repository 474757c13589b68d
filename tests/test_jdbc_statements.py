"""Statements the JDBC targets send; checked as text, since no database runs in the tests."""

import duckdb

from tributary.sinks.jdbc import merge_statement


def test_merge_statement_text():
    sql = merge_statement("counts", "counts_stage", ["country", "cnt"], ["country"], "s.cnt = 0")
    assert sql == (
        "MERGE INTO counts t USING counts_stage s ON (t.country = s.country OR (t.country IS NULL AND s.country IS NULL)) "
        "WHEN MATCHED AND (s.cnt = 0) THEN DELETE WHEN MATCHED THEN UPDATE SET cnt = s.cnt "
        "WHEN NOT MATCHED AND NOT (s.cnt = 0) THEN INSERT (country, cnt) VALUES (s.country, s.cnt)")


def test_merge_statement_applies_upserts_and_deletes():
    # An in-process DuckDB stands in for the target database; it opens no port.
    con = duckdb.connect()
    con.execute("CREATE TABLE counts (country VARCHAR, cnt BIGINT)")
    con.execute("INSERT INTO counts VALUES ('ng', 2), ('ke', 1), (NULL, 4)")
    con.execute("CREATE TABLE counts_stage AS SELECT * FROM (VALUES ('ng', 3), ('ke', 0), ('gh', 1), (NULL, 5)) v(country, cnt)")
    con.execute(merge_statement("counts", "counts_stage", ["country", "cnt"], ["country"], "s.cnt = 0"))
    assert sorted(con.execute("SELECT * FROM counts").fetchall(), key=str) == sorted(
        [("ng", 3), ("gh", 1), (None, 5)], key=str)
