"""Compare a Spark result with DuckDB SQL over the same Parquet tables, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        return ("num", None if math.isnan(v) else round(v, 6))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", v)
    if isinstance(v, list):
        return ("list", tuple(_norm(x) for x in v))
    return ("val", v)


def multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(spark_df, sql: str, data_dir: str, show: int = 5) -> int:
    """Assert equal column names and equal row multisets; return the row count."""
    cols, expected = duckdb_rows(sql, data_dir)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    got = spark_df.collect()
    a, b = multiset(got), multiset(expected)
    if a != b:
        extra = list((a - b).elements())[:show]
        missing = list((b - a).elements())[:show]
        raise AssertionError(f"{len(got)} rows vs {len(expected)} expected; "
                             f"unexpected {extra}; missing {missing}")
    return len(got)
