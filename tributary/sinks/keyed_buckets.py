"""Tables with one row per key, dealt by key to a fixed number of buckets.

Each bucket is a folder.  A merge reads and writes only the buckets that its rows fall into, and puts all of them
in place at once through the table's list of live folders, so a crash leaves the table as it was before or after.
Replaced folders stay on disk for readers that still use them.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tributary.sinks.live_folders import live_folders, replace_folders

#: Buckets of a new table.  A bucket is rewritten as a whole by one task, so large tables need more.
BUCKETS = 16


def bucket(key: str, buckets: int = BUCKETS) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def touched_buckets(rows: DataFrame, key: str, buckets: int = BUCKETS) -> set[int]:
    """The buckets that ``rows`` fall into."""
    return {r[0] for r in rows.select(bucket(key, buckets)).distinct().collect()}


def _folders(spark: SparkSession, table: str, among: Collection[int] | None) -> list[str]:
    return [f for f in live_folders(spark, table) if among is None or int(f.rsplit("=", 1)[1]) in among]


def read_buckets(spark: SparkSession, table: str, schema: StructType, among: Collection[int] | None = None) -> DataFrame:
    """The rows of a table, or of some of its buckets; columns that older files lack are null."""
    folders = _folders(spark, table, among)
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*(f"{table.rstrip('/')}/{f}" for f in folders))


def merge_rows(rows: DataFrame, table: str, key: str, version: str, buckets: int = BUCKETS,
               touched: set[int] | None = None) -> None:
    """Write ``rows`` into a table; of all rows with the same ``key``, the one with the highest ``version`` stays.

    Merging the same rows again, or older ones later, changes nothing.  ``buckets`` must be the same in every merge.
    """
    spark = rows.sparkSession
    touched = touched_buckets(rows, key, buckets) if touched is None else touched
    if not touched:
        return
    others = [c for c in rows.columns if c != key]
    held = read_buckets(spark, table, rows.schema, touched)
    # Equal keys share a bucket, so one shuffle by bucket serves both the choice of rows and the folders.
    dealt = held.unionByName(rows).withColumn("bucket", bucket(key, buckets)).repartition("bucket")
    newest = (dealt.groupBy("bucket", key).agg(F.max_by(F.struct(*others), version).alias("_row"))
              .select(key, "_row.*", "bucket"))
    name = f"merge-{uuid.uuid4().hex}"
    newest.write.partitionBy("bucket").parquet(f"{table.rstrip('/')}/{name}")
    replace_folders(spark, table, _folders(spark, table, touched), [f"{name}/bucket={n}" for n in sorted(touched)])
