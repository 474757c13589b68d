"""File tables and time-bucketed folders.

A *batch table* is a folder with one sub-folder per micro-batch
(``_batch=<id>``).  Each attempt writes to a hidden folder of its own, which is
renamed to the batch's folder once complete, so a crash at any point leaves
either the whole batch or nothing that readers see.  A batch whose folder holds
Spark's ``_SUCCESS`` marker has landed; a replay skips it.  Nothing is ever
deleted: files of crashed attempts stay in ``_attempt-*`` folders, which readers
ignore.  Readers see the union of all batches.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Parquet codecs accepted by :func:`write_parquet`.
PARQUET_CODECS = ("uncompressed", "snappy", "gzip", "zstd", "lz4", "lz4_raw")


def batch_folder(table: str, batch_id: int) -> str:
    return f"{table.rstrip('/')}/_batch={int(batch_id):012d}"


def hadoop_path(spark: SparkSession, path: str):
    """A Hadoop path and its file system."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Whether a Spark write to ``folder`` completed (its ``_SUCCESS`` marker exists)."""
    marker, fs = hadoop_path(spark, folder.rstrip("/") + "/_SUCCESS")
    return fs.exists(marker)


def next_batch(spark: SparkSession, table: str) -> int:
    """The number after the newest complete batch of a table; 0 where there is none."""
    pattern, fs = hadoop_path(spark, f"{table.rstrip('/')}/_batch=*/_SUCCESS")
    found = fs.globStatus(pattern) or []
    return max((int(f.getPath().getParent().getName().split("=")[1]) + 1 for f in found), default=0)


def _publish(spark: SparkSession, attempt: str, folder: str) -> None:
    """Give a complete attempt its final name; what an unfinished write left there is set aside, hidden."""
    done, fs = hadoop_path(spark, attempt)
    target, _ = hadoop_path(spark, folder)
    if fs.exists(target):
        aside, _ = hadoop_path(spark, f"{folder.rsplit('/', 1)[0]}/_unfinished-{uuid.uuid4().hex}")
        if not fs.rename(target, aside):
            raise OSError(f"cannot set aside the unfinished batch {folder}")
    if not fs.rename(done, target):
        raise OSError(f"cannot publish {attempt} as {folder}")


def append_batch(df: DataFrame, table: str, batch_id: int, fmt: str = "parquet",
                 max_records_per_file: int | None = None, partition_by: list[str] | None = None,
                 **options: str) -> None:
    """Write one micro-batch into its own folder of ``table``; a replay of a landed batch writes nothing."""
    spark = df.sparkSession
    folder = batch_folder(table, batch_id)
    if is_committed(spark, folder):
        return
    attempt = f"{table.rstrip('/')}/_attempt-{uuid.uuid4().hex}"
    writer = df.write.format(fmt).mode("append").options(**options)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", int(max_records_per_file))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(attempt)
    _publish(spark, attempt, folder)


def read_batches(spark: SparkSession, table: str, fmt: str = "parquet", schema: str | None = None,
                 merge_schema: bool = False) -> DataFrame:
    """All batches of a batch table, without the batch column."""
    reader = spark.read.format(fmt)
    if schema:
        reader = reader.schema(schema + ", _batch string")
    if merge_schema:
        reader = reader.option("mergeSchema", "true")
    return reader.load(table).drop("_batch")


def write_parquet(df: DataFrame, path: str, codec: str = "snappy", partition_by: list[str] | None = None,
                  mode: str = "append", max_records_per_file: int | None = None) -> None:
    """Parquet with a checked codec, optionally partitioned into folders."""
    if codec not in PARQUET_CODECS:
        raise ValueError(f"unknown codec {codec!r}; use one of {PARQUET_CODECS}")
    writer = df.write.mode(mode).option("compression", codec)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", int(max_records_per_file))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def spread_by_folder(df: DataFrame, folders: list[str], tiebreak: list[str],
                     partitions: int | None = None) -> DataFrame:
    """Arrange rows for a folder-partitioned write without piling a hot folder onto one task.

    Range partitioning on the folder columns followed by ``tiebreak`` columns
    keeps each task on a contiguous run of folders, so most folders get one
    file, while a folder holding a large share of the rows is split over as
    many tasks as its size calls for.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, *folders, *tiebreak)


def read_hourly_text(spark: SparkSession, path: str, first: tuple[str, str] | None = None,
                     last: tuple[str, str] | None = None) -> DataFrame:
    """An hourly text archive as ``dt, hr, line``, reading only folders within [first, last].

    The range filter uses the partition columns alone, so Spark prunes the
    folders outside it before listing their files.
    """
    df = spark.read.schema("value string, dt string, hr string").text(path)
    if first is not None:
        df = df.where(F.concat("dt", "hr") >= F.lit(first[0] + first[1]))
    if last is not None:
        df = df.where(F.concat("dt", "hr") <= F.lit(last[0] + last[1]))
    return df.select("dt", "hr", F.col("value").alias("line"))


def compact_hourly_text(spark: SparkSession, source: str, target: str,
                        target_file_bytes: int = 128 * 1024 * 1024) -> None:
    """Rewrite an hourly text archive into ``target`` with few files per folder.

    Each folder gets ``ceil(bytes / target_file_bytes)`` files: lines are
    spread by a hash over that many slots, and each (folder, slot) lands in one
    task.  The source is left as it is; readers switch once the target is
    complete, so no reader ever sees a half-written folder.
    """
    write_compact_hours(read_hourly_text(spark, source), target, target_file_bytes)


def write_compact_hours(lines: DataFrame, target: str, target_file_bytes: int) -> None:
    """Write ``dt, hr, line`` as a new hourly text archive with few files per folder."""
    sizes = (lines.groupBy("dt", "hr")
             .agg(F.sum(F.octet_length("line") + F.lit(1)).alias("_bytes"))
             .select("dt", "hr", F.greatest(F.lit(1), F.ceil(F.col("_bytes") / F.lit(target_file_bytes)))
                     .cast("int").alias("_files")))
    slotted = (lines.join(sizes, ["dt", "hr"])
               .withColumn("_slot", F.pmod(F.xxhash64("line"), F.col("_files"))))
    (slotted.repartition("dt", "hr", "_slot").select("line", "dt", "hr")
     .write.mode("errorifexists").partitionBy("dt", "hr").text(target))
