"""Exact deduplication: group by a 128-bit content hash and compare the bytes inside each group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import keep_rows, lower_ascii, numbered, saved, stored

#: Parts into which the rows of one hash are split while their bytes are compared.
SALTS = 64


def _different_texts(docs: DataFrame, repeated: DataFrame) -> DataFrame:
    """The hashes that stand for more than one text: the least and the greatest text differ."""
    text = lower_ascii(F.col("text"))
    texts = (docs.select(F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).alias("salt"), text.alias("body"))
             .withColumn("hash", F.md5("body")).join(repeated, "hash", "left_semi"))
    parts = texts.groupBy("hash", "salt").agg(F.min("body").alias("low"), F.max("body").alias("high"))
    return (parts.groupBy("hash").agg(F.min("low").alias("low"), F.max("high").alias("high"))
            .where("low <> high").select("hash"))


def copy_groups(docs: DataFrame) -> DataFrame:
    """One row per document: the group of equal texts it belongs to and whether it stays.

    Texts are equal when they are identical after lower-casing A-Z; null counts
    as empty.  The row with the largest ``doc_id`` stays (a null id is the
    smallest); of rows that repeat that id, exactly one stays.  An empty table
    gives an empty result; other columns are ignored.

    Texts travel only where a hash occurs more than once; everything else works
    on a narrow saved table.  Should two texts share an MD5 hash, they are told
    apart by their SHA-256.
    """
    body = lower_ascii(F.col("text"))
    prints = saved(
        numbered(docs, "doc_id", body.alias("body"))
        .select("doc_id", "row", F.md5("body").alias("hash"), F.sha2("body", 256).alias("text_sha256")),
        "text-hashes")
    repeated = prints.groupBy("hash").count().where("count > 1").select("hash")
    mixed = saved(_different_texts(docs, repeated), "hash-collisions").withColumn("split", F.lit(True))
    keyed = (prints.join(mixed, "hash", "left")
             .withColumn("part", F.when(F.col("split"), F.col("text_sha256")).otherwise(F.lit(""))))
    groups = (keyed.groupBy("hash", "part")
              .agg(F.max(F.struct("doc_id", "row")).alias("keep"), F.count(F.lit(1)).alias("group_size")))
    return (keyed.join(groups, ["hash", "part"])
            .select("doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size",
                    (F.col("row") == F.col("keep.row")).alias("kept"), "text_sha256", "row"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text another row repeats, see :func:`copy_groups`."""
    docs = stored(docs)
    return keep_rows(docs, copy_groups(docs).where("kept"))
