"""Helpers shared by the corpus operators: row numbers, saved steps and plain text rules."""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.session import fresh_dir

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Low bits of a row number that count the rows of one file; the bits above them count files.
FILE_ROW_BITS = 40


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write a step under the session's shared checkpoint folder and read it back.

    Later steps then start from files that every executor can reach, so a lost
    executor costs only the tasks it was running.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored(docs: DataFrame) -> DataFrame:
    """``docs`` if it only filters and projects one table of files, else a saved copy of it.

    Every operator that scans its input more than once starts with this, so that
    :func:`numbered` gives a row the same number in each scan.
    """
    plan = docs._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "Filter", "SubqueryAlias", "View"):
        plan = plan.children().head()
    return docs if plan.nodeName() == "LogicalRelation" and docs.inputFiles() else saved(docs, "documents")


def numbered(docs: DataFrame, *columns: str | Column) -> DataFrame:
    """``row`` and the given columns of a stored table; ``row`` tells apart rows that repeat an id.

    The number is made of the file's place among the table's files and the row's place in
    the file.  It does not depend on how Spark splits the scan, which changes with the
    number of live executors.  The list of files is one the Spark driver holds anyway.
    """
    docs = stored(docs)
    files = sorted(docs.inputFiles())
    places = docs.sparkSession.createDataFrame(pa.table({
        "_name": [re.sub(r"^(\w+):///", r"\1:/", name) for name in files],
        "_place": pa.array(range(len(files)), pa.int64())}))
    names = docs.select(*columns).columns
    picked = docs.select(*columns, F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_index"))
    place = F.coalesce("_place", F.raise_error(F.concat(F.lit("not among the files of the table: "), "_file")).cast("long"))
    return (picked.join(F.broadcast(places), F.col("_file") == F.col("_name"), "left")
            .select((F.shiftleft(place, FILE_ROW_BITS) + F.col("_index")).alias("row"), *names))


def keep_rows(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """The rows of a stored table whose number is in ``rows``, with their columns as they were."""
    return (numbered(docs, F.struct("*").alias("doc")).join(rows.select("row"), "row", "left_semi").select("doc.*"))


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only; null counts as empty.

    ``lower`` does the same for pure ASCII and is much cheaper than ``translate``.
    """
    text = F.coalesce(text, F.lit(""))
    return (F.when(F.octet_length(text) == F.char_length(text), F.lower(text))
            .otherwise(F.translate(text, UPPER, UPPER.lower())))
