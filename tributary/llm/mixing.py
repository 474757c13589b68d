"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of shuffled documents.  A document's virtual finish
time is the number of words its queue has served once the document is through,
divided by the source's target.  All queues together are cut where the words
served reach the total budget.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .tables import WORD, numbered, saved, stored

#: Weights given to the sources in code point order, repeating.
WEIGHTS = (5, 2, 1)
#: No document is taken more often than this.
MOST_COPIES = 3
#: Parts of a source's queue, and of a unit of virtual time, that are summed on their own.
PARTS = 4096


def source_targets(sizes: DataFrame, weights=WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """``source``, ``source_size`` and ``target`` of each source; works on one row per source.

    The targets share the total size by weight.  A target stops at
    ``most_copies`` times its source's size and the excess is shared again.
    With the sources ordered by size per weight, those that stop come first, so
    one pass finds the share per unit of weight at which the others settle.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("weight", weight).withColumn("most", F.col("source_size") * most_copies))
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(1))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0))
    return (sources.withColumn("share", left / F.sum("weight").over(after))
            .withColumn("free", F.col("share") * F.col("weight") <= F.col("most"))
            .withColumn("level", F.min_by(F.when(F.col("free"), F.col("share")),
                                          F.when(F.col("free"), F.col("most") / F.col("weight"))).over(everything))
            .select("source", "source_size",
                    F.least(F.col("most").cast("double"), F.col("level") * F.col("weight")).alias("target")))


def _queue(docs: DataFrame, weights, most_copies: int) -> DataFrame:
    """Each document with its source's target and the words its queue has served after it."""
    sized = saved(numbered(
        docs, "doc_id", "source", F.xxhash64(F.lit(17), "doc_id").alias("turn"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    sized = sized.withColumn("part", F.shiftrightunsigned("turn", 52))
    targets = saved(source_targets(sized, weights, most_copies), "source-targets")
    parts = (sized.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
             .withColumn("served", F.sum("part_size").over(
                 Window.partitionBy("source").orderBy("part")) - F.col("part_size"))
             .select(F.col("source").alias("of"), F.col("part").alias("at"), "served"))
    inside = F.sum("size").over(Window.partitionBy("source", "part").orderBy("turn", "size", "row")
                                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (sized.withColumn("inside", inside)
            .join(parts, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("at")))
            .drop("of", "at")
            .join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
            .select("doc_id", "row", "source", "turn", "size", "source_size", "target",
                    (F.col("served") + F.col("inside")).alias("served")))


def _taken_copies(queue: DataFrame, most_copies: int) -> DataFrame:
    """The copies (``row``, ``copy``, ``finish``, ``size``) that the total budget has room for."""
    copies = (queue.where("size > 0")
              .withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(most_copies - 1))))
              .withColumn("finish", (F.col("served") + F.col("copy") * F.col("source_size")) / F.col("target"))
              .withColumn("slot", F.floor(F.col("finish") * PARTS)))
    budget = queue.agg(F.sum("size")).first()[0] or 0
    slots = (copies.groupBy("slot").agg(F.sum("size").alias("words"))
             .withColumn("until", F.sum("words").over(Window.orderBy("slot"))))
    cut = slots.where(F.col("until") > budget).orderBy("slot").select(
        "slot", (F.col("until") - F.col("words")).alias("before")).first()
    if cut is None:
        return copies.select("row", "copy", "finish", "size")
    order = Window.orderBy("finish", F.col("source").asc_nulls_last(), "turn", "size", "row")
    last = (copies.where(F.col("slot") == cut["slot"]).withColumn("until", F.sum("size").over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow)) + cut["before"])
        .where(F.col("until") <= budget))
    return copies.where(F.col("slot") < cut["slot"]).select("row", "copy", "finish", "size").unionByName(
        last.select("row", "copy", "finish", "size"))


def allotments(docs: DataFrame, weights=WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """One row per document: its size in words, its source's size and target, and the words taken.

    Null and empty texts have size 0 and nothing is taken of them.  A null source
    is a source of its own, ordered last.  Rows that repeat an id are taken on
    their own.  The result is the same on every run.  An empty table gives an
    empty result; columns other than ``doc_id``, ``text`` and ``source`` are ignored.
    """
    queue = saved(_queue(docs, weights, most_copies), "queue")
    taken = _taken_copies(queue, most_copies).groupBy("row").agg(F.sum("size").alias("taken"))
    return (queue.join(taken, "row", "left")
            .select("doc_id", "size", "source_size", F.coalesce("target", F.lit(0.0)).alias("target"),
                    F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "row"))


def mixed(docs: DataFrame, weights=WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """The mixed corpus: each document once per copy taken, in order of virtual finish time."""
    docs = stored(docs)
    queue = saved(_queue(docs, weights, most_copies), "queue")
    taken = _taken_copies(queue, most_copies).select("row", "finish")
    return (numbered(docs, F.struct("*").alias("doc")).join(taken, "row").orderBy("finish", "row").select("doc.*"))
