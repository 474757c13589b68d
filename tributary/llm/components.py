"""Connected components of large graphs by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import saved


def _lowest(edges: DataFrame) -> DataFrame:
    """``edges`` with the smallest neighbour of ``a`` as ``low``."""
    return edges.join(edges.groupBy("a").agg(F.min("b").alias("low")), "a")


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected to, for all nodes but the roots.

    ``edges`` has two number columns ``a`` and ``b``.  Each round links every
    node's larger neighbours, then its smaller ones, to the smallest node around
    it, until only stars are left; the number of rounds grows with the logarithm
    of the graph.  Edges never meet in one task: minima are combined before the
    shuffle and a node with many edges is split like any skewed join key.
    """
    order = lambda df: (df.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct())
    edges, before = saved(order(edges), "edges"), None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = (_lowest(both).where("b > a")
                  .select(F.col("b").alias("a"), F.least("a", "low").alias("b")))
        smaller = _lowest(order(larger))
        edges = saved(order(smaller.select("a", F.col("low").alias("b")).unionByName(
            smaller.select(F.col("b").alias("a"), F.col("low").alias("b")))), "edges")
