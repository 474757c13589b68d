"""Approximate and bounded summaries per time bucket: percentiles, distinct counts and top entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def delay_percentiles(df: DataFrame, group: list[str], value: str,
                      quantiles: dict[str, float], accuracy: int = 10_000) -> DataFrame:
    """Exact count, min and max plus approximate percentiles of ``value`` per group.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    1/accuracy), merged map-side, so a hot group costs no more than others.
    """
    pct = F.percentile_approx(value, list(quantiles.values()), accuracy)
    agg = df.groupBy(*group).agg(F.count(F.lit(1)).alias("n"), F.min(value).alias("_min"),
                                 pct.alias("_p"), F.max(value).alias("_max"))
    return agg.select(*group, "n", F.col("_min").alias("min_delay"),
                      *[F.col("_p")[i].alias(name) for i, name in enumerate(quantiles)],
                      F.col("_max").alias("max_delay"))


def distinct_estimate(df: DataFrame, group: list[str], value: str, rsd: float | None = None) -> DataFrame:
    """Distinct ``value`` per group as ``approx_entries``.

    By default the count is exact: Spark plans it in two phases, first
    deduplicating (group, value) map-side, so a hot group is spread over
    tasks.  With ``rsd`` a HyperLogLog++ sketch is used instead; its error is
    relative only on average, and one register collision already moves a
    count of 17 by 6%, so small groups can miss a tight per-group bound.
    """
    count = F.count_distinct(value) if rsd is None else F.approx_count_distinct(value, rsd)
    return df.groupBy(*group).agg(count.cast("double").alias("approx_entries"))


def top_k_per_group(df: DataFrame, group: list[str], item: str, k: int = 10, spread: int = 16) -> DataFrame:
    """The ``k`` most frequent items per group with their counts, ranked by count then item.

    Counts are exact (a partial aggregate, so hot items cost nothing extra).
    Ranking runs in two steps: first inside (group, hash bucket of item), so a
    group with very many items is spread over ``spread`` tasks, then over the
    at most ``spread * k`` survivors of each group.
    """
    counts = df.groupBy(*group, item).agg(F.count(F.lit(1)).alias("est"))
    order = [F.col("est").desc(), F.col(item).asc()]
    bucket = F.pmod(F.xxhash64(item), F.lit(spread))
    first = (counts.withColumn("_b", bucket)
             .withColumn("_r", F.row_number().over(Window.partitionBy(*group, "_b").orderBy(*order)))
             .where(F.col("_r") <= k))
    ranked = first.withColumn("top_rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
    return ranked.where(F.col("top_rank") <= k).select(*group, F.col("top_rank").cast("int"), item, "est")
