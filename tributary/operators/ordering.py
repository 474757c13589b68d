"""Order-dependent scans that stay spread out however skewed the keys are.

A window ordered over a whole table, or over one hot key, puts all of its rows
in one task.  Instead the rows are range-partitioned on (keys, order): sampled
bounds keep partitions even, so a key holding a third of the rows spans many
partitions.  The ranged rows are written once with a reliable checkpoint, so
both passes below see the same partitions even if executors are lost.

The input should be deduplicated and narrow before it arrives: the range
partitioner samples its input in a separate pass, which then reads the
preceding shuffle's output instead of recomputing parsing.

Each partition scans its own rows with a window over (partition, key).  What
earlier partitions contribute to a key is carried in from a table with one row
per (partition, key) present; a key's run of partitions is contiguous, so that
table has at most as many rows as keys plus partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.session import checkpoint_root

_PART = "_part"


def _ranged(df: DataFrame, keys: list[str], order: list[str], partitions: int | None) -> DataFrame:
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_root(df.sparkSession)  # the checkpoint below needs the shared folder
    return (df.repartitionByRange(n, *keys, *order)
            .withColumn(_PART, F.spark_partition_id())
            .checkpoint(eager=True))


def in_ranges(df: DataFrame, keys: list[str], order: list[str], partitions: int | None = None) -> DataFrame:
    """The rows in even ranges of keys and order, numbered in that order by ``_part``; a busy key spans several."""
    return _ranged(df, keys, order, partitions)


def _join_carry(ranged: DataFrame, carry: DataFrame, keys: list[str]) -> DataFrame:
    extra = [c for c in carry.columns if c not in (_PART, "_carry", *keys)]
    renamed = carry.select(F.col(_PART).alias("_c_part"), *[F.col(k).alias(f"_c_key{i}") for i, k in enumerate(keys)],
                           "_carry", *extra)
    cond = [F.col(_PART) == F.col("_c_part")] + [F.col(k).eqNullSafe(F.col(f"_c_key{i}")) for i, k in enumerate(keys)]
    # Only a key that crosses a partition border has something to carry: at most one row per partition remains.
    joined = ranged.join(F.broadcast(renamed.where(F.col("_carry").isNotNull())), cond, "left")
    return joined.drop("_c_part", *[f"_c_key{i}" for i in range(len(keys))])


def prior_max_by_time(df: DataFrame, time: str, order: list[str], value: str, out: str,
                      total_out: str | None = None) -> DataFrame:
    """Add ``out``: the largest ``value`` among the rows before a row in ``order``, null for the first.

    ``order`` starts with the timestamp ``time``.  Rows are shuffled once, by the second of
    ``time``, and scanned inside it; a second holds what arrived in it, however long the history.
    What came before is carried in from a table with one row a second, itself summed up by hour.
    With ``total_out`` every row also gets the largest ``value`` of all rows.
    """
    before = (Window.unboundedPreceding, -1)
    rows = df.withColumn("_second", F.unix_seconds(time))
    hour = F.floor(F.col("_second") / 3600)
    seconds = rows.groupBy("_second").agg(F.max(value).alias("_peak")).withColumn("_hour", hour)
    hours = seconds.groupBy("_hour").agg(F.max("_peak").alias("_hour_peak"))
    hours = hours.select("_hour", F.max("_hour_peak").over(Window.orderBy("_hour").rowsBetween(*before)).alias("_past"),
                         F.max("_hour_peak").over(Window.partitionBy()).alias("_total"))
    in_hour = F.max("_peak").over(Window.partitionBy("_hour").orderBy("_second").rowsBetween(*before))
    carry = (seconds.withColumn("_in_hour", in_hour).join(hours, "_hour")
             .select("_second", F.greatest("_in_hour", "_past").alias("_carry"), "_total"))
    local = F.max(value).over(Window.partitionBy("_second").orderBy(*order).rowsBetween(*before))
    scanned = rows.withColumn("_local", local).join(carry, "_second", "left")
    scanned = scanned.withColumn(out, F.greatest("_local", "_carry"))
    if total_out:
        scanned = scanned.withColumn(total_out, F.col("_total"))
    return scanned.drop("_second", "_local", "_carry", "_total")


def prior_running_sum(df: DataFrame, order: list[str], value: str, out: str,
                      keys: list[str] | None = None, partitions: int | None = None) -> DataFrame:
    """Add ``out``: the sum of ``value`` over earlier rows with the same ``keys`` (0 for the first)."""
    keys = list(keys or [])
    ranged = _ranged(df, keys, order, partitions)
    per_part = ranged.groupBy(_PART, *keys).agg(F.sum(value).alias("_psum"))
    earlier = Window.partitionBy(*keys).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_part.select(_PART, *keys, F.sum("_psum").over(earlier).alias("_carry"))
    local = Window.partitionBy(_PART, *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    scanned = _join_carry(ranged.withColumn("_local", F.sum(value).over(local)), carry, keys)
    total = F.coalesce(F.col("_local"), F.lit(0)) + F.coalesce(F.col("_carry"), F.lit(0))
    return scanned.withColumn(out, total).drop(_PART, "_local", "_carry")


def previous_row(df: DataFrame, keys: list[str], order: list[str], columns: list[str], out: str,
                 partitions: int | None = None) -> DataFrame:
    """Add ``out``: a struct of ``columns`` from the previous row with the same ``keys``.

    Null when the row is the first of its key.  Null values inside the
    previous row are kept as they were.
    """
    ranged = _ranged(df, keys, order, partitions)
    packed: Column = F.struct(*[F.col(c) for c in columns])
    order_key = F.struct(*[F.col(c) for c in order])
    per_part = ranged.groupBy(_PART, *keys).agg(F.max_by(packed, order_key).alias("_plast"))
    earlier = Window.partitionBy(*keys).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_part.select(_PART, *keys, F.last("_plast", ignorenulls=True).over(earlier).alias("_carry"))
    local = Window.partitionBy(_PART, *keys).orderBy(*order)
    scanned = _join_carry(ranged.withColumn("_local", F.lag(packed, 1).over(local)), carry, keys)
    return scanned.withColumn(out, F.coalesce("_local", "_carry")).drop(_PART, "_local", "_carry")


def latest_so_far(df: DataFrame, keys: list[str], order: list[str], value: str, out: str,
                  partitions: int | None = None) -> DataFrame:
    """Add ``out``: the last ``value`` that is not null among the rows with the same ``keys`` up to each row."""
    ranged = _ranged(df, keys, order, partitions)
    place = F.when(F.col(value).isNotNull(), F.struct(*order))
    per_part = ranged.groupBy(_PART, *keys).agg(F.max_by(value, place).alias("_plast"))
    earlier = Window.partitionBy(*keys).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_part.select(_PART, *keys, F.last("_plast", ignorenulls=True).over(earlier).alias("_carry"))
    local = Window.partitionBy(_PART, *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    scanned = _join_carry(ranged.withColumn("_local", F.last(value, ignorenulls=True).over(local)), carry, keys)
    return scanned.withColumn(out, F.coalesce("_local", "_carry")).drop(_PART, "_local", "_carry")
