"""Aggregates that stay right under inserts, updates and deletes.

Spark plans carry no row kind, so changes become explicit signed row images
and state is rebuilt from the last change per key.  Order-dependent steps use
the skew-safe scans of :mod:`tributary.operators.ordering`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.operators.ordering import previous_row, prior_running_sum
from tributary.sources.changes import current_rows, signed_images


def count_per_value(changes: DataFrame, column: str = "country") -> DataFrame:
    """Current rows per value after the whole feed; emptied values have no row."""
    return current_rows(changes).groupBy(column).agg(F.count(F.lit(1)).alias("cnt"))


def signed_count_per_value(changes: DataFrame, column: str = "country") -> DataFrame:
    """Per value, the net of the signed images; a zero means the value was emptied (a delete downstream)."""
    return (signed_images(changes, column).groupBy(column)
            .agg(F.sum("weight").cast("bigint").alias("cnt")))


def retract_changelog(changes: DataFrame, column: str = "country", initial: DataFrame | None = None) -> DataFrame:
    """Per change, the withdrawal of each touched value's old count and the addition of its new one.

    Returns ``log_pos, step, is_add, <column>, cnt``.  A count of zero is
    never added and a count that was zero is never withdrawn.  ``initial``
    (``<column>, cnt``) gives counts that stood before the first change.
    """
    images = signed_images(changes, column).select("log_pos", "image_no", "weight", column)
    counted = prior_running_sum(images, ["log_pos", "image_no"], "weight", "_before", keys=[column])
    if initial is not None:
        start = initial.select(F.col(column).alias("_k"), F.col("cnt").alias("_start"))
        counted = (counted.join(start, F.col(column).eqNullSafe(F.col("_k")), "left")
                   .withColumn("_before", F.col("_before") + F.coalesce(F.col("_start"), F.lit(0)))
                   .drop("_k", "_start"))
    rows = F.array(
        F.struct(F.lit(0).alias("kind"), F.lit(False).alias("is_add"), F.col("_before").alias("cnt")),
        F.struct(F.lit(1).alias("kind"), F.lit(True).alias("is_add"),
                 (F.col("_before") + F.col("weight")).alias("cnt")))
    emitted = (counted.select("log_pos", "image_no", column, F.inline(rows))
               .where(F.col("cnt") > 0))
    step = F.row_number().over(Window.partitionBy("log_pos").orderBy("image_no", "kind"))
    return emitted.select("log_pos", step.cast("int").alias("step"), "is_add", column,
                          F.col("cnt").cast("bigint").alias("cnt"))


def with_previous_state(changes: DataFrame, order: list[str]) -> DataFrame:
    """Add ``prev_present`` and ``prev_country``: the row as it stood before each change."""
    marked = previous_row(changes, ["row_id"], order, ["op", "after"], "_prev")
    return (marked.withColumn("prev_present", F.coalesce(F.col("_prev.op") != "d", F.lit(False)))
            .withColumn("prev_country", F.when(F.col("prev_present"), F.col("_prev.after.country")))
            .drop("_prev"))


def row_versions(changes: DataFrame) -> DataFrame:
    """Every country a row has held and when: ``id, version, country, valid_from, valid_to``.

    A version starts when an absent row appears or a present row changes country, and ends at the next
    such change or at the row's removal.  Versions count up per id, also across removals.
    """
    state = with_previous_state(changes.select("log_pos", "row_id", "op", "after", "commit_ts"), ["log_pos"])
    present, was = F.col("op") != "d", F.col("prev_present")
    moved = ~F.col("after.country").eqNullSafe(F.col("prev_country"))
    marked = state.select("log_pos", "row_id", "commit_ts", F.col("after.country").alias("country"),
                          (present & (~was | moved)).cast("int").alias("starts"), (was & (~present | moved)).alias("ends"))
    turns = marked.where((F.col("starts") == 1) | F.col("ends"))
    numbered = prior_running_sum(turns, ["log_pos"], "starts", "_started", keys=["row_id"])
    none = F.lit(None).cast("timestamp")
    # A turn closes the version that ran until then and opens the next one.
    sides = F.array(
        F.struct(F.col("ends").alias("_real"), F.col("_started").alias("version"),
                 F.lit(None).cast("string").alias("country"), none.alias("start"), F.col("commit_ts").alias("end")),
        F.struct((F.col("starts") == 1).alias("_real"), (F.col("_started") + 1).alias("version"), F.col("country"),
                 F.col("commit_ts").alias("start"), none.alias("end")))
    return (numbered.select(F.col("row_id").alias("id"), F.inline(sides)).where("_real")
            .groupBy("id", F.col("version").cast("bigint").alias("version"))
            .agg(F.max("country").alias("country"), F.max("start").alias("valid_from"), F.max("end").alias("valid_to")))


def integrity_problems(changes: DataFrame) -> DataFrame:
    """Changes that contradict the state before them: ``log_pos, row_id, op, problem``."""
    state = with_previous_state(changes.select("log_pos", "row_id", "op", "before", "after"), ["log_pos"])
    before_id, after_id = F.col("before.id"), F.col("after.id")
    problem = (F.when((before_id.isNotNull() & (before_id != F.col("row_id")))
                      | (after_id.isNotNull() & (after_id != F.col("row_id"))), F.lit("id_mismatch"))
               .when(F.col("op").isin("r", "c") & F.col("prev_present"), F.lit("present_on_insert"))
               .when(F.col("op").isin("u", "d") & ~F.col("prev_present"), F.lit("absent_on_change"))
               .when(F.col("op").isin("u", "d") & ~F.col("before.country").eqNullSafe(F.col("prev_country")),
                     F.lit("before_mismatch")))
    return (state.select("log_pos", "row_id", "op", problem.alias("problem"))
            .where(F.col("problem").isNotNull()))


def hourly_counts(changes: DataFrame, column: str = "country") -> DataFrame:
    """Rows per value at the end of every hour the feed covers: ``hour_end, <column>, cnt``.

    Each change moves one row from the value it held before (as the feed
    itself implies) to its new value.  Net moves are summed per hour and
    value, accumulated per value, and held until the value next changes.
    """
    hour = 3600 * 1_000_000
    state = with_previous_state(changes.select("log_pos", "row_id", "op", "after", "commit_ts"),
                                ["commit_ts", "log_pos"])
    micros = F.unix_micros("commit_ts")
    moves = F.array(
        F.struct(F.when(F.col("prev_present"), F.lit(-1)).otherwise(F.lit(0)).alias("w"),
                 F.col("prev_country").alias(column)),
        F.struct(F.when(F.col("op") != "d", F.lit(1)).otherwise(F.lit(0)).alias("w"),
                 F.col("after.country").alias(column)))
    deltas = (state.select((micros - F.pmod(micros, F.lit(hour))).alias("hour_us"), F.inline(moves))
              .where(F.col("w") != 0)
              .groupBy("hour_us", column).agg(F.sum("w").alias("delta")))
    span = changes.select(F.max(micros - F.pmod(micros, F.lit(hour)))).scalar()
    per_value = Window.partitionBy(column).orderBy("hour_us")
    running = (deltas.withColumn("cnt", F.sum("delta").over(per_value.rowsBetween(Window.unboundedPreceding, 0)))
               .withColumn("_until", F.coalesce(F.lead("hour_us").over(per_value) - F.lit(hour), span)))
    held = running.select(column, "cnt", F.explode(F.sequence("hour_us", "_until", F.lit(hour))).alias("hour_us"))
    return (held.where(F.col("cnt") > 0)
            .select(F.timestamp_micros(F.col("hour_us") + F.lit(hour)).alias("hour_end"), column,
                    F.col("cnt").cast("bigint").alias("cnt")))
