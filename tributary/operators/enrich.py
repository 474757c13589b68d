"""Lookup of messages in versioned key-to-value rules.

Rules are a reference table: small next to the message stream, but growing
with it.  The joins carry no hint: Spark broadcasts the rules while their
measured bytes are under its threshold, and beyond it shuffles both sides and
splits a hot key.  A join compares an event with every state its key ever had, so where a key
has very many, events and states are put in one order of key and time instead, and each event takes the state before it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.operators.ordering import latest_so_far

#: States of one key up to which events are joined with them.
JOINED_STATES = 1000


def latest_rules(rules: DataFrame, key: str = "rule_key", version: str = "version") -> DataFrame:
    """Per key the row with the highest version; a null value is kept as the key's value."""
    best = F.max_by(F.struct(*[c for c in rules.columns if c != key]), version)
    return rules.groupBy(key).agg(best.alias("_best")).select(key, "_best.*")


def rule_intervals(rules: DataFrame, key: str = "rule_key") -> DataFrame:
    """Rule state per key as intervals: ``key, valid_from, valid_to, rule_value``.

    From each publication time on, a key's value is that of the highest
    version published so far; ``valid_to`` is the next publication (null
    for the last interval).
    """
    per_time = (rules.groupBy(key, "updated_at")
                .agg(F.max_by(F.struct("version", "rule_value"), "version").alias("_top")))
    by_time = Window.partitionBy(key).orderBy("updated_at")
    best = F.max_by(F.col("_top"), F.col("_top.version")).over(by_time.rowsBetween(Window.unboundedPreceding, 0))
    return per_time.select(key, F.col("updated_at").alias("valid_from"),
                           F.lead("updated_at").over(by_time).alias("valid_to"),
                           best["rule_value"].alias("rule_value"))


def _often_changed(intervals: DataFrame, key: str) -> bool:
    """Whether any key has more states than events should be joined with."""
    return not intervals.groupBy(key).count().where(F.col("count") > JOINED_STATES).isEmpty()


def _value_before(events: DataFrame, intervals: DataFrame, event_key: str, at: str, key: str, out: str) -> DataFrame:
    """:func:`value_at` by one scan over events and states in order, in which a busy key spans many tasks."""
    states = intervals.select(F.col(key).alias("_key"), F.col("valid_from").alias("_at"), F.lit(0).alias("_turn"),
                              F.struct("rule_value").alias("_state"))
    timed = events.select(F.col(event_key).alias("_key"), F.col(at).alias("_at"), F.lit(1).alias("_turn"),
                          F.struct("*").alias("_event"))
    scanned = latest_so_far(timed.unionByName(states, allowMissingColumns=True), ["_key"], ["_at", "_turn"], "_state", "_now")
    known = F.when(F.col("_key").isNotNull() & F.col("_at").isNotNull(), F.col("_now.rule_value"))
    return scanned.where("_turn = 1").select("_event.*", known.alias(out))


def value_at(events: DataFrame, intervals: DataFrame, event_key: str, at: str,
             key: str = "rule_key", out: str = "rule_value") -> DataFrame:
    """Add ``out``: the rule value for ``event_key`` as it stood at time ``at`` (null if none)."""
    if _often_changed(intervals, key):
        return _value_before(events, intervals, event_key, at, key, out)
    iv = intervals.select(F.col(key).alias("_k"), F.col("valid_from").alias("_from"),
                          F.col("valid_to").alias("_to"), F.col("rule_value").alias("_v"))
    cond = ((F.col(event_key) == F.col("_k")) & (F.col("_from") <= F.col(at))
            & (F.col("_to").isNull() | (F.col(at) < F.col("_to"))))
    joined = events.join(iv, cond, "left")
    return joined.withColumn(out, F.col("_v")).drop("_k", "_from", "_to", "_v")


def first_value_of_attempts(events: DataFrame, intervals: DataFrame, event_key: str, at: str, retries: int,
                            delay_seconds: int, key: str = "rule_key", out: str = "hit") -> DataFrame:
    """Add ``out``: the first attempt that finds a rule value, as a struct ``k, rule_value`` (null if none does).

    Attempt ``k`` looks at the rules as they stood ``k * delay_seconds`` after ``at``.  Each event
    is joined once, with all intervals of its key; the attempts are tried inside the row.  Where a key has very many
    intervals, each attempt is a scan of its own over the events still without a value.
    """
    if _often_changed(intervals, key):
        found, left = [], events
        for k in range(retries + 1):
            moment = F.timestamp_micros(F.unix_micros(F.col(at)) + F.lit(k * delay_seconds * 1_000_000))
            looked = _value_before(left.withColumn("_moment", moment), intervals, event_key, "_moment", key, "_v").drop("_moment")
            hit = F.struct(F.lit(k).alias("k"), F.col("_v").alias("rule_value"))
            found.append(looked.withColumn(out, F.when(F.col("_v").isNotNull(), hit)).drop("_v"))
            left = looked.where(F.col("_v").isNull()).drop("_v")
        return reduce(DataFrame.unionByName, [*(f.where(F.col(out).isNotNull()) for f in found[:-1]), found[-1]])

    states = intervals.groupBy(F.col(key).alias("_k")).agg(
        F.collect_list(F.struct("valid_from", "valid_to", "rule_value")).alias("_states"))

    def attempt(k: Column) -> Column:
        moment = F.timestamp_micros(F.unix_micros(F.col(at)) + k * F.lit(delay_seconds * 1_000_000))
        current = F.filter("_states", lambda s: (s["valid_from"] <= moment)
                           & (s["valid_to"].isNull() | (moment < s["valid_to"])))
        return F.struct(k.alias("k"), F.get(current, F.lit(0))["rule_value"].alias("rule_value"))

    found = F.filter(F.transform(F.sequence(F.lit(0), F.lit(retries)), attempt), lambda a: a["rule_value"].isNotNull())
    joined = events.join(states, F.col(event_key) == F.col("_k"), "left")
    return joined.withColumn(out, F.get(found, F.lit(0))).drop("_k", "_states")
