"""Versioned lookup rules: ``rule_key, rule_value, version, updated_at``.

Rows repeating (rule_key, version) are copies.  A literal collection can seed
the rules before any version is published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.sources.topics import read_table

RULE_SCHEMA = "rule_key string, rule_value string, version bigint, updated_at timestamp"


def seed_rules(spark: SparkSession, pairs: list[tuple[str, str]]) -> DataFrame:
    """Rules from a literal collection of (key, value), as version 0 published at the epoch."""
    rows = [(k, v, 0, None) for k, v in pairs]
    return (spark.createDataFrame(rows, RULE_SCHEMA)
            .withColumn("updated_at", F.timestamp_seconds(F.lit(0))))


def rule_feed(spark: SparkSession, path: str, seed: list[tuple[str, str]] | None = None) -> DataFrame:
    """Published rule versions once each (repeats are identical rows), after the optional seed rules."""
    rules = read_table(spark, path).select("rule_key", "rule_value", "version", "updated_at")
    if seed:
        rules = seed_rules(spark, seed).unionByName(rules)
    return rules.distinct()
