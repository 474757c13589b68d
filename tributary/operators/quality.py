"""Message validation and schema drift of JSON payloads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def record_problem(value: str, is_json: str, is_object: str, news_entry_id: str, ts: str) -> Column:
    """First reason a message cannot become an ``(id, ts)`` record, or null when it can."""
    return (F.when(F.col(value).isNull(), F.lit("null_value"))
            .when(~F.col(is_json), F.lit("not_json"))
            .when(~F.col(is_object), F.lit("not_object"))
            .when(F.col(news_entry_id).isNull(), F.lit("missing_id"))
            .when(F.col(ts).isNull(), F.lit("bad_ts")))


def field_drift(df: DataFrame, fields: str, seen_at: str) -> DataFrame:
    """Per top-level field name: messages carrying it and first and last time it was seen."""
    exploded = df.select(F.explode(fields).alias("field"), seen_at)
    return exploded.groupBy("field").agg(F.count(F.lit(1)).alias("n_messages"),
                                         F.min(seen_at).alias("first_seen"), F.max(seen_at).alias("last_seen"))
