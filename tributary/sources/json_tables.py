"""JSON topics as tables with columns of the caller's choice.

The definition lives in the catalog folder (:mod:`tributary.sources.catalog`).  Its properties hold,
next to the topic's name, ``computed`` (column name to SQL expression) and ``watermark``
(column and delay).  The same definition opens as a batch table and as a stream.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.functions import json as J
from tributary.sources.catalog import TableDefinition
from tributary.sources.topics import once_per_position, read_table, stream_table

#: Epoch milliseconds in ``ts`` as a timestamp of whole seconds, null outside the years 1 to 9999.
SECONDS_OF_TS = ("CASE WHEN ts BETWEEN -62135596800000 AND 253402300799999 "
                 "THEN timestamp_seconds((ts - pmod(ts, 1000)) div 1000) END")


def _builder(data_type: T.DataType):
    """How a member becomes a column: texts and whole numbers strictly, other types as far as they convert."""
    if isinstance(data_type, T.StringType):
        return J.string_value
    if isinstance(data_type, (T.LongType, T.IntegerType)):
        return partial(J.whole_value, sql_type=data_type.simpleString())
    return lambda m, t: F.expr(f"try_variant_get({m}, '$', '{data_type.simpleString()}')")


def typed_rows(messages: DataFrame, definition: TableDefinition) -> DataFrame:
    """The columns of ``definition`` read from ``value``, with ``_object`` (is it a JSON object) and ``_value``."""
    fields = T.StructType.fromDDL(definition.columns).fields
    specs = {f.name: ((f.name,), _builder(f.dataType)) for f in fields}
    parsed = J.typed_fields(messages.select(F.col("value").alias("_value")), "_value", {**specs, "_object": "is_object"})
    computed: list[Column] = [F.expr(sql).alias(name) for name, sql in definition.properties.get("computed", {}).items()]
    return parsed.select("*", *computed)


def open_json_table(spark: SparkSession, definition: TableDefinition) -> tuple[DataFrame, DataFrame]:
    """The table's rows, one per message that is a JSON object, and the values of the other messages."""
    topic = read_table(spark, definition.topic_path, spread=True)
    rows = typed_rows(once_per_position(topic.select("topic_partition", "topic_offset", "value")), definition)
    return (rows.where("_object").drop("_object", "_value"),
            rows.where("NOT _object").select(F.col("_value").alias("value")))


def stream_json_table(spark: SparkSession, definition: TableDefinition,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """The table as a stream with its watermark; copies of a position are dropped."""
    topic = stream_table(spark, definition.topic_path, max_files_per_trigger)
    rows = typed_rows(topic.dropDuplicates(["topic_partition", "topic_offset"]), definition)
    rows = rows.where("_object").drop("_object", "_value")
    mark = definition.properties.get("watermark")
    return rows.withWatermark(mark["column"], mark["delay"]) if mark else rows
