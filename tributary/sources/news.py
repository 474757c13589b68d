"""Typed fields of the news message topic.

A news message value is a JSON object with ``news_entry_id``, ``country``,
``language``, ``impression``, ``click`` and ``ts`` (event time, epoch ms), and
optionally ``device``, ``channel``, ``slots`` and ``tags``.  Values are dirty:
any field may be missing or null, numbers may be quoted, ``ts`` may be ISO
text, and some values are not JSON objects at all.

:func:`parse_news` parses each value once and exposes the fields requested.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from tributary.functions import json as J

#: Field name -> JSON members read and how the typed value is built.
NEWS_FIELDS: dict[str, J.FieldSpec | str] = {
    "is_json": "is_json",
    "is_object": "is_object",
    "fields": "fields",
    "news_entry_id": (("news_entry_id",), J.string_value),
    "country": (("country",), J.string_value),
    "language": (("language",), J.string_value),
    "device": (("device",), J.string_value),
    "channel": (("channel",), J.string_value),
    "impression": (("impression",), J.whole_value),
    "click": (("click",), J.whole_value),
    "impression32": (("impression",), lambda m, t: J.whole_value(m, t, "int")),
    "click32": (("click",), lambda m, t: J.whole_value(m, t, "int")),
    "ts": (("ts",), J.whole_value),
    "ts_text": (("ts",), J.string_value),
    "event_ms": (("ts",), J.event_millis_value),
    "slots": (("slots",), lambda m, t: J.array_value(m, t, "int")),
    "tags": (("tags",), lambda m, t: J.array_value(m, t, "string")),
}


def parse_news(df: DataFrame, fields: Iterable[str]) -> DataFrame:
    """Add the named typed fields to a topic DataFrame; its ``value`` is parsed once per row."""
    fields = list(fields)
    unknown = [f for f in fields if f not in NEWS_FIELDS]
    if unknown:
        raise ValueError(f"unknown news fields: {unknown}")
    return J.typed_fields(df, "value", {f: NEWS_FIELDS[f] for f in fields})


def keep_rows(df: DataFrame, condition, columns: list) -> DataFrame:
    """Rows meeting ``condition``, projected to ``columns``, evaluating the condition once per row.

    A plain filter on parsed fields would be pushed below the parsing
    projections and re-parse the JSON for every field it tests; emitting each
    kept row from a generator (zero or one element) keeps the parse single.
    """
    from pyspark.sql import functions as F

    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    return df.select(F.inline(F.when(condition, F.array(F.struct(*cols)))))


def require_fields(df: DataFrame, columns: list[str]) -> DataFrame:
    """Fail the job on the first row where a required field is null (strict parsing).

    The check is a JVM expression (``raise_error``), evaluated with the rest of
    the projection; use a quarantine instead to keep going past bad messages.
    """
    from pyspark.sql import functions as F

    checked = []
    for name in columns:
        message = F.concat(F.lit(f"required field {name} is missing in message at "),
                           F.col("topic_partition").cast("string"), F.lit("/"), F.col("topic_offset").cast("string"))
        checked.append(F.when(F.col(name).isNull(), F.raise_error(message)).otherwise(F.col(name)).alias(name))
    others = [c for c in df.columns if c not in columns]
    return df.select(*others, *checked).select(*df.columns)
