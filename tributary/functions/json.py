"""Typed reads of top-level JSON fields, evaluated in the JVM.

Messages are parsed once with ``from_json`` into the VARIANT members a query
needs.  Each member's JSON type is read once, and only then converted, so a
number is never mistaken for a string and a quoted number is accepted only
where a field allows it.  :func:`typed_fields` builds these steps as
separate projections, which Catalyst keeps apart because each intermediate
value is used more than once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Variant type names of JSON integers (``schema_of_variant`` spelling).
_INTEGER_TYPES = "('TINYINT', 'SMALLINT', 'INT', 'BIGINT')"
#: ISO-8601 date-time with a zone designator, at most nanosecond digits.
ISO_WITH_ZONE = "^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,9})?(Z|[+-][0-9]{2}:?[0-9]{2})\\\\z"
#: Text accepted as a quoted whole number.
DIGITS = "^[0-9]+\\\\z"


#: Parser options that accept JSON only as the standard defines it.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _closed(text: str) -> Column:
    """The text as the first of two array elements.

    The parser stops after the first complete value.  Only when the text is exactly one
    JSON value does the array hold two elements, the second being the end mark.  The mark
    is a hash of the text, which the text itself can't hold.
    """
    return F.concat(F.lit("["), F.col(text), F.lit(',{"_end":'), F.xxhash64(text).cast("string"), F.lit("}]"))


def is_json_text(text: str) -> Column:
    """Whether the text is exactly one JSON value, of any kind."""
    parts = F.from_json(_closed(text), "array<string>", STRICT)
    mark = F.concat(F.lit('{"_end":'), F.xxhash64(text).cast("string"), F.lit("}"))
    return F.coalesce((F.size(parts) == 2) & (F.get(parts, F.lit(1)) == mark), F.lit(False))


def member_type(m: str) -> Column:
    """Variant type name of a member (``STRING``, ``BIGINT``, ``VOID`` ...), null when absent."""
    return F.expr(f"schema_of_variant({m})")


def string_value(m: str, t: str) -> Column:
    """The member when it is a JSON string, else null (numbers are not strings)."""
    return F.expr(f"CASE WHEN {t} = 'STRING' THEN try_variant_get({m}, '$', 'string') END")


def whole_value(m: str, t: str, sql_type: str = "bigint") -> Column:
    """A JSON integer, or a string of digits, as ``sql_type``; null otherwise or out of range."""
    return F.expr(
        f"CASE WHEN {t} IN {_INTEGER_TYPES} OR {t} RLIKE '^DECIMAL\\\\([0-9]+,0\\\\)$' "
        f"THEN try_variant_get({m}, '$', '{sql_type}') "
        f"WHEN {t} = 'STRING' AND try_variant_get({m}, '$', 'string') RLIKE '{DIGITS}' "
        f"THEN try_cast(try_variant_get({m}, '$', 'string') AS {sql_type}) END")


def event_millis_value(m: str, t: str) -> Column:
    """Event time in epoch ms: a whole number, quoted digits, or ISO-8601 text with a zone (cut to the ms)."""
    text = f"try_variant_get({m}, '$', 'string')"
    iso = F.expr(f"CASE WHEN {t} = 'STRING' AND {text} RLIKE '{ISO_WITH_ZONE}' "
                 f"THEN unix_millis(try_cast({text} AS TIMESTAMP)) END")
    return F.coalesce(whole_value(m, t), iso)


def array_value(m: str, t: str, element_type: str) -> Column:
    """A JSON array as ``ARRAY<element_type>``; null when missing, null or not an array."""
    return F.expr(f"CASE WHEN {t} LIKE 'ARRAY%' THEN "
                  f"transform(try_variant_get({m}, '$', 'array<variant>'), "
                  f"x -> try_variant_get(x, '$', '{element_type}')) END")


def top_level_fields(text: str) -> Column:
    """Names of the top-level members of an object that hold a value other than JSON null.

    Members are read as text, so an object that repeats a name, at any depth, is read too.
    """
    members = F.map_entries(F.from_json(F.col(text), "map<string,string>", STRICT))
    return F.array_distinct(F.transform(F.filter(members, lambda m: m["value"].isNotNull()), lambda m: m["key"]))


#: A typed field: the JSON members it reads and how it is built from (member, type) column names.
FieldSpec = tuple[tuple[str, ...], Callable[..., Column]]


def typed_fields(df: DataFrame, text: str, specs: dict[str, FieldSpec | str]) -> DataFrame:
    """Add typed fields parsed from the JSON column ``text``, parsing each row once.

    ``specs`` maps an output name to either ``(members, build)``, where
    ``build(m1, t1, ...)`` receives the column names of each member and its
    type, or to one of the whole-document fields ``"is_json"``,
    ``"is_object"`` and ``"fields"``.

    Members are read with ``from_json`` into VARIANT fields: the parser still
    checks the whole text but keeps only the members asked for, so long
    unused fields are never copied.  Only the rare rows that are not JSON
    objects are parsed a second time, to tell other JSON values from text that
    is not JSON at all.
    """
    keep = df.columns
    members = sorted({m for s in specs.values() if not isinstance(s, str) for m in s[0]})
    mcol = {m: f"_m_{i}" for i, m in enumerate(members)}
    tcol = {m: f"_t_{i}" for i, m in enumerate(members)}
    schema = ", ".join([f"`{m.replace('`', '``')}`: VARIANT" for m in members] + ["_end: BIGINT"])
    docs = df.select(*keep, F.from_json(_closed(text), f"array<struct<{schema}>>", STRICT).alias("_a"))
    first, end = F.get("_a", F.lit(0)), F.get("_a", F.lit(1))
    is_object = F.coalesce((F.size("_a") == 2) & (end["_end"] == F.xxhash64(text)) & first.isNotNull(), F.lit(False))
    picked = docs.select(*keep, is_object.alias("_object"), *[first.getField(m).alias(mcol[m]) for m in members])
    typed = picked.select(*keep, "_object", *mcol.values(), *[member_type(mcol[m]).alias(tcol[m]) for m in members])
    out = []
    for name, spec in specs.items():
        if spec == "is_object":
            out.append(F.col("_object").alias(name))
        elif spec == "is_json":
            out.append(F.when(F.col("_object"), F.lit(True)).otherwise(is_json_text(text)).alias(name))
        elif spec == "fields":
            out.append(F.when(F.col("_object"), top_level_fields(text)).alias(name))
        else:
            args = [x for m in spec[0] for x in (mcol[m], tcol[m])]
            out.append(spec[1](*args).alias(name))
    return typed.select(*keep, *out)
