"""MySQL statements as columns of text, for databases a job cannot reach itself."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters that a quoted MySQL string writes with a backslash.
ESCAPES = {"\\": "\\\\", "'": "\\'", "\n": "\\n", "\r": "\\r"}


def quoted(text: Column) -> Column:
    """A text as a MySQL string literal; null as NULL."""
    for character, escaped in ESCAPES.items():
        text = F.replace(text, F.lit(character), F.lit(escaped))
    return F.coalesce(F.concat(F.lit("'"), text, F.lit("'")), F.lit("NULL"))


def upsert_statement(table: str, key: str, key_value: Column, texts: dict[str, Column]) -> Column:
    """An insert of one row that updates the row with the same primary key if there is one."""
    sets = [part for i, (name, text) in enumerate(texts.items())
            for part in (F.lit(f"{', ' if i else ''}{name} = "), quoted(text))]
    values = [part for text in texts.values() for part in (F.lit(", "), quoted(text))]
    return F.concat(F.lit(f"INSERT INTO {table} ({', '.join([key, *texts])}) VALUES ("), key_value.cast("string"), *values,
                    F.lit(") ON DUPLICATE KEY UPDATE "), *sets)


def delete_statement(table: str, key: str, key_value: Column) -> Column:
    return F.concat(F.lit(f"DELETE FROM {table} WHERE {key} = "), key_value.cast("string"))
