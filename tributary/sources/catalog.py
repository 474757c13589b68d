"""Table definitions kept in a persistent catalog folder and reopened by name.

A definition names the table's columns, the topic export it reads, the value
format and free-form properties.  It is stored as one JSON record under
``<catalog>/<database>/<table>`` with Spark's own writer, so it lives on the
same shared storage as the data and can be reopened from any new session.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: One CSV record of two fields, each plain or double-quoted (with "" for a quote): a name and an optional integer.
#: Possessive groups keep long names off the matcher's stack.  Written for a SQL literal, hence the doubled backslash.
CSV_NAME_AGE = '^(?:"((?:[^"]++|"")*+)"|([^",][^,]*+)?),(?:(-?[0-9]+)?|"(-?[0-9]+)?")\\\\z'


@dataclass
class TableDefinition:
    database: str
    name: str
    columns: str
    topic_path: str
    value_format: str
    properties: dict[str, str] = field(default_factory=dict)


def save_definition(spark: SparkSession, catalog: str, definition: TableDefinition) -> str:
    """Store a new definition; returns its folder.  An existing table of the same name is an error."""
    path = f"{catalog.rstrip('/')}/{definition.database}/{definition.name}"
    spark.createDataFrame([(json.dumps(asdict(definition)),)], "value string").coalesce(1) \
        .write.mode("errorifexists").text(path)
    return path


def load_definition(spark: SparkSession, catalog: str, database: str, name: str) -> TableDefinition:
    """Read a stored definition back by database and table name."""
    text = spark.read.text(f"{catalog.rstrip('/')}/{database}/{name}").first()
    if text is None:
        raise KeyError(f"no table {database}.{name} in {catalog}")
    return TableDefinition(**json.loads(text[0]))


#: SQL for the parts of a ``name,age`` line, shared by the DataFrame parser and the catalog view.
_AGE_TEXT_SQL = f"concat(regexp_extract(value, '{CSV_NAME_AGE}', 3), regexp_extract(value, '{CSV_NAME_AGE}', 4))"
NAME_SQL = (f"CASE WHEN value LIKE '\"%' THEN replace(regexp_extract(value, '{CSV_NAME_AGE}', 1), '\"\"', '\"') "
            f"ELSE regexp_extract(value, '{CSV_NAME_AGE}', 2) END")
AGE_SQL = f"CASE WHEN {_AGE_TEXT_SQL} <> '' THEN try_cast({_AGE_TEXT_SQL} AS INT) END"
PARSES_SQL = (f"coalesce(value RLIKE '{CSV_NAME_AGE}', false) AND "
              f"({_AGE_TEXT_SQL} = '' OR try_cast({_AGE_TEXT_SQL} AS INT) IS NOT NULL)")


def parse_name_age_csv(topic: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed ``(name, age)`` rows and the unparsable messages of a CSV topic.

    A line parses when it holds exactly two fields and the age is empty or an
    optional minus sign and digits within 32 bits.
    """
    typed = topic.select("*", F.expr(PARSES_SQL).alias("_ok"), F.expr(NAME_SQL).alias("name"),
                         F.expr(AGE_SQL).alias("age"))
    return typed.where("_ok").select("name", "age"), typed.where("NOT _ok").drop("_ok", "name", "age")


def register_view(spark: SparkSession, definition: TableDefinition, location: str | None = None) -> str:
    """Create ``database.name`` in the session catalog as a view over the topic, with the definition's properties.

    With a metastore-backed catalog the view outlives the application; with
    Spark's in-memory catalog it is visible to every session of this one.
    ``location`` places a newly created database's folder (default: the
    warehouse).  Returns the qualified name.
    """
    if definition.value_format != "csv" or definition.columns != "name STRING, age INT":
        raise ValueError("only the CSV (name STRING, age INT) layout is supported")
    qualified = f"{definition.database}.{definition.name}"
    props = {"topic_path": definition.topic_path, "format": definition.value_format, **definition.properties}
    props_sql = ", ".join(f"'{k}' = '{v}'" for k, v in props.items())
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {definition.database}{where}")
    spark.sql(f"""CREATE OR REPLACE VIEW {qualified} (name, age) TBLPROPERTIES ({props_sql}) AS
        SELECT {NAME_SQL} AS name, {AGE_SQL} AS age
        FROM (SELECT DISTINCT topic_partition, topic_offset, value FROM parquet.`{definition.topic_path}`)
        WHERE {PARSES_SQL}""")
    return qualified


#: Two comma-separated fields, each plain or double-quoted.
CSV_TWO_FIELDS = r'^(?:"(?:[^"]++|"")*+"|[^",][^,]*+|),([^,"]*+|"(?:[^"]++|"")*+")\z'


def csv_problem(value: str = "value") -> F.Column:
    """First reason a profile line is not a ``(name, age)`` record, or null when it is one."""
    line = F.col(value)
    age_text = F.regexp_replace(F.regexp_extract(line, CSV_TWO_FIELDS, 1), r'^"|"\z', "")
    return (F.when(line.isNull(), F.lit("null_value"))
            .when(line == "", F.lit("empty_line"))
            .when(~line.rlike(CSV_TWO_FIELDS), F.lit("not_two_fields"))
            .when(~age_text.rlike(r"^(-?[0-9]+)?\z"), F.lit("bad_age"))
            .when((age_text != "") & age_text.try_cast("int").isNull(), F.lit("age_out_of_range")))


def open_table(spark: SparkSession, definition: TableDefinition) -> DataFrame:
    """The typed rows of a catalog table, registered as a temporary view under its name."""
    if definition.value_format != "csv" or definition.columns != "name STRING, age INT":
        raise ValueError("only the CSV (name STRING, age INT) layout is supported")
    topic = spark.read.parquet(definition.topic_path).dropDuplicates(["topic_partition", "topic_offset"])
    rows, _ = parse_name_age_csv(topic)
    rows.createOrReplaceTempView(definition.name)
    return spark.table(definition.name)
