"""Database targets reached through Spark's JDBC writer.

Rows always move from executors straight to the database; the Spark driver
only issues small DDL and ledger statements over one connection.  Every
micro-batch is written together with its batch id, and a replayed batch
first deletes what its earlier attempt wrote, so retries and restarts add
nothing twice.  The connection URL, table and credentials are arguments.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

@dataclass
class JdbcTable:
    """A database table: URL, name, connection properties and write settings."""

    url: str
    table: str
    properties: dict[str, str] = field(default_factory=dict)
    batch_size: int = 1000
    isolation_level: str = "READ_COMMITTED"
    create_options: str = ""

    def _execute(self, spark: SparkSession, statement: str) -> None:
        jvm = spark.sparkContext._jvm
        props = jvm.java.util.Properties()
        for k, v in self.properties.items():
            props.setProperty(k, v)
        conn = jvm.java.sql.DriverManager.getConnection(self.url, props)
        try:
            conn.createStatement().execute(statement)
        finally:
            conn.close()

    def exists(self, spark: SparkSession) -> bool:
        """Whether the table exists (asks the database's metadata)."""
        jvm = spark.sparkContext._jvm
        props = jvm.java.util.Properties()
        for k, v in self.properties.items():
            props.setProperty(k, v)
        conn = jvm.java.sql.DriverManager.getConnection(self.url, props)
        try:
            meta = conn.getMetaData()
            for name in (self.table, self.table.upper(), self.table.lower()):
                if meta.getTables(None, None, name, None).next():
                    return True
            return False
        finally:
            conn.close()

    def columns(self, spark: SparkSession) -> list[str]:
        """Column names of the table, in order (reads no rows)."""
        return (spark.read.format("jdbc").option("url", self.url).options(**self.properties)
                .option("query", f"SELECT * FROM {self.table} WHERE 1 = 0").load().columns)

    def add_missing_string_columns(self, spark: SparkSession, wanted: list[str]) -> list[str]:
        """Append each missing column, in order, as a string column after the last one."""
        present = set(self.columns(spark))
        added = [c for c in wanted if c not in present]
        for column in added:
            self._execute(spark, f"ALTER TABLE {self.table} ADD COLUMN {column} TEXT")
        return added

    def append_batch(self, df: DataFrame, batch_id: int) -> None:
        """Insert one micro-batch tagged with ``_batch_id``; a replay removes its earlier rows first.

        The table is created on the first write from the frame's schema (all
        columns nullable) with ``create_options`` appended to the DDL.
        """
        tagged = df.select(*[F.when(F.lit(True), F.col(c)).alias(c) for c in df.columns],
                           F.lit(int(batch_id)).cast("bigint").alias("_batch_id"))
        if self.exists(df.sparkSession):
            self._execute(df.sparkSession, f"DELETE FROM {self.table} WHERE _batch_id = {int(batch_id)}")
        (tagged.write.format("jdbc").mode("append").option("url", self.url).option("dbtable", self.table)
         .option("batchsize", self.batch_size).option("isolationLevel", self.isolation_level)
         .option("createTableOptions", self.create_options).options(**self.properties).save())

    def upsert_batch(self, df: DataFrame, keys: list[str], batch_id: int, delete_when: str | None = None) -> None:
        """Stage a micro-batch and apply it with one set-based MERGE keyed by ``keys``.

        Rows matching ``delete_when`` (SQL over the staged columns) delete
        their key instead, e.g. ``cnt = 0`` for an emptied group.
        """
        stage = f"{self.table}_stage"
        (df.write.format("jdbc").mode("overwrite").option("url", self.url).option("dbtable", stage)
         .option("batchsize", self.batch_size).options(**self.properties).save())
        self._execute(df.sparkSession, merge_statement(self.table, stage, df.columns, keys, delete_when))


def merge_statement(table: str, stage: str, columns: list[str], keys: list[str],
                    delete_when: str | None = None) -> str:
    """SQL MERGE applying staged rows to ``table`` by ``keys`` (null keys match null keys).

    Staged rows matching ``delete_when`` delete their key and are never inserted.
    """
    on = " AND ".join(f"(t.{k} = s.{k} OR (t.{k} IS NULL AND s.{k} IS NULL))" for k in keys)
    sets = ", ".join(f"{c} = s.{c}" for c in columns if c not in keys)
    delete = f"WHEN MATCHED AND ({delete_when}) THEN DELETE " if delete_when else ""
    insert_guard = f"AND NOT ({delete_when}) " if delete_when else ""
    update = f"WHEN MATCHED THEN UPDATE SET {sets} " if sets else ""
    return (f"MERGE INTO {table} t USING {stage} s ON {on} {delete}{update}"
            f"WHEN NOT MATCHED {insert_guard}THEN INSERT ({', '.join(columns)}) "
            f"VALUES ({', '.join('s.' + c for c in columns)})")


def sharded_append(df: DataFrame, targets: list[JdbcTable], key: str, batch_id: int) -> None:
    """Write each row to exactly one target, chosen by a hash of ``key`` (replays land on the same target)."""
    shards = len(targets)
    tagged = df.withColumn("_shard", F.pmod(F.xxhash64(F.col(key)), F.lit(shards))).persist()
    try:
        for number, target in enumerate(targets):
            target.append_batch(tagged.where(F.col("_shard") == number).drop("_shard"), batch_id)
    finally:
        tagged.unpersist()
