"""Message topics exported as tables, read in batch or as a stream.

A topic row carries ``topic_partition``, ``topic_offset``, ``broker_ts`` and a
``value``.  A position (partition, offset) identifies a message: rows repeating
a position are copies of one delivery and count once, while a producer's
re-send gets a new offset and counts again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

POSITION = ["topic_partition", "topic_offset"]
ARRIVAL_ORDER = ["broker_ts", "topic_partition", "topic_offset"]


#: Setting: number of partitions topics are dealt to before their values are parsed.  Unset, the scan decides.
#: Worth setting where an export is one large row group, which one task would otherwise parse alone.
INPUT_PARTITIONS = "spark.tributary.inputPartitions"


def read_table(spark: SparkSession, path: str, spread: bool = False) -> DataFrame:
    """Batch read of an exported topic or feed (Parquet).

    With ``spread`` (for topics whose values are parsed next) the rows are dealt
    to :data:`INPUT_PARTITIONS` partitions, if the session sets it.
    """
    df = spark.read.parquet(path)
    return spread_rows(df) if spread else df


def spread_rows(df: DataFrame) -> DataFrame:
    """The rows dealt to :data:`INPUT_PARTITIONS` partitions, if the session sets it."""
    partitions = df.sparkSession.conf.get(INPUT_PARTITIONS, None)
    return df.repartition(int(partitions)) if partitions else df


def stream_table(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of Parquet exports.

    ``path`` is a folder of part files, or one file, in which case its folder is
    watched with a file-name filter.  The schema is taken from the data once,
    as file streams need a fixed schema.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.endswith(".parquet") and not os.path.isdir(path):
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def once_per_position(df: DataFrame) -> DataFrame:
    """Keep one row per (topic_partition, topic_offset).

    Copies of a position are identical rows, so any projection of them that
    keeps the position columns is identical too, and ``distinct`` gives one
    row per position.  Apply it to the narrow projection a job needs: every
    column is then a grouping key, which Spark aggregates with a hash table
    (pre-aggregated map-side) instead of sorting variable-width buffers.
    """
    return df.distinct()


def from_committed_positions(df: DataFrame, committed: dict[int, int] | None = None,
                             start: str = "earliest") -> DataFrame:
    """Messages at or after each partition's committed next offset.

    Partitions without a committed position start at the earliest message, or
    contribute nothing when ``start`` is ``latest``.  Plain comparisons, one for each
    committed partition, let Parquet skip the row groups before the positions.
    """
    if start not in ("earliest", "latest"):
        raise ValueError("start must be 'earliest' or 'latest'")
    committed = {int(p): int(o) for p, o in (committed or {}).items()}
    partition, offset = F.col("topic_partition"), F.col("topic_offset")
    if start == "latest":
        wanted = F.lit(False)
    else:
        wanted = ~partition.isin(list(committed)) if committed else F.lit(True)
    for number, position in sorted(committed.items()):
        wanted = wanted | ((partition == number) & (offset >= position))
    return df.where(wanted)
