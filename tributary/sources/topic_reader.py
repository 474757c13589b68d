"""Exported topics as streams that follow arrival order and keep their own offsets.

The files of an export hold one topic partition after the other, so a stream of files hands over
messages far from the order in which they arrived.  This source cuts the topic by arrival time
instead: a micro-batch holds the messages of all topic partitions up to one point in time.  What
has been read is kept in the query's checkpoint as the next offset of each topic partition, as a Kafka source does.
Every position comes once, so nothing about single messages has to be remembered.

Files are found and planned by their footers alone.  Only the three position columns of a
micro-batch are looked at before it is handed out to tasks, in slices about as long as a row group.

A row group holds one topic partition over a long time, so every micro-batch reads most row groups
again.  Unless a size is given, what waits is therefore cut into few micro-batches, however long the topic is.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from tributary.session import fresh_dir

#: Where no size is given, a micro-batch holds about this many messages, or this share of a topic if that is more.
BATCH_MESSAGES, BATCH_SHARE = 1_000_000, 1 / 3
#: Offsets that one task reads at least, where there are as many, and what it holds at a time: rows, and bytes of a column.
TASK_OFFSETS, READ_ROWS, READ_BYTES = 50_000, 10_000, 1 << 20

_POSITION = ["topic_partition", "topic_offset", "broker_ts"]


class RowGroup(NamedTuple):
    """A row group of a file with the least and greatest values of its position columns."""

    file: str
    number: int
    rows: int
    partitions: tuple[int, int]
    offsets: tuple[int, int]
    arrival: tuple[int, int]


class Slice(InputPartition):
    """Offsets ``first`` to ``end`` (exclusive) of a topic partition, and the row groups that may hold them."""

    def __init__(self, partition: int, first: int, end: int, groups: dict[str, list[int]], schema: pa.Schema):
        self.partition, self.first, self.end, self.groups, self.schema = partition, first, end, groups, schema


def _opened(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub(r"^file:/+", "/", path))


def _micros(value: pa.Scalar) -> int:
    return value.cast(pa.timestamp("us", value.type.tz)).value


def _row_groups(fragment: ds.ParquetFileFragment) -> Iterator[RowGroup]:
    """The row groups of a file by its footer; old timestamp formats have no statistics, so that column is read."""
    for group in fragment.row_groups:
        if group.num_rows:
            stats = {name: (v["min"], v["max"]) for name, v in (group.statistics or {}).items()}
            missing = [name for name in _POSITION if name not in stats]
            if missing:
                read = fragment.subset(row_group_ids=[group.id]).to_table(columns=missing)
                stats |= {name: tuple(pc.min_max(read[name]).values()) for name in missing}
            partitions, offsets, arrival = ([v if isinstance(v, pa.Scalar) else pa.scalar(v) for v in stats[c]] for c in _POSITION)
            yield RowGroup(fragment.path, group.id, group.num_rows, tuple(v.as_py() for v in partitions),
                           tuple(v.as_py() for v in offsets), tuple(map(_micros, arrival)))


class TopicReader(DataSourceStreamReader):
    """Plans micro-batches on the driver's side and reads slices in tasks.

    An offset of the stream holds ``next``, the next offset of each topic partition, ``first``, where
    topic partitions begin that are new to the batch, and ``until``, the arrival time it ends at.
    """

    def __init__(self, options: dict[str, str]):
        self.files, self.path = _opened(options["path"])
        self.limit = int(options["messagesPerBatch"]) if "messagesPerBatch" in options else None
        self.start = json.loads(options.get("startingOffsets", "{}"))
        self.newest = options.get("startingAt") == "latest"
        self.at: dict | None = None
        self.known: dict[str, list[RowGroup]] = {}

    def initialOffset(self) -> dict:
        following = self.start
        if self.newest:
            table = self._table()
            until = max((g.arrival[1] + 1 for g in self._row_groups(table)), default=0)
            following = self._read_ahead(table, {}, until)[0] | self.start
        return {"next": following, "first": {}, "until": -2**62}

    def _table(self) -> ds.Dataset:
        return ds.dataset(self.path, format="parquet", filesystem=self.files)

    def _row_groups(self, table: ds.Dataset) -> list[RowGroup]:
        for fragment in table.get_fragments():
            if fragment.path not in self.known:
                self.known[fragment.path] = list(_row_groups(fragment))
        return [group for groups in self.known.values() for group in groups]

    def _cut(self, groups: list[RowGroup], since: int) -> int:
        """The arrival time by which about ``limit`` messages have come after ``since``, supposing steady arrival in a row group."""
        times = np.unique([since, *(t for g in groups for t in (g.arrival[0], g.arrival[1] + 1) if t > since)])
        low, high = (np.array([g.arrival[i] + i for g in groups], float) for i in (0, 1))
        rows = np.array([g.rows for g in groups])
        come = np.array([(rows * np.clip((t - low) / (high - low), 0, 1)).sum() for t in times])
        limit = self.limit or max(BATCH_MESSAGES, rows.sum() * BATCH_SHARE)
        return int(max(np.interp(come[0] + limit, come, times), since + 1))

    @staticmethod
    def _read_ahead(table: ds.Dataset, positions: dict, until: int) -> tuple[dict, dict]:
        """The next offsets once everything that arrived before ``until`` is read, and where new topic partitions begin."""
        kind = table.schema.field("broker_ts").type
        fresh = ~ds.field("topic_partition").isin([int(p) for p in positions])
        for partition, position in positions.items():
            fresh |= (ds.field("topic_partition") == int(partition)) & (ds.field("topic_offset") >= position)
        fresh &= ds.field("broker_ts") < pa.scalar(until, pa.timestamp("us", kind.tz)).cast(kind)
        following, first = dict(positions), {}
        for batch in table.scanner(columns=_POSITION[:2], filter=fresh).to_batches():
            ranges = pa.Table.from_batches([batch]).group_by("topic_partition").aggregate(
                [("topic_offset", "min"), ("topic_offset", "max")])
            for r in ranges.to_pylist():
                name = str(r["topic_partition"])
                following[name] = max(following.get(name, 0), r["topic_offset_max"] + 1)
                if name not in positions:
                    first[name] = min(first.get(name, r["topic_offset_min"]), r["topic_offset_min"])
        return following, first

    def latestOffset(self) -> dict:
        self.at = self.at or self.initialOffset()
        table = self._table()
        groups = self._row_groups(table)
        if not groups:
            return self.at
        end = max(g.arrival[1] + 1 for g in groups)
        until = max(self.at["until"], min(g.arrival[0] for g in groups))
        while True:  # ends with the first messages found, or at the end of the topic
            until = min(self._cut(groups, until), end) if until < end else until
            following, first = self._read_ahead(table, self.at["next"], until)
            if following != self.at["next"]:
                self.at = {"next": following, "first": first, "until": until}
                return self.at
            if until >= end:
                return self.at

    def partitions(self, start: dict, end: dict) -> list[Slice]:
        self.at = self.at or end  # after a restart, Spark asks for the last planned batch first
        table = self._table()
        groups, slices = self._row_groups(table), []
        for name, last in end["next"].items():
            partition, first = int(name), start["next"].get(name, end["first"].get(name, last))
            near = [g for g in groups if g.partitions[0] <= partition <= g.partitions[1]
                    and g.offsets[0] < last and g.offsets[1] >= first]
            size = max([TASK_OFFSETS, *(g.rows for g in near)])
            for low in range(first, last, size):
                high, holding = min(low + size, last), {}
                for g in near:
                    if g.offsets[0] < high and g.offsets[1] >= low:
                        holding.setdefault(g.file, []).append(g.number)
                slices.append(Slice(partition, low, high, holding, table.schema))
        return slices

    def read(self, partition: Slice) -> Iterator[pa.RecordBatch]:
        read = np.zeros(partition.end - partition.first, dtype=bool)
        for file, numbers in partition.groups.items():
            with self.files.open_input_file(file) as source:
                rows = pq.ParquetFile(source, buffer_size=READ_BYTES, pre_buffer=False)
                for batch in rows.iter_batches(READ_ROWS, row_groups=numbers, use_threads=False):
                    places = batch["topic_offset"].to_numpy() - partition.first
                    wanted = np.flatnonzero((batch["topic_partition"].to_numpy() == partition.partition)
                                            & (places >= 0) & (places < len(read)))
                    wanted = wanted[np.unique(places[wanted], return_index=True)[1]]  # copies of a delivery come once
                    wanted = wanted[~read[places[wanted]]]
                    read[places[wanted]] = True
                    if len(wanted):
                        yield _as_planned(batch.take(pa.array(wanted)), partition.schema)


def _as_planned(batch: pa.RecordBatch, schema: pa.Schema) -> pa.RecordBatch:
    """The columns of the topic's schema, null where a file lacks one, with arrival times as Spark keeps them."""
    kinds = {field.name: field.type for field in schema} | {"broker_ts": pa.timestamp("us", "UTC")}
    present = set(batch.schema.names)
    return pa.RecordBatch.from_arrays([pc.cast(batch[name], kind) if name in present else pa.nulls(batch.num_rows, kind)
                                       for name, kind in kinds.items()], names=list(kinds))


class TopicExport(DataSource):
    """The format ``topic_export``; its options are those of :func:`ordered_topic`."""

    @classmethod
    def name(cls) -> str:
        return "topic_export"

    def streamReader(self, schema) -> TopicReader:
        return TopicReader(self.options)


def _within_reach(spark: SparkSession, path: str) -> str:
    """The path, or where Spark knows its file system and Arrow doesn't, a copy in the shared checkpoint folder."""
    try:
        _opened(path)
        return path
    except (pa.ArrowInvalid, OSError):
        copy = fresh_dir(spark, "topic-copy")
        spark.read.parquet(path).write.parquet(copy)
        return copy


def ordered_topic(spark: SparkSession, path: str, messages_per_batch: int | None = None,
                  committed: dict[int, int] | None = None, start: str = "earliest") -> DataFrame:
    """An exported topic as a stream in arrival order, one row per position.

    ``path`` is a Parquet file or folder.  On a file system Arrow knows (local, HDFS, S3, GCS) files may be added
    while the stream runs, as long as each topic partition's offsets only grow.  From any other the topic is copied
    when the stream starts, and files added later are read by the next run.  Topic partitions in ``committed``
    start at that offset, others at their ``earliest`` message or after the ``latest``.  Run it with
    :func:`tributary.streaming.runner.run_to_end`, or with a processing-time trigger.
    """
    spark.dataSource.register(TopicExport)
    if start not in ("earliest", "latest"):
        raise ValueError("start must be 'earliest' or 'latest'")
    path = _within_reach(spark, path)
    options = {"path": path, "startingAt": start, "startingOffsets": json.dumps({str(p): int(o) for p, o in (committed or {}).items()})}
    if messages_per_batch:
        options["messagesPerBatch"] = str(messages_per_batch)
    return spark.readStream.format("topic_export").schema(spark.read.parquet(path).schema).options(**options).load()
