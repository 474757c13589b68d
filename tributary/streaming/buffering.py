"""Count-buffered release: hold messages until exactly a threshold are waiting, then release them together.

Buffers are per topic partition and fill in offset order; the i-th message
of a partition (from 0) belongs to flush ``i // threshold``.  The streaming
form keeps the pending remainder in checkpointed group state, so it survives
a restart and is released once enough later messages arrive.  It handles offsets as unbroken runs, of which
a topic partition has few, however many messages a micro-batch brings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tributary.operators.ordering import prior_running_sum

OUTPUT_SCHEMA = "topic_partition int, topic_offset bigint, flush_no bigint"
STATE_SCHEMA = "firsts array<bigint>, lasts array<bigint>, next_flush bigint"


def released_batch(messages: DataFrame, threshold: int) -> DataFrame:
    """Batch form: released messages of a whole topic with their flush number."""
    if threshold < 1:
        raise ValueError("threshold must be positive")
    ones = messages.select("topic_partition", "topic_offset", F.lit(1).alias("_one"))
    indexed = prior_running_sum(ones, ["topic_offset"], "_one", "_i", keys=["topic_partition"])
    totals = messages.groupBy("topic_partition").agg(F.count(F.lit(1)).alias("_n"))
    flush = F.floor(F.col("_i") / F.lit(threshold)).cast("bigint")
    complete = F.floor(F.col("_n") / F.lit(threshold)).cast("bigint")
    return (indexed.join(totals, "topic_partition")
            .select("topic_partition", "topic_offset", flush.alias("flush_no"), complete.alias("_complete"))
            .where(F.col("flush_no") < F.col("_complete")).drop("_complete"))


def _run_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The unbroken runs of offsets in each Arrow batch."""
    for batch in batches:
        partition, offset = (column.to_numpy() for column in batch.columns)
        order = np.lexsort((offset, partition))
        partition, offset = partition[order], offset[order]
        opens = np.append(True, (np.diff(offset) != 1) | (np.diff(partition) != 0))[:len(offset)]
        first = np.flatnonzero(opens)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (
            partition[first], offset[first], offset[np.append(first[1:], len(offset)) - 1] if len(first) else offset)],
            ["topic_partition", "first", "last"])


def cut_runs(first: np.ndarray, last: np.ndarray, threshold: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs cut wherever ``threshold`` offsets are complete: first and last offset of each piece, and its group's number.

    The group after the last complete one holds what is left.
    """
    order = np.argsort(first)
    first, last = first[order], last[order]
    at = np.append(0, np.cumsum(last - first + 1))
    low = np.union1d(at[:-1], np.arange(0, at[-1], threshold))
    run = np.searchsorted(at, low, "right") - 1
    start = first[run] + low - at[run]
    return start, start + np.diff(np.append(low, at[-1])) - 1, low // threshold


def _joined(first: np.ndarray, last: np.ndarray) -> tuple[list[int], list[int]]:
    opens = np.append(True, first[1:] != last[:-1] + 1)[:len(first)]
    return first[opens].tolist(), last[np.append(opens[1:], True)[:len(first)]].tolist()


def _release(threshold: int):
    def release(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        firsts, lasts, next_flush = state.get if state.exists else ([], [], 0)
        new = pd.concat(list(batches))
        first, last, group = cut_runs(np.append(np.array(firsts, np.int64), new["first"]),
                                      np.append(np.array(lasts, np.int64), new["last"]), threshold)
        full = int((last - first + 1).sum()) // threshold
        state.update((*_joined(first[group == full], last[group == full]), int(next_flush) + full))
        done = group < full
        yield pd.DataFrame({"topic_partition": key[0], "first": first[done], "last": last[done],
                            "flush_no": int(next_flush) + group[done]})
    return release


def released_stream(messages: DataFrame, threshold: int) -> DataFrame:
    """Streaming form: group state per topic partition holds the runs of fewer than ``threshold`` pending offsets.

    Offsets arriving in one micro-batch are put in order before they are released,
    so within a partition flushes follow offset order.
    """
    runs = messages.select("topic_partition", "topic_offset").mapInArrow(
        _run_batches, "topic_partition int, first bigint, last bigint")
    released = runs.groupBy("topic_partition").applyInPandasWithState(
        _release(threshold), "topic_partition int, first bigint, last bigint, flush_no bigint", STATE_SCHEMA, "append",
        GroupStateTimeout.NoTimeout)
    return released.select("topic_partition", F.explode(F.sequence("first", "last")).alias("topic_offset"), "flush_no")
