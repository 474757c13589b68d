"""Aggregates that users write as create, accumulate, merge and finish, per group or over a running window.

Partial results merge, so a group is summed where its rows lie, and a busy one is spread over many tasks.
"""

from __future__ import annotations

import pickle
from abc import ABC, abstractmethod
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.operators.ordering import in_ranges


class UserAggregate(ABC):
    """An aggregate over some input columns; its state can be any value that Python can pickle."""

    @abstractmethod
    def create(self):
        """The state before the first row."""

    @abstractmethod
    def accumulate(self, state, *values):
        """The state with one more row; a missing value is None."""

    @abstractmethod
    def merge(self, state, later):
        """One state for the rows of both, ``later`` being that of rows further on."""

    @abstractmethod
    def finish(self, state):
        """The result."""


def _rows(frame: pd.DataFrame, inputs: list[str]) -> Iterator[tuple]:
    columns = [[None if v is pd.NA or v != v else v for v in frame[c].astype(object)] for c in inputs]
    return zip(*columns)


def _partial_states(aggregate: UserAggregate, keys: list[str], inputs: list[str]):
    def partial(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            states: dict = {}
            for key, values in zip(_rows(frame, keys), _rows(frame, inputs)):
                states[key] = aggregate.accumulate(states[key] if key in states else aggregate.create(), *values)
            yield pd.DataFrame([(*key, frame["_turn"].iloc[0], pickle.dumps(s)) for key, s in states.items()],
                               columns=[*keys, "_turn", "_state"])
    return partial


def _merged(aggregate: UserAggregate, parts: pd.Series):
    state = aggregate.create()
    for part in parts:
        state = aggregate.merge(state, pickle.loads(part))
    return state


def aggregate_groups(rows: DataFrame, keys: list[str], aggregate: UserAggregate, inputs: list[str], result: str) -> DataFrame:
    """``keys`` and the aggregate of each group, named and typed by ``result`` (``"rate double"``).

    Rows are taken in no particular order.
    """
    typed = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.select(*keys).schema)
    parts = rows.select(*keys, *inputs, F.lit(0).alias("_turn")).mapInPandas(
        _partial_states(aggregate, keys, inputs), f"{typed}, _turn int, _state binary")
    name = result.split()[0]

    def finish(group: pd.DataFrame) -> pd.DataFrame:
        return group[keys].iloc[:1].assign(**{name: [aggregate.finish(_merged(aggregate, group["_state"]))]})

    return parts.groupBy(*keys).applyInPandas(finish, f"{typed}, {result}")


def aggregate_so_far(rows: DataFrame, key: str, order: list[str], aggregate: UserAggregate, inputs: list[str], result: str) -> DataFrame:
    """``rows`` with the aggregate over all rows of the same ``key`` up to each one, by ``order``.

    Whole numbers over 2^53 are exact only in columns without nulls.

    The rows are cut into ranges of key and order.  Each range is reduced to one state a key; the states of earlier
    ranges are merged and handed to the next, which goes on from there.
    """
    ranges = in_ranges(rows, [key], order)
    typed = ranges.select(key).schema[0].dataType.simpleString()
    parts = ranges.select(key, *inputs, F.col("_part").alias("_turn")).mapInPandas(
        _partial_states(aggregate, [key], inputs), f"`{key}` {typed}, _turn int, _state binary")
    # A range may come in several Arrow batches; the place of each keeps their order.  Few keys cross a border.
    parts = parts.withColumn("_place", F.monotonically_increasing_id())
    crossing = parts.groupBy(F.col(key).alias("_key")).agg((F.min("_turn") < F.max("_turn")).alias("_cross")).where("_cross")
    per_range = (parts.join(F.broadcast(crossing), F.col(key).eqNullSafe(F.col("_key")), "left_semi").groupBy(key, "_turn")
                 .applyInPandas(lambda group: group[[key, "_turn"]].iloc[:1].assign(_state=[pickle.dumps(
                     _merged(aggregate, group.sort_values("_place")["_state"]))]), f"`{key}` {typed}, _turn int, _state binary"))
    earlier = Window.partitionBy(key).orderBy("_turn").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_range.select(F.col(key).alias("_key"), F.col("_turn").alias("_range"),
                               F.collect_list("_state").over(earlier).alias("_before"))
    ready = (ranges.join(F.broadcast(carried.where(F.size("_before") > 0)),
                         F.col(key).eqNullSafe(F.col("_key")) & (F.col("_part") == F.col("_range")), "left")
             .drop("_key", "_range"))
    name = result.split()[0]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, state = object(), None
        for frame in frames:
            out = []
            for (current,), before, values in zip(_rows(frame, [key]), frame["_before"], _rows(frame, inputs)):
                if current != now:
                    now, state = current, _merged(aggregate, before if before is not None else ())
                state = aggregate.accumulate(state, *values)
                out.append(aggregate.finish(state))
            yield frame.drop(columns=["_before", "_part"]).assign(**{name: out})

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return ready.sortWithinPartitions("_part", key, *order).mapInPandas(run, f"{kinds}, {result}")
