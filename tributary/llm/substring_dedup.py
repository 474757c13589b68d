"""Removes passages that occur more than once, with a full-text index for each shard.

A window is 35 consecutive words.  Each window is named after one run of eight words
inside it, the one with the least hash; equal windows get equal names.
Neighbouring windows with one name form a stretch.  Only stretches whose name occurs
again are looked at: they are dealt to shards by name, each shard is indexed, and all
windows of its stretches are searched in the index.

Where many texts share a passage, the windows across its ends hold each text's own words but share one name.  The windows
of a name with more words than a shard takes are told apart by a hash of all their words, and counted by it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .fm_index import Index
from .tables import numbered, saved, stored
from .words import FACTORS, blocks, mixed, words

WINDOW = 35
NAME = 8
#: Words that are read as one symbol of the index; a window is a whole number of them.
PACK = 5
#: Words of distinct stretches in one shard.
SHARD_WORDS = 1_000_000

_FACTOR = 0xD1342543DE82EF95
_INVERSE = pow(_FACTOR, -1, 2**64)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(count, np.uint64(base))))


def _stretch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches of each text: name, hash of all their words, first window and number of windows."""
    for batch in batches:
        row = batch.column(0).to_numpy()
        for block in blocks(batch.column(1)):
            found = words(block)
            count = len(found.number)
            if count < WINDOW:
                continue
            owner = np.repeat(np.arange(len(found.bounds) - 1), np.diff(found.bounds))
            start = np.flatnonzero(owner[:count - WINDOW + 1] == owner[WINDOW - 1:])
            if not start.size:
                continue
            runs = np.zeros(count - NAME + 1, np.uint64)
            for i in range(NAME):
                runs += found.number[i:count - NAME + 1 + i] * FACTORS[i]
            runs = mixed(runs)
            least = np.lib.stride_tricks.sliding_window_view(runs, WINDOW - NAME + 1).argmin(axis=1)
            name = start + least[start]
            fresh = np.append(True, (name[1:] != name[:-1]) | (owner[start[1:]] != owner[start[:-1]]))
            opens = np.flatnonzero(fresh)
            size = np.diff(opens, append=len(start))
            first = start[opens]
            sums = np.append(np.uint64(0), np.cumsum(found.number * _powers(_FACTOR, count - 1)))
            body = (sums[first + size + WINDOW - 1] - sums[first]) * _powers(_INVERSE, count)[first]
            text = owner[first]
            yield pa.RecordBatch.from_arrays(
                [pa.array(row[block.first + text]), pa.array(runs[name[opens]].view(np.int64)),
                 pa.array(mixed(body + size.astype(np.uint64)).view(np.int64)),
                 pa.array((first - found.bounds[text]).astype(np.int32)), pa.array(size.astype(np.int32))],
                ["row", "name", "body", "start", "size"])


def _wanted_words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[pa.Array], np.ndarray, np.ndarray]]:
    """For each text: name, body and copies of its wanted stretches, the numbers of their words, and their bounds."""
    for batch in batches:
        wanted = batch.column(0)
        for block in blocks(batch.column(1)):
            found = words(block)
            for i in range(block.first, block.last):
                part = wanted[i].values
                name, body, start, size, copies = (part.field(k).to_numpy(zero_copy_only=False) for k in range(5))
                begin = found.bounds[i - block.first] + start
                length = size.astype(np.int64) + WINDOW - 1
                at = np.concatenate([[0], np.cumsum(length)])
                picked = np.arange(at[-1]) + np.repeat(begin - at[:-1], length)
                yield [pa.array(name), pa.array(body), pa.array(copies)], found.number[picked], at


def _word_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of the wanted stretches of each text."""
    for head, numbers, at in _wanted_words(batches):
        short = (numbers >> np.uint64(32)).astype(np.uint32).view(np.int32)
        yield pa.RecordBatch.from_arrays([*head, pa.ListArray.from_arrays(at.astype(np.int32), short)],
                                         ["name", "body", "copies", "words"])


def _window_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every window of the wanted stretches of each text, with a 128-bit hash of its words."""
    for head, numbers, at in _wanted_words(batches):
        size = np.diff(at) - WINDOW + 1
        owner = np.repeat(np.arange(len(size)), size)
        low = np.arange(len(owner)) - np.repeat(np.cumsum(size) - size, size)
        first, hashes = at[:-1][owner] + low, []
        for half in range(2):
            values, total = mixed(numbers, half), np.zeros(len(owner), np.uint64)
            for i in range(WINDOW):
                total = total * np.uint64(_FACTOR) + values[first + i]
            hashes.append(pa.array(mixed(total).view(np.int64)))
        yield pa.RecordBatch.from_arrays([*(column.take(pa.array(owner)) for column in head), pa.array(low.astype(np.int32)), *hashes],
                                         ["name", "body", "copies", "low", "window_a", "window_b"])


def repeated_windows(sequences: np.ndarray, bounds: np.ndarray, copies: np.ndarray) -> np.ndarray:
    """For each place in ``sequences``: whether the window that starts there occurs again.

    ``bounds`` parts the sequences, and ``copies`` says how often each of them occurs.
    Runs of five words become the symbols of the index; a run that occurs once ends a search at once.
    """
    length = np.diff(bounds)
    out = np.zeros(len(sequences), bool)
    padded = np.concatenate([sequences.view(np.uint32).astype(np.uint64), np.zeros(PACK, np.uint64)])
    packed = sum(mixed(padded[i:len(sequences) + i], i) * FACTORS[i] for i in range(PACK))
    ends = np.repeat(bounds[1:], length)
    whole = np.arange(len(sequences)) + PACK <= ends
    _, kind, often = np.unique(packed[whole], return_inverse=True, return_counts=True)
    numbers = np.where(often > 1, np.cumsum(often > 1) + 1, 1)
    symbols = np.zeros(len(sequences) + len(length), np.int64)
    owner = np.repeat(np.arange(len(length)), length)
    place = np.arange(len(sequences)) + owner  # one more place closes each sequence
    symbols[place[whole]] = numbers[kind]
    parts = bounds + np.arange(len(bounds))
    of = np.repeat(np.arange(len(length)), length + 1)
    starts = np.flatnonzero(np.arange(len(sequences)) + WINDOW <= ends)
    out[starts[copies[owner[starts]] > 1]] = True
    starts = starts[copies[owner[starts]] == 1]
    patterns = symbols[place[starts][:, None] + np.arange(0, WINDOW, PACK)]
    likely = (patterns > 1).all(axis=1)
    if likely.any():
        index = Index(symbols, parts[:-1][of], parts[1:][of] - 1, PACK)
        out[starts[likely]] = index.repeated(patterns[likely])
    return out


def _search_shard(table: pa.Table) -> pa.Table:
    """Runs of repeated windows (``low`` to ``high``) in each distinct stretch of a shard."""
    lists = table["words"].combine_chunks()
    bounds = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())]).astype(np.int64)
    again = repeated_windows(lists.flatten().to_numpy(), bounds, table["copies"].to_numpy())
    again = np.append(again, False)  # the last 34 places of a stretch start no window, so runs never touch
    edges = np.flatnonzero(np.diff(np.append(False, again).astype(np.int8)))
    low, high = edges[::2], edges[1::2] - 1
    owner = np.searchsorted(bounds, low, "right") - 1
    return pa.table({"name": table["name"].take(pa.array(owner)), "body": table["body"].take(pa.array(owner)),
                     "low": pa.array((low - bounds[owner]).astype(np.int32)),
                     "high": pa.array((high - bounds[owner]).astype(np.int32))})


def _keep_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without the words that its runs of repeated windows cover."""
    for batch in batches:
        total, removed, texts = [], [], []
        for text, runs in zip(batch.column(2), batch.column(3)):
            found = (text.as_py() or "").encode().split()
            total.append(len(found))
            if runs.is_valid:
                marks = np.zeros(len(found) + 1, np.int32)
                np.add.at(marks, runs.values.field(0).to_numpy(), 1)
                np.add.at(marks, runs.values.field(1).to_numpy() + WINDOW, -1)
                found = [found[i] for i in np.flatnonzero(np.cumsum(marks[:-1]) == 0)]
            removed.append(total[-1] - len(found))
            texts.append(b" ".join(found).decode())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
             pa.array(texts, pa.string())], ["doc_id", "row", "n_words", "n_removed", "text"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """Each document without its repeated passages: ``n_words``, ``n_removed`` and the ``text`` left.

    Words are runs of anything but ASCII white space, compared as they are; those left are joined by one
    space.  Every word goes that lies in a window of 35 words whose words also occur in the same order
    anywhere else, in the same document too.  Null and empty texts have no words.  Rows that repeat a
    text lose all of it from 35 words on.  Other columns are ignored; an empty table gives an empty result.
    """
    texts = numbered(stored(docs), "doc_id", "text")
    stretches = saved(texts.select("row", "text").mapInArrow(
        _stretch_batches, "row long, name long, body long, start int, size int"), "stretches")
    kinds = saved(stretches.groupBy("name", "body").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("row", "start", "size")).alias("at")), "distinct-stretches")
    length = F.col("at.size") + WINDOW - 1
    again = kinds.groupBy("name").agg(F.sum("copies").alias("n"), F.sum(length).alias("words")).where("n > 1")
    kinds = saved(kinds.join(again.select("name", (F.col("words") > SHARD_WORDS).alias("common")), "name"), "repeated-names")

    def wanted(which: DataFrame) -> DataFrame:
        listed = which.groupBy("at.row").agg(F.collect_list(F.struct(
            "name", "body", "at.start", "at.size", F.least("copies", F.lit(2)).cast("int").alias("copies"))).alias("wanted"))
        return texts.join(listed, "row").select("wanted", "text")

    size = kinds.where("NOT common").agg(F.sum(length)).first()[0] or 0
    runs = saved(wanted(kinds.where("NOT common")).mapInArrow(_word_batches, "name long, body long, copies int, words array<int>")
                 .groupBy(F.pmod(F.xxhash64("name"), F.lit(size // SHARD_WORDS + 1)).alias("shard"))
                 .applyInArrow(_search_shard, "name long, body long, low int, high int"), "repeated-windows")
    if not kinds.where("common").isEmpty():
        windows = saved(wanted(kinds.where("common")).mapInArrow(
            _window_batches, "name long, body long, copies int, low int, window_a long, window_b long"), "common-names")
        repeated = windows.groupBy("window_a", "window_b").agg(F.sum("copies").alias("n")).where("n > 1").drop("n")
        runs = runs.unionByName(windows.join(repeated, ["window_a", "window_b"])
                                .select("name", "body", "low", F.col("low").alias("high")))
    covered = (stretches.join(runs, ["name", "body"])
               .groupBy("row").agg(F.collect_list(F.struct(
                   (F.col("start") + F.col("low")).alias("low"), (F.col("start") + F.col("high")).alias("high"))).alias("runs")))
    return (texts.join(covered, "row", "left").select("doc_id", "row", "text", "runs")
            .mapInArrow(_keep_batches, "doc_id long, row long, n_words long, n_removed long, text string"))
