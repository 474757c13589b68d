"""Near-duplicate documents: fast similarity sketches, banding, and exact checks on full shingle sets.

1. Each document's distinct word shingles are hashed into the bins of a sketch,
   round after round, until every bin is filled.  Two documents agree in a bin with a
   chance equal to their similarity.
2. Documents with equal shingle sets form one class.  Classes that agree in all
   bins of a band are gathered into clusters.
3. Inside a cluster, every pair is compared on the full sets.  A large cluster, such as a long chain of
   texts that resemble only their neighbours, is compared band by band instead where that moves fewer sets.
   What is still large is cut into blocks, so a task holds two blocks at most and only the links that
   join its groups leave it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import components
from .tables import keep_rows, numbered, saved, stored
from .words import FACTORS, blocks, mixed, runs, words

SHINGLE = 5
#: Number of bands and bins in each, by the share of common shingles, in hundredths, from which documents are linked.
#: Two documents right at that share have no band in common once in three million pairs or less.
BANDS = {80: (64, 7), 85: (48, 8)}
#: Classes of a cluster that are compared in one block.
BLOCK_CLASSES = 1000


def sketch(sets: np.ndarray, bounds: np.ndarray, bins: int) -> np.ndarray:
    """Similarity sketches, one row of ``bins`` values for each set.

    ``sets`` holds the elements of all sets, ``bounds`` their places.  In round
    ``i`` every element falls into a random bin with value ``i`` plus a random
    fraction, and a bin keeps its least value.  From round ``bins`` on, all
    elements fall into bin ``i - bins``, so each bin is filled in the end.  Sets whose
    bins are full take no part in later rounds.
    """
    count = len(bounds) - 1
    out = np.full((count, bins), np.iinfo(np.uint64).max, np.uint64)
    owner = np.repeat(np.arange(count), np.diff(bounds))
    for turn in range(2 * bins):
        if not sets.size:
            break
        value = mixed(sets, turn)
        place = (value % np.uint64(bins)).astype(np.int64) if turn < bins else turn - bins
        np.minimum.at(out.reshape(-1), owner * bins + place, (np.uint64(turn) << np.uint64(52)) | (value >> np.uint64(12)))
        if turn % 4 == 3 or turn >= bins:
            open_ = (out.max(axis=1) == np.iinfo(np.uint64).max)[owner]
            sets, owner = sets[open_], owner[open_]
    return out


def _shingle_sets(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each block of texts: its first text, the distinct shingles of all its texts, their bounds."""
    for block in blocks(column):
        numbers, bounds = runs(words(block, fold=True), SHINGLE)
        sets = [np.unique(numbers[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
        yield block.first, np.concatenate(sets), np.concatenate([[0], np.cumsum([len(s) for s in sets])])


def _print_batches(count: int, width: int):
    """Size, 128-bit hash and the keys of ``count`` bands of each text's shingle set."""
    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, sets, bounds in _shingle_sets(batch.column(2)):
                size = np.diff(bounds)
                filled = np.flatnonzero(size)
                hashes = np.zeros((2, len(size)), np.uint64)
                for i in range(2 if sets.size else 0):
                    hashes[i, filled] = np.add.reduceat(mixed(sets, 1000 + i), bounds[:-1][filled])
                bins = sketch(sets, bounds, count * width).reshape(len(size), count, width)
                keys = mixed((bins * FACTORS[:width]).sum(axis=2, dtype=np.uint64) + np.arange(count, dtype=np.uint64))
                taken = batch.slice(first, len(size))
                yield pa.RecordBatch.from_arrays([
                    taken.column(0), taken.column(1), pa.array(size.astype(np.int64)),
                    pa.array(hashes[0].view(np.int64)), pa.array(hashes[1].view(np.int64)),
                    pa.ListArray.from_arrays(np.arange(len(size) + 1, dtype=np.int32) * count, keys.reshape(-1).view(np.int64)),
                ], ["doc_id", "row", "n_shingles", "set_a", "set_b", "bands"])
    return prints


def _set_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, sets, bounds in _shingle_sets(batch.column(2)):
            taken = batch.slice(first, len(bounds) - 1)
            yield pa.RecordBatch.from_arrays(
                [taken.column(0), taken.column(1),
                 pa.ListArray.from_arrays(bounds.astype(np.int32), sets.view(np.int64))],
                ["class", "groups", "shingles"])


def linked(sets: np.ndarray, bounds: np.ndarray, percent: int) -> np.ndarray:
    """For each set, the first set that it is linked to directly or through others.

    Common elements are counted by multiplying the sets' membership matrix with itself, a few
    thousand elements at a time.
    """
    count, size = len(bounds) - 1, np.diff(bounds)
    _, element, often = np.unique(sets, return_inverse=True, return_counts=True)
    owner, shared = np.repeat(np.arange(count), size), often[element] > 1
    number = (np.cumsum(often > 1) - 1)[element[shared]]
    order = np.argsort(number, kind="stable")
    number, owner = number[order], owner[shared][order]
    common = np.zeros((count, count), np.float32)
    for low in range(0, int(number[-1]) + 1 if number.size else 0, 4096):
        a, b = np.searchsorted(number, [low, low + 4096])
        member = np.zeros((count, 4096), np.float32)
        member[owner[a:b], number[a:b] - low] = 1
        common += member @ member.T
    link = 100 * common.astype(np.int64) >= percent * (size[:, None] + size[None, :] - common.astype(np.int64))
    root = np.full(count, -1)
    for i in range(count):
        if root[i] < 0:
            group = new = np.zeros(count, bool)
            group[i] = True
            while new.any():
                new = link[new].any(axis=0) & ~group
                group |= new
            root[group] = i
    return root


def _link_batches(percent: int):
    """Links inside each group of rows with the same ``part``; the rows come ordered by it."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(rows: pa.Table) -> pa.RecordBatch:
            numbers, lists = rows["class"].to_numpy(), rows["shingles"].combine_chunks()
            root = linked(lists.flatten().to_numpy().view(np.uint64),
                          np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())]), percent)
            joined = root != np.arange(len(root))
            return pa.RecordBatch.from_arrays([pa.array(numbers[joined]), pa.array(numbers[root[joined]])], ["a", "b"])

        held: list[pa.RecordBatch] = []
        for batch in batches:
            part = batch.column(0).to_numpy()
            cuts = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1), len(part)]
            for a, b in zip(cuts[:-1], cuts[1:]):
                if held and held[0].column(0)[0].as_py() != part[a]:
                    yield links(pa.Table.from_batches(held))
                    held = []
                if b > a:
                    held.append(batch.slice(a, b - a))
        if held:
            yield links(pa.Table.from_batches(held))
    return found


def _clusters(classes: DataFrame) -> DataFrame:
    """Classes that share a band key with others: ``class`` and its cluster's smallest class, ``root``."""
    keys = classes.select("class", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")
    edges = keys.join(saved(shared.select("key", "low"), "bands"), "key").select(
        F.col("class").alias("a"), F.col("low").alias("b"))
    found = components(edges)
    return saved(found.select(F.col("node").alias("class"), "root").unionByName(
        found.select(F.col("root").alias("class"), "root").distinct()), "clusters")


def _comparisons(classes: DataFrame, clusters: DataFrame) -> DataFrame:
    """For each class in a cluster, the ``groups`` whose members it is compared with, and their numbers of blocks.

    A cluster is one group if it fits in a block.  The members of a larger one need only be compared inside the bands
    they share.  Bands with the same members count once.  The cluster stays one group if its bands would
    ship more sets, as with thousands of near copies that meet in every band.
    """
    blocks = F.ceil(F.col("n") / BLOCK_CLASSES)
    sized = saved(clusters.join(clusters.groupBy("root").agg(F.count(F.lit(1)).alias("n")), "root")
                  .select("class", "root", blocks.alias("blocks"), (F.col("n") * blocks).alias("shipped")), "cluster-sizes")
    large = sized.where("blocks > 1")
    keys = saved(large.join(classes.select("class", "bands"), "class").select("class", "root", F.explode("bands").alias("key")),
                 "large-clusters")
    bands = (keys.groupBy("root", "key")
             .agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("class")).alias("a"),
                  F.bit_xor(F.xxhash64("class", F.lit(1))).alias("b")).where("n > 1")
             .groupBy("root", "n", "a", "b").agg(F.min("key").alias("key"))
             .select("root", "key", blocks.alias("blocks"), (F.col("n") * blocks).alias("shipped")))
    bands = saved(bands, "bands-of-clusters")
    by_band = saved(bands.groupBy("root").agg(F.sum("shipped").alias("banded"))
                    .join(large.select("root", "shipped").distinct(), "root").where("banded < shipped").select("root"), "banded")
    group = lambda *key: F.struct(F.xxhash64(*key).alias("group"), "blocks")
    return (sized.join(by_band, "root", "left_anti").select("class", F.array(group("root")).alias("groups"))
            .unionByName(keys.join(bands.join(by_band, "root").select("root", "key", "blocks"), ["root", "key"])
                         .groupBy("class").agg(F.collect_list(group("root", "key")).alias("groups"))))


def _links(docs: DataFrame, comparisons: DataFrame, percent: int) -> DataFrame:
    """Pairs of classes ``a``, ``b`` that join the groups found on the full shingle sets."""
    texts = (numbered(docs, "text").join(comparisons.withColumnRenamed("class", "row"), "row")
             .select(F.col("row").alias("class"), "groups", "text"))
    sets = texts.mapInArrow(_set_batches, "class long, groups array<struct<group: long, blocks: long>>, shingles array<long>")
    own, other = F.col("own"), F.col("other")
    parts = (sets.select("class", "shingles", F.inline("groups"))
             .withColumn("own", F.pmod(F.xxhash64("class"), "blocks"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .where((F.col("blocks") == 1) | (own != other))
             .select(F.xxhash64("group", F.least(own, other), F.greatest(own, other)).alias("part"), "class", "shingles"))
    return parts.repartition("part").sortWithinPartitions("part").mapInArrow(_link_batches(percent), "a long, b long")


def near_copies(docs: DataFrame, percent: int = 85) -> DataFrame:
    """One row per document: the size of its shingle set and the group of near copies it is in.

    Words are split at ASCII white space after lower-casing A-Z.  The shingles are the
    distinct runs of five words; a text of fewer words is one shingle.
    Documents are linked when they share at least ``percent`` hundredths of their
    shingles, 80 or 85, and a group holds all that are linked directly or through others.
    ``component_id`` is the smallest id of the group.  Null and empty texts are
    linked with nothing.  ``first`` marks one row of each group, also where
    rows repeat an id.  An empty table gives an empty result; other columns are ignored.
    """
    docs = stored(docs)
    prints = saved(numbered(docs, "doc_id", "text").select("doc_id", "row", "text").mapInArrow(
        _print_batches(*BANDS[percent]), "doc_id long, row long, n_shingles long, set_a long, set_b long, bands array<long>"), "sketches")
    filled = prints.where("n_shingles > 0")
    lead = F.struct(F.col("doc_id").isNull().alias("without"), "doc_id", "row")
    classes = saved(filled.groupBy("set_a", "set_b").agg(
        F.min("row").alias("class"), F.first("bands").alias("bands"), F.min(lead).alias("lead")), "classes")
    roots = components(_links(docs, _comparisons(classes, _clusters(classes)), percent))
    named = (classes.select("set_a", "set_b", "class", "lead").join(roots, F.col("class") == F.col("node"), "left")
             .withColumn("root", F.coalesce("root", "class")).drop("node"))
    named = saved(named, "named-classes")
    groups = saved(named.groupBy("root").agg(F.min("lead").alias("head")), "groups")
    named = saved(named.join(groups, "root").select("set_a", "set_b", "head"), "class-groups")
    linked_rows = filled.drop("bands").join(named, ["set_a", "set_b"]).select(
        "doc_id", "n_shingles", F.col("head.doc_id").alias("component_id"),
        (F.col("row") == F.col("head.row")).alias("first"), "row")
    return linked_rows.unionByName(prints.where("n_shingles = 0").select(
        "doc_id", "n_shingles", F.col("doc_id").alias("component_id"), F.lit(True).alias("first"), "row"))


def drop_near_copies(docs: DataFrame, percent: int = 85) -> DataFrame:
    """``docs`` with one document of each group of near copies, see :func:`near_copies`."""
    docs = stored(docs)
    return keep_rows(docs, near_copies(docs, percent).where("first"))
