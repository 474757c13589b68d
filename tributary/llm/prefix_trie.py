"""The trie of conversations that begin alike, found by hashes of blocks of turns.

1. Every conversation is cut into blocks of four turns.  A block is known by the hash of all turns before it and
   the hash up to its end, so equal beginnings fall together block by block, with their number of conversations.
2. Where only one block follows a beginning, its turns are nodes as they are.  Only where blocks diverge are their
   turns compared one by one, and each distinct block takes part once, however many conversations hold it.
3. A node belongs to the smallest conversation through it, which also owns all its nodes further down.  Sums over a
   subtree therefore need one pass over each conversation that owns nodes, not one for each level of the trie.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import saved

BLOCK = 4
#: Turns of one conversation that are scanned together, so that a very long one is spread over many tasks.
CHUNK = 1024

_NODE = ["a", "b"]


def _earlier(rows: DataFrame, chunk: Column, order: list[Column], values: list[str], total: Callable = F.sum,
             add: Callable = Column.__add__) -> DataFrame:
    """``rows`` with the totals of ``values`` over the earlier rows of the same conversation, as ``before_*``.

    ``chunk`` rises with ``order``; rows are summed inside each chunk and what came before is joined to it.
    """
    past = (Window.unboundedPreceding, -1)
    rows = rows.withColumn("chunk", chunk)
    inside = Window.partitionBy("conv_id", "chunk").orderBy(*order).rowsBetween(*past)
    chunks = Window.partitionBy("conv_id").orderBy("chunk").rowsBetween(*past)
    carried = (rows.groupBy("conv_id", "chunk").agg(*(total(v).alias(v) for v in values))
               .select("conv_id", "chunk", *(total(v).over(chunks).alias(f"past_{v}") for v in values))
               .where(F.col(f"past_{values[0]}").isNotNull()))
    zero = lambda value: F.coalesce(value, F.lit(0))
    return (rows.select("*", *(total(v).over(inside).alias(f"before_{v}") for v in values))
            .join(carried, ["conv_id", "chunk"], "left")
            .withColumns({f"before_{v}": add(zero(F.col(f"before_{v}")), zero(F.col(f"past_{v}"))) for v in values})
            .drop("chunk", *(f"past_{v}" for v in values)))


def in_order(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``depth`` (from 1), ``role`` and ``text`` of all turns; null roles and texts are empty.

    Turns come by number, null first; those that repeat a number by role and a hash of their text.
    """
    turns = conversations.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")),
                                 F.lit(1).alias("one"))
    chunk = F.coalesce(F.floor(F.col("turn") / CHUNK), F.lit(-2**62))
    order = [F.col("turn").asc_nulls_first(), F.col("role"), F.xxhash64("text")]
    return _earlier(turns, chunk, order, ["one"]).select("conv_id", (F.col("before_one") + 1).alias("depth"), "role", "text")


def _xor(a: Column, b: Column) -> Column:
    return a.bitwiseXOR(b)


def _blocks(turns: DataFrame) -> DataFrame:
    """Blocks of each conversation: ``turns``, and 128-bit hashes up to its start (``from_a``, ``from_b``) and end (``a``, ``b``)."""
    hashed = turns.select(
        "conv_id", F.floor((F.col("depth") - 1) / BLOCK).alias("block"),
        F.struct("depth", F.xxhash64("depth", "role", "text").alias("a"), F.xxhash64("role", "text", "depth").alias("b"),
                 F.octet_length("text").alias("size")).alias("turn"))
    blocks = hashed.groupBy("conv_id", "block").agg(
        F.sort_array(F.collect_list("turn")).alias("turns"), F.bit_xor("turn.a").alias("a"), F.bit_xor("turn.b").alias("b"))
    found = _earlier(blocks, F.floor(F.col("block") * BLOCK / CHUNK), [F.col("block")], _NODE, F.bit_xor, _xor)
    return found.select("conv_id", "block", "turns", F.col("before_a").alias("from_a"), F.col("before_b").alias("from_b"),
                        _xor(F.col("a"), F.col("before_a")).alias("a"), _xor(F.col("b"), F.col("before_b")).alias("b"))


def _turn_nodes() -> Column:
    """The nodes inside a block: depth, bytes of the turn, own hash and the parent's."""
    upto = lambda name, count: F.aggregate(
        F.slice("turns", F.lit(1), count), F.col(f"from_{name}"), lambda sum_, turn: _xor(sum_, turn[name]))
    return F.explode(F.transform("turns", lambda turn, i: F.struct(
        turn["depth"].alias("depth"), turn["size"].cast("long").alias("size"), upto("a", i + 1).alias("a"),
        upto("b", i + 1).alias("b"), upto("a", i).alias("from_a"), upto("b", i).alias("from_b"))))


def _nodes(blocks: DataFrame) -> DataFrame:
    """All nodes but the root: hashes, depth, bytes of the last turn, smallest conversation and number of conversations."""
    start = ["from_a", "from_b"]
    kinds = saved(blocks.groupBy("block", *start, *_NODE).agg(
        F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id"), F.first("turns").alias("turns")), "blocks")
    following = kinds.groupBy(*start).agg((F.count(F.lit(1)) == 1).alias("alone"))
    turns = kinds.join(following, start).select("alone", "n_convs", "conv_id", _turn_nodes().alias("node")).select(
        "alone", "n_convs", "conv_id", "node.*")
    same = ("depth", "size", *start)
    apart = turns.where("not alone").groupBy(*_NODE).agg(
        F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"), *(F.first(c).alias(c) for c in same))
    return saved(turns.where("alone").drop("alone").unionByName(apart), "nodes")


def _hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids; rows come ordered by node and id, so only one hash is open at a time."""
    done = []
    table = lambda: pa.RecordBatch.from_pylist(
        [{"a": node[0], "b": node[1], "ends_sha256": sha.hexdigest()} for node, sha in done],
        pa.schema({"a": pa.int64(), "b": pa.int64(), "ends_sha256": pa.string()}))
    node = sha = None
    for batch in batches:
        for a, b, conv in zip(*(column.to_pylist() for column in batch.columns)):
            if (a, b) == node:
                sha.update(b",%d" % conv)
                continue
            if node:
                done.append((node, sha))
            node, sha = (a, b), hashlib.sha256(b"%d" % conv)
        yield table()
        done = []
    if node:
        done.append((node, sha))
        yield table()


def _ends(blocks: DataFrame, ids: DataFrame) -> DataFrame:
    """``a``, ``b`` and ``ends_sha256`` of all nodes at which conversations end."""
    last = blocks.groupBy("conv_id").agg(F.max_by(F.struct(*_NODE), "block").alias("at"))
    at = lambda name: F.coalesce(f"at.{name}", F.lit(0)).alias(name)
    ends = saved(ids.join(last, "conv_id", "left").select(at("a"), at("b"), "conv_id"), "ends")
    groups = ends.groupBy(*_NODE).agg(F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("conv_id"))
    many = (ends.join(groups.where("n > 1"), _NODE, "left_semi").select(*_NODE, "conv_id")
            .repartition(*_NODE).sortWithinPartitions(*_NODE, "conv_id")
            .mapInArrow(_hash_batches, "a long, b long, ends_sha256 string"))
    return groups.where("n = 1").select(*_NODE, F.sha2(F.col("conv_id").cast("string"), 256).alias("ends_sha256")).unionByName(many)


def prefix_nodes(conversations: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of a conversation, the empty one included.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``, ordered as in :func:`in_order`; ``ids`` adds
    the ``conv_id`` of conversations without turns.  A node is named by its ``depth`` in turns and the smallest
    ``conv_id`` that begins so.  ``n_leaves`` and ``saved_bytes`` are sums over its subtree, itself included:
    childless nodes, and what storing each node's last text once saves.  ``ends_sha256`` is the
    hash of the comma-joined ids, in ascending order, of the conversations that end at the node.  Rows without a
    ``conv_id`` are left out; repeated rows are turns of their own.  An empty table gives an empty result; other
    columns are ignored.
    """
    conversations = conversations.where("conv_id is not null")
    known = conversations.select("conv_id")
    ids = saved((known if ids is None else known.unionByName(ids.select("conv_id").dropna())).distinct(), "ids")
    blocks = saved(_blocks(in_order(conversations)), "turn-blocks")
    nodes = _nodes(blocks)

    parents = nodes.select(F.col("a").alias("from_a"), F.col("b").alias("from_b"), F.col("conv_id").alias("parent_conv_id"))
    children = nodes.groupBy(F.col("from_a").alias("a"), F.col("from_b").alias("b")).agg(F.count(F.lit(1)).alias("n_children"))
    tree = saved(nodes.join(parents, ["from_a", "from_b"], "left").join(children, _NODE, "left").select(
        *_NODE, "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        ((F.col("n_convs") - 1) * F.col("size")).alias("saved")), "tree")

    owners = saved(tree.groupBy("conv_id").agg(
        F.min("depth").alias("first"), F.sum("saved").alias("saved"), F.min("n_children").alias("least")).select(
        "conv_id", "first", "saved", (F.col("least") == 0).cast("long").alias("leaves")), "owners")
    shared = F.least(F.col("first"), (F.col("block") + 1) * BLOCK + 1).alias("until")
    above = (blocks.join(owners.where("first > 1"), "conv_id").where(F.col("block") * BLOCK + 1 < F.col("first"))
             .groupBy("from_a", "from_b", *_NODE, shared)
             .agg(F.sum("saved").alias("saved"), F.sum("leaves").alias("leaves"), F.first("turns").alias("turns"))
             .select("until", "saved", "leaves", _turn_nodes().alias("node")).where("node.depth < until")
             .groupBy("node.a", "node.b").agg(F.sum("saved").alias("others_saved"), F.sum("leaves").alias("others_leaves")))
    below = _earlier(tree, F.floor(-F.col("depth") / CHUNK), [F.desc("depth")], ["saved"])

    all_ = ids.agg(F.min("conv_id"), F.count(F.lit(1))).first()
    sums = owners.agg(F.sum("saved"), F.sum("leaves")).first()
    first = tree.where("depth = 1").count()
    root = ids.sparkSession.range(1 if all_[1] else 0).select(
        F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"), *(F.lit(value).cast("long").alias(name) for name, value in {
            "conv_id": all_[0], "depth": 0, "parent_conv_id": None, "n_convs": all_[1], "n_children": first,
            "n_leaves": sums[1] or 1, "saved_bytes": sums[0] or 0}.items()))
    number = lambda name: F.coalesce(name, F.lit(0))
    found = (below.join(above, _NODE, "left").join(owners.select("conv_id", "leaves"), "conv_id").select(
        *_NODE, "conv_id", "depth", F.coalesce("parent_conv_id", F.lit(all_[0])).alias("parent_conv_id"), "n_convs", "n_children",
        (F.col("leaves") + number("others_leaves")).alias("n_leaves"),
        (F.col("saved") + F.col("before_saved") + number("others_saved")).alias("saved_bytes")).unionByName(root))
    return found.join(_ends(blocks, ids), _NODE, "left").select(
        *found.columns[2:], F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
