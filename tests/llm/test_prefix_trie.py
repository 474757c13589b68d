"""The trie of conversations against a plain one built in Python."""

import hashlib
import random

import pytest

from tributary.llm import prefix_trie

KIND = "conv_id long, turn long, role string, text string, depth string, a string"


def made_up_rows(n=150):
    """Made-up conversations that often share their first turns, with nulls, repeated rows and one very long one."""
    rng = random.Random(3)
    rows, kept = [], []
    for conv in range(n):
        base = list(rng.choice(kept)[:rng.randint(0, 12)]) if kept and rng.random() < 0.8 else []
        turns = base + [(rng.choice(["user", "assistant", None]), rng.choice(["hi", "é", None, "no", "yes"]))
                        for _ in range(rng.choice([0, 0, 1, 2, 5, 9]))]
        kept.append(turns or [("user", "hi")])
        rows += [(conv - 20, 2 * i + 1 if i else None, *turn, "clash", "clash") for i, turn in enumerate(kept[-1])]
    rows += [(500, i, "user", str(i % 7), "", "") for i in range(90)] + [(501, i, "user", str(i % 7), "", "") for i in range(80)]
    return rows + [(502, 3, "user", "same", "", "")] * 2 + [(None, 1, "user", "nobody", "", "")]


def expected(rows, others):
    turns = {conv: [] for conv in others}
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            turns.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    members, ends = {}, {}
    for conv in sorted(turns):
        path = tuple(t[2:] for t in sorted(turns[conv]))
        for depth in range(len(path) + 1):
            members.setdefault(path[:depth], []).append(conv)
        ends.setdefault(path, []).append(conv)
    children = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children.get(node, [])
        leaves[node] = sum(leaves[c] for c in below) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saved[node] = own + sum(saved[c] for c in below)
    return sorted((m[0], len(node), members[node[:-1]][0] if node else None, len(m), len(children.get(node, [])), leaves[node],
                   saved[node], hashlib.sha256(",".join(map(str, ends.get(node, []))).encode()).hexdigest())
                  for node, m in members.items())


@pytest.mark.parametrize("chunk", [1024, 8])
def test_prefix_nodes(spark, monkeypatch, chunk):
    monkeypatch.setattr(prefix_trie, "CHUNK", chunk)
    rows, others = made_up_rows(), [7, 900, 901]
    ids = spark.createDataFrame([(i,) for i in others], "conv_id long")
    got = prefix_trie.prefix_nodes(spark.createDataFrame(rows, KIND).repartition(5), ids)
    assert got.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256"]
    assert sorted(map(tuple, got.collect()), key=lambda r: r[:2]) == expected(rows, others)


def test_few_or_no_conversations(spark):
    nothing = spark.createDataFrame([], KIND)
    assert prefix_trie.prefix_nodes(nothing).count() == 0
    alone = prefix_trie.prefix_nodes(nothing, spark.createDataFrame([(4,)], "conv_id long")).collect()
    assert list(map(tuple, alone)) == [(4, 0, None, 1, 0, 1, 0, hashlib.sha256(b"4").hexdigest())]
