"""Near-duplicate groups against all pairs compared in plain Python; made-up texts."""

import random

import numpy as np
import pytest

import corpus_pipeline
from tributary.llm import near_dedup
from tributary.llm.components import components


def shingles(text):
    low = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    return {tuple(low[i:i + 5]) for i in range(max(1, len(low) - 4))} if low else set()


def expected(rows):
    sets, root = [shingles(t) for _, t in rows], list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 85 * len(a | b):
                root[find(i)] = find(j)
    groups = {}
    for i, (doc_id, _) in enumerate(rows):
        groups.setdefault(find(i), []).append(doc_id)
    low = {k: min((d for d in v if d is not None), default=None) for k, v in groups.items()}
    return sorted(((d, len(sets[i]), low[find(i)]) for i, (d, _) in enumerate(rows)), key=str), len(groups)


def made_up_rows():
    rng = random.Random(11)
    word = lambda: rng.choice("abcdefgh") + rng.choice(["é", "X", "yy", "-"]) + rng.choice("klmnop")
    rows = []
    for _ in range(12):
        base = [word() for _ in range(rng.choice([3, 6, 60, 200]))]
        for _ in range(rng.choice([1, 3, 12])):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 2, len(base) // 30])):
                copy[rng.randrange(len(copy))] = word()
            rows.append(rng.choice([" ", "\n ", "\t"]).join(copy))
    rows += ["", None, " \n", "One two", "one TWO", "one", "É one", "é one", " ".join([word() for _ in range(30000)])]
    rng.shuffle(rows)
    rows = [(i * 7 % 1000, t) for i, t in enumerate(rows)]
    return rows + [rows[3], (None, rows[4][1]), (None, "alone without an id")]


@pytest.mark.parametrize("block", [1000, 3])
def test_near_copies(spark, tmp_path, monkeypatch, block):
    monkeypatch.setattr(near_dedup, "BLOCK_CLASSES", block)
    rows = made_up_rows()
    path = str(tmp_path / "documents.parquet")
    spark.createDataFrame([(*r, "clash", 0) for r in rows], "doc_id long, text string, class string, row int") \
        .repartition(4).write.parquet(path)
    docs = spark.read.parquet(path)
    found = near_dedup.near_copies(docs).collect()
    want, groups = expected(rows)
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in found), key=str) == want
    assert sum(r["first"] for r in found) == groups
    kept = near_dedup.drop_near_copies(docs)
    assert kept.columns == docs.columns and kept.count() == groups
    assert near_dedup.near_copies(docs.limit(0)).count() == 0


def test_a_long_chain_costs_in_proportion_to_its_length(spark, monkeypatch):
    """Classes that meet only their neighbours are compared band by band; copies that meet in all bands, as one group."""
    monkeypatch.setattr(near_dedup, "BLOCK_CLASSES", 10)
    chain = [(i, [i, i + 1, -i - 1]) for i in range(400)]  # made-up bands: each class shares one with the next
    crowd = [(1000 + i, [5000 + b for b in range(48)] + [-5000 - i]) for i in range(25)]
    crowd[0] = (1000, crowd[0][1][:40])  # bands with two different sets of members
    classes = spark.createDataFrame(chain + crowd + [(9000, [1, 2]), (9001, [1])], "class long, bands array<long>")
    clusters = spark.createDataFrame([(i, 0) for i in range(400)] + [(1000 + i, 1000) for i in range(25)]
                                     + [(9000, 9000), (9001, 9000)], "class long, root long")
    found = {r["class"]: r.groups for r in near_dedup._comparisons(classes, clusters).collect()}
    assert len(found) == 427
    assert all(len(found[i]) <= 2 and all(g.blocks == 1 for g in found[i]) for i in range(400))
    assert all({g.group for g in found[i]} & {g.group for g in found[i + 1]} for i in range(399))
    assert {(g.group, g.blocks) for i in range(25) for g in found[1000 + i]} == {(found[1000][0].group, 3)}
    assert found[9000] == found[9001]


def test_the_share_of_common_shingles_can_be_lower(spark, tmp_path):
    text = lambda first, last: " ".join(f"word{i}" for i in range(first, last))
    rows = [(1, text(0, 104)), (2, text(10, 114)), (3, text(500, 604)), (4, text(512, 616))]  # 90 of 110 and 88 of 112 in common
    path = str(tmp_path / "documents.parquet")
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(path)
    docs = spark.read.parquet(path)
    kept = lambda found: sorted(r.doc_id for r in found.collect())
    assert kept(near_dedup.drop_near_copies(docs, 80)) == [1, 3, 4]
    assert kept(corpus_pipeline.without_near_copies(spark, docs, "")) == [1, 3, 4]
    assert kept(near_dedup.drop_near_copies(docs, 85)) == [1, 2, 3, 4]


def test_sketches_agree_as_often_as_sets_do():
    rng = np.random.default_rng(1)
    everything = rng.integers(0, 2**64, 3000, dtype=np.uint64)
    for a, b in [((0, 1000), (100, 1100)), ((0, 5), (1, 6)), ((0, 400), (300, 700))]:
        sets = np.concatenate([everything[slice(*a)], everything[slice(*b)]])
        one, two = near_dedup.sketch(sets, np.array([0, a[1] - a[0], len(sets)]), 1024)
        assert (one != np.iinfo(np.uint64).max).all()
        same = len(range(max(a[0], b[0]), min(a[1], b[1])))
        assert abs((one == two).mean() - same / (a[1] + b[1] - a[0] - b[0] - same)) < 0.08


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(1, i) for i in range(200, 230)]
    edges = spark.createDataFrame([*chain, *star, (5, 5), (9, 8), (8, 9)], "a long, b long")
    got = {r.node: r.root for r in components(edges).collect()}
    assert got == {i: 100 for i in range(101, 141)} | {i: 1 for i in range(200, 230)} | {9: 8}
    assert components(edges.limit(0)).count() == 0
