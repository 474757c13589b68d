"""Exact dedup, mixing and decontamination against plain Python on small made-up rows."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from tributary.llm import decontamination, exact_dedup, mixing

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, row long, hash string, size string"
A_Z = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def made_up_rows(seed=3, n=120):
    """Texts from few words, with copies that differ in case, nulls, empties and repeated ids."""
    rng = random.Random(seed)
    vocabulary = ["the", "of", "École", "straße", "x1", "B", "na-na", "end."]
    rows = []
    for i in range(n):
        text = " ".join(rng.choice(vocabulary) for _ in range(rng.choice([0, 1, 2, 9, 30])))
        if rows and rng.random() < 0.3:
            text = rng.choice(rows)[1]
            text = text.upper() if text and text.isascii() and rng.random() < 0.5 else text
        rows.append([i, text, "en", rng.choice(["a", "b", "é", None, "", "a", "a"]), 1, 7, "clash", "clash"])
    rows[5][1] = rows[6][1] = None
    rows[7][0] = None
    rows[8] = list(rows[9])
    rows[10][1] = "É " * 20000
    return [tuple(r) for r in rows]


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("docs") / "documents.parquet")
    spark.createDataFrame(made_up_rows(), COLUMNS).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], COLUMNS)


def test_copy_groups(docs, nothing):
    groups = defaultdict(list)
    for r in docs.collect():
        groups[(r.text or "").translate(A_Z)].append(r.doc_id)
    expected = Counter()
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        sha = hashlib.sha256(text.encode()).hexdigest()
        for n, i in enumerate(sorted(ids, key=lambda i: (i is not None, i or 0), reverse=True)):
            expected[(i, keep, len(ids), n == 0, sha)] += 1
    got = exact_dedup.copy_groups(docs).drop("row").collect()
    assert Counter(map(tuple, got)) == expected
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len(groups)
    assert exact_dedup.copy_groups(nothing).count() == 0


def fair_targets(sizes, weights=(5, 2, 1), most=3):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    target, free, left = {}, set(names), sum(sizes.values())
    while free:
        level = left / sum(weight[s] for s in free)
        over = {s for s in free if level * weight[s] > most * sizes[s]}
        if not over:
            return target | {s: level * weight[s] for s in free}
        for s in over:
            target[s] = most * sizes[s]
            left -= target[s]
        free -= over
    return target


def test_allotments(docs, nothing):
    rows = mixing.allotments(docs).collect()
    source = {(r.doc_id, len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))): r.source for r in docs.collect()}
    sizes, taken, largest = Counter(), Counter(), Counter()
    for r in rows:
        s = source[r.doc_id, r["size"]]
        sizes[s] += r["size"]
        taken[s] += r.taken
        largest[s] = max(largest[s], r["size"])
        assert r.taken <= 3 * r["size"] and r.taken % max(r["size"], 1) == 0
    targets = fair_targets(sizes)
    for r in rows:
        s = source[r.doc_id, r["size"]]
        assert r.source_size == sizes[s]
        assert r.target == pytest.approx(targets[s])
    assert sum(taken.values()) <= sum(sizes.values())
    for s in sizes:
        assert abs(taken[s] - targets[s]) <= largest[s], s
    again = mixing.allotments(docs).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, rows))
    whole = mixing.mixed(docs)
    assert whole.columns == docs.columns
    assert whole.count() == sum(r.taken // r["size"] for r in rows if r["size"])
    assert mixing.allotments(nothing).count() == 0


def test_targets_reshare_excess(spark):
    sizes = {"a": 10, "b": 1000, "c": 2, "d": 30, None: 1}
    df = spark.createDataFrame(list(sizes.items()), "source string, size long")
    got = {r.source: r.target for r in mixing.source_targets(df).collect()}
    assert got == pytest.approx(fair_targets(sizes))


def brute_hits(text, items, window=10):
    cut = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(A_Z))
    words, hit, found = cut(text), set(), set()
    for item_id, item in items:
        w = cut(item)
        for i in range(max(1, len(w) - window + 1) if w else 0):
            part = w[i:i + window]
            for at in range(len(words) - len(part) + 1):
                if words[at:at + len(part)] == part:
                    hit |= set(range(at, at + len(part)))
                    if item_id is not None:
                        found.add(str(item_id))
    return len(words), len(hit), sorted(found)


def test_benchmark_hits(spark, tmp_path):
    rng = random.Random(5)
    vocabulary = ["a", "B", "ça", "d4", "e"]
    say = lambda n: rng.choice([" ", "-", "\n"]).join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, say(n)) for i, n in enumerate([14, 12, 10, 9, 4, 12])] + [(2, "zz"), (None, "qq rr"), (9, ""), (10, None)]
    rows = [(i, say(rng.choice([3, 20, 60]))) for i in range(30)]
    rows += [(i, say(5) + " " + (items[i % 10][1] or "").upper() + " " + say(5)) for i in range(30, 50)]
    rows += [(50, None), (51, ""), (30, rows[30][1]), (None, items[0][1])]
    path = str(tmp_path / "documents.parquet")
    spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, w string").write.parquet(path)
    docs = spark.read.parquet(path)
    benchmark = spark.createDataFrame([(*r, "clash") for r in items], "item_id long, text string, doc_id string")
    got = decontamination.benchmark_hits(docs, benchmark).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in got), key=str) == sorted(
        ((i, *brute_hits(t, items)) for i, t in rows), key=str)
    clean = decontamination.drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns and clean.count() == sum(r.n_hit == 0 for r in got)
    none = decontamination.benchmark_hits(docs, benchmark.limit(0))
    assert none.count() == len(rows) and none.where("n_hit > 0").count() == 0
    assert decontamination.benchmark_hits(docs.limit(0), benchmark).count() == 0
