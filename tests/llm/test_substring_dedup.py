"""Repeated passages against windows compared in plain Python; made-up texts."""

import random
from collections import Counter

import numpy as np
import pytest

from tributary.llm import substring_dedup
from tributary.llm.fm_index import WaveletTree


def made_up_rows():
    rng = random.Random(9)
    say = lambda n: [rng.choice("abcde") + rng.choice(["", "É", "x", "Y"]) for _ in range(n)]
    passages = [say(n) for n in (34, 35, 36, 60, 200)]
    rows = []
    for i in range(80):
        text = say(rng.choice([0, 3, 30, 80]))
        for _ in range(rng.choice([0, 0, 1, 2])):
            passage = list(rng.choice(passages))
            if rng.random() < 0.3:
                passage[rng.randrange(len(passage))] = "other"
            text += passage + say(rng.choice([0, 1, 40]))
        rows.append((i, rng.choice([" ", "\n", " \t "]).join(text)))
    rows += [(100, None), (101, ""), (102, " ".join(["same"] * 500)), (103, rows[5][1]), (5, rows[5][1]), (None, "one"),
             (104, " ".join(["tick", "tock"] * 17 + ["tick"])), (105, "w" * 1000 + " " + " ".join(passages[4]))]
    return rows


def expected(rows):
    texts = [(t or "").encode().split() for _, t in rows]
    seen = Counter(tuple(w[i:i + 35]) for w in texts for i in range(len(w) - 34))
    out = []
    for (doc_id, _), w in zip(rows, texts):
        gone = {j for i in range(len(w) - 34) if seen[tuple(w[i:i + 35])] > 1 for j in range(i, i + 35)}
        out.append((doc_id, len(w), len(gone), b" ".join(x for j, x in enumerate(w) if j not in gone).decode()))
    return sorted(out, key=str)


@pytest.mark.parametrize("shard", [1_000_000, 300])
def test_without_repeats(spark, tmp_path, monkeypatch, shard):
    monkeypatch.setattr(substring_dedup, "SHARD_WORDS", shard)
    rows = made_up_rows()
    path = str(tmp_path / "documents.parquet")
    spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, runs string").repartition(3).write.parquet(path)
    docs = spark.read.parquet(path)
    got = [tuple(r) for r in substring_dedup.without_repeats(docs).drop("row").collect()]
    assert sorted(got, key=str) == expected(rows)
    assert substring_dedup.without_repeats(docs.limit(0)).count() == 0


def test_index_finds_what_a_plain_count_finds():
    rng = np.random.default_rng(2)
    for _ in range(20):
        parts = [rng.integers(0, 2, rng.integers(35, 120)).astype(np.int32) for _ in range(8)] + [np.arange(50, dtype=np.int32)]
        parts += [np.concatenate([parts[0][:40], parts[1]])]
        bounds = np.concatenate([[0], np.cumsum([len(p) for p in parts])])
        seen = Counter(tuple(p[i:i + 35]) for p in parts for i in range(len(p) - 34))
        want = [i + 35 <= len(p) and seen[tuple(p[i:i + 35])] > 1 for p in parts for i in range(len(p))]
        got = substring_dedup.repeated_windows(np.concatenate(parts), bounds, np.ones(len(parts), int))
        assert got.tolist() == want


def test_wavelet_tree_ranks():
    symbols = np.random.default_rng(3).integers(0, 11, 300)
    tree = WaveletTree(symbols, 4)
    for symbol in range(11):
        places = np.arange(301)
        base, moved = tree.places(np.full(301, symbol), places * 0, places)
        assert (moved - base == np.concatenate([[0], np.cumsum(symbols == symbol)])).all()
