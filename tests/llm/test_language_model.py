"""The backoff language model against plain Python counts on small made-up texts."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tributary.llm import language_model as lm


def made_up_rows():
    rng = random.Random(8)
    follows = {w: rng.choices("abcdefgh", k=3) for w in "abcdefgh"}
    rows = []
    for i in range(300):
        word, text = rng.choice("abcdefgh"), []
        for _ in range(rng.choice([0, 1, 5, 40])):
            text.append(word if rng.random() > 0.03 else f"rare{rng.randrange(10**6)}")
            word = rng.choice(follows[word]) if rng.random() < 0.8 else rng.choice("abcdefgh")
        rows.append((i, " ".join(text).upper() if i % 7 == 0 else "\n".join(text)))
    return rows + [(300, None), (301, ""), (10, rows[10][1]), (None, "a b c"), (302, "x" * 300 + " é")]


@pytest.mark.parametrize("head_bits, shard", [(18, 2_000_000), (5, 500)])
def test_text_scores(spark, tmp_path, monkeypatch, head_bits, shard):
    monkeypatch.setattr(lm, "HEAD_BITS", head_bits)
    monkeypatch.setattr(lm, "SHARD_TOKENS", shard)
    rows = made_up_rows()
    path = str(tmp_path / "documents.parquet")
    spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, score string").repartition(3).write.parquet(path)
    docs = spark.read.parquet(path)
    got = lm.text_scores(docs, docs.doc_id % 10 != 0).collect()
    assert len(got) == len(rows)

    tokens = {i: [*"".join(c.lower() if c.isascii() else c for c in t or "").split(), None] for i, t in rows}
    trained = [i for i, _ in rows if i is not None and i % 10]
    counts = Counter(w for i in trained for w in tokens[i])
    total = sum(counts.values())
    one = lambda w: math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1)))
    for r in got:
        assert (r.n_tokens, r.n_known) == (len(tokens[r.doc_id]), sum(counts[w] > 0 for w in tokens[r.doc_id]))
        assert r.train_tokens == total
        assert r.base_score == pytest.approx(sum(map(one, tokens[r.doc_id])))
        assert r.score < 0
    apart = [r for r in got if r.doc_id is not None and r.doc_id % 10 == 0]
    assert sum(r.score for r in apart) > sum(r.base_score for r in apart)
    assert lm.text_scores(docs.limit(0), docs.doc_id > 0).count() == 0


def test_chances_after_every_word_add_up_to_one(spark, tmp_path):
    """Score all continuations of a few words: each text is the same words with one more."""
    train = [(i, " ".join(random.Random(i).choices("abcde", [5, 4, 3, 2, 1], k=6))) for i in range(40)]
    base = "a b"
    words = ["a", "b", "c", "d", "e"]
    rows = train + [(1000, base)] + [(1001 + i, f"{base} {w}") for i, w in enumerate(words)]
    path = str(tmp_path / "documents.parquet")
    spark.createDataFrame(rows, "doc_id long, text string").coalesce(1).write.parquet(path)
    docs = spark.read.parquet(path)
    score = {r.doc_id: r.score for r in lm.text_scores(docs, docs.doc_id < 1000).collect()}
    _, vocabulary = lm.learn_words(docs.where("doc_id < 1000"))
    assert vocabulary.chances().sum() == pytest.approx(1)
    pairs = Counter(p for _, t in train for p in zip(["^", *t.split()], [*t.split(), "$"]))
    factor = lm.discounts(np.array(list(pairs.values())))
    after = {w: factor[min(c, 6)] * c / sum(n for (b, _), n in pairs.items() if b == "b") for (a, w), c in pairs.items() if a == "b"}
    for i, w in enumerate(words):
        if (w, "$") in pairs and w in after and ("b", "$") in pairs:
            end = lambda x: factor[min(pairs[x, "$"], 6)] * pairs[x, "$"] / sum(n for (a, _), n in pairs.items() if a == x)
            assert score[1001 + i] - score[1000] == pytest.approx(math.log10(after[w] * end(w) / end("b")))


def katz_scores(tokens, trained):
    """Plain backoff scores with counts of all pairs; ``tokens`` are the texts' words, each with None at its end."""
    ones = Counter(w for i in trained for w in tokens[i])
    pairs = Counter(p for i in trained for p in zip(["^", *tokens[i]], tokens[i]))
    contexts, after = Counter(), {}
    for (a, w), n in pairs.items():
        contexts[a] += n
        after.setdefault(a, []).append(w)
    factor = lm.discounts(np.array(list(pairs.values())))
    held = lambda a, w: factor[min(pairs[a, w], lm.DISCOUNTED + 1)] * pairs[a, w] / contexts[a]
    one = lambda w: (ones[w] + 0.1) / (ones.total() + 0.1 * (len(ones) + 1))
    left = {a: (1 - sum(held(a, w) for w in found)) / (1 - sum(map(one, found))) for a, found in after.items()}
    return {i: sum(math.log10(held(a, w) if pairs[a, w] else left.get(a, 1) * one(w)) for a, w in zip(["^", *t], t))
            for i, t in tokens.items()}


@pytest.mark.parametrize("head_bits, shard", [(18, 2_000_000), (5, 500), (2, 300)])
def test_rare_words_have_their_own_pairs(spark, tmp_path, monkeypatch, head_bits, shard):
    monkeypatch.setattr(lm, "HEAD_BITS", head_bits)
    monkeypatch.setattr(lm, "SHARD_TOKENS", shard)
    rng = random.Random(5)
    follows = {w: rng.choices(range(150), k=4) for w in range(150)}
    rows = []
    for i in range(200):
        word, text = rng.randrange(150), []
        for _ in range(rng.choice([0, 1, 8, 60])):
            text.append(f"w{word}" if rng.random() > 0.02 else f"new{rng.randrange(10**6)}")
            word = rng.choice(follows[word]) if rng.random() < 0.8 else int(150 * rng.random() ** 3)
        rows.append((i, " ".join(text)))
    rows.append((200, "same words " * 700))
    path = str(tmp_path / "documents.parquet")
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(path)
    docs = spark.read.parquet(path)
    expected = katz_scores({i: [*t.split(), None] for i, t in rows}, [i for i, _ in rows if i % 10])
    got = {r.doc_id: r.score for r in lm.text_scores(docs, docs.doc_id % 10 != 0).collect()}
    assert got == pytest.approx(expected)


def test_a_very_common_pair_stays_out_of_the_shards(spark):
    docs = spark.createDataFrame([(i, "same words " * 50 + f"end{i}") for i in range(100)], "doc_id long, text string")
    _, vocabulary = lm.learn_words(docs)
    hot, counts = lm.hot_pairs(docs, vocabulary)
    assert sorted(counts) == [100, 4900, 5000]  # start and same, words and same, same and words
    column = pa.array([r.text for r in docs.collect()])
    batch = pa.RecordBatch.from_arrays([pa.array(range(100)), pa.array([True] * 100), column], ["row", "training", "text"])
    sent = sum(len(events) for b in lm._pair_batches(vocabulary, hot, 1)([batch]) for events in b["events"])
    assert sent == 200
