"""Tokenised documents packed into sequences: every id in place once, and close to the fewest sequences possible."""

import base64
import itertools
import os
import random
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from tributary.llm import packing

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def tokenizer():
    """Another library's tokenizer with the same vocabulary."""
    found = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    found.encode_special_tokens = True
    return found


def made_up_texts(n=400):
    """Made-up texts of very different lengths with all sorts of white space and scripts."""
    rng = random.Random(2)
    words = ["the", "École", "naïve", "it's", "'s", "x1", "汉字", " ", "　", "😀", "<|endoftext|>", "a\x1cb", "é", "\t", "..."]
    texts = ["".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\n", " \n "]) for _ in range(rng.choice([0, 3, 50, 400])))
             for _ in range(n)]
    return [None, "", " ", "a" * 3000, "long text " * 5000, " " * 200_000, "x" + "\n " * 100_000 + "y", " \x1c" * 2000 + "z", *texts]


def test_packed_documents(spark, tmp_path, monkeypatch, tokenizer):
    monkeypatch.setattr(packing, "PARTITION_PIECES", 60)
    texts = made_up_texts()
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(None, "no id", ""), (7, "again", "")]
    path = str(tmp_path / "documents")
    spark.createDataFrame(rows, "doc_id long, text string, piece string").repartition(3).write.parquet(path)
    got = packing.packed_documents(spark.read.parquet(path), RANKS, 256).collect()

    expected = []
    for doc, text, _ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        cuts = [0, *range(len(ids) % 256 or 256, len(ids) + 1, 256)]
        expected += [(doc, i, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes())) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    key = lambda r: tuple(-1 if x is None else x for x in r)
    assert sorted(map(key, expected)) == sorted(key(r[:5]) for r in got)

    total = 0
    for _, members in itertools.groupby(sorted(got, key=lambda r: (r.sequence_id, r.offset)), key=lambda r: r.sequence_id):
        end = 0
        for r in members:
            assert r.offset == end
            end += r.length
        assert end <= 256
        total += 1
    counts = np.bincount([r.length for r in got], minlength=257)
    assert packing.least_sequences(counts) <= total <= packing.least_sequences(counts) + 2
    assert packing.packed_documents(spark.read.parquet(path).limit(0), RANKS).count() == 0


def test_bound_is_never_above_the_best_packing():
    def fewest(sizes, room):  # tries every packing
        if not sizes:
            return len(room)
        options = [i for i in range(len(room)) if room[i] >= sizes[0]]
        best = fewest(sizes[1:], [*room, 12 - sizes[0]])
        for i in options:
            best = min(best, fewest(sizes[1:], [*room[:i], room[i] - sizes[0], *room[i + 1:]]))
        return best

    rng = random.Random(5)
    for _ in range(60):
        sizes = [rng.randint(1, 12) for _ in range(7)]
        best = fewest(sizes, [])
        of, offsets, room = packing.best_fit(np.array(sizes), 12)
        assert packing.least_sequences(np.bincount(sizes, minlength=13)) <= best + 1e-9
        assert best <= len(room) and (room >= 0).all()


@pytest.mark.parametrize("sizes, least", [([7] * 5, 5), ([6] * 5, 3), ([5] * 6, 3), ([12], 1)])
def test_bound_sees_pieces_that_cannot_share(sizes, least):
    assert np.ceil(packing.least_sequences(np.bincount(sizes, minlength=13)) - 1e-6) == least


def test_ids_of_all_characters(tokenizer):
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(RANKS, "rb"))}
    encoding = tiktoken.Encoding("all", pat_str=packing.SPLIT, mergeable_ranks=ranks, special_tokens={})
    characters = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    for i in range(0, len(characters), 50_000):
        texts = [f"a{c} {c}1{c}-{c}  b{c}" for c in characters[i:i + 50_000]]
        for text, found in zip(texts, tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            assert np.frombuffer(packing.token_ids(encoding, text), "<u4").tolist() == found.ids
