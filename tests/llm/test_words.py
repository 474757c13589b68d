"""Word numbers depend on the word alone, not on what else is in the batch; made-up texts."""

import random

import pyarrow as pa

from tributary.llm.words import blocks, runs, words


def test_numbers_stand_for_words():
    rng = random.Random(1)
    vocabulary = ["a", "B", "b", "é", "x" * 64, "x" * 65, "x" * 300, "ab", "ba", " "]
    texts = [rng.choice(" \t\n\r\x0b\x0c").join(rng.choices(vocabulary, k=rng.randrange(6))) for _ in range(300)] + [None, "", "  "]
    seen: dict[bytes, set[int]] = {}
    pairs: dict[tuple, set[int]] = {}
    for size in (1, 50, 1 << 20):
        for block in blocks(pa.array(texts), size):
            found = words(block)
            expected = [(t or "").encode().split() for t in texts[block.first:block.last]]
            assert list(found.bounds) == [sum(map(len, expected[:i])) for i in range(len(expected) + 1)]
            flat = [w for t in expected for w in t]
            assert [bytes(block.data[a:b]) for a, b in zip(found.start, found.end)] == flat
            for number, word in zip(found.number, flat):
                seen.setdefault(word, set()).add(int(number))
            numbers, bounds = runs(found, 2)
            cut = [tuple(t[i:i + 2]) for t in expected for i in range(max(1, len(t) - 1) if t else 0)]
            assert bounds[-1] == len(cut)
            for number, pair in zip(numbers, cut):
                pairs.setdefault(pair, set()).add(int(number))
    for table in (seen, pairs):
        assert all(len(v) == 1 for v in table.values())
        assert len({min(v) for v in table.values()}) == len(table)
