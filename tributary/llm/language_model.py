"""Log probabilities of texts under a Katz backoff model of word pairs.

A pair's count is discounted by Good-Turing; what that frees goes to words
not seen after the first word, in proportion to their own frequency, so
the chances of all words after any word add up to one.

All words and all pairs of words are counted exactly, as 64-bit hashes.  Words with at
least a 2**-18 share of all tokens, which can be no more than 2**18, are known to every task by a
short number.  Pair counts live in shards: each text sends its pairs to the shards,
which count them, score them and send back one sum per text.  A pair with a rarer word goes to that word's
shard, so the shard knows how often the word occurs, too.  Shards score with plain counts; the
discounts come from the counts of counts of all shards together and are added at the end.
Pairs with at least a 2**-14 share of all tokens, or enough of them to fill an eighth of a shard, would crowd one
shard.  They are counted first, block by block, and the tasks that hold the texts score them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import numbered, saved, stored
from .words import FACTORS, Words, blocks, mixed, positions, words

#: Share of all tokens from which a word is known to every task, as a power of two.
HEAD_BITS = 18
#: Share of all tokens from which a pair is known to every task, as a power of two.
HOT_BITS = 14
#: Added to each count of a single word; the same goes to all unknown words together.
ADDED = 0.1
#: Pairs up to this count are discounted.
DISCOUNTED = 5
#: Tokens for each shard of pairs.
SHARD_TOKENS = 2_000_000
#: The token that ends each text.
END = np.uint64(0x5851F42D4C957F2D)
#: What stands before the first token of each text.
START = np.uint64(0x14057B7EF767814F)
_IDS = HEAD_BITS + 1
_TEXTS = 14


class Vocabulary(NamedTuple):
    """Head words by hash with their counts; ``tokens``, ``types`` and ``texts`` are training totals."""

    keys: np.ndarray
    counts: np.ndarray
    tokens: int
    types: int
    texts: int

    @property
    def total(self) -> float:
        return self.tokens + ADDED * (self.types + 1)

    @property
    def rare_total(self) -> float:
        """What the words outside the head have together, unknown ones included."""
        return self.total - self.counts.sum() - ADDED * len(self.keys)

    def chances(self) -> np.ndarray:
        """Chance of each head word and, last, of the class of all others."""
        return np.append(self.counts + ADDED, self.rare_total) / self.total

    def contexts(self) -> np.ndarray:
        """How often each head word and, last, the start of a text come before a token; 1 for the class of all others."""
        before = np.where(self.keys == END, 0, self.counts)
        return np.maximum(np.append(before, [1, self.texts]), 1)


def _tokens(found: Words) -> tuple[np.ndarray, np.ndarray]:
    """The word hashes of all texts, each text with its end, and the texts' places."""
    return np.insert(found.number, found.bounds[1:], END), found.bounds + np.arange(len(found.bounds))


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = [_tokens(words(block, fold=True))[0] for block in blocks(batch.column(0))]
        number, often = np.unique(np.concatenate([*parts, np.zeros(0, np.uint64)]), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(number.view(np.int64)), pa.array(often)], ["word", "n"])


def learn_words(training: DataFrame) -> tuple[DataFrame, Vocabulary]:
    """Exact counts of all words of the training texts as a saved table, and the head of them."""
    counts = saved(training.select("text").mapInArrow(_count_batches, "word long, n long")
                   .groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    end = int(END.view(np.int64))
    tokens, types, texts = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n"), F.coalesce(
        F.sum(F.when(F.col("word") == end, F.col("n"))), F.lit(0))).first()
    head = counts.where((F.col("n") >= tokens / 2**HEAD_BITS) | (F.col("word") == end)).toArrow()
    keys, often = head["word"].to_numpy().view(np.uint64), head["n"].to_numpy()
    order = np.argsort(keys)
    return counts, Vocabulary(keys[order], often[order].astype(np.int64), int(tokens), int(types), int(texts))


def _pairs(vocabulary: Vocabulary, numbers: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each token its own short number, that of the token before it, and both in one."""
    ids = positions(vocabulary.keys, numbers)
    before = np.roll(ids, 1)
    before[bounds[:-1]] = len(vocabulary.keys) + 1
    return ids, before, before << _IDS | ids


def _count_pairs(vocabulary: Vocabulary, least: float):
    """Counts of the pairs in each batch whose two words each occur ``least`` times or more."""
    often = np.append(vocabulary.counts, [0, vocabulary.texts]) >= least

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [np.zeros(0, np.int64)]
            for block in blocks(batch.column(0)):
                ids, before, pair = _pairs(vocabulary, *_tokens(words(block, fold=True)))
                parts.append(pair[often[ids] & often[before]])
            pair, n = np.unique(np.concatenate(parts), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(n)], ["pair", "n"])
    return count


def hot_pairs(training: DataFrame, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Pairs that would crowd a shard, in order, and their counts, all too large for a discount.

    Each has at least a 2**-18 share of all tokens, so both of its words are head words and there are no more than 2**18.
    """
    least = max(vocabulary.tokens / 2**HEAD_BITS, min(vocabulary.tokens / 2**HOT_BITS, SHARD_TOKENS / 8), DISCOUNTED + 2)
    found = (training.select("text").mapInArrow(_count_pairs(vocabulary, least), "pair long, n long")
             .groupBy("pair").agg(F.sum("n").alias("n")).where(F.col("n") >= least).toArrow())
    order = np.argsort(found["pair"].to_numpy())
    return found["pair"].to_numpy()[order], found["n"].to_numpy()[order]


def _pair_batches(vocabulary: Vocabulary, hot: np.ndarray, shards: int):
    """Each block's word pairs for each shard: pair, training flag and text in one number, and the hashes of rare words.

    The ``hot`` pairs stay out.
    """
    rare = len(vocabulary.keys)

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, training = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False).astype(np.int64)
            for block in blocks(batch.column(2)):
                numbers, bounds = _tokens(words(block, fold=True))
                ids, before, pair = _pairs(vocabulary, numbers, bounds)
                text, previous = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)), np.roll(numbers, 1)
                sent = positions(hot, pair) == len(hot)
                ids, before, pair, text, numbers, previous = (x[sent] for x in (ids, before, pair, text, numbers, previous))
                home = np.where(ids == rare, numbers, np.where(before == rare, previous, pair.astype(np.uint64)))
                shard = (mixed(home) % np.uint64(shards)).astype(np.int64)
                event = (pair << 1 | training[block.first:block.last][text]) << _TEXTS | text
                order = np.argsort(shard, kind="stable")
                filled, at = np.unique(shard[order], return_index=True)
                ends = np.append(at, len(order))

                def hashes(values: np.ndarray, there: np.ndarray) -> pa.ListArray:
                    places = np.append(0, np.cumsum(there[order]))[ends].astype(np.int32)
                    return pa.ListArray.from_arrays(places, values[order][there[order]].view(np.int64))

                yield pa.RecordBatch.from_arrays([
                    pa.array(filled), pa.array(np.full(len(filled), row[block.first])),
                    pa.ListArray.from_arrays(ends.astype(np.int32), event[order]),
                    hashes(numbers, ids == rare), hashes(previous, before == rare)],
                    ["shard", "first", "events", "words", "befores"])
    return pairs


def discounts(counts: np.ndarray, times: np.ndarray | None = None) -> np.ndarray:
    """Good-Turing factors for counts 0 to ``DISCOUNTED``, then 1 for all larger ones.

    ``times`` says how many pairs have each of the ``counts``, one each by default.

    Where the counts of counts do not fall as they should, as in tiny samples, absolute
    discounting by a half takes their place, so every factor is above 0 and under 1.
    """
    often = np.bincount(np.minimum(counts, DISCOUNTED + 2), times, DISCOUNTED + 3).astype(float)
    out = np.ones(DISCOUNTED + 2)
    rest = (DISCOUNTED + 1) * often[DISCOUNTED + 1] / max(often[1], 1)
    for r in range(1, DISCOUNTED + 1):
        plain = (r + 1) * often[r + 1] / (r * max(often[r], 1))
        factor = (plain - rest) / (1 - rest) if rest < 1 else 0
        out[r] = factor if 0 < factor < 1 else 1 - 0.5 / r
    return out


def _score_shard(vocabulary: Vocabulary):
    """Count the training pairs of a shard and score all of its pairs, without discounts.

    Rows of ``kind`` 0 carry sums for a block's texts: log probabilities by pairs (``scores``) and of rare words by themselves
    (``bases``), and in ``tallies`` how many pairs have each discounted count and how many rare words are known.
    Rows of kind 1 tell of the words seen after a context: the sum of the larger pair counts (``value``), the words' own
    chances (``other``) and how many pairs have each small count (``often``).  Rows of kind 2 are a text's unseen
    pairs; ``other`` is 1 after a rare word.

    The count of a rare context is known only in the shard of that word.  There it is taken off the text's
    score, once for each time the word occurs; unseen pairs get it back later.
    """
    rare, chances, contexts = len(vocabulary.keys), vocabulary.chances(), vocabulary.contexts()
    named = np.append(vocabulary.keys, [np.uint64(0), START])
    schema = pa.schema([("kind", pa.int32()), ("row", pa.int64()), ("context", pa.int64()),
                        ("value", pa.float64()), ("other", pa.float64()), ("often", pa.list_(pa.int32())),
                        ("texts", pa.list_(pa.int32())), ("scores", pa.list_(pa.float64())),
                        ("bases", pa.list_(pa.float64())), ("tallies", pa.list_(pa.int8()))])

    def hashes(ids: np.ndarray, others: pa.ChunkedArray) -> np.ndarray:
        out = named[ids]
        out[ids == rare] = others.combine_chunks().flatten().to_numpy().view(np.uint64)
        return out

    def score(table: pa.Table) -> pa.Table:
        lists, firsts = table["events"].combine_chunks(), table["first"].to_numpy()
        event, sizes = lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
        text, training = event & ((1 << _TEXTS) - 1), (event >> _TEXTS & 1).astype(bool)
        row = np.repeat(firsts, sizes) + text
        word, before = event >> (_TEXTS + 1) & ((1 << _IDS) - 1), event >> (_TEXTS + 1 + _IDS)
        number, context = hashes(word, table["words"]), hashes(before, table["befores"])

        other = word == rare
        known, often = np.unique(number[other & training], return_counts=True)
        count = np.append(often, 0)[positions(known, number[other])]
        chance = chances[word]
        chance[other] = (count + ADDED) / vocabulary.total

        pair = mixed(number * FACTORS[0] + context * FACTORS[1])
        keys, example, counts = np.unique(pair[training], return_index=True, return_counts=True)
        example = np.flatnonzero(training)[example]
        times = np.append(counts, 0)[positions(keys, pair)]
        value = np.log10(np.where(times > 0, times / contexts[before], chance))
        value[other] -= np.log10(np.maximum(count, 1))
        base, found = np.zeros(len(event)), np.zeros(len(event), np.int8)
        base[other], found[other] = np.log10(chance[other]), count > 0

        opens = np.append(True, row[1:] != row[:-1])
        opens[::127] = True  # so that a tally fits a byte
        at = np.flatnonzero(opens)
        bounds = np.searchsorted(at, np.append(0, np.cumsum(sizes))).astype(np.int32)
        tallies = np.stack([np.add.reduceat(x.astype(np.int8), at, dtype=np.int8) for x in
                            (*(times == r for r in range(1, DISCOUNTED + 1)), found)], axis=1)
        sums = [pa.ListArray.from_arrays(bounds, text[at].astype(np.int32)),
                pa.ListArray.from_arrays(bounds, np.add.reduceat(value, at)),
                pa.ListArray.from_arrays(bounds, np.add.reduceat(base, at)),
                pa.ListArray.from_arrays(bounds * tallies.shape[1], tallies.reshape(-1))]

        after, inverse = np.unique(context[example], return_inverse=True)
        large = np.bincount(inverse, np.where(counts > DISCOUNTED, counts, 0), len(after))
        own = np.bincount(inverse, chance[example], len(after))
        small = np.stack([np.bincount(inverse, counts == r, len(after)) for r in range(1, DISCOUNTED + 2)], axis=1)
        small = pa.ListArray.from_arrays(np.arange(len(after) + 1, dtype=np.int32) * small.shape[1],
                                         small.reshape(-1).astype(np.int32))
        unseen = times == 0
        parts = [(0, firsts, firsts * 0, firsts * 0.0, firsts * 0.0, None, sums),
                 (1, np.zeros(len(after), np.int64), after.view(np.int64), large, own, small, None),
                 (2, row[unseen], context[unseen].view(np.int64), np.ones(unseen.sum()), (before[unseen] == rare) * 1.0,
                  None, None)]
        return pa.concat_tables([pa.Table.from_arrays(
            [pa.array(np.full(len(r), kind, np.int32)), pa.array(r), pa.array(c), pa.array(v), pa.array(o),
             pa.nulls(len(r), schema.field("often").type) if s is None else s,
             *(lists or [pa.nulls(len(r), schema.field(i).type) for i in range(6, 10)])], schema=schema)
            for kind, r, c, v, o, s, lists in parts])
    return score


def _add_shards(factors: np.ndarray):
    """The sums of one block's texts over the shards, with the discounts of their pairs."""
    weights = np.log10(factors[1:DISCOUNTED + 1])

    def add(table: pa.Table) -> pa.Table:
        flat = lambda name: table[name].combine_chunks().flatten().to_numpy()
        text, tallies = flat("texts"), flat("tallies").reshape(-1, DISCOUNTED + 1)
        total = np.bincount(text, flat("scores") + tallies[:, :-1] @ weights)
        return pa.table({"row": pa.array(table["row"][0].as_py() + np.arange(len(total))), "value": pa.array(total),
                         "base": pa.array(np.bincount(text, flat("bases"))),
                         "known": pa.array(np.bincount(text, tallies[:, -1]).astype(np.int64))})
    return add


def _head_batches(vocabulary: Vocabulary, hot: np.ndarray, counts: np.ndarray):
    """Each text's size, the number and log probability of its head words, and the log probability by its hot pairs."""
    chances = np.log10(vocabulary.chances())
    values = np.append(np.log10(counts / vocabulary.contexts()[hot >> _IDS]), 0.0)

    def head(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                numbers, bounds = _tokens(words(block, fold=True))
                at, _, pair = _pairs(vocabulary, numbers, bounds)
                known = at < len(vocabulary.keys)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, block.last - block.first), pa.array(np.diff(bounds)),
                     pa.array(np.add.reduceat(known.astype(np.int64), bounds[:-1])),
                     pa.array(np.add.reduceat(np.where(known, chances[at], 0.0), bounds[:-1])),
                     pa.array(np.add.reduceat(values[positions(hot, pair)], bounds[:-1]))],
                    ["row", "n_tokens", "n_head", "head_score", "hot_score"])
    return head


def text_scores(docs: DataFrame, training: Column) -> DataFrame:
    """One row per document with its log10 probability, learned from the rows where ``training`` holds.

    Words are runs of anything but ASCII white space, with A-Z in lower case; each text ends with
    one more token.  ``score`` is the backoff model's, ``base_score`` that of single words
    with 0.1 added to every count.  Null and empty texts consist of their end alone.  Rows that repeat
    an id count and are scored each on their own.  Without training texts all words are
    unknown and score alike.  Other columns are ignored.
    """
    docs = stored(docs.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("training")))
    counts, vocabulary = learn_words(docs.where("training"))
    hot, often = hot_pairs(docs.where("training"), vocabulary)
    rows = numbered(docs, "training", "text")

    shards = vocabulary.tokens // SHARD_TOKENS + 1
    scored = saved(rows.mapInArrow(_pair_batches(vocabulary, hot, shards), "shard long, first long, events array<long>, "
                                   "words array<long>, befores array<long>")
                   .groupBy("shard").applyInArrow(
                       _score_shard(vocabulary), "kind int, row long, context long, value double, other double, "
                       "often array<int>, texts array<int>, scores array<double>, bases array<double>, "
                       "tallies array<tinyint>"), "pair-scores")
    small = range(1, DISCOUNTED + 2)
    after = scored.where("kind = 1").select("context", "value", "other", *(F.col("often")[r - 1].alias(f"n{r}") for r in small))
    times = after.agg(*(F.coalesce(F.sum(f"n{r}"), F.lit(0)) for r in small)).first()
    factors = discounts(np.array(small), np.array(times, float))
    named = np.append(vocabulary.keys, [np.uint64(0), START]).view(np.int64)
    known = pa.table({"context": named[hot >> _IDS], "value": often.astype(float),
                      "other": vocabulary.chances()[hot & ((1 << _IDS) - 1)],
                      **{f"n{r}": np.zeros(len(hot), np.int64) for r in small}})
    after = after.unionByName(docs.sparkSession.createDataFrame(known))
    weighted = lambda factor: sum((F.col(f"n{r}") * float(r * factor[r]) for r in small[:-1]), F.col("value"))
    left = (after.groupBy("context").agg(F.sum(weighted(np.ones(DISCOUNTED + 2))).alias("n"),
                                         F.sum(weighted(factors)).alias("seen"), F.sum("other").alias("own"))
            .select("context", F.log10("n").alias("size"), F.log10(
                F.greatest(1 - F.col("seen") / F.col("n"), F.lit(1e-12)) / F.greatest(1 - F.col("own"), F.lit(1e-12)))
                    .alias("backoff")))
    unseen = (scored.where("kind = 2").groupBy("row", "context").agg(F.sum("value").alias("n"), F.sum("other").alias("n_rare"))
              .join(left, "context")
              .select("row", (F.col("n") * F.col("backoff") + F.col("n_rare") * F.col("size")).alias("value"),
                      F.lit(0.0).alias("base"), F.lit(0).cast("long").alias("known")))
    seen = scored.where("kind = 0").select("row", "texts", "scores", "bases", "tallies").groupBy("row").applyInArrow(
        _add_shards(factors), "row long, value double, base double, known long")
    pairs = seen.unionByName(unseen).groupBy("row").agg(
        F.sum("value").alias("score"), F.sum("base").alias("rare_score"), F.sum("known").alias("n_rare_known"))
    sizes = rows.select("row", "text").mapInArrow(
        _head_batches(vocabulary, hot, often), "row long, n_tokens long, n_head long, head_score double, hot_score double")
    number = lambda name: F.coalesce(name, F.lit(0))
    return (numbered(docs, "doc_id").join(sizes, "row").join(pairs, "row", "left")
            .select("doc_id", "row", "n_tokens", (F.col("n_head") + number("n_rare_known")).alias("n_known"),
                    F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
                    (F.col("head_score") + number("rare_score")).alias("base_score"),
                    (F.col("hot_score") + number("score")).alias("score")))
