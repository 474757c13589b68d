"""Toxic texts: a small convolutional classifier over hashed word embeddings.

Filters one, two and three words wide run over the embedded words of a text;
each filter's largest value, wherever it occurs, feeds a logistic output.  Words are
looked up by hash; words seen in few training texts have a zero embedding.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import keep_rows, numbered, stored
from .words import PUNCTUATION, blocks, positions, words

WIDTHS = (1, 2, 3)
FILTERS = 8
DIMENSIONS = 8
#: Labelled texts that the classifier is fitted on, at most.
SAMPLE = 10_000
#: A word needs this many training texts to get an embedding.
LEAST_TEXTS = 3
EPOCHS = 6


class Classifier(NamedTuple):
    """``keys``: hashes of the known words; ``vectors``: theirs and, last, zeros for all others."""

    keys: np.ndarray
    vectors: np.ndarray
    filters: list[np.ndarray]
    shifts: list[np.ndarray]
    output: np.ndarray
    offset: float
    scale: tuple[float, float] = (1.0, 0.0)
    thresholds: dict[str | None, float] = {}


def _padded(ids: np.ndarray, bounds: np.ndarray, blank: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's words followed by as many blanks as the widest filter reaches beyond a word."""
    gap = max(WIDTHS) - 1 or 1
    count = len(bounds) - 1
    places = np.arange(len(ids)) + np.repeat(np.arange(count) * gap, np.diff(bounds))
    out = np.full(len(ids) + count * gap + gap, blank)
    out[places] = ids
    return out, places, bounds[:-1] + np.arange(count) * gap


def _responses(model: Classifier, padded: np.ndarray, places: np.ndarray) -> Iterator[np.ndarray]:
    """For each width, the filters' positive responses at every word; zero at blanks."""
    vectors = model.vectors[padded]
    for width, filters, shift in zip(WIDTHS, model.filters, model.shifts):
        total = np.zeros((len(padded), FILTERS), np.float32)
        for i in range(width):
            total[:len(padded) - i] += vectors[i:] @ filters[i]
        out = np.zeros_like(total)
        out[places] = np.maximum(total[places] + shift, 0)
        yield out


def _logits(model: Classifier, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    padded, places, starts = _padded(ids, bounds, len(model.keys))
    pooled = [np.maximum.reduceat(r, starts, axis=0) for r in _responses(model, padded, places)]
    return np.concatenate(pooled, axis=1) @ model.output + model.offset


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _gather(ids: np.ndarray, bounds: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    parts = [ids[bounds[i]:bounds[i + 1]] for i in chosen]
    return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])


def _start(keys: np.ndarray, ids: np.ndarray, bounds: np.ndarray, toxic: np.ndarray, rng) -> Classifier:
    """First coordinates start at how much likelier a word is in toxic texts; all else is random."""
    owner = np.repeat(np.arange(len(toxic)), np.diff(bounds))
    pairs = np.unique(owner * (len(keys) + 1) + ids)
    owner, word = pairs // (len(keys) + 1), pairs % (len(keys) + 1)
    counts = [np.bincount(word[toxic[owner] == y], minlength=len(keys) + 1) for y in (0, 1)]
    odds = np.log((counts[1] + 0.5) / (toxic.sum() + 1)) - np.log((counts[0] + 0.5) / ((1 - toxic).sum() + 1))
    vectors = rng.normal(0, 0.05, (len(keys) + 1, DIMENSIONS)).astype(np.float32)
    vectors[:, 0] = np.clip(odds, -4, 4) / 2
    vectors[-1] = 0
    filters = [rng.normal(0, 0.3, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS]
    for f in filters:
        f[0, 0] = np.abs(f[0, 0]) + 0.3
    return Classifier(keys, vectors, filters, [np.full(FILTERS, -0.3, np.float32) for _ in WIDTHS],
                      np.full(FILTERS * len(WIDTHS), 0.1, np.float32), -1.0)


def _step(model: Classifier, ids: np.ndarray, bounds: np.ndarray, toxic: np.ndarray, memory: dict, rate: float):
    """One Adagrad step; only the words at which a filter is largest have a gradient."""
    padded, places, starts = _padded(ids, bounds, len(model.keys))
    responses = list(_responses(model, padded, places))
    ends = np.append(starts[1:], len(padded))
    best = [np.stack([a + r[a:b].argmax(axis=0) for a, b in zip(starts, ends)]) for r in responses]
    pooled = np.concatenate([np.take_along_axis(r, b, axis=0) for r, b in zip(responses, best)], axis=1)
    slope = ((_sigmoid(pooled @ model.output + model.offset) - toxic) / len(toxic)).astype(np.float32)
    back = slope[:, None] * model.output * (pooled > 0)

    def update(name, value, gradient):
        memory[name] = memory.get(name, 1e-6) + gradient ** 2
        value -= rate * gradient / np.sqrt(memory[name])

    vectors = np.zeros_like(model.vectors)
    for k, width in enumerate(WIDTHS):
        part = back[:, k * FILTERS:(k + 1) * FILTERS]
        filters = np.zeros_like(model.filters[k])
        for i in range(width):
            word = padded[np.minimum(best[k] + i, len(padded) - 1)]
            filters[i] = np.einsum("tf,tfd->df", part, model.vectors[word])
            np.add.at(vectors, word, part[:, :, None] * model.filters[k][i].T[None])
        update(("filters", k), model.filters[k], filters)
        update(("shifts", k), model.shifts[k], part.sum(axis=0))
    vectors[-1] = 0
    update("vectors", model.vectors, vectors)
    update("output", model.output, pooled.T @ slope + 1e-4 * model.output)
    offset = np.array([model.offset])
    update("offset", offset, np.array([slope.sum()]))
    return model._replace(offset=float(offset[0]))


def _calibrated(model: Classifier, logits: np.ndarray, toxic: np.ndarray, langs: list) -> Classifier:
    """Scale logits to chances on texts not fitted on, then set each language's threshold.

    A language's threshold is the least score from 0.5 on above which 95 of 100
    texts are toxic.  Languages with under 20 toxic texts share one threshold.
    """
    a, b, target = 1.0, 0.0, np.where(toxic == 1, 1 - 1 / (toxic.sum() + 2), 1 / ((1 - toxic).sum() + 2))
    for _ in range(500):
        slope = _sigmoid(a * logits + b) - target
        a, b = max(a - 0.3 * (slope * logits).mean() / max(1, (logits ** 2).mean()), 0.05), b - 0.3 * slope.mean()
    scores, langs = _sigmoid(a * logits + b), np.array(langs, dtype=object)

    def threshold(chosen: np.ndarray) -> float:
        order = np.argsort(-scores[chosen])
        score, hits = scores[chosen][order], np.cumsum(toxic[chosen][order])
        good = (hits >= 0.95 * np.arange(1, len(hits) + 1)) & (score >= 0.5)
        return float(score[np.flatnonzero(good)[-1]]) if good.any() else 0.9

    thresholds = {None: threshold(np.ones(len(toxic), bool))}
    for lang in {x for x in langs if x is not None}:
        if toxic[langs == lang].sum() >= 20:
            thresholds[lang] = threshold(langs == lang)
    return model._replace(scale=(float(a), float(b)), thresholds=thresholds)


def train(numbers: list[np.ndarray], toxic: np.ndarray, langs: list) -> Classifier:
    """Fit on the word hashes of labelled texts; every fifth text is kept for calibration."""
    rng, toxic = np.random.default_rng(7), np.asarray(toxic, np.int64)
    bounds = np.concatenate([[0], np.cumsum([len(n) for n in numbers])]).astype(np.int64)
    flat = np.concatenate([*numbers, np.zeros(0, np.uint64)])
    keys, often = np.unique(np.concatenate([*map(np.unique, numbers), np.zeros(0, np.uint64)]), return_counts=True)
    keys = keys[often >= LEAST_TEXTS]
    ids = positions(keys, flat)
    del flat, often
    if not len(toxic) or toxic.min() == toxic.max():
        share = (toxic.sum() + 0.5) / (len(toxic) + 1)
        blank = _start(keys, ids, bounds, toxic, rng)
        return blank._replace(output=blank.output * 0, offset=float(np.log(share / (1 - share))), thresholds={None: 0.9})
    fitted, apart = np.flatnonzero(np.arange(len(toxic)) % 5 > 0), np.flatnonzero(np.arange(len(toxic)) % 5 == 0)
    if toxic[fitted].sum() in (0, len(fitted)) or toxic[apart].sum() in (0, len(apart)):
        fitted = apart = np.arange(len(toxic))
    model = _start(keys, *_gather(ids, bounds, fitted), toxic[fitted], rng)
    memory: dict = {}
    for epoch in range(EPOCHS):
        order = rng.permutation(fitted)
        for part in np.array_split(order, max(1, len(order) // 64)):
            model = _step(model, *_gather(ids, bounds, part), toxic[part], memory, 0.05 / (1 + epoch))
    logits = [_logits(model, *_gather(ids, bounds, part)) for part in np.array_split(apart, len(apart) // 64 + 1) if len(part)]
    return _calibrated(model, np.concatenate(logits), toxic[apart], [langs[i] for i in apart])


def _hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The word hashes of each text."""
    for batch in batches:
        for block in blocks(batch.column(2)):
            found = words(block, fold=True, between=PUNCTUATION)
            taken = batch.slice(block.first, block.last - block.first)
            yield pa.RecordBatch.from_arrays([taken.column(0), taken.column(1), pa.ListArray.from_arrays(
                found.bounds.astype(np.int32), found.number.view(np.int64))], ["toxic", "lang", "words"])


def learn(docs: DataFrame, labels: DataFrame, allowed: Column | None = None, sample: int = SAMPLE) -> Classifier:
    """Fit on at most ``sample`` labelled documents, picked by a hash of their id.

    ``allowed`` narrows the ids (column ``doc_id``) to learn from.  Labels without an id or value are
    skipped; where labels of an id differ, the larger counts.  ``lang`` only serves to set thresholds.
    """
    chosen = labels.where("doc_id is not null and toxic is not null")
    if allowed is not None:
        chosen = chosen.where(allowed)
    chosen = (chosen.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    rows = (docs.select("doc_id", "text", "lang").join(F.broadcast(chosen), "doc_id").select("toxic", "lang", "text")
            .mapInArrow(_hash_batches, "toxic int, lang string, words array<long>").toArrow())
    numbers = [x.values.to_numpy().view(np.uint64) for x in rows["words"]]
    return train(numbers, rows["toxic"].to_numpy(), rows["lang"].to_pylist())


def scores(docs: DataFrame, model: Classifier) -> DataFrame:
    """``doc_id``, ``row``, ``lang``, ``score`` (0 to 1) and ``rejected`` for each whole text.

    Null and empty texts score as texts without a known word.  ``rejected`` holds the score
    against the threshold of the row's language; the score itself depends on the text alone.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for block in blocks(batch.column(3)):
                found = words(block, fold=True, between=PUNCTUATION)
                logits = _logits(model, positions(model.keys, found.number), found.bounds)
                parts.append(_sigmoid(model.scale[0] * logits.astype(np.float64) + model.scale[1]))
            score = np.concatenate([*parts, np.zeros(0)])
            least = [model.thresholds.get(x, model.thresholds[None]) for x in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(score), pa.array(score >= np.array(least, float))],
                ["doc_id", "row", "lang", "score", "rejected"])

    return numbered(docs, "doc_id", "lang", "text").select("doc_id", "row", "lang", "text").mapInArrow(
        score, "doc_id long, row long, lang string, score double, rejected boolean")


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the texts that a classifier fitted on ``labels`` rejects."""
    docs = stored(docs)
    return keep_rows(docs, scores(docs, learn(docs, labels)).where("not rejected"))
