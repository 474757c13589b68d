"""Language of a text: averaged embeddings of hashed subwords with a linear softmax."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import numbered
from .words import PUNCTUATION, blocks

BUCKETS = 1 << 15
DIMENSIONS = 12
#: Texts that the classifier is fitted on, at most.
SAMPLE = 4_000
EPOCHS = 6
UNDECIDED = "und"

_CLEAN = np.where(PUNCTUATION | ((np.arange(256) >= 48) & (np.arange(256) < 58)), 32, np.arange(256)).astype(np.uint32)
_CLEAN[65:91] += 32


class Classifier(NamedTuple):
    """``weights``: what each subword adds for each language; ``least``: lowest accepted score."""

    langs: list[str]
    weights: np.ndarray
    offsets: np.ndarray
    sharpness: float = 1.0
    least: float = 0.0


def _subwords(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all runs of two to four bytes that start inside a word, and the texts' places among them."""
    byte = np.concatenate([_CLEAN[data], np.full(4, 32, np.uint32)])
    byte[bounds[1:-1]] = 32  # a text does not run into the next one
    start = np.flatnonzero((byte[:-4] != 32))
    gram, parts = byte[start], []
    for i in range(1, 4):
        gram = gram | (byte[start + i] << np.uint32(8 * i))
        mixed = (gram ^ (gram >> np.uint32(15))) * np.uint32(0x85EBCA6B + 2 * i)
        parts.append(mixed >> np.uint32(17))
    return np.stack(parts, axis=1), np.searchsorted(start, bounds)


def _totals(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values`` for each text; zero for texts without any."""
    out, filled = np.zeros((len(bounds) - 1, *values.shape[1:])), np.flatnonzero(np.diff(bounds))
    if filled.size:
        out[filled] = np.add.reduceat(values, bounds[:-1][filled], axis=0)
    return out


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _bag_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct subwords of each text with their share."""
    for batch in batches:
        for block in blocks(batch.column(1)):
            grams, bounds = _subwords(block.data, block.bounds)
            bags = [np.unique(grams[a:b], return_counts=True) for a, b in zip(bounds[:-1], bounds[1:])]
            at = np.concatenate([[0], np.cumsum([len(b[0]) for b in bags])]).astype(np.int32)
            share = [b[1] / max(1, b[1].sum()) for b in bags]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(block.first, len(bags)),
                 pa.ListArray.from_arrays(at, np.concatenate([b[0] for b in bags]).astype(np.int32)),
                 pa.ListArray.from_arrays(at, np.concatenate(share).astype(np.float32))], ["lang", "subwords", "shares"])


def train(langs: list[str], bags: list[np.ndarray], shares: list[np.ndarray]) -> Classifier:
    """Stochastic gradient descent on embeddings and output; every fifth text is kept for calibration."""
    names = sorted(set(langs))
    if not names:
        return Classifier([UNDECIDED], np.zeros((BUCKETS, 1), np.float32), np.zeros(1))
    rng, target = np.random.default_rng(3), np.searchsorted(names, langs)
    vectors = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    output, offsets = np.zeros((DIMENSIONS, len(names)), np.float32), np.zeros(len(names), np.float32)
    every = np.arange(len(langs))
    fitted, apart = (every[every % 5 > 0], every[every % 5 == 0]) if len(langs) >= 50 else (every, every)
    for epoch in range(EPOCHS):
        rate = 1 - epoch / EPOCHS
        for part in np.array_split(rng.permutation(fitted), max(1, len(fitted) // 16)):
            ids, share = np.concatenate([bags[i] for i in part]), np.concatenate([shares[i] for i in part])[:, None]
            bounds = np.concatenate([[0], np.cumsum([len(bags[i]) for i in part])])
            mean = _totals(vectors[ids] * share, bounds).astype(np.float32)
            slope = _softmax(mean @ output + offsets)
            slope[np.arange(len(part)), target[part]] -= 1
            back = np.repeat(slope @ output.T, np.diff(bounds), axis=0) * share
            output -= rate * 2 * mean.T @ slope / len(part)
            offsets -= rate * 0.1 * slope.mean(axis=0)
            np.subtract.at(vectors, ids, (rate * 20 * back).astype(np.float32))
    weights = vectors @ output
    logits = np.stack([(weights[bags[i]] * shares[i][:, None]).sum(axis=0) for i in apart]) + offsets
    loss = lambda s: -np.log(_softmax(s * logits)[np.arange(len(apart)), target[apart]] + 1e-9).mean()
    sharpness = min((0.25, 0.5, 1, 2, 4, 8), key=loss)
    chance = _softmax(sharpness * logits)
    wrong = np.sort(chance.max(axis=1)[chance.argmax(axis=1) != target[apart]])
    borne = max(2, len(apart) // 100)
    least = float(wrong[-1 - borne]) if len(wrong) > borne else 1 / len(names)
    return Classifier(names, weights, offsets, sharpness, least)


def learn(docs: DataFrame, allowed: Column | None = None, sample: int = SAMPLE) -> Classifier:
    """Fit on at most ``sample`` documents with a known ``lang``, picked by a hash of their id."""
    known = docs.where("lang is not null and text is not null")
    if allowed is not None:
        known = known.where(allowed)
    chosen = (known.groupBy("doc_id").count().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).select("doc_id"))
    rows = (known.select("doc_id", "lang", "text").join(F.broadcast(chosen), "doc_id").select("lang", "text")
            .mapInArrow(_bag_batches, "lang string, subwords array<int>, shares array<float>").toArrow())
    return train(rows["lang"].to_pylist(), [x.values.to_numpy() for x in rows["subwords"]],
                 [x.values.to_numpy() for x in rows["shares"]])


def languages(docs: DataFrame, model: Classifier) -> DataFrame:
    """``doc_id``, ``row``, ``lang_pred``, ``score`` (0 to 1) and ``accepted`` for each whole text.

    A null text, or one without any letter, is ``und`` with score 0.  ``accepted`` is false
    where the score is so low that accepting it would have got more than one in a hundred
    calibration texts wrong.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for block in blocks(batch.column(3)):
                grams, bounds = _subwords(block.data, block.bounds)
                total = sum(_totals(model.weights[grams[:, i]], bounds) for i in range(grams.shape[1]))
                mean = total / np.maximum(np.diff(bounds) * grams.shape[1], 1)[:, None]
                parts.append(_softmax(model.sharpness * (mean + model.offsets)))
            chance = np.concatenate([*parts, np.zeros((0, len(model.langs)))])
            letters = batch.column(2).to_numpy(zero_copy_only=False).astype(bool)
            best = chance.argmax(axis=1)
            score = np.where(letters, chance.max(axis=1, initial=0), 0.0)
            names = [model.langs[i] if known else UNDECIDED for i, known in zip(best, letters)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(names, pa.string()), pa.array(score),
                 pa.array(letters & (score >= model.least))], ["doc_id", "row", "lang_pred", "score", "accepted"])

    letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return numbered(docs, "doc_id", letter.alias("letter"), "text").select("doc_id", "row", "letter", "text").mapInArrow(
        predict, "doc_id long, row long, lang_pred string, score double, accepted boolean")
