"""Personal data in texts: exact patterns, and a semi-Markov random field that adds what they miss.

The field looks at stretches of words with a digit or an at sign.  It scores
whole candidate spans of up to four words and picks boundaries and kinds together by
dynamic programming.  It is trained on the spans that the patterns find, also in altered
spellings, so it learns their shape rather than one notation.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import numbered

KINDS = ("email", "ip", "card", "phone")
#: Words in a span: numbers are written in up to eight groups.
LONGEST = 8
#: No mail address is longer.
LONGEST_WORD = 254
FEATURES = 4096
#: Texts with a digit or an at sign that the field is trained on, at most.
SAMPLE = 1500
EPOCHS = 4
#: A span is added when it beats leaving its words alone by this much.
MARGIN = 2.0

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_STRETCH = re.compile(r"[0-9@]")
_EDGE = ".,;:!?\"'<>[]{}|"

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = (int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits)))
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def _emails(text: str) -> Iterator[Span]:
    """Leftmost matches, found from their at signs so that long words cost no more than their length."""
    floor, at = 0, text.find("@")
    while at >= 0:
        head = text[floor:at]
        local = len(head) - len(head.rstrip(_LOCAL))
        found = _DOMAIN.match(text, at + 1) if local else None
        if found:
            yield "email", at - local, found.end()
        floor = found.end() if found else at + 1
        at = text.find("@", floor)


def pattern_spans(text: str) -> list[Span]:
    """All spans that fit a kind's pattern and pass its check, by kind, then start."""
    spans = list(_emails(text))
    spans += [("ip", *m.span()) for m in _IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    spans += [("card", *m.span()) for m in _CARD.finditer(text)
              if 13 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
    spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return spans


def _stretches(text: str) -> Iterator[list[tuple[int, int]]]:
    """Runs of neighbouring words with a digit or an at sign, as word bounds without outer punctuation."""
    words: list[tuple[int, int]] = []
    end = 0
    while found := _STRETCH.search(text, end):
        start = max(text.rfind(c, end, found.start()) for c in " \t\n\r") + 1 or end
        stop = re.compile(r"[^ \t\n\r]*").match(text, found.start()).end()
        low = stop - len(text[start:stop].lstrip(_EDGE))
        high = start + len(text[start:stop].rstrip(_EDGE))
        if words and start > words[-1][1] + 2:
            yield words
            words = []
        if low < high and high - low <= LONGEST_WORD:
            words.append((low, high))
        end = stop
    if words:
        yield words


def features(span: str) -> list[int]:
    """Hashed features of a whole span: its shape, its counts and its checks."""
    digits = _digits(span)
    shape = re.sub(r"[A-Za-z]+", "a", re.sub(r"[0-9]", "0", span))
    loose = re.sub(r"0+", "0", shape)
    parts = span.split(".")
    told = ["bias", "s" + shape, "l" + loose, "t" + shape[-9:], f"n{min(len(digits), 20)}", f"@{span.count('@')}",
            f".{min(span.count('.'), 4)}", f"w{span.count(' ')}", f"a{'a' in shape}", f"+{span[:1] == '+'}",
            f"c{13 <= len(digits) <= 19 and luhn(digits)}",
            f"i{len(parts) == 4 and all(p.isdigit() and len(p) < 4 and int(p) < 256 for p in parts)}"]
    return [int.from_bytes(hashlib.blake2b(t.encode(), digest_size=4).digest(), "little") % FEATURES for t in told]


def _segments(text: str, words: list[tuple[int, int]]) -> list[tuple[int, int, list[int]]]:
    """Candidate spans as first word, end word and features."""
    return [(i, j, features(text[words[i][0]:words[j - 1][1]]))
            for i in range(len(words)) for j in range(i + 1, min(i + LONGEST, len(words)) + 1)]


def best_spans(weights: np.ndarray, text: str, words: list[tuple[int, int]]) -> list[Span]:
    """The highest-scoring way to cut a stretch into spans and plain words."""
    best: list[tuple[float, int, int]] = [(0.0, 0, -1)] + [(-np.inf, 0, -1)] * len(words)
    by_end = sorted(_segments(text, words), key=lambda s: s[1])
    at = 0
    for j in range(1, len(words) + 1):
        best[j] = (best[j - 1][0], j - 1, -1)
        while at < len(by_end) and by_end[at][1] == j:
            i, _, told = by_end[at]
            scores = weights[:, told].sum(axis=1)
            kind = int(scores.argmax())
            best[j] = max(best[j], (best[i][0] + float(scores[kind]) - MARGIN, i, kind))
            at += 1
    spans, j = [], len(words)
    while j:
        _, i, kind = best[j]
        if kind >= 0:
            spans.append((KINDS[kind], words[i][0], words[j - 1][1]))
        j = i
    return spans


def _expectations(weights: np.ndarray, count: int, segments: list) -> tuple[list[np.ndarray], float]:
    """Chance of each kind for every candidate span, by sums over all ways to cut the stretch."""
    scores = [weights[:, told].sum(axis=1) for _, _, told in segments]
    ahead, behind = np.full(count + 1, -np.inf), np.full(count + 1, -np.inf)
    ahead[0] = behind[count] = 0
    for j in range(1, count + 1):
        ways = [ahead[j - 1]] + [ahead[i] + s for (i, e, _), v in zip(segments, scores) if e == j for s in v]
        ahead[j] = np.logaddexp.reduce(ways)
    for i in range(count - 1, -1, -1):
        ways = [behind[i + 1]] + [behind[e] + s for (b, e, _), v in zip(segments, scores) if b == i for s in v]
        behind[i] = np.logaddexp.reduce(ways)
    return [np.exp(ahead[i] + v + behind[j] - ahead[count]) for (i, j, _), v in zip(segments, scores)], ahead[count]


def _respelled(text: str, kind: str) -> list[str]:
    """Other common notations of a span: without a country code, in groups parted by spaces."""
    if kind == "phone":
        national = re.sub(r"^\+[0-9]+[ -]?", "", text)
        pairs = "0" + _digits(national)[-9:]
        return [national, *([" ".join(re.findall("..", pairs))] if len(pairs) == 10 else [])]
    return [text.replace("-", " ")] if kind == "card" else []


def train(texts: list[str]) -> np.ndarray:
    """Weights for each kind and feature, by stochastic gradient ascent on the likelihood."""
    examples = []
    for text in texts:
        known = {(a, b): kind for kind, a, b in pattern_spans(text)}
        for words in _stretches(text):
            if len(words) > 12:
                continue
            examples.append((len(words), _segments(text, words),
                             {(i, j): KINDS.index(known[words[i][0], words[j - 1][1]]) for i in range(len(words))
                              for j in range(i + 1, len(words) + 1) if (words[i][0], words[j - 1][1]) in known}))
        for (a, b), kind in known.items():
            for other in _respelled(text[a:b], kind):
                words = [m.span() for m in re.finditer(r"[^ ]+", other)]
                if other != text[a:b] and 0 < len(words) <= LONGEST:
                    examples.append((len(words), _segments(other, words), {(0, len(words)): KINDS.index(kind)}))
    weights, rng = np.zeros((len(KINDS), FEATURES)), np.random.default_rng(5)
    weights[:, features("")[0]] = -1
    for epoch in range(EPOCHS):
        for k in rng.permutation(len(examples)):
            count, segments, gold = examples[k]
            chances, _ = _expectations(weights, count, segments)
            for (i, j, told), chance in zip(segments, chances):
                step = -chance
                if (i, j) in gold:
                    step[gold[i, j]] += 1
                if np.abs(step).max() > 1e-3:
                    np.add.at(weights, (slice(None), told), 0.2 / (1 + epoch) * step[:, None])
    return weights


def learn(docs: DataFrame, sample: int = SAMPLE) -> np.ndarray:
    """Train on the lines with a digit or an at sign of at most ``sample`` texts, picked by a hash of the text."""
    marked = docs.where(F.col("text").rlike("[0-9@]")).select(F.xxhash64("text").alias("turn"), "text")
    chosen = marked.select("turn").distinct().orderBy("turn").limit(sample)
    rows = (marked.join(F.broadcast(chosen), "turn").dropDuplicates(["turn"]).orderBy("turn").select(F.filter(
        F.split("text", "\n"), lambda line: line.rlike("[0-9@]")).alias("lines")).collect())
    return train([line for r in rows for line in r["lines"]])


def all_spans(weights: np.ndarray, text: str) -> tuple[list[Span], list[Span]]:
    """The pattern spans, and those with the field's additions where no pattern span lies."""
    base = pattern_spans(text)
    taken = sorted((a, b) for _, a, b in base)
    starts = [a for a, _ in taken]
    reach = list(np.maximum.accumulate([b for _, b in taken])) if taken else []
    free = lambda a, b: not (n := int(np.searchsorted(starts, b))) or reach[n - 1] <= a
    added = []
    for words in _stretches(text):
        run: list[tuple[int, int]] = []
        for word in [*words, None]:
            if word and free(*word):
                run.append(word)
            elif run:
                added += best_spans(weights, text, run)
                run = []
    return base, sorted(base + added, key=lambda s: (KINDS.index(s[0]), s[1]))


def personal_data(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id``, ``row``, ``base`` (pattern spans) and ``spans`` (all spans), as kind, start and end.

    Places count code points and ends are exclusive.  Null and empty texts have no spans.  Texts
    without a digit or an at sign are not sent to Python.
    """
    span = "array<struct<kind: string, start: int, end: int>>"

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [all_spans(weights, text) if text else ([], []) for text in frame.pop("text")]
            for i, name in enumerate(("base", "spans")):
                frame[name] = [[{"kind": k, "start": a, "end": b} for k, a, b in f[i]] for f in found]
            yield frame

    return numbered(docs, F.col("doc_id").cast("string").alias("doc_id"),
                    F.when(F.col("text").rlike("[0-9@]"), F.col("text")).alias("text")).select("doc_id", "row", "text").mapInPandas(
        find, f"doc_id string, row long, base {span}, spans {span}").withColumn("doc_id", F.col("doc_id").cast("long"))
