"""Words of many texts at once as 64-bit numbers, for use inside Arrow-fed tasks.

A word is a run of bytes other than ASCII white space.  Its number is a sum of
random values, one for each byte and place, so different words get different
numbers except with a chance of about one in 2**64 a pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Texts are worked on in blocks of about this many bytes; a longer text is a block of its own.
BLOCK_BYTES = 1 << 20
#: No block holds more texts than this.
BLOCK_TEXTS = 1 << 13

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Everything in ASCII but digits and letters.
PUNCTUATION = np.arange(256) < 128
for _low, _high in ((48, 58), (65, 91), (97, 123)):
    PUNCTUATION[_low:_high] = False
_RANDOM = np.random.Generator(np.random.PCG64(20240229))
_PLACES = 64
_VALUES = _RANDOM.integers(0, 2**64, _PLACES * 256, dtype=np.uint64)
_STRIDE = np.uint64(0x9E3779B97F4A7C15)
#: Odd factors that give the words of a run different parts in its number.
FACTORS = _RANDOM.integers(0, 2**64, 64, dtype=np.uint64) | np.uint64(1)


class Block(NamedTuple):
    """Texts ``first`` to ``last`` (exclusive) of a batch, as bytes, and where each starts."""

    first: int
    last: int
    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """Number, first byte and end byte of each word; ``bounds`` are the texts' places among the words."""

    number: np.ndarray
    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray


def blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """The texts of an Arrow string column in blocks; null counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64) \
        if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        last = min(last, first + BLOCK_TEXTS, len(column))
        yield Block(first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def words(block: Block, fold: bool = False, between: np.ndarray = _SPACE) -> Words:
    """All words of a block; ``fold`` lower-cases A-Z, ``between`` marks the bytes that part words."""
    data = _LOWER[block.data] if fold else block.data
    at = np.flatnonzero(~between[data])
    if not at.size:
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), none, none, np.zeros(len(block.bounds), np.int64))
    opens = np.zeros(data.size + 1, bool)
    opens[block.bounds] = True
    fresh = opens[at]
    fresh[0] = True
    fresh[1:] |= at[1:] != at[:-1] + 1
    begin = np.flatnonzero(fresh)
    length = np.diff(begin, append=at.size)
    place = np.arange(at.size) - np.repeat(begin, length)
    value = _VALUES[(place % _PLACES) * 256 + data[at]]
    if length.max() > _PLACES:
        turns = np.cumprod(np.append(np.uint64(1), np.full(length.max() // _PLACES, _STRIDE)))
        value *= turns[place // _PLACES]
    start = at[begin]
    return Words(np.add.reduceat(value, begin), start, at[begin + length - 1] + 1,
                 np.searchsorted(start, block.bounds))


def mixed(numbers: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread 64-bit numbers evenly and independently for each seed (a bijection)."""
    with np.errstate(over="ignore"):
        x = numbers + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % 2**64)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def runs(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of all runs of ``size`` consecutive words of a text, and the texts' places among them.

    A text with fewer words, but not none, has its whole word sequence as one run.
    """
    count = np.diff(found.bounds)
    per_text = np.where(count > 0, np.maximum(count - size + 1, 1), 0)
    bounds = np.concatenate([[0], np.cumsum(per_text)])
    start = np.repeat(found.bounds[:-1] - bounds[:-1], per_text) + np.arange(bounds[-1])
    short = np.repeat(np.minimum(count, size), per_text)
    padded = np.concatenate([found.number, np.zeros(size, np.uint64)])
    total = short.astype(np.uint64)
    for i in range(size):
        part = padded[start + i] * FACTORS[i]
        total += part if (short > i).all() else np.where(short > i, part, np.uint64(0))
    return total, bounds


def positions(keys: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Place of each number in the sorted ``keys``; ``len(keys)`` where it is not among them."""
    if not len(keys):
        return np.zeros(len(numbers), np.int64)
    at = np.searchsorted(keys, numbers)
    at[at == len(keys)] = 0
    return np.where(keys[at] == numbers, at, len(keys))
