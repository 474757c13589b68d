"""A compressed full-text index over sequences of numbers, searched backwards for many patterns at once."""

from __future__ import annotations

import numpy as np


class Bits:
    """A packed bit vector that counts the ones before any place."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(np.append(bits, np.zeros(-len(bits) % 64 + 64, bool)), bitorder="little")
        self.words = packed.view(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)]).astype(np.int32)
        self.zeros = int(len(bits) - self.before[-1])

    def ones(self, place: np.ndarray) -> np.ndarray:
        word = place >> 6
        low = (np.uint64(1) << (place & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & low)


class WaveletTree:
    """Symbols under ``2**levels`` in levels of bits; ranks every symbol in a few lookups."""

    def __init__(self, symbols: np.ndarray, levels: int):
        self.levels = []
        for level in range(levels - 1, -1, -1):
            bits = (symbols >> level & 1).astype(bool)
            self.levels.append((level, Bits(bits)))
            symbols = np.concatenate([symbols[~bits], symbols[bits]])

    def places(self, symbol: np.ndarray, *places: np.ndarray) -> list[np.ndarray]:
        """Where each place among all symbols ends up once they are sorted into the tree's last row."""
        moved = list(places)
        for level, bits in self.levels:
            one = (symbol >> level & 1).astype(bool)
            for i, place in enumerate(moved):
                ones = bits.ones(place)
                moved[i] = np.where(one, bits.zeros + ones, place - ones)
        return moved


class Index:
    """Index of ``symbols``; the symbol before place ``i`` is the one at ``i - step`` in the same part.

    ``ends`` gives, for each place, the last place of its part.  Every part ends in ``step`` places with symbol 0.
    Suffixes are sorted by their first eight symbols, so patterns may have up to eight.
    """

    def __init__(self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray, step: int):
        place = np.arange(len(symbols))
        rank, shift = symbols, step
        for _ in range(3):
            inside = place + shift <= ends
            follow = np.where(inside & (rank > 0), rank[np.minimum(place + shift, len(rank) - 1)], 0)
            _, rank = np.unique(rank.astype(np.int64) * (int(rank.max()) + 1) + follow, return_inverse=True)
            shift *= 2
            rank = np.where(symbols > 0, rank + 1, 0)
        order = np.argsort(rank, kind="stable")
        before = np.where(order - step >= starts[order], symbols[np.maximum(order - step, 0)], 0)
        count = int(symbols.max()) + 1
        self.first = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=count))])
        self.tree = WaveletTree(before, max(1, count.bit_length()))
        self.base = self.tree.places(np.arange(count), np.zeros(count, np.int64))[0]

    def repeated(self, patterns: np.ndarray) -> np.ndarray:
        """Whether each pattern (a row of symbols) occurs more than once; stops a search that has run dry."""
        live = np.arange(len(patterns))
        last = patterns[:, -1]
        low, high = self.first[last], self.first[last + 1]
        for column in range(patterns.shape[1] - 2, -1, -1):
            keep = high - low > 1
            live, low, high = live[keep], low[keep], high[keep]
            symbol = patterns[live, column]
            low, high = self.tree.places(symbol, low, high)
            shift = self.first[symbol] - self.base[symbol]
            low, high = low + shift, high + shift
        out = np.zeros(len(patterns), bool)
        out[live[high - low > 1]] = True
        return out
