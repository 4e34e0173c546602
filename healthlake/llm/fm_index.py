"""An FM-index over a sequence of small numbers, searched for many phrases at once."""

from __future__ import annotations

import numpy as np

_ONE = np.uint64(1)


class _Bits:
    """A bit vector that counts the ones before a position."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(np.concatenate((bits, np.zeros(64 - len(bits) % 64, bool))), bitorder="little")
        self.words = packed.view("<u8")
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)[:-1]))

    def ones(self, at: np.ndarray) -> np.ndarray:
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        return self.before[word] + np.bitwise_count(self.words[word] & ((_ONE << bit) - _ONE))

    def get(self, at: np.ndarray) -> np.ndarray:
        return (self.words[at >> 6] >> (at & 63).astype(np.uint64)) & _ONE == _ONE


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Order of the suffixes of ``text``, whose last element is its unique smallest.

    The first sort packs as many symbols into a key as fit; each further one
    doubles the length that is sorted by.
    """
    n, bits = len(text), max(1, int(text.max()).bit_length())
    width = max(1, 62 // bits)
    padded = np.concatenate((text.astype(np.int64), np.zeros(width, np.int64)))
    key = np.zeros(n, np.int64)
    for i in range(width):
        key = (key << bits) | padded[i:i + n]
    while True:
        order = np.argsort(key, kind="stable")
        in_order = key[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.concatenate(([0], np.cumsum(in_order[1:] != in_order[:-1])))
        if rank.max() == n - 1:
            return order
        key = rank * (n + 1)
        key[:max(0, n - width)] += rank[width:] + 1
        width *= 2


class FmIndex:
    """Counts and locates phrases in ``text``, an array of numbers from 0 up."""

    SAMPLE = 8  # every so many text positions are kept; the others are found by stepping

    def __init__(self, text: np.ndarray):
        text = np.append(text.astype(np.int64) + 1, 0)
        order = suffix_array(text)
        column = text[order - 1]
        self.n, self.depth = len(text), max(1, int(text.max()).bit_length())
        self.smaller = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=(1 << self.depth)))))
        self.levels: list[tuple[_Bits, int]] = []
        for level in reversed(range(self.depth)):
            bits = (column >> level & 1).astype(bool)
            self.levels.append((_Bits(bits), len(bits) - int(bits.sum())))
            column = np.concatenate((column[~bits], column[bits]))
        symbols = np.arange(1 << self.depth)
        self.start = self._descend(symbols, np.zeros(len(symbols), np.int64))
        sampled = order % self.SAMPLE == 0
        self.sampled, self.samples = _Bits(sampled), order[sampled]

    def _descend(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Follows a symbol's bits down the wavelet levels from a position."""
        for (bits, zeros), level in zip(self.levels, reversed(range(self.depth))):
            ones = bits.ones(at)
            at = np.where(symbol >> level & 1, zeros + ones, at - ones)
        return at

    def _step_back(self, row: np.ndarray) -> np.ndarray:
        """The row of the suffix that starts one symbol earlier."""
        symbol, at = np.zeros(len(row), np.int64), row
        for bits, zeros in self.levels:
            bit, ones = bits.get(at), bits.ones(at)
            symbol = symbol * 2 + bit
            at = np.where(bit, zeros + ones, at - ones)
        return self.smaller[symbol] + at - self.start[symbol]

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All occurrences as (phrase, position).

        Each row of ``phrases`` is one phrase, aligned to the right and filled
        up with -1 on the left.
        """
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.n)
        active = np.arange(len(phrases))
        for column in reversed(range(phrases.shape[1])):
            symbol = phrases[active, column] + 1
            more = (symbol > 0) & (high[active] > low[active])
            known = symbol < (1 << self.depth)
            high[active[more & ~known]] = 0
            now, symbol = active[more & known], symbol[more & known]
            for ends in (low, high):
                ends[now] = self.smaller[symbol] + self._descend(symbol, ends[now]) - self.start[symbol]
        count = np.maximum(high - low, 0)
        phrase = np.repeat(np.arange(len(phrases)), count)
        row = np.repeat(low - np.cumsum(count) + count, count) + np.arange(len(phrase))
        position, steps, todo = np.empty(len(row), np.int64), 0, np.arange(len(row))
        while len(todo):
            here = self.sampled.get(row)
            position[todo[here]] = self.samples[self.sampled.ones(row[here])] + steps
            todo, row, steps = todo[~here], self._step_back(row[~here]), steps + 1
        return phrase, position
