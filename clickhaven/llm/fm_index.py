"""An FM-index over a sequence of small integers that answers many phrases at once.

The sequence is kept as the wavelet matrix of its Burrows-Wheeler transform. Backward
search narrows the suffixes that begin with a phrase, last symbol first; every
SAMPLE-th position is stored, and others are found by stepping back to one.
"""

from __future__ import annotations

import numpy as np

SAMPLE = 16


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Beginnings of all suffixes in ascending order, by prefix doubling. The last symbol must occur once and be the smallest."""
    n, step = len(symbols), 1
    rank = symbols.astype(np.int64)
    while True:
        key = rank * (n + int(rank.max()) + 2)
        key[: n - step] += rank[step:] + 1
        order = np.argsort(key, kind="stable")
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.diff(key[order], prepend=key[order[0]]) > 0)
        if rank[order[-1]] == n - 1:
            return order
        step *= 2


class FmIndex:
    """symbols: 1 and more; 0 is added as the end."""

    def __init__(self, symbols: np.ndarray) -> None:
        symbols = np.append(symbols, 0).astype(np.int32)
        order = suffix_order(symbols)
        self.last = symbols[order - 1]
        self.before = np.concatenate([[0], np.cumsum(np.bincount(symbols))])
        self.sampled = order % SAMPLE == 0
        self.place = (np.cumsum(self.sampled) - 1).astype(np.int32)
        self.samples = order[self.sampled]
        self.levels, left = [], self.last
        for bit in reversed(range(int(symbols.max()).bit_length() or 1)):
            ones = (left >> bit & 1).astype(bool)
            self.levels.append((bit, len(left) - int(ones.sum()), np.concatenate([[0], np.cumsum(ones)]).astype(np.int32)))
            left = np.concatenate([left[~ones], left[ones]])
        self.first = self._descend(np.arange(len(self.before) - 1), np.zeros(len(self.before) - 1, np.int64))

    def _descend(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, zeros, ones in self.levels:
            seen = ones[at]
            at = np.where(symbol >> bit & 1, zeros + seen, at - seen)
        return at

    def step(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Suffixes smaller than the symbol followed by the ``at``-th suffix."""
        return self.before[symbol] + self._descend(symbol, at) - self.first[symbol]

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every occurrence of every phrase: number of the phrase and position. A phrase is a row, its symbols at the end of it."""
        alive = np.arange(len(phrases))
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.last))
        for k in range(1, phrases.shape[1] + 1):
            more = alive[lengths[alive] >= k]
            symbol = phrases[more, -k]
            known = symbol < len(self.before) - 1
            high[more[~known]] = low[more[~known]]
            more, symbol = more[known], symbol[known]
            low[more], high[more] = self.step(symbol, low[more]), self.step(symbol, high[more])
            alive = alive[high[alive] > low[alive]]
        count = high[alive] - low[alive]
        phrase = np.repeat(alive, count)
        rows = np.repeat(low[alive] - (np.cumsum(count) - count), count) + np.arange(len(phrase))
        return phrase, self.locate(rows)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions of suffixes given by their order."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        open_ = np.flatnonzero(~self.sampled[rows])
        while len(open_):
            at = rows[open_]
            rows[open_] = self.step(self.last[at], at)
            steps[open_] += 1
            open_ = open_[~self.sampled[rows[open_]]]
        return self.samples[self.place[rows]] + steps
