"""A compressed full-text index over integer words: counts and places of phrases by backward search."""

from __future__ import annotations

import numpy as np


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in sorted order, by prefix doubling; ``text`` ends with its only 0."""
    ranks, reach = text.astype(np.uint64), 1
    while True:
        following = np.zeros_like(ranks)
        following[:-reach] = ranks[reach:] + np.uint64(1)
        keys = ranks << np.uint64(32) | following
        order = np.argsort(keys)
        new = np.empty_like(ranks)
        new[order] = np.cumsum(np.concatenate([[0], np.diff(keys[order]) != 0])).astype(np.uint64)
        ranks, reach = new, reach * 2
        if ranks[order[-1]] == len(text) - 1 or reach >= len(text):
            return order


class FMIndex:
    """Phrase search in ``text`` (integers from 1 up), with every ``sample``-th suffix position kept."""

    def __init__(self, text: np.ndarray, sample: int = 8):
        text = np.append(text, 0)
        order = suffix_order(text)
        last = text[order - 1]
        self.size, symbols = len(text), int(text.max()) + 1
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=symbols))])
        self.levels = []
        for shift in reversed(range(max(1, (symbols - 1).bit_length()))):
            ones = (last >> shift & 1).astype(bool)
            self.levels.append((shift, np.concatenate([[0], np.cumsum(ones)]), int((~ones).sum())))
            last = np.concatenate([last[~ones], last[ones]])
        self.base = self._descend(np.arange(symbols), np.zeros(symbols, np.int64))
        self.kept = order % sample == 0
        self.kept_rank, self.kept_at = np.cumsum(self.kept), order[self.kept]

    def _descend(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        for shift, ranks, zeros in self.levels:
            ones = ranks[at]
            at = np.where(symbols >> shift & 1, zeros + ones, at - ones)
        return at

    def _ranked(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The row of the suffix that starts with ``symbols`` and goes on with the suffix in row ``at``."""
        return self.before[symbols] + self._descend(symbols, at) - self.base[symbols]

    def _back(self, rows: np.ndarray) -> np.ndarray:
        """Rows of the suffixes that start one word earlier."""
        at, symbols = rows, np.zeros_like(rows)
        for _, ranks, zeros in self.levels:
            ones = ranks[at]
            bit = ranks[at + 1] - ones
            symbols = symbols << 1 | bit
            at = np.where(bit, zeros + ones, at - ones)
        return self.before[symbols] + at - self.base[symbols]

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last row (exclusive) of the suffixes that start with each phrase, a row of ``phrases`` each."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size)
        for k in reversed(range(phrases.shape[1])):
            live = np.flatnonzero((k < lengths) & (low < high))
            words = phrases[live, k]
            known = words < len(self.base)
            high[live[~known]] = low[live[~known]]
            live, words = live[known], words[known]
            low[live], high[live] = self._ranked(words, low[live]), self._ranked(words, high[live])
        return low, np.maximum(low, high)

    def locate(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All occurrences: which phrase, and where in the text."""
        found = high - low
        phrase = np.repeat(np.arange(len(low)), found)
        rows = np.repeat(low - (np.cumsum(found) - found), found) + np.arange(found.sum())
        at, steps, open_ = np.zeros(len(rows), np.int64), 0, np.arange(len(rows))
        while len(open_):
            kept = self.kept[rows]
            at[open_[kept]] = self.kept_at[self.kept_rank[rows[kept]] - 1] + steps
            open_, rows, steps = open_[~kept], self._back(rows[~kept]), steps + 1
        return phrase, at
