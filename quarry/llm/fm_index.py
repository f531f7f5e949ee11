"""An FM-index over sequences of 64-bit word hashes, for one shard of a corpus.

The Burrows-Wheeler transform of the shard is kept in a wavelet matrix: one packed bit a symbol
and level, with a count every 64 bits. Backward search extends many patterns at once.
"""

from __future__ import annotations

import numpy as np

from quarry.llm.words import grams, mix


class WaveletMatrix:
    def __init__(self, symbols: np.ndarray, levels: int):
        self.levels, self.ones, self.counts, self.zeros = levels, [], [], []
        for level in range(levels - 1, -1, -1):
            bit = (symbols >> level) & 1 == 1
            packed = np.packbits(np.pad(bit, (0, 64 + -len(bit) % 64)), bitorder="little").view(np.uint64)
            self.ones.append(packed)
            self.counts.append(np.cumsum(np.bitwise_count(packed), dtype=np.int64) - np.bitwise_count(packed))
            self.zeros.append(len(bit) - int(bit.sum()))
            symbols = np.concatenate([symbols[~bit], symbols[bit]])

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often ``symbol`` occurs before ``end``."""
        start = np.zeros_like(end)
        for k in range(self.levels):
            one = (symbol >> (self.levels - 1 - k)) & 1 == 1
            start, end = (self._step(k, x, one) for x in (start, end))
        return end - start

    def _step(self, k: int, at: np.ndarray, one: np.ndarray) -> np.ndarray:
        block = at >> 6
        below = self.ones[k][block] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1))
        ones = self.counts[k][block] + np.bitwise_count(below)
        return np.where(one, self.zeros[k] + ones, at - ones)


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Suffixes in order, by prefix doubling; every sequence in ``text`` ends in a symbol of its own."""
    rank, step = text.astype(np.int64), 1
    while True:
        after = np.zeros_like(rank)
        after[:-step] = rank[step:] + 1
        key = rank * (len(text) + 2) + after
        order = np.argsort(key, kind="stable")
        rank = np.empty_like(rank)
        rank[order] = np.cumsum(np.diff(key[order], prepend=key[order[0]]) != 0)
        if rank[order[-1]] == len(text) - 1:
            return order
        step *= 2


class ShardIndex:
    """The index of ``sequences``, which lie one after the other in ``words``, ``lengths`` long."""

    def __init__(self, words: np.ndarray, lengths: np.ndarray, window: int):
        n, self.window, self.lengths = len(lengths), window, lengths
        _, symbols = np.unique(words, return_inverse=True)
        self.starts = np.cumsum(lengths + 1) - lengths - 1
        text = np.zeros(len(words) + n, np.int64)
        inside = np.ones(len(text), bool)
        inside[self.starts + lengths] = False
        text[inside], text[~inside] = symbols + n, np.arange(n)
        self.text, self.order = text, suffix_array(text)
        before = text[self.order - 1]
        self.below = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.matrix = WaveletMatrix(before, int(text.max()).bit_length())
        # Suffixes that begin with the same window are neighbours: where their interval begins
        # and ends, and the first place in the text at which it occurs.
        windows = np.full(len(text), 0, np.uint64)
        spread = np.zeros(len(text), np.uint64)
        spread[inside], spread[~inside] = words, mix(np.arange(1, n + 1, dtype=np.uint64))
        found = grams(spread, window)
        windows[: len(found)] = found
        new = np.flatnonzero(np.diff(windows[self.order], prepend=~windows[self.order[0]]))
        group = np.cumsum(np.isin(np.arange(len(text)), new)) - 1
        self.low, self.high = new[group], np.append(new[1:], len(text))[group]
        self.first = np.minimum.reduceat(self.order, new)[group]

    def earlier(self) -> tuple[np.ndarray, np.ndarray]:
        """``(sequence, offset)`` of every window that also starts earlier in the shard.

        All sequences stream through the index from their ends. A step extends the match by a
        word to the left; from the window's length on, the word on the right is let go, so the
        interval always is that of the current window.
        """
        active = np.argsort(-self.lengths, kind="stable")
        low, high = np.zeros(len(active), np.int64), np.full(len(active), len(self.text))
        found = []
        for step in range(1, int(self.lengths.max(initial=0)) + 1):
            count = np.searchsorted(-self.lengths[active], -step, side="right")
            active, low, high = active[:count], low[:count], high[:count]
            at = self.starts[active] + self.lengths[active] - step
            symbol = self.text[at]
            low = self.below[symbol] + self.matrix.rank(symbol, low)
            high = self.below[symbol] + self.matrix.rank(symbol, high)
            if step >= self.window:
                late = self.first[low] < at
                found.append((active[late], at[late] - self.starts[active[late]]))
                low, high = self.low[low], self.high[low]
        return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 2
