"""A compressed full-text index over word numbers, searched backwards from many places at once."""

from __future__ import annotations

import numpy as np


def sorted_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``text`` ordered by the next ``depth`` symbols, equal ones by position."""
    ranks, length = text.astype(np.int64), 1

    def joined(ahead: int) -> np.ndarray:
        later = np.concatenate([ranks[ahead:], np.zeros(min(ahead, len(ranks)), np.int64)])
        return ranks * (int(ranks.max(initial=0)) + 1) + later

    while 2 * length <= depth:
        ranks = np.unique(joined(length), return_inverse=True)[1]
        length *= 2
    return np.argsort(joined(depth - length) if depth > length else ranks, kind="stable")


class FmIndex:
    """Matching statistics of ``text``, whose symbols are 1, 2, ...; 0 separates its parts.

    The index keeps only the symbol before each suffix, as a wavelet tree: one packed row of bits per binary digit, with
    running counts, through which the number of any symbol before a position is read digit by digit. Neither the
    text nor the order of its suffixes is kept.
    """

    def __init__(self, text: np.ndarray, depth: int):
        self.depth = depth
        counts = np.bincount(text, minlength=1)
        self.below = np.concatenate([[0], np.cumsum(counts)])
        before = text[sorted_suffixes(text, depth) - 1]  # position 0 takes the last symbol, a separator
        self.levels = []
        for digit in reversed(range(max(int(len(counts) - 1).bit_length(), 1))):
            bits = (before >> digit & 1).astype(bool)
            packed = np.packbits(np.concatenate([bits, np.zeros(-len(bits) % 64 + 64, bool)]), bitorder="little").view("<u8")
            ones = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
            self.levels.append((digit, packed, ones, len(bits) - int(bits.sum())))
            before = np.concatenate([before[~bits], before[bits]])
        self.starts = self._descend(np.arange(len(counts)), np.zeros(len(counts), np.int64))

    def _descend(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        for digit, packed, ones, zeros in self.levels:
            word, bit = places >> 6, (places & 63).astype(np.uint64)
            count = ones[word] + np.bitwise_count(packed[word] & ((np.uint64(1) << bit) - np.uint64(1)))
            places = np.where(symbols >> digit & 1, zeros + count, places - count)
        return places

    def matches(self, text: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Matching statistics at positions of the indexed ``text``, searched backwards from each of ``ends``.

        Returns how many symbols up to there, at most ``depth``, occur more than once, and a number that is the same
        for equal sequences of that length. Searches end one by one, as soon as nothing else matches.
        """
        length, found = np.zeros(len(ends), np.int64), np.full(len(ends), -1)
        active, symbols = np.arange(len(ends)), text[ends]
        low, high = self.below[symbols], self.below[symbols + 1]
        for step in range(1, self.depth + 1):
            shared = (high - low > 1) & (symbols > 0)
            active, low, high = active[shared], low[shared], high[shared]
            length[active], found[active] = step, low
            if step == self.depth or not len(active):
                break
            symbols = text[ends[active] - step]
            places = self._descend(np.concatenate([symbols, symbols]), np.concatenate([low, high]))
            start = self.below[symbols] - self.starts[symbols]
            low, high = start + places[: len(low)], start + places[len(low) :]
        return length, found
