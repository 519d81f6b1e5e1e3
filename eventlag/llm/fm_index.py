"""A compressed full-text index over words, searched for many patterns at once.

Words are reduced to 4-bit symbols and the text's suffixes sorted by as many symbols as a
pattern can have. The symbols before them (the Burrows-Wheeler transform) are kept in a
wavelet tree of four bit planes with running counts. Backward search then narrows the range
of matching suffixes by one symbol in a few look-ups, whatever the length of the text.
"""

from __future__ import annotations

import numpy as np

SYMBOL_BITS = 4


def packed(symbols: np.ndarray, count: int) -> np.ndarray:
    """``count`` (a power of two up to 16) symbols from each place on as one number; the text is a ring."""
    total, size = symbols.astype(np.uint64), 1
    while size < count:
        total = total << np.uint64(SYMBOL_BITS * size) | np.roll(total, -size)
        size *= 2
    return total


class BitPlane:
    """Bits with their running count in steps of 64."""

    def __init__(self, bits: np.ndarray):
        padded = np.concatenate((bits, np.zeros(64 + -len(bits) % 64, np.uint8)))
        self.words = np.packbits(padded, bitorder="little").view("<u8")
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)[:-1]))
        self.zeros = len(bits) - int(bits.sum())

    def ones(self, at: np.ndarray) -> np.ndarray:
        """How many of the first ``at`` bits are set."""
        word = at >> 6
        low = self.words[word] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1))
        return self.before[word] + np.bitwise_count(low)


class FMIndex:
    """Index of ``symbols`` for patterns of up to ``depth`` symbols.

    Suffixes with equal symbols are put in the order of ``names``, so that the places of one
    exact pattern lie together even where different words share a symbol.
    """

    def __init__(self, symbols: np.ndarray, depth: int, names: np.ndarray):
        n = len(symbols)
        by_sixteen = packed(symbols, 16)
        columns = []
        for at in range(0, depth, 16):
            column = np.roll(by_sixteen, -at)
            if depth - at < 16:
                column = column >> np.uint64(SYMBOL_BITS * (16 - depth + at))
            columns.append(column)
        self.order = np.lexsort((names, *reversed(columns)))
        # Ranges of suffixes that agree in all but the last symbol, to drop a pattern's last word.
        shorter = np.zeros(n, bool)
        shorter[:1] = True
        for i, column in enumerate(columns):
            c = column[self.order]
            if i == len(columns) - 1:
                c = c >> np.uint64(SYMBOL_BITS)
            shorter[1:] |= c[1:] != c[:-1]
        edges = np.append(np.flatnonzero(shorter), n)
        run = np.cumsum(shorter) - 1
        self.wider_from, self.wider_to = edges[run], edges[run + 1]
        level = symbols[self.order - 1]  # the symbol before each suffix
        self.planes = []
        for bit in range(SYMBOL_BITS - 1, -1, -1):
            bits = (level >> bit) & 1
            self.planes.append(BitPlane(bits))
            level = np.concatenate((level[bits == 0], level[bits == 1]))
        self.first = np.concatenate(([0], np.cumsum(np.bincount(symbols, minlength=1 << SYMBOL_BITS))))
        self.size = n

    def _rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often ``symbol`` is among the first ``at`` symbols of the transform."""
        begin = np.zeros_like(at)
        for bit, plane in zip(range(SYMBOL_BITS - 1, -1, -1), self.planes, strict=True):
            one = (symbol >> bit) & 1 == 1
            ones_at, ones_begin = plane.ones(at), plane.ones(begin)
            at = np.where(one, plane.zeros + ones_at, at - ones_at)
            begin = np.where(one, plane.zeros + ones_begin, begin - ones_begin)
        return at - begin

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of the patterns with ``symbol`` put before them."""
        base = self.first[symbol]
        return base + self._rank(symbol, low), base + self._rank(symbol, high)

    def shorten(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of patterns of full depth without their last symbol; empty ranges stay empty."""
        at = np.minimum(low, self.size - 1)
        some = low < high
        return np.where(some, self.wider_from[at], low), np.where(some, self.wider_to[at], high)
