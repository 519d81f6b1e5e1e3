"""Texts of Arrow batches as NumPy arrays of bytes, words and hashes.

Every text is taken as its whole UTF-8 byte string; a null text is an empty one. A word
is a run of bytes other than the ASCII white space characters (space and 0x09 to 0x0D).
Hashes are 64 bits wide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def text_bytes(column: pa.Array) -> Iterator[np.ndarray]:
    """The bytes of each text of a string column."""
    for value in column:
        buffer = value.as_buffer()
        yield np.frombuffer(buffer, np.uint8) if buffer is not None else np.empty(0, np.uint8)


def joined(documents: list[np.ndarray], most: int = 1 << 20) -> Iterator[tuple[list[np.ndarray], np.ndarray, np.ndarray]]:
    """Texts in groups of about ``most`` bytes: the group, its bytes with a line end after
    each text, and where each text starts there (one more entry marks the end)."""
    at = 0
    while at < len(documents):
        part, size = [], 0
        while at < len(documents) and (not part or size + len(documents[at]) < most):
            part.append(documents[at])
            size += len(documents[at])
            at += 1
        line_end = np.array([10], np.uint8)
        yield part, np.concatenate([x for d in part for x in (d, line_end)]), np.cumsum([0] + [len(d) + 1 for d in part])


def mixed(values: np.ndarray) -> np.ndarray:
    """Well spread 64-bit hashes of 64-bit integers."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, count: int) -> np.ndarray:
    """``base`` to the power 0, 1, ... modulo 2**64; grown when longer texts come."""
    known = _powers.get(base)
    if known is None or len(known) < count:
        steps = np.full(max(count, 1 << 16), base, np.uint64)
        steps[0] = 1
        known = np.multiply.accumulate(steps)
        if count <= 1 << 22:
            _powers[base] = known
    return known[:count]


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each ``values[start:end]`` that does not depend on where it stands."""
    n = len(values)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * powers(_BASE, n), out=sums[1:])
    part = (sums[ends] - sums[starts]) * powers(_INVERSE, n + 1)[starts]
    return mixed(part + (ends - starts).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """``data`` with A to Z in lower case."""
    return data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)


def word_bounds(data: np.ndarray, inside: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word; ``inside`` marks the bytes that belong to words."""
    if inside is None:
        inside = (data != 32) & ((data < 9) | (data > 13))
    edges = np.flatnonzero(np.diff(np.concatenate(([0], inside.view(np.int8), [0]))))
    return edges[::2], edges[1::2]


def words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of each word of a text."""
    starts, ends = word_bounds(data)
    return range_hashes(data, starts, ends), starts, ends


def shingles(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words; of all words if there are fewer."""
    n = len(word_hashes)
    if n == 0:
        return np.empty(0, np.uint64)
    if n < size:
        return range_hashes(word_hashes, np.array([0]), np.array([n]))
    return np.unique(runs(word_hashes, size))


def runs(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` consecutive values."""
    n = len(word_hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    if size > 12:
        starts = np.arange(n)
        return range_hashes(word_hashes, starts, starts + size)
    total = np.zeros(n, np.uint64)
    for i, factor in enumerate(powers(_BASE, size + 1)[1:]):
        total += word_hashes[i : i + n] * factor
    return mixed(total)


def kept_runs(removed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of values that are not marked as removed."""
    return word_bounds(removed, ~removed)


def cover(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Marks each of ``size`` places that an interval ``[start, end)`` covers."""
    steps = np.bincount(starts, minlength=size + 1).astype(np.int64)
    steps -= np.bincount(ends, minlength=size + 1)
    return np.cumsum(steps[:size]) > 0
