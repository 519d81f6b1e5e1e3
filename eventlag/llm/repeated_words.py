"""Runs of words that an earlier document has too, removed from the later ones.

Segments that share an anchor form a shard with a compressed full-text index. Every segment
is streamed through it from its last word to its first: backward search keeps the range of
places where the current window occurs, each step adds a word in front and, once the window
is full, drops one at the end. The least document among a range's places tells whether an
earlier document has the window.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlag.llm import texts
from eventlag.llm.fm_index import FMIndex
from eventlag.llm.passages import Units, repeated_stretches, with_row_keys


def _word_runs(run: int):
    return lambda data, starts, ends: texts.runs(texts.range_hashes(data, starts, ends), run)


def window_ranges(index: FMIndex, symbols: np.ndarray, offsets: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For each word of joined segments the range of places of the window that starts there.

    All segments are searched in step, each from its end; ``offsets`` are their first words.
    Words without a whole window after them get the range of what is left.
    """
    low_of, high_of = np.zeros(len(symbols), np.int64), np.zeros(len(symbols), np.int64)
    lengths = np.diff(offsets)
    active = np.argsort(-lengths, kind="stable")
    falling = -lengths[active]
    low, high = np.zeros(len(active), np.int64), np.full(len(active), index.size)
    for step in range(int(lengths.max(initial=0))):
        n = np.searchsorted(falling, -step, side="left")  # segments longer than ``step``
        active, low, high = active[:n], low[:n], high[:n]
        if step >= window:
            low, high = index.shorten(low, high)
        at = offsets[active + 1] - 1 - step
        low, high = index.extend(symbols[at], low, high)
        low_of[at], high_of[at] = low, high
    return low_of, high_of


def _earlier_windows(window: int):
    def compare(rows: list[tuple]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        data = np.frombuffer(b"\n".join(r[3] for r in rows), np.uint8)
        starts, ends = texts.word_bounds(data)
        words = texts.range_hashes(data, starts, ends)
        sizes = np.array([len(r[3]) + 1 for r in rows])
        offsets = np.append(np.searchsorted(starts, np.cumsum(sizes) - sizes), len(words))
        owner = np.repeat(np.arange(len(rows)), np.diff(offsets))
        whole = np.arange(len(words)) + window <= offsets[owner + 1]
        names = np.zeros(len(words), np.uint64)
        names[: max(0, len(words) - window + 1)] = texts.runs(words, window)
        names[~whole] = 0
        symbols = (words >> np.uint64(60)).astype(np.uint8)
        index = FMIndex(symbols, window, names)

        # Least document of the places that share a window, in the index's order.
        name = names[index.order]
        docs = np.array([r[2] for r in rows])
        document = np.where(whole, docs[owner], np.iinfo(np.int64).max)[index.order]
        low, high = window_ranges(index, symbols.astype(np.int64), offsets, window)
        asked = np.flatnonzero(whole)
        low, high, wanted = low[asked], high[asked], names[asked]
        # Different words can share a symbol: within a range, narrow down to the window's own name.
        last = high
        while (open_ := low < last).any():
            middle = (low + last) >> 1
            less = open_ & (name[np.minimum(middle, len(name) - 1)] < wanted)
            low, last = np.where(less, middle + 1, low), np.where(open_ & ~less, middle, last)
        new = np.concatenate(([True], name[1:] != name[:-1]))
        new[low] = True
        first = np.flatnonzero(new)
        least = np.minimum.reduceat(document, first)[np.cumsum(new) - 1]
        hit = asked[(least[low] < docs[owner[asked]])]
        start = np.full(len(rows), np.iinfo(np.int64).max)
        end = np.full(len(rows), -1)
        np.minimum.at(start, owner[hit], hit - offsets[owner[hit]])
        np.maximum.at(end, owner[hit], hit - offsets[owner[hit]])
        found = end >= 0
        return np.array([r[1] for r in rows])[found], start[found], end[found]

    return compare


def _remaining(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        marks = zip(batch.column("first").to_pylist(), batch.column("last").to_pylist(), strict=True)
        for data, (first, last) in zip(texts.text_bytes(batch.column("text")), marks, strict=True):
            starts, ends = texts.word_bounds(data)
            n = len(starts)
            removed = np.zeros(n, bool) if first is None else texts.cover(np.array(first), np.array(last), n)
            raw = data.tobytes()
            words = [raw[a:b] for a, b in zip(starts[~removed].tolist(), ends[~removed].tolist(), strict=True)]
            rows.append((n, int(removed.sum()), hashlib.sha256(b" ".join(words)).hexdigest()))
        columns = list(zip(*rows, strict=True)) if rows else [[]] * 3
        kinds = [pa.int64(), pa.int64(), pa.string()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("given_id"), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
            ["doc_id", "n_words", "n_removed", "kept_sha256"],
        )


def drop_repeated_words(documents: DataFrame, window: int = 50) -> DataFrame:
    """What is left of each text once word runs that an earlier document has are gone.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored. A run of ``window``
    consecutive words is removed if the same words also start in a document with a smaller
    ``doc_id``; runs are judged on the input. Returns a row per input row: ``doc_id``,
    ``n_words``, ``n_removed`` and ``kept_sha256`` of the kept words joined by single spaces.
    Null and blank texts have no words. Rows with one ``doc_id`` are no earlier than each
    other; a missing ``doc_id`` is later than all others.
    """
    docs = with_row_keys(documents)
    run = max(2, window // 6)
    units = Units(window, run, texts.word_bounds, _word_runs(run))
    found = repeated_stretches(
        docs.select("row_key", "doc_id", "text"), units, _earlier_windows(window), F.col("doc_id") > F.col("least_doc"),
        F.col("earliest") < F.col("least_doc"), lambda rows: rows.repartition("anchor"),
    ).withColumnsRenamed({"starts": "first", "ends": "last"})
    return docs.select("row_key", "given_id", "text").join(found, "row_key", "left").select("given_id", "text", "first", "last").mapInArrow(
        _remaining, "doc_id long, n_words long, n_removed long, kept_sha256 string"
    )
