"""Stretches of a text that repeat with a period, such as a phrase said over and over.

Words are found again inside a text by internal pattern matching. A suffix array orders all
places by the words that follow them, so the places where a block of words occurs form one
range of it, and a wavelet matrix over the array answers "the next place after this one in
that range". Blocks have lengths 1, 2, 4, ... A stretch that repeats with period ``q`` at
least four times holds a whole aligned block of the first length that is not below ``q``, and
that block occurs again exactly ``q`` words later. Each such distance is a candidate period;
neighbouring blocks at one distance form a progression, which is grown to its full length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlag.llm import texts

#: Bytes of text that are worked on together; a longer text is taken alone.
GROUP_BYTES = 1 << 18
_RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


class WaveletMatrix:
    """Whole numbers from 0 on in a given order, for queries about ranges of that order."""

    def __init__(self, values: np.ndarray):
        n = len(values)
        self.bits = max(1, int(n - 1).bit_length())
        self.zeros = np.zeros((self.bits, n + 1), np.int32)
        for row in range(self.bits):
            one = (values >> (self.bits - 1 - row) & 1).astype(bool)
            np.cumsum(~one, out=self.zeros[row, 1:])
            values = np.concatenate((values[~one], values[one]))

    def smaller(self, low: np.ndarray, high: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """How many values in each range ``[low, high)`` are below ``bound``."""
        count = np.zeros(len(low), np.int32)
        for row, zeros in enumerate(self.zeros):
            one = (bound >> (self.bits - 1 - row) & 1).astype(bool)
            left, right = zeros[low], zeros[high]
            count += np.where(one, right - left, 0)
            low = np.where(one, zeros[-1] + low - left, left)
            high = np.where(one, zeros[-1] + high - right, right)
        return count

    def ranked(self, low: np.ndarray, high: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """The value with ``rank`` smaller ones in each range ``[low, high)``."""
        value = np.zeros(len(low), np.int64)
        for zeros in self.zeros:
            left, right = zeros[low], zeros[high]
            one = rank >= right - left
            rank = np.where(one, rank - (right - left), rank)
            low = np.where(one, zeros[-1] + low - left, left)
            high = np.where(one, zeros[-1] + high - right, right)
            value = value << 1 | one
        return value

    def successor(self, low: np.ndarray, high: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """The least value of each range that is not below ``bound``; -1 if there is none."""
        rank = self.smaller(low, high, bound)
        found = np.flatnonzero(rank < high - low)
        value = np.full(len(low), -1, np.int64)
        value[found] = self.ranked(low[found], high[found], rank[found])
        return value


def _suffix_order(tokens: np.ndarray, longest: int) -> tuple[np.ndarray, list[tuple[int, np.ndarray, np.ndarray, np.ndarray]]]:
    """The places of ``tokens`` ordered by what follows them, as far as blocks are needed.

    With it come, for each block length, the aligned places whose block occurs more than once
    and the range of the order that holds all its occurrences.
    """
    n = len(tokens)
    order = np.argsort(tokens, kind="stable")
    slots, keys, size = np.arange(n), tokens[order], 1
    rank = np.empty(n, np.int64)
    last = np.empty(n, np.int64)
    levels = []
    while True:
        # Equal keys form a group; a place's rank is the slot where its group starts.
        new = np.concatenate(([True], keys[1:] != keys[:-1]))
        first = np.flatnonzero(new)
        length = np.diff(np.append(first, len(slots)))
        at = order[slots]
        rank[at] = np.repeat(slots[first], length)
        last[at] = np.repeat(slots[first] + length, length)
        open_ = np.repeat(length > 1, length)
        slots, at = slots[open_], at[open_]
        step = 1 << max(0, (size // 2 + 4).bit_length() - 1) if size > 4 else size
        asked = at[at % step == 0]
        levels.append((size, asked, rank[asked], last[asked]))
        # The next length is for periods above the present one.
        if 4 * (size + 1) > longest or not len(slots):
            return order, levels
        keys = rank[at] * n + rank[np.minimum(at + size, n - 1)]
        sorted_ = np.argsort(keys, kind="stable")
        order[slots], keys = at[sorted_], keys[sorted_]
        size *= 2


def repeated_stretches(tokens: np.ndarray, longest: int, least: int, times: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and period of each stretch of ``tokens`` that repeats ``times`` times or more.

    ``tokens`` starts and ends with a value that occurs once, as does every border between
    texts; no text has more than ``longest`` tokens.
    """
    order, levels = _suffix_order(tokens, longest)
    matrix = WaveletMatrix(order)
    found = [np.zeros((3, 0), np.int64)]
    for size, at, low, high in levels:
        step = matrix.successor(low, high, at + 1) - at
        # Shorter distances belong to shorter blocks.
        near = np.flatnonzero((step > size // 2) & (step <= size))
        by = np.lexsort((at[near], step[near]))
        start, period = at[near][by], step[near][by]
        if not len(start):
            continue
        # Blocks that follow each other at one distance make up one stretch.
        new = np.concatenate(([True], (period[1:] != period[:-1]) | (start[1:] > start[:-1] + size)))
        first = np.flatnonzero(new)
        end = start[np.append(first[1:], len(start)) - 1] + size + period[first]
        start, period = start[first], period[first]
        wanted = np.maximum(least, times * period)
        near = end - start + 2 * size >= wanted
        start, end, period, wanted = start[near], end[near], period[near], wanted[near]
        # What is left at both ends is shorter than a block.
        for part in range(0, len(start), max(1, (1 << 20) // size)):
            some = slice(part, part + max(1, (1 << 20) // size))
            reach = np.arange(size + 1)
            ahead = np.minimum(end[some, None] + reach, len(tokens) - 1)
            behind = np.maximum(start[some, None] - 1 - reach, 0)
            gap = period[some, None]
            end[some] += np.argmax(tokens[ahead] != tokens[ahead - gap], axis=1)
            start[some] -= np.argmax(tokens[behind] != tokens[np.minimum(behind + gap, len(tokens) - 1)], axis=1)
        whole = end - start >= wanted
        found.append(np.stack([start[whole], end[whole], period[whole]]))
    start, end, period = np.concatenate(found, axis=1)
    by = np.lexsort((period, start))
    return start[by], end[by], period[by]


def _runs_of_group(data: np.ndarray, offsets: np.ndarray, least: int, times: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Start, length and period of the runs in each text of a group of joined texts."""
    hashes, starts, _ = texts.words(data)
    count = len(offsets) - 1
    first = np.searchsorted(starts, offsets)  # number of the first word of each text
    tokens = np.empty(len(hashes) + count + 1, np.uint64)
    border = first + np.arange(count + 1)
    inside = np.ones(len(tokens), bool)
    inside[border] = False
    tokens[border], tokens[inside] = np.arange(count + 1, dtype=np.uint64), hashes
    start, end, period = repeated_stretches(tokens, int(np.diff(first).max(initial=0)), least, times)
    cut = np.searchsorted(start, border)
    return [
        (start[a:b] - border[i] - 1, end[a:b] - start[a:b], period[a:b]) for i, (a, b) in enumerate(zip(cut[:-1], cut[1:], strict=True))
    ]


def _collapsed(data: np.ndarray, start: np.ndarray, length: np.ndarray, period: np.ndarray) -> tuple[int, bytes]:
    """Number of words, and the words without repeats of a run's first period."""
    words = data.tobytes().split()  # splits at the same white space as texts.words
    n = len(words)
    if len(start):
        gone = texts.cover(start + period, start + length, n)
        words = [words[i] for i in np.flatnonzero(~gone).tolist()]
    return n, b" ".join(words)


def periodic_runs(documents: DataFrame, least_words: int = 6, least_times: int = 4) -> DataFrame:
    """The periodic stretches of every text, and the text with each of them said once.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored. A run is a stretch of
    ``least_words`` words or more in which words ``period`` apart are equal, which holds its
    smallest period ``least_times`` (at least 4) times or more and cannot be extended. Returns a
    row per input row: ``doc_id``, ``n_words``, ``runs`` (``start, length, period`` in words from
    0, by start, then period) and ``collapsed``: the words, joined by single spaces, without those
    that a run holds after its first period. Null and blank texts have no words and no runs.
    Repeated rows are answered one by one.
    """
    if least_times < 4:
        raise ValueError("runs with fewer than four periods are not looked for")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, runs, kept = [], [], []
            for part, data, offsets in texts.joined(list(texts.text_bytes(batch.column("text"))), GROUP_BYTES):
                for text, own in zip(part, _runs_of_group(data, offsets, least_words, least_times), strict=True):
                    n, collapsed = _collapsed(text, *own)
                    counts.append(n)
                    runs.append(own)
                    kept.append(collapsed)
            columns = [np.concatenate([r[i] for r in runs] or [np.zeros(0)]).astype(np.int64) for i in range(3)]
            offsets = np.cumsum([0] + [len(r[0]) for r in runs]).astype(np.int32)
            found = pa.StructArray.from_arrays([pa.array(c) for c in columns], ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(counts, pa.int64()),
                    pa.ListArray.from_arrays(pa.array(offsets), found),
                    pa.array(kept, pa.binary()).cast(pa.string()),
                ],
                ["doc_id", "n_words", "runs", "collapsed"],
            )

    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(run, f"doc_id long, n_words long, runs {_RUNS}, collapsed string")


def run_digests(runs: DataFrame) -> DataFrame:
    """One line per document of ``periodic_runs``: its longest run and digests of all of them.

    Of equally long runs the first counts, then the one with the smallest period; a document
    without runs has nulls there.
    """
    longest = F.expr("array_max(transform(runs, r -> struct(r.length as length, -r.start as start, -r.period as period)))")
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')")
    return runs.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"), lines.alias("lines"), "collapsed").select(
        "doc_id",
        "n_runs",
        (-F.col("longest.start")).alias("start"),
        "longest.length",
        (-F.col("longest.period")).alias("period"),
        F.expr("longest.length * 1000 div -longest.period").alias("exponent_milli"),
        F.sha2("lines", 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
