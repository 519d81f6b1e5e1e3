"""Byte strings that occur more than once in a collection, removed everywhere.

Only suffixes at windows with a repeated anchor can start such a string. They are range
partitioned by their leading run with splitters that Spark samples; each partition sorts its
suffixes token by token (a token is a 50-byte block), going on only where suffixes tie.
Equal neighbours are repeated strings. Equal leading runs never part, so no string is
split at a partition's edge, except for runs so frequent that their suffixes are dealt out
by content.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlag.llm import texts
from eventlag.llm.passages import Units, repeated_stretches, with_row_keys

RUN = 32
TOKENS = 4
#: Tokens that are hashed at a time; hashing takes several times their memory.
BLOCK = 1 << 18


def _run_hashes(data: np.ndarray, _starts, _ends) -> np.ndarray:
    """A hash of the 32 bytes from each byte on."""
    n = len(data) - RUN + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    eight = np.ndarray(len(data) - 7, "<u8", data.tobytes(), strides=(1,))
    total = eight[:n] * np.uint64(0x9E3779B97F4A7C15)
    for i, factor in ((8, 0xC2B2AE3D27D4EB4F), (16, 0x165667B19E3779F9), (24, 0xD6E8FEB86659FD93)):
        total ^= total >> np.uint64(29)
        total += eight[i : i + n] * np.uint64(factor)
    total ^= total >> np.uint64(32)
    total *= np.uint64(0xBF58476D1CE4E5B9)
    return total ^ (total >> np.uint64(31))


def sort_suffixes(tokens: np.ndarray, starts: np.ndarray, step: int, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of the suffixes at ``starts`` by their first ``depth`` tokens, and their tie groups.

    Sorts by one token at a time; a suffix leaves as soon as no other ties with it.
    """
    order = np.arange(len(starts))
    group = np.zeros(len(starts), np.int64)
    for level in range(depth):
        token = tokens[starts[order] + level * step]
        by = np.lexsort((token, group)) if level else np.argsort(token)
        order, group, token = order[by], group[by], token[by]
        new = np.concatenate(([True], (group[1:] != group[:-1]) | (token[1:] != token[:-1]))) if len(order) else np.zeros(0, bool)
        group = np.cumsum(new)
        tied = np.bincount(group)[group] > 1
        order, group = order[tied], group[tied]
    return order, group


def _repeated_windows(window: int):
    step = window // TOKENS

    def compare(rows: list[tuple]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        contents = [np.frombuffer(r[3], np.uint8) for r in rows]
        data = np.concatenate(contents)
        lengths = np.array([len(c) for c in contents])
        offsets = np.concatenate(([0], np.cumsum(lengths)))
        blocks = range(0, len(data), BLOCK)
        tokens = np.concatenate([texts.runs(data[i : i + BLOCK + step - 1], step) for i in blocks])
        count = lengths - window + 1
        owner = np.repeat(np.arange(len(rows)), count)
        start = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count) + offsets[owner]
        order, _ = sort_suffixes(tokens, start, step, TOKENS)
        low = np.full(len(rows), np.iinfo(np.int64).max)
        high = np.full(len(rows), -1)
        place = start[order] - offsets[owner[order]]
        np.minimum.at(low, owner[order], place)
        np.maximum.at(high, owner[order], place)
        hit = high >= 0
        return np.array([r[1] for r in rows])[hit], low[hit], high[hit]

    return compare


def _remaining(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        marks = zip(batch.column("starts").to_pylist(), batch.column("ends").to_pylist(), strict=True)
        for data, (starts, ends) in zip(texts.text_bytes(batch.column("text")), marks, strict=True):
            if starts is None:
                rows.append((len(data), 0, 0, hashlib.sha256(data).hexdigest()))
                continue
            removed = texts.cover(np.array(starts), np.array(ends), len(data))
            spans = len(texts.word_bounds(data, removed)[0])
            rows.append((len(data), int(removed.sum()), spans, hashlib.sha256(data[~removed]).hexdigest()))
        columns = list(zip(*rows, strict=True)) if rows else [[]] * 4
        kinds = [pa.int64()] * 3 + [pa.string()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("given_id"), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
        )


def drop_repeated_bytes(documents: DataFrame, window: int = 200) -> DataFrame:
    """What is left of each text once every byte of a repeated ``window``-byte string is gone.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored. A string counts as
    repeated if it also starts anywhere else, in the same text or in any other row, repeated
    rows included. Strings never cross texts and are judged on the input. Returns a row per
    input row: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and
    ``kept_sha256`` of the remaining bytes. Null and empty texts have none.
    ``window`` is a multiple of 4 and at least 40.
    """
    docs = with_row_keys(documents)
    units = Units(window, RUN, lambda data: (None, None), _run_hashes)
    found = repeated_stretches(
        docs.select("row_key", "doc_id", "text"), units, _repeated_windows(window), F.col("copies") > 1,
        F.col("holders") > 1, lambda rows: rows.repartitionByRange("anchor"),
    )
    return docs.select("row_key", "given_id", "text").join(found, "row_key", "left").select("given_id", "text", "starts", "ends").mapInArrow(
        _remaining, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    )
