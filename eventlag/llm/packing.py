"""Packing of tokenized documents into sequences of fixed capacity.

Pieces of the same length are interchangeable, so the whole table shrinks to a count for
each length: at most ``capacity`` numbers, whatever the number of documents. The packing
is worked out on these counts and then dealt back to the pieces by their rank within their
length.

The reduction is Martello and Toth's: a set of pieces that dominates every other set which
could share a sequence with a given piece is fixed at once. What remains is packed best-fit,
largest pieces first.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlag.llm.storage import stored

CAPACITY = 4096
END_ID = 1

_PLACED = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, rank long"

Packed = list[tuple[tuple[int, ...], int]]


def _largest_pair(left: dict[int, int], lengths: list[int], rest: int) -> int:
    """The largest sum, up to ``rest``, of two pieces that are left."""
    low, high, best = 0, bisect_left(lengths, rest + 1) - 1, 0
    while low <= high:
        a, b = lengths[low], lengths[high]
        if left[b] < 1 or a + b > rest:
            high -= 1
            continue
        if left[a] > (a == b):
            best = max(best, a + b)
        low += 1
    return best


def dominated_sets(counts: dict[int, int], capacity: int) -> tuple[Packed, dict[int, int]]:
    """Sets that can be fixed without loss, and the counts left.

    Two pieces that fill a sequence exactly dominate every other set with either of them. Then
    each piece is looked at, largest first. If nothing fits beside it, it stands alone. Its
    largest partner dominates if no two others fit beside it, or if no three do and no two are
    longer together than that partner. A piece for which neither holds is left; from the first
    one beside which three others fit, they fit beside all that follow.
    """
    left = {k: n for k, n in counts.items() if n > 0}
    lengths = sorted(left)
    fixed: Packed = []

    def fix(group: tuple[int, ...], times: int) -> None:
        fixed.append((group, times))
        for x in group:
            left[x] -= times
        for x in set(group):
            if not left[x]:
                del left[x]
                lengths.pop(bisect_left(lengths, x))

    for w in [x for x in lengths if x <= capacity - x]:
        times = left[w] // 2 if 2 * w == capacity else min(left[w], left.get(capacity - w, 0))
        if times:
            fix((w, capacity - w), times)
    at = len(lengths) - 1
    while at >= 0:
        w = lengths[at]
        rest = capacity - w
        left[w] -= 1  # the piece itself is none of its partners
        smallest = [x for x in lengths[:4] for _ in range(min(3, left[x]))][:3]
        fitting = sum(total <= rest for total in accumulate(smallest))
        best = max((x for x in lengths[max(0, bisect_left(lengths, rest + 1) - 2) : bisect_left(lengths, rest + 1)] if left[x]), default=0)
        settled = fitting < 2 or fitting == 2 and best >= _largest_pair(left, lengths, rest)
        left[w] += 1
        if fitting > 2:
            break
        if not settled:
            at -= 1
            continue
        if fitting:
            fix((w, best), left[w] // 2 if best == w else min(left[w], left[best]))
        else:
            fix((w,), 1 if 2 * w <= capacity else left[w])
        at = bisect_left(lengths, w + 1) - 1
    return fixed, left


def best_fit(counts: dict[int, int], capacity: int) -> Packed:
    """Best-fit decreasing over counts: equal open sequences are filled together."""
    open_by_room: dict[int, Packed] = {}
    rooms: list[int] = []

    def put(group: tuple[int, ...], times: int, room: int) -> None:
        if room not in open_by_room:
            open_by_room[room] = []
            insort(rooms, room)
        open_by_room[room].append((group, times))

    for length in sorted(counts, reverse=True):
        n = counts[length]
        while n:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                each = min(capacity // length, n)
                put((length,) * each, n // each, capacity - length * each)
                n %= each
                continue
            room = rooms[at]
            group, times = open_by_room[room].pop()
            if not open_by_room[room]:
                del open_by_room[room]
                rooms.pop(at)
            each = min(room // length, n)
            used = min(times, n // each)
            if used < times:
                put(group, times - used, room)
            put(group + (length,) * each, used, room - length * each)
            n -= used * each
    return [x for found in open_by_room.values() for x in found]


def _pieces(path: str, capacity: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from eventlag.llm.token_ids import TokenIds

        tokens = TokenIds(path)
        task = TaskContext.get().partitionId()
        ranks: dict[int, int] = {}
        end = end_id.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = tokens.encode(text.as_py() or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    length = len(part) // 4
                    rank = ranks[length] = ranks.get(length, -1) + 1
                    rows.append((doc_id, piece, at // 4, length, zlib.crc32(part), task, rank))
            columns = list(zip(*rows, strict=True)) if rows else [[]] * 7
            kinds = [pa.int64(), pa.int32(), *[pa.int64()] * 3, pa.int32(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                ["doc_id", "piece", "start", "length", "ids_crc32", "task", "rank"],
            )

    return run


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Places every document of ``documents`` (``doc_id``, ``text``) in a sequence.

    A document's ids are those of its whole text and ``end_id``; null and blank texts are just
    ``end_id``. Documents longer than ``capacity`` are cut into pieces of that length, the last
    one shorter. Returns a row per piece: ``doc_id``, ``piece``, ``start``, ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset``. Repeated rows are packed as often as they
    come. ``tokenizer`` is the path of the tokenizer's file, readable on every executor.
    """
    spark = documents.sparkSession
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    pieces = stored(docs.mapInArrow(_pieces(tokenizer, capacity, end_id), _PIECES), "token-pieces")

    # Rank within a length over all tasks: each task's own ranks follow those of earlier tasks.
    per_task = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("rows"))
    before = per_task.select(
        "length",
        "task",
        F.expr("sum(rows) over (partition by length order by task rows between unbounded preceding and 1 preceding)").alias("before"),
    )
    ranked = pieces.join(before, ["length", "task"]).withColumn("rank", F.col("rank") + F.coalesce("before", F.lit(0)))

    counts = {r["length"]: r["rows"] for r in per_task.groupBy("length").agg(F.sum("rows").alias("rows")).collect()}
    fixed, left = dominated_sets(counts, capacity)
    plan = fixed + best_fit(left, capacity)

    # Each place of a group of equal sequences takes the next ranks of its length. The places
    # follow from at most ``capacity`` counts, so their number does not grow with the table.
    taken: dict[int, int] = {}
    rows, sequence = [], 0
    for group, times in plan:
        offset = 0
        for length in group:
            first = taken.get(length, 0)
            rows.append((length << 44 | first, sequence - first, offset))
            taken[length] = first + times
            offset += length
        sequence += times
    places = spark.sparkContext.broadcast(np.array(sorted(rows), np.int64).reshape(-1, 3))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            at = np.searchsorted(places.value[:, 0], length << 44 | rank, side="right") - 1
            found = places.value[at]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(found[:, 1] + rank), pa.array(found[:, 2])],
                [*batch.schema.names[:5], "sequence_id", "offset"],
            )

    return ranked.select("doc_id", "piece", "start", "length", "ids_crc32", "rank").mapInArrow(placed, _PLACED)
