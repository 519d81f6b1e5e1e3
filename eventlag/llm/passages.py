"""Finding repeated passages in a large text collection without comparing all with all.

A window is a run of a fixed number of units (bytes or words). Every window has an anchor:
its short run with the least hash. Equal windows have equal anchors, so only windows that
share an anchor need to meet. Neighbouring windows mostly share one, and travel together as
one segment.

1. Anchors are counted over the whole collection. A bit map of fixed size keeps which occur
   more than once; a false bit only costs work.
2. Segments with such anchors are cut out of the texts. Equal segments are merged before
   they move, with their number and least document.
3. Segments with one anchor meet in one place, where a sorter decides which of their windows
   occur elsewhere. All windows of a segment hold its anchor, so those form one stretch.
   Segments of an anchor that has too many to meet send a hash of each window instead, and
   those are counted.
4. The stretches go back to their documents, which drop them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlag.llm import texts
from eventlag.llm.storage import bound_batches, stored

SLOT_BITS = 27
BLOCK_BITS = 20
#: Bytes of segments that are sorted together, about. A sort holds a hundred times as many.
GROUP_BYTES = 1 << 20
#: An anchor's segments are sorted together up to four times as many bytes. Beyond that its
#: windows are counted one by one.
SORT_BYTES = 4 << 20
#: Anchors are least hashes, so only their low bits are spread evenly.
_SLOT = np.uint64((1 << SLOT_BITS) - 1)
#: Places within joined texts, which hold more units than a string can.
_PLACE = np.uint64((1 << 32) - 1)


@dataclass(frozen=True)
class Units:
    """How texts split into units.

    ``bounds`` gives start and end of each unit in the bytes of joined texts, ``anchors`` a hash
    of the short run that starts at each unit, ``window`` and ``run`` their sizes in units.
    """

    window: int
    run: int
    bounds: Callable[[np.ndarray], tuple[np.ndarray | None, np.ndarray | None]]
    anchors: Callable[[np.ndarray, np.ndarray | None, np.ndarray | None], np.ndarray]


def segments(units: Units, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchor hash, text, first window and number of windows of each segment of joined texts.

    Also returns the first unit of each text and the units' bounds (None for bytes).
    """
    starts, ends = units.bounds(data)
    firsts = offsets if starts is None else np.searchsorted(starts, offsets)
    hashes = units.anchors(data, starts, ends)
    width = units.window - units.run + 1
    n = len(hashes) - width + 1
    if n <= 0:
        none = np.zeros(0, np.int64)
        return none.astype(np.uint64), none, none, none, firsts, starts, ends
    least = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
    size = 1
    while size * 2 <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    if size < width:
        least = np.minimum(least[:n], least[width - size : width - size + n])
    # Windows lie within one text; the byte or word after a text belongs to none.
    last = np.diff(firsts) - (1 if starts is None else 0) - units.window + 1
    owner = np.repeat(np.arange(len(last)), np.maximum(last, 0))
    if not len(owner):
        none = np.zeros(0, np.int64)
        return none.astype(np.uint64), none, none, none, firsts, starts, ends
    begun = np.concatenate(([0], np.cumsum(np.maximum(last, 0))[:-1]))
    window = firsts[:-1][owner] + np.arange(len(owner)) - begun[owner]
    anchor = (least[window] & _PLACE).astype(np.int64)
    new = np.flatnonzero(np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1]))))
    return hashes[anchor[new]], owner[new], window[new], np.diff(np.append(new, len(owner))), firsts, starts, ends


def _anchor_counts(units: Units):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in texts.joined(list(texts.text_bytes(batch.column("text")))):
                slot, n = np.unique(segments(units, data, offsets)[0] & _SLOT, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(slot.astype(np.int32)), pa.array(np.minimum(n, 2).astype(np.int32))], ["slot", "n"])

    return run


def _slot_bits(table: pa.Table) -> pa.Table:
    slots = table.column("slot").to_numpy()
    bits = np.zeros(1 << BLOCK_BITS, np.uint8)
    bits[slots & ((1 << BLOCK_BITS) - 1)] = 1
    return pa.table({"block": pa.array([int(slots[0]) >> BLOCK_BITS], pa.int32()), "bits": pa.array([np.packbits(bits).tobytes()], pa.binary())})


def repeated_anchors(docs: DataFrame, units: Units) -> np.ndarray:
    """Bit map of the anchors that occur more than once: 16 MB, whatever the collection."""
    counts = docs.select("text").mapInArrow(_anchor_counts(units), "slot int, n int")
    often = counts.groupBy("slot").agg(F.sum("n").alias("n")).where("n > 1").select("slot")
    blocks = often.groupBy(F.shiftright("slot", BLOCK_BITS)).applyInArrow(_slot_bits, "block int, bits binary").collect()
    bits = np.zeros((1 << SLOT_BITS) // 8, np.uint8)
    size = (1 << BLOCK_BITS) // 8
    for b in blocks:
        bits[b["block"] * size : (b["block"] + 1) * size] = np.frombuffer(b["bits"], np.uint8)
    return bits


def _cut_segments(units: Units, bits):
    schema = ["row_key", "doc_id", "anchor", "first", "windows", "segment", "content"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, ids = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("row_key", "doc_id"))
            at = 0
            for part, data, offsets in texts.joined(list(texts.text_bytes(batch.column("text")))):
                anchor, owner, first, count, firsts, starts, ends = segments(units, data, offsets)
                slot = anchor & _SLOT
                often = (bits.value[(slot >> np.uint64(3)).astype(np.int64)] >> (7 - (slot & np.uint64(7))).astype(np.uint8)) & 1
                chosen = np.flatnonzero(often)
                anchor, owner, first, count = anchor[chosen], owner[chosen], first[chosen], count[chosen]
                last = first + count + units.window - 2
                a = first if starts is None else starts[first]
                b = last + 1 if ends is None else ends[last]
                name = texts.range_hashes(data, a, b) if len(a) else np.zeros(0, np.uint64)
                # Within these texts one copy of each segment is enough.
                _, fresh = np.unique(name, return_index=True)
                once = np.zeros(len(name), bool)
                once[fresh] = True
                raw = data.tobytes()
                content = [raw[x:y] if o else None for x, y, o in zip(a.tolist(), b.tolist(), once.tolist(), strict=True)]
                for i in range(0, len(name), 20_000):
                    cut = slice(i, i + 20_000)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(keys[at + owner[cut]]), pa.array(ids[at + owner[cut]]), pa.array(anchor[cut].view(np.int64)),
                            pa.array(first[cut] - firsts[owner[cut]]), pa.array(count[cut]), pa.array(name[cut].view(np.int64)),
                            pa.array(content[cut], pa.binary()),
                        ],
                        schema,
                    )
                at += len(part)

    return run


def _sorted_groups(compare):
    """Feeds ``compare`` with the segments of whole anchors, about GROUP_BYTES at a time."""

    def solve(rows: list[tuple]) -> pa.RecordBatch:
        names, low, high = compare(rows)
        return pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), pa.array(low, pa.int64()), pa.array(high, pa.int64())], ["segment", "low", "high"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        size, last = 0, None
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("anchor", "segment", "least_doc", "content")]
            for row in zip(*columns, strict=True):
                if size > GROUP_BYTES and row[0] != last:
                    yield solve(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row[3])
                last = row[0]
        if rows:
            yield solve(rows)

    return run


def _window_names(units: Units):
    """Anchor, hash and place of every window of each segment."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("anchor", "segment", "least_doc")]
            done = 0
            for part, data, offsets in texts.joined(list(texts.text_bytes(batch.column("content")))):
                starts, ends = units.bounds(data)
                values = data if starts is None else texts.range_hashes(data, starts, ends)
                firsts = offsets if starts is None else np.searchsorted(starts, offsets)
                count = np.diff(firsts) - (1 if starts is None else 0) - units.window + 1
                owner = np.repeat(np.arange(len(part)), count)
                place = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
                at = firsts[owner] + place
                name = texts.range_hashes(values, at, at + units.window).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(c[done + owner]) for c in columns), pa.array(name), pa.array(place)],
                    ["anchor", "segment", "least_doc", "name", "place"],
                )
                done += len(part)

    return run


def _counted_windows(segments: DataFrame, units: Units, elsewhere: Column) -> DataFrame:
    """``segment, low, high`` like a sorter's, with work and memory that do not depend on common anchors."""
    windows = segments.select("anchor", "segment", "least_doc", "content").mapInArrow(
        _window_names(units), "anchor long, segment long, least_doc long, name long, place long"
    )
    counts = windows.groupBy("anchor", "name").agg(F.count(F.lit(1)).alias("holders"), F.min("least_doc").alias("earliest")).where("holders > 1")
    return windows.join(counts, ["anchor", "name"]).where(elsewhere).groupBy("segment").agg(F.min("place").alias("low"), F.max("place").alias("high"))


def repeated_stretches(docs: DataFrame, units: Units, compare, everywhere: Column, elsewhere: Column, spread) -> DataFrame:
    """``row_key, starts, ends``: the units of each text that repeated windows cover.

    ``docs`` has ``row_key``, ``doc_id`` (never null) and ``text``. ``compare`` gets segments as ``(anchor,
    segment, least_doc, content)`` and returns names, first and last window of the stretch
    that occurs in other segments. ``elsewhere`` says the same of a window, from the number of its ``holders``,
    their ``earliest`` document and the segment's own ``least_doc``. ``everywhere`` says, from ``copies``, ``doc_id`` and ``least_doc``,
    whether all windows of a segment count as repeated in a document. ``spread`` moves
    segments so that those with one anchor lie together.
    """
    bound_batches(docs.sparkSession)
    bits = docs.sparkSession.sparkContext.broadcast(repeated_anchors(docs, units))
    cut = stored(
        docs.mapInArrow(
            _cut_segments(units, bits),
            "row_key long, doc_id long, anchor long, first long, windows long, segment long, content binary",
        ),
        "segments",
    )
    merged = cut.groupBy("segment").agg(
        F.min("anchor").alias("anchor"), F.min("doc_id").alias("least_doc"), F.count(F.lit(1)).alias("copies"), F.max("content").alias("content")
    )
    merged = stored(merged, "merged-segments")
    weights = merged.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.sum(F.length("content")).alias("bytes")).where("n > 1")
    # Each of these has many megabytes of the collection, so they are few.
    common = [r["anchor"] for r in weights.where(F.col("bytes") > 4 * SORT_BYTES).select("anchor").collect()]
    is_common = F.col("anchor").isin(common)
    shared = merged.where(~is_common).join(weights.where(~is_common).select("anchor"), "anchor")
    solved = spread(shared.select("anchor", "segment", "least_doc", "content")).sortWithinPartitions("anchor")
    found = solved.mapInArrow(_sorted_groups(compare), "segment long, low long, high long")
    if common:
        found = found.unionByName(_counted_windows(merged.where(is_common), units, elsewhere))
    stretch = found.groupBy("segment").agg(F.min("low").alias("low"), F.max("high").alias("high"))
    known = stored(
        merged.select("segment", "least_doc", "copies").join(stretch, "segment", "left").where("copies > 1 or low is not null"), "stretches"
    )
    whole = everywhere
    covered = cut.select("row_key", "doc_id", "first", "windows", "segment").join(known, "segment").select(
        "row_key",
        (F.col("first") + F.when(whole, F.lit(0)).otherwise(F.col("low"))).alias("start"),
        (F.col("first") + F.when(whole, F.col("windows") - 1).otherwise(F.col("high")) + units.window).alias("end"),
    )
    return covered.where("start is not null").distinct().groupBy("row_key").agg(
        F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends")
    )


def with_row_keys(documents: DataFrame) -> DataFrame:
    """``row_key, doc_id, text``; a missing ``doc_id`` sorts last, as the greatest number."""
    doc_id, text = F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit(""))
    return documents.select(doc_id.alias("given_id"), F.coalesce(doc_id, F.lit(2**63 - 1)).alias("doc_id"), text.alias("text")).withColumn(
        "row_key", F.xxhash64("doc_id", "text")
    )
