"""Documents that contain benchmark items, exactly or with a few words changed.

An item may differ from a passage by a fixed number of edits. Cut into one block more than
that, it has at least one block that no edit touches, wherever the edits are. So every
passage holds a block of its item word for word, and looking up all runs of words of a
document among the blocks finds all of them. A block only says about where a passage starts:
the edit distance in words decides.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlag.llm import texts

#: Longest run of words that is looked up; of a longer block the first words are.
MOST_BLOCK_WORDS = 8
#: Items that are handled at a time; larger benchmarks take several passes over the documents.
ITEMS_PER_PASS = 100_000


def plain_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of each word, in lower case and without punctuation."""
    low = texts.lower_ascii(data)
    inside = ((low >= 97) & (low <= 122)) | (low >= 128) | ((low >= 48) & (low <= 57))
    starts, ends = texts.word_bounds(low, inside)
    return texts.range_hashes(low, starts, ends), starts, ends


def edit_distance(item: np.ndarray, window: np.ndarray, anywhere: bool = False) -> tuple[int, int]:
    """Least edits that turn ``item`` into a prefix of ``window``, and that prefix's length.

    With ``anywhere``, words of the window before the passage cost nothing.
    Bit-parallel over the words of the item; one step for each word of the window.
    """
    masks: dict[int, int] = defaultdict(int)
    for i, w in enumerate(item.tolist()):
        masks[w] |= 1 << i
    n = len(item)
    edge = 0 if anywhere else 1
    full, top = (1 << n) - 1, 1 << (n - 1)
    up, down, score = full, 0, n
    best = (n, 0)
    for j, w in enumerate(window.tolist(), 1):
        x = masks.get(w, 0) | down
        d = ((((x & up) + up) ^ up) | x) & full
        right, left = (down | ~(d | up)) & full, up & d
        score += bool(right & top) - bool(left & top)
        right, left = (right << 1 | edge) & full, (left << 1) & full
        up, down = (left | ~(d | right)) & full, right & d
        if score < best[0]:
            best = (score, j)
    return best


class ItemIndex:
    """Blocks of all benchmark items: where each run of words stands in which items."""

    def __init__(self, items: list[tuple[int, str]], edits: float, least_words: int):
        self.edits = edits
        self.items: list[tuple[int, np.ndarray]] = []
        blocks: dict[int, list[tuple[np.ndarray, ...]]] = defaultdict(list)
        for item_id, text in items:
            words, _, _ = plain_words(np.frombuffer((text or "").encode(), np.uint8))
            if len(words) >= max(1, least_words):
                count = int(edits * len(words)) + 1
                size = min(MOST_BLOCK_WORDS, len(words) // count)
                places = np.arange(count) * len(words) // count
                blocks[size].append((texts.runs(words, size)[places], np.full(count, len(self.items)), places))
                self.items.append((item_id, words))
        self.different = [set(words.tolist()) for _, words in self.items]
        self.tables = []
        for size, parts in sorted(blocks.items()):
            keys, members, places = (np.concatenate(x) for x in zip(*parts, strict=True))
            order = np.argsort(keys, kind="stable")
            known, first = np.unique(keys[order], return_index=True)
            # Most runs of a document are in no item; their low bits mostly tell.
            seen = np.zeros(1 << max(16, (16 * len(known)).bit_length()), bool)
            seen[known & np.uint64(len(seen) - 1)] = True
            self.tables.append((size, seen, known, np.append(first, len(keys)), members[order], places[order]))

    def matches(self, documents: list[np.ndarray]) -> list[list[tuple[int, int, int, int]]]:
        """For each text, ``(item_id, edits, first byte, last byte)`` of each passage close to an item."""
        found: list[list[tuple[int, int, int, int]]] = []
        for part, data, offsets in texts.joined(documents):
            words, starts, ends = plain_words(data)
            firsts = np.searchsorted(starts, offsets)
            candidates = self._candidates(words, firsts)
            for i in range(len(part)):
                a, b = firsts[i], firsts[i + 1]
                here = candidates.get(i)
                found.append(self._confirmed(here, words[a:b], starts[a:b] - offsets[i], ends[a:b] - offsets[i]) if here else [])
        return found

    def _candidates(self, words: np.ndarray, firsts: np.ndarray) -> dict[int, set[tuple[int, int]]]:
        """``(item, word)`` by text: about where the item starts; ``firsts`` are the texts' first words."""
        found: dict[int, set[tuple[int, int]]] = defaultdict(set)
        for size, seen, known, bounds, members, places in self.tables:
            keys = texts.runs(words, size)
            at = np.flatnonzero(seen[keys & np.uint64(len(seen) - 1)])
            spot = np.minimum(np.searchsorted(known, keys[at]), len(known) - 1)
            owner = np.searchsorted(firsts, at, side="right") - 1
            hit = (known[spot] == keys[at]) & (at + size <= firsts[owner + 1])
            at, spot, owner = at[hit], spot[hit], owner[hit]
            for text, word, a, b in zip(owner.tolist(), (at - firsts[owner]).tolist(), bounds[spot], bounds[spot + 1], strict=True):
                found[text].update(zip(members[a:b].tolist(), (word - places[a:b]).tolist(), strict=True))
        return found

    def _confirmed(self, candidates, words, starts, ends) -> list[tuple[int, int, int, int]]:
        ranges: dict[int, list[list[int]]] = defaultdict(list)
        for m, i in sorted(candidates):
            # Edits before the block move the start by at most their number.
            most = int(self.edits * len(self.items[m][1]))
            low, high = max(0, i - most), min(len(words), i + most + 1)
            if ranges[m] and low <= ranges[m][-1][1]:
                ranges[m][-1][1] = max(high, ranges[m][-1][1])
            elif low < high:
                ranges[m].append([low, high])
        confirmed: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
        for m, low, high in ((m, *r) for m, own in ranges.items() for r in own):
            item = self.items[m][1]
            most = int(self.edits * len(item))
            around = words[low : high + len(item) + most]
            if len(self.different[m] - set(around.tolist())) > most:
                continue  # each word that the passage lacks costs an edit
            if edit_distance(item, around, anywhere=True)[0] > most:
                continue
            for i in range(low, high):
                edits, length = edit_distance(item, words[i : i + len(item) + most])
                if edits <= most and length:
                    confirmed[m].append((edits, i, i + length))
        result = []
        for m, passages in confirmed.items():
            taken: list[tuple[int, int]] = []
            for edits, a, b in sorted(passages):
                if all(b <= x or a >= y for x, y in taken):
                    taken.append((a, b))
                    result.append((self.items[m][0], edits, int(starts[a]), int(ends[b - 1])))
        return sorted(result, key=lambda r: (r[2], r[0]))


def _item_passes(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The benchmark in parts of bounded size."""
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    passes = -(-items.count() // ITEMS_PER_PASS)
    for i in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == i)
        yield [tuple(r) for r in part.collect()]


def contaminated_passages(
    documents: DataFrame, benchmark: DataFrame, edits: float = 0.2, least_words: int = 5
) -> DataFrame:
    """Every passage of a document that is a benchmark item but for a share ``edits`` of its words.

    ``documents`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``; other
    columns are ignored. Case and punctuation do not count. Returns ``doc_id, item_id,
    n_edits, start_byte, end_byte``, one row for each passage and item; of overlapping
    passages of one item the closest counts, then the first. Null and empty texts have none.
    Items of fewer than ``least_words`` words cannot identify a passage and are left out.
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = "doc_id long, item_id long, n_edits int, start_byte long, end_byte long"
    found = docs.sparkSession.createDataFrame([], schema)
    for items in _item_passes(benchmark):
        index = docs.sparkSession.sparkContext.broadcast(ItemIndex(items, edits, least_words))

        def run(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = index.value.matches(list(texts.text_bytes(batch.column("text"))))
                rows = [(i, *m) for i, own in zip(batch.column("doc_id").to_pylist(), found, strict=True) for m in own]
                columns = list(zip(*rows, strict=True)) if rows else [[]] * 5
                kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                    ["doc_id", "item_id", "n_edits", "start_byte", "end_byte"],
                )

        found = found.unionByName(docs.mapInArrow(run, schema))
    return found


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, edits: float = 0.2, least_words: int = 5
) -> DataFrame:
    """The rows of ``documents``, with all their columns, that hold no benchmark passage."""
    for items in _item_passes(benchmark):
        index = documents.sparkSession.sparkContext.broadcast(ItemIndex(items, edits, least_words))

        def run(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = index.value.matches(list(texts.text_bytes(batch.column("text"))))
                yield batch.filter(pa.array([not own for own in found], pa.bool_()))

        documents = documents.mapInArrow(run, documents.schema)
    return documents
