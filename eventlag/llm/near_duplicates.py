"""Near-duplicate documents by SuperMinHash signatures and exact checks on full sets.

1. Each document becomes the set of its distinct word shingles. Documents with equal sets
   collapse to one set, so copies cost nothing later.
2. Every set gets a SuperMinHash signature: each shingle ranks all signature slots by a
   random permutation of its own, and ranks are tried level by level until no further one
   can lower a slot. Bands of the signature are hashed to buckets.
3. Buckets chain sets to candidate clusters (connected components of narrow ids).
4. Each set goes once to its cluster, in blocks of bounded size; a pair of blocks counts
   the common shingles of its sets, a few sets at a time, and so confirms links on the full
   sets. At most one edge for each set is returned.
5. The components of the confirmed edges are the groups.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlag.llm import texts
from eventlag.llm.components import connected_components
from eventlag.llm.storage import bound_batches, stored

BANDS = 32
ROWS = 4
BLOCK_SHINGLES = 500_000
#: Sets whose common shingles with all others are counted at once.
SLAB = 64


def super_minhash(elements: np.ndarray, slots: int) -> np.ndarray:
    """SuperMinHash signature of a set of 64-bit hashes, as ``slots`` floats.

    At level ``j`` every element offers ``j + u`` (``u`` uniform below 1) to the slot at
    place ``j`` of its own permutation. When all slots hold less than the next level,
    later levels cannot change them.
    """
    n = len(elements)
    least = np.full(slots, np.inf)
    if n == 0:
        return least
    if n > 50_000:
        return np.minimum.reduce([super_minhash(x, slots) for x in np.array_split(elements, -(-n // 50_000))])
    order = None
    rows = np.arange(n)
    for level in range(slots):
        draw = texts.mixed(elements + np.uint64((level * 2 + 1) * 0xA0761D6478BD642F % 2**64))
        value = (draw >> np.uint64(24)) * 2.0**-40
        swap = ((draw & np.uint64(0xFFFFFF)) % np.uint64(slots - level)).astype(np.int64) + level
        if level == 0:
            place, first = swap, swap
        else:
            if order is None:
                order = np.tile(np.arange(slots, dtype=np.int16), (n, 1))
                order[rows, first] = 0
                order[:, 0] = first
            place = order[rows, swap]
            order[rows, swap] = order[:, level]
            order[:, level] = place
        np.minimum.at(least, place, value + level)
        if least.max() < level + 1:
            break
    return least


def band_keys(signature: np.ndarray, bands: int = BANDS, rows: int = ROWS) -> np.ndarray:
    """One 64-bit key for each band of ``rows`` slots."""
    slots = signature.view(np.uint64).reshape(bands, rows)
    total = np.arange(1, bands + 1, dtype=np.uint64) * np.uint64(0x8EBC6AF09C88C6E3)
    for i in range(rows):
        total = texts.mixed(total + slots[:, i])
    return total.view(np.int64)


def set_id(found: np.ndarray) -> int:
    """A 64-bit name for a set of shingles; equal sets have equal names."""
    return int.from_bytes(hashlib.blake2b(found.tobytes(), digest_size=8).digest(), "little", signed=True)


def _document_sets(shingle_words: int, bands: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, ids, keys = [], [], []
            for data in texts.text_bytes(batch.column("text")):
                hashes, _, _ = texts.words(texts.lower_ascii(data))
                found = texts.shingles(hashes, shingle_words)
                counts.append(len(found))
                if len(found):
                    ids.append(set_id(found))
                    keys.append(band_keys(super_minhash(found, bands * rows), bands, rows))
                else:
                    ids.append(None)
                    keys.append(None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(ids, pa.int64()),
                 pa.array(keys, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_id", "bands"],
            )

    return run


def _full_sets(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch.column("set_id").to_pylist()
            found = [
                texts.shingles(texts.words(texts.lower_ascii(data))[0], shingle_words)
                for data in texts.text_bytes(batch.column("text"))
            ]
            # Rows that share a doc_id can hold other texts; only the one that was meant counts.
            found = [x.tobytes() if len(x) and set_id(x) == w else None for x, w in zip(found, wanted, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("set_id"), batch.column("cluster"), pa.array(found, pa.binary())],
                ["set_id", "cluster", "shingles"],
            )

    return run


def linked_pairs(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Edges that connect all sets which similar pairs link; at most one less than there are sets.

    Two sets are similar if ``100 *`` common elements ``>= percent *`` elements of either. Elements
    that many sets have are counted by matrix products, the others by lists of the sets that
    have them. Counts are kept for ``SLAB`` sets at a time.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(n, dtype=np.int32), sizes)
    _, element, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    frequent = count > max(16, n // 8)
    table = np.zeros((n, int(frequent.sum())), np.float32)
    many = frequent[element]
    table[owner[many], (np.cumsum(frequent) - 1)[element[many]]] = 1
    listed = np.flatnonzero(~many & (count[element] > 1))
    of_set = np.searchsorted(owner[listed], np.arange(n + 1))
    element = element[listed]
    holders = owner[listed][np.argsort(element, kind="stable")]
    begin = np.cumsum(np.where(frequent | (count < 2), 0, count))
    count = np.where(frequent, 0, count)
    begin -= np.where(count > 1, count, 0)

    label = np.arange(n)
    edges = []
    for low in range(0, n, SLAB):
        products = table[low : low + SLAB] @ table[: low + SLAB].T
        for x in range(low, min(low + SLAB, n)):
            own = element[of_set[x] : of_set[x + 1]]
            length = count[own]
            place = np.arange(length.sum()) + np.repeat(begin[own] - np.cumsum(length) + length, length)
            common = products[x - low, :x] + np.bincount(holders[place], minlength=n)[:x]
            near = np.flatnonzero((100 * common >= percent * (sizes[:x] + sizes[x] - common)) & (label[:x] != label[x]))
            while len(near):
                edges.append((x, int(near[0])))
                label[label == label[x]] = label[near[0]]
                near = near[label[near] != label[x]]
    return edges


def _links(percent: int):
    def run(table: pa.Table) -> pa.Table:
        ids = table.column("set_id").to_numpy()
        edges = np.array(linked_pairs([np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("shingles")], percent), np.int64).reshape(-1, 2)
        return pa.table({"a": ids[edges[:, 0]], "b": ids[edges[:, 1]]})

    return run


def near_duplicates(
    documents: DataFrame, shingle_words: int = 5, percent: int = 75, bands: int = BANDS, rows: int = ROWS
) -> DataFrame:
    """Groups of documents that are linked by similar shingle sets.

    Takes ``doc_id`` (long) and ``text``; other columns are ignored. Returns a row per input
    row: ``doc_id``, ``n_shingles``, ``component_id`` (least ``doc_id`` of the group) and
    ``kept`` (whether this is that document). Two documents are linked if ``100 *`` common
    shingles ``>= percent *`` shingles of either. A null or blank text has no shingles and
    is linked with nothing. Rows with the same ``doc_id`` are judged by their own texts; a
    row without ``doc_id`` belongs to its group and is kept only if the group has no id.

    With 32 bands of 4 slots a pair at 0.75 misses every bucket with a chance of 5 in a
    million; a pair with equal sets cannot miss.
    """
    bound_batches(documents.sparkSession)
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    marked = stored(
        docs.mapInArrow(
            _document_sets(shingle_words, bands, rows),
            "doc_id long, n_shingles long, set_id long, bands array<long>",
        ),
        "shingle-sets",
    )
    sets = marked.where("set_id is not null").groupBy("set_id").agg(
        F.min(F.struct("doc_id", "n_shingles")).alias("one"), F.first("bands").alias("bands")
    )
    buckets = sets.select("set_id", F.explode("bands").alias("bucket"))
    stars = buckets.groupBy("bucket").agg(F.min("set_id").alias("top"), F.max("set_id").alias("last")).where("top < last")
    chained = buckets.join(stars, "bucket").where("set_id > top").select(F.col("set_id").alias("a"), F.col("top").alias("b"))
    clusters = stored(connected_components(chained.distinct()), "candidate-clusters")

    # One document stands for each set; its text is read again to get the full set.
    chosen = clusters.join(sets.select("set_id", "one.doc_id", "one.n_shingles"), clusters.node == F.col("set_id"))
    members = chosen.select("set_id", F.col("label").alias("cluster"), "doc_id", "n_shingles")
    readable = docs.join(members, docs.doc_id.eqNullSafe(members.doc_id)).select("set_id", "cluster", "text")
    full = readable.mapInArrow(_full_sets(shingle_words), "set_id long, cluster long, shingles binary")
    full = stored(full.where("shingles is not null").dropDuplicates(["set_id"]), "full-sets")

    # Blocks of a cluster hold a bounded number of shingles; every two blocks meet once.
    weights = full.groupBy("cluster").agg((F.sum(F.length("shingles") / 8) / BLOCK_SHINGLES).alias("weight"))
    blocks = F.greatest(F.lit(1), F.ceil("weight")).cast("int")
    placed = full.join(weights.select("cluster", blocks.alias("blocks")), "cluster").withColumn(
        "block", F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    )
    pairs = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "cluster", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "set_id", "shingles"
    )
    links = pairs.groupBy("cluster", "low", "high").applyInArrow(_links(percent), "a long, b long")
    groups = stored(connected_components(links), "groups")

    named = marked.join(groups, marked.set_id == groups.node, "left").select(
        "doc_id", "n_shingles", F.coalesce("label", "set_id").alias("group")
    )
    least = named.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("least_id"))
    return named.join(least, "group", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("least_id", "doc_id").alias("component_id"),
        F.coalesce("least_id", "doc_id").eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def keep_one_of_each(documents: DataFrame, **options) -> DataFrame:
    """The rows of ``documents``, with all their columns, less all but one of each group.

    Rows that share a ``doc_id`` and differ in text are judged together: they stay if any of
    them is kept. Repeated rows with equal ``doc_id`` and text leave one.
    """
    kept = near_duplicates(documents, **options).where("kept").select(F.col("doc_id").alias("kept_id")).distinct()
    rows = documents.join(kept, documents["doc_id"].cast("long").eqNullSafe(kept["kept_id"]), "left_semi")
    return rows.dropDuplicates(["doc_id", "text"])
