"""Approximate nearest neighbours by p-stable hashing with several probes per table.

Each table projects vectors on a few random Gaussian directions and cuts them into cells. A
neighbour at distance ``r`` differs from the query by a normal deviate of scale ``r`` in
every projection, which gives each cell its chance of holding it. A query visits cells in
falling order of that chance until the wanted recall is reached, and the visited cells'
rows are ranked by exact distance. Cells with many rows or queries are worked off in blocks
of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlag.llm.storage import stored

TABLES = 2
#: Chance, over all tables, that a neighbour at the usual distance lies in a visited cell.
RECALL = 0.96
#: Rows that an average cell should hold; more rows mean more projections, not larger cells.
CELL_ROWS = 4_000
CELLS_PER_PROJECTION = 5
#: Largest number of rows and of queries that meet in one task.
BLOCK_ROWS, BLOCK_QUERIES = 20_000, 2_000
#: Vectors that the cell width and the usual distance of neighbours are taken from.
SAMPLE_ROWS = 10_000

_NEAR = "query_id long, vec_id long, score double"


def _vectors(column) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)


def nearest(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int) -> Iterator[tuple]:
    """``query_id, ids, distances`` of each query's ``k`` nearest other rows; ties to the smaller id."""
    norms = (rows**2).sum(1)
    for query_id, q in zip(query_ids.tolist(), queries, strict=True):
        rough = norms - 2 * (rows @ q)
        other = np.flatnonzero(ids != query_id)
        if len(other) > k:
            limit = np.partition(rough[other], k - 1)[k - 1]
            other = other[rough[other] <= limit + 1e-9 * (1 + abs(limit) + 2 * (q @ q))]
        exact = np.sqrt(((rows[other] - q) ** 2).sum(1))
        order = np.lexsort((ids[other], exact))[:k]
        yield query_id, ids[other][order], exact[order]


class Cells:
    """Random projections cut into cells of equal width."""

    def __init__(self, sample: np.ndarray, total: int, k: int):
        n, size = sample.shape
        count = max(1, math.ceil(math.log(max(1.0, total / CELL_ROWS)) / math.log(CELLS_PER_PROJECTION)))
        draw = np.random.default_rng(5)
        self.directions = draw.normal(size=(TABLES, size, count))
        projected = np.einsum("nd,tdk->tnk", sample, self.directions)
        low, high = projected.min((0, 1)), projected.max((0, 1))
        self.width = np.maximum((high - low) / CELLS_PER_PROJECTION, 1e-9)
        self.origin = low - draw.uniform(0, 1, (TABLES, count)) * self.width
        # Distance of the k-th neighbour among all rows, from the same share of the sample.
        some = sample[:: max(1, n // 200)]
        squares = (some**2).sum(1)[:, None] + (sample**2).sum(1) - 2 * some @ sample.T
        place = min(n - 1, max(1, round(k * n / max(total, 1))))
        self.reach = max(1e-9, float(np.quantile(np.sqrt(np.maximum(np.partition(squares, place, 1)[:, place], 0)), 0.9)))
        # Cells beyond the sample's range belong to the outermost ones.
        self.grid = np.stack(np.meshgrid(*[np.arange(CELLS_PER_PROJECTION + 1)] * count, indexing="ij"), -1).reshape(-1, count)

    def places(self, vectors: np.ndarray, table: int) -> np.ndarray:
        return (vectors @ self.directions[table] - self.origin[table]) / self.width

    def own(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """The number of each vector's cell."""
        cell = np.clip(np.floor(self.places(vectors, table)), 0, CELLS_PER_PROJECTION).astype(np.int64)
        return cell @ (CELLS_PER_PROJECTION + 1) ** np.arange(cell.shape[1])[::-1]

    def visited(self, vectors: np.ndarray, table: int) -> Iterator[np.ndarray]:
        """For each query the cells to visit, likeliest first."""
        edges = np.arange(1, CELLS_PER_PROJECTION + 1)
        wanted = 1 - (1 - RECALL) ** (1 / TABLES)
        erf = np.vectorize(math.erf, otypes=[float])
        for f in self.places(vectors, table):
            below = 0.5 * (1 + erf((edges - f[:, None]) * self.width[:, None] / (self.reach * math.sqrt(2))))
            chance = np.diff(np.column_stack([np.zeros(len(f)), below, np.ones(len(f))]), axis=1)
            each = np.prod(np.take_along_axis(chance, self.grid.T, 1), axis=0)
            order = np.argsort(-each, kind="stable")
            yield order[: np.searchsorted(np.cumsum(each[order]), wanted) + 1]


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id, embedding`` without null, zero or unfinished vectors. The most common length
    is the right one; vectors of other lengths take no part."""
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    whole = rows.where(
        "vec_id is not null and size(embedding) > 0 and exists(embedding, x -> x <> 0)"
        " and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))"
    )
    length = whole.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return whole.where(F.size("embedding") == (length["n"] if length else 0))


def _search(rows: DataFrame, queries: DataFrame, cells: Cells, k: int, everywhere: bool) -> DataFrame:
    """The ``k`` nearest rows of each query in each block of the cells that it visits."""

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _vectors(batch.column("embedding"))
            for table in range(1 if everywhere else TABLES):
                if len(vectors):
                    own = [pa.array(np.full(len(vectors), table, np.int32)), pa.array(cells.own(vectors, table))]
                    yield pa.RecordBatch.from_arrays([*batch.columns, *own], ["vec_id", "embedding", "part", "cell"])

    def probed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _vectors(batch.column("embedding"))
            for table in range(1 if everywhere else TABLES):
                if len(vectors):
                    visits = [np.arange(len(cells.grid))] * len(vectors) if everywhere else list(cells.visited(vectors, table))
                    part = pa.array(np.full(len(vectors), table, np.int32))
                    yield pa.RecordBatch.from_arrays(
                        [*batch.columns, part, pa.array([v.tolist() for v in visits], pa.list_(pa.int64()))],
                        ["vec_id", "embedding", "part", "cells"],
                    )

    index = rows.mapInArrow(placed, "vec_id long, embedding array<double>, part int, cell long")
    probes = queries.mapInArrow(probed, "vec_id long, embedding array<double>, part int, cells array<long>").select(
        "vec_id", "embedding", "part", F.explode("cells").alias("cell")
    )
    # Blocks: both sides of a large cell are cut, and every two blocks meet once.
    sizes = index.groupBy("part", "cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("row_blocks")).join(
        probes.groupBy("part", "cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK_QUERIES).alias("query_blocks")), ["part", "cell"]
    )
    salt = F.xxhash64("vec_id")
    left = index.join(sizes, ["part", "cell"]).select(
        "part", "cell", F.pmod(salt, F.col("row_blocks")).alias("a"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("query_blocks") - 1)).alias("b"), "vec_id", "embedding"
    )
    right = probes.join(sizes, ["part", "cell"]).select(
        "part", "cell", F.explode(F.sequence(F.lit(0).cast("long"), F.col("row_blocks") - 1)).alias("a"), F.pmod(salt, F.col("query_blocks")).alias("b"), "vec_id", "embedding"
    )

    def ranked(own: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if own.num_rows and asked.num_rows:
            found = list(
                nearest(
                    asked.column("vec_id").to_numpy(), _vectors(asked.column("embedding")), own.column("vec_id").to_numpy(), _vectors(own.column("embedding")), k
                )
            )
        empty = np.zeros(0)
        return pa.table(
            {
                "query_id": pa.array(np.repeat([q for q, _, _ in found], [len(i) for _, i, _ in found]).astype(np.int64)),
                "vec_id": pa.array(np.concatenate([i for _, i, _ in found] or [empty]).astype(np.int64)),
                "score": pa.array(np.concatenate([s for _, _, s in found] or [empty])),
            }
        )

    keys = ["part", "cell", "a", "b"]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(ranked, _NEAR)


def _merged(found: DataFrame, k: int) -> DataFrame:
    best = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    order = "row_number() over (partition by query_id order by score, vec_id)"
    return best.withColumn("rank", F.expr(order).cast("int")).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_neighbours(embeddings: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest other rows of ``embeddings`` for each row of ``queries``.

    Both have ``vec_id`` and ``embedding`` (array of numbers); other columns are ignored.
    Returns ``query_id, rank, vec_id, score`` with Euclidean distances between the original
    vectors, nearest first, ties to the smaller ``vec_id``. Vectors that are null, zero, hold
    null or non-finite components or differ in length from most take no part. A repeated
    ``vec_id`` counts once, at its least distance. A query that found fewer than ``k`` rows
    although there are more is searched again in every cell.
    """
    rows = stored(usable_vectors(embeddings), "vectors")
    asked = rows.join(queries.select(F.col("vec_id").cast("long").alias("vec_id")).distinct(), "vec_id", "left_semi")
    total = rows.count()
    share = min(1.0, SAMPLE_ROWS / max(1, total))
    sample = rows.where(F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(1_000_000)) < math.ceil(share * 1_000_000)).select("embedding").toArrow()
    if total == 0 or sample.num_rows == 0:
        return embeddings.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    cells = Cells(_vectors(sample.column("embedding")), total, k)
    found = stored(_merged(_search(rows, asked, cells, k, everywhere=False), k), "neighbours")
    most = min(k, rows.select("vec_id").distinct().count() - 1)
    enough = found.groupBy("query_id").count().where(F.col("count") >= most).select(F.col("query_id").alias("vec_id"))
    short = asked.join(enough, "vec_id", "left_anti")
    if most <= 0 or short.isEmpty():
        return found
    again = _merged(_search(rows, short, cells, k, everywhere=True), k)
    return found.join(short.select(F.col("vec_id").alias("query_id")).distinct(), "query_id", "left_anti").unionByName(again)
