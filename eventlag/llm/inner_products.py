"""Exact search for the vectors with the largest inner product, by a Voronoi join.

One more coordinate gives all vectors the same length, and then the largest inner product is
the smallest distance. Pivots taken from the data cut the space into cells. For each cell a
short summary (how far its vectors and queries lie from the pivot, and its nearest vectors)
bounds the distance at which the queries of a cell find enough neighbours, and the triangle
inequality tells which vectors of another cell can be that near. Only those are sent to the
queries' group, where blocks of bounded size are compared exactly. How much that saves depends
on the data: vectors in clusters stay among themselves, while vectors that spread evenly in many
directions meet nearly all queries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlag.llm.storage import stored

#: Most pivots, and the vectors that they are chosen from.
PIVOTS, SAMPLE_ROWS = 256, 10_000
#: Rows and queries that meet in one task.
BLOCK_ROWS, BLOCK_QUERIES = 20_000, 1_000

_FOUND = "query_id long, vec_id long, score long"


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


def best_products(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``query_id, id, score`` of each query's ``k`` largest products; ties to the smaller id.

    Products are exact: in floating point as long as it holds all their sums, else in 64 bits.
    """
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(rows).max(initial=0)) * rows.shape[1]
    kind = np.float64 if largest < 2**53 else np.int64
    order = np.argsort(ids, kind="stable")
    ids, columns = ids[order], rows[order].astype(kind).T
    step = max(1, (1 << 22) // max(1, len(ids)))
    for at in range(0, len(queries), step):
        own = query_ids[at : at + step]
        score = (queries[at : at + step].astype(kind) @ columns).astype(np.int64)
        place = np.searchsorted(ids, own)
        last = np.searchsorted(ids, own, side="right")
        least = np.iinfo(np.int64).min
        for i in np.flatnonzero(last > place).tolist():
            score[i, place[i] : last[i]] = least
        near = score > least
        if len(ids) > k:
            near &= score >= np.partition(score, len(ids) - k, axis=1)[:, len(ids) - k, None]
        q, r = np.nonzero(near)
        by = np.lexsort((r, -score[q, r], q))
        q, r = q[by], r[by]
        first = np.searchsorted(q, np.arange(len(own)))
        kept = np.arange(len(q)) - first[q] < k
        yield own[q[kept]], ids[r[kept]], score[q[kept], r[kept]]


class Pivots:
    """Centres of cells in the space where all vectors have the same length."""

    def __init__(self, sample: np.ndarray, count: int, reach: float):
        self.reach = reach
        picked = sample[np.random.default_rng(11).permutation(len(sample))[:count]].astype(float)
        self.points = np.unique(np.column_stack([picked, self._rest(picked)]), axis=0)

    def _rest(self, vectors: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self.reach - (vectors**2).sum(1), 0))

    def nearest(self, vectors: np.ndarray, query: bool) -> tuple[np.ndarray, np.ndarray]:
        """The nearest pivot of each vector and its distance."""
        vectors = vectors.astype(float)
        full = np.column_stack([vectors, np.zeros(len(vectors)) if query else self._rest(vectors)])
        squares = (full**2).sum(1)[:, None] + (self.points**2).sum(1) - 2 * full @ self.points.T
        cell = squares.argmin(1)
        return cell, np.sqrt(((full - self.points[cell]) ** 2).sum(1))


def _routes(pivots: Pivots, queries: pd.DataFrame, nearest: pd.DataFrame, k: int) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Which group the queries of each cell belong to, and which distances from each pivot
    a vector must have to be sent to a group."""
    points = pivots.points
    between = np.stack([np.sqrt(((points - p) ** 2).sum(1)) for p in points])
    asked, widest = queries["cell"].to_numpy(), queries["widest"].to_numpy()
    # Each query has k others within this distance, its own vector being one more.
    ends = between[asked][:, nearest["cell"].to_numpy()] + nearest["away"].to_numpy()
    enough = k if ends.shape[1] > k else None
    bound = np.inf if enough is None else np.partition(ends, enough, axis=1)[:, enough] + widest
    slack = (widest + bound) * (1 + 1e-9) + 1e-6
    low, high = between[asked] - slack[:, None], between[asked] + slack[:, None]
    # Neighbouring cells with few queries share a group.
    chain, left = [0], set(range(1, len(asked)))
    while left:
        following = min(left, key=lambda i: between[asked[chain[-1]], asked[i]])
        left.remove(following)
        chain.append(following)
    count = queries["count"].to_numpy()[chain]
    group = np.empty(len(asked), np.int64)
    group[chain] = (np.cumsum(count) - count) // BLOCK_QUERIES
    sizes = queries.groupby(group)["count"].sum()
    blocks = np.ceil(sizes / BLOCK_QUERIES).astype(np.int64)
    groups = pd.DataFrame({"cell": asked, "query_group": group, "query_blocks": blocks[group].to_numpy()})
    routes = [
        pd.DataFrame(
            {
                "cell": np.arange(len(points)),
                "query_group": g,
                "low": low[group == g].min(0),
                "high": high[group == g].max(0),
                "query_blocks": blocks[g],
            }
        )
        for g in sizes.index
    ]
    return groups, pd.concat(routes)


def largest_products(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` other rows of ``vectors`` with the largest inner product for each of ``queries``.

    ``vectors`` has ``vec_id`` and ``vector`` (array of whole numbers); ``queries`` names rows of it
    by ``vec_id``; other columns are ignored. Returns ``query_id, rank, vec_id, score``, largest
    product first, ties to the smaller ``vec_id``; all others if there are fewer than ``k``. Nothing
    is approximated. Null and empty vectors, those with a null and those of another length than
    most take no part; vectors of zeros do. Rows that share a ``vec_id`` count as one neighbour with
    the largest of their products, and as one query with all of their vectors.
    """
    spark = vectors.sparkSession
    nothing = "query_id long, rank int, vec_id long, score long"
    kept = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<long>").alias("vector")).where(
        "vec_id is not null and size(vector) > 0 and not exists(vector, x -> x is null)"
    )
    square = F.expr("aggregate(vector, double(0), (s, x) -> s + double(x) * x)")
    rows = stored(kept.withColumn("square", square).withColumn("row_key", F.monotonically_increasing_id()), "vectors")
    sizes = rows.groupBy(F.size("vector").alias("size")).agg(F.count(F.lit(1)).alias("n"), F.max("square").alias("reach"))
    most = sizes.orderBy(F.desc("n"), "size").first()
    if most is None:
        return spark.createDataFrame([], nothing)
    rows = rows.where(F.size("vector") == most["size"])
    share = math.ceil(min(1.0, SAMPLE_ROWS / most["n"]) * 1_000_000)
    sample = rows.where(F.pmod(F.xxhash64("row_key"), F.lit(1_000_000)) < share).select("vector").toArrow()
    if not sample.num_rows:
        sample = rows.select("vector").limit(1).toArrow()
    pivots = Pivots(_matrix(sample.column("vector")), min(PIVOTS, math.isqrt(most["n"])), most["reach"])

    def placed(query: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    cell, away = pivots.nearest(_matrix(batch.column("vector")), query)
                    yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell), pa.array(away)], ["row_key", "vec_id", "vector", "cell", "away"])

        return run

    schema = "row_key long, vec_id long, vector array<long>, cell long, away double"
    columns = ["row_key", "vec_id", "vector"]
    own = stored(rows.select(*columns).mapInArrow(placed(False), schema), "cells")
    named = queries.select(F.col("vec_id").cast("long").alias("vec_id")).distinct()
    asked = stored(rows.select(*columns).join(named, "vec_id", "left_semi").select(*columns).mapInArrow(placed(True), schema), "asked")
    # Summaries: one row per pivot, and the nearest vectors of each pivot.
    summary = asked.groupBy("cell").agg(F.count(F.lit(1)).alias("count"), F.max("away").alias("widest")).orderBy("cell").toPandas()
    if summary.empty:
        return spark.createDataFrame([], nothing)
    order = "row_number() over (partition by cell order by away, row_key)"
    nearest = own.select("cell", "away", F.expr(order).alias("place")).where(F.col("place") <= k + 1).select("cell", "away").toPandas()
    groups, routes = _routes(pivots, summary, nearest, k)

    # At most one row per cell, and one per pair of cells: these are small.
    groups, routes = F.broadcast(spark.createDataFrame(groups)), F.broadcast(spark.createDataFrame(routes))
    salt = F.xxhash64("row_key")
    row_blocks = math.ceil(most["n"] / BLOCK_ROWS)
    sent = own.join(routes, "cell").where("away >= low and away <= high").select(
        "query_group", F.pmod(salt, F.lit(row_blocks)).alias("a"), F.expr("explode(sequence(0L, query_blocks - 1))").alias("b"), "vec_id", "vector"
    )
    asking = asked.join(groups, "cell").select(
        "query_group", F.expr(f"explode(sequence(0L, {row_blocks - 1}L))").alias("a"), F.pmod(salt, "query_blocks").alias("b"), "vec_id", "vector"
    )

    def solved(near: pa.Table, queries: pa.Table) -> pa.Table:
        found = []
        if near.num_rows and queries.num_rows:
            ids, vectors = near.column("vec_id").to_numpy(), _matrix(near.column("vector"))
            found = list(best_products(queries.column("vec_id").to_numpy(), _matrix(queries.column("vector")), ids, vectors, k))
        parts = zip(*found, strict=True) if found else [[np.zeros(0, np.int64)]] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, parts), strict=True)))

    keys = ["query_group", "a", "b"]
    found = sent.groupBy(*keys).cogroup(asking.groupBy(*keys)).applyInArrow(solved, _FOUND)
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = "int(row_number() over (partition by query_id order by score desc, vec_id))"
    return best.withColumn("rank", F.expr(rank)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
