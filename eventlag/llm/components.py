"""Connected components of a graph whose edges are rows.

Each pass runs a union-find over every partition's edges, which leaves at most one edge
for each node that the partition saw, and then lets every node take the least label among
its neighbours and that label's own label. Nothing is gathered in one place: the largest
unit of work is a partition. Labels are written to the shared checkpoint folder between
passes, so a lost executor costs one pass at most.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlag.llm.storage import stored

_EDGES = "a long, b long"


def _contracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges from each node of a partition to the least node that it is connected with."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        top = x
        while (up := parent.setdefault(top, top)) != top:
            top = up
        while parent[x] != top:
            parent[x], x = top, parent[x]
        return top

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            a, b = root(a), root(b)
            if a != b:
                parent[max(a, b)] = min(a, b)
    pairs = [(x, root(x)) for x in list(parent)]
    pairs = [(x, top) for x, top in pairs if x != top]
    for i in range(0, len(pairs), 100_000):
        part = pairs[i : i + 100_000]
        yield pa.RecordBatch.from_arrays(
            [pa.array([x for x, _ in part], pa.int64()), pa.array([top for _, top in part], pa.int64())], ["a", "b"]
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, label`` for each node of ``edges`` (columns ``a`` and ``b``, longs) that has a
    neighbour; the label is the least node of its component. Null ends and loops are no edges."""
    links = edges.select("a", "b").where("a <> b").mapInArrow(_contracted, _EDGES)
    while True:
        # Each node points to the least label seen; labels that met at a node become the next edges.
        links = stored(links, "links")
        least = links.groupBy("a").agg(F.min("b").alias("b"))
        meet = links.join(least.withColumnRenamed("b", "least"), "a").where("b <> least")
        hops = least.alias("x").join(least.alias("y"), F.col("x.b") == F.col("y.a"))
        if meet.isEmpty() and hops.isEmpty():
            break
        jumped = least.alias("x").join(least.alias("y"), F.col("x.b") == F.col("y.a"), "left").select(
            F.col("x.a").alias("a"), F.coalesce("y.b", "x.b").alias("b")
        )
        joined = meet.select(F.greatest("b", "least").alias("a"), F.least("b", "least").alias("b"))
        links = jumped.unionByName(joined).distinct().mapInArrow(_contracted, _EDGES)
    tops = least.select(F.col("b").alias("node"), F.col("b").alias("label")).distinct()
    return least.select(F.col("a").alias("node"), F.col("b").alias("label")).unionByName(tops)
