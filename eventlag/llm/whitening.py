"""Whitening of vectors by their principal components, found incrementally.

Every task keeps the spectrum of the vectors that it has seen. New ones change their scatter
matrix by centred rank-one terms, one after another: the new eigenvalues are the roots of a
secular equation between the old ones, and directions that a term does not touch are left
alone (deflation). A batch with more vectors than dimensions is first turned into one vector
per dimension with the same scatter. Spectra of different tasks are merged in the same way, one
direction after another. Rayleigh-Ritz steps over all rows then bring the components to double
precision. What travels between tasks has the size of one matrix, whatever the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlag.llm.storage import stored

#: Spectra that one task merges.
MERGED = 16
#: Largest entry of the whitened vectors' covariance minus the identity that ends the refinement.
PRECISE = 1e-10
_EPS = np.finfo(float).eps
_STATE = "part long, n long, total array<long>, variances array<double>, directions array<double>"
_RESULT = (
    "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
)


def _secular_roots(poles: np.ndarray, z: np.ndarray) -> np.ndarray:
    """``poles[j] - root[i]`` for each root of ``1 + sum(z**2 / (poles - x)) = 0``.

    ``poles`` ascend and differ, and no ``z`` is 0, so one root lies above each pole. Each is
    sought as the distance from its nearest pole, which keeps small differences exact.
    """
    m, squares = len(poles), z * z
    above = np.append(poles[1:], poles[-1] + 2 * squares.sum())
    half = (above - poles) / 2
    middle = 1 + (squares / (poles - (poles + half)[:, None])).sum(1)
    right = (middle < 0) & (np.arange(m) < m - 1)
    delta = poles - np.where(right, above, poles)[:, None]
    low, high = np.where(right, -half, 0.0), np.where(right, 0.0, half)
    high[-1] = 2 * half[-1]
    below = np.tri(m)
    own, following = np.diag(delta), np.append(np.diag(delta, 1), above[-1] - poles[-1])
    x = (low + high) / 2
    for _ in range(80):
        inverse = 1 / (delta - x[:, None])
        value = 1 + inverse @ squares
        open_ = np.abs(value) > 4 * _EPS * (1 + np.abs(inverse) @ squares) * m
        if not open_.any():
            break
        low, high = np.where(value < 0, x, low), np.where(value < 0, high, x)
        # Both sides are replaced by one pole each; their sum has its root at x + step.
        slope = inverse * inverse
        left, all_, a0, a1 = (slope * below) @ squares, slope @ squares, own - x, following - x
        c = value - a0 * left - a1 * (all_ - left)
        a = (a0 + a1) * value - a0 * a1 * all_
        b = a0 * a1 * value
        root = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
        with np.errstate(divide="ignore", invalid="ignore"):
            step = np.where(a <= 0, (a - root) / (2 * c), 2 * b / (a + root))
        new = x + step
        inside = (new > low) & (new < high)
        new = np.where(inside, new, (low + high) / 2)
        if (np.where(open_, new, x) == x).all():
            break
        x = np.where(open_, new, x)
    return delta - x[:, None]


def with_rank_one(variances: np.ndarray, directions: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (ascending) and eigenvectors after ``change change'`` is added to a matrix."""
    z = change @ directions
    size = np.sqrt(z @ z)
    if size == 0:
        return variances, directions
    least = 8 * _EPS * max(variances[-1], size * size)
    variances, z = variances.copy(), np.where(np.abs(z) * size <= least, 0.0, z)
    touched = np.flatnonzero(z)
    a, b = touched[:-1], touched[1:]
    if len(a) and (np.abs(z[a] * z[b] * (variances[b] - variances[a])) <= least * (z[a] ** 2 + z[b] ** 2)).any():
        # Directions of equal variance are turned so that only one of them is touched.
        directions, last = directions.copy(), touched[0]
        for i in touched[1:].tolist():
            r = np.hypot(z[last], z[i])
            c, s = z[i] / r, z[last] / r
            if abs((variances[i] - variances[last]) * c * s) <= least:
                one, two = directions[:, last].copy(), directions[:, i].copy()
                directions[:, last], directions[:, i] = c * one - s * two, s * one + c * two
                v, w = variances[last], variances[i]
                variances[last], variances[i] = c * c * v + s * s * w, s * s * v + c * c * w
                z[last], z[i] = 0.0, r
            last = i
        touched = np.flatnonzero(z)
        touched = touched[np.argsort(variances[touched], kind="stable")]
    if not len(touched):
        return variances, directions
    poles = variances[touched]
    gap = _secular_roots(poles, z[touched])
    # The weights for which these roots are exact give orthogonal eigenvectors.
    apart = poles - poles[:, None]
    np.fill_diagonal(apart, 1.0)
    exact = np.sqrt(np.abs(np.prod(gap / apart, axis=0))) * np.sign(z[touched])
    turn = exact / gap
    turn /= np.sqrt((turn * turn).sum(1))[:, None]
    new = directions.copy()
    new[:, touched] = directions[:, touched] @ turn.T
    variances[touched] = poles - np.diag(gap)
    order = np.argsort(variances, kind="stable")
    return variances[order], new[:, order]


@dataclass
class Spectrum:
    """Count and sum of whole-number vectors, with the eigenvalues and eigenvectors of their scatter."""

    n: int
    total: np.ndarray
    variances: np.ndarray
    directions: np.ndarray

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size, np.int64), np.zeros(size), np.eye(size))

    def take(self, n: int, total: np.ndarray, changes: np.ndarray) -> None:
        """Adds ``n`` vectors whose scatter around their own mean is ``changes.T @ changes``."""
        if self.n:
            between = (self.total / self.n - total / n) * np.sqrt(self.n / (self.n + n) * n)
            changes = np.vstack([between, changes])
        for change in changes:
            self.variances, self.directions = with_rank_one(self.variances, self.directions, change)
        self.n += n
        self.total = self.total + total

    def add(self, vectors: np.ndarray) -> None:
        """Adds the rows of a matrix; many rows are first turned into as few as they have columns."""
        total = vectors.sum(0)
        changes = vectors - total / len(vectors)
        self.take(len(vectors), total, np.linalg.qr(changes, "r") if len(vectors) > len(total) else changes)

    def merge(self, other: Spectrum) -> None:
        self.take(other.n, other.total, (other.directions * np.sqrt(np.maximum(other.variances, 0))).T)

    def batch(self, part: int) -> pa.RecordBatch:
        lists = [pa.array([x.ravel().tolist()], pa.list_(k)) for x, k in ((self.total, pa.int64()), (self.variances, pa.float64()), (self.directions, pa.float64()))]
        return pa.RecordBatch.from_arrays(
            [pa.array([part], pa.int64()), pa.array([self.n], pa.int64()), *lists], ["part", "n", "total", "variances", "directions"]
        )


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _merged_spectrum(rows: DataFrame) -> Spectrum | None:
    """The spectrum of all vectors; tasks merge those of others until one is left."""

    def seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = None
        for batch in batches:
            if batch.num_rows:
                vectors = _matrix(batch.column("vector"))
                own = own or Spectrum.empty(vectors.shape[1])
                own.add(vectors)
        if own:
            yield own.batch(0)

    def joined(found: pa.Table) -> pa.Table:
        own = None
        for r in found.to_pylist():
            total = np.array(r["total"], np.int64)
            other = Spectrum(r["n"], total, np.array(r["variances"]), np.array(r["directions"]).reshape(len(total), -1))
            own = own or Spectrum.empty(len(total))
            own.merge(other)
        return pa.Table.from_batches([own.batch(found.column("part")[0].as_py())])

    parts = stored(rows.select("vector").mapInArrow(seen, _STATE).withColumn("part", F.spark_partition_id().cast("long")), "spectra")
    while parts.limit(2).count() > 1:
        parts = stored(parts.withColumn("part", F.expr(f"part div {MERGED}")).groupBy("part").applyInArrow(joined, _STATE), "spectra")
    last = parts.first()
    if last is None:
        return None
    return Spectrum(last["n"], np.array(last["total"], np.int64), np.array(last["variances"]), np.array(last["directions"]).reshape(len(last["total"]), -1))


def _covariance(rows: DataFrame, projected: Callable[[np.ndarray], np.ndarray], n: int, size: int) -> np.ndarray:
    """Covariance of the projected vectors; every task sums its own rows first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            if batch.num_rows:
                y = projected(_matrix(batch.column("vector")))
                total += y.T @ y
        yield pa.RecordBatch.from_arrays([pa.array(range(size * size), pa.int64()), pa.array(total.ravel())], ["place", "value"])

    sums = rows.select("vector").mapInArrow(run, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).collect()
    found = np.zeros(size * size)
    for r in sums:
        found[r["place"]] = r["value"]
    return found.reshape(size, size) / n


def whitened_vectors(vectors: DataFrame, components: int = 32) -> DataFrame:
    """Every vector on the leading principal components of all, scaled to unit variance.

    ``vectors`` has ``vec_id`` and ``vector`` (array of whole numbers); other columns are ignored.
    Null and empty vectors, those with a null and those of another length than most take no part.
    Returns a row per vector and component (numbered from 1 by falling variance, at most
    ``components``): ``vec_id, component, n`` (vectors in all), ``deviation`` (sum of
    ``(n * x - sum of x)**2`` over the vector, exact; null beyond 64 bits), ``whitened``,
    ``explained`` (the component's share of the whole variance) and ``identity_error`` (how far the
    covariance of ``whitened`` is from the identity). Repeated rows count as often as they occur.
    Components without variance, as when there are fewer vectors than components, have the value
    0 and do not count in ``identity_error``.
    """
    spark = vectors.sparkSession
    kept = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<long>").alias("vector")).where(
        "size(vector) > 0 and not exists(vector, x -> x is null)"
    )
    rows = stored(kept, "vectors")
    length = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if length is None:
        return spark.createDataFrame([], _RESULT)
    size = length["size"]
    rows = rows.where(F.size("vector") == size)
    spectrum = _merged_spectrum(rows)
    n, total = spectrum.n, spectrum.total

    def centred(x: np.ndarray) -> np.ndarray:
        return (x * n - total) / n

    # Rayleigh-Ritz: the covariance within the basis gives the basis its last turn.
    basis = np.linalg.qr(spectrum.directions[:, ::-1])[0]
    most = min(components, size)
    for _ in range(4):
        values, turn = np.linalg.eigh(_covariance(rows, lambda x, b=basis: centred(x) @ b, n, size))
        values, basis = np.maximum(values[::-1], 0), basis @ turn[:, ::-1]
        used = values > size * n * _EPS * _EPS + 64 * _EPS * values[0]
        scale = np.where(used, 1 / np.sqrt(np.where(used, values, 1)), 0)[:most]
        white = basis[:, :most] * scale
        inner = _covariance(rows, lambda x, b=white: centred(x) @ b, n, most)
        error = float(np.abs(inner - np.diag(used[:most].astype(float))).max())
        if error <= PRECISE:
            break
    explained = values / (values.sum() or 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column("vector"))
            apart = x * n - total
            if (apart.astype(float) ** 2).sum(1).max() < 2**62:
                deviation = (apart * apart).sum(1).tolist()
            else:
                exact = [sum((n * a - b) ** 2 for a, b in zip(v, total.tolist(), strict=True)) for v in x.tolist()]
                deviation = [d if d < 2**63 else None for d in exact]
            k = len(x)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.repeat(batch.column("vec_id").to_numpy(zero_copy_only=False), most), pa.int64(), from_pandas=True),
                    pa.array(np.tile(np.arange(1, most + 1, dtype=np.int32), k)),
                    pa.array(np.full(k * most, n)),
                    pa.array(deviation, pa.int64()).take(pa.array(np.repeat(np.arange(k), most))),
                    pa.array((centred(x) @ white).ravel()),
                    pa.array(np.tile(explained[:most], k)),
                    pa.array(np.full(k * most, error)),
                ],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return rows.mapInArrow(run, _RESULT)
