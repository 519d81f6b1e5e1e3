"""Quality scores of documents from the statistics of their texts.

Random Fourier features turn a Gaussian kernel over the statistics into a linear model.
Each partition sums its part of the normal equations; the driver adds these fixed-size
sums, solves the ridge system once and calibrates the result with an isotonic curve.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlag.llm import texts
from eventlag.llm.calibration import held_out, isotonic, training_labels
from eventlag.llm.storage import bound_batches, stored

#: Labelled rows that the model is fitted on, about; more are thinned by a hash of doc_id.
TRAINING_ROWS = 400_000
FEATURES = 256
RIDGE = 1e-3
SUM_TASKS = 16


def statistics(data: np.ndarray) -> np.ndarray:
    """Shape of a text: lengths, kinds of characters, repetition of words and lines."""
    n = len(data)
    starts, ends = texts.word_bounds(data)
    k = len(starts)
    if k == 0:
        return np.zeros(16)
    counts = np.bincount(data, minlength=256)
    upper, lower = counts[65:91].sum(), counts[97:123].sum()
    digits, other = counts[48:58].sum(), counts[128:].sum()
    marks = counts[33:127].sum() - upper - lower - digits
    usual = counts[[44, 46]].sum()
    lengths = ends - starts
    hashes = texts.range_hashes(data, starts, ends)
    order = np.sort(hashes)
    fresh = np.concatenate(([True], order[1:] != order[:-1]))
    sizes = np.diff(np.concatenate((np.flatnonzero(fresh), [k])))
    last = data[ends - 1]
    odd_end = ((last < 48) & (last != 44) & (last != 46)) | ((last > 57) & (last < 65)) | ((last > 122) & (last < 128))
    pairs = texts.runs(hashes, 2)
    return np.array(
        [
            np.log1p(k),
            lengths.mean(),
            lengths.std(),
            upper / n,
            digits / n,
            other / n,
            (marks - usual) / n,
            usual / k,
            counts[124] / k,
            counts[10] / k,
            len(sizes) / k,
            sizes.max() / k,
            (hashes[1:] == hashes[:-1]).sum() / k,
            len(np.unique(pairs)) / max(1, len(pairs)),
            odd_end.mean(),
            (lengths == 1).mean(),
        ]
    )


def _statistics_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [statistics(data) for data in texts.text_bytes(batch.column("text"))]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([r.tolist() for r in rows], pa.list_(pa.float64()))], ["doc_id", "stats"]
        )


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 16))


@dataclass(frozen=True)
class QualityModel:
    """Scaling, kernel features, weights and calibration curve; a few kilobytes in all."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    curve: tuple[np.ndarray, np.ndarray] = (np.array([0.0]), np.array([0.5]))

    def features(self, stats: np.ndarray) -> np.ndarray:
        draw = np.random.default_rng(7)
        d = stats.shape[1]
        directions = draw.normal(0, 1 / np.sqrt(d), (d, FEATURES))
        phases = draw.uniform(0, 2 * np.pi, FEATURES)
        z = np.clip((stats - self.mean) / self.scale, -6, 6)
        return np.hstack([np.cos(z @ directions + phases) * np.sqrt(2 / FEATURES), z, np.ones((len(z), 1))])

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.weights

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(stats), *self.curve)


def _sums(rows: DataFrame, part) -> np.ndarray:
    """Sum over all rows of the matrices that ``part(stats, labels)`` gives for a batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                x = part(_matrix(batch.column("stats")), batch.column("label").to_numpy(zero_copy_only=False))
                total = x if total is None else total + x
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

    found = rows.select("stats", "label").coalesce(SUM_TASKS).mapInArrow(run, "sums binary").collect()
    return sum((np.frombuffer(r["sums"]) for r in found), np.zeros(1))


def fit_quality(stats: DataFrame, labels: DataFrame, label: str = "quality") -> QualityModel:
    """Fits the model on the ``doc_id, stats`` rows whose document has a label and is not held out."""
    known = training_labels(labels, label)
    share = TRAINING_ROWS / max(1, known.count())
    if share < 1:
        known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = stored(stats.join(known, "doc_id").select("stats", "label"), "quality-training")
    moments = _sums(rows, lambda x, _: np.vstack([np.ones(x.shape[1]), x.sum(0), (x * x).sum(0)]))
    if len(moments) == 1:
        return QualityModel(np.zeros(16), np.ones(16), np.zeros(FEATURES + 17))
    count, total, squares = moments.reshape(3, -1)
    n = rows.count()
    mean = total / n
    scale = np.sqrt(np.maximum(squares / n - mean**2, 1e-6))
    start = QualityModel(mean, scale, np.zeros(0))

    def normal(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        z = start.features(x)
        return z.T @ np.column_stack([z, y])

    system = _sums(rows, normal).reshape(FEATURES + 17, -1)
    weights = np.linalg.solve(system[:, :-1] + RIDGE * n * np.eye(len(system)) / 100, system[:, -1])
    model = QualityModel(mean, scale, weights)

    def raw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array(model.raw(_matrix(batch.column("stats")))), batch.column("label")], ["raw", "label"]
            )

    return QualityModel(mean, scale, weights, isotonic(rows.mapInArrow(raw, "raw double, label double")))


def document_statistics(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``stats`` of every row; the only pass over the texts, kept as a table."""
    bound_batches(documents.sparkSession)
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return stored(docs.mapInArrow(_statistics_batches, "doc_id long, stats array<double>"), "text-statistics")


def quality_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``documents``.

    ``score`` (0 to 1) is higher the likelier the text has quality label 1; ``predicted`` is
    1 from a half on. Only the text is an input of a score. Null and blank texts share the
    score of a text without words. Without usable labels every score is a half.
    """
    stats = document_statistics(documents)
    model = fit_quality(stats, labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(model.score(_matrix(batch.column("stats"))))], ["doc_id", "score"]
            )

    return stats.mapInArrow(run, "doc_id long, score double").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def keep_good(documents: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The rows of ``documents``, with all their columns, whose text scores ``least`` or more."""
    model = fit_quality(document_statistics(documents), labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [statistics(data) for data in texts.text_bytes(batch.column("text"))]
            if rows:
                yield batch.filter(pa.array(model.score(np.array(rows)) >= least))

    return documents.mapInArrow(run, documents.schema)
