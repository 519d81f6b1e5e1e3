"""Folds of labelled documents and isotonic calibration of scores."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: CRC-32 of its id as text, modulo 3, is 1."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def training_labels(labels: DataFrame, label: str) -> DataFrame:
    """One ``doc_id, label`` row for each labelled document that is not held out."""
    return (
        labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label).cast("double").alias("label"))
        .where(F.col("doc_id").isNotNull() & F.col("label").isNotNull() & ~held_out(F.col("doc_id")))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )


def isotonic(scored: DataFrame, steps: int = 1000) -> tuple[np.ndarray, np.ndarray]:
    """Rising curve from raw scores to the share of label 1.

    ``scored`` holds ``raw`` and ``label``. Raw scores are rounded to ``1 / steps`` and
    counted by Spark; adjacent bins that violate the order are pooled. Without rows the
    curve is flat at a half. Shares get one imagined row of each label, so they stay
    between 0 and 1.
    """
    bins = (
        scored.groupBy(F.round(F.greatest(F.lit(-10.0), F.least(F.lit(10.0), "raw")) * steps).alias("bin"))
        .agg(F.sum("label").alias("ones"), F.count(F.lit(1)).alias("rows"))
        .orderBy("bin")
        .collect()
    )
    pools: list[list[float]] = []
    for b in bins:
        pools.append([b["ones"], b["rows"], b["bin"] / steps, b["bin"] / steps])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            ones, rows, _, last = pools.pop()
            pools[-1] = [pools[-1][0] + ones, pools[-1][1] + rows, pools[-1][2], last]
    if not pools:
        return np.array([0.0]), np.array([0.5])
    at = [x for p in pools for x in (p[2], p[3])]
    share = [(p[0] + 0.5) / (p[1] + 1) for p in pools for _ in range(2)]
    return np.array(at), np.maximum.accumulate(share)
