"""Raw recall rows and distinct recall numbers per weekly arrival window and class.

Windows are 7 days long and tumble from a fixed start. Two streaming aggregations
share the source: rows per (window, classification), and distinct recall numbers via a
de-duplicated stream counted per group. Both emit the whole, small table of groups at
every micro-batch as a new version of their output, so a replayed batch writes the
same answer again and readers take the newest. No row is dropped as late.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlag.sources import versioned
from eventlag.sources.raw import timestamp_literal
from eventlag.streaming.common import raw_recall_stream, with_trigger

WINDOW_ORIGIN = "2026-01-05 00:00:00"
WEEK_MICROS = 7 * 86_400_000_000


def window_start(ts: Column, origin: str = WINDOW_ORIGIN) -> Column:
    """Start of the 7-day window (counted from ``origin``, UTC) holding ``ts``."""
    base = F.unix_micros(timestamp_literal(origin))
    offset = F.unix_micros(ts) - base
    return F.timestamp_micros(base + F.floor(offset / WEEK_MICROS).cast("long") * WEEK_MICROS)


def _new_version(path: str):
    def write(batch: DataFrame, _batch_id: int) -> None:
        versioned.write_parquet(batch, path)

    return write


def start(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    available_now: bool = True,
    files_per_batch: int = 1,
) -> list[StreamingQuery]:
    keyed = raw_recall_stream(spark, source, files_per_batch).select(
        window_start(F.col("ingested_at")).alias("window_start"), "classification", "recall_number"
    )
    rows = keyed.groupBy("window_start", "classification").agg(F.count(F.lit(1)).alias("rows"))
    numbers = (
        keyed.where(F.col("recall_number").isNotNull())
        .dropDuplicates(["window_start", "classification", "recall_number"])
        .groupBy("window_start", "classification")
        .agg(F.count(F.lit(1)).alias("recall_numbers"))
    )
    queries = []
    for name, df in (("rows", rows), ("numbers", numbers)):
        writer = (
            df.writeStream.outputMode("complete")
            .foreachBatch(_new_version(f"{out}/{name}"))
            .option("checkpointLocation", f"{checkpoint}/{name}")
        )
        queries.append(with_trigger(writer, available_now).start())
    return queries


def result(spark: SparkSession, out: str) -> DataFrame:
    rows = versioned.read_parquet(spark, f"{out}/rows").alias("r")
    numbers = versioned.read_parquet(spark, f"{out}/numbers").alias("n")
    cond = (F.col("r.window_start") == F.col("n.window_start")) & F.col("r.classification").eqNullSafe(
        F.col("n.classification")
    )
    return rows.join(numbers, cond, "left").select(
        F.col("r.window_start").alias("window_start"),
        F.col("r.classification").alias("classification"),
        F.col("r.rows").cast("long").alias("rows"),
        F.coalesce(F.col("n.recall_numbers"), F.lit(0)).cast("long").alias("recall_numbers"),
    )
