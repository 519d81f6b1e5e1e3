"""Append the records of the live recall API as they appear.

The source keeps its own offsets, the number of records taken so far. A fetch that was stopped
goes on at the record where it left off, without loss or repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from eventlag.schemas import RECALL_FIELDS
from eventlag.sources.api import stream_recall_api
from eventlag.streaming.common import with_trigger


def start(spark: SparkSession, out: str, checkpoint: str, available_now: bool = True, **options: str) -> StreamingQuery:
    """``options`` are those of the ``recall_api`` source, such as ``url``."""
    writer = (
        stream_recall_api(spark, **options)
        .writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return with_trigger(writer, available_now).start()


def result(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out).select("query_skip", "record_index", *RECALL_FIELDS)
