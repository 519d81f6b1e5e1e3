"""Ingest recorded API replies as a stream, appending the records each fetch takes.

Paging is decided per fetch with ``applyInPandasWithState``: the state holds the next
offset to take, whether the walk has stopped, and successful replies that arrived for
later offsets (at most cap / page size pages per fetch). Only the decision runs in
Python; reply bodies are parsed and exploded into records by Spark afterwards. Replies
must arrive in request order; batch boundaries and restarts do not change the result.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from eventlag.schemas import PAGE_SIZE, RECALL_FIELDS, SKIP_CAP
from eventlag.sources.pages import PAGE_SCHEMA
from eventlag.streaming.common import reply_stream, with_trigger

TAKEN_SCHEMA = "fetch_id long, query_skip long, body string"
STATE_SCHEMA = "next_skip long, stopped boolean, pending string"


def walk_fetch(page_size: int = PAGE_SIZE, cap: int = SKIP_CAP):
    """The per-fetch state function: returns taken pages as they become reachable."""

    def walk(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        fetch_id = int(key[0])
        if state.exists:
            next_skip, stopped, pending_text = state.get
            pending = {int(k): v for k, v in json.loads(pending_text).items()}
        else:
            next_skip, stopped, pending = 0, False, {}
        replies = pd.concat(list(batches), ignore_index=True).sort_values("request_id")
        for r in replies.itertuples(index=False):
            skip = int(r.query_skip)
            if stopped or r.http_status != 200 or skip < next_skip or skip >= cap or skip % page_size:
                continue
            if skip not in pending or int(r.request_id) < pending[skip][0]:
                pending[skip] = [int(r.request_id), bool(r.has_records), r.body]
        taken = []
        while not stopped:
            if next_skip >= cap:
                stopped = True
                break
            page = pending.pop(next_skip, None)
            if page is None:
                break
            if not page[1]:
                stopped = True
                break
            taken.append((fetch_id, next_skip, page[2]))
            next_skip += page_size
        if stopped:
            pending = {}
        state.update((next_skip, stopped, json.dumps({str(k): v for k, v in pending.items()})))
        yield pd.DataFrame(taken, columns=["fetch_id", "query_skip", "body"])

    return walk


def taken_page_stream(replies: DataFrame, page_size: int = PAGE_SIZE, cap: int = SKIP_CAP) -> DataFrame:
    marked = replies.select(
        "request_id",
        "fetch_id",
        "query_skip",
        "http_status",
        "body",
        F.coalesce(
            F.size(F.from_json(F.col("body"), PAGE_SCHEMA)["results"]) > 0, F.lit(False)
        ).alias("has_records"),
    )
    return marked.groupBy("fetch_id").applyInPandasWithState(
        walk_fetch(page_size, cap), TAKEN_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )


def records_of(taken: DataFrame) -> DataFrame:
    """Records of taken pages: ``fetch_id, query_skip, record_index`` and 22 fields."""
    return taken.select(
        "fetch_id",
        "query_skip",
        F.posexplode(F.from_json(F.col("body"), PAGE_SCHEMA)["results"]).alias("record_index", "rec"),
    ).select(
        "fetch_id",
        "query_skip",
        F.col("record_index").cast("int").alias("record_index"),
        *[F.col(f"rec.{f}").alias(f) for f in RECALL_FIELDS],
    )


def start(
    spark: SparkSession, source: str, out: str, checkpoint: str, available_now: bool = True, files_per_batch: int = 1
) -> StreamingQuery:
    records = records_of(taken_page_stream(reply_stream(spark, source, files_per_batch)))
    writer = (
        records.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return with_trigger(writer, available_now).start()


def result(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out).select("fetch_id", "query_skip", "record_index", *RECALL_FIELDS)
