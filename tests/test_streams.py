"""Streaming jobs equal their batch counterparts, also when they are stopped half-way."""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from eventlag.operators.keywords import load_dictionary
from eventlag.operators.staging import stage_outbreaks
from eventlag.plans import ingest, jobs
from eventlag.schemas import RECALL_FIELDS
from eventlag.sources.tables import  RECALL_RAW, read_table
from eventlag.streaming import api_ingest
from eventlag.streaming.recall_counts import window_start


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _versions(spark, folder):
    raw = read_table(spark, folder, RECALL_RAW)
    return raw.groupBy(*RECALL_FIELDS).agg(F.min("ingested_at").alias("ingested_at"))


def _counts(spark, folder):
    raw = read_table(spark, folder, RECALL_RAW)
    return raw.groupBy(window_start(F.col("ingested_at")).alias("window_start"), "classification").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("recall_number").alias("recall_numbers")
    )


def test_stopped_fetch_goes_on_at_its_next_record(spark):
    # Made-up pages of three records; the last one fills up between the runs.
    root, folder = tempfile.mkdtemp(prefix="stream-"), tempfile.mkdtemp(prefix="pages-")

    def serve(count):
        for skip in range(0, count + 3, 3):
            with open(os.path.join(folder, f"{skip}.json"), "w", encoding="utf-8") as out:
                json.dump({"results": [{"recall_number": f"F-{i}"} for i in range(skip, min(skip + 3, count))]}, out)

    for count in (0, 7, 7, 8, 20, 40):
        serve(count)
        api_ingest.start(spark, f"{root}/out", f"{root}/checkpoint", pages_dir=folder, page_size="3", cap="30", pages_per_partition="2").awaitTermination()
        if count:
            got = [(r.query_skip + r.record_index, r.recall_number) for r in api_ingest.result(spark, f"{root}/out").collect()]
            assert sorted(got) == [(i, f"F-{i}") for i in range(min(count, 30))]
