"""The offset-paged recall API as a Spark data source, fetched on the executors.

The driver fetches the first page to learn the reported total, then plans one input
partition per range of offsets (up to the offset cap); executors fetch their pages in
parallel. A page that still fails after retries fails the job rather than landing a
partial list. An empty page ends the walk: pages after the first empty one are dropped
by ``read_recall_api``, as a sequential walk would never have asked for them.

The fetcher is chosen by options: ``url`` (HTTP GET ``<url>?limit=<n>&skip=<offset>``) or
``pages_dir`` (one file per offset, ``<dir>/<offset>.json``, holding the reply body).
"""

from __future__ import annotations

import json
import os
import time
import urllib.error
import urllib.request
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from eventlag.schemas import PAGE_SIZE, RECALL_FIELDS, SKIP_CAP

SCHEMA = "query_skip bigint, record_index int, " + ", ".join(f"{f} string" for f in RECALL_FIELDS)


class ReplyError(RuntimeError):
    """A page could not be fetched after the allowed retries."""


def fetch_page(options: dict, skip: int) -> str | None:
    """The reply body at ``skip``, retrying transient failures; None when the API says
    there is no such page (404) or the page file is absent."""
    page_size = int(options.get("page_size", PAGE_SIZE))
    retries = int(options.get("retries", 3))
    if "pages_dir" in options:
        path = os.path.join(options["pages_dir"], f"{skip}.json")
        if not os.path.exists(path):
            return None
        with open(path, encoding="utf-8") as fh:
            return fh.read()
    url = f"{options['url']}?limit={page_size}&skip={skip}"
    for attempt in range(retries + 1):
        try:
            with urllib.request.urlopen(url, timeout=float(options.get("timeout", 30))) as reply:
                return reply.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            if err.code == 404:
                return None
            if attempt == retries:
                raise ReplyError(f"{url}: HTTP {err.code}") from err
        except OSError as err:
            if attempt == retries:
                raise ReplyError(f"{url}: {err}") from err
        time.sleep(min(30.0, 2.0**attempt))
    return None


class OffsetRange(InputPartition):
    def __init__(self, start: int, stop: int):
        self.start = start
        self.stop = stop


class RecallApiReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = dict(options)
        self.page_size = int(self.options.get("page_size", PAGE_SIZE))
        self.cap = int(self.options.get("cap", SKIP_CAP))
        self.pages_per_partition = int(self.options.get("pages_per_partition", 10))

    def partitions(self) -> list[OffsetRange]:
        # The walk ends at the first empty page, whatever total the API reports; a range past
        # the end costs one request.
        step = self.page_size * self.pages_per_partition
        return [OffsetRange(s, min(s + step, self.cap)) for s in range(0, self.cap, step)]

    def read(self, partition: OffsetRange) -> Iterator[tuple]:
        for skip in range(partition.start, partition.stop, self.page_size):
            body = fetch_page(self.options, skip)
            results = (json.loads(body).get("results") if body else None) or []
            if not results:
                # Marks the end of the walk; records at later offsets are dropped.
                yield (skip, -1, *([None] * len(RECALL_FIELDS)))
                return
            for i, rec in enumerate(results):
                rec = rec or {}
                yield (skip, i, *[_text(rec.get(f)) for f in RECALL_FIELDS])


def _text(value) -> str | None:
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value)


def page_results(options: dict, skip: int) -> list:
    """The records of the page at ``skip``; none if there is no such page."""
    body = fetch_page(options, skip)
    return (json.loads(body).get("results") if body else None) or []


class RecallApiStream(DataSourceStreamReader):
    """New records of the API; an offset is the number of records before it.

    The list only grows at its end, so the records that are there now are found with a search
    for its last page. Executors fetch the pages between two offsets in parallel.
    """

    def __init__(self, options: dict):
        self.options = dict(options)
        self.page_size = int(self.options.get("page_size", PAGE_SIZE))
        self.pages = int(self.options.get("cap", SKIP_CAP)) // self.page_size
        self.pages_per_partition = int(self.options.get("pages_per_partition", 10))

    def initialOffset(self) -> dict:
        return {"records": 0}

    def latestOffset(self) -> dict:
        low, high = 0, 1  # pages known to be filled, and a bound to try
        while high < self.pages and page_results(self.options, (high - 1) * self.page_size):
            low, high = high, high * 2
        high = min(high, self.pages)
        while low < high:
            middle = (low + high + 1) // 2
            if page_results(self.options, (middle - 1) * self.page_size):
                low = middle
            else:
                high = middle - 1
        last = len(page_results(self.options, (low - 1) * self.page_size)) if low else 0
        return {"records": max(0, low - 1) * self.page_size + last}

    def partitions(self, start: dict, end: dict) -> list[OffsetRange]:
        step = self.page_size * self.pages_per_partition
        first, last = start["records"], end["records"]
        cuts = [first, *range((first // step + 1) * step, last, step), last]
        return [OffsetRange(a, b) for a, b in zip(cuts, cuts[1:]) if a < b]

    def read(self, partition: OffsetRange) -> Iterator[tuple]:
        for skip in range(partition.start // self.page_size * self.page_size, partition.stop, self.page_size):
            results = page_results(self.options, skip)
            wanted = range(max(partition.start - skip, 0), min(partition.stop - skip, self.page_size))
            if len(results) < wanted.stop:
                raise ReplyError(f"the page at {skip} has {len(results)} records, {wanted.stop} expected")
            for i in wanted:
                rec = results[i] or {}
                yield (skip, i, *[_text(rec.get(f)) for f in RECALL_FIELDS])


class RecallApiSource(DataSource):
    """``spark.read`` or ``spark.readStream``, then ``.format("recall_api").option("url", ...).load()``."""

    @classmethod
    def name(cls) -> str:
        return "recall_api"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> RecallApiReader:
        return RecallApiReader(self.options)

    def streamReader(self, schema) -> RecallApiStream:
        return RecallApiStream(self.options)


def stream_recall_api(spark: SparkSession, **options: str) -> DataFrame:
    """The API's records as a stream: ``query_skip, record_index`` and 22 fields."""
    spark.dataSource.register(RecallApiSource)
    return spark.readStream.format("recall_api").options(**options).load()


def read_recall_api(spark: SparkSession, **options: str) -> DataFrame:
    """All records of one walk of the API: ``query_skip, record_index`` and 22 fields."""
    spark.dataSource.register(RecallApiSource)
    rows = spark.read.format("recall_api").options(**options).load()
    # One walk holds at most cap / page size pages, so this window over the whole walk
    # is bounded (26,000 records by default) whatever the API holds.
    walk = Window.partitionBy(F.lit(1))
    end = F.min(F.when(F.col("record_index") < 0, F.col("query_skip"))).over(walk)
    return (
        rows.withColumn("__end", end)
        .where((F.col("record_index") >= 0) & (F.col("__end").isNull() | (F.col("query_skip") < F.col("__end"))))
        .drop("__end")
    )
