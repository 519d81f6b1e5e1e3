"""Incremental staging of raw recall loads into a persistent staged table.

The staged table is a folder of run folders, ``load_hi=<micros>``, each holding the
staged rows of the raw rows whose load time is above the previous run's bound and at
most its own. The greatest completed bound is the watermark, read from the folder names,
so it needs no separate bookkeeping that could disagree with the data. A run that stops
half-way left no complete version in its folder; rerunning it writes a new version of
the same bound and readers take one complete version per bound, so rows are neither
lost nor repeated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlag.operators.staging import stage_recalls
from eventlag.sources import versioned
from eventlag.schemas import STG_RECALL_COLUMNS

PREFIX = "load_hi="


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def completed_runs(spark: SparkSession, table_path: str) -> dict[int, str]:
    """Bound -> current complete version folder of every run that finished."""
    root, fs = _hadoop_fs(spark, table_path)
    if not fs.exists(root):
        return {}
    runs = {}
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        bound = name[len(PREFIX):]
        if name.startswith(PREFIX) and bound.isdigit():
            current = versioned.latest(spark, status.getPath().toString())
            if current is not None:
                runs[int(bound)] = current
    return runs


def watermark(spark: SparkSession, table_path: str) -> int | None:
    """Greatest load bound (epoch microseconds) of a completed run, or None."""
    runs = completed_runs(spark, table_path)
    return max(runs) if runs else None


def stage_next_load(raw: DataFrame, table_path: str, whole: bool = False) -> int | None:
    """Stage the next load above the watermark (or all of them when ``whole``) and
    append it to the staged table. Returns the new bound, or None when nothing is new."""
    spark = raw.sparkSession
    mark = watermark(spark, table_path)
    # Plain timestamp comparisons reach the Parquet scan, so a run skips the loads before it.
    loaded = F.col("ingested_at")
    newer = raw if mark is None else raw.where(loaded > F.timestamp_micros(F.lit(mark)))
    bound = newer.agg(F.unix_micros(F.max(loaded) if whole else F.min(loaded)).alias("b")).first()["b"]
    if bound is None:
        return None
    batch = newer.where(loaded <= F.timestamp_micros(F.lit(bound)))
    versioned.write_parquet(stage_recalls(batch), f"{table_path.rstrip('/')}/{PREFIX}{bound}")
    return int(bound)


def stage_all_loads(raw: DataFrame, table_path: str) -> int:
    """Run load by load until no raw row is newer than the watermark; returns runs made."""
    runs = 0
    while stage_next_load(raw, table_path) is not None:
        runs += 1
    return runs


def read_staged(spark: SparkSession, table_path: str) -> DataFrame:
    """The staged table: the rows of every completed run (a stopped run is not read)."""
    runs = completed_runs(spark, table_path)
    folders = [runs[b] for b in sorted(runs)]
    if not folders:
        raise FileNotFoundError(f"no completed staging run under {table_path}")
    return spark.read.parquet(*folders).select(*STG_RECALL_COLUMNS)


def bound_time(bound: int) -> dt.datetime:
    """A run bound as a UTC time."""
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=bound)
