"""Versioned folders: replace a table or snapshot without deleting what is there.

Each write goes to a new folder ``<path>/v=<millis>-<id>``; a version is complete once
Spark has written its ``_SUCCESS`` marker, and readers take the newest complete one. A
replacement is therefore all-or-nothing for readers, a refused or failed write leaves
the previous version current, and nothing an earlier run wrote is ever deleted. Old
versions stay until a retention job outside these jobs removes them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

PREFIX = "v="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def new_version(path: str) -> str:
    """A fresh version folder under ``path``; names sort in write order."""
    return f"{path.rstrip('/')}/{PREFIX}{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def is_complete(spark: SparkSession, folder: str) -> bool:
    p, fs = _fs(spark, folder)
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")
    return bool(fs.exists(marker))


def versions(spark: SparkSession, path: str) -> list[str]:
    """Complete versions under ``path``, oldest first."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    found = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(PREFIX) and is_complete(spark, status.getPath().toString()):
            found.append((name, status.getPath().toString()))
    return [full for _, full in sorted(found)]


def latest(spark: SparkSession, path: str) -> str | None:
    """The newest complete version under ``path``, or None."""
    found = versions(spark, path)
    return found[-1] if found else None


def require_latest(spark: SparkSession, path: str) -> str:
    found = latest(spark, path)
    if found is None:
        raise FileNotFoundError(f"no complete version under {path}")
    return found


def write_parquet(df: DataFrame, path: str) -> str:
    """Write ``df`` as a new version of the Parquet table at ``path``; returns its folder."""
    folder = new_version(path)
    df.write.mode("errorifexists").parquet(folder)
    return folder


class EmptyWriteError(RuntimeError):
    """Raised when a write that must not be empty produced no rows."""


def write_counted(
    df: DataFrame, path: str, fmt: str = "parquet", options: dict | None = None, allow_empty: bool = False
) -> tuple[str, int]:
    """Write ``df`` as a new version of ``path`` and count its rows in the same pass.

    When the write holds no rows and ``allow_empty`` is false, the version this call
    just wrote is removed again and ``EmptyWriteError`` is raised, so the previous
    version stays current. Returns the version folder and the row count.
    """
    spark = df.sparkSession
    folder = new_version(path)
    seen = Observation("rows")
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").options(**(options or {})).format(
        fmt
    ).save(folder)
    rows = int(seen.get["rows"])
    if rows == 0 and not allow_empty:
        p, fs = _fs(spark, folder)
        fs.delete(p, True)
        raise EmptyWriteError(f"refusing an empty write to {path}")
    return folder, rows


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """The current version of the Parquet table at ``path``."""
    return spark.read.parquet(require_latest(spark, path))
