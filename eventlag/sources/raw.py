"""Raw tables: every field as text plus a load timestamp, replaced on each load."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlag.functions import missing_to_null
from eventlag.schemas import OUTBREAK_HEADERS, OUTBREAK_FIELDS, RECALL_FIELDS
from eventlag.sources import versioned

DEFAULT_RUN_TS = "2026-08-03 12:00:00"


def timestamp_literal(utc_text: str) -> Column:
    """A timestamp for ``yyyy-MM-dd HH:mm:ss`` read as UTC, whatever the session zone."""
    moment = dt.datetime.fromisoformat(utc_text).replace(tzinfo=dt.timezone.utc)
    micros = int(moment.timestamp()) * 1_000_000 + moment.microsecond
    return F.timestamp_micros(F.lit(micros))


def conform(df: DataFrame, fields: list[str]) -> DataFrame:
    """Pick ``fields`` by name as text; an absent field is NULL, extra ones are dropped."""
    present = set(df.columns)
    return df.select(
        *[
            (F.col(f"`{f}`").cast("string") if f in present else F.lit(None).cast("string")).alias(f)
            for f in fields
        ]
    )


def raw_recalls(snapshot: DataFrame, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """The 22 recall fields exactly as landed, then ``ingested_at`` = ``run_ts``."""
    return conform(snapshot, RECALL_FIELDS).withColumn("ingested_at", timestamp_literal(run_ts))


def raw_outbreaks(snapshot: DataFrame, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """The 17 outbreak fields by export header or raw name, missing values NULL, other
    text unchanged, then ``ingested_at`` = ``run_ts``."""
    by_header = {h: n for h, n in OUTBREAK_HEADERS.items() if h in snapshot.columns}
    renamed = snapshot.select(
        *[F.col(f"`{c}`").alias(by_header.get(c, c)) for c in snapshot.columns]
    )
    picked = conform(renamed, OUTBREAK_FIELDS)
    return picked.select(
        *[missing_to_null(F.col(f)).alias(f) for f in OUTBREAK_FIELDS]
    ).withColumn("ingested_at", timestamp_literal(run_ts))


def replace_table(rows: DataFrame, path: str, allow_empty: bool = False) -> int:
    """Make the Parquet table at ``path`` hold exactly ``rows``, creating it if absent.

    The rows become the table's new current version; nothing is appended to the old
    one. An empty input raises ``EmptySnapshotError`` and keeps the old rows current.
    Returns the rows written.
    """
    _, n = versioned.write_counted(rows, path, allow_empty=allow_empty)
    return n


def read_raw(spark, path: str) -> DataFrame:
    """The current rows of a raw table written by ``replace_table``."""
    return versioned.read_parquet(spark, path)
