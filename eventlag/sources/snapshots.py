"""Dated snapshots: one folder per source, entity and day, replaced on a rerun.

The layout is ``<root>/<source>/<entity>/YYYY/MM/DD/``. A rerun writes a new version of
that day only (see ``eventlag.sources.versioned``), so other days stay untouched, and a
reader opens exactly one day's current version.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlag.plans.workspace import run_folder
from eventlag.sources import versioned

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# A quoted field can hold line breaks, so files are read as a whole, not line by line.
CSV_READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}
#: Lines of a CSV file whose quotes are counted together.
LINES_TOGETHER = 1 << 16


EmptySnapshotError = versioned.EmptyWriteError


def day_folder(root: str, source: str, entity: str, run_date: str) -> str:
    day = dt.date.fromisoformat(run_date)
    return f"{root.rstrip('/')}/{source}/{entity}/{day:%Y}/{day:%m}/{day:%d}"


def land_json(records: DataFrame, folder: str, allow_empty: bool = False) -> int:
    """Write ``records`` as JSON Lines as the new version of ``folder``; returns the count.

    An empty input raises ``EmptySnapshotError`` and the day keeps its current version.
    """
    _, n = versioned.write_counted(records, folder, "json", allow_empty=allow_empty)
    return n


def land_csv(rows: DataFrame, folder: str, allow_empty: bool = False) -> int:
    """Write ``rows`` as CSV with a header as the new version of ``folder``; returns the
    count. Quotes are doubled and edge spaces kept, so the file reads back to the same
    texts. An empty input is refused as for JSON."""
    _, n = versioned.write_counted(rows, folder, "csv", CSV_WRITE_OPTIONS, allow_empty=allow_empty)
    return n


def read_json_snapshot(
    spark: SparkSession, folder: str, schema: T.StructType, layout: str = "lines"
) -> DataFrame:
    """One day's JSON snapshot with an explicit schema (fields picked by name).

    ``layout`` is ``"lines"`` (one record per line, as this package lands them) or
    ``"array"`` (each file one JSON array of records, possibly indented). The layout is
    an argument, not a guess: reading an array file line by line yields empty rows, and
    reading JSON Lines as one document keeps only the first record.
    """
    if layout not in ("lines", "array"):
        raise ValueError(f"unknown JSON layout {layout!r}")
    reader = spark.read.schema(schema)
    # Arrays come from elsewhere, in plain folders; what this package lands has versions.
    current = versioned.require_latest(spark, folder) if layout == "lines" else folder
    if layout == "array":
        reader = reader.option("multiLine", "true")
    return reader.json(current)


def read_csv_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """One day's current CSV snapshot, every column a string, columns named by the header."""
    return spark.read.options(**CSV_READ_OPTIONS).csv(versioned.require_latest(spark, folder))


def read_csv_records(spark: SparkSession, path: str, lines_together: int = LINES_TOGETHER) -> DataFrame:
    """All records of CSV files, header lines included, with the columns of the first header.

    Quoted fields may hold line breaks, so Spark reads such a file in one task. Here many tasks
    share it: a line starts a record if an even number of quotes comes before it in its file.
    Quotes must stand in quoted fields only, doubled, as the format has it.
    """
    names = spark.read.options(**CSV_READ_OPTIONS).csv(path).columns
    # Lines keep their ends; a lone carriage return ends one too.
    ended = F.split(F.concat("value", F.lit("\n")), r"(?<=\r)(?!\n)")
    lines = (
        spark.read.text(path, lineSep="\n")
        .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.explode(ended).alias("text"))
        .withColumn("line", F.monotonically_increasing_id())
        .withColumn("part", F.expr(f"line div {lines_together}"))
        .withColumn("quotes", F.length("text") - F.length(F.replace("text", F.lit('"'), F.lit(""))))
    )
    # Lines of a part after an even and an odd number of its quotes: either may start the records.
    part = ["file", "block", "part"]
    in_part = Window.partitionBy(*part).orderBy("line")
    odd = (F.sum("quotes").over(in_part) - F.col("quotes")) % 2
    counted = lines.withColumn("odd", odd).withColumn("odds", F.sum("odd").over(in_part)).withColumn("evens", F.row_number().over(in_part) - F.col("odds"))
    # Counted and joined below: both must see the same numbers of lines.
    folder = run_folder(spark, "csv-lines")
    versioned.write_parquet(counted, folder)
    counted = versioned.read_parquet(spark, folder)

    earlier = Window.partitionBy("file").orderBy("block", "part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        counted.groupBy(*part)
        .agg(F.sum("quotes").alias("quotes"), F.max("odds").alias("odds"), F.max("evens").alias("evens"))
        .withColumn("open", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2 == 1)
        .withColumn("before", F.coalesce(F.sum(F.when(F.col("open"), F.col("odds")).otherwise(F.col("evens"))).over(earlier), F.lit(0)))
        .select(*part, "open", "before")
    )
    record = F.col("before") + F.when(F.col("open"), F.col("odds")).otherwise(F.col("evens"))
    records = (
        counted.join(F.broadcast(parts), part)
        .groupBy("file", record.alias("record"))
        .agg(F.array_sort(F.collect_list(F.struct("block", "line", "text"))).alias("lines"))
        .select(F.regexp_replace(F.array_join("lines.text", ""), r"(\r\n|\r|\n)\z", "").alias("record"))
    )
    options = {k: v for k, v in CSV_READ_OPTIONS.items() if k != "header"}
    fields = F.from_csv("record", ", ".join(f"c{i} STRING" for i in range(len(names))), options)
    return records.select(fields.alias("fields")).select(*[F.col(f"fields.c{i}").alias(name) for i, name in enumerate(names)])
