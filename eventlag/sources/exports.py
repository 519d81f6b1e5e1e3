"""Outbreak CSV exports given as lines: parse by header, keep food outbreaks.

Each file's first line is its header; columns are found by their export header name,
so files may order columns differently or add columns. Lines are parsed with Spark's
CSV parser (``from_csv``): commas inside double quotes, doubled quotes and edge spaces
are handled the CSV way, and nothing is re-typed. The per-file header positions are a
small table (one row per file) joined back to the data lines on the file name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlag.functions import missing_to_null
from eventlag.schemas import OUTBREAK_HEADERS

BOM = "\ufeff"  # byte-order mark
CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


def _fields(line: Column, width: int) -> Column:
    """The CSV fields of one line as an array of ``width`` texts (missing ones NULL)."""
    schema = ", ".join(f"c{i} STRING" for i in range(width))
    parsed = F.from_csv(line, schema, CSV_OPTIONS)
    return F.array(*[parsed[f"c{i}"] for i in range(width)])


def header_width(lines: DataFrame) -> int:
    """Upper bound on the number of fields of any header line (a one-row aggregate)."""
    row = lines.where(F.col("line_no") == 1).agg(F.max(F.size(F.split("line", ","))).alias("w")).first()
    return max(int(row["w"] or 1), len(OUTBREAK_HEADERS))


def headers(lines: DataFrame, width: int) -> DataFrame:
    """One row per file: ``file_name, has_bom, slots, names``.

    ``slots`` holds the header fields by position (padded with NULLs to ``width``), so
    positions line up with the data fields; ``names`` is the non-empty names in order.
    """
    first = lines.where(F.col("line_no") == 1)
    text = F.regexp_replace(F.col("line"), f"^{BOM}", "")
    slots = _fields(text, width)
    return first.select(
        "file_name",
        F.col("line").startswith(BOM).alias("has_bom"),
        slots.alias("slots"),
        F.filter(slots, lambda x: x.isNotNull()).alias("names"),
    )


def parse_exports(lines: DataFrame, width: int | None = None) -> DataFrame:
    """All data lines: ``file_name, line_no`` and the 17 raw fields, missing values NULL.

    A field that is empty or one of the missing-value tokens becomes NULL; other text
    is kept verbatim, spaces included. A header absent from a file gives NULL; extra
    columns are dropped.
    """
    if width is None:
        width = header_width(lines)
    heads = headers(lines, width).select(
        "file_name",
        *[F.array_position("slots", h).cast("int").alias(f"__p{i}") for i, h in enumerate(OUTBREAK_HEADERS)],
    )
    data = lines.where(F.col("line_no") > 1).select(
        "file_name", "line_no", _fields(F.col("line"), width).alias("__f")
    )
    joined = data.join(heads, "file_name")
    values = []
    for i, name in enumerate(OUTBREAK_HEADERS.values()):
        pos = F.col(f"__p{i}")
        raw = F.when(pos > 0, F.try_element_at(F.col("__f"), pos))
        values.append(missing_to_null(raw).alias(name))
    return joined.select("file_name", F.col("line_no").cast("long").alias("line_no"), *values)


def food_outbreak_lines(lines: DataFrame, width: int | None = None) -> DataFrame:
    """Data lines whose Primary Mode is exactly ``Food``, repeated lines included."""
    return parse_exports(lines, width).where(F.col("primary_mode") == "Food")


def export_file_report(lines: DataFrame, width: int | None = None) -> DataFrame:
    """Per file: byte-order mark, missing and extra header names, whether the header is
    exactly the standard one, and counts of data, food and repeated lines."""
    if width is None:
        width = header_width(lines)
    standard = list(OUTBREAK_HEADERS)
    std = F.array(*[F.lit(h) for h in standard])
    heads = headers(lines, width).select(
        "file_name",
        "has_bom",
        F.filter(std, lambda h: ~F.array_contains(F.col("names"), h)).alias("missing_columns"),
        F.filter(F.col("names"), lambda h: ~F.array_contains(std, h)).alias("extra_columns"),
        (F.col("names") == std).alias("standard_order"),
    )
    parsed = parse_exports(lines, width)
    data = lines.where(F.col("line_no") > 1)
    prev = data.select(
        "file_name", (F.col("line_no") + 1).alias("line_no"), F.col("line").alias("__prev")
    ).where(F.col("line_no") > 2)
    repeats = (
        data.join(prev, ["file_name", "line_no"])
        .where(F.col("line") == F.col("__prev"))
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("repeated_lines"))
    )
    counts = parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count_if(F.col("primary_mode") == "Food").alias("food_lines"),
    )
    return (
        heads.join(counts, "file_name", "left")
        .join(repeats, "file_name", "left")
        .select(
            "file_name",
            "has_bom",
            "missing_columns",
            "extra_columns",
            "standard_order",
            F.coalesce(F.col("data_lines"), F.lit(0)).cast("long").alias("data_lines"),
            F.coalesce(F.col("food_lines"), F.lit(0)).cast("long").alias("food_lines"),
            F.coalesce(F.col("repeated_lines"), F.lit(0)).cast("long").alias("repeated_lines"),
        )
    )
