"""Audits of the weekly raw loads and of recall lifecycles.

Single values such as the first load time or the latest load date are computed with a
one-row aggregate and used as literals; they are one number, not data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlag.functions import exact_median, parse_compact_date, rounded_ratio, utc_date
from eventlag.schemas import RECALL_FIELDS
from eventlag.operators.ordering import sorted_summary


def load_volume(tables: dict[str, DataFrame], key: dict[str, str | None]) -> DataFrame:
    """Per source table and load time: rows, exact repeats and (for keyed tables) keys
    seen for the first time in that load."""
    parts = []
    for source, df in tables.items():
        cols = [c for c in df.columns]
        per_row = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"))
        volume = per_row.groupBy("ingested_at").agg(
            F.sum("__n").alias("row_count"), F.count(F.lit(1)).alias("__distinct")
        )
        k = key.get(source)
        if k:
            first = df.where(F.col(k).isNotNull()).groupBy(k).agg(F.min("ingested_at").alias("ingested_at"))
            new = first.groupBy("ingested_at").agg(F.count(F.lit(1)).alias("new_keys"))
            volume = volume.join(new, "ingested_at", "left").withColumn(
                "new_keys", F.coalesce(F.col("new_keys"), F.lit(0)).cast("long")
            )
        else:
            volume = volume.withColumn("new_keys", F.lit(None).cast("long"))
        parts.append(
            volume.select(
                F.lit(source).alias("source"),
                "ingested_at",
                F.col("row_count").cast("long"),
                (F.col("row_count") - F.col("__distinct")).cast("long").alias("exact_repeats"),
                "new_keys",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def late_arrivals(raw: DataFrame, threshold_days: int = 60) -> DataFrame:
    """Recalls first loaded more than ``threshold_days`` after initiation, leaving out
    those of the first (historical) load."""
    first_load = raw.agg(F.min("ingested_at")).first()[0]
    per = raw.where(F.col("recall_number").isNotNull()).groupBy("recall_number").agg(
        F.min("ingested_at").alias("first_ingested_at"),
        F.min(parse_compact_date("recall_initiation_date")).alias("recall_initiation_date"),
    )
    late = F.datediff(utc_date(F.col("first_ingested_at")), F.col("recall_initiation_date"))
    return (
        per.where(F.col("recall_initiation_date").isNotNull() & (F.col("first_ingested_at") != F.lit(first_load)))
        .withColumn("days_late", late.cast("int"))
        .where(F.col("days_late") > threshold_days)
        .select("recall_number", "recall_initiation_date", "first_ingested_at", "days_late")
    )


def stale_ongoing(current: DataFrame, raw: DataFrame, min_days: int = 730) -> DataFrame:
    """Current recalls still ``Ongoing`` more than ``min_days`` after initiation, as of the
    UTC date of the latest load."""
    as_of = raw.agg(utc_date(F.max("ingested_at"))).first()[0]
    init = parse_compact_date("recall_initiation_date")
    days = F.datediff(F.lit(as_of), init)
    return (
        current.where((F.col("status") == "Ongoing") & init.isNotNull())
        .select("recall_number", "recalling_firm", init.alias("recall_initiation_date"), days.cast("int").alias("days_open"))
        .where(F.col("days_open") > min_days)
    )


def termination_time(current: DataFrame) -> DataFrame:
    """Days terminated food recalls stayed open, per classification."""
    init = parse_compact_date("recall_initiation_date")
    term = parse_compact_date("termination_date")
    done = current.where(
        (F.col("product_type") == "Food") & (F.col("status") == "Terminated") & init.isNotNull() & term.isNotNull()
    ).withColumn("__days", F.datediff(term, init))
    return done.groupBy("classification").agg(
        F.count(F.lit(1)).alias("recalls"),
        rounded_ratio(F.sum("__days"), F.count("__days")).alias("avg_days_open"),
        exact_median("__days").alias("median_days_open"),
    )


def classification_delay(current: DataFrame) -> DataFrame:
    """Days from initiation to centre classification of food recalls, per initiation year."""
    init = parse_compact_date("recall_initiation_date")
    classified = parse_compact_date("center_classification_date")
    rows = current.where((F.col("product_type") == "Food") & init.isNotNull() & classified.isNotNull()).select(
        F.year(init).alias("recall_year"), F.datediff(classified, init).alias("__delay")
    )
    return rows.groupBy("recall_year").agg(
        F.count(F.lit(1)).alias("recalls"),
        exact_median("__delay").alias("median_delay_days"),
        (F.count_if(F.col("__delay").between(0, 30)) / F.count(F.lit(1))).alias("share_within_30"),
    ).transform(lambda df: sorted_summary(df, "recall_year"))


__all__ = [
    "RECALL_FIELDS",
    "classification_delay",
    "late_arrivals",
    "load_volume",
    "stale_ongoing",
    "termination_time",
]
