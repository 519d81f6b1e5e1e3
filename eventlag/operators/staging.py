"""Staging: typed, filtered recall and outbreak rows (the bronze layer)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlag.functions import compact_date_sql, month_start_date, severity_sql, whole_number
from eventlag.plans.workspace import checkpoint_root
from eventlag.schemas import OUTBREAK_FIELDS, STG_OUTBREAK_COLUMNS, STG_RECALL_COLUMNS


def recall_filter(raw: DataFrame) -> DataFrame:
    """Food recalls whose initiation date is neither NULL nor empty."""
    d = F.col("recall_initiation_date")
    return raw.where((F.col("product_type") == "Food") & d.isNotNull() & (d != ""))


def stage_recalls(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed food recalls: three parsed dates, initiation year and month, severity flag.

    One row per kept raw row; repeated rows and repeated recall numbers stay. A date
    text that is not exactly ``yyyyMMdd`` or names no real day becomes NULL. ``keep``
    names further raw columns to carry along unchanged (such as ``event_id``).
    """
    # One SQL select list, built in a single call.
    day = compact_date_sql
    init = day("recall_initiation_date")
    return recall_filter(raw).selectExpr(
        "recall_number",
        "status",
        "classification",
        "product_type",
        "product_description",
        "reason_for_recall",
        "recalling_firm",
        "city",
        "state",
        "country",
        "distribution_pattern",
        "voluntary_mandated",
        f"{init} AS recall_initiation_date",
        f"{day('report_date')} AS report_date",
        f"{day('center_classification_date')} AS center_classification_date",
        f"year({init}) AS recall_year",
        f"month({init}) AS recall_month",
        f"{severity_sql('classification')} AS is_high_severity",
        "ingested_at",
        *keep,
    )


def outbreak_filter(raw: DataFrame) -> DataFrame:
    """Food outbreaks with a year and a non-empty etiology (the month is not checked)."""
    e = F.col("etiology")
    return raw.where(
        (F.col("primary_mode") == "Food") & F.col("year").isNotNull() & e.isNotNull() & (e != "")
    )


def number_rows(df: DataFrame, order: list[Column], id_col: str, partitions: int) -> DataFrame:
    """Add ``id_col`` = 1..N following ``order``, without a single-partition window.

    Rows are range-partitioned on ``order`` plus a per-row tiebreaker, so even a group
    of identical rows holding a third of the table is spread over many tasks. Each task
    sorts its range; a small table of per-partition counts (one row per partition, so
    bounded by ``partitions``) is turned into running offsets and broadcast back.
    Ties in ``order`` get consecutive ids in arbitrary order.
    """
    tie = "__tie"
    pid, pos = "__pid", "__pos"
    keyed = df.withColumn(tie, F.monotonically_increasing_id())
    full_order = [*order, F.col(tie).asc()]
    ranged = (
        keyed.repartitionByRange(partitions, *full_order)
        .sortWithinPartitions(*full_order)
        .withColumn(pid, F.spark_partition_id())
        .withColumn(pos, F.monotonically_increasing_id())
    )
    # Counted and joined below: both must see one and the same partitioning.
    checkpoint_root(df.sparkSession)
    ranged = ranged.checkpoint()
    counts = ranged.groupBy(pid).agg(F.count(F.lit(1)).alias("__n"), F.min(pos).alias("__first"))
    before = Window.orderBy(pid).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        pid, "__first", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset")
    )
    return (
        ranged.join(F.broadcast(offsets), pid)
        .withColumn(id_col, F.col("__offset") + F.col(pos) - F.col("__first") + F.lit(1))
        .drop(tie, pid, pos, "__n", "__first", "__offset")
    )


def dated_outbreaks(raw: DataFrame) -> DataFrame:
    """``outbreak_date, pathogen_raw, ingested_at`` of the rows that staging keeps, not numbered."""
    month = month_start_date(whole_number("year"), whole_number("month"))
    return outbreak_filter(raw).select(month.alias("outbreak_date"), F.col("etiology").alias("pathogen_raw"), "ingested_at")


def stage_outbreaks(raw: DataFrame, partitions: int | None = None) -> DataFrame:
    """Typed food outbreaks, numbered 1..N.

    ``outbreak_id`` follows the raw texts year, month, state, etiology, then the other
    raw columns in table order, all ascending in code-point order with NULLs last; so
    month ``'10'`` sorts before ``'2'``. Years and months are whole numbers (``'5.0'`` is
    5); counts round half up and junk becomes NULL; ``outbreak_date`` is the first of the
    month, NULL without a month.
    """
    kept = outbreak_filter(raw).select(*OUTBREAK_FIELDS)
    lead = ["year", "month", "state", "etiology"]
    order = [F.col(c).asc_nulls_last() for c in lead + [c for c in OUTBREAK_FIELDS if c not in lead]]
    if partitions is None:
        partitions = int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    numbered = number_rows(kept, order, "outbreak_id", partitions)
    year = whole_number("year")
    month = whole_number("month")
    return numbered.select(
        F.col("outbreak_id").cast("long").alias("outbreak_id"),
        year.alias("outbreak_year"),
        month.alias("outbreak_month"),
        "state",
        "primary_mode",
        F.col("etiology").alias("pathogen_raw"),
        "etiology_status",
        "setting",
        "food_vehicle",
        "food_contaminated_ingredient",
        F.col("ifsac_category").alias("food_category"),
        whole_number("illnesses").alias("illnesses"),
        whole_number("hospitalizations").alias("hospitalizations"),
        whole_number("deaths").alias("deaths"),
        month_start_date(year, month).alias("outbreak_date"),
    ).select(*STG_OUTBREAK_COLUMNS)


__all__ = [
    "STG_RECALL_COLUMNS",
    "dated_outbreaks",
    "number_rows",
    "outbreak_filter",
    "recall_filter",
    "stage_outbreaks",
    "stage_recalls",
]
