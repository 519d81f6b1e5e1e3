"""Data checks on the staged tables, and quarantine of raw rows staging would misread.

Checks only report; they never remove rows. A check's failures are counted as the
offending rows (``not_null``) or the offending distinct values (``unique``,
``accepted_values``), and it passes when there are none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlag.functions import parse_compact_date
from eventlag.schemas import (
    ACCEPTED_CLASSIFICATIONS,
    KNOWN_CLASSIFICATIONS,
    OUTBREAK_FIELDS,
    RECALL_FIELDS,
)
from eventlag.operators.staging import outbreak_filter
from eventlag.operators.ordering import sorted_summary

RECALL_MODEL = "stg_fda_recalls"
OUTBREAK_MODEL = "stg_cdc_outbreaks"

# (column, check) pairs of each staged model, in report order.
RECALL_CHECKS = [
    ("recall_number", "unique"),
    ("recall_number", "not_null"),
    ("recall_initiation_date", "not_null"),
    ("classification", "accepted_values"),
    ("recalling_firm", "not_null"),
]
OUTBREAK_CHECKS = [
    ("outbreak_id", "unique"),
    ("outbreak_id", "not_null"),
    ("outbreak_date", "not_null"),
    ("pathogen_raw", "not_null"),
]


def _rows(model: str, column: str, check: str, failures: Column) -> Column:
    return F.struct(
        F.lit(model).alias("model"),
        F.lit(column).alias("column_name"),
        F.lit(check).alias("check_name"),
        failures.cast("long").alias("failures"),
    )


def _model_report(df: DataFrame, model: str, checks: list[tuple[str, str]]) -> DataFrame:
    """All checks of one model: one aggregate pass, plus one grouping per unique column."""
    aggs = []
    for column, check in checks:
        c = F.col(column)
        if check == "not_null":
            aggs.append(_rows(model, column, check, F.count_if(c.isNull())))
        elif check == "accepted_values":
            bad = F.when(c.isNotNull() & ~c.isin(ACCEPTED_CLASSIFICATIONS), c)
            aggs.append(_rows(model, column, check, F.count_distinct(bad)))
    parts = []
    if aggs:
        parts.append(df.agg(F.array(*aggs).alias("r")).select(F.explode("r").alias("r")).select("r.*"))
    for column, check in checks:
        if check == "unique":
            repeated = (
                df.where(F.col(column).isNotNull())
                .groupBy(column)
                .agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") > 1)
            )
            parts.append(
                repeated.agg(F.count(F.lit(1)).alias("failures")).select(
                    F.lit(model).alias("model"),
                    F.lit(column).alias("column_name"),
                    F.lit(check).alias("check_name"),
                    "failures",
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quality_report(stg_recalls: DataFrame, stg_outbreaks: DataFrame) -> DataFrame:
    """The nine checks on the staged recalls and outbreaks, one row each."""
    report = _model_report(stg_recalls, RECALL_MODEL, RECALL_CHECKS).unionByName(
        _model_report(stg_outbreaks, OUTBREAK_MODEL, OUTBREAK_CHECKS)
    )
    return report.withColumn("passed", F.col("failures") == 0)


def _flagged(df: DataFrame, model: str, key: Column, column: str, check: str) -> DataFrame:
    c = F.col(column)
    if check == "not_null":
        bad = df.where(c.isNull())
    elif check == "accepted_values":
        bad = df.where(c.isNotNull() & ~c.isin(ACCEPTED_CLASSIFICATIONS))
    else:
        repeated = (
            df.where(c.isNotNull())
            .groupBy(column)
            .agg(F.count(F.lit(1)).alias("__n"))
            .where(F.col("__n") > 1)
            .select(column)
        )
        bad = df.join(repeated, column, "left_semi")
    return bad.select(
        F.lit(model).alias("model"),
        F.lit(column).alias("column_name"),
        F.lit(check).alias("check_name"),
        key.cast("string").alias("row_key"),
        c.cast("string").alias("value"),
    )


def check_failure_rows(stg_recalls: DataFrame, stg_outbreaks: DataFrame) -> DataFrame:
    """The staged rows behind each failed check, keyed by recall number or outbreak id."""
    parts = [
        _flagged(stg_recalls, RECALL_MODEL, F.col("recall_number"), col, chk)
        for col, chk in RECALL_CHECKS
    ] + [
        _flagged(stg_outbreaks, OUTBREAK_MODEL, F.col("outbreak_id"), col, chk)
        for col, chk in OUTBREAK_CHECKS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _with_reasons(df: DataFrame, rules: list[tuple[str, Column]]) -> DataFrame:
    """One output row per input row and failed rule, in a single pass over ``df``."""
    reasons = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))
    return df.select("*", F.explode(reasons).alias("reason"))


def _blank(c: Column) -> Column:
    return c.isNull() | (c == "")


def recall_quarantine(raw: DataFrame) -> DataFrame:
    """Raw recall rows staging cannot use or would misread, one row per failed rule.

    ``missing_recall_number``; ``bad_initiation_date`` (a food recall whose initiation
    date is given but is no real ``yyyyMMdd`` day); ``bad_report_date`` and
    ``bad_classification_date`` likewise for those dates; ``unknown_classification``.
    """
    def bad_date(name: str) -> Column:
        c = F.col(name)
        return ~_blank(c) & parse_compact_date(c).isNull()

    cls = F.col("classification")
    rules = [
        ("missing_recall_number", _blank(F.col("recall_number"))),
        ("bad_initiation_date", (F.col("product_type") == "Food") & bad_date("recall_initiation_date")),
        ("bad_report_date", bad_date("report_date")),
        ("bad_classification_date", bad_date("center_classification_date")),
        ("unknown_classification", cls.isNotNull() & ~cls.isin(KNOWN_CLASSIFICATIONS)),
    ]
    return _with_reasons(raw.select(*RECALL_FIELDS, "ingested_at"), rules)


def _plain_number(c: Column) -> Column:
    return F.trim(c).rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$")


def outbreak_quarantine(raw: DataFrame) -> DataFrame:
    """Raw food outbreak rows whose fields staging cannot read cleanly, one row per rule.

    Over the rows staging keeps: ``missing_month``; ``bad_month`` (not a whole number
    from 1 to 12, ``'5.0'`` being 5); ``bad_count_<column>`` for counts that are given
    but are not a plain decimal number once edge spaces are trimmed.
    """
    month = F.col("month")
    month_value = F.trim(month).try_cast("decimal(38,10)")
    good_month = (
        _plain_number(month)
        & (month_value == F.floor(month_value))
        & month_value.between(1, 12)
    )
    rules = [("missing_month", month.isNull()), ("bad_month", month.isNotNull() & ~F.coalesce(good_month, F.lit(False)))]
    for name in ("illnesses", "hospitalizations", "deaths"):
        c = F.col(name)
        rules.append((f"bad_count_{name}", c.isNotNull() & ~_plain_number(c)))
    return _with_reasons(outbreak_filter(raw).select(*OUTBREAK_FIELDS, "ingested_at"), rules)


def reason_counts(quarantined: DataFrame) -> DataFrame:
    """Rows set aside per reason."""
    return quarantined.groupBy("reason").agg(F.count(F.lit(1)).alias("rows")).transform(lambda df: sorted_summary(df, "reason"))


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: rows, NULLs, blank texts, distinct values, longest text.

    Simple counts come from one aggregate pass per table. Distinct values are counted
    on a long (column, value) form grouped once, so every column's distinct count
    shares one shuffle with map-side de-duplication instead of one pass per column.
    """
    parts = []
    for table, df in tables.items():
        cols = df.columns
        stats = []
        for c in cols:
            col = F.col(f"`{c}`")
            is_text = dict(df.dtypes)[c] == "string"
            blank = F.count_if(col.rlike(r"^\s*$")) if is_text else F.lit(0).cast("long")
            longest = F.max(F.length(col)) if is_text else F.lit(None).cast("int")
            stats.append(
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.count_if(col.isNull()).alias("nulls"),
                    blank.alias("blanks"),
                    longest.cast("int").alias("max_length"),
                )
            )
        simple = df.agg(F.count(F.lit(1)).alias("rows"), F.array(*stats).alias("s")).select(
            "rows", F.explode("s").alias("s")
        ).select(F.lit(table).alias("table_name"), "s.column_name", "rows", "s.nulls", "s.blanks", "s.max_length")
        long_form = df.select(
            F.explode(
                F.array(
                    *[
                        F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value"))
                        for c in cols
                    ]
                )
            ).alias("p")
        ).select("p.column_name", "p.value")
        distinct = (
            long_form.where(F.col("value").isNotNull())
            .distinct()
            .groupBy("column_name")
            .agg(F.count(F.lit(1)).alias("distinct_values"))
        )
        parts.append(
            simple.join(distinct, "column_name", "left").select(
                "table_name",
                "column_name",
                "rows",
                "nulls",
                "blanks",
                F.coalesce(F.col("distinct_values"), F.lit(0)).cast("long").alias("distinct_values"),
                "max_length",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
