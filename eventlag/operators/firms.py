"""Recalling firms: merge spellings of a firm's name and summarise recalls per firm."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlag.functions import firm_key
from eventlag.operators.ordering import sorted_summary


def firm_names(raw: DataFrame) -> DataFrame:
    """One row per distinct firm text: its key, its row count and its key's display name.

    The display name is the spelling with the most rows under the key, ties to the least
    text. Names are counted first, so the per-key pick runs over distinct spellings, not
    rows, and a firm with a third of all rows is one row here.
    """
    spelled = (
        raw.where(F.col("recalling_firm").isNotNull())
        .groupBy("recalling_firm")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("firm_key", firm_key("recalling_firm"))
        .where(F.col("firm_key").isNotNull())
    )
    display = spelled.groupBy("firm_key").agg(
        F.min(F.struct((-F.col("rows")).alias("r"), F.col("recalling_firm").alias("n")))["n"].alias(
            "display_name"
        )
    )
    return spelled.join(display, "firm_key").select("recalling_firm", "firm_key", "rows", "display_name")


def firm_summary(staged: DataFrame, names: DataFrame) -> DataFrame:
    """Per firm key: display name, distinct recalls, events, Class I recalls and date span.

    ``staged`` must carry ``event_id``. Firm texts map to keys through ``names`` (one row
    per distinct spelling).
    """
    keyed = staged.where(F.col("recalling_firm").isNotNull()).join(
        names.select("recalling_firm", "firm_key", "display_name"), "recalling_firm"
    )
    return keyed.groupBy("firm_key").agg(
        F.first("display_name").alias("display_name"),
        F.count_distinct("recall_number").alias("recalls"),
        F.count_distinct("event_id").alias("events"),
        F.count_distinct(F.when(F.col("is_high_severity"), F.col("recall_number"))).alias("class_i_recalls"),
        F.min("recall_initiation_date").alias("first_initiation_date"),
        F.max("recall_initiation_date").alias("last_initiation_date"),
    )


def top_firms(summary: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` firms with the most recalls (ties by key), ranked from 1.

    Top-k is taken per partition and merged, so no single task sees all firms.
    """
    top = summary.orderBy(F.col("recalls").desc(), F.col("firm_key").asc()).limit(k)
    return top.select(
        F.row_number()
        .over(Window.orderBy(F.col("recalls").desc(), F.col("firm_key").asc()))
        .cast("int")
        .alias("rank"),
        "firm_key",
        "display_name",
        "recalls",
    ).transform(lambda df: sorted_summary(df, "rank"))
