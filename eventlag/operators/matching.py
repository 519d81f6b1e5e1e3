"""Linking outbreaks to recalls: candidates within a window and the earliest match.

A candidate joins an outbreak ``o``, a dictionary row ``k`` and a recall ``r`` when
``o.pathogen_raw`` contains ``k.pathogen_keyword``, ``r.reason_for_recall`` contains
``k.fda_keyword`` (both literal, case-insensitive) and the recall was initiated 0 to
``window_days`` days after the outbreak date, both ends included.

Listing every candidate grows with outbreaks times recalls. The earliest match does
not need to: for a recall keyword and an outbreak day the winner does not depend on the
outbreak. Recalls are reduced to the best one per (keyword, day); each such recall day
answers the outbreak days since the previous recall day of its keyword (at most the
window back), a window over one row per keyword and day. Outbreaks then find their
answer with one equi-join on (keyword, window-sized day bucket), so each outbreak row
meets at most two interval rows per keyword and a dominant keyword cannot skew it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlag.functions import epoch_day, exact_median, nulls_last_key, rounded_ratio
from eventlag.operators.keywords import Dictionary, as_dictionary, distinct_keywords, tag
from eventlag.schemas import MATCH_COLUMNS, MATCH_WINDOW_DAYS
from eventlag.operators.ordering import sorted_summary

OUTBREAK_SIDE = [
    "outbreak_id",
    "outbreak_date",
    "outbreak_year",
    "outbreak_month",
    "state",
    "pathogen_raw",
    "food_category",
    "illnesses",
    "hospitalizations",
    "deaths",
]
#: Days in a period of ``join_days``.
PERIOD_DAYS = 15
# Recall columns in tie-break order after the lag and the recall number.
RECALL_TIEBREAK = ["classification", "recalling_firm", "product_description", "reason_for_recall"]


def tag_outbreaks(outbreaks: DataFrame, dictionary: DataFrame | Dictionary) -> DataFrame:
    """Outbreak rows paired with each dictionary row whose pathogen keyword they contain."""
    return tag(
        outbreaks, "pathogen_raw", dictionary, "pathogen_keyword", ["fda_keyword", "pathogen_category"]
    )


def tag_recalls(recalls: DataFrame, dictionary: DataFrame | Dictionary) -> DataFrame:
    """Recall rows paired with each distinct recall keyword their reason contains."""
    return tag(recalls, "reason_for_recall", distinct_keywords(dictionary, "fda_keyword"), "fda_keyword")


def _dated_outbreak_tags(outbreaks: DataFrame, dictionary: Dictionary) -> DataFrame:
    rows = outbreaks.where(F.col("outbreak_date").isNotNull()).select(*OUTBREAK_SIDE)
    return tag_outbreaks(rows, dictionary)


def _row_hash(columns: list[str]) -> Column:
    """Tells rows apart that share an id. Hashes skip NULLs, so their places count too."""
    return F.xxhash64(*columns, *[F.isnull(c) for c in columns])


def _dated_recall_tags(recalls: DataFrame, dictionary: Dictionary) -> DataFrame:
    rows = recalls.where(F.col("recall_initiation_date").isNotNull()).select(
        "recall_number",
        "recall_initiation_date",
        "recalling_firm",
        "classification",
        "is_high_severity",
        "product_description",
        "reason_for_recall",
    )
    return tag_recalls(rows, dictionary)


def recall_day_intervals(recall_tags: DataFrame, window_days: int) -> DataFrame:
    """Per recall keyword and recall day: the best recall of that day and the outbreak
    days it answers, ``[lo, hi]``.

    For a keyword, an outbreak on day ``d`` is answered by the first recall day ``r >= d``
    when ``r - d <= window_days``. So recall day ``r`` answers the days after the previous
    recall day up to ``r``, clipped to ``r - window_days``: intervals are disjoint and at
    most ``window_days + 1`` long. Returns ``fda_keyword, __lo, __hi, __bucket, recall``
    with one row per bucket of ``window_days + 1`` days the interval touches (at most two).
    The window runs over one row per keyword and day, whatever the data size.
    """
    width = window_days + 1
    payload = F.struct(
        "recall_number",
        "recall_initiation_date",
        "recalling_firm",
        "classification",
        "is_high_severity",
        "product_description",
        "reason_for_recall",
    )
    day_best = recall_tags.groupBy(
        "fda_keyword", epoch_day(F.col("recall_initiation_date")).alias("__day")
    ).agg(
        F.min(F.struct(nulls_last_key("recall_number", *RECALL_TIEBREAK).alias("key"), payload.alias("recall")))[
            "recall"
        ].alias("recall")
    )
    previous = F.lag("__day").over(Window.partitionBy("fda_keyword").orderBy("__day"))
    lo = F.greatest(F.coalesce(previous + 1, F.col("__day") - window_days), F.col("__day") - window_days)
    return (
        day_best.withColumn("__lo", lo)
        .withColumn("__hi", F.col("__day"))
        .withColumn(
            "__bucket",
            F.explode(F.array_distinct(F.array(F.floor(F.col("__lo") / width), F.floor(F.col("__hi") / width)))),
        )
        .select("fda_keyword", "__lo", "__hi", "__bucket", "recall")
    )


def answered(o_tags: DataFrame, intervals: DataFrame, window_days: int) -> DataFrame:
    """Tagged outbreak rows joined to the recall interval holding their date, with lag.

    The join is a merge, whatever the sizes seem: outbreaks compress so well that they look small
    enough to broadcast, and the few intervals then lie in one task, which gets every match.
    """
    width = window_days + 1
    day = epoch_day(F.col("outbreak_date"))
    probes = o_tags.withColumn("__d", day).withColumn("__bucket", F.floor(F.col("__d") / width))
    return (
        probes.join(intervals.hint("merge"), ["fda_keyword", "__bucket"])
        .where(F.col("__d").between(F.col("__lo"), F.col("__hi")))
        .withColumn("days_to_recall", (F.col("__hi") - F.col("__d")).cast("int"))
        .drop("__d", "__bucket", "__lo", "__hi")
    )


def earliest_match(
    outbreaks: DataFrame,
    recalls: DataFrame,
    dictionary: DataFrame | Dictionary,
    window_days: int = MATCH_WINDOW_DAYS,
) -> DataFrame:
    """One row per staged outbreak that has a candidate: its earliest recall.

    Ranked by least ``days_to_recall``, then recall number (code-point order), pathogen
    category, classification, firm, description and reason, NULLs last. Outbreak
    columns come from the outbreak, recall columns from the recall, ``pathogen_category``
    from the dictionary row. Outbreaks without a date or a candidate are left out.

    Candidates are grouped by id and row hash, so that callers who only ask which outbreaks
    matched do not send and hold their other columns.
    """
    d = as_dictionary(dictionary)
    dated = outbreaks.where(F.col("outbreak_date").isNotNull()).withColumn("__row", _row_hash(OUTBREAK_SIDE))
    o_tags = tag_outbreaks(dated.select(*OUTBREAK_SIDE, "__row"), d)
    r_tags = _dated_recall_tags(recalls, d)
    cands = answered(o_tags, recall_day_intervals(r_tags, window_days), window_days)
    rank = nulls_last_key(
        "days_to_recall",
        "recall.recall_number",
        "pathogen_category",
        *[f"recall.{c}" for c in RECALL_TIEBREAK],
    )
    others = [c for c in OUTBREAK_SIDE if c != "outbreak_id"]
    best = cands.groupBy("outbreak_id", "__row").agg(
        F.min(F.struct(rank.alias("key"), "recall", "pathogen_category", "days_to_recall", F.struct(*others).alias("outbreak"))).alias("__best")
    )
    recall_cols = [
        "recall_number",
        "recall_initiation_date",
        "recalling_firm",
        "classification",
        "is_high_severity",
        "product_description",
        "reason_for_recall",
    ]
    return best.selectExpr(
        "outbreak_id",
        *[f"__best.outbreak.{c} AS {c}" for c in others],
        *[f"__best.recall.{c} AS {c}" for c in recall_cols],
        "__best.pathogen_category AS pathogen_category",
        "__best.days_to_recall AS days_to_recall",
    ).select(*MATCH_COLUMNS)


def join_days(outbreaks: DataFrame, start: str, recalls: DataFrame, day: str, before: int, after: int) -> DataFrame:
    """Tagged outbreaks joined to the recalls with their keyword from ``before`` days before
    to ``after`` days after them; ``start`` and ``day`` are day numbers.

    The equi-join runs on the keyword and a period of ``PERIOD_DAYS``. An outbreak probes each
    period that its window touches. Short periods keep both the pairs tried in vain and the
    share of one task small. Few bytes make many pairs here, so the number of tasks is not left
    to the size of the tables.
    """
    first, last = (F.floor((F.col(start) + d) / PERIOD_DAYS) for d in (-before, after))
    probes = outbreaks.withColumn("__period", F.explode(F.sequence(first, last)))
    found = recalls.withColumn("__period", F.floor(F.col(day) / PERIOD_DAYS))
    between = (F.col(day) - F.col(start)).between(-before, after)
    keys = ["fda_keyword", "__period"]
    tasks = int(outbreaks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return probes.repartition(tasks, *keys).join(found.repartition(tasks, *keys), keys).where(between).drop("__period")


def match_candidates(
    outbreaks: DataFrame,
    recalls: DataFrame,
    dictionary: DataFrame | Dictionary,
    window_days: int = MATCH_WINDOW_DAYS,
) -> DataFrame:
    """Every (outbreak, dictionary row, recall row) candidate with its lag.

    The pairs stream out of ``join_days``; nothing sorts, groups or stores them.
    """
    d = as_dictionary(dictionary)
    o_tags = _dated_outbreak_tags(outbreaks, d).select(
        "outbreak_id", epoch_day(F.col("outbreak_date")).alias("__start"), "pathogen_keyword", "fda_keyword", "pathogen_category"
    )
    r_tags = _dated_recall_tags(recalls, d).select(
        "recall_number", "recall_initiation_date", "fda_keyword", epoch_day(F.col("recall_initiation_date")).alias("__day")
    )
    return join_days(o_tags, "__start", r_tags, "__day", 0, window_days).select(
        "outbreak_id",
        "pathogen_keyword",
        "fda_keyword",
        "pathogen_category",
        "recall_number",
        "recall_initiation_date",
        (F.col("__day") - F.col("__start")).cast("int").alias("days_to_recall"),
    )


def least_lag_per_outbreak(
    outbreaks: DataFrame, recalls: DataFrame, dictionary: DataFrame, window_days: int
) -> DataFrame:
    """Per dated, tagged outbreak: the least days to a keyword-sharing recall on or after
    its date, when at most ``window_days`` (``outbreak_id, least_days``)."""
    d = as_dictionary(dictionary)
    o_tags = _dated_outbreak_tags(outbreaks, d).select("outbreak_id", "outbreak_date", "fda_keyword")
    r_tags = _dated_recall_tags(recalls, d)
    return (
        answered(o_tags, recall_day_intervals(r_tags, window_days), window_days)
        .groupBy("outbreak_id")
        .agg(F.min("days_to_recall").alias("least_days"))
    )


def match_window_sensitivity(
    outbreaks: DataFrame,
    recalls: DataFrame,
    dictionary: DataFrame,
    windows: tuple[int, ...] = (30, 60, 90, 180, 365),
) -> DataFrame:
    """Matched outbreaks and lag statistics for each match window length.

    The nearest recall on or after an outbreak does not depend on the window, so one
    forward look serves every window; an outbreak matches window ``W`` when that least
    lag is at most ``W``. Windows with no match keep a row with count 0.
    """
    # The nearest recall on or after an outbreak does not depend on the window, so one
    # look as far as the longest window serves them all.
    least = least_lag_per_outbreak(outbreaks, recalls, dictionary, max(windows))
    spark = outbreaks.sparkSession
    wins = spark.createDataFrame([(int(w),) for w in windows], "window_days int")
    # Each outbreak counts once for every window its least lag fits in.
    per_window = least.withColumn("window_days", F.explode(F.array(*[F.lit(int(w)) for w in windows]))).where(
        F.col("least_days") <= F.col("window_days")
    )
    stats = per_window.groupBy("window_days").agg(
        F.count(F.lit(1)).alias("matched_outbreaks"),
        F.sum("least_days").alias("__sum"),
        exact_median("least_days").alias("median_days_to_recall"),
    )
    return (
        wins.join(stats, "window_days", "left")
        .select(
            "window_days",
            F.coalesce(F.col("matched_outbreaks"), F.lit(0)).cast("long").alias("matched_outbreaks"),
            rounded_ratio(F.col("__sum"), F.col("matched_outbreaks")).alias("avg_days_to_recall"),
            "median_days_to_recall",
        )
        .transform(lambda df: sorted_summary(df, "window_days"))
    )
