"""Lag summaries over matched outbreaks: the four gold marts and the analyses built on them.

Every summary is computed from matched rows, never as a mean of means. Means are exact
and rounded to one decimal, halves away from zero; medians are exact, the midpoint of
the two middle values for an even count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlag.functions import default_unknown, exact_median, first_token, rounded_ratio
from eventlag.operators.ordering import sorted_summary

DAYS = "days_to_recall"


def lag_columns(days: str = DAYS) -> list[Column]:
    """``matched_outbreaks``, ``avg_days_to_recall`` and ``median_days_to_recall``."""
    return [
        F.count(F.lit(1)).alias("matched_outbreaks"),
        rounded_ratio(F.sum(days), F.count(days)).alias("avg_days_to_recall"),
        exact_median(days).alias("median_days_to_recall"),
    ]


def total_columns(*cols: str) -> list[Column]:
    """``total_<col>`` sums that skip NULLs and stay NULL when every value is NULL."""
    return [F.sum(c).cast("long").alias(f"total_{c}") for c in cols]


def by_lag(df: DataFrame, keys: list[str]) -> DataFrame:
    """Shortest mean lag first, ties by ``keys``. Keys can be free text, so this is a distributed sort."""
    return df.orderBy(F.col("avg_days_to_recall").asc(), *[F.col(k).asc_nulls_last() for k in keys])


def mart_lag_by_pathogen(matched: DataFrame) -> DataFrame:
    """Lag per pathogen category and primary pathogen (text before the first ``;``)."""
    out = matched.groupBy(
        "pathogen_category", first_token("pathogen_raw").alias("primary_pathogen")
    ).agg(
        *lag_columns(),
        F.min(DAYS).alias("min_days_to_recall"),
        F.max(DAYS).alias("max_days_to_recall"),
        *total_columns("illnesses", "hospitalizations", "deaths"),
    )
    return by_lag(out, ["pathogen_category", "primary_pathogen"])


def mart_lag_by_year(matched: DataFrame) -> DataFrame:
    """Lag per outbreak year, with the change in exact mean from the previous year present.

    The yearly table has one row per calendar year, so the ordered window that finds
    the previous year runs over a few dozen rows.
    """
    per_year = matched.groupBy("outbreak_year").agg(
        *lag_columns(),
        *total_columns("illnesses", "hospitalizations"),
        F.sum(DAYS).cast("decimal(38,0)").alias("__s"),
    )
    prev = Window.orderBy("outbreak_year")
    n = F.col("matched_outbreaks").cast("decimal(38,0)")
    prev_s = F.lag("__s").over(prev)
    prev_n = F.lag(n).over(prev)
    change = rounded_ratio(F.col("__s") * prev_n - prev_s * n, n * prev_n)
    return (
        per_year.withColumn("yoy_change_in_avg_days", change)
        .select(
            "outbreak_year",
            "matched_outbreaks",
            "avg_days_to_recall",
            "median_days_to_recall",
            "total_illnesses",
            "total_hospitalizations",
            "yoy_change_in_avg_days",
        )
        .transform(lambda df: sorted_summary(df, "outbreak_year"))
    )


def mart_lag_by_food_category(matched: DataFrame) -> DataFrame:
    """Lag per food category (NULL read as ``'Unknown'``) and pathogen category."""
    out = matched.groupBy(
        default_unknown("food_category").alias("food_category"), "pathogen_category"
    ).agg(*lag_columns(), *total_columns("illnesses", "hospitalizations", "deaths"))
    return by_lag(out, ["food_category", "pathogen_category"])


def mart_recall_severity(matched: DataFrame) -> DataFrame:
    """Lag per recall classification (NULL its own group), severity flag and pathogen category."""
    keys = ["classification", "is_high_severity", "pathogen_category"]
    out = matched.groupBy(*keys).agg(
        *lag_columns(), *total_columns("illnesses", "hospitalizations", "deaths")
    )
    return by_lag(out, keys)


def lag_by_pathogen_category(matched: DataFrame) -> DataFrame:
    """Mean and median lag per pathogen category."""
    return by_lag(matched.groupBy("pathogen_category").agg(*lag_columns()), ["pathogen_category"])


def era_label(year: Column, cuts: tuple[int, ...]) -> Column:
    """``before_<c1>``, ``<c_i>_to_<c_(i+1) - 1>`` ..., ``from_<c_last>`` for sorted cut years."""
    cuts = tuple(sorted(cuts))
    expr = F.when(year < cuts[0], F.lit(f"before_{cuts[0]}"))
    for lo, hi in zip(cuts, cuts[1:]):
        expr = expr.when(year < hi, F.lit(f"{lo}_to_{hi - 1}"))
    return expr.otherwise(F.lit(f"from_{cuts[-1]}"))


def lag_by_era(matched: DataFrame, cuts: tuple[int, ...] = (2011, 2018)) -> DataFrame:
    """Mean and median lag before, between and after the cut years of outbreak year."""
    year = F.col("outbreak_year")
    out = matched.groupBy(era_label(year, cuts).alias("era")).agg(
        *lag_columns(), F.min(year).alias("__first")
    )
    return sorted_summary(out, "__first").drop("__first")


def slowest_food_categories(matched: DataFrame, k: int = 2) -> DataFrame:
    """The ``k`` food categories with the longest exact mean lag (ties by name).

    The top ``k`` is taken per partition and merged (a distributed top-k); only those
    ``k`` rows are numbered.
    """
    per_cat = matched.groupBy(default_unknown("food_category").alias("food_category")).agg(
        F.count(F.lit(1)).alias("matched_outbreaks"),
        F.sum(DAYS).alias("__s"),
    )
    mean = F.col("__s") / F.col("matched_outbreaks")
    top = per_cat.withColumn("__mean", mean).orderBy(F.col("__mean").desc(), F.col("food_category").asc()).limit(k)
    order = Window.orderBy(F.col("__mean").desc(), F.col("food_category").asc())
    return (
        top.withColumn("rank", F.row_number().over(order).cast("int"))
        .select(
            "rank",
            "food_category",
            "matched_outbreaks",
            rounded_ratio(F.col("__s"), F.col("matched_outbreaks")).alias("avg_days_to_recall"),
        )
        .transform(lambda df: sorted_summary(df, "rank"))
    )


def lag_by_pathogen_year(matched: DataFrame) -> DataFrame:
    """Lag per pathogen category and outbreak year, for trend charts."""
    return (
        matched.groupBy("pathogen_category", "outbreak_year")
        .agg(*lag_columns(), *total_columns("illnesses"))
        .transform(lambda df: sorted_summary(df, "pathogen_category", "outbreak_year"))
    )


def lag_by_state(matched: DataFrame) -> DataFrame:
    """Lag per outbreak state (exact text, NULL its own group)."""
    out = matched.groupBy("state").agg(*lag_columns(), *total_columns("illnesses"))
    return by_lag(out, ["state"])


def illness_weighted_lag(matched: DataFrame) -> DataFrame:
    """Lag per pathogen category weighted by illnesses, over outbreaks with illnesses > 0."""
    ill = matched.where(F.col("illnesses") > 0)
    return (
        ill.groupBy("pathogen_category")
        .agg(
            F.count(F.lit(1)).alias("outbreaks"),
            F.sum("illnesses").cast("long").alias("illnesses"),
            F.sum(F.col("illnesses").cast("long") * F.col(DAYS)).alias("__w"),
        )
        .select(
            "pathogen_category",
            "outbreaks",
            "illnesses",
            rounded_ratio(F.col("__w"), F.col("illnesses")).alias("weighted_avg_days"),
        )
        .transform(lambda df: sorted_summary(df, "pathogen_category"))
    )


def lag_histogram(matched: DataFrame, width: int = 10) -> DataFrame:
    """Matched outbreaks per ``width``-day lag bin with the cumulative share of all rows.

    The running share is a window over the bins (at most window / width + 1 rows).
    """
    bins = matched.groupBy((F.floor(F.col(DAYS) / width) * width).cast("int").alias("bin_start")).agg(
        F.count(F.lit(1)).alias("matched_outbreaks")
    )
    upto = Window.orderBy("bin_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(F.lit(1))
    return bins.select(
        "bin_start",
        "matched_outbreaks",
        (F.sum("matched_outbreaks").over(upto) / F.sum("matched_outbreaks").over(whole)).alias(
            "cumulative_share"
        ),
    ).transform(lambda df: sorted_summary(df, "bin_start"))


def lag_rolling_mean(matched: DataFrame, years: int = 3) -> DataFrame:
    """Yearly counts and the exact mean lag over a trailing window of ``years`` years present.

    Aggregated per year first; the range window then spans a few dozen rows.
    """
    per_year = matched.groupBy("outbreak_year").agg(
        F.count(F.lit(1)).alias("matched_outbreaks"), F.sum(DAYS).alias("__s")
    )
    trailing = Window.orderBy("outbreak_year").rangeBetween(-(years - 1), 0)
    return (
        per_year.withColumn("rolling_matched", F.sum("matched_outbreaks").over(trailing))
        .withColumn("__rs", F.sum("__s").over(trailing))
        .select(
            "outbreak_year",
            "matched_outbreaks",
            F.col("rolling_matched").cast("long").alias("rolling_matched"),
            rounded_ratio(F.col("__rs"), F.col("rolling_matched")).alias("rolling_avg_days"),
        )
        .transform(lambda df: sorted_summary(df, "outbreak_year"))
    )


def lag_trend(matched: DataFrame) -> DataFrame:
    """Least-squares slope of lag on outbreak year per pathogen category.

    Sums of x, y, xy and x² are exact integers; the slope is
    ``(n Σxy - Σx Σy) / (n Σx² - (Σx)²)``, NULL when all rows share one year.
    """
    x = F.col("outbreak_year").cast("decimal(38,0)")
    y = F.col(DAYS).cast("decimal(38,0)")
    per = matched.where(F.col("outbreak_year").isNotNull() & F.col(DAYS).isNotNull()).groupBy(
        "pathogen_category"
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(x).alias("sx"),
        F.sum(y).alias("sy"),
        F.sum(x * y).alias("sxy"),
        F.sum(x * x).alias("sxx"),
    )
    n = F.col("n").cast("decimal(38,0)")
    num = n * F.col("sxy") - F.col("sx") * F.col("sy")
    den = n * F.col("sxx") - F.col("sx") * F.col("sx")
    return per.select(
        "pathogen_category",
        "n",
        F.when(den != 0, num.cast("double") / den.cast("double")).alias("slope_days_per_year"),
    ).transform(lambda df: sorted_summary(df, "pathogen_category"))


def recall_fanout(matched: DataFrame) -> DataFrame:
    """Per recall: how many outbreaks it is the earliest match of, and their span.

    One row per recall number, so the result grows with the data and is left unsorted.
    """
    return matched.groupBy("recall_number").agg(
        F.count(F.lit(1)).alias("outbreaks_won"),
        F.min("outbreak_date").alias("first_outbreak_date"),
        F.max("outbreak_date").alias("last_outbreak_date"),
        F.min(DAYS).alias("min_days"),
        F.max(DAYS).alias("max_days"),
    )


def lag_by_firm(matched: DataFrame, names: DataFrame) -> DataFrame:
    """Lag per recalling firm (spellings merged by ``names``: one row per firm text with
    its ``firm_key`` and ``display_name``) over matched outbreaks with a firm."""
    keyed = matched.join(names.select("recalling_firm", "firm_key", "display_name"), "recalling_firm")
    return keyed.groupBy("firm_key").agg(F.first("display_name").alias("display_name"), *lag_columns())
