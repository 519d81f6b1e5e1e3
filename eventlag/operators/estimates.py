"""Estimates with stated error bounds: quantiles, distinct counts and sample means.

They trade exactness for a fixed-size state per group: a quantile sketch, a
HyperLogLog register set, or a Bernoulli sample.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from eventlag.operators.ordering import sorted_summary

# Rank error of the quantile sketch is 1 / accuracy of the group size.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def lag_percentiles(matched: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """50th, 90th and 99th percentile of lag per pathogen category (observed values,
    rank error at most 1 / ``accuracy``), with the exact row count."""
    q = F.percentile_approx("days_to_recall", [0.5, 0.9, 0.99], accuracy)
    return matched.groupBy("pathogen_category").agg(
        F.count(F.lit(1)).alias("matched_outbreaks"), q.alias("__q")
    ).select(
        "pathogen_category",
        "matched_outbreaks",
        F.col("__q")[0].cast("int").alias("p50"),
        F.col("__q")[1].cast("int").alias("p90"),
        F.col("__q")[2].cast("int").alias("p99"),
    )


def distinct_firms(staged: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct firm texts per recall year, with the exact distinct recalls.

    Two aggregates, joined by year: together they would keep a sketch for every recall number.
    """
    rows = staged.where(F.col("recall_year").isNotNull() & F.col("recalling_firm").isNotNull())
    firms = rows.groupBy("recall_year").agg(F.approx_count_distinct("recalling_firm", rsd).cast("long").alias("distinct_firms"))
    recalls = rows.groupBy("recall_year").agg(F.count_distinct("recall_number").alias("recalls"))
    return firms.join(recalls, "recall_year").transform(lambda df: sorted_summary(df, "recall_year"))


def sampled_mean_lag(matched: DataFrame, fraction: float = 0.1, seed: int = 17) -> DataFrame:
    """Mean lag per pathogen category over a Bernoulli sample keeping each row with
    probability ``fraction``."""
    kept = matched.sample(withReplacement=False, fraction=fraction, seed=seed)
    return kept.groupBy("pathogen_category").agg(
        F.count(F.lit(1)).alias("sampled"), F.avg("days_to_recall").alias("avg_days_to_recall")
    )
