"""Learned models on matched outbreaks and recall reasons, trained with Spark ML.

Both hold out a deterministic share of rows (by a hash of the row key) so their
accuracy can be measured on rows they did not see.
"""

from __future__ import annotations

import re

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.feature import (
    HashingTF,
    IDF,
    IndexToString,
    OneHotEncoder,
    RegexTokenizer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlag.functions import default_unknown
from eventlag.operators.keywords import Dictionary, as_dictionary, tag
from eventlag.plans.workspace import checkpoint_root

#: The classifier's answer for reasons that are not about a pathogen.
NO_PATHOGEN = "None"
LAG_FEATURES = ["pathogen_category", "food_category", "classification", "state"]


def holdout(key: Column, percent: int = 20) -> Column:
    """True for about ``percent``% of keys, always the same ones."""
    return F.pmod(F.xxhash64(key.cast("string")), F.lit(100)) < percent


def lag_model(matched: DataFrame, seed: int = 7) -> DataFrame:
    """Predicted days to recall per matched outbreak from pathogen category, food
    category, classification, state and year (gradient-boosted trees).

    Returns ``outbreak_id, split ('train'/'test'), days_to_recall, predicted_days``.
    """
    rows = matched.select(
        "outbreak_id",
        *[default_unknown(F.col(c)).alias(c) for c in LAG_FEATURES],
        F.coalesce(F.col("outbreak_year"), F.lit(0)).cast("double").alias("year"),
        F.col("days_to_recall").cast("double").alias("label"),
    ).withColumn("split", F.when(holdout(F.col("outbreak_id")), "test").otherwise("train"))
    # Read by each step of the training.
    checkpoint_root(matched.sparkSession)
    rows = rows.checkpoint()
    indexer = StringIndexer(inputCols=LAG_FEATURES, outputCols=[f"{c}_ix" for c in LAG_FEATURES], handleInvalid="keep")
    encoder = OneHotEncoder(
        inputCols=[f"{c}_ix" for c in LAG_FEATURES], outputCols=[f"{c}_oh" for c in LAG_FEATURES], handleInvalid="keep"
    )
    assembler = VectorAssembler(inputCols=[f"{c}_oh" for c in LAG_FEATURES] + ["year"], outputCol="features")
    gbt = GBTRegressor(featuresCol="features", labelCol="label", maxIter=30, maxDepth=4, seed=seed)
    model = Pipeline(stages=[indexer, encoder, assembler, gbt]).fit(rows.where(F.col("split") == "train"))
    return model.transform(rows).select(
        "outbreak_id",
        "split",
        F.col("label").cast("int").alias("days_to_recall"),
        F.col("prediction").alias("predicted_days"),
    )


def tagged_reasons(staged: DataFrame, dictionary: DataFrame | Dictionary) -> DataFrame:
    """Distinct recall reasons with the pathogen categories their keywords name:
    ``reason_for_recall, categories`` (empty when no keyword occurs)."""
    d = as_dictionary(dictionary)
    reasons = staged.select("reason_for_recall").where(F.col("reason_for_recall").isNotNull()).distinct()
    hits = tag(reasons, "reason_for_recall", d, "fda_keyword", ["pathogen_category"]).groupBy(
        "reason_for_recall"
    ).agg(F.array_sort(F.collect_set("pathogen_category")).alias("categories"))
    return reasons.join(hits, "reason_for_recall", "left").select(
        "reason_for_recall", F.coalesce(F.col("categories"), F.array().cast("array<string>")).alias("categories")
    )


def reason_classifier(staged: DataFrame, dictionary: DataFrame | Dictionary) -> DataFrame:
    """Pathogen category, or ``None``, for each distinct recall reason, keywords aside.

    Reasons that the dictionary tags with one category are examples of it; reasons without a
    keyword are examples of ``None``, though some name a pathogen in other words. Keywords are
    cut from the texts, so the model learns from what is written around them. Two models, each
    fitted on one half of the reasons, score the other half: a reason is never judged by a
    model that saw it, and an untagged one that reads like a pathogen recall gets a category.

    Returns ``reason_for_recall, source`` (``tagged`` or ``untagged``), ``keyword_category``
    (NULL when untagged), ``predicted_category`` and ``probability``. Reasons with keywords of
    several categories are left out.
    """
    d = as_dictionary(dictionary)
    keywords = sorted({r["fda_keyword"] for r in d.rows if r["fda_keyword"]}, key=len, reverse=True)
    masked = F.col("reason_for_recall")
    if keywords:
        masked = F.regexp_replace(masked, "(?i)" + "|".join(re.escape(k) for k in keywords), " ")
    rows = tagged_reasons(staged, d).where(F.size("categories") <= 1).select(
        "reason_for_recall",
        masked.alias("text"),
        F.when(F.size("categories") == 0, "untagged").otherwise("tagged").alias("source"),
        F.try_element_at("categories", F.lit(1)).alias("keyword_category"),
        holdout(F.col("reason_for_recall"), 50).alias("second_half"),
    ).withColumn("category", F.coalesce("keyword_category", F.lit(NO_PATHOGEN)))
    steps = [
        StringIndexer(inputCol="category", outputCol="label", handleInvalid="keep"),
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}]+"),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=1 << 16, binary=True),
        IDF(inputCol="tf", outputCol="features"),
        LogisticRegression(maxIter=50, regParam=0.01, family="multinomial"),
    ]
    scored = None
    for half in (False, True):
        model = Pipeline(stages=steps).fit(rows.where(F.col("second_half") != half))
        to_name = IndexToString(inputCol="prediction", outputCol="predicted_category", labels=model.stages[0].labels)
        part = to_name.transform(model.transform(rows.where(F.col("second_half") == half))).select(
            "reason_for_recall",
            "source",
            "keyword_category",
            "predicted_category",
            F.array_max(vector_to_array("probability")).alias("probability"),
        )
        scored = part if scored is None else scored.unionByName(part)
    return scored
