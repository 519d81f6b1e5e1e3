"""Summaries of staged outbreaks: pathogens listed, counts, tagged categories, gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlag.operators.keywords import Dictionary, as_dictionary, tag, with_hits
from eventlag.operators.ordering import sorted_summary

UNTAGGED = "Untagged"


def outbreak_pathogens(outbreaks: DataFrame) -> DataFrame:
    """One row per pathogen listed in an outbreak's ``;``-separated etiology, trimmed,
    empty parts dropped, numbered from 1 among the kept parts."""
    parts = F.transform(
        F.split(F.col("pathogen_raw"), ";"), lambda p: F.regexp_replace(p, r"^\s+|\s+$", "")
    )
    kept = F.filter(parts, lambda p: p != "")
    return outbreaks.select(
        "outbreak_id", F.posexplode(kept).alias("position", "pathogen")
    ).select("outbreak_id", (F.col("position") + 1).cast("int").alias("position"), "pathogen")


def state_year_counts(outbreaks: DataFrame) -> DataFrame:
    """Outbreaks, illnesses and deaths per state and outbreak year."""
    return outbreaks.groupBy("state", "outbreak_year").agg(
        F.count(F.lit(1)).alias("outbreaks"),
        F.sum("illnesses").cast("long").alias("total_illnesses"),
        F.sum("deaths").cast("long").alias("total_deaths"),
    )


def outbreak_categories(outbreaks: DataFrame, dictionary: DataFrame | Dictionary) -> DataFrame:
    """Each staged outbreak with each distinct pathogen category its etiology is tagged
    with, or ``Untagged``; columns of ``outbreaks`` plus ``pathogen_category``."""
    hits = with_hits(outbreaks, "pathogen_raw", dictionary, ["pathogen_keyword", "pathogen_category"])
    found = F.array_distinct("__hits.pathogen_category")
    untagged = F.when(F.size("__hits") > 0, found).otherwise(F.array(F.lit(UNTAGGED)))
    return hits.select(*outbreaks.columns, F.explode(untagged).alias("pathogen_category"))


def outbreaks_by_year_category(outbreaks: DataFrame, dictionary: DataFrame | Dictionary) -> DataFrame:
    """Outbreaks and illnesses per outbreak year and tagged category (each category of
    an outbreak counts it once), matched to a recall or not."""
    return (
        outbreak_categories(outbreaks, dictionary)
        .groupBy("outbreak_year", "pathogen_category")
        .agg(F.count(F.lit(1)).alias("outbreaks"), F.sum("illnesses").cast("long").alias("total_illnesses"))
    )


def severity_rates(outbreaks: DataFrame, dictionary: DataFrame | Dictionary) -> DataFrame:
    """Hospitalisation and death rates per tagged category, each over the outbreaks that
    report both counts; NULL when the illness sum is 0 or there are none."""
    cats = outbreak_categories(outbreaks, dictionary)
    ill, hosp, dead = F.col("illnesses"), F.col("hospitalizations"), F.col("deaths")
    per = cats.groupBy("pathogen_category").agg(
        F.count(F.lit(1)).alias("outbreaks"),
        F.sum(ill).cast("long").alias("total_illnesses"),
        F.sum(F.when(hosp.isNotNull(), ill)).alias("__ih"),
        F.sum(F.when(ill.isNotNull(), hosp)).alias("__h"),
        F.sum(F.when(dead.isNotNull(), ill)).alias("__id"),
        F.sum(F.when(ill.isNotNull(), dead)).alias("__d"),
    )
    return per.select(
        "pathogen_category",
        "outbreaks",
        "total_illnesses",
        F.when(F.col("__ih") > 0, F.col("__h") / F.col("__ih")).alias("hospitalization_rate"),
        F.when(F.col("__id") > 0, F.col("__d") / F.col("__id")).alias("death_rate"),
    )


def _with_tagged(outbreaks: DataFrame, dictionary: DataFrame | Dictionary, tagged: bool) -> DataFrame:
    hits = with_hits(outbreaks, "pathogen_raw", dictionary, ["pathogen_keyword"])
    return hits.where((F.size("__hits") > 0) == F.lit(tagged)).drop("__hits")


def tagged_outbreaks(outbreaks: DataFrame, dictionary: DataFrame | Dictionary) -> DataFrame:
    """Staged outbreaks whose etiology holds at least one dictionary pathogen keyword."""
    return _with_tagged(outbreaks, dictionary, True)


def untagged_etiologies(outbreaks: DataFrame, dictionary: DataFrame | Dictionary) -> DataFrame:
    """Etiology texts no keyword covers, with their outbreaks and illnesses."""
    return _with_tagged(outbreaks, dictionary, False).groupBy("pathogen_raw").agg(
        F.count(F.lit(1)).alias("outbreaks"), F.sum("illnesses").cast("long").alias("total_illnesses")
    )


def matched_share_by_year(
    outbreaks: DataFrame, matched: DataFrame, dictionary: DataFrame | Dictionary
) -> DataFrame:
    """Per outbreak year: tagged outbreaks, those with an earliest match, and the share."""
    tagged = tagged_outbreaks(outbreaks, dictionary).select("outbreak_id", "outbreak_year")
    won = matched.select("outbreak_id", F.lit(1).alias("__m"))
    return (
        tagged.join(won, "outbreak_id", "left")
        .groupBy("outbreak_year")
        .agg(F.count(F.lit(1)).alias("tagged_outbreaks"), F.count("__m").alias("matched_outbreaks"))
        .withColumn("matched_share", F.col("matched_outbreaks") / F.col("tagged_outbreaks"))
        .transform(lambda df: sorted_summary(df, "outbreak_year"))
    )


def unmatched_outbreaks(
    outbreaks: DataFrame, matched: DataFrame, dictionary: DataFrame | Dictionary
) -> DataFrame:
    """Tagged outbreaks without an earliest match: ``no_date`` or ``no_recall_in_window``."""
    tagged = tagged_outbreaks(outbreaks, dictionary)
    missing = tagged.join(matched.select("outbreak_id"), "outbreak_id", "left_anti")
    return missing.select(
        "outbreak_id",
        "outbreak_date",
        "pathogen_raw",
        F.when(F.col("outbreak_date").isNull(), F.lit("no_date"))
        .otherwise(F.lit("no_recall_in_window"))
        .alias("reason"),
    )


def keyword_tag_outbreaks(outbreaks: DataFrame, dictionary: DataFrame | Dictionary) -> DataFrame:
    """One row per outbreak and dictionary row whose pathogen keyword its etiology holds."""
    return tag(
        outbreaks.select("outbreak_id", "pathogen_raw"), "pathogen_raw", as_dictionary(dictionary),
        "pathogen_keyword", ["fda_keyword", "pathogen_category"],
    ).select("outbreak_id", "pathogen_keyword", "fda_keyword", "pathogen_category")
