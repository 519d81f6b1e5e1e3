"""Dictionary rows that would link more outbreaks to recalls.

Recall reasons that no keyword catches often name an agent all the same, abbreviated or with
other spaces than the dictionary expects: ``L. monocytogenes``, ``E.coli``. Agent names of the
etiologies and mentions in those reasons get one key for all spellings, so they meet in an
equality join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlag.functions import epoch_day
from eventlag.operators.keywords import Dictionary, as_dictionary, distinct_keywords, with_hits
from eventlag.operators.waits import nearest_recall_days
from eventlag.schemas import MATCH_WINDOW_DAYS

#: First words of etiologies that name no agent.
NO_AGENTS = ["other", "unknown"]

# A genus, or a genus and species, at the start of a listed agent.
_GENUS, _SPECIES = "^[A-Z][a-z]{4,}", "^[A-Z][a-z]{4,} [a-z]{3,}"
# A capitalised word, or an initial and a species with a full stop or space between them.
_MENTION = r"\\b[A-Z][a-z]{4,}|\\b[A-Z](?:\\.[\\s\\xA0]?|[\\s\\xA0])[a-z]{3,}"


def _key(name: str) -> str:
    """SQL for what the spellings of one agent share: the genus, or its initial and the species."""
    return f"if({name} rlike '^[A-Za-z]+$', lower({name}), lower(left({name}, 1)) || ' ' || regexp_extract({name}, '[a-z]+$', 0))"


def keyword_suggestions(
    outbreaks: DataFrame, recalls: DataFrame, dictionary: DataFrame | Dictionary, window_days: int = MATCH_WINDOW_DAYS
) -> DataFrame:
    """Suggested ``pathogen_keyword, fda_keyword, pathogen_category``, most useful first.

    ``pathogen_keyword`` is an agent as etiologies name it, ``fda_keyword`` a spelling of it in recall
    reasons that no keyword of the dictionary catches. ``pathogen_category`` is that of a dictionary
    row that knows the agent, or NULL. ``outbreaks`` counts the dated outbreaks with the agent,
    ``recalls`` the recall numbers with the spelling, and ``linked_outbreaks`` those outbreaks that
    such a recall follows within the window; suggestions that link none are left out.
    """
    d = as_dictionary(dictionary)
    day = epoch_day(F.col("outbreak_date")).alias("outbreak_day")
    listed = f"transform(split(pathogen_raw, ';'), p -> array(regexp_extract(trim(p), '{_GENUS}', 0), regexp_extract(trim(p), '{_SPECIES}', 0)))"
    texts = outbreaks.where("outbreak_date is not null").groupBy(day, "pathogen_raw").agg(F.count(F.lit(1)).alias("n"))
    agents = texts.select("outbreak_day", "n", F.explode(F.expr(f"array_distinct(flatten({listed}))")).alias("agent"))
    agents = agents.where((F.col("agent") != "") & ~F.lower("agent").isin(NO_AGENTS)).groupBy("outbreak_day", "agent").agg(F.sum("n").alias("n"))

    missed = with_hits(
        recalls.where("recall_initiation_date is not null").select("recall_number", "recall_initiation_date", "reason_for_recall"),
        "reason_for_recall", distinct_keywords(d, "fda_keyword"), ["fda_keyword"],
    ).where("size(__hits) = 0")
    mentions = missed.select(
        "recall_number",
        epoch_day(F.col("recall_initiation_date")).alias("day"),
        F.explode(F.expr(f"array_distinct(regexp_extract_all(reason_for_recall, '{_MENTION}', 0))")).alias("fda_keyword"),
    )
    names = agents.groupBy("agent").agg(F.sum("n").alias("outbreaks")).withColumn("key", F.expr(_key("agent")))
    spellings = mentions.groupBy("fda_keyword").agg(F.count_distinct("recall_number").alias("recalls")).withColumn("key", F.expr(_key("fda_keyword")))
    pairs = names.join(spellings, "key")

    keys = F.array(F.struct("fda_keyword")).alias("keys")
    groups = agents.join(pairs.select("agent", "fda_keyword"), "agent").select("agent", "outbreak_day", "n", "fda_keyword", keys)
    near = nearest_recall_days(groups, mentions.join(pairs.select("fda_keyword").distinct(), "fda_keyword", "left_semi").select("fda_keyword", "day").distinct())
    linked = groups.join(near, ["fda_keyword", "outbreak_day"]).where(F.col("next_day") - F.col("outbreak_day") <= window_days)
    useful = linked.groupBy("agent", "fda_keyword").agg(F.sum("n").alias("linked_outbreaks"))
    known = with_hits(pairs.join(useful, ["agent", "fda_keyword"]), "agent", d, ["pathogen_keyword", "pathogen_category"])
    return known.select(
        F.col("agent").alias("pathogen_keyword"),
        "fda_keyword",
        F.array_min("__hits.pathogen_category").alias("pathogen_category"),
        "outbreaks",
        "recalls",
        "linked_outbreaks",
    ).orderBy(F.desc("linked_outbreaks"), "pathogen_keyword", "fda_keyword")
