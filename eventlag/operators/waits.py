"""How outbreaks wait for recalls, worked out once for all outbreaks that are alike.

Which recalls an outbreak can meet depends only on its date and on the dictionary rows that its
etiology matches. Outbreaks that agree in both form one group with a count, and recalls come
down to the days on which a keyword was recalled. What is joined then is bounded by the
calendar and the dictionary, however many outbreaks and recalls there are; no job here lists
outbreak-recall pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlag.functions import epoch_day, rounded_ratio
from eventlag.operators.keywords import Dictionary, as_dictionary, with_hits
from eventlag.operators.matching import tag_recalls
from eventlag.operators.summaries import era_label
from eventlag.schemas import MATCH_WINDOW_DAYS

GROUP = ["outbreak_day", "keys"]


def alike_outbreaks(outbreaks: DataFrame, dictionary: Dictionary, *by: str) -> DataFrame:
    """Dated, tagged outbreaks counted by day, dictionary rows and the columns ``by``.

    ``keys`` holds the distinct ``fda_keyword, pathogen_category`` of the dictionary rows; ``n`` is
    the number of outbreaks.
    """
    day = epoch_day(F.col("outbreak_date")).alias("outbreak_day")
    texts = outbreaks.where("outbreak_date is not null").groupBy(day, "pathogen_raw", *by).agg(F.count(F.lit(1)).alias("n"))
    hits = with_hits(texts, "pathogen_raw", dictionary, ["pathogen_keyword", "fda_keyword", "pathogen_category"]).where("size(__hits) > 0")
    keys = F.expr("array_sort(array_distinct(transform(__hits, h -> struct(h.fda_keyword, h.pathogen_category))))")
    return hits.groupBy("outbreak_day", keys.alias("keys"), *by).agg(F.sum("n").alias("n"))


def recall_days(recalls: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Each ``fda_keyword`` and ``day`` on which a recall began whose reason contains it."""
    dated = recalls.where("recall_initiation_date is not null").select(
        "reason_for_recall", epoch_day(F.col("recall_initiation_date")).alias("day")
    )
    return tag_recalls(dated, dictionary).select("fda_keyword", "day").distinct()


def nearest_recall_days(groups: DataFrame, days: DataFrame) -> DataFrame:
    """For every key and day of ``groups``: the first recall day from then on and the last before.

    One sorted sweep per keyword over outbreak days and recall days together, so over no more
    rows than the calendar has days.
    """
    asked = groups.select(F.explode("keys.fda_keyword").alias("fda_keyword"), F.col("outbreak_day").alias("day")).distinct()
    both = asked.withColumn("recalled", F.lit(None).cast("int")).unionByName(days.withColumn("recalled", F.col("day")))
    sweep = Window.partitionBy("fda_keyword").orderBy("day")
    after = sweep.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return both.groupBy("fda_keyword", "day").agg(F.max("recalled").alias("recalled")).select(
        "fda_keyword",
        F.col("day").alias("outbreak_day"),
        F.first("recalled", ignorenulls=True).over(after).alias("next_day"),
        F.last("recalled", ignorenulls=True).over(sweep.rowsBetween(Window.unboundedPreceding, -1)).alias("last_day"),
    )


def _by_category(groups: DataFrame, near: DataFrame, *facts: Column) -> DataFrame:
    """``facts`` about the nearest recall days, per group and pathogen category."""
    keyed = groups.select("*", F.explode("keys").alias("key")).select(*groups.columns, "key.fda_keyword", "key.pathogen_category")
    by = [c for c in groups.columns if c != "n"]
    return keyed.join(near, ["fda_keyword", "outbreak_day"], "left").groupBy(*by, "pathogen_category").agg(F.max("n").alias("n"), *facts)


def match_chance_baseline(
    outbreaks: DataFrame, recalls: DataFrame, dictionary: DataFrame | Dictionary, window_days: int = MATCH_WINDOW_DAYS
) -> DataFrame:
    """Outbreaks per pathogen category with a recall in the window after them, and in an equally
    long one that ends the day before them.

    A recall cannot answer an outbreak that comes later, so the share matched before shows how
    many matches chance alone gives. An outbreak of several categories counts in each.
    """
    d = as_dictionary(dictionary)
    groups = alike_outbreaks(outbreaks, d)
    day = F.col("outbreak_day")
    per_group = _by_category(
        groups,
        nearest_recall_days(groups, recall_days(recalls, d)),
        F.coalesce(F.bool_or(F.col("next_day") - day <= window_days), F.lit(False)).alias("after"),
        F.coalesce(F.bool_or(day - F.col("last_day") <= window_days + 1), F.lit(False)).alias("before"),
    )
    totals = per_group.groupBy("pathogen_category").agg(
        F.sum("n").alias("tagged_outbreaks"),
        F.sum(F.when(F.col("after"), F.col("n")).otherwise(0)).alias("matched_after"),
        F.sum(F.when(F.col("before"), F.col("n")).otherwise(0)).alias("matched_before"),
    )
    share = lambda c: F.col(c) / F.col("tagged_outbreaks")
    return totals.withColumn("share_after", share("matched_after")).withColumn("share_before", share("matched_before")).withColumn(
        "excess_share", F.col("share_after") - F.col("share_before")
    )


def recall_wait_curve(
    outbreaks: DataFrame,
    recalls: DataFrame,
    dictionary: DataFrame | Dictionary,
    cuts: tuple[int, ...] = (2011, 2018),
    window_days: int = MATCH_WINDOW_DAYS,
) -> DataFrame:
    """The share of outbreaks that still wait for a recall, day by day (a Kaplan-Meier curve).

    Per pathogen category and era of the outbreak year. Outbreaks outside the time that recalls
    cover are left out. One without a recall counts as waiting until the window or the recalls
    end. There is a row for each day on which a wait ends in a recall: ``at_risk`` waits lasted at
    least that long, ``recalled`` of them ended, and ``open_share`` is what is left.
    """
    d = as_dictionary(dictionary)
    span = recalls.agg(F.min("recall_initiation_date").alias("first"), F.max("recall_initiation_date").alias("last")).first()
    groups = alike_outbreaks(outbreaks.where(F.col("outbreak_date").between(F.lit(span["first"]), F.lit(span["last"]))), d)
    wait = F.min(F.col("next_day") - F.col("outbreak_day")).alias("wait")
    waits = _by_category(groups, nearest_recall_days(groups, recall_days(recalls, d)), wait)
    ends = F.least(F.lit(window_days), epoch_day(F.lit(span["last"])) - F.col("outbreak_day"))
    found = F.coalesce(F.col("wait") <= window_days, F.lit(False))
    keys = ["pathogen_category", "era"]
    per_day = waits.select(
        "pathogen_category",
        era_label(F.year(F.date_from_unix_date("outbreak_day")), cuts).alias("era"),
        F.when(found, F.col("wait")).otherwise(ends).cast("int").alias("day"),
        "n",
        F.when(found, F.col("n")).otherwise(0).alias("ended"),
    ).groupBy(*keys, "day").agg(F.sum("n").alias("n"), F.sum("ended").alias("recalled"))
    # A category and era has at most one row per day of the window.
    later = Window.partitionBy(*keys).orderBy(F.desc("day"))
    until = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.withColumn("at_risk", F.sum("n").over(later)).where("recalled > 0").select(
        *keys, "day", "at_risk", "recalled", F.product(1 - F.col("recalled") / F.col("at_risk")).over(until).alias("open_share")
    )


def outbreak_recall_timeline(
    outbreaks: DataFrame, recalls: DataFrame, dictionary: DataFrame | Dictionary, window_days: int = MATCH_WINDOW_DAYS
) -> DataFrame:
    """Per outbreak the days within the match window on which a candidate recall began, and the
    number of different recall numbers of each day; outbreaks without a candidate are left out.

    Recall numbers are counted per day and set of recall keywords, so sets of outbreak keywords
    add up counts instead of merging lists of recalls.
    """
    d = as_dictionary(dictionary)
    hits = with_hits(outbreaks.where("outbreak_date is not null").select("outbreak_id", "outbreak_date", "pathogen_raw"), "pathogen_raw", d, ["pathogen_keyword", "fda_keyword"])
    asking = hits.where("size(__hits) > 0").select(
        "outbreak_id", "outbreak_date", epoch_day(F.col("outbreak_date")).alias("outbreak_day"), F.expr("array_sort(array_distinct(__hits.fda_keyword))").alias("keys")
    )
    # A recall number counts on a day if any of its rows has one of the keywords.
    dated = recalls.where("recall_initiation_date is not null").select("recall_number", "reason_for_recall", epoch_day(F.col("recall_initiation_date")).alias("day"))
    numbers = tag_recalls(dated, d).groupBy("day", "recall_number").agg(F.array_sort(F.collect_set("fda_keyword")).alias("recall_keys"))
    per_set = numbers.groupBy("day", "recall_keys").agg(F.count("recall_number").alias("recalls"))
    groups = asking.select(*GROUP).distinct()
    sides = [x.select(c).distinct().select(c, F.explode(c).alias("fda_keyword")) for x, c in ((groups, "keys"), (per_set, "recall_keys"))]
    sharing = sides[0].join(sides[1], "fda_keyword").select("keys", "recall_keys").distinct()
    per_day = per_set.join(sharing, "recall_keys").groupBy("keys", "day").agg(F.sum("recalls").alias("recalls"))
    width = window_days + 1
    bucket = F.floor(F.col("outbreak_day") / width)
    near = groups.withColumn("bucket", F.explode(F.array(bucket, bucket + 1))).join(
        per_day.withColumn("bucket", F.floor(F.col("day") / width)), ["keys", "bucket"]
    )
    lists = near.where(F.col("day").between(F.col("outbreak_day"), F.col("outbreak_day") + window_days)).groupBy(*GROUP).agg(
        F.array_sort(F.collect_list(F.struct("day", "recalls"))).alias("days")
    )
    return asking.join(lists, GROUP).select(
        "outbreak_id",
        "outbreak_date",
        F.expr("transform(days, d -> date_from_unix_date(d.day))").alias("recall_days"),
        F.col("days.recalls").alias("recalls_per_day"),
    )


def lag_as_known_by_load(
    outbreaks: DataFrame,
    recalls: DataFrame,
    dictionary: DataFrame | Dictionary,
    loads: DataFrame | None = None,
    window_days: int = MATCH_WINDOW_DAYS,
) -> DataFrame:
    """Lag per pathogen category as the match would have shown it after each load.

    Both inputs carry ``ingested_at``; ``outbreaks`` needs ``outbreak_date`` and ``pathogen_raw``. A
    later load can bring a better recall for an outbreak, never take one away. So each group of
    alike outbreaks has a short list of matches, each valid from one load to the next better one,
    and one pass over these lists gives the figures for every load. ``loads`` names the loads by
    their ``ingested_at``; by default those that brought an outbreak or recall count.
    """
    d = as_dictionary(dictionary)
    groups = alike_outbreaks(outbreaks.withColumn("load", F.unix_micros("ingested_at")), d, "load")
    dated = recalls.where("recall_initiation_date is not null").select(
        "recall_number", "reason_for_recall", epoch_day(F.col("recall_initiation_date")).alias("day"), F.unix_micros("ingested_at").alias("arrived")
    )
    number = F.struct(F.col("recall_number").isNull().alias("missing"), "recall_number")
    arrivals = tag_recalls(dated, d).groupBy("fda_keyword", "day", "arrived").agg(F.min(number).alias("number"))
    width = window_days + 1
    alike = groups.select(*GROUP).distinct()
    bucket = F.floor(F.col("outbreak_day") / width)
    asked = alike.select(F.explode("keys.fda_keyword").alias("fda_keyword"), "outbreak_day").distinct()
    wait = F.col("day") - F.col("outbreak_day")
    best = asked.withColumn("bucket", F.explode(F.array(bucket, bucket + 1))).join(
        arrivals.withColumn("bucket", F.floor(F.col("day") / width)), ["fda_keyword", "bucket"]
    ).where(wait.between(0, window_days)).groupBy("fda_keyword", "outbreak_day", "arrived").agg(
        F.min(F.struct(wait.alias("wait"), "number")).alias("recall")
    )
    # Ranked as in the earliest match: wait, recall number, category.
    keyed = alike.select(*GROUP, F.explode("keys").alias("key")).select(*GROUP, "key.fda_keyword", "key.pathogen_category")
    found = keyed.join(best, ["fda_keyword", "outbreak_day"]).groupBy(*GROUP, "arrived").agg(
        F.min(F.struct("recall.wait", "recall.number", "pathogen_category")).alias("match")
    )
    in_order = Window.partitionBy(*GROUP).orderBy("arrived")
    known = found.withColumn("match", F.min("match").over(in_order)).withColumn("before", F.lag("match").over(in_order))
    steps = known.where("before is null or match < before").withColumn("until", F.lead("arrived").over(in_order))
    valid = groups.join(steps, GROUP).select(
        "match.pathogen_category", "match.wait", "n", F.greatest("load", "arrived").alias("since"), "until"
    ).where("until is null or until > since")
    changes = valid.selectExpr(
        "pathogen_category", "wait", "explode(array(struct(since as load, n), struct(until as load, -n as n))) as change"
    ).where("change.load is not null").groupBy("pathogen_category", "wait", "change.load").agg(F.sum("change.n").alias("n"))
    if loads is None:
        loads = outbreaks.select("ingested_at").union(recalls.select("ingested_at"))
    # One row per load, so a short list.
    times = loads.select(F.unix_micros("ingested_at")).distinct().collect()
    every = F.explode(F.array(*[F.lit(r[0]) for r in times]).cast("array<long>")).alias("load")
    cells = changes.select("pathogen_category", "wait").distinct().select("*", every, F.lit(0).cast("long").alias("n"))
    running = Window.partitionBy("pathogen_category", "wait").orderBy("load")
    standing = changes.unionByName(cells).groupBy("pathogen_category", "wait", "load").agg(F.sum("n").alias("n")).withColumn(
        "n", F.sum("n").over(running)
    ).where("n > 0")
    # The middle values of a load are found among its waits in order, at most one row per day.
    by_wait = Window.partitionBy("pathogen_category", "load").orderBy("wait")
    ranked = standing.withColumn("upto", F.sum("n").over(by_wait)).withColumn(
        "all", F.sum("n").over(Window.partitionBy("pathogen_category", "load"))
    )
    low = F.min(F.when(F.col("upto") * 2 >= F.col("all"), F.col("wait")))
    high = F.min(F.when(F.col("upto") * 2 > F.col("all"), F.col("wait")))
    return ranked.groupBy("load", "pathogen_category").agg(
        F.sum("n").alias("matched_outbreaks"),
        rounded_ratio(F.sum(F.col("n") * F.col("wait")), F.sum("n")).alias("avg_days_to_recall"),
        ((low + high) / 2).alias("median_days_to_recall"),
    ).select(F.timestamp_micros("load").alias("loaded_through"), "pathogen_category", "matched_outbreaks", "avg_days_to_recall", "median_days_to_recall")
