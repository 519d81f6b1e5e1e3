"""Connected clusters of outbreaks that share candidate recalls.

The graph has a node per outbreak and per recall number and an edge per candidate pair, but
the pairs are never listed. Under one keyword an outbreak's candidates are the recalls of all
recall days in its window, so recall days in a row hang together as long as some outbreak's
window spans both neighbours. Such a stretch of days stands for all its pairs: every outbreak
and every recall gets one edge per keyword, to its stretch. Clusters are the components of
the stretches, of which there is at most one per keyword and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlag.functions import epoch_day
from eventlag.operators.keywords import Dictionary, as_dictionary
from eventlag.operators.matching import tag_outbreaks, tag_recalls
from eventlag.schemas import MATCH_WINDOW_DAYS


def linked_groups(links: DataFrame) -> DataFrame:
    """``node, label`` for every node of the ``a, b`` links: the least node it can reach.

    Each round takes the least label among a node's neighbours, then that label's own label.
    Rounds are checkpointed and go on until no label changes.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    both = both.checkpoint()
    labels = both.select(F.col("a").alias("node"), F.col("a").alias("label")).distinct()
    while True:
        near = both.join(labels.select(F.col("node").alias("b"), "label"), "b").groupBy(F.col("a").alias("node")).agg(
            F.min("label").alias("near")
        )
        step = labels.join(near, "node").select("node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        further = step.select(F.col("node").alias("label"), F.col("label").alias("further"))
        moved = step.join(further, "label").select("node", "old", F.least("label", "further").alias("label")).checkpoint()
        labels = moved.select("node", "label")
        if moved.where("label != old").isEmpty():
            return labels


def recall_stretches(outbreak_days: DataFrame, recall_days: DataFrame, window_days: int) -> DataFrame:
    """The stretch that each outbreak day and each recall day belongs to.

    Both inputs hold ``fda_keyword, day``. Returns ``fda_keyword, day, is_recall, stretch``
    without outbreak days that find no recall and recall days that no outbreak reaches. The
    windows run over one or two rows per keyword and calendar day.
    """
    days = (
        outbreak_days.select("fda_keyword", "day", F.lit(False).alias("is_recall"))
        .unionByName(recall_days.select("fda_keyword", "day", F.lit(True).alias("is_recall")))
        .distinct()
    )
    # Outbreaks come before the recalls of their own day.
    order = Window.partitionBy("fda_keyword").orderBy("day", "is_recall")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    later = order.rowsBetween(1, Window.unboundedFollowing)
    recall = F.col("is_recall")
    reached = days.withColumn("outbreak_day", F.max(F.when(~recall, F.col("day"))).over(so_far))
    # A recall day goes on with the stretch before it if one outbreak reaches both.
    before = F.max(F.when(recall, F.coalesce("outbreak_day", F.col("day") - window_days - 1))).over(earlier)
    starts = recall & (before.isNull() | (F.col("day") - before > window_days))
    numbered = reached.withColumn("starts", starts.cast("long")).withColumn("number", F.sum("starts").over(so_far))
    following = F.min(F.when(recall, F.struct("day", "number"))).over(later)
    found = numbered.withColumn("recall", F.when(recall, F.struct("day", "number")).otherwise(following)).where(
        F.when(recall, F.col("day") - F.col("outbreak_day")).otherwise(F.col("recall.day") - F.col("day")) <= window_days
    )
    return found.select(
        "fda_keyword", "day", "is_recall", F.concat_ws("#", "fda_keyword", "recall.number").alias("stretch")
    )


def recall_clusters(
    outbreaks: DataFrame, recalls: DataFrame, dictionary: DataFrame | Dictionary, window_days: int = MATCH_WINDOW_DAYS
) -> DataFrame:
    """``outbreak_id, cluster_id, cluster_outbreaks, cluster_recalls`` for every staged
    outbreak with a candidate recall that has a number. ``cluster_id`` is the least outbreak
    id of the cluster."""
    d = as_dictionary(dictionary)
    outbreak_tags = tag_outbreaks(
        outbreaks.where("outbreak_date is not null").select(
            "outbreak_id", "pathogen_raw", epoch_day(F.col("outbreak_date")).alias("day")
        ),
        d,
    ).select(F.col("outbreak_id").alias("id"), "fda_keyword", "day")
    recall_tags = tag_recalls(
        recalls.where("recall_initiation_date is not null and recall_number is not null").select(
            "recall_number", "reason_for_recall", epoch_day(F.col("recall_initiation_date")).alias("day")
        ),
        d,
    ).select(F.col("recall_number").alias("id"), "fda_keyword", "day")
    stretches = recall_stretches(outbreak_tags, recall_tags, window_days).checkpoint()

    def placed(tags: DataFrame, is_recall: bool) -> DataFrame:
        own = stretches.where(F.col("is_recall") == is_recall).drop("is_recall")
        return tags.join(own, ["fda_keyword", "day"]).select("id", "stretch").distinct().checkpoint()

    def links(edges: DataFrame) -> DataFrame:
        """A row's first stretch with each of its stretches, so it links them all."""
        per_row = edges.groupBy("id").agg(F.min("stretch").alias("a"), F.collect_set("stretch").alias("all"))
        return per_row.select("a", F.explode("all").alias("b")).distinct()

    by_outbreak, by_recall = placed(outbreak_tags, False), placed(recall_tags, True)
    groups = linked_groups(links(by_outbreak).unionByName(links(by_recall)))

    def members(edges: DataFrame) -> DataFrame:
        return edges.join(groups.withColumnRenamed("node", "stretch"), "stretch").select("id", "label").distinct()

    inside = members(by_outbreak)
    sizes = inside.groupBy("label").agg(F.min("id").alias("cluster_id"), F.count("id").alias("cluster_outbreaks"))
    recall_counts = members(by_recall).groupBy("label").agg(F.count("id").alias("cluster_recalls"))
    return inside.join(sizes.join(recall_counts, "label"), "label").select(
        F.col("id").alias("outbreak_id"), "cluster_id", "cluster_outbreaks", "cluster_recalls"
    )
