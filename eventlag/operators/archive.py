"""A lasting archive of recalls over all fetches of the API.

A fetch ends at 26,000 records and later ones drop old recalls, so no single fetch holds all.
The archive keeps one row per recall number: its latest record, and for each fetch that had it
the classifications seen there. Two archives merge by taking the later record and both lists of
fetches, so the order in which fetches come does not matter, and a fetch that comes twice
changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlag.schemas import RECALL_FIELDS

PLACE = ["fetch_date", "fetch_id", "query_skip", "record_index"]
#: Of two entries for one fetch, the longer one stands: it comes from a fetch that went on.
_LAST_OF_FETCH = "filter(seen, (x, i) -> i + 1 = size(seen) or seen[i + 1].fetch_id <> x.fetch_id)"


def archive_of(records: DataFrame, fetches: DataFrame) -> DataFrame:
    """An archive of the given fetched records.

    ``records`` has ``fetch_id, query_skip, record_index`` and the 22 recall fields; ``fetches`` the
    ``fetch_date`` of each ``fetch_id``. Records without a recall number are left out. Returns the 22
    fields, ``place`` (where the record stood) and ``seen`` (date, id and classifications by fetch).
    """
    dated = records.where("recall_number is not null").join(fetches.select("fetch_id", "fetch_date"), "fetch_id")
    # A fetch has a bounded number of records, and so has a recall within it.
    listed = F.array_sort(F.collect_list(F.struct("query_skip", "record_index", "classification")))
    per_fetch = dated.groupBy("recall_number", "fetch_date", "fetch_id").agg(
        F.max(F.struct("query_skip", "record_index")).alias("last"),
        F.max_by(F.struct(*RECALL_FIELDS), F.struct("query_skip", "record_index")).alias("record"),
        listed.alias("listed"),
    )
    place = F.struct("fetch_date", "fetch_id", "last.query_skip", "last.record_index").alias("place")
    entry = F.struct("fetch_date", "fetch_id", F.size("listed").alias("records"), F.col("listed.classification").alias("classifications"))
    return merged_archive(per_fetch.select("record.*", place, F.array(entry).alias("seen")))


def merged_archive(*archives: DataFrame) -> DataFrame:
    """One archive that holds everything the given ones do."""
    rows = reduce(DataFrame.unionByName, archives)
    merged = rows.groupBy("recall_number").agg(
        F.max_by(F.struct(*RECALL_FIELDS, "place"), "place").alias("record"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("seen")))).alias("seen"),
    )
    return merged.select("record.*", F.expr(_LAST_OF_FETCH).alias("seen"))


def archived_recalls(archive: DataFrame) -> DataFrame:
    """The archive for readers: the 22 fields of each recall's latest record, the first and last
    fetch date that had it, the number of fetches, and its classifications in order, successive
    equal ones once."""
    listed = archive.withColumn("listed", F.flatten("seen.classifications"))
    return listed.select(
        *RECALL_FIELDS,
        F.array_min("seen.fetch_date").alias("first_seen"),
        F.array_max("seen.fetch_date").alias("last_seen"),
        F.size("seen").cast("long").alias("fetches"),
        F.expr("filter(listed, (x, i) -> i = 0 or not (x <=> listed[i - 1]))").alias("classifications"),
    )
