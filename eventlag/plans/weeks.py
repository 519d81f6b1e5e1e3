"""Refreshes for one run date after another on the same storage.

The recorded fetches are grouped by the day on which they started. A day whose fetches have no
record is refused: nothing is published for it. Pages, records, the reported total and whether
the offset cap cut a fetch short are kept under ``reports/fetches``, and what each run published
under ``reports/runs``.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlag.operators import archive, matching, staging, summaries
from eventlag.operators.keywords import load_dictionary
from eventlag.plans import ingest, refresh
from eventlag.plans.workspace import publish, run_folder
from eventlag.sources import pages, raw, versioned
from eventlag.sources.tables import OUTBREAK_EXPORT, PATHOGEN_KEYWORDS, RECALL_FETCHES, read_table

log = logging.getLogger(__name__)


@dataclass
class RunDate:
    """One day of fetches: their ids and the number of records that they took."""

    day: str
    fetches: list[int] = field(default_factory=list)
    records: int = 0

    def replies(self, table: DataFrame) -> DataFrame:
        """The day's replies; the filter on ids reaches the scan."""
        return table.where(F.col("fetch_id").isin(self.fetches))


def recorded_dates(spark: SparkSession, replies: DataFrame, root: str, only: list[str] | None = None) -> list[RunDate]:
    """The run dates of the recorded fetches that have records, in order.

    ``only`` names the dates wanted, if not all. Refused dates and cut fetches are logged.
    """
    audit = pages.fetch_audit(replies).join(pages.fetch_dates(replies), "fetch_id")
    versioned.write_parquet(audit, f"{root}/reports/fetches")
    found: dict[str, RunDate] = {}
    # One row per fetch, whatever its size.
    for r in versioned.read_parquet(spark, f"{root}/reports/fetches").orderBy("fetch_date", "fetch_id").collect():
        day = r["fetch_date"].isoformat()
        if only is None or day in only:
            run = found.setdefault(day, RunDate(day))
            run.fetches.append(r["fetch_id"])
            run.records += r["records_taken"]
            if r["cap_reached"]:
                log.warning("fetch %s of %s ends at the offset cap; %s records missing", r["fetch_id"], day, r["short_by"])
    for day in sorted({*found, *(only or [])}):
        if day not in found or not found[day].records:
            log.warning("run date %s refused: no fetch has a record", day)
    return [run for run in found.values() if run.records]


def _all(rows: list[DataFrame], spark: SparkSession, schema: str) -> DataFrame:
    out = spark.createDataFrame([], schema)
    for part in rows:
        out = out.unionByName(part)
    return out


def refresh_by_run_date(
    spark: SparkSession, folder: str, root: str | None = None, run_dates: list[str] | None = None
) -> DataFrame:
    """The weekly refresh for every recorded run date in turn; rows per published relation.

    ``run_dates`` names the dates wanted (``yyyy-MM-dd``). Each run replaces the raw tables with its
    own records, and what it landed stays under ``root``. A date that stopped half-way goes on
    after its last completed step when it is run again.
    """
    root = (root or run_folder(spark, "refresh_by_run_date")).rstrip("/")
    replies = read_table(spark, folder, RECALL_FETCHES)
    lines, dictionary = read_table(spark, folder, OUTBREAK_EXPORT), read_table(spark, folder, PATHOGEN_KEYWORDS)
    counts = []
    for run in recorded_dates(spark, replies, root, run_dates):
        rows = refresh.run_refresh(spark, run.replies(replies), lines, dictionary, root, run.day, f"{run.day} 12:00:00")
        dated = rows.select(F.lit(run.day).cast("date").alias("run_date"), "relation", "row_count")
        versioned.write_parquet(dated, f"{root}/reports/runs/{run.day}")
        counts.append(versioned.read_parquet(spark, f"{root}/reports/runs/{run.day}"))
    return _all(counts, spark, "run_date date, relation string, row_count long")


def archive_refresh(
    spark: SparkSession, folder: str, root: str | None = None, run_dates: list[str] | None = None
) -> DataFrame:
    """The weekly refresh on an archive of all recalls fetched so far, for every run date in turn.

    Each date's records are merged into ``archive/recalls`` under ``root``, which later runs go on
    from; merging a date again changes nothing. The match and the four marts are then built from
    the archive and published. Returns the lag per run date and pathogen category, with the
    number of archived recalls.
    """
    root = (root or run_folder(spark, "archive_refresh")).rstrip("/")
    replies = read_table(spark, folder, RECALL_FETCHES)
    table = f"{root}/archive/recalls"
    landed, _ = ingest.land_outbreaks(read_table(spark, folder, OUTBREAK_EXPORT), f"{root}/landing")
    ingest.load_raw_outbreaks(spark, landed, f"{root}/raw/cdc_outbreaks")
    # The exports are the same for every date, so they are staged once.
    versioned.write_parquet(staging.stage_outbreaks(raw.read_raw(spark, f"{root}/raw/cdc_outbreaks")), f"{root}/bronze/stg_cdc_outbreaks")
    outbreaks = versioned.read_parquet(spark, f"{root}/bronze/stg_cdc_outbreaks")
    dictionary = publish(load_dictionary(read_table(spark, folder, PATHOGEN_KEYWORDS)), "raw", "pathogen_mapping")
    lags = []
    for run in recorded_dates(spark, replies, root, run_dates):
        own = run.replies(replies)
        parts = [archive.archive_of(pages.page_records(own), pages.fetch_dates(own))]
        if versioned.latest(spark, table):
            parts.append(versioned.read_parquet(spark, table))
        versioned.write_parquet(archive.merged_archive(*parts), table)
        kept = versioned.read_parquet(spark, table)
        recalls = staging.stage_recalls(kept.withColumn("ingested_at", raw.timestamp_literal(f"{run.day} 12:00:00")))
        matched = publish(matching.earliest_match(outbreaks, recalls, dictionary), "silver", "int_outbreak_recall_matched", view=True)
        refresh.together(*[lambda n=name, b=build: publish(b(matched), "gold", n) for name, build in refresh.MARTS.items()])
        lag = summaries.lag_by_pathogen_category(matched).select(
            F.lit(run.day).cast("date").alias("run_date"), "pathogen_category", F.lit(kept.count()).alias("archived_recalls"),
            "matched_outbreaks", "avg_days_to_recall", "median_days_to_recall",
        )
        versioned.write_parquet(lag, f"{root}/reports/runs/{run.day}")
        lags.append(versioned.read_parquet(spark, f"{root}/reports/runs/{run.day}"))
    return _all(
        lags, spark,
        "run_date date, pathogen_category string, archived_recalls long, matched_outbreaks long, avg_days_to_recall double, median_days_to_recall double",
    )
