"""The weekly refresh: recorded API replies and CSV exports to the four gold marts.

Steps run in order and each writes its own folder under ``root``: land both
snapshots, replace the raw tables and the dictionary, stage, check, match once, build
the marts. A step whose folder for the run date already holds a complete version is
skipped, so a restarted run resumes after the last completed step; an interrupted step left no
complete version and simply runs again, so nothing is counted twice. Staged and matched layers are published as views and
marts as tables, one database per layer.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlag.operators import matching, quality, staging, summaries
from eventlag.operators.keywords import load_dictionary
from eventlag.plans import ingest
from eventlag.plans.workspace import register_table, run_folder
from eventlag.sources import raw, versioned
from eventlag.sources.tables import OUTBREAK_EXPORT, PATHOGEN_KEYWORDS, RECALL_PAGES, read_table

MARTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "mart_lag_by_pathogen": summaries.mart_lag_by_pathogen,
    "mart_lag_by_year": summaries.mart_lag_by_year,
    "mart_lag_by_food_category": summaries.mart_lag_by_food_category,
    "mart_recall_severity": summaries.mart_recall_severity,
}

# Published relation -> (layer database, kind).
RELATIONS = {
    "raw_fda_recalls": ("raw", "table"),
    "raw_cdc_outbreaks": ("raw", "table"),
    "pathogen_mapping": ("raw", "table"),
    "stg_fda_recalls": ("bronze", "view"),
    "stg_cdc_outbreaks": ("bronze", "view"),
    "int_outbreak_recall_matched": ("silver", "view"),
    **{m: ("gold", "table") for m in MARTS},
}


def _done(spark: SparkSession, path: str) -> bool:
    """A step is done when its folder holds a complete version."""
    return versioned.latest(spark, path) is not None


def _parquet_step(spark: SparkSession, path: str, build: Callable[[], DataFrame]) -> None:
    if not _done(spark, path):
        versioned.write_parquet(build(), path)


def together(*steps: Callable[[], None]) -> None:
    """Run independent steps as concurrent Spark jobs; re-raise the first failure."""
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        for future in [pool.submit(s) for s in steps]:
            future.result()


def _publish(spark: SparkSession, root: str, name: str, path: str) -> None:
    layer, kind = RELATIONS[name]
    current = versioned.require_latest(spark, path)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION '{root}/catalog/{layer}'")
    if kind == "view":
        spark.sql(f"CREATE OR REPLACE VIEW {layer}.{name} AS SELECT * FROM parquet.`{current}`")
    else:
        register_table(spark, layer, name, current)


def run_refresh(
    spark: SparkSession,
    replies: DataFrame,
    export_lines: DataFrame,
    dictionary: DataFrame,
    root: str,
    run_date: str = ingest.DEFAULT_RUN_DATE,
    run_ts: str = raw.DEFAULT_RUN_TS,
) -> DataFrame:
    """Run (or resume) the refresh of ``run_date`` under ``root``; row counts per relation."""
    root = root.rstrip("/")
    landing = f"{root}/landing"
    paths = {
        "raw_fda_recalls": f"{root}/raw/fda_recalls",
        "raw_cdc_outbreaks": f"{root}/raw/cdc_outbreaks",
        "pathogen_mapping": f"{root}/raw/pathogen_mapping",
        "stg_fda_recalls": f"{root}/bronze/stg_fda_recalls",
        "stg_cdc_outbreaks": f"{root}/bronze/stg_cdc_outbreaks",
        "int_outbreak_recall_matched": f"{root}/silver/int_outbreak_recall_matched",
        **{m: f"{root}/gold/{m}" for m in MARTS},
    }
    # Each run date has its own folders, so a new week does all steps again and replaces what
    # is published, while a stopped or repeated run finds what it completed.
    paths = {name: f"{path}/{run_date}" for name, path in paths.items()}

    recall_day = ingest.recall_landing_folder(landing, run_date)
    outbreak_day = ingest.outbreak_landing_folder(landing, run_date)

    def land_recalls() -> None:
        if not _done(spark, recall_day):
            ingest.land_recalls(replies, landing, run_date)

    def land_outbreaks() -> None:
        if not _done(spark, outbreak_day):
            ingest.land_outbreaks(export_lines, landing, run_date)

    def load_recalls() -> None:
        if not _done(spark, paths["raw_fda_recalls"]):
            ingest.load_raw_recalls(spark, recall_day, paths["raw_fda_recalls"], run_ts)

    def load_outbreaks() -> None:
        if not _done(spark, paths["raw_cdc_outbreaks"]):
            ingest.load_raw_outbreaks(spark, outbreak_day, paths["raw_cdc_outbreaks"], run_ts)

    def load_seed() -> None:
        if not _done(spark, paths["pathogen_mapping"]):
            raw.replace_table(load_dictionary(dictionary), paths["pathogen_mapping"])

    def read(path: str) -> DataFrame:
        return versioned.read_parquet(spark, path)

    def step(name: str, build: Callable[[], DataFrame]) -> Callable[[], None]:
        return lambda: _parquet_step(spark, paths.get(name, f"{root}/checks/{name}/{run_date}"), build)

    # Independent steps of each stage run as concurrent Spark jobs.
    together(land_recalls, land_outbreaks)
    together(load_recalls, load_outbreaks, load_seed)
    together(
        step("stg_fda_recalls", lambda: staging.stage_recalls(read(paths["raw_fda_recalls"]))),
        step("stg_cdc_outbreaks", lambda: staging.stage_outbreaks(read(paths["raw_cdc_outbreaks"]))),
    )
    together(
        step(
            "quality_report",
            lambda: quality.quality_report(read(paths["stg_fda_recalls"]), read(paths["stg_cdc_outbreaks"])),
        ),
        # The match is computed once and every mart reads the stored result.
        step(
            "int_outbreak_recall_matched",
            lambda: matching.earliest_match(
                read(paths["stg_cdc_outbreaks"]), read(paths["stg_fda_recalls"]), read(paths["pathogen_mapping"])
            ),
        ),
    )
    together(
        *[step(mart, lambda b=build: b(read(paths["int_outbreak_recall_matched"]))) for mart, build in MARTS.items()]
    )

    for name, path in paths.items():
        _publish(spark, root, name, path)
    counts = [
        read(path).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("relation"), "row_count")
        for name, path in paths.items()
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def weekly_refresh(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    run_date: str = ingest.DEFAULT_RUN_DATE,
    run_ts: str = raw.DEFAULT_RUN_TS,
    recall_api: str | None = None,
    outbreak_files: list[str] | None = None,
) -> DataFrame:
    """The whole refresh from the recorded inputs in ``folder``, by default into a new folder.

    With ``recall_api`` (an address) or ``outbreak_files`` (CSV exports) that side is landed from
    there instead, unless the run date has been landed already.
    """
    root = (root or run_folder(spark, "weekly_refresh")).rstrip("/")
    landing = f"{root}/landing"
    if recall_api and not _done(spark, ingest.recall_landing_folder(landing, run_date)):
        ingest.land_recall_api(spark, landing, run_date, url=recall_api)
    if outbreak_files and not _done(spark, ingest.outbreak_landing_folder(landing, run_date)):
        ingest.land_outbreak_files(spark, outbreak_files, landing, run_date)
    return run_refresh(
        spark,
        read_table(spark, folder, RECALL_PAGES),
        read_table(spark, folder, OUTBREAK_EXPORT),
        read_table(spark, folder, PATHOGEN_KEYWORDS),
        root,
        run_date,
        run_ts,
    )


def quality_results(spark: SparkSession, root: str, run_date: str = ingest.DEFAULT_RUN_DATE) -> DataFrame:
    """The quality report that the refresh of ``run_date`` under ``root`` stored."""
    return versioned.read_parquet(spark, os.path.join(root, "checks", "quality_report", run_date))
