"""Landing and raw loading: recorded API replies and CSV exports to raw tables.

The run date picks the snapshot folder; the run timestamp stamps the raw rows. Both
are passed in once, so a run that crosses midnight still reads the folder it wrote.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from eventlag.schemas import OUTBREAK_HEADERS, PAGE_SIZE, RECALL_FIELDS, SKIP_CAP
from eventlag.plans.workspace import run_folder
from eventlag.sources import exports, pages, raw, snapshots, versioned
from eventlag.sources.api import read_recall_api
from eventlag.sources.tables import OUTBREAK_EXPORT, RECALL_PAGES, read_table

log = logging.getLogger(__name__)

DEFAULT_RUN_DATE = "2026-08-03"


@dataclass
class LoadReport:
    """Counts a landing or load step reports."""

    step: str
    counts: dict[str, int] = field(default_factory=dict)


def recall_landing_folder(root: str, run_date: str) -> str:
    return snapshots.day_folder(root, "fda", "recalls", run_date)


def outbreak_landing_folder(root: str, run_date: str) -> str:
    return snapshots.day_folder(root, "cdc", "outbreaks", run_date)


class _Counted:
    """Counts rows while they pass on their way to a write."""

    def __init__(self) -> None:
        self.seen = Observation()

    def __call__(self, rows: DataFrame) -> DataFrame:
        return rows.observe(self.seen, F.count(F.lit(1)).alias("rows"))

    @property
    def rows(self) -> int:
        return int(self.seen.get["rows"])


def land_recalls(
    reply_table: DataFrame,
    root: str,
    run_date: str = DEFAULT_RUN_DATE,
    page_size: int = PAGE_SIZE,
    cap: int = SKIP_CAP,
) -> tuple[str, LoadReport]:
    """Replay the fetches that started on ``run_date`` and land their records as one
    JSON snapshot folder. Returns the folder and the replies read, records kept and records
    written. A date with no records is refused."""
    read, kept = _Counted(), _Counted()
    records = pages.page_records(read(pages.pages_of_date(reply_table, run_date)), page_size, cap)
    folder = recall_landing_folder(root, run_date)
    written = snapshots.land_json(kept(records), folder)
    return folder, LoadReport("land_recalls", {"rows_read": read.rows, "rows_kept": kept.rows, "rows_written": written})


def land_outbreaks(lines: DataFrame, root: str, run_date: str = DEFAULT_RUN_DATE) -> tuple[str, LoadReport]:
    """Parse the CSV export lines by header, keep food outbreaks and land them as one CSV
    snapshot under their export headers. Returns the folder and the lines read, kept and
    written."""
    read, kept = _Counted(), _Counted()
    food = kept(read(exports.parse_exports(lines)).where(F.col("primary_mode") == "Food"))
    folder = outbreak_landing_folder(root, run_date)
    # The export headers, plus where each row came from (the raw loader picks the 17
    # fields by header and ignores the rest).
    written = snapshots.land_csv(
        food.select("file_name", "line_no", *[F.col(n).alias(h) for h, n in OUTBREAK_HEADERS.items()]), folder
    )
    return folder, LoadReport("land_outbreaks", {"rows_read": read.rows, "rows_kept": kept.rows, "rows_written": written})


def land_recall_api(spark: SparkSession, root: str, run_date: str, **options: str) -> str:
    """Fetch all records of the live API and land them as the snapshot of ``run_date``.

    ``options`` are those of the ``recall_api`` source, such as ``url``. Returns the folder.
    """
    folder = recall_landing_folder(root, run_date)
    n = snapshots.land_json(read_recall_api(spark, **options), folder)
    log.info("landed %s recall records in %s", n, folder)
    return folder


def land_outbreak_files(spark: SparkSession, paths: list[str], root: str, run_date: str) -> str:
    """Land the food outbreaks of CSV export files as the snapshot of ``run_date``.

    Each file has its own header line, so files may order their columns differently; a column
    that a file lacks is empty. Returns the folder.
    """
    rows = None
    for path in paths:
        table = snapshots.read_csv_records(spark, path)
        # This leaves out the header lines too.
        part = raw.conform(table, list(OUTBREAK_HEADERS)).where("`Primary Mode` = 'Food'")
        rows = part if rows is None else rows.unionByName(part)
    if rows is None:
        raise snapshots.EmptySnapshotError("no export files to land")
    folder = outbreak_landing_folder(root, run_date)
    log.info("landed %s outbreaks in %s", snapshots.land_csv(rows, folder), folder)
    return folder


def load_raw_recalls(
    spark: SparkSession, landing_folder: str, table_path: str, run_ts: str = raw.DEFAULT_RUN_TS
) -> LoadReport:
    """Replace the raw recall table with the day's landed records (22 texts + load time)."""
    snap = snapshots.read_json_snapshot(spark, landing_folder, pages.RECORD_SCHEMA)
    return _load("raw_fda_recalls", snap, lambda rows: raw.raw_recalls(rows, run_ts), table_path)


def load_raw_outbreaks(
    spark: SparkSession, landing_folder: str, table_path: str, run_ts: str = raw.DEFAULT_RUN_TS
) -> LoadReport:
    """Replace the raw outbreak table with the day's landed CSV rows (17 texts + load time)."""
    snap = snapshots.read_csv_snapshot(spark, landing_folder)
    return _load("raw_cdc_outbreaks", snap, lambda rows: raw.raw_outbreaks(rows, run_ts), table_path)


def _load(step: str, snapshot: DataFrame, conform: Callable[[DataFrame], DataFrame], table_path: str) -> LoadReport:
    """Replaces a raw table; rows read are counted at the snapshot, rows written at the table."""
    read = _Counted()
    written = raw.replace_table(conform(read(snapshot)), table_path)
    report = LoadReport(step, {"rows_read": read.rows, "rows_written": written})
    log.info("%s: %s", step, report.counts)
    return report


# Jobs over a folder of input tables.


LANDED_RECORD_SCHEMA = (
    "fetch_id bigint, query_skip bigint, record_index int, " + ", ".join(f"{f} string" for f in RECALL_FIELDS)
)


def recall_page_ingest(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Replay every recorded fetch, land its records as one JSON snapshot per fetch date,
    and return the landed records with their fetch, offset and position.

    Pages taken, records, reported total and cap flag of each fetch go to ``reports/fetches``.
    """
    replies = read_table(spark, folder, RECALL_PAGES)
    root = (root or run_folder(spark, "recall_page_ingest")).rstrip("/")
    landing = f"{root}/landing"
    taken = F.coalesce(F.expr(f"last_skip_taken div {PAGE_SIZE} + 1"), F.lit(0))
    versioned.write_parquet(pages.fetch_audit(replies).withColumn("pages_taken", taken), f"{root}/reports/fetches")
    # One row per fetch, whatever its size.
    dates: dict[str, list[int]] = {}
    for r in pages.fetch_dates(replies).collect():
        dates.setdefault(r["fetch_date"].isoformat(), []).append(r["fetch_id"])
    landed = []
    for day, fetches in sorted(dates.items()):
        try:
            # The filter reaches the scan, so each reply is parsed for its own date only.
            day_folder, _ = land_recalls(replies.where(F.col("fetch_id").isin(fetches)), landing, day)
        except versioned.EmptyWriteError:
            continue  # this fetch got no records; the others still count
        landed.append(snapshots.read_json_snapshot(spark, day_folder, LANDED_RECORD_SCHEMA))
    if not landed:
        raise snapshots.EmptySnapshotError("no fetch to land")
    out = landed[0]
    for more in landed[1:]:
        out = out.unionByName(more)
    return out


def outbreak_export_ingest(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Food outbreak lines of the CSV exports, fields found by header, landed as one CSV
    snapshot for run date 2026-08-03 and returned as landed.

    Lines read and kept of each file go to ``reports/export_files``.
    """
    root = (root or run_folder(spark, "outbreak_export_ingest")).rstrip("/")
    lines = read_table(spark, folder, OUTBREAK_EXPORT)
    day_folder, _ = land_outbreaks(lines, f"{root}/landing")
    per_file = exports.parse_exports(lines).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines_read"), F.count_if(F.col("primary_mode") == "Food").alias("lines_kept")
    )
    versioned.write_parquet(per_file, f"{root}/reports/export_files")
    snap = snapshots.read_csv_snapshot(spark, day_folder)
    return snap.select(
        F.col("file_name"),
        F.col("line_no").cast("long").alias("line_no"),
        *[F.col(f"`{h}`").alias(n) for h, n in OUTBREAK_HEADERS.items()],
    )


def page_fetch_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Requests, errors, retries, records and cap flag per recorded fetch."""
    return pages.fetch_audit(read_table(spark, folder, RECALL_PAGES))


def schema_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Keys carried by fetched records against the 22 expected recall fields."""
    return pages.key_report(read_table(spark, folder, RECALL_PAGES), RECALL_FIELDS)


def export_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Header and line checks per outbreak export file."""
    return exports.export_file_report(read_table(spark, folder, OUTBREAK_EXPORT))


def recall_raw_load(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Land the run date's fetch, load it as the raw recall table and return that table."""
    root = (root or run_folder(spark, "recall_raw_load")).rstrip("/")
    landing, _ = land_recalls(read_table(spark, folder, RECALL_PAGES), f"{root}/landing")
    load_raw_recalls(spark, landing, f"{root}/raw/fda_recalls")
    return raw.read_raw(spark, f"{root}/raw/fda_recalls")


def outbreak_raw_load(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Land the outbreak exports, load them as the raw outbreak table and return it."""
    root = (root or run_folder(spark, "outbreak_raw_load")).rstrip("/")
    landing, _ = land_outbreaks(read_table(spark, folder, OUTBREAK_EXPORT), f"{root}/landing")
    load_raw_outbreaks(spark, landing, f"{root}/raw/cdc_outbreaks")
    return raw.read_raw(spark, f"{root}/raw/cdc_outbreaks")


def outbreak_file_load(
    spark: SparkSession, paths: list[str], root: str, run_date: str = DEFAULT_RUN_DATE, run_ts: str = raw.DEFAULT_RUN_TS
) -> DataFrame:
    """Land the food outbreaks of downloaded CSV exports, load them as the raw outbreak table and
    return it. Fields come through unchanged, line breaks included."""
    root = root.rstrip("/")
    landing = land_outbreak_files(spark, paths, f"{root}/landing", run_date)
    load_raw_outbreaks(spark, landing, f"{root}/raw/cdc_outbreaks", run_ts)
    return raw.read_raw(spark, f"{root}/raw/cdc_outbreaks")


def load_step_counts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Rows read, kept and written by each landing and raw-load step of run date
    2026-08-03, from the recorded replies and exports in ``folder``, counted while they are
    written. For the recall landing, rows read are API replies and rows kept are the records
    taken from them; a raw load keeps all that it reads."""
    root = (root or run_folder(spark, "load_step_counts")).rstrip("/")
    recall_day, recalls = land_recalls(read_table(spark, folder, RECALL_PAGES), f"{root}/landing")
    outbreak_day, outbreaks = land_outbreaks(read_table(spark, folder, OUTBREAK_EXPORT), f"{root}/landing")
    reports = [
        recalls,
        outbreaks,
        load_raw_recalls(spark, recall_day, f"{root}/raw/fda_recalls"),
        load_raw_outbreaks(spark, outbreak_day, f"{root}/raw/cdc_outbreaks"),
    ]
    rows = [(r.step, r.counts["rows_read"], r.counts.get("rows_kept", r.counts["rows_read"]), r.counts["rows_written"]) for r in reports]
    return spark.createDataFrame(rows, "step string, rows_read long, rows_kept long, rows_written long")


def recall_extra_fields(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Land the fetched recall records whole, as the API sent them, and list what they hold
    besides the 22 recall fields."""
    root = (root or run_folder(spark, "recall_extra_fields")).rstrip("/")
    versioned.write_parquet(pages.whole_records(read_table(spark, folder, RECALL_PAGES)), f"{root}/landing/whole_recalls")
    return pages.extra_fields(versioned.read_parquet(spark, f"{root}/landing/whole_recalls"))
