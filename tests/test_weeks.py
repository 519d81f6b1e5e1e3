"""Refreshes and the recall archive over several run dates."""

import collections
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from eventlag.operators import archive
from eventlag.plans import jobs, refresh, weeks
from eventlag.schemas import RECALL_FIELDS
from eventlag.sources import pages
from eventlag.sources.tables import OUTBREAK_EXPORT, PATHOGEN_KEYWORDS, RECALL_FETCHES, read_table


def _counts(rows):
    found = collections.defaultdict(dict)
    for r in rows.collect():
        found[r.run_date.isoformat()][r.relation] = r.row_count
    return found


def test_each_date_counts_as_on_empty_storage(spark, small_dir):
    root = tempfile.mkdtemp(prefix="weeks-")
    first, second = "2026-08-10", "2026-08-31"
    found = _counts(weeks.refresh_by_run_date(spark, small_dir, root, [first, "2026-08-24", second, "2030-01-01"]))
    # No reply of the third week succeeded, and nothing was fetched in 2030.
    assert set(found) == {first, second} and all(len(c) == 10 for c in found.values())
    assert spark.table("raw.raw_fda_recalls").count() == found[second]["raw_fda_recalls"]
    assert _counts(weeks.refresh_by_run_date(spark, small_dir, root, [first]))[first] == found[first]
    alone = refresh.run_refresh(
        spark, *(read_table(spark, small_dir, t) for t in (RECALL_FETCHES, OUTBREAK_EXPORT, PATHOGEN_KEYWORDS)), tempfile.mkdtemp(prefix="weeks-"), second
    )
    assert {r.relation: r.row_count for r in alone.collect()} == found[second]


def test_a_stopped_date_goes_on(spark, small_dir, monkeypatch):
    root, day = tempfile.mkdtemp(prefix="weeks-"), "2026-08-10"
    whole = refresh.matching.earliest_match
    monkeypatch.setattr(refresh.matching, "earliest_match", lambda *a: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        weeks.refresh_by_run_date(spark, small_dir, root, [day])
    monkeypatch.setattr(refresh.matching, "earliest_match", whole)
    monkeypatch.setattr(refresh.ingest, "land_recalls", lambda *a: 1 / 0)  # must not run again
    assert len(_counts(weeks.refresh_by_run_date(spark, small_dir, root, [day]))[day]) == 10


def _plain_archive(replies):
    records, dates = pages.page_records(replies).collect(), {r[0]: r[1] for r in pages.fetch_dates(replies).collect()}
    found = {}
    for r in sorted(records, key=lambda r: (dates[r.fetch_id], r.fetch_id, r.query_skip, r.record_index)):
        if r.recall_number is not None:
            row = found.setdefault(r.recall_number, {"dates": [], "ids": set(), "classes": []})
            row["fields"] = tuple(r[f] for f in RECALL_FIELDS)
            row["dates"].append(dates[r.fetch_id])
            row["ids"].add(r.fetch_id)
            if not row["classes"] or row["classes"][-1] != r.classification:
                row["classes"].append(r.classification)
    return {(*x["fields"], x["dates"][0], x["dates"][-1], len(x["ids"]), tuple(x["classes"])) for x in found.values()}


def _rows(archived):
    rows = [(*tuple(r)[:-1], tuple(r.classifications)) for r in archived.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_archive_equals_a_walk_over_all_records(spark, small_dir):
    want = _plain_archive(read_table(spark, small_dir, RECALL_FETCHES))
    assert _rows(jobs.recall_archive_rebuild(spark, small_dir)) == want
    assert spark.table("silver.recall_archive").count() == len(want)


def test_archive_does_not_depend_on_the_order_of_fetches(spark):
    # Made-up records: classes change back and forth, and a page repeats within a fetch.
    draw = random.Random(2)
    rows = [
        (fetch, skip, i, f"F-{draw.randrange(6)}" if draw.random() < 0.9 else None, draw.choice([None, "Class I", "Class II"]), f"{fetch}-{skip}-{i}")
        for fetch in range(8) for skip in (0, 100) for i in range(4)
    ]
    given = {"recall_number": "recall_number", "classification": "classification", "status": "status"}
    table = spark.createDataFrame(rows, "fetch_id long, query_skip long, record_index int, recall_number string, classification string, status string").select(
        "fetch_id", "query_skip", "record_index", *[F.col(f) if f in given else F.lit(None).cast("string").alias(f) for f in RECALL_FIELDS]
    ).checkpoint()
    dates = spark.range(8).select(F.col("id").alias("fetch_id"), F.expr("date_add(date'2026-01-01', int(7 * (id div 2)))").alias("fetch_date"))
    want = _rows(archive.archived_recalls(archive.archive_of(table, dates)))
    kept = None
    # Fetch 5 first comes cut short, and fetch 3 comes twice.
    for part in [table.where("fetch_id = 5 and query_skip = 0")] + [table.where(f"fetch_id = {n}") for n in (3, 7, 0, 5, 3, 1, 6, 2, 4)]:
        new = archive.archive_of(part, dates)
        kept = (archive.merged_archive(kept, new) if kept else new).checkpoint()
    assert _rows(archive.archived_recalls(kept)) == want


def test_archive_refresh_keeps_what_later_fetches_lack(spark, small_dir):
    root = tempfile.mkdtemp(prefix="weeks-")
    days = ["2026-08-10", "2026-08-31"]
    rows = weeks.archive_refresh(spark, small_dir, root, days).collect()
    sizes = {r.run_date.isoformat(): r.archived_recalls for r in rows}
    assert sorted(sizes) == days and sizes[days[0]] <= sizes[days[1]]
    again = weeks.archive_refresh(spark, small_dir, root, days[:1]).collect()
    assert {r.archived_recalls for r in again} == {sizes[days[1]]}
    last = {r.pathogen_category: tuple(r)[2:] for r in rows if r.run_date.isoformat() == days[1]}
    assert {r.pathogen_category: tuple(r)[2:] for r in again} == last
    assert spark.table("gold.mart_lag_by_year").count() > 0
