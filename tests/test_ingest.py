"""Landing and loading: replay of API pages, CSV exports, snapshots and raw tables."""

import csv
import json
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from eventlag.plans import ingest
from eventlag.schemas import NA_TOKENS, OUTBREAK_HEADERS, RECALL_FIELDS
from eventlag.sources import pages, raw, snapshots


def _walk_pages(rows, page_size=100, cap=26_000):
    """Plain-Python replay of the paging rules, used as the expected answer."""
    by_fetch = {}
    for r in sorted(rows, key=lambda r: r["request_id"]):
        by_fetch.setdefault(r["fetch_id"], []).append(r)
    out = []
    for fetch, replies in by_fetch.items():
        skip = 0
        while skip < cap:
            first = next((r for r in replies if r["query_skip"] == skip and r["http_status"] == 200), None)
            if first is None:
                break
            try:
                results = json.loads(first["body"]).get("results")
            except ValueError:
                results = None
            if not results:
                break
            for i, rec in enumerate(results):
                rec = rec or {}
                vals = []
                for f in RECALL_FIELDS:
                    v = rec.get(f)
                    vals.append(v if v is None or isinstance(v, str) else json.dumps(v))
                out.append((fetch, skip, i, *vals))
            skip += page_size
    return sorted(out, key=repr)


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_page_replay_matches_plain_walk(spark, request, folder):
    path = request.getfixturevalue(folder)
    rows = pq.read_table(f"{path}/recall_pages.parquet").to_pylist()
    got = sorted((tuple(r) for r in ingest.recall_page_ingest(spark, path).collect()), key=repr)
    assert got == _walk_pages(rows)


def test_page_walk_stops_at_gap_error_and_empty_page(spark):
    def body(n, total=500):
        recs = [{"recall_number": f"F-{n}-{i}", "state": "" if i == 0 else "OH"} for i in range(2)]
        return json.dumps({"meta": {"results": {"skip": n, "limit": 100, "total": total}}, "results": recs})

    # Made-up replies: a retried offset, a repeated page, a gap at 300 and a later page.
    replies = [
        (1, 9, 0, 503, '{"error": {"code": "x", "message": "busy"}}'),
        (2, 9, 0, 200, body(0)),
        (3, 9, 100, 200, body(100)),
        (4, 9, 100, 200, body(999)),
        (5, 9, 200, 200, body(200)),
        (6, 9, 400, 200, body(400)),
        (7, 8, 0, 200, json.dumps({"meta": {}, "results": []})),
    ]
    df = spark.createDataFrame(
        [(r, f, "2026-08-03 07:00:00", s, 100, h, b) for r, f, s, h, b in replies],
        "request_id long, fetch_id long, fetched_at string, query_skip long, page_limit int, http_status int, body string",
    ).withColumn("fetched_at", raw.timestamp_literal("2026-08-03 07:00:00"))
    got = pages.page_records(df).select("fetch_id", "query_skip", "record_index", "recall_number", "state").collect()
    assert sorted(tuple(r) for r in got) == [
        (9, 0, 0, "F-0-0", ""),
        (9, 0, 1, "F-0-1", "OH"),
        (9, 100, 0, "F-100-0", ""),
        (9, 100, 1, "F-100-1", "OH"),
        (9, 200, 0, "F-200-0", ""),
        (9, 200, 1, "F-200-1", "OH"),
    ]
    audit = {r["fetch_id"]: r for r in pages.fetch_audit(df).collect()}
    assert audit[9]["requests"] == 6 and audit[9]["error_replies"] == 1
    assert audit[9]["retried_skips"] == 2 and audit[9]["repeated_pages"] == 1
    assert audit[9]["records_taken"] == 6 and audit[9]["last_skip_taken"] == 200
    assert audit[9]["cap_reached"] is False and audit[9]["short_by"] == 494
    assert audit[8]["records_taken"] == 0 and audit[8]["last_skip_taken"] is None


def _parse_exports_plainly(rows):
    """Plain-Python CSV reading by header, used as the expected answer."""
    files = {}
    for r in rows:
        files.setdefault(r["file_name"], []).append(r)
    out = []
    for name, lines in files.items():
        lines.sort(key=lambda r: r["line_no"])
        header = next(csv.reader([lines[0]["line"].lstrip("\ufeff")]))
        for r in lines[1:]:
            fields = next(csv.reader([r["line"]]), [])
            rec = {}
            for h, col in OUTBREAK_HEADERS.items():
                v = fields[header.index(h)] if h in header and header.index(h) < len(fields) else None
                rec[col] = None if v is None or v == "" or v in NA_TOKENS else v
            if rec["primary_mode"] == "Food":
                out.append((name, r["line_no"], *rec.values()))
    return sorted(out, key=repr)


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_export_parse_matches_csv_module(spark, request, folder):
    path = request.getfixturevalue(folder)
    rows = pq.read_table(f"{path}/outbreak_export.parquet").to_pylist()
    got = sorted((tuple(r) for r in ingest.outbreak_export_ingest(spark, path).collect()), key=repr)
    assert got == _parse_exports_plainly(rows)


def test_raw_loads_round_trip_the_landed_rows(spark, mid_dir):
    records = ingest.recall_page_ingest(spark, mid_dir).select(*RECALL_FIELDS)
    loaded = ingest.recall_raw_load(spark, mid_dir)
    stamps = {r[0] for r in loaded.select("ingested_at").distinct().collect()}
    assert len(stamps) == 1
    assert sorted(map(tuple, loaded.drop("ingested_at").collect()), key=repr) == sorted(
        map(tuple, records.collect()), key=repr
    )
    lines = ingest.outbreak_export_ingest(spark, mid_dir).drop("file_name", "line_no")
    outbreaks = ingest.outbreak_raw_load(spark, mid_dir).drop("ingested_at")
    assert sorted(map(tuple, outbreaks.collect()), key=repr) == sorted(map(tuple, lines.collect()), key=repr)


def test_snapshot_rerun_replaces_only_its_day_and_refuses_empty(spark):
    root = tempfile.mkdtemp(prefix="snap-")
    day1 = snapshots.day_folder(root, "fda", "recalls", "2026-08-03")
    day2 = snapshots.day_folder(root, "fda", "recalls", "2026-08-10")
    df = spark.createDataFrame([("a",), ("b",)], "recall_number string")
    snapshots.land_json(df, day1)
    snapshots.land_json(df, day2)
    snapshots.land_json(df.limit(1), day1)
    schema = "recall_number string"
    assert snapshots.read_json_snapshot(spark, day1, schema).count() == 1
    assert snapshots.read_json_snapshot(spark, day2, schema).count() == 2
    with pytest.raises(snapshots.EmptySnapshotError):
        snapshots.land_json(df.limit(0), day2)
    assert snapshots.read_json_snapshot(spark, day2, schema).count() == 2
    table = os.path.join(root, "raw")
    raw.replace_table(df, table)
    raw.replace_table(df.limit(1), table)
    assert raw.read_raw(spark, table).count() == 1
    with pytest.raises(snapshots.EmptySnapshotError):
        raw.replace_table(df.limit(0), table)
    assert raw.read_raw(spark, table).count() == 1


def test_api_source_reads_pages_on_executors(spark, mid_dir):
    from eventlag.sources.api import read_recall_api

    folder = tempfile.mkdtemp(prefix="pages-")
    taken = pages.taken_pages(spark.read.parquet(f"{mid_dir}/recall_pages.parquet"))
    first = taken.select("query_skip", "request_id").collect()
    bodies = {
        r.request_id: r.body for r in spark.read.parquet(f"{mid_dir}/recall_pages.parquet").select("request_id", "body").collect()
    }
    for r in first:
        with open(os.path.join(folder, f"{r.query_skip}.json"), "w", encoding="utf-8") as fh:
            fh.write(bodies[r.request_id])
    got = read_recall_api(spark, pages_dir=folder, pages_per_partition="2")
    want = ingest.recall_page_ingest(spark, mid_dir).drop("fetch_id")
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
    # An empty page ends the walk even when later pages exist.
    with open(os.path.join(folder, "100.json"), "w", encoding="utf-8") as fh:
        fh.write('{"meta": {"results": {"total": 600}}, "results": []}')
    assert {r.query_skip for r in read_recall_api(spark, pages_dir=folder).collect()} == {0}


def test_json_snapshot_layouts(spark):
    folder = tempfile.mkdtemp(prefix="json-array-")
    # Made-up records in one indented JSON array, as a single-machine loader lands them.
    records = [{"recall_number": "F-1", "state": ""}, {"recall_number": "F-2", "city": "Ashton", "extra": 1}]
    with open(os.path.join(folder, "recalls.json"), "w", encoding="utf-8") as fh:
        json.dump(records, fh, indent=2)
    got = snapshots.read_json_snapshot(spark, folder, pages.RECORD_SCHEMA, layout="array")
    rows = sorted((r.recall_number, r.state, r.city) for r in got.collect())
    assert rows == [("F-1", "", None), ("F-2", None, "Ashton")]
    with pytest.raises(ValueError):
        snapshots.read_json_snapshot(spark, folder, pages.RECORD_SCHEMA, layout="guess")


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_export_file_report_matches_plain_reading(spark, request, folder):
    path = request.getfixturevalue(folder)
    rows = pq.read_table(f"{path}/outbreak_export.parquet").to_pylist()
    files = {}
    for r in rows:
        files.setdefault(r["file_name"], []).append(r)
    standard = list(OUTBREAK_HEADERS)
    want = {}
    for name, lines in files.items():
        lines.sort(key=lambda r: r["line_no"])
        head = lines[0]["line"]
        names = [h for h in next(csv.reader([head.lstrip("\ufeff")])) if h != ""]
        data = lines[1:]
        pos = names.index("Primary Mode") if "Primary Mode" in names else None
        food = 0
        for r in data:
            fields = next(csv.reader([r["line"]]), [])
            if pos is not None and pos < len(fields) and fields[pos] == "Food":
                food += 1
        repeated = sum(1 for a, b in zip(data, data[1:]) if a["line"] == b["line"])
        want[name] = (
            head.startswith("\ufeff"),
            [h for h in standard if h not in names],
            [h for h in names if h not in standard],
            names == standard,
            len(data),
            food,
            repeated,
        )
    got = {r.file_name: tuple(r)[1:] for r in ingest.export_file_report(spark, path).collect()}
    assert got == want


def test_api_walk_does_not_trust_the_reported_total(spark):
    from eventlag.sources.api import read_recall_api

    # Made-up pages: the first reports no total, the second one that is too low.
    folder = tempfile.mkdtemp(prefix="pages-")
    for skip, meta in ((0, {}), (100, {"results": {"total": 3}})):
        with open(os.path.join(folder, f"{skip}.json"), "w", encoding="utf-8") as fh:
            json.dump({"meta": meta, "results": [{"recall_number": f"F-{skip + i}"} for i in range(3)]}, fh)
    assert read_recall_api(spark, pages_dir=folder).count() == 6


def test_live_sources_land_and_load(spark):
    # Made-up API pages and export files; the second file orders its columns differently.
    root, folder = tempfile.mkdtemp(prefix="live-"), tempfile.mkdtemp(prefix="pages-")
    with open(os.path.join(folder, "0.json"), "w", encoding="utf-8") as fh:
        json.dump({"results": [{"recall_number": "F-1", "state": ""}, {"recall_number": "F-2"}]}, fh)
    landed = ingest.land_recall_api(spark, root, "2026-08-10", pages_dir=folder)
    report = ingest.load_raw_recalls(spark, landed, f"{root}/recalls")
    assert report.counts == {"rows_read": 2, "rows_written": 2}
    assert {(r.recall_number, r.state) for r in raw.read_raw(spark, f"{root}/recalls").collect()} == {("F-1", ""), ("F-2", None)}

    heads = list(OUTBREAK_HEADERS)
    for name, order, mark in (("a.csv", heads, "\ufeff"), ("b.csv", heads[::-1], "")):
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            fh.write(mark)
            out = csv.DictWriter(fh, order)
            out.writeheader()
            for mode in ("Food", "Water"):
                out.writerow({h: f'{name}, "{h}"' for h in heads} | {"Primary Mode": mode})
    files = [os.path.join(folder, n) for n in ("a.csv", "b.csv")]
    landed = ingest.land_outbreak_files(spark, files, root, "2026-08-10")
    ingest.load_raw_outbreaks(spark, landed, f"{root}/outbreaks")
    rows = raw.read_raw(spark, f"{root}/outbreaks").collect()
    assert sorted(r.year for r in rows) == [f'{n}, "{heads[list(OUTBREAK_HEADERS.values()).index("year")]}"' for n in ("a.csv", "b.csv")]
    assert {r.primary_mode for r in rows} == {"Food"}


def test_jobs_with_a_root_go_on_from_their_last_run(spark, small_dir):
    from eventlag.plans import jobs

    root = tempfile.mkdtemp(prefix="root-")
    first = jobs.recall_upsert_merge(spark, small_dir, f"{root}/merge").count()
    files = sorted(os.listdir(f"{root}/merge/current_recalls"))
    assert jobs.recall_upsert_merge(spark, small_dir, f"{root}/merge").count() == first
    assert sorted(os.listdir(f"{root}/merge/current_recalls")) == files
    staged = jobs.incremental_stage_recalls(spark, small_dir, f"{root}/staged").count()
    runs = sorted(os.listdir(f"{root}/staged"))
    assert jobs.incremental_stage_recalls(spark, small_dir, f"{root}/staged").count() == staged
    assert sorted(os.listdir(f"{root}/staged")) == runs


def test_jobs_replace_their_tables(spark, small_dir):
    from eventlag.plans import jobs

    made = {
        "gold.mart_lag_by_pathogen": jobs.mart_lag_by_pathogen,
        "raw.pathogen_mapping": jobs.keyword_seed_load,
        "quarantine.recalls": jobs.recall_quarantine,
    }
    for name, job in made.items():
        job(spark, small_dir)
        rows = job(spark, small_dir).count()
        assert spark.table(name).count() == rows


def test_line_breaks_quotes_and_edge_spaces_come_through_landing_and_loading(spark):
    # Made-up fields that a CSV reader can trip over.
    texts = ["ham\nand cheese", "two\r\nbreaks\n", 'a "quoted", part', "  edges  ", "\n", " ", "a\\", '"', "x\ry", "plain", "", "N/A"]
    header = [*OUTBREAK_HEADERS, "Notes"]
    lines = []
    for i, text in enumerate(texts):
        row = dict.fromkeys(header, "") | {"Year": str(i), "Primary Mode": "Food", "Food Vehicle": text, "Animal Type": "last", "Notes": "more\nlines"}
        lines.append(",".join('"' + row[h].replace('"', '""') + '"' for h in header))
    lines.append(lines[0].replace('"Food"', '"Water"'))
    root = tempfile.mkdtemp(prefix="csv-breaks-")
    with open(f"{root}/export.csv", "w", encoding="utf-8", newline="") as out:
        out.write("\n".join([",".join(header), *lines]) + "\n")
    rows = ingest.outbreak_file_load(spark, [f"{root}/export.csv"], root).collect()
    assert {int(r.year): r.food_vehicle for r in rows} == dict(enumerate(texts[:-2])) | {len(texts) - 2: None, len(texts) - 1: None}
    assert len(rows) == len(texts) and {r.animal_type for r in rows} == {"last"} and len(rows[0]) == len(OUTBREAK_HEADERS) + 1


def test_a_csv_file_with_line_breaks_in_fields_is_shared_among_tasks(spark):
    from eventlag.sources import snapshots

    # Made-up notes; breaks, quotes and blank lines fall anywhere in a block or a part of it.
    notes = ["plain", "two\nlines", 'a "b"\n\n"c",\n', "\n", '"', "x\r\ny\rz", "", 'é\n"', " edge "]
    rows = [(str(i), notes[i * i % len(notes)] * (i % 3 + 1), notes[i % len(notes)]) for i in range(400)]
    root = tempfile.mkdtemp(prefix="csv-shared-")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        for end in ("\n", "\r\n", "\r"):
            path = f"{root}/{len(end)}{ord(end[0])}.csv"
            with open(path, "w", encoding="utf-8", newline="") as out:
                writer = csv.writer(out, lineterminator=end)
                writer.writerows([("id", "first note", "last"), *rows])
            shared = snapshots.read_csv_records(spark, path, lines_together=7)
            assert shared.columns == ["id", "first note", "last"]
            found = {tuple(x or "" for x in r) for r in shared.where("id != 'id'").collect()}
            assert found == set(rows) and shared.count() == len(rows) + 1
        blocks = spark.read.text(f"{root}/110.csv", lineSep="\n")
        assert blocks.rdd.getNumPartitions() >= 10
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_steps_count_what_they_read_keep_and_write(spark):
    # Made up: three replies with two records each (one an error), and five export lines, three of them food.
    import datetime as dt

    at = dt.datetime(2026, 8, 3, 7, tzinfo=dt.timezone.utc)
    page = json.dumps({"results": [{"recall_number": "F-1"}, {"recall_number": "F-2"}]})
    replies = [(1, 1, at, 0, 100, 200, page), (2, 1, at, 100, 100, 503, "{}"), (3, 1, at, 100, 100, 200, page)]
    root = tempfile.mkdtemp(prefix="counts-")
    spark.createDataFrame(replies, "request_id long, fetch_id long, fetched_at timestamp, query_skip long, page_limit int, http_status int, body string").write.parquet(f"{root}/recall_pages.parquet")
    lines = ["Primary Mode,Year", "Food,2001", "Water,2002", "Food,2003", "food,2004", "Food,2005"]
    spark.createDataFrame([("a.csv", i + 1, x) for i, x in enumerate(lines)], "file_name string, line_no long, line string").write.parquet(f"{root}/outbreak_export.parquet")
    counts = {r.step: tuple(r)[1:] for r in ingest.load_step_counts(spark, root).collect()}
    assert counts == {"land_recalls": (3, 4, 4), "land_outbreaks": (5, 3, 3), "raw_fda_recalls": (4, 4, 4), "raw_cdc_outbreaks": (3, 3, 3)}


def test_fields_outside_the_known_ones_are_kept(spark):
    # Made-up records with fields that the recall table has no column for.
    records = [{"status": "x", "new": 'say "é"\n', "none": None, "deep": {"a": [1, {}, "b c"]}, "empty": ""}, None, {"status": "y"}, {"new": False}]
    replies = spark.createDataFrame([(1, 7, 0, 200, json.dumps({"results": records}))], "request_id long, fetch_id long, query_skip long, http_status int, body string")
    whole = pages.whole_records(replies)
    assert {tuple(r) for r in pages.extra_fields(whole).collect()} == {
        (7, 0, 0, "new", 'say "é"\n'), (7, 0, 0, "none", None), (7, 0, 0, "deep", '{"a":[1,{},"b c"]}'), (7, 0, 0, "empty", ""), (7, 0, 3, "new", "false"),
    }
    assert [r[0] for r in whole.orderBy("record_index").select(pages.record_field("status")).collect()] == ["x", None, "y", None]
