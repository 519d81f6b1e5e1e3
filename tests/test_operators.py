"""Versions, merges, clusters, estimates, models and incremental staging."""

import datetime as dt
import math
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from eventlag.operators import clusters, estimates, incremental, matching, models, staging, versions
from eventlag.operators.keywords import load_dictionary
from eventlag.plans import jobs
from eventlag.schemas import RECALL_FIELDS
from eventlag.sources import versioned
from eventlag.sources.tables import OUTBREAK_RAW, PATHOGEN_KEYWORDS, RECALL_RAW, read_table

T1 = dt.datetime(2026, 1, 5, 6, 0)
T2 = dt.datetime(2026, 1, 12, 6, 0)
T3 = dt.datetime(2026, 1, 19, 6, 0)


def _recall_rows(spark, rows):
    """Raw recall rows from (recall_number, classification, status, ingested_at) tuples."""
    full = []
    for number, cls, status, ts in rows:
        rec = {f: None for f in RECALL_FIELDS}
        rec.update(recall_number=number, classification=cls, status=status, product_type="Food")
        full.append(tuple(rec[f] for f in RECALL_FIELDS) + (ts,))
    schema = ", ".join(f"{f} string" for f in RECALL_FIELDS) + ", ingested_at timestamp"
    return spark.createDataFrame(full, schema)


def test_history_versions_and_restatements(spark):
    raw = _recall_rows(
        spark,
        [
            ("F-1", "Class II", "Ongoing", T1),
            ("F-1", "Class II", "Ongoing", T1),
            ("F-1", "Class II", "Ongoing", T2),
            ("F-1", "Class I ", "Ongoing", T2),
            ("F-1", "Class II", "Terminated", T3),
            ("F-2", None, "Ongoing", T1),
            ("F-2", None, "Ongoing", T2),
            (None, "Class I", "Ongoing", T1),
        ],
    )
    hist = {(r.recall_number, r.version): r for r in versions.change_history(raw).collect()}
    # Within the T2 load, "Class I " sorts before "Class II", so F-1 has four versions.
    assert sorted(hist) == [("F-1", 1), ("F-1", 2), ("F-1", 3), ("F-1", 4), ("F-2", 1)]
    assert hist[("F-1", 1)].valid_to == T2 and hist[("F-1", 2)].classification == "Class I "
    assert hist[("F-1", 3)].classification == "Class II" and hist[("F-1", 3)].valid_to == T3
    assert hist[("F-1", 4)].is_current and hist[("F-1", 4)].valid_from == T3
    assert not hist[("F-1", 3)].is_current
    assert hist[("F-2", 1)].is_current and hist[("F-2", 1)].valid_to is None
    res = sorted(tuple(r) for r in versions.restatements(versions.change_history(raw)).collect())
    assert res == [("F-1", "Class I ", "Class II", T2), ("F-1", "Class II", "Class I ", T2)]
    latest = {r.recall_number: r for r in versions.latest_versions(raw).collect()}
    assert set(latest) == {"F-1", "F-2"}
    assert latest["F-1"].status == "Terminated"


def test_merge_diff_and_in_place_upsert(spark):
    current = versions.latest_versions(
        _recall_rows(spark, [("F-1", "Class II", "Ongoing", T1), ("F-2", "Class I", "Ongoing", T1)])
    )
    fetched_rows = [
        ("F-1", "Class II", "Terminated", 0, 0),
        ("F-1", "Class II", "Ongoing", 0, 1),
        ("F-3", "Class III", "Ongoing", 100, 0),
        ("F-2", "Class I", "Ongoing", 100, 1),
    ]
    base = {f: None for f in RECALL_FIELDS}
    recs = []
    for number, cls, status, skip, idx in fetched_rows:
        rec = dict(base, recall_number=number, classification=cls, status=status, product_type="Food")
        recs.append((1, skip, idx, *[rec[f] for f in RECALL_FIELDS]))
    schema = "fetch_id long, query_skip long, record_index int, " + ", ".join(f"{f} string" for f in RECALL_FIELDS)
    fetched = versions.fetched_current(spark.createDataFrame(recs, schema))
    actions = {r.recall_number: r.action for r in versions.merge_actions(current, fetched).collect()}
    assert actions == {"F-1": "kept", "F-2": "kept", "F-3": "inserted"}
    diff = {r.recall_number: (r.change_type, r.changed_fields) for r in versions.snapshot_diff(current, fetched).collect()}
    assert diff == {"F-1": ("unchanged", []), "F-2": ("unchanged", []), "F-3": ("new", [])}

    table = tempfile.mkdtemp(prefix="current-")
    versions.write_current_table(current, table, buckets=4)
    counts = versions.upsert_into(table, fetched, buckets=4)
    assert counts == {"inserted": 1, "replaced": 0, "kept": 2}
    assert versions.read_current_table(spark, table).count() == 3
    before = sorted(os.listdir(table))
    again = versions.upsert_into(table, fetched, buckets=4)
    assert again == {"inserted": 0, "replaced": 0, "kept": 3}
    assert sorted(os.listdir(table)) == before
    assert versions.read_current_table(spark, table).count() == 3


def _components(edges):
    """Union-find over (outbreak, recall) edges, as the expected answer."""
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for o, r in edges:
        a, b = find(("o", o)), find(("r", r))
        if a != b:
            parent[a] = b
    groups = {}
    for o, r in edges:
        groups.setdefault(find(("o", o)), set()).update({("o", o), ("r", r)})
    out = {}
    for members in groups.values():
        outs = sorted(m[1] for m in members if m[0] == "o")
        recs = sum(1 for m in members if m[0] == "r")
        for o in outs:
            out[o] = (outs[0], len(outs), recs)
    return out


@pytest.mark.parametrize("folder", ["small_dir", "mid_dir", "odd_dir"])
def test_clusters_match_union_find(spark, request, folder):
    path = request.getfixturevalue(folder)
    pairs = jobs.match_candidates(spark, path).select("outbreak_id", "recall_number").distinct()
    edges = {(r.outbreak_id, r.recall_number) for r in pairs.collect() if r.recall_number is not None}
    got = {r.outbreak_id: tuple(r)[1:] for r in jobs.shared_recall_clusters(spark, path).collect()}
    assert got == _components(edges)


def test_clusters_of_sparse_recalls_match_union_find(spark):
    # Made-up outbreaks and recalls, far enough apart to leave many small clusters.
    draw = random.Random(4)
    names = ["Salmonella", "Listeria", "Norovirus"]
    day = lambda: dt.date(2000, 1, 1) + dt.timedelta(draw.randrange(9000))
    outbreaks = [(i, day(), ";".join(draw.sample(names, draw.choice([1, 1, 1, 2])))) for i in range(60)]
    recalls = [(f"F-{draw.randrange(50)}", day(), draw.choice(names)) for _ in range(60)] + [(None, day(), names[0])]
    edges = {
        (o, r) for o, d, p in outbreaks for r, e, k in recalls if r and k in p and 0 <= (e - d).days <= 180
    }
    dictionary = spark.createDataFrame([(n, n, "x") for n in names], "pathogen_keyword string, fda_keyword string, pathogen_category string")
    found = clusters.recall_clusters(
        spark.createDataFrame(outbreaks, "outbreak_id long, outbreak_date date, pathogen_raw string"),
        spark.createDataFrame(recalls, "recall_number string, recall_initiation_date date, reason_for_recall string"),
        dictionary,
    )
    got = {r.outbreak_id: tuple(r)[1:] for r in found.collect()}
    assert got == _components(edges) and len({c for c, _, _ in got.values()}) > 5


def test_chain_graph_converges(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 120)], "a long, b long")
    assert {r.label for r in clusters.linked_groups(links).collect()} == {1}


@pytest.fixture(scope="module")
def matched_mid(spark, mid_dir):
    return jobs.earliest_match(spark, mid_dir).checkpoint()


def test_percentiles_within_rank_error(matched_mid):
    lags = {}
    for r in matched_mid.select("pathogen_category", "days_to_recall").collect():
        lags.setdefault(r[0], []).append(r[1])
    for r in estimates.lag_percentiles(matched_mid).collect():
        values = lags[r.pathogen_category]
        n = len(values)
        assert r.matched_outbreaks == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values
            assert sum(x < v for x in values) <= (q + 0.01) * n
            assert sum(x <= v for x in values) >= (q - 0.01) * n


def test_distinct_firms_within_five_percent(spark, mid_dir):
    staged = jobs.stg_recalls(spark, mid_dir)
    exact = {
        r[0]: (r[1], r[2])
        for r in staged.where("recall_year is not null and recalling_firm is not null")
        .groupBy("recall_year")
        .agg(F.count_distinct("recalling_firm"), F.count_distinct("recall_number"))
        .collect()
    }
    for r in estimates.distinct_firms(staged).collect():
        firms, recalls = exact[r.recall_year]
        assert abs(r.distinct_firms - firms) <= 0.05 * firms + 0.5
        assert r.recalls == recalls


def test_sample_mean_within_four_standard_errors(matched_mid):
    stats = {
        r[0]: (r[1], r[2])
        for r in matched_mid.groupBy("pathogen_category")
        .agg(F.avg("days_to_recall"), F.stddev_pop("days_to_recall"))
        .collect()
    }
    for r in estimates.sampled_mean_lag(matched_mid, 0.1).collect():
        mean, sd = stats[r.pathogen_category]
        assert abs(r.avg_days_to_recall - mean) <= 4 * sd / math.sqrt(r.sampled) + 1e-9


def test_lag_model_beats_the_mean_on_held_out_rows(matched_mid):
    scored = models.lag_model(matched_mid)
    train_mean = scored.where("split = 'train'").agg(F.avg("days_to_recall")).first()[0]
    test = scored.where("split = 'test'")
    model_err = test.agg(F.avg(F.abs(F.col("predicted_days") - F.col("days_to_recall")))).first()[0]
    base_err = test.agg(F.avg(F.abs(F.lit(train_mean) - F.col("days_to_recall")))).first()[0]
    assert test.count() > 0 and model_err < base_err


def test_reason_classifier_tells_pathogens_from_other_reasons(spark, mid_dir):
    dictionary = load_dictionary(read_table(spark, mid_dir, PATHOGEN_KEYWORDS))
    found = {r.reason_for_recall: r for r in models.reason_classifier(jobs.stg_recalls(spark, mid_dir), dictionary).collect()}
    tagged = [r for r in found.values() if r.source == "tagged"]
    assert sum(r.predicted_category != "None" for r in tagged) >= 0.9 * len(tagged)
    others = [r for t, r in found.items() if r.source == "untagged" and t.startswith(("Undeclared", "Mislabeling"))]
    assert others and sum(r.predicted_category == "None" for r in others) >= 0.9 * len(others)
    assert found["Possible E.coli O157:H7 contamination"].predicted_category == "Bacterial"


def test_incremental_staging_resumes_without_repeats(spark, mid_dir):
    raw = read_table(spark, mid_dir, RECALL_RAW)
    table = tempfile.mkdtemp(prefix="staged-")
    first = incremental.stage_next_load(raw, table)
    second = incremental.stage_next_load(raw, table)
    assert first < second
    third = incremental.stage_next_load(raw, table)
    # A run that stopped before committing: its version lacks the success marker.
    stopped = versioned.latest(spark, os.path.join(table, f"{incremental.PREFIX}{third}"))
    os.remove(os.path.join(stopped.replace("file:", "", 1), "_SUCCESS"))
    assert incremental.watermark(spark, table) == second
    incremental.stage_all_loads(raw, table)
    assert incremental.watermark(spark, table) > third
    got = sorted(map(tuple, incremental.read_staged(spark, table).collect()), key=repr)
    want = sorted(map(tuple, jobs.stg_recalls(spark, mid_dir).collect()), key=repr)
    assert got == want


def test_refresh_rerun_gives_same_counts(spark, small_dir):
    from eventlag.plans import refresh
    from eventlag.sources.tables import OUTBREAK_EXPORT, RECALL_PAGES

    root = tempfile.mkdtemp(prefix="refresh-")
    args = (
        read_table(spark, small_dir, RECALL_PAGES),
        read_table(spark, small_dir, OUTBREAK_EXPORT),
        read_table(spark, small_dir, PATHOGEN_KEYWORDS),
    )
    first = {r.relation: r.row_count for r in refresh.run_refresh(spark, *args, root).collect()}
    again = {r.relation: r.row_count for r in refresh.run_refresh(spark, *args, root).collect()}
    assert first == again and len(first) == 10
    assert spark.table("gold.mart_lag_by_pathogen").count() == first["mart_lag_by_pathogen"]
    assert spark.table("bronze.stg_fda_recalls").count() == first["stg_fda_recalls"]
    matched = versioned.read_parquet(spark, f"{root}/silver/int_outbreak_recall_matched/2026-08-03")
    assert matched.agg(F.sum("days_to_recall")).first()[0] is not None or first["int_outbreak_recall_matched"] == 0


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_match_plans_have_no_nested_loops_or_python(spark, small_dir):
    outbreaks = staging.stage_outbreaks(read_table(spark, small_dir, OUTBREAK_RAW))
    recalls = staging.stage_recalls(read_table(spark, small_dir, RECALL_RAW))
    dictionary = load_dictionary(read_table(spark, small_dir, PATHOGEN_KEYWORDS))
    for df in (
        matching.earliest_match(outbreaks, recalls, dictionary),
        matching.match_candidates(outbreaks, recalls, dictionary),
    ):
        plan = _plan(df)
        for bad in ("BroadcastNestedLoopJoin", "CartesianProduct", "ArrowEvalPython", "BatchEvalPython"):
            assert bad not in plan


def test_thousand_keyword_dictionary_compiles(spark):
    from eventlag.operators.keywords import Dictionary, tag

    # Made-up keywords: a thousand distinct words, one of which occurs in the text.
    words = [(f"kw{i:04d}", f"kw{i:04d}", "Bacterial") for i in range(1000)]
    dictionary = spark.createDataFrame(words, "pathogen_keyword string, fda_keyword string, pathogen_category string")
    rows = spark.createDataFrame([("r1", "contains KW0420 here"), ("r2", None)], "recall_number string, reason_for_recall string")
    d = Dictionary(dictionary)
    got = tag(rows, "reason_for_recall", d, "fda_keyword").select("recall_number", "fda_keyword").collect()
    assert [tuple(r) for r in got] == [("r1", "kw0420")]


def test_numbering_spreads_a_hot_group_of_identical_rows(spark):
    # Made-up rows: 3,000 identical rows plus 300 distinct ones.
    rows = [("2010", "1", "Ohio")] * 3000 + [("2011", str(m % 12 + 1), f"S{m}") for m in range(300)]
    df = spark.createDataFrame(rows, "year string, month string, state string")
    order = [F.col(c).asc_nulls_last() for c in ("year", "month", "state")]
    numbered = staging.number_rows(df, order, "rid", 8).withColumn("pid", F.spark_partition_id())
    ids = sorted(r.rid for r in numbered.select("rid").collect())
    assert ids == list(range(1, 3301))
    biggest = numbered.groupBy("pid").count().agg(F.max("count")).first()[0]
    assert biggest < 3000
    first_2011 = numbered.where("year = '2011'").agg(F.min("rid")).first()[0]
    assert first_2011 == 3001


def test_numbering_without_exchange_reuse_and_with_a_column_outside_the_order(spark, mid_dir):
    raw = read_table(spark, mid_dir, OUTBREAK_RAW)
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        order = [F.col(c).asc_nulls_last() for c in ("year", "month", "state")]
        ids = [r.rid for r in staging.number_rows(raw, order, "rid", 8).select("rid").collect()]
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert sorted(ids) == list(range(1, raw.count() + 1))
