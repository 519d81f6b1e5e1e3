"""Hand-worked edge cases through staging, matching, marts and checks.

The outbreak and recall rows are made up for the test; each one pins a rule.
"""

import datetime as dt

import pytest

from eventlag.operators import matching, outbreaks, quality, staging, summaries
from eventlag.schemas import DEFAULT_DICTIONARY, OUTBREAK_FIELDS, RECALL_FIELDS

N = None
# year, month, state, primary_mode, etiology, illnesses, hospitalizations, deaths, ifsac_category
OUTBREAKS = [
    ("2010", "1", "Ohio", "Food", "Salmonella enterica", "10", "2.0", "0.0", "Eggs"),
    ("2010", "10", "Ohio", "Food", "Listeria monocytogenes", "4", N, N, N),
    ("2010", "2", "Texas", "Food", "Campylobacter jejuni", "7", "1.0", "0.0", "Dairy"),
    ("2012", "3", "Iowa", "Food", "Escherichia coli, Shiga toxin-producing", "unknown", "5.0", "1.0", "Beef"),
    ("2012", "6", "Utah", "Food", "Norovirus Genogroup II;Salmonella enterica", "30", "3.0", "0.0", "Unknown"),
    ("2012", "7", "Utah", "Food", "Norovirus Genogroup II", "20", "0.0", "0.0", "Mollusks"),
    ("2012", "7", "Utah", "Food", "Norovirus Genogroup II", "20", "0.0", "0.0", "Mollusks"),
    ("2013", "5", "Maine", "Food", "Hepatitis A;Listeria monocytogenes", "6", "4.0", "1.0", "Fruits"),
    ("2013", "6", "Maine", "Food", "Vibrio parahaemolyticus", "3", "0.0", "0.0", "Mollusks"),
    ("2013", N, "Idaho", "Food", "Salmonella enterica", "9", "1.0", "0.0", "Eggs"),
    ("2012", "6", "Utah", "Water", "Salmonella enterica", "50", "1.0", "0.0", N),
    ("2012", "6", "Utah", "Food", "", "2", "0.0", "0.0", N),
    ("2012", "6", "Utah", "Food", N, "2", "0.0", "0.0", N),
    (N, "6", "Utah", "Food", "Salmonella enterica", "2", "0.0", "0.0", N),
]
# recall_number, classification, product_type, reason_for_recall, recalling_firm, recall_initiation_date
RECALLS = [
    ("F-9", "Class II", "Food", "Possible Salmonella", "Firm A", "20100101"),
    ("F-10", "Class I", "Food", "SALMONELLA found", "Firm B", "20100101"),
    ("F-11", "Class I", "Food", "Listeria monocytogenes", "Firm C", "20110330"),
    ("F-12", "Class II", "Food", "Campylobacter", "Firm D", "20100801"),
    ("F-13", "Class II", "Food", "Campylobacter", "Firm D", "20100131"),
    ("F-14", "Class I", "Food", "E.coli O157", "Firm E", "20120302"),
    ("F-15", "Class I", "Food", "E. coli O157:H7", "Firm E", "20120311"),
    ("F-16", "Class III", "Food", "Salmonella", "Firm F", "20120621"),
    ("F-17", "Class II", "Food", "Norovirus", "Firm G", "20120716"),
    ("F-18", "Not Yet Classified", "Food", "Listeria and Hepatitis A", "Firm H", "20130508"),
    ("F-19", N, "Food", N, N, "20130601"),
    ("F-19", "Class II", "Food", "Undeclared milk", "Firm I", "20130602"),
    ("D-1", "Class I", "Drugs", "Salmonella", "Firm J", "20120602"),
    ("F-20", "Class I", "Food", "Salmonella", "Firm K", ""),
    ("F-21", "Class I", "Food", "Salmonella", "Firm K", N),
]
OUTBREAK_COLS = ["year", "month", "state", "primary_mode", "etiology", "illnesses", "hospitalizations", "deaths", "ifsac_category"]
RECALL_COLS = ["recall_number", "classification", "product_type", "reason_for_recall", "recalling_firm", "recall_initiation_date"]
LOADED = dt.datetime(2026, 1, 5, 6, 0)


def _raw(spark, rows, cols, fields):
    full = []
    for r in rows:
        d = dict(zip(cols, r))
        full.append(tuple(d.get(f) for f in fields) + (LOADED,))
    schema = ", ".join(f"{f} string" for f in fields) + ", ingested_at timestamp"
    return spark.createDataFrame(full, schema)


@pytest.fixture(scope="module")
def golden(spark):
    outbreaks = staging.stage_outbreaks(_raw(spark, OUTBREAKS, OUTBREAK_COLS, OUTBREAK_FIELDS)).checkpoint()
    recalls = staging.stage_recalls(_raw(spark, RECALLS, RECALL_COLS, RECALL_FIELDS))
    dictionary = spark.createDataFrame(DEFAULT_DICTIONARY, "pathogen_keyword string, fda_keyword string, pathogen_category string")
    matched = matching.earliest_match(outbreaks, recalls, dictionary).checkpoint()
    return outbreaks, recalls, dictionary, matched


def test_staging_keeps_and_numbers(golden):
    outbreaks, recalls, _, _ = golden
    assert outbreaks.count() == 10
    assert recalls.count() == 12
    ids = {(r.outbreak_month, r.state): r.outbreak_id for r in outbreaks.collect() if r.outbreak_year == 2010}
    assert ids[(1, "Ohio")] == 1 and ids[(10, "Ohio")] == 2 and ids[(2, "Texas")] == 3
    row4 = outbreaks.where("outbreak_id = 4").first()
    assert row4.illnesses is None and row4.hospitalizations == 5
    assert outbreaks.where("outbreak_id = 10").first().outbreak_date is None


def test_earliest_match(golden):
    got = {r.outbreak_id: (r.recall_number, r.pathogen_category, r.days_to_recall) for r in golden[3].collect()}
    assert got == {
        1: ("F-10", "Bacterial", 0),
        2: ("F-11", "Bacterial", 180),
        4: ("F-15", "Bacterial", 10),
        5: ("F-16", "Bacterial", 20),
        6: ("F-17", "Viral", 15),
        7: ("F-17", "Viral", 15),
        8: ("F-18", "Bacterial", 7),
    }


def test_earliest_match_is_best_candidate(golden):
    outbreaks, recalls, dictionary, matched = golden
    cands = matching.match_candidates(outbreaks, recalls, dictionary).collect()
    assert all(0 <= c.days_to_recall <= 180 for c in cands)
    best = {}
    for c in cands:
        key = (c.days_to_recall, c.recall_number, c.pathogen_category)
        best[c.outbreak_id] = min(best.get(c.outbreak_id, key), key)
    got = {r.outbreak_id: (r.days_to_recall, r.recall_number, r.pathogen_category) for r in matched.collect()}
    assert got == best


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_marts(golden):
    matched = golden[3]
    assert _rows(summaries.mart_lag_by_pathogen(matched)) == [
        ("Bacterial", "Salmonella enterica", 1, 0.0, 0.0, 0, 0, 10, 2, 0),
        ("Bacterial", "Hepatitis A", 1, 7.0, 7.0, 7, 7, 6, 4, 1),
        ("Bacterial", "Escherichia coli, Shiga toxin-producing", 1, 10.0, 10.0, 10, 10, None, 5, 1),
        ("Viral", "Norovirus Genogroup II", 2, 15.0, 15.0, 15, 15, 40, 0, 0),
        ("Bacterial", "Norovirus Genogroup II", 1, 20.0, 20.0, 20, 20, 30, 3, 0),
        ("Bacterial", "Listeria monocytogenes", 1, 180.0, 180.0, 180, 180, 4, None, None),
    ]
    assert _rows(summaries.mart_lag_by_year(matched)) == [
        (2010, 2, 90.0, 90.0, 14, 2, None),
        (2012, 4, 15.0, 15.0, 70, 8, -75.0),
        (2013, 1, 7.0, 7.0, 6, 4, -8.0),
    ]
    assert sorted(_rows(summaries.mart_lag_by_food_category(matched)), key=lambda r: (r[3], r[0])) == [
        ("Eggs", "Bacterial", 1, 0.0, 0.0, 10, 2, 0),
        ("Fruits", "Bacterial", 1, 7.0, 7.0, 6, 4, 1),
        ("Beef", "Bacterial", 1, 10.0, 10.0, None, 5, 1),
        ("Mollusks", "Viral", 2, 15.0, 15.0, 40, 0, 0),
        ("Unknown", "Bacterial", 2, 100.0, 100.0, 34, 3, 0),
    ]
    assert _rows(summaries.mart_recall_severity(matched)) == [
        ("Not Yet Classified", False, "Bacterial", 1, 7.0, 7.0, 6, 4, 1),
        ("Class II", False, "Viral", 2, 15.0, 15.0, 40, 0, 0),
        ("Class III", False, "Bacterial", 1, 20.0, 20.0, 30, 3, 0),
        ("Class I", True, "Bacterial", 3, 63.3, 10.0, 14, 7, 1),
    ]


def test_checks_fail_exactly_four(golden):
    outbreaks, recalls, _, _ = golden
    report = {(r.model, r.column_name, r.check_name): (r.failures, r.passed) for r in quality.quality_report(recalls, outbreaks).collect()}
    failing = {k: v[0] for k, v in report.items() if not v[1]}
    assert len(report) == 9
    assert failing == {
        ("stg_fda_recalls", "recall_number", "unique"): 1,
        ("stg_fda_recalls", "classification", "accepted_values"): 1,
        ("stg_fda_recalls", "recalling_firm", "not_null"): 1,
        ("stg_cdc_outbreaks", "outbreak_date", "not_null"): 1,
    }


def test_sorted_outputs_are_ordered(golden):
    matched = golden[3]
    avgs = [r.avg_days_to_recall for r in summaries.mart_lag_by_pathogen(matched).collect()]
    assert avgs == sorted(avgs)
    years = [r.outbreak_year for r in summaries.mart_lag_by_year(matched).collect()]
    assert years == sorted(years)


def test_window_sensitivity_agrees_at_180(golden):
    outbreaks, recalls, dictionary, matched = golden
    rows = {r.window_days: r for r in matching.match_window_sensitivity(outbreaks, recalls, dictionary).collect()}
    assert rows[180].matched_outbreaks == matched.count()
    assert rows[30].matched_outbreaks == 6


def _floats(rows):
    return {tuple(float(v) if hasattr(v, "as_tuple") else v for v in r) for r in rows}


def test_lag_analyses(golden):
    matched = golden[3]
    assert _floats(_rows(summaries.lag_by_pathogen_year(matched))) == {
        ("Bacterial", 2010, 2, 90.0, 90.0, 14),
        ("Bacterial", 2012, 2, 15.0, 15.0, 30),
        ("Bacterial", 2013, 1, 7.0, 7.0, 6),
        ("Viral", 2012, 2, 15.0, 15.0, 40),
    }
    assert [tuple(r) for r in summaries.lag_by_state(matched).collect()] == [
        ("Maine", 1, 7.0, 7.0, 6),
        ("Iowa", 1, 10.0, 10.0, None),
        ("Utah", 3, 16.7, 15.0, 70),
        ("Ohio", 2, 90.0, 90.0, 14),
    ]
    # Bacterial: (10 * 0 + 4 * 180 + 30 * 20 + 6 * 7) / 50 days; the outbreak without a count is left out.
    assert _floats(_rows(summaries.illness_weighted_lag(matched))) == {("Bacterial", 4, 50, 27.2), ("Viral", 2, 40, 15.0)}
    assert _rows(summaries.lag_histogram(matched)) == [(0, 2, 2 / 7), (10, 3, 5 / 7), (20, 1, 6 / 7), (180, 1, 1.0)]
    assert _floats(_rows(summaries.lag_rolling_mean(matched))) == {(2010, 2, 2, 90.0), (2012, 4, 6, 40.0), (2013, 1, 5, 13.4)}
    trend = {r[0]: r[1:] for r in _rows(summaries.lag_trend(matched))}
    assert trend["Viral"] == (2, None)
    assert trend["Bacterial"] == (5, pytest.approx(-1114 / 36))
    won = {r.recall_number: (r.outbreaks_won, r.min_days, r.max_days) for r in summaries.recall_fanout(matched).collect()}
    assert won["F-17"] == (2, 15, 15) and won["F-11"] == (1, 180, 180) and len(won) == 6


def test_outbreak_analyses(golden):
    staged, _, dictionary, matched = golden
    assert set(_rows(outbreaks.state_year_counts(staged))) == {
        ("Ohio", 2010, 2, 14, 0), ("Texas", 2010, 1, 7, 0), ("Iowa", 2012, 1, None, 1),
        ("Utah", 2012, 3, 70, 0), ("Maine", 2013, 2, 9, 1), ("Idaho", 2013, 1, 9, 0),
    }
    listed = [tuple(r) for r in outbreaks.outbreak_pathogens(staged).where("outbreak_id = 5").orderBy("position").collect()]
    assert listed == [(5, 1, "Norovirus Genogroup II"), (5, 2, "Salmonella enterica")]
    # An outbreak with keywords of two categories counts once in each.
    assert set(_rows(outbreaks.outbreaks_by_year_category(staged, dictionary))) == {
        (2010, "Bacterial", 3, 21), (2012, "Bacterial", 2, 30), (2012, "Viral", 3, 70),
        (2013, "Bacterial", 2, 15), (2013, "Viral", 1, 6), (2013, "Untagged", 1, 3),
    }
    assert _rows(outbreaks.untagged_etiologies(staged, dictionary)) == [("Vibrio parahaemolyticus", 1, 3)]
    reasons = {(r.outbreak_id, r.reason) for r in outbreaks.unmatched_outbreaks(staged, matched, dictionary).collect()}
    assert reasons == {(3, "no_recall_in_window"), (10, "no_date")}
    shares = {r.outbreak_year: (r.tagged_outbreaks, r.matched_outbreaks) for r in outbreaks.matched_share_by_year(staged, matched, dictionary).collect()}
    assert shares == {2010: (3, 2), 2012: (4, 4), 2013: (2, 1)}
