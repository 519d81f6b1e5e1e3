"""Waits of outbreaks for recalls against plain versions that look at every pair."""

import collections
import datetime as dt
import statistics

import pytest

from eventlag.operators import keywords, matching, staging, suggestions, summaries, waits
from eventlag.sources.tables import OUTBREAK_RAW, PATHOGEN_KEYWORDS, RECALL_RAW, read_table

DAY = dt.timedelta(days=1)


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def tables(request, spark):
    folder = request.getfixturevalue(request.param)
    raw_outbreaks, raw_recalls = (read_table(spark, folder, t) for t in (OUTBREAK_RAW, RECALL_RAW))
    return (
        staging.dated_outbreaks(raw_outbreaks).checkpoint(),
        staging.stage_recalls(raw_recalls).checkpoint(),
        keywords.load_dictionary(read_table(spark, folder, PATHOGEN_KEYWORDS)).checkpoint(),
        raw_outbreaks,
        raw_recalls,
    )


@pytest.fixture(scope="module")
def plain(tables):
    """Per outbreak its date and, per category, the days of all recalls that share a keyword."""
    outbreaks, staged, dictionary, *_ = tables
    words = [(p.lower(), f.lower(), c) for p, f, c in dictionary.collect() if None not in (p, f, c)]
    by_word = collections.defaultdict(set)
    dates = set()
    for r in staged.select("reason_for_recall", "recall_initiation_date").collect():
        if r[1]:
            dates.add(r[1])
            for _, f, _ in words:
                if f in (r[0] or "").lower():
                    by_word[f].add(r[1])
    found = []
    for day, text, _ in outbreaks.collect():
        days = collections.defaultdict(set)
        for p, f, c in words:
            if day and p in text.lower():
                days[c] |= by_word[f]
        found.append((day, days))
    return found, min(dates), max(dates)


def test_chance_baseline(tables, plain):
    want = collections.defaultdict(lambda: [0, 0, 0])
    for day, categories in plain[0]:
        for c, days in categories.items():
            want[c][0] += 1
            want[c][1] += any(0 <= (d - day).days <= 180 for d in days)
            want[c][2] += any(1 <= (day - d).days <= 181 for d in days)
    for r in waits.match_chance_baseline(*tables[:3]).collect():
        n, after, before = want.pop(r.pathogen_category)
        assert (r.tagged_outbreaks, r.matched_after, r.matched_before) == (n, after, before)
        assert r.excess_share == pytest.approx((after - before) / n)
    assert not want


def test_both_ends_of_both_windows_count(spark):
    # Made up: each outbreak has one recall of its own agent, on or just beyond an end of a window.
    agents = {"alpha": 0, "beta": 180, "gamma": 181, "delta": -1, "theta": -181, "kappa": -182}
    day = dt.date(2020, 6, 1)
    outbreaks = spark.createDataFrame([(day, a, dt.datetime(2026, 1, 1)) for a in agents], "outbreak_date date, pathogen_raw string, ingested_at timestamp")
    found = spark.createDataFrame([(a, a, day + n * DAY) for a, n in agents.items()], "recall_number string, reason_for_recall string, recall_initiation_date date")
    dictionary = spark.createDataFrame([(a, a, a) for a in agents], "pathogen_keyword string, fda_keyword string, pathogen_category string")
    rows = {r.pathogen_category: (r.matched_after, r.matched_before) for r in waits.match_chance_baseline(outbreaks, found, dictionary).collect()}
    assert rows == {"alpha": (1, 0), "beta": (1, 0), "gamma": (0, 0), "delta": (0, 1), "theta": (0, 1), "kappa": (0, 0)}


def test_wait_curve(tables, plain):
    found, first, last = plain
    ends = collections.defaultdict(list)
    for day, categories in found:
        if not day or not first <= day <= last:
            continue
        era = "before_2011" if day.year < 2011 else "2011_to_2017" if day.year < 2018 else "from_2018"
        for c, days in categories.items():
            wait = min(((d - day).days for d in days if 0 <= (d - day).days <= 180), default=None)
            ends[c, era].append((min(180, (last - day).days), False) if wait is None else (wait, True))
    want = {}
    for key, waited in ends.items():
        left = 1.0
        for day in sorted({d for d, recalled in waited if recalled}):
            at_risk, ended = sum(d >= day for d, _ in waited), sum(w == (day, True) for w in waited)
            left *= 1 - ended / at_risk
            want[*key, day] = (at_risk, ended, pytest.approx(left))
    got = waits.recall_wait_curve(*tables[:3]).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == want and len(got) == len(want)


def test_lag_after_each_load_equals_a_match_of_its_own(spark, tables):
    *_, dictionary, raw_outbreaks, raw_recalls = tables
    got = collections.defaultdict(dict)
    every = raw_outbreaks.select("ingested_at").union(raw_recalls.select("ingested_at"))
    for r in waits.lag_as_known_by_load(*tables[:3], every).collect():
        got[r.loaded_through][r.pathogen_category] = tuple(r)[2:]
    loads = sorted({r[0] for t in (raw_outbreaks, raw_recalls) for r in t.select("ingested_at").distinct().collect()})
    for load in {loads[0], loads[1], loads[len(loads) // 2], loads[-1]}:
        known = [t.where(t.ingested_at <= load) for t in (raw_outbreaks, raw_recalls)]
        matched = matching.earliest_match(staging.stage_outbreaks(known[0]), staging.stage_recalls(known[1]), dictionary)
        want = {r.pathogen_category: tuple(r)[1:] for r in summaries.lag_by_pathogen_category(matched).collect()}
        assert got.get(load, {}) == want
    totals = [sum(r[0] for r in got[t].values()) for t in loads]
    assert totals == sorted(totals)


def test_a_better_recall_of_a_later_load_replaces_the_match(spark):
    # Made up: two alike outbreaks, one loaded later, and three recalls that come load by load.
    load = lambda n: dt.datetime(2026, 1, n)
    outbreaks = spark.createDataFrame([(dt.date(2020, 1, 1), "a", load(n)) for n in (1, 3)], "outbreak_date date, pathogen_raw string, ingested_at timestamp")
    rows = [("F-3", "x", dt.date(2020, 1, 31), load(2)), ("F-2", "x", dt.date(2020, 2, 9), load(3)), ("F-1", "y", dt.date(2020, 1, 31), load(4)), ("F-0", "x", dt.date(2020, 1, 5), load(5))]
    found = spark.createDataFrame(rows, "recall_number string, reason_for_recall string, recall_initiation_date date, ingested_at timestamp")
    dictionary = spark.createDataFrame([("a", "x", "One"), ("a", "y", "Two")], "pathogen_keyword string, fda_keyword string, pathogen_category string")
    got = [(r[0].day, *r[1:]) for r in waits.lag_as_known_by_load(outbreaks, found, dictionary).orderBy("loaded_through").collect()]
    assert got == [(2, "One", 1, 30.0, 30.0), (3, "One", 2, 30.0, 30.0), (4, "Two", 2, 30.0, 30.0), (5, "One", 2, 4.0, 4.0)]


def test_timeline_equals_the_candidates(tables):
    _, staged, dictionary, raw_outbreaks, _ = tables
    numbered = staging.stage_outbreaks(raw_outbreaks).checkpoint()
    days = collections.defaultdict(lambda: collections.defaultdict(set))
    for r in matching.match_candidates(numbered, staged, dictionary).collect():
        days[r.outbreak_id][r.recall_initiation_date].add(r.recall_number)
    want = {i: (sorted(d), [len(d[x] - {None}) for x in sorted(d)]) for i, d in days.items()}
    timeline = waits.outbreak_recall_timeline(numbered, staged, dictionary)
    rows = timeline.collect()
    assert {r.outbreak_id: (r.recall_days, r.recalls_per_day) for r in rows} == want and len(rows) == len(want)
    lags = {r.outbreak_id: r.days_to_recall for r in matching.earliest_match(numbered, staged, dictionary).collect()}
    assert lags == {r.outbreak_id: (r.recall_days[0] - r.outbreak_date).days for r in rows}


def test_indexed_keywords_find_the_same_rows(spark, tables, monkeypatch):
    outbreaks, staged, dictionary, *_ = tables
    extra = [("Esch", "e", "Short"), ("e.", "", "Empty"), ("no such agent", "ö", "None"), ("Norovirus", "%_'\\", "Odd"), ("Norovirus", "Norovirus", "Again"), ("Norovirus", None, "Null")]
    words = dictionary.unionByName(spark.createDataFrame(extra, dictionary.schema))
    for rows, text, word in ((outbreaks, "pathogen_raw", "pathogen_keyword"), (staged.select("reason_for_recall", "status"), "reason_for_recall", "fda_keyword")):
        counts = []
        for longest in (64, 0):
            monkeypatch.setattr(keywords, "INLINE_KEYWORDS", longest)
            counts.append(collections.Counter(map(tuple, keywords.tag(rows, text, words, word, ["pathogen_category"]).collect())))
        assert counts[0] == counts[1] and counts[0]


def test_median_of_an_even_count(spark):
    outbreaks = spark.createDataFrame([(dt.date(2020, 1, n), "a", dt.datetime(2026, 1, 1)) for n in (1, 2, 5, 9)], "outbreak_date date, pathogen_raw string, ingested_at timestamp")
    found = spark.createDataFrame([("F-1", "a", dt.date(2020, 1, 10), dt.datetime(2026, 1, 1))], "recall_number string, reason_for_recall string, recall_initiation_date date, ingested_at timestamp")
    dictionary = spark.createDataFrame([("a", "a", "c")], "pathogen_keyword string, fda_keyword string, pathogen_category string")
    row = waits.lag_as_known_by_load(outbreaks, found, dictionary).first()
    assert row.median_days_to_recall == statistics.median([9, 8, 5, 1])


def test_suggestions_name_spellings_that_no_keyword_catches(spark):
    # Made up: the dictionary knows "E. coli" and misses three other ways to name agents.
    day = lambda n: dt.date(2020, 1, 1) + n * DAY
    texts = ["Escherichia coli, Shiga toxin", "Listeria monocytogenes; Escherichia coli", "Vibrio cholerae", "Unknown", "Listeria monocytogenes"]
    outbreaks = spark.createDataFrame([(day(0), t, dt.datetime(2026, 1, 1)) for t in texts], "outbreak_date date, pathogen_raw string, ingested_at timestamp")
    reasons = [("F-1", "E.coli O157", 5), ("F-2", "E.\u00a0coli found", 9), ("F-3", "E. coli", 1), ("F-4", "L. monocytogenes", 181), ("F-5", "may hold Vibrio", 180), ("F-6", "Unknown cause", 2), ("F-7", None, 2)]
    found = spark.createDataFrame([(n, t, day(d)) for n, t, d in reasons], "recall_number string, reason_for_recall string, recall_initiation_date date")
    dictionary = spark.createDataFrame([("Escherichia", "E. coli", "Bacterial")], "pathogen_keyword string, fda_keyword string, pathogen_category string")
    assert [tuple(r) for r in suggestions.keyword_suggestions(outbreaks, found, dictionary).collect()] == [
        ("Escherichia coli", "E.coli", "Bacterial", 2, 1, 2), ("Escherichia coli", "E.\u00a0coli", "Bacterial", 2, 1, 2), ("Vibrio", "Vibrio", None, 1, 1, 1),
    ]
