"""Lag summaries over a few made-up matches, with values worked out by hand."""

import pytest

from eventlag.operators import summaries
from eventlag.plans import jobs

# outbreak year, pathogen category, food category, days to recall
MATCHES = [
    (2009, "Bacterial", "Beef", 10),
    (2010, "Bacterial", "Beef", 20),
    (2011, "Viral", "Fish", 90),
    (2017, "Viral", None, 30),
    (2018, "Bacterial", "Fish", 50),
]


@pytest.fixture(scope="module")
def matched(spark):
    return spark.createDataFrame(MATCHES, "outbreak_year int, pathogen_category string, food_category string, days_to_recall int")


def test_lag_by_pathogen_category(matched):
    rows = {r.pathogen_category: r.asDict() for r in summaries.lag_by_pathogen_category(matched).collect()}
    assert {k: float(r["avg_days_to_recall"]) for k, r in rows.items()} == {"Bacterial": 26.7, "Viral": 60.0}


def test_lag_by_era_cuts_before_2011_and_2018(matched):
    rows = [(r.era, float(r.avg_days_to_recall)) for r in summaries.lag_by_era(matched).collect()]
    assert rows == [("before_2011", 15.0), ("2011_to_2017", 60.0), ("from_2018", 50.0)]


def test_slowest_food_categories_ranks_exact_means(matched):
    rows = [(r["rank"], r.food_category) for r in summaries.slowest_food_categories(matched).collect()]
    assert rows == [(1, "Fish"), (2, "Unknown")]


def test_all_marts_come_from_one_match(spark, small_dir, monkeypatch):
    calls = []
    whole = jobs.matching.earliest_match
    monkeypatch.setattr(jobs.matching, "earliest_match", lambda *a: calls.append(a) or whole(*a))
    sizes = {r.mart: r.rows for r in jobs.lag_marts(spark, small_dir).collect()}
    assert len(calls) == 1 and len(sizes) == 4
    alone = jobs.mart_lag_by_year(spark, small_dir).collect()
    assert len(calls) == 2 and len(alone) == sizes["mart_lag_by_year"]
    assert jobs.mart_lag_by_year(spark, small_dir, "silver.int_outbreak_recall_matched").collect() == alone
