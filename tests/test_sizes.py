"""Work that must not pile up in one task or be done per row, seen in plans and partitions of small tables."""

import datetime as dt
import re

from pyspark.sql import functions as F

from eventlag.operators import estimates, matching, models, versions
from eventlag.schemas import RECALL_FIELDS

DICTIONARY = "pathogen_keyword string, fda_keyword string, pathogen_category string"
OUTBREAK = (
    "outbreak_id long, outbreak_date date, outbreak_year int, outbreak_month int, state string, pathogen_raw string, "
    "food_category string, illnesses int, hospitalizations int, deaths int"
)
RECALL = (
    "recall_number string, recall_initiation_date date, recalling_firm string, classification string, "
    "is_high_severity boolean, product_description string, reason_for_recall string"
)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _tables(spark, outbreak_days, recall_days):
    day = lambda n: dt.date(2020, 1, 1) + dt.timedelta(n)
    outbreaks = [(i, day(n), 2020, 1, "Ohio", "Salmonella", None, i, 0, 0) for i, n in enumerate(outbreak_days)]
    recalls = [(f"F-{n}", day(n), "Firm", "Class I", True, "eggs", "salmonella") for n in recall_days]
    return (
        spark.createDataFrame(outbreaks, OUTBREAK),
        spark.createDataFrame(recalls, RECALL),
        spark.createDataFrame([("Salmonella", "salmonella", "Bacterial")], DICTIONARY),
    )


def test_candidates_of_one_keyword_are_spread_over_tasks(spark):
    found = matching.match_candidates(*_tables(spark, [0, 1], range(-20, 200)))
    rows = found.withColumn("task", F.spark_partition_id()).collect()
    assert sorted((r.outbreak_id, r.days_to_recall) for r in rows) == [(i, n) for i in (0, 1) for n in range(181)]
    assert len({r.task for r in rows}) > 2


def test_no_sketch_per_recall_number(spark):
    rows = [(2020, "a", "1"), (2020, "b", "1"), (2020, "b", None), (2021, "a", None), (None, "a", "2"), (2022, None, "3")]
    found = estimates.distinct_firms(spark.createDataFrame(rows, "recall_year int, recalling_firm string, recall_number string"))
    assert [tuple(r) for r in found.collect()] == [(2020, 2, 1), (2021, 1, 0)]
    sketches = re.findall(r"keys=\[([^]]*)\], functions=\[[^]]*approx_count_distinct", _plan(found))
    assert all("recall_number" not in keys for keys in sketches)


def test_lag_model_computes_its_matches_once(spark):
    computed = spark.sparkContext.accumulator(0)

    @F.udf("int")
    def counted(days):
        computed.add(1)
        return days

    rows = [(n, "Viral", "Fish", "Class I", "Ohio", 2000 + n % 9, n % 7) for n in range(40)]
    matched = spark.createDataFrame(rows, ["outbreak_id", *models.LAG_FEATURES, "outbreak_year", "days_to_recall"])
    found = models.lag_model(matched.withColumn("days_to_recall", counted("days_to_recall"))).collect()
    assert {r.outbreak_id: r.days_to_recall for r in found} == {n: n % 7 for n in range(40)}
    assert computed.value == 40


def test_merge_shuffles_the_table_once(spark):
    row = lambda number, status: (*[{"recall_number": number, "status": status}.get(f) for f in RECALL_FIELDS],)
    fields = ", ".join(f"{f} string" for f in RECALL_FIELDS)
    current = spark.createDataFrame([(*row("F-1", ""), dt.datetime(2026, 1, 5)), (*row("F-2", "a"), dt.datetime(2026, 1, 5))], f"{fields}, ingested_at timestamp")
    fetched = spark.createDataFrame([row("F-1", None), row("F-2", "a"), row("F-3", "b")], fields)
    merged = versions.merge_actions(current, fetched, buckets=4)
    assert {r.recall_number: (r.status, r.action) for r in merged.collect()} == {"F-1": (None, "replaced"), "F-2": ("a", "kept"), "F-3": ("b", "inserted")}
    assert len(re.findall(r"Exchange hashpartitioning", _plan(versions.merge_actions(current, fetched, buckets=4)))) == 1
