"""The earliest match equals a brute-force search over all candidates, on random inputs."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventlag.operators import matching, staging
from eventlag.schemas import DEFAULT_DICTIONARY, OUTBREAK_FIELDS, RECALL_FIELDS

ETIOLOGIES = ["Salmonella enterica", "Norovirus;Salmonella", "SALMONELLA", "Listeria", "E.coli", "Escherichia coli", "Hepatitis A;Listeria", "Vibrio"]
REASONS = ["Salmonella", "listeria found", "E. coli O157", "E.coli", "Norovirus and Hepatitis A", "undeclared milk", None]
CLASSES = ["Class I", "Class II", None]
LOADED = dt.datetime(2026, 1, 5, 6, 0)

outbreak = st.tuples(st.sampled_from(["2010", "2011"]), st.one_of(st.none(), st.integers(1, 12).map(str)), st.sampled_from(ETIOLOGIES))
recall = st.tuples(
    st.sampled_from(["F-1", "F-2", "F-10", "F-9", None]),
    st.sampled_from(REASONS),
    st.dates(dt.date(2009, 12, 1), dt.date(2012, 6, 30)).map(lambda d: d.strftime("%Y%m%d")),
    st.sampled_from(CLASSES),
    st.sampled_from(["Firm A", "Firm B", None]),
)


def _brute(outbreaks, recalls):
    best = {}
    for o in outbreaks:
        if o.outbreak_date is None:
            continue
        for kw, fda, cat in DEFAULT_DICTIONARY:
            if kw.lower() not in o.pathogen_raw.lower():
                continue
            for r in recalls:
                if r.reason_for_recall is None or r.recall_initiation_date is None:
                    continue
                if fda.lower() not in r.reason_for_recall.lower():
                    continue
                days = (r.recall_initiation_date - o.outbreak_date).days
                if 0 <= days <= 180:
                    key = (days,) + tuple(
                        (v is None, v or "")
                        for v in (r.recall_number, cat, r.classification, r.recalling_firm, r.product_description, r.reason_for_recall)
                    )
                    if o.outbreak_id not in best or key < best[o.outbreak_id][0]:
                        best[o.outbreak_id] = (key, r.recall_number, cat, days)
    return {k: v[1:] for k, v in best.items()}


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(outbreak, min_size=1, max_size=12), st.lists(recall, min_size=1, max_size=15))
def test_earliest_match_equals_brute_force(spark, outbreak_rows, recall_rows):
    o_raw = [
        tuple({"year": y, "month": m, "state": "Ohio", "primary_mode": "Food", "etiology": e}.get(f) for f in OUTBREAK_FIELDS) + (LOADED,)
        for y, m, e in outbreak_rows
    ]
    r_raw = [
        tuple(
            {
                "recall_number": n, "reason_for_recall": reason, "recall_initiation_date": d, "classification": c,
                "recalling_firm": firm, "product_type": "Food",
            }.get(f)
            for f in RECALL_FIELDS
        )
        + (LOADED,)
        for n, reason, d, c, firm in recall_rows
    ]
    outbreaks = staging.stage_outbreaks(
        spark.createDataFrame(o_raw, ", ".join(f"{f} string" for f in OUTBREAK_FIELDS) + ", ingested_at timestamp")
    ).checkpoint()
    recalls = staging.stage_recalls(
        spark.createDataFrame(r_raw, ", ".join(f"{f} string" for f in RECALL_FIELDS) + ", ingested_at timestamp")
    )
    dictionary = spark.createDataFrame(DEFAULT_DICTIONARY, "pathogen_keyword string, fda_keyword string, pathogen_category string")
    got = {
        r.outbreak_id: (r.recall_number, r.pathogen_category, r.days_to_recall)
        for r in matching.earliest_match(outbreaks, recalls, dictionary).collect()
    }
    assert got == _brute(outbreaks.collect(), recalls.collect())


def test_outbreaks_are_not_broadcast_to_the_recall_days(spark, capsys):
    """However small they look: the recall days fill one task, which would get every match."""
    raw = spark.createDataFrame([("2020", "5", "Ohio", "Food", "Salmonella")], "year string, month string, state string, primary_mode string, etiology string")
    outbreaks = staging.stage_outbreaks(raw.select("*", *[F.lit(None).cast("string").alias(c) for c in OUTBREAK_FIELDS if c not in raw.columns], F.lit(LOADED).alias("ingested_at")))
    fields = {"product_type": "Food", "recall_number": "F-1", "recall_initiation_date": "20200601", "reason_for_recall": "Salmonella"}
    recalls = staging.stage_recalls(spark.range(1).select(*[F.lit(fields.get(c)).cast("string").alias(c) for c in RECALL_FIELDS], F.lit(LOADED).alias("ingested_at")))
    dictionary = spark.createDataFrame(DEFAULT_DICTIONARY, "pathogen_keyword string, fda_keyword string, pathogen_category string")
    matched = matching.earliest_match(outbreaks, recalls, dictionary).select("outbreak_id")
    assert matched.count() == 1
    capsys.readouterr()
    matched.explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join [fda_keyword" in line]
    assert len(joins) == 1 and "SortMergeJoin" in joins[0]
