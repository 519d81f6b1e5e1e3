"""Scalar column functions on odd values."""

import datetime as dt

from pyspark.sql import functions as F

from eventlag import functions as E


def _one(spark, expr, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_compact_dates(spark):
    values = ["20150101", "20150231", "2015-01-01", "", None, "20150101\n", " 2015010", "00000000", "20241231"]
    got = _one(spark, E.parse_compact_date("v"), values)
    assert got == [dt.date(2015, 1, 1), None, None, None, None, None, None, None, dt.date(2024, 12, 31)]
    assert _one(spark, E.parse_compact_date(F.col("v")), values) == got


def test_whole_numbers(spark):
    values = ["5", "5.0", "12.5", " 7", "1,200", "unknown", "", None, "-3", "99999999999"]
    assert _one(spark, E.whole_number("v"), values) == [5, 5, 13, 7, None, None, None, None, -3, None]


def test_rounded_ratio_halves_away_from_zero(spark):
    df = spark.createDataFrame([(5, 2), (-5, 2), (1, 3), (0, 7), (-1, 30), (2, 0), (1, 20), (3, 20)], "a long, b long")
    got = [r[0] for r in df.select(E.rounded_ratio(F.col("a"), F.col("b"))).collect()]
    assert got == [2.5, -2.5, 0.3, 0.0, 0.0, None, 0.1, 0.2]
    assert str(got[4]) == "0.0"


def test_text_helpers(spark):
    values = ["Norovirus;Salmonella", "Salmonella", ";x", None, " Listeria ; Vibrio"]
    assert _one(spark, E.first_token("v"), values) == ["Norovirus", "Salmonella", "", None, " Listeria "]
    assert _one(spark, E.default_unknown("v"), [None, "Unknown", "Beef"]) == ["Unknown", "Unknown", "Beef"]
    assert _one(spark, E.severity_flag("v"), ["Class I", "Class I ", "class i", None, "Class II"]) == [
        True, False, False, False, False,
    ]
    assert _one(spark, E.missing_to_null("v"), ["", "NA", "n/a", "None", " NA", "na", "7"]) == [
        None, None, None, None, " NA", "na", "7",
    ]


def test_contains_is_literal_and_case_blind(spark):
    df = spark.createDataFrame(
        [("E.coli O157", "E. coli"), ("Lactobacillus", "Bacillus"), ("SALMONELLA", "salmonella"), (None, "x")],
        "t string, k string",
    )
    assert [r[0] for r in df.select(E.contains_ci("t", "k")).collect()] == [False, True, True, None]


def test_firm_keys_merge_spellings(spark):
    # Made-up firm names in several spellings (composed and decomposed accents).
    values = ["Café Foods, Inc.", "CAFÉ FOODS INC", "  café   foods inc. ", ".,", None]
    got = _one(spark, E.firm_key("v"), values)
    assert got[0] == got[1] == got[2] == "café foods inc"
    assert got[3] is None and got[4] is None


def test_utc_date_ignores_session_zone(spark):
    ts = dt.datetime(2026, 8, 3, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    assert df.select(E.utc_date(F.col("t"))).first()[0] == dt.date(2026, 8, 3)


def test_month_start(spark):
    df = spark.createDataFrame([(2010, 1), (2010, 13), (2010, None), (None, 5)], "y int, m int")
    got = [r[0] for r in df.select(E.month_start_date(F.col("y"), F.col("m"))).collect()]
    assert got == [dt.date(2010, 1, 1), None, None, None]
