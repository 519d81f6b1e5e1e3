"""Date expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def compact_date_sql(column: str) -> str:
    """SQL for the date a text column spells as exactly eight ASCII digits ``yyyyMMdd``."""
    return (
        f"CASE WHEN length({column}) = 8 AND translate({column}, '0123456789', '') = '' "
        f"THEN try_to_date({column}, 'yyyyMMdd') END"
    )


def parse_compact_date(text: Column | str) -> Column:
    """The calendar date spelled as exactly eight ASCII digits ``yyyyMMdd``.

    NULL, ``''``, other shapes (``2015-01-01``) and impossible dates (``20150231``)
    give NULL instead of failing the job.
    """
    if isinstance(text, str):
        return F.expr(compact_date_sql(text))
    eight_digits = (F.length(text) == 8) & (F.translate(text, "0123456789", "") == F.lit(""))
    return F.when(eight_digits, F.try_to_date(text, "yyyyMMdd"))


def month_start_date(year: Column, month: Column) -> Column:
    """First day of ``year``/``month``; NULL when either is NULL or out of range."""
    ok = year.between(1, 9999) & month.between(1, 12)
    return F.when(ok, F.make_date(year, month, F.lit(1)))


def days_between(start: Column, end: Column) -> Column:
    """Whole days from ``start`` to ``end`` (positive when ``end`` is later)."""
    return F.datediff(end, start)


def epoch_day(date: Column) -> Column:
    """Days since 1970-01-01 of a date."""
    return F.unix_date(date)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))
