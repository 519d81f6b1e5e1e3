"""Number expressions: lenient integer casts, exact rounding and exact medians."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def whole_number(text: Column | str) -> Column:
    """The whole number a text spells, rounded half up; anything else is NULL.

    Edge spaces are ignored, ``'5.0'`` is 5 and ``'12.5'`` is 13, while ``'1,200'``,
    ``'unknown'`` and ``''`` are NULL. Going through ``decimal(38,0)`` matters: a plain
    integer cast of ``'2.0'`` is NULL, which would empty every total.
    """
    c = F.col(text) if isinstance(text, str) else text
    return F.trim(c).try_cast("decimal(38,0)").try_cast("int")


def rounded_ratio(numerator: Column, denominator: Column, places: int = 1) -> Column:
    """``numerator / denominator`` rounded to ``places`` decimals, halves away from zero.

    Computed with exact integer division on ``decimal(38,0)``, so the rounding is right
    for any group size (a double mean can land on the wrong side of a half). A zero
    result is ``0.0``, never ``-0.0``; a zero or NULL denominator gives NULL.
    """
    scale = 10**places
    num = numerator.cast("decimal(38,0)")
    den = denominator.cast("decimal(38,0)")
    two_scale = F.lit(2 * scale).cast("decimal(38,0)")
    two = F.lit(2).cast("decimal(38,0)")
    quotient = F.call_function("div", F.abs(num) * two_scale + den, den * two)
    signed = F.when(num < 0, -quotient).otherwise(quotient)
    return F.when(den != 0, signed.cast("double") / F.lit(float(scale)))


def exact_median(col: Column | str) -> Column:
    """Exact median; the midpoint of the two middle values for an even count.

    ``median`` keeps one count per distinct value in its buffer, so for lags bounded
    by the match window the partial aggregates stay small at any data size.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.median(c).cast("double")
