"""Text expressions."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlag.schemas import NA_TOKENS


@F.pandas_udf(T.StringType())
def nfc(text: pd.Series) -> pd.Series:
    """Composed Unicode form (NFC), one Arrow batch at a time.

    Spark has no built-in Unicode normalisation; this is the only Python step of the
    firm-name jobs and runs vectorised on the executors.
    """
    return text.str.normalize("NFC")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def contains_ci(text: Column | str, keyword: Column | str) -> Column:
    """Literal substring test ignoring case; NULL on either side gives NULL.

    Not a word or pattern match: ``'E.coli'`` lacks ``'E. coli'`` and
    ``'Lactobacillus'`` contains ``'Bacillus'``.
    """
    return F.contains(F.lower(_col(text)), F.lower(_col(keyword)))


def first_token(text: Column | str, sep: str = ";") -> Column:
    """Text before the first ``sep``, untrimmed; the whole text when there is none."""
    return F.split_part(_col(text), F.lit(sep), F.lit(1))


def default_unknown(text: Column | str) -> Column:
    """NULL becomes ``'Unknown'`` and so merges with a literal ``'Unknown'``."""
    return F.coalesce(_col(text), F.lit("Unknown"))


def severity_sql(column: str) -> str:
    """SQL for the high-severity flag of a classification column."""
    return f"coalesce({column} = 'Class I', false)"


def severity_flag(classification: Column | str) -> Column:
    """True exactly for ``'Class I'`` (case and spaces count); false otherwise, NULL too."""
    if isinstance(classification, str):
        return F.expr(severity_sql(classification))
    return F.coalesce(classification == F.lit("Class I"), F.lit(False))


def missing_to_null(text: Column | str, tokens: list[str] | None = None) -> Column:
    """NULL for an empty field or one of the CSV missing-value tokens; other text unchanged."""
    c = _col(text)
    toks = NA_TOKENS if tokens is None else tokens
    return F.when((c != F.lit("")) & ~c.isin(toks), c)


def firm_key(name: Column | str) -> Column:
    """Key that merges spellings of one firm name.

    Composed Unicode form, lower case, ``.`` and ``,`` removed, runs of white space made
    one space, edge spaces trimmed. An empty result is NULL.
    """
    c = F.lower(nfc(_col(name)))
    c = F.regexp_replace(c, r"[.,]", "")
    c = F.trim(F.regexp_replace(c, r"\s+", " "))
    return F.when(c != F.lit(""), c)


def nulls_last_key(*cols: Column | str) -> Column:
    """A struct that orders rows by ``cols`` ascending with NULLs last in each.

    Struct comparison puts NULL fields first, so each value is preceded by its
    NULL flag. Use it with ``min``/``max``/``min_by`` for one-pass top-1 picks.
    Column names (dotted for struct fields) are written into one SQL expression.
    """
    if all(isinstance(c, str) for c in cols):
        parts = ", ".join(f"'n{i}', {c} IS NULL, 'v{i}', {c}" for i, c in enumerate(cols))
        return F.expr(f"named_struct({parts})")
    fields = []
    for i, c in enumerate(cols):
        cc = _col(c)
        fields.append(cc.isNull().alias(f"n{i}"))
        fields.append(cc.alias(f"v{i}"))
    return F.struct(*fields)
