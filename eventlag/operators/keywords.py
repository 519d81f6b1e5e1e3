"""Keyword tagging: pair text rows with the dictionary rows whose keyword they contain.

The test is a literal, case-insensitive substring test with no equality key. A short
dictionary is compiled into the projection itself: one ``contains`` per keyword on the row's
lower-cased text. That keeps tagging a narrow, code-generated step with no join or shuffle.

A long one is indexed instead. A text can only contain a keyword if it contains every three
letters in a row of it, so each keyword is filed under its rarest three letters. The distinct
texts look up the threes that they hold by an equality join, and only the keywords found there
are tested. Both ways give the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: Longest dictionary that is compiled into the projection.
INLINE_KEYWORDS = 64


def load_dictionary(df: DataFrame) -> DataFrame:
    """The three dictionary columns, texts unchanged (case and spaces kept)."""
    return df.select(
        F.col("pathogen_keyword").cast("string"),
        F.col("fda_keyword").cast("string"),
        F.col("pathogen_category").cast("string"),
    )


class Dictionary:
    """A keyword dictionary, read once; ``rows`` holds its rows."""

    def __init__(self, df: DataFrame):
        self.df = df
        self.rows = [r.asDict() for r in df.collect()]


def as_dictionary(dictionary: DataFrame | Dictionary) -> Dictionary:
    return dictionary if isinstance(dictionary, Dictionary) else Dictionary(dictionary)


def tag(
    rows: DataFrame,
    text_col: str,
    dictionary: DataFrame | Dictionary,
    keyword_col: str,
    carry: list[str] | None = None,
) -> DataFrame:
    """One row per (row, dictionary row) where lower(text) contains lower(keyword).

    The output has the columns of ``rows`` plus ``keyword_col`` and ``carry`` (further
    dictionary columns). NULL texts and NULL keywords never match. Repeated dictionary
    rows give repeated output rows.
    """
    cols = [keyword_col, *(carry or [])]
    found = F.explode("__hits").alias("__hit")
    return with_hits(rows, text_col, dictionary, cols).select(*[F.col(f"`{c}`") for c in rows.columns], found).select(
        *[F.col(f"`{c}`") for c in rows.columns], *[F.col(f"__hit.{c}").alias(c) for c in cols]
    )


def with_hits(rows: DataFrame, text_col: str, dictionary: DataFrame | Dictionary, cols: list[str]) -> DataFrame:
    """``rows`` and ``__hits``: the ``cols`` of every dictionary row whose keyword (the first of
    ``cols``) the text contains; empty if there is none."""
    d = as_dictionary(dictionary)
    if len(d.rows) <= INLINE_KEYWORDS:
        return rows.withColumn("__hits", keyword_hits(text_col, d, cols[0], cols))
    hits = indexed_hits(rows.select(F.col(f"`{text_col}`").alias("__text")).where("__text is not null").distinct(), d, cols)
    joined = rows.join(hits, rows[f"`{text_col}`"] == hits["__text"], "left").drop("__text")
    return joined.withColumn("__hits", F.coalesce("__hits", F.array().cast(hits.schema["__hits"].dataType)))


def _letters(text: str, sizes: range | list[int]) -> str:
    """SQL for all distinct runs of so many letters in a text."""
    runs = [f"regexp_extract_all({text}, '(?s)(?=(.{{{n}}}))', 1)" if n else "array('')" for n in sizes]
    return f"array_distinct(concat({', '.join(runs)}))"


def indexed_hits(found: DataFrame, dictionary: Dictionary, cols: list[str]) -> DataFrame:
    """``__text, __hits`` for each ``__text`` that contains a keyword, by way of the index."""
    words = dictionary.df.select(*cols, F.lower(cols[0]).alias("__word")).where("__word is not null")
    filed = words.select("__word").distinct().selectExpr(
        "__word", f"explode(if(char_length(__word) < 3, array(__word), {_letters('__word', [3])})) as __run"
    )
    rarest = filed.join(filed.groupBy("__run").count(), "__run").groupBy("__word").agg(
        F.expr("min_by(__run, struct(count, __run))").alias("__run")
    )
    short = any(r[cols[0]] is not None and len(r[cols[0]]) < 3 for r in dictionary.rows)
    runs = found.select("__text", F.lower("__text").alias("__lower")).selectExpr(
        "__text", "__lower", f"explode({_letters('__lower', range(4) if short else [3])}) as __run"
    )
    hits = runs.join(words.join(rarest, "__word"), "__run").where("contains(__lower, __word)")
    return hits.groupBy("__text").agg(F.collect_list(F.struct(*cols)).alias("__hits"))


def distinct_keywords(dictionary: DataFrame | Dictionary, keyword_col: str) -> Dictionary:
    """The distinct values of one dictionary column, as a dictionary of its own."""
    d = as_dictionary(dictionary)
    seen = dict.fromkeys(r[keyword_col] for r in d.rows)
    out = Dictionary.__new__(Dictionary)
    out.df = d.df.select(keyword_col).distinct()
    out.rows = [{keyword_col: k} for k in seen]
    return out


def sql_string(value: str) -> str:
    """``value`` as a Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def keyword_hits(text_col: str, dictionary: Dictionary, keyword_col: str, cols: list[str]) -> Column:
    """An array with the ``cols`` of every dictionary row whose keyword the text contains,
    written as one SQL expression (parsed once); empty for NULL texts."""
    text = f"lower(`{text_col.replace('`', '``')}`)"
    hits = []
    for r in dictionary.rows:
        kw = r[keyword_col]
        if kw is None:
            continue
        fields = ", ".join(
            f"{sql_string(c)}, " + ("CAST(NULL AS STRING)" if r[c] is None else sql_string(r[c])) for c in cols
        )
        hits.append(f"CASE WHEN contains({text}, lower({sql_string(kw)})) THEN named_struct({fields}) END")
    if not hits:
        return F.array().cast(f"array<struct<{', '.join(f'{c}: string' for c in cols)}>>")
    return F.expr(f"array_compact(array({', '.join(hits)}))")
