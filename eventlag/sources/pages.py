"""Recorded replies of the offset-paged recall API, replayed as records.

The API serves 100 records a page at offsets 0, 100, 200, ... . A fetch walks the
offsets in order, takes the first successful reply at each, and stops before the first
offset with no successful reply, with an empty or missing ``results`` array, or at the
offset cap. Each reply body is parsed once with an explicit schema; a fetch holds at
most cap / page size pages, so the per-fetch window that finds the unbroken run of
pages is bounded whatever the table size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlag.functions import utc_date
from eventlag.schemas import PAGE_SIZE, RECALL_FIELDS, SKIP_CAP

RECORD_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in RECALL_FIELDS])
PAGE_SCHEMA = T.StructType(
    [
        T.StructField(
            "meta",
            T.StructType(
                [
                    T.StructField(
                        "results",
                        T.StructType(
                            [
                                T.StructField("skip", T.LongType()),
                                T.StructField("limit", T.LongType()),
                                T.StructField("total", T.LongType()),
                            ]
                        ),
                    )
                ]
            ),
        ),
        T.StructField("results", T.ArrayType(RECORD_SCHEMA)),
    ]
)
META_SCHEMA = T.StructType([PAGE_SCHEMA["meta"]])
KEYS_SCHEMA = T.StructType(
    [T.StructField("results", T.ArrayType(T.MapType(T.StringType(), T.StringType())))]
)


#: A page whose records keep all their keys and values.
WHOLE_PAGE = "struct<results: array<variant>>"


def taken_pages(
    pages: DataFrame, page_size: int = PAGE_SIZE, cap: int = SKIP_CAP, schema: T.StructType | str = PAGE_SCHEMA
) -> DataFrame:
    """The pages a fetch takes: ``fetch_id, query_skip, request_id, page`` (body parsed by ``schema``).

    At each offset only the first reply with status 200 (least ``request_id``) counts;
    the walk stops at the first offset whose counted reply is missing or has no records,
    or that reaches ``cap``.
    """
    ok = pages.where(
        (F.col("http_status") == 200)
        & (F.col("query_skip") >= 0)
        & (F.col("query_skip") < cap)
        & (F.col("query_skip") % page_size == 0)
    )
    first = ok.groupBy("fetch_id", "query_skip").agg(
        F.min(F.struct("request_id", "body")).alias("__first")
    )
    parsed = first.select(
        "fetch_id",
        "query_skip",
        F.col("__first.request_id").alias("request_id"),
        F.from_json(F.col("__first.body"), schema).alias("page"),
    ).where(F.size(F.col("page.results")) > 0)
    in_order = Window.partitionBy("fetch_id").orderBy("query_skip")
    return (
        parsed.withColumn("__pos", F.row_number().over(in_order) - 1)
        .where(F.col("query_skip") == F.col("__pos") * page_size)
        .drop("__pos")
    )


def page_records(pages: DataFrame, page_size: int = PAGE_SIZE, cap: int = SKIP_CAP) -> DataFrame:
    """One row per record of the taken pages: ``fetch_id, query_skip, record_index`` and
    the 22 recall fields by name (absent or JSON null is NULL, ``''`` stays ``''``,
    other keys dropped, strings unescaped and otherwise verbatim)."""
    taken = taken_pages(pages, page_size, cap)
    return taken.select(
        "fetch_id",
        "query_skip",
        F.posexplode(F.col("page.results")).alias("record_index", "rec"),
    ).select(
        "fetch_id",
        "query_skip",
        F.col("record_index").cast("int").alias("record_index"),
        *[F.col(f"rec.{f}").alias(f) for f in RECALL_FIELDS],
    )


def whole_records(pages: DataFrame, page_size: int = PAGE_SIZE, cap: int = SKIP_CAP) -> DataFrame:
    """The records of ``page_records`` as the API sent them: ``record`` holds every key and value."""
    taken = taken_pages(pages, page_size, cap, WHOLE_PAGE)
    return taken.select("fetch_id", "query_skip", F.posexplode("page.results").alias("record_index", "record"))


def record_field(name: str) -> Column:
    """The text of one field of a whole ``record``; NULL if it lacks the field."""
    return _fields_of_record()[name].cast("string")


def extra_fields(records: DataFrame, known: list[str] | None = None) -> DataFrame:
    """One row per whole record and top-level key that is none of ``known`` (the 22 recall fields).

    ``value`` is the text of a string and the JSON text of anything else; NULL for JSON null.
    """
    return records.select("fetch_id", "query_skip", "record_index", F.explode(_fields_of_record()).alias("field", "found")).where(
        ~F.col("field").isin(known or RECALL_FIELDS)
    ).select("fetch_id", "query_skip", "record_index", "field", F.col("found").cast("string").alias("value"))


def _fields_of_record() -> Column:
    return F.expr("try_variant_get(record, '$', 'map<string, variant>')")


def fetch_dates(pages: DataFrame) -> DataFrame:
    """``fetch_id, fetch_date``: the UTC date a fetch started."""
    return pages.groupBy("fetch_id").agg(utc_date(F.min("fetched_at")).alias("fetch_date"))


def pages_of_date(pages: DataFrame, run_date: str) -> DataFrame:
    """Replies of the fetches that started on ``run_date`` (``yyyy-MM-dd``, UTC)."""
    fetches = fetch_dates(pages).where(F.col("fetch_date") == F.to_date(F.lit(run_date)))
    return pages.join(fetches.select("fetch_id"), "fetch_id", "left_semi")


def fetch_audit(pages: DataFrame, page_size: int = PAGE_SIZE, cap: int = SKIP_CAP) -> DataFrame:
    """Per fetch: requests, errors, retries, repeated pages, records taken, reported total
    and whether the offset cap cut paging short."""
    per_skip = pages.groupBy("fetch_id", "query_skip").agg(
        F.count(F.lit(1)).alias("__req"),
        F.count_if(F.col("http_status") == 200).alias("__ok"),
    )
    skips = per_skip.groupBy("fetch_id").agg(
        F.count_if(F.col("__req") > 1).alias("retried_skips"),
        F.count_if(F.col("__ok") > 1).alias("repeated_pages"),
    )
    totals = pages.groupBy("fetch_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("http_status") == 200).alias("ok_replies"),
        F.count_if(F.col("http_status") != 200).alias("error_replies"),
        F.max(
            F.when(
                F.col("http_status") == 200,
                F.from_json(F.col("body"), META_SCHEMA)["meta"]["results"]["total"],
            )
        ).alias("reported_total"),
    )
    taken = taken_pages(pages, page_size, cap).groupBy("fetch_id").agg(
        F.sum(F.size("page.results")).alias("records_taken"),
        F.max("query_skip").alias("last_skip_taken"),
    )
    last_offset = ((cap - 1) // page_size) * page_size
    return (
        totals.join(skips, "fetch_id")
        .join(taken, "fetch_id", "left")
        .select(
            "fetch_id",
            "requests",
            "ok_replies",
            "error_replies",
            "retried_skips",
            "repeated_pages",
            F.coalesce(F.col("records_taken"), F.lit(0)).cast("long").alias("records_taken"),
            F.col("last_skip_taken").cast("long"),
            F.col("reported_total").cast("long"),
            F.coalesce(F.col("last_skip_taken") == last_offset, F.lit(False)).alias("cap_reached"),
            (F.col("reported_total") - F.coalesce(F.col("records_taken"), F.lit(0))).cast("long").alias("short_by"),
        )
    )


def key_report(pages: DataFrame, expected: list[str] | None = None) -> DataFrame:
    """Which keys the records of successful replies carry, against the expected fields.

    Every 200 reply counts, repeated pages included. A key counts for a record whatever
    its value, JSON null included.
    """
    fields = expected or RECALL_FIELDS
    records = (
        pages.where(F.col("http_status") == 200)
        .select(F.explode(F.from_json(F.col("body"), KEYS_SCHEMA)["results"]).alias("rec"))
        .select(F.map_keys("rec").alias("keys"))
    )
    spark = pages.sparkSession
    # A marker key that every record carries counts the records in the same grouping.
    marker = "\u0000records"
    seen = (
        records.select(F.explode(F.array_union(F.array(F.lit(marker)), F.col("keys"))).alias("field"))
        .groupBy("field")
        .agg(F.count(F.lit(1)).alias("records_with_key"))
    )
    wanted = spark.createDataFrame([(f,) for f in fields], "field string")
    everything = Window.partitionBy()
    return (
        wanted.join(seen, "field", "full")
        .withColumn(
            "records",
            F.max(F.when(F.col("field") == marker, F.col("records_with_key"))).over(everything),
        )
        .where(F.col("field") != marker)
        .select(
            "field",
            F.coalesce(F.col("records_with_key"), F.lit(0)).cast("long").alias("records_with_key"),
            F.coalesce(F.col("records"), F.lit(0)).cast("long").alias("records"),
            F.col("field").isin(fields).alias("expected"),
        )
    )
