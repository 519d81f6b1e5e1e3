"""Web archive captures answered "not modified", resolved to the response that they stand for.

A revisit record has no body: the server said that the page had not changed. It takes the
body of the latest earlier full response for the same canonical address, if the validators
agree, and the headers that such an answer may renew.

The match in time runs in two levels. The last response of each address and hour is a small
table; carried forward, it gives every hour its starting point. Within an hour a window finds
the latest response so far. An address with very many captures is thus spread over its hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlag.llm.storage import stored

#: Headers of a "not modified" answer that must not replace those of the stored response.
FIXED_HEADERS = [
    "connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
    "proxy-authenticate", "proxy-authorization", "te", "trailer", "transfer-encoding", "upgrade",
]


def canonical_url(url: Column) -> Column:
    """One key for the spellings of an address: no scheme, ``www.``, default port, fragment or
    last slash; host in lower case; query parameters in order."""
    bare = F.regexp_replace(F.trim(url), r"^[A-Za-z][A-Za-z0-9+.-]*://|#.*$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^[^/?]*", 0)), r"^www\d*\.|:(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*([^?]*)", 1), r"/+$", "")
    query = F.array_join(F.array_sort(F.split(F.regexp_extract(bare, r"\?(.*)$", 1), "&")), "&")
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def _header(headers: str, name: str) -> Column:
    """A validator from an array of lower-case header entries; weak and strong marks count alike."""
    return F.expr(f"regexp_replace(try_element_at(filter({headers}, h -> h.key = '{name}'), 1).value, '^W/', '')")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """The response behind each revisit record.

    ``records`` has ``record_id`` (long), ``url``, ``captured_at`` (timestamp), ``is_revisit``,
    ``headers`` (map of names to values) and ``body``; other columns are ignored. Returns a
    row per revisit: ``record_id``, ``url_key``, ``source_id`` (the response's record),
    ``state``, ``headers`` (merged, names in lower case), ``body_sha256`` and ``body_chars``.

    ``state`` is ``resolved``; ``unchecked`` if the revisit names no validator; ``changed`` if
    the latest earlier response has another one; or ``missing`` without an earlier response,
    address or time. Only the first two get a source. A response captured at the same instant
    is not earlier. Of responses at one instant the greatest record id counts.
    """
    entries = F.array_sort(
        F.transform(F.map_entries(F.coalesce("headers", F.create_map().cast("map<string,string>"))), lambda h: F.struct(F.lower(h["key"]).alias("key"), h["value"].alias("value")))
    )
    slim = records.select(
        F.col("record_id").cast("long").alias("record_id"),
        canonical_url(F.col("url")).alias("url_key"),
        F.unix_micros("captured_at").alias("at"),
        F.coalesce("is_revisit", F.lit(False)).alias("is_revisit"),
        entries.alias("entries"),
        F.when(~F.coalesce("is_revisit", F.lit(False)), F.sha2(F.coalesce("body", F.lit("")), 256)).alias("sha"),
        F.length(F.coalesce("body", F.lit(""))).cast("long").alias("chars"),
    ).withColumn("hour", F.expr("at div 3600000000"))
    slim = stored(slim, "captures")  # read twice below; bodies are hashed once
    full = F.when(~F.col("is_revisit") & F.col("at").isNotNull(), F.struct("at", "record_id", "entries", "sha", "chars"))
    events = slim.withColumn("response", full)

    per_hour = events.where("url_key is not null").groupBy("url_key", "hour").agg(F.max("response").alias("last"))
    carried = per_hour.select(
        "url_key", "hour",
        F.expr("max(last) over (partition by url_key order by hour rows between unbounded preceding and 1 preceding)").alias("carried"),
    )
    nearest = events.select(
        "*",
        F.expr("max(response) over (partition by url_key, hour order by at range between unbounded preceding and 1 preceding)").alias("local"),
    ).where("is_revisit")
    found = nearest.join(carried, ["url_key", "hour"], "left").withColumn(
        "source", F.when(F.col("at").isNotNull() & F.col("url_key").isNotNull(), F.coalesce("local", "carried"))
    )

    def same(name: str) -> Column:
        return _header("entries", name) == F.coalesce(_header("source.entries", name), F.lit(""))

    state = (
        F.when(F.col("source").isNull(), "missing")
        .when(_header("entries", "etag").isNotNull(), F.when(same("etag"), "resolved").otherwise("changed"))
        .when(_header("entries", "last-modified").isNotNull(), F.when(same("last-modified"), "resolved").otherwise("changed"))
        .otherwise("unchecked")
    )
    fixed = ", ".join(f"'{h}'" for h in FIXED_HEADERS)
    merged = F.expr(
        f"""map_from_entries(array_sort(concat(
            filter(source.entries, s -> s.key in ({fixed}) or not exists(entries, h -> h.key = s.key)),
            filter(entries, h -> h.key not in ({fixed})))))"""
    )
    usable = F.col("state").isin("resolved", "unchecked")
    return found.withColumn("state", state).select(
        "record_id",
        "url_key",
        F.when(usable, F.col("source.record_id")).alias("source_id"),
        "state",
        F.when(usable, merged).alias("headers"),
        F.when(usable, F.col("source.sha")).alias("body_sha256"),
        F.when(usable, F.col("source.chars")).alias("body_chars"),
    )
