"""Recall versions across weekly raw loads: current rows, history, merges and diffs.

Every grouping here is by recall number. Repeated identical rows are collapsed with a
map-side de-duplication before any per-recall window, so a recall's group holds at most
one row per distinct version per load, however often the raw rows repeat.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlag.functions import nulls_last_key
from eventlag.schemas import RECALL_FIELDS
from eventlag.sources import versioned
from eventlag.sources.raw import DEFAULT_RUN_TS, timestamp_literal


def latest_versions(raw: DataFrame) -> DataFrame:
    """One row per recall number: the row with the latest ``ingested_at``; among rows of
    that load that differ, the least by the 22 fields in order, NULLs last."""
    key = F.struct(
        (-F.unix_micros("ingested_at")).alias("t"),
        nulls_last_key(*RECALL_FIELDS).alias("k"),
    )
    # The key holds all fields, so the row is read from it instead of travelling beside it.
    best = raw.where(F.col("recall_number").isNotNull()).groupBy("recall_number").agg(F.min(key).alias("__key"))
    return best.select(
        *[F.col(f"__key.k.v{i}").alias(c) for i, c in enumerate(RECALL_FIELDS)],
        F.timestamp_micros(-F.col("__key.t")).alias("ingested_at"),
    )


def _same_fields(left: str, right: str) -> Column:
    """All 22 fields equal, NULL equal to NULL (and ``''`` unequal to NULL)."""
    cond = F.lit(True)
    for f in RECALL_FIELDS:
        cond = cond & F.col(f"{left}.{f}").eqNullSafe(F.col(f"{right}.{f}"))
    return cond


def change_history(raw: DataFrame) -> DataFrame:
    """Versions of each recall: a new version starts wherever the 22 fields differ from
    the row before in (load time, fields) order; equal successive rows extend it."""
    rows = raw.where(F.col("recall_number").isNotNull()).select(*RECALL_FIELDS, "ingested_at").distinct()
    order = [F.col("ingested_at").asc(), *[F.col(f).asc_nulls_last() for f in RECALL_FIELDS]]
    w = Window.partitionBy("recall_number").orderBy(*order)
    cur = F.struct(*RECALL_FIELDS)
    flagged = rows.withColumn("__prev", F.lag(cur).over(w)).withColumn("__cur", cur)
    starts = F.when(F.col("__prev").isNull() | ~_same_fields("__prev", "__cur"), 1).otherwise(0)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    versioned = flagged.withColumn("version", F.sum(starts).over(upto).cast("int"))
    per_version = versioned.groupBy("recall_number", "version").agg(
        F.min("ingested_at").alias("valid_from"),
        F.first("status").alias("status"),
        F.first("classification").alias("classification"),
        F.first("termination_date").alias("termination_date"),
    )
    nxt = Window.partitionBy("recall_number").orderBy("version")
    return per_version.select(
        "recall_number",
        "version",
        "status",
        "classification",
        "termination_date",
        "valid_from",
        F.lead("valid_from").over(nxt).alias("valid_to"),
        F.lead("valid_from").over(nxt).isNull().alias("is_current"),
    )


def restatements(history: DataFrame) -> DataFrame:
    """Successive versions of a recall whose classification differs (exact text)."""
    w = Window.partitionBy("recall_number").orderBy("version")
    return (
        history.withColumn("from_classification", F.lag("classification").over(w))
        .withColumn("__first", F.lag("version").over(w).isNull())
        .where(~F.col("__first") & ~F.col("from_classification").eqNullSafe(F.col("classification")))
        .select(
            "recall_number",
            "from_classification",
            F.col("classification").alias("to_classification"),
            F.col("valid_from").alias("changed_at"),
        )
    )


def fetched_current(records: DataFrame) -> DataFrame:
    """One fetched record per recall number: the one latest in the fetch order."""
    key = F.struct("fetch_id", "query_skip", "record_index")
    best = (
        records.where(F.col("recall_number").isNotNull())
        .groupBy("recall_number")
        .agg(F.max_by(F.struct(*RECALL_FIELDS), key).alias("__r"))
    )
    return best.select(*[F.col(f"__r.{f}").alias(f) for f in RECALL_FIELDS])


def _paired(current: DataFrame, fetched: DataFrame, buckets: int | None = None) -> DataFrame:
    """Current and fetched row of each recall number; with ``buckets``, all rows of a bucket of
    the current table are in one partition, ready to be written."""
    cur = current.select("recall_number", F.struct(*RECALL_FIELDS, "ingested_at").alias("c"))
    new = fetched.select("recall_number", F.struct(*RECALL_FIELDS).alias("f"))
    if buckets is None:
        return cur.join(new, "recall_number", "full")
    rows = cur.unionByName(new, allowMissingColumns=True).withColumn("bucket", bucket_of(F.col("recall_number"), buckets))
    return rows.repartition("bucket").groupBy("bucket", "recall_number").agg(
        F.first("c", ignorenulls=True).alias("c"), F.first("f", ignorenulls=True).alias("f")
    )


def merge_actions(current: DataFrame, fetched: DataFrame, run_ts: str = DEFAULT_RUN_TS, buckets: int | None = None) -> DataFrame:
    """The merged recall table with an ``action`` per row: inserted, replaced or kept.

    A fetched number absent from ``current`` is inserted; one present is replaced when
    any of the 22 fields differs, else kept; a current number not fetched is kept.
    Inserted and replaced rows take ``run_ts`` as their load time. With ``buckets``, each row
    has its ``bucket`` too.
    """
    both = _paired(current, fetched, buckets)
    differs = ~_same_fields("c", "f")
    action = (
        F.when(F.col("c").isNull(), F.lit("inserted"))
        .when(F.col("f").isNull(), F.lit("kept"))
        .when(differs, F.lit("replaced"))
        .otherwise(F.lit("kept"))
    )
    take_new = action != "kept"
    stamp = timestamp_literal(run_ts)
    return both.select(
        *[F.when(take_new, F.col(f"f.{f}")).otherwise(F.col(f"c.{f}")).alias(f) for f in RECALL_FIELDS],
        F.when(take_new, stamp).otherwise(F.col("c.ingested_at")).alias("ingested_at"),
        action.alias("action"),
        *(["bucket"] if buckets else []),
    )


def snapshot_diff(current: DataFrame, fetched: DataFrame) -> DataFrame:
    """Per recall number in either side: new, absent, changed (naming the differing
    fields in column order) or unchanged."""
    both = _paired(current, fetched)
    changed = F.array_compact(
        F.array(
            *[
                F.when(~F.col(f"c.{f}").eqNullSafe(F.col(f"f.{f}")), F.lit(f))
                for f in RECALL_FIELDS
            ]
        )
    )
    kind = (
        F.when(F.col("c").isNull(), F.lit("new"))
        .when(F.col("f").isNull(), F.lit("absent"))
        .when(F.size(changed) > 0, F.lit("changed"))
        .otherwise(F.lit("unchanged"))
    )
    return both.select(
        "recall_number",
        kind.alias("change_type"),
        F.when(kind == "changed", changed)
        .otherwise(F.array().cast("array<string>"))
        .alias("changed_fields"),
    )


def bucket_of(recall_number: Column, buckets: int) -> Column:
    """Stable bucket of a recall number, the partition column of the current table."""
    return F.pmod(F.xxhash64(recall_number), F.lit(buckets)).cast("int")


def write_current_table(current: DataFrame, path: str, buckets: int = 64) -> str:
    """Store the current recall table as a new version, partitioned by recall-number bucket."""
    folder = versioned.new_version(path)
    current.withColumn("bucket", bucket_of(F.col("recall_number"), buckets)).repartition("bucket").write.mode(
        "errorifexists"
    ).partitionBy("bucket").parquet(folder)
    return folder


def _bucket_folders(spark, path: str) -> dict[int, str]:
    """Bucket -> folder of the newest complete version that holds that bucket."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    found: dict[int, str] = {}
    for folder in versioned.versions(spark, path):
        p = jvm.org.apache.hadoop.fs.Path(folder)
        for status in p.getFileSystem(conf).listStatus(p):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("bucket="):
                found[int(name[len("bucket="):])] = status.getPath().toString()
    return found


def read_current_table(spark, path: str) -> DataFrame:
    """The current recall table: each bucket from the newest version that rewrote it."""
    folders = _bucket_folders(spark, path)
    if not folders:
        raise FileNotFoundError(f"no current recall table under {path}")
    return spark.read.parquet(*[folders[b] for b in sorted(folders)]).select(*RECALL_FIELDS, "ingested_at")


def upsert_into(path: str, fetched: DataFrame, run_ts: str = DEFAULT_RUN_TS, buckets: int = 64) -> dict[str, int]:
    """Merge ``fetched`` into the bucketed current table at ``path`` in place.

    Only the buckets holding an inserted or replaced recall are written, as a new
    version of just those buckets; readers take each bucket from the newest version
    that holds it, so the rest of the table is not touched. A rerun with the same fetch
    finds nothing to change and writes nothing. Returns the action counts.
    """
    spark = fetched.sparkSession
    table = read_current_table(spark, path)
    merged = merge_actions(table, fetched, run_ts, buckets)
    # Materialised so the counts and the write below see one fixed result.
    merged = merged.checkpoint(eager=True)
    counts = {r["action"]: r["n"] for r in merged.groupBy("action").agg(F.count(F.lit(1)).alias("n")).collect()}
    if counts.get("inserted", 0) + counts.get("replaced", 0) > 0:
        touched = [r["bucket"] for r in merged.where(F.col("action") != "kept").select("bucket").distinct().collect()]
        merged.where(F.col("bucket").isin(touched)).select(*RECALL_FIELDS, "ingested_at", "bucket").write.mode(
            "errorifexists"
        ).partitionBy("bucket").parquet(versioned.new_version(path))
    return {k: counts.get(k, 0) for k in ("inserted", "replaced", "kept")}
