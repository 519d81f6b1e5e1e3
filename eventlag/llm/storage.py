"""Intermediate tables of the text operators, kept where every executor can read them, and
the size of the batches in which texts reach the Python workers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlag.plans.workspace import run_folder

BATCH_SIZE = "spark.sql.execution.arrow.maxBytesPerBatch"
CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def bound_batches(spark: SparkSession) -> None:
    """Lets batches hold about 4 MB, unless the session sets a size itself.

    By default a batch holds 10,000 rows. With whole texts that is tens of megabytes, which
    every Python worker and its executor hold several times over.
    """
    if spark.conf.get(BATCH_SIZE, None) is None:
        spark.conf.set(BATCH_SIZE, "4m")


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet to the shared checkpoint folder and read again.

    This cuts the lineage: what was computed survives the loss of executors. Nothing needs the
    shuffle files behind it any more, so Spark removes them at once instead of at some later
    garbage collection.
    """
    spark = df.sparkSession
    path = run_folder(spark, label)
    given = spark.conf.get(CLEAN_SHUFFLES, "false")
    spark.conf.set(CLEAN_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEAN_SHUFFLES, given)
    return spark.read.schema(df.schema).parquet(path)
