"""Where jobs keep intermediate results: the cluster's shared checkpoint folder.

Jobs read ``spark.checkpoint.dir`` from the session. A session without one gets a folder
under its warehouse, if every executor can reach that.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from eventlag.sources import versioned


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; set to one under the warehouse if there is none."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None)
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        if not folder and not sc.master.startswith("local") and warehouse.startswith(("/", "file:")):
            raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
        sc.setCheckpointDir(folder or f"{warehouse}/checkpoints")
    return sc.getCheckpointDir()


def run_folder(spark: SparkSession, label: str) -> str:
    """A new folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark).rstrip('/')}/eventlag/{label}-{uuid.uuid4().hex[:12]}"


def register_table(spark: SparkSession, layer: str, name: str, folder: str) -> None:
    """Makes ``layer.name`` stand for the Parquet files in ``folder``; files of an earlier
    table of that name stay."""
    spark.sql(f"DROP TABLE IF EXISTS {layer}.{name}")
    spark.sql(f"CREATE TABLE {layer}.{name} USING parquet LOCATION '{folder}'")


def publish(rows: DataFrame, layer: str, name: str, view: bool = False) -> DataFrame:
    """Replaces ``layer.name``, a table or a view of files under the warehouse, with ``rows`` and
    returns it."""
    spark = rows.sparkSession
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    folder = versioned.write_parquet(rows, f"{warehouse}/eventlag/{layer}/{name}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")
    if view:
        spark.sql(f"CREATE OR REPLACE VIEW {layer}.{name} AS SELECT * FROM parquet.`{folder}`")
    else:
        register_table(spark, layer, name, folder)
    return spark.read.schema(rows.schema).parquet(folder)
