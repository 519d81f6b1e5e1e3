"""Named Parquet tables in a folder (one ``<name>.parquet`` per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from eventlag.schemas import DICTIONARY_SCHEMA, OUTBREAK_RAW_SCHEMA, RECALL_RAW_SCHEMA

RECALL_RAW = "recall_raw"
RECALL_PAGES = "recall_pages"
RECALL_FETCHES = "recall_fetches"
OUTBREAK_RAW = "outbreak_raw"
OUTBREAK_EXPORT = "outbreak_export"
PATHOGEN_KEYWORDS = "pathogen_keywords"


# Known layouts of the input tables; reading with them skips schema inference.
_REPLIES = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("fetch_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("query_skip", T.LongType()),
        T.StructField("page_limit", T.IntegerType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)
SCHEMAS = {
    RECALL_RAW: RECALL_RAW_SCHEMA,
    OUTBREAK_RAW: OUTBREAK_RAW_SCHEMA,
    PATHOGEN_KEYWORDS: DICTIONARY_SCHEMA,
    RECALL_PAGES: _REPLIES,
    RECALL_FETCHES: _REPLIES,
    OUTBREAK_EXPORT: T.StructType(
        [
            T.StructField("file_name", T.StringType()),
            T.StructField("line_no", T.LongType()),
            T.StructField("line", T.StringType()),
        ]
    ),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one table; filters and column choices of later steps reach the Parquet reader."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(folder, name))
