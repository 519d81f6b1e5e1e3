"""Keep each outbreak's earliest recall match current while raw recall loads stream in.

Staged outbreaks and the dictionary are static. Every micro-batch of raw recalls is staged and
matched like a whole table, and its matches are merged into the match table: one row per
outbreak, the better match staying. Merging a batch again changes nothing, so a replayed batch
does no harm. The table is replaced as a whole, and the copies that this run replaced before the
last one are removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlag.functions import nulls_last_key
from eventlag.operators.keywords import Dictionary
from eventlag.operators.matching import RECALL_TIEBREAK, earliest_match
from eventlag.operators.staging import stage_recalls
from eventlag.schemas import MATCH_COLUMNS
from eventlag.sources import versioned
from eventlag.streaming.common import raw_recall_stream, with_trigger


def merged_matches(*matches: DataFrame) -> DataFrame:
    """One row per outbreak: the best of its matches, ranked as in the earliest match."""
    rows = matches[0]
    for more in matches[1:]:
        rows = rows.unionByName(more)
    rank = nulls_last_key("days_to_recall", "recall_number", "pathogen_category", *RECALL_TIEBREAK)
    best = rows.groupBy("outbreak_id").agg(F.min_by(F.struct(*MATCH_COLUMNS), rank).alias("best"))
    return best.select(*[F.col(f"best.{c}").alias(c) for c in MATCH_COLUMNS])


def start(
    spark: SparkSession,
    source: str,
    outbreaks: DataFrame,
    dictionary: DataFrame,
    out: str,
    checkpoint: str,
    available_now: bool = True,
    files_per_batch: int = 1,
) -> StreamingQuery:
    d = Dictionary(dictionary)
    made: list[str] = []

    def merge(batch: DataFrame, _batch_id: int) -> None:
        found = earliest_match(outbreaks, stage_recalls(batch), d)
        known = versioned.latest(spark, out)
        made.append(versioned.write_parquet(merged_matches(found, spark.read.parquet(known)) if known else found, out))
        # The copy before the present one stays for readers that have just opened it.
        while len(made) > 2:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(made.pop(0))
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)

    writer = raw_recall_stream(spark, source, files_per_batch).writeStream.foreachBatch(merge)
    return with_trigger(writer.option("checkpointLocation", checkpoint), available_now).start()


def result(spark: SparkSession, out: str) -> DataFrame:
    """The current match table."""
    return versioned.read_parquet(spark, out).select(*MATCH_COLUMNS)
