"""The weekly refresh over two weeks under one root folder."""

import tempfile

from pyspark.sql import functions as F

from eventlag.plans import refresh
from eventlag.sources.tables import OUTBREAK_EXPORT, PATHOGEN_KEYWORDS, RECALL_PAGES, read_table


def test_second_week_replaces_the_first_and_a_rerun_changes_nothing(spark, small_dir):
    root = tempfile.mkdtemp(prefix="refresh-")
    replies = read_table(spark, small_dir, RECALL_PAGES)
    # Made up for the test: a week later the first page comes again.
    later = replies.withColumn("fetched_at", F.expr("fetched_at + interval 7 days")).where("query_skip = 0")
    lines, dictionary = read_table(spark, small_dir, OUTBREAK_EXPORT), read_table(spark, small_dir, PATHOGEN_KEYWORDS)

    def run(day):
        rows = refresh.run_refresh(spark, replies.unionByName(later.withColumn("fetch_id", F.col("fetch_id") + 1)), lines, dictionary, root, day)
        return {r.relation: r.row_count for r in rows.collect()}

    first, second = run("2026-08-03"), run("2026-08-10")
    one_page = later.where("http_status = 200").select(F.expr("json_array_length(get_json_object(body, '$.results'))")).first()[0]
    assert second["raw_fda_recalls"] == one_page
    assert first["raw_cdc_outbreaks"] == second["raw_cdc_outbreaks"]
    assert spark.table("raw.raw_fda_recalls").count() == second["raw_fda_recalls"]
    assert run("2026-08-10") == second
