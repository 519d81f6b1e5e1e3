"""The command line lists the jobs and runs one."""

import os
import tempfile

from eventlag.__main__ import main, registry


def test_registry_holds_the_jobs():
    names = registry()
    for expected in ("earliest_match", "mart_lag_by_year", "recall_page_ingest", "weekly_refresh", "quality_report"):
        assert expected in names


def test_run_writes_a_result(spark, small_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "lag_by_era")
    assert main(["run", "lag_by_era", "--tables", small_dir, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
