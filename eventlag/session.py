"""A SparkSession configured for the jobs (used by the command line and the tests)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "eventlag", **conf: str) -> SparkSession:
    """Session with UTC time, adaptive execution and no web UI.

    On a cluster leave ``master`` as None and let ``spark-submit`` decide. Extra
    settings, such as ``spark.checkpoint.dir``, go in ``conf`` (pass a dict with ``**``).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.ui.enabled": "false",
    }
    settings.update(conf)
    for k, v in settings.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
