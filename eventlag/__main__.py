"""Command line: run one job over a folder of input tables and write its result.

    python -m eventlag list
    python -m eventlag run earliest_match --tables /data/tables --out /data/out/matched
    python -m eventlag run mart_lag_by_pathogen --tables /data/tables --show 20
    python -m eventlag refresh --tables /data/tables --root /data/lag --run-date 2026-08-10

On a cluster, submit this module with ``spark-submit`` (the session comes from the
submit settings); ``--master`` is for a local run.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from datetime import date

from eventlag.plans import ingest, jobs, refresh, streams, weeks


def registry() -> dict:
    """Every job of ``(spark, folder)`` the package offers, by name; some take a ``root`` too."""
    found = {}
    for module in (jobs, ingest, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if not name.startswith("_") and fn.__module__ == module.__name__ and params[:2] == ["spark", "folder"] and params[2:] in ([], ["root"], ["matched"]):
                found[name] = fn
    found["weekly_refresh"] = refresh.weekly_refresh
    found["refresh_by_run_date"] = weeks.refresh_by_run_date
    found["archive_refresh"] = weeks.archive_refresh
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="eventlag", description="Outbreak-to-recall lag jobs on Spark")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
    run.add_argument("--root", help="folder where the job keeps its state from run to run, if it has any")
    run.add_argument("--out", help="write the result here as Parquet (a new folder)")
    run.add_argument("--show", type=int, default=0, help="print this many result rows")
    run.add_argument("--master", help="Spark master for a local run, e.g. local[8]")
    week = sub.add_parser("refresh", help="run or resume the weekly refresh of one date")
    week.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
    week.add_argument("--root", required=True, help="folder that keeps all layers from week to week")
    week.add_argument("--run-date", default=date.today().isoformat(), help="yyyy-MM-dd, today by default")
    week.add_argument("--run-time", help="load time, yyyy-MM-dd HH:mm:ss; midnight of the run date by default")
    week.add_argument("--recall-api", help="fetch the recalls from this address instead of recorded replies")
    week.add_argument("--outbreak-csv", nargs="+", help="read the outbreaks from these CSV exports instead of recorded lines")
    week.add_argument("--master", help="Spark master for a local run, e.g. local[8]")
    args = parser.parse_args(argv)

    jobs_by_name = registry()
    if args.command == "list":
        for name in sorted(jobs_by_name):
            doc = (inspect.getdoc(jobs_by_name[name]) or "").splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.command == "refresh":
        from eventlag.session import build_session

        spark = build_session(args.master, app_name="eventlag-refresh")
        run_time = args.run_time or f"{args.run_date} 00:00:00"
        refresh.weekly_refresh(
            spark, args.tables, args.root, args.run_date, run_time, args.recall_api, args.outbreak_csv
        ).show(truncate=False)
        return 0
    if args.job not in jobs_by_name:
        parser.error(f"unknown job {args.job!r}; see 'list'")

    from pyspark.sql import SparkSession

    from eventlag.session import build_session

    already_running = SparkSession.getActiveSession() is not None
    spark = build_session(args.master, app_name=f"eventlag-{args.job}")
    result = jobs_by_name[args.job](spark, args.tables, **({"root": args.root} if args.root else {}))
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        print(result.count())
    if not already_running:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
