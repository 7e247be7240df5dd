"""Command line for the scheduled jobs (run under spark-submit or locally).

    python -m changelake land     --messages ROOT | --bootstrap-servers HOSTS  --out DIR [--continuous]
    python -m changelake refresh  --bronze DIR --out DIR [--history]
    python -m changelake history  --raw ROOT --out DIR
    python -m changelake checks   --raw ROOT

Paths may be any Hadoop file-system URI.  ``--out`` holds the job's tables
and checkpoints; running a job again on the same ``--out`` resumes it.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def _session() -> SparkSession:
    return SparkSession.builder.appName("changelake").getOrCreate()


def main(argv: list[str] | None = None) -> int:
    """Parse the command line and run one job; returns the exit code."""
    parser = argparse.ArgumentParser(prog="changelake")
    sub = parser.add_subparsers(dest="command", required=True)

    land = sub.add_parser("land", help="land broker change messages as bronze files")
    src = land.add_mutually_exclusive_group(required=True)
    src.add_argument("--messages", help="folder holding recorded change_messages.parquet")
    src.add_argument("--bootstrap-servers", help="Kafka bootstrap servers")
    land.add_argument("--out", required=True)
    land.add_argument("--continuous", action="store_true", help="keep running instead of stopping when caught up")

    land.add_argument("--max-records", type=int, default=500, help="most records of a bronze file")

    refresh = sub.add_parser("refresh", help="load new bronze files, rebuild marts, run checks")
    refresh.add_argument("--bronze", required=True)
    refresh.add_argument("--out", required=True)
    refresh.add_argument("--history", action="store_true", help="also update the Type-2 history from the loaded rows")

    hist = sub.add_parser("history", help="apply current state to the Type-2 history tables")
    hist.add_argument("--raw", required=True)
    hist.add_argument("--out", required=True)

    checks = sub.add_parser("checks", help="rebuild the marts from raw logs and run the eight checks")
    checks.add_argument("--raw", required=True)

    args = parser.parse_args(argv)
    spark = _session()

    if args.command == "land":
        from changelake.streaming import landing
        from changelake.streaming.sources import read_change_stream

        stream = read_change_stream(spark, bootstrap_servers=args.bootstrap_servers, recorded_root=args.messages)
        paths = landing.LandingPaths(f"{args.out}/bronze", f"{args.out}/quarantine", f"{args.out}/checkpoints")
        landing.await_all(landing.land_changes(stream, paths, available_now=not args.continuous, max_records=args.max_records))
        landing.quarantine_counts(spark, paths.quarantine).show(truncate=False)
    elif args.command == "refresh":
        from changelake.streaming.loading import LoadPaths
        from changelake.streaming.refresh import refresh_marts, run_cycle

        paths = LoadPaths(args.bronze, f"{args.out}/raw", f"{args.out}/quarantine", f"{args.out}/reports",
                          f"{args.out}/checkpoint")
        *_, report = (run_cycle if args.history else refresh_marts)(spark, paths, f"{args.out}/warehouse")
        report.show(truncate=False)
        if report.where("status = 'fail'").count():
            return 1
    elif args.command == "history":
        from changelake.plans.history import refresh_history

        for name, table in refresh_history(spark, args.raw, f"{args.out}/history").items():
            print(name, table.count())
    elif args.command == "checks":
        from changelake.plans.quality import run_checks_job

        report = run_checks_job(spark, args.raw)
        report.show(truncate=False)
        if report.where("status = 'fail'").count():
            return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
