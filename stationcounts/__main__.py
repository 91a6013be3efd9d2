"""Command line: run the refresh or any job from ``spark-submit`` or ``python -m``.

    python -m stationcounts refresh FEED_ROOT TABLES_DIR WAREHOUSE
    python -m stationcounts job NAME TABLES_DIR OUTPUT
    python -m stationcounts jobs

``refresh`` ingests new files of FEED_ROOT, rebuilds holidays (from TABLES_DIR's calendar),
station-days and the summary under WAREHOUSE, and prints the published tables. ``job`` runs
one job of ``stationcounts.plans.jobs`` over TABLES_DIR and writes its result as Parquet to
OUTPUT (overwrite). The session comes from the environment (spark-submit settings);
``spark.checkpoint.dir`` should name shared storage on a cluster.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession


def _jobs() -> dict:
    from stationcounts.plans import jobs

    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if fn.__module__ == jobs.__name__ and not name.startswith("_")}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="stationcounts", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    r = sub.add_parser("refresh", help="ingest new files and rebuild the published tables")
    r.add_argument("feed_root")
    r.add_argument("tables_dir", help="folder holding the holiday_calendar table")
    r.add_argument("warehouse")
    j = sub.add_parser("job", help="run one job and write its result as Parquet")
    j.add_argument("name")
    j.add_argument("tables_dir")
    j.add_argument("output")
    sub.add_parser("jobs", help="list the jobs")
    args = parser.parse_args(argv)

    if args.command == "jobs":
        for name, fn in sorted(_jobs().items()):
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0

    spark = SparkSession.builder.appName("stationcounts").getOrCreate()
    if args.command == "refresh":
        from stationcounts.plans import refresh
        from stationcounts.sources.readings import read_calendar

        refresh.refresh_all(spark, args.feed_root, read_calendar(spark, args.tables_dir),
                            args.warehouse)
        refresh.publish_tables(spark, args.warehouse).show(truncate=False)
        return 0
    jobs = _jobs()
    if args.name not in jobs:
        parser.error(f"unknown job {args.name!r}; see 'jobs'")
    jobs[args.name](spark, args.tables_dir).write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
