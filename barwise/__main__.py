"""Command line: run one job over a folder of input tables.

    python -m barwise JOB BASE_DIR [--show N] [--output PATH] [--master URL]
                              [--work-dir PATH]

``--show`` prints the first rows newest first where the result has dates; ``--output`` writes
the result as Parquet. Jobs that maintain tables also write them to the configured store.
"""

from __future__ import annotations

import argparse
import sys

from barwise.plans import (
    charts,
    forecasting,
    incremental,
    indicator_tables,
    loading,
    monitoring_jobs,
    quality_jobs,
    refresh,
    replay,
    snapshot_jobs,
)
from barwise.streaming import bar_stream

MODULES = [
    indicator_tables, loading, quality_jobs, snapshot_jobs, monitoring_jobs, charts,
    forecasting, incremental, replay, refresh, bar_stream,
]


def find_job(name: str):
    for module in MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    return None


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="barwise", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, for example indicator_panel or daily_refresh")
    parser.add_argument("base_dir", help="folder holding the input tables as NAME.parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    parser.add_argument("--output", help="write the result as Parquet to this path")
    parser.add_argument("--master", help="Spark master; leave unset under spark-submit")
    parser.add_argument("--work-dir", help="shared folder for written tables, unless spark.checkpoint.dir is configured")
    args = parser.parse_args(argv)

    job = find_job(args.job)
    if job is None:
        parser.error(f"unknown job {args.job!r}")

    from barwise.operators.views import newest_first
    from barwise.session import build_session

    spark = build_session(f"barwise-{args.job}", master=args.master, work_dir=args.work_dir)
    result = job(spark, args.base_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    if args.show:
        shown = newest_first(result) if {"date", "symbol"} <= set(result.columns) else result
        shown.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
