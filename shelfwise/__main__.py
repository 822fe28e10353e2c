"""Run one job from the command line.

    python -m shelfwise JOB TABLES_DIR [--show N] [--out PATH] [--master URL]

JOB is the name of any job in ``shelfwise.plans`` or ``shelfwise.streaming``
(for example ``load_books_from_records`` or ``prolific_publishers``).  The
result is shown, or written as Parquet to ``--out``.
"""

from __future__ import annotations

import argparse
import importlib

JOB_MODULES = ("shelfwise.plans.ingest", "shelfwise.plans.pages", "shelfwise.plans.catalog",
               "shelfwise.plans.questions", "shelfwise.plans.keywords",
               "shelfwise.streaming.loads", "shelfwise.streaming.hourly")


def find_job(name: str):
    for module_name in JOB_MODULES:
        job = getattr(importlib.import_module(module_name), name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job {name!r}")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m shelfwise", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("tables_dir")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    from shelfwise.session import build_session
    already_running = SparkSession.getActiveSession() is not None
    spark = build_session(args.master)
    result = find_job(args.job)(spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=60)
    if not already_running:
        spark.stop()


if __name__ == "__main__":
    main()
