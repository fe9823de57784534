"""Run one job from the command line.

    python -m rinkflow ingest_raw_folder /data/tables --output /data/reports/ingest
    spark-submit --py-files rinkflow.zip -m rinkflow profile_bronze_tables /data/tables

JOB is the name of a job in ``rinkflow.jobs`` or ``rinkflow.folder_jobs``
without its ``_job`` suffix; DATA_DIR holds one ``<table>.parquet`` per table.
The result is written as Parquet to ``--output`` or printed.
"""

from __future__ import annotations

import argparse

from rinkflow import folder_jobs, jobs
from rinkflow.session import build_session


def available_jobs() -> dict:
    found = {}
    for module in (jobs, folder_jobs):
        for name in dir(module):
            if name.endswith("_job") and not name.startswith("_"):
                found[name[: -len("_job")]] = getattr(module, name)
    return found


def main(argv: list[str] | None = None) -> None:
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="rinkflow", description="Run one rinkflow job.")
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("data_dir", help="folder holding one <table>.parquet per table")
    parser.add_argument("--output", help="write the result here as Parquet instead of printing it")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    parser.add_argument("--show", type=int, default=50, help="rows to print without --output")
    args = parser.parse_args(argv)
    spark = build_session(master=args.master)
    result = registry[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
