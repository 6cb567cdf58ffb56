"""Run one job from the command line.

    python -m campusflow dashboards.organizer_dashboard /path/to/tables --show 20
    python -m campusflow discovery.event_listing /path/to/tables --out /path/to/new/folder

The job is named as ``<plans module>.<function>``; its result is shown or written as
Parquet to a folder that must not exist yet.
"""

from __future__ import annotations

import argparse
import importlib

from campusflow.session import build_session

MODULES = ("admin", "dashboards", "discovery", "exports", "payments", "registrations")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="campusflow", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="<module>.<function>, module one of: " + ", ".join(MODULES))
    parser.add_argument("tables", help="folder holding <table>.parquet files")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--out", default=None, help="write the result as Parquet to this new folder")
    args = parser.parse_args(argv)

    module_name, _, function = args.job.partition(".")
    if module_name not in MODULES or not function:
        parser.error(f"unknown job {args.job!r}")
    job = getattr(importlib.import_module(f"campusflow.plans.{module_name}"), function)
    spark = build_session(args.master)
    result = job(spark, args.tables)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
