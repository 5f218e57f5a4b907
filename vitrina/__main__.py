"""Run one job over a folder of museum tables.

    python -m vitrina <job> <tables folder> [--out FOLDER] [--format parquet|csv|show]

With ``--out`` the result is written there (Parquet by default); otherwise
the first rows are printed. ``python -m vitrina --list`` lists the jobs.
"""

from __future__ import annotations

import argparse
import sys

from vitrina.jobs import JOBS
from vitrina.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m vitrina", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet datasets")
    parser.add_argument("--out", help="write the result to this folder")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "show"])
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.tables:
        parser.error(f"unknown job {args.job!r} or missing tables folder")
    spark = build_session(f"vitrina-{args.job}")
    result = JOBS[args.job](spark, args.tables)
    if args.out and args.format != "show":
        writer = result.write.mode("errorifexists")
        (writer.option("header", True).csv(args.out) if args.format == "csv"
         else writer.parquet(args.out))
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
