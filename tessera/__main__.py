"""Run one job from the command line: ``python -m tessera JOB ROOT [--show N] [--out PATH]``."""

from __future__ import annotations

import argparse

from tessera.plans.registry import JOBS
from tessera.session import build_session


def main() -> None:
    parser = argparse.ArgumentParser(prog="tessera", description=__doc__)
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("root", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--out", help="write the result as Parquet to this path")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args()
    if args.list or not args.job:
        for name, job in sorted(JOBS.items()):
            print(f"{name:32s} {(job.__doc__ or '').strip().splitlines()[0]}")
        return
    if args.job not in JOBS:
        parser.error(f"unknown job {args.job!r}; use --list")
    if not args.root:
        parser.error("ROOT is required")
    spark = build_session(args.master)
    result = JOBS[args.job](spark, args.root)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=80)


if __name__ == "__main__":
    main()
