"""Command line: run one named job over a table root.

    python -m tickertone list
    python -m tickertone run JOB --root /data/raw [--out /data/out/JOB] [--master local[8]]
    python -m tickertone daily --root /data/raw --out /data/curated [--master local[8]]

Without ``--out`` the job runs to completion and prints its row count; with
``--out`` its rows are written as Parquet to that folder.
"""

from __future__ import annotations

import argparse
import sys

from tickertone.plans.catalog import jobs
from tickertone.session import build_session


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="tickertone")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("--root", required=True)
    run.add_argument("--out")
    run.add_argument("--master")
    daily = sub.add_parser("daily")
    daily.add_argument("--root", required=True)
    daily.add_argument("--out", required=True)
    daily.add_argument("--master")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in sorted(jobs()):
            print(name)
        return 0
    if args.command == "daily":
        from tickertone.plans.daily import run_daily
        spark = build_session("tickertone-daily", args.master)
        for name, rows in run_daily(spark, args.root, args.out).items():
            print(f"{name}\t{rows}")
        return 0
    spark = build_session(f"tickertone-{args.job}", args.master)
    df = jobs()[args.job](spark, args.root)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        print(df.count())
    return 0


if __name__ == "__main__":
    sys.exit(main())
