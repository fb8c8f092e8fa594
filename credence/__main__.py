"""Command line: run one named job over a folder of raw tables.

    python -m credence list
    python -m credence run JOB --data DIR [--out PATH] [--master local[8]]
"""

from __future__ import annotations

import argparse
import sys

from credence.plans import catalog
from credence.session import build_session


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="credence")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(catalog.JOBS))
    run.add_argument("--data", required=True, help="folder holding <table>.parquet files")
    run.add_argument("--out", help="write the result here as Parquet (default: show 20 rows)")
    run.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in sorted(catalog.JOBS):
            doc = (catalog.JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    spark = build_session(master=args.master)
    result = catalog.JOBS[args.job](spark, args.data)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
