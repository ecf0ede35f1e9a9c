"""Command line: list the jobs, or run one on a folder of lending tables.

    python -m shelfwise list
    python -m shelfwise run branch_performance /data/lending --show 20
    python -m shelfwise run overdue_loans /data/lending --output /lake/reports/overdue
"""

from __future__ import annotations

import argparse
import inspect

from shelfwise.plans import jobs
from shelfwise.session import build_session


def available_jobs() -> dict:
    """Public ``(spark, folder)`` functions of :mod:`shelfwise.plans.jobs`, by name."""
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if fn.__module__ == jobs.__name__ and not name.startswith("_")}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shelfwise", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("folder", help="folder holding the tables as <name>.parquet")
    run.add_argument("--show", type=int, default=20, help="rows to print when no --output is given")
    run.add_argument("--output", help="write the result as Parquet to this folder instead")
    run.add_argument("--master", help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)

    registry = available_jobs()
    if args.command == "list":
        for name, fn in sorted(registry.items()):
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'python -m shelfwise list'")
    spark = build_session(app_name=f"shelfwise {args.job}", master=args.master)
    result = registry[args.job](spark, args.folder)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
