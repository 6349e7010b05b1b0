"""Command line: run the warehouse load or one query.

    python -m starmart build --source DIR --root DIR [--as-of YYYY-MM-DD] [--format parquet|csv]
    python -m starmart query NAME --source DIR [--output DIR] [--show N]
    python -m starmart list

The session comes from ``spark-submit`` settings (master, ``spark.checkpoint.dir``
and so on); the command adds the recommended adaptive-execution settings.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from starmart import jobs
from starmart.session import build_session


def job_names() -> list[str]:
    """Every public job of ``starmart.jobs`` (functions of ``spark, source_dir``)."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        if list(inspect.signature(fn).parameters) == ["spark", "source_dir"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="starmart", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    build = sub.add_parser("build", help="load extracts through bronze, silver and gold")
    build.add_argument("--source", required=True)
    build.add_argument("--root", required=True)
    build.add_argument("--as-of", default=jobs.REPORT_DATE.isoformat())
    build.add_argument("--format", default="parquet", choices=("parquet", "csv"))
    query = sub.add_parser("query", help="run one query")
    query.add_argument("name", choices=job_names())
    query.add_argument("--source", required=True)
    query.add_argument("--output", help="write the result here as Parquet")
    query.add_argument("--show", type=int, default=20)
    sub.add_parser("list", help="list the queries")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(job_names()))
        return 0
    spark = build_session()
    if args.command == "build":
        from starmart.plans import warehouse

        target = warehouse.Warehouse(spark, args.root)
        warehouse.build_warehouse(target, args.source, dt.date.fromisoformat(args.as_of), args.format).show(50, False)
        return 0
    result = getattr(jobs, args.name)(spark, args.source)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
