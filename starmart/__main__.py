"""Command line: list the queries or run one over a folder of tables.

    python -m starmart list
    python -m starmart run top_products_by_quantity /data/warehouse
    python -m starmart run mart_sales_time /data/warehouse --output /data/out/sales_time --format parquet
    python -m starmart run mart_sales_time /data/warehouse --explain

With ``spark-submit`` the cluster's session is picked up; without it a local
session is started.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from starmart import queries


def available() -> dict:
    """Every public (spark, folder) query in ``starmart.queries``."""
    out = {}
    for name, fn in inspect.getmembers(queries, inspect.isfunction):
        if fn.__module__ == queries.__name__ and not name.startswith("_") and not name.endswith("_exact") \
                and name != "staging":
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="starmart", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the queries with what each computes")
    run = sub.add_parser("run", help="run one query")
    run.add_argument("query")
    run.add_argument("folder", help="folder holding <table>.parquet datasets")
    run.add_argument("--output", help="write the result here instead of printing it")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    run.add_argument("--rows", type=int, default=20, help="rows to print when no output is given")
    run.add_argument("--explain", action="store_true", help="print the physical plan instead of running")
    args = parser.parse_args(argv)

    names = available()
    if args.command == "list":
        width = max(map(len, names))
        for name in sorted(names):
            doc = (names[name].__doc__ or "").strip().splitlines()
            print(f"{name:<{width}}  {doc[0] if doc else ''}".rstrip())
        return 0
    if args.query not in names:
        parser.error(f"unknown query {args.query!r}; see 'list'")

    from pyspark.sql import SparkSession

    from starmart.session import local_session

    spark = SparkSession.getActiveSession() or local_session()
    df = names[args.query](spark, args.folder)
    if args.explain:
        df.explain("formatted")
    elif args.output:
        writer = df.write.mode("overwrite")
        if args.format == "csv":
            writer = writer.option("header", True)
        getattr(writer, args.format)(args.output)
    else:
        df.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
