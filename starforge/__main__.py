"""Command line: run a load or a report with ``python -m starforge`` or ``spark-submit``.

Examples::

    python -m starforge refresh --tables /data/batch --store /warehouse/star
    python -m starforge incremental --tables /data/batch --store /warehouse/star
    python -m starforge files --xml /landing/reports --csv /landing/sales --store /warehouse/star
    python -m starforge report customer_product_sales --tables /data/batch --out /reports/r2
    python -m starforge explain customer_product_sales --tables /data/batch
    python -m starforge compact fact_sales --store /warehouse/star

On a cluster, ship the package and submit this file:
``spark-submit --py-files starforge.zip starforge/__main__.py refresh ...``.
The session comes from the environment (``SparkSession.builder.getOrCreate()``),
so master, memory and ``spark.checkpoint.dir`` are set the usual way.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from starforge.plans import audits, estimates, identity, insights, loads, reports, staging
from starforge.plans.files import load_star_from_files
from starforge.sources.tables import TableStore, write_parquet

REPORT_MODULES = [reports, audits, estimates, identity, insights, staging]


def _report(name: str):
    for module in REPORT_MODULES:
        job = getattr(module, name, None)
        if callable(job):
            return job
    raise SystemExit(f"unknown report {name}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="starforge", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("refresh", "incremental"):
        p = sub.add_parser(name, help=f"{name} load of one batch of tables into a store")
        p.add_argument("--tables", required=True, help="folder holding <name>.parquet inputs")
        p.add_argument("--store", required=True, help="root of the table store to write")
    p = sub.add_parser("files", help="load XML report files and CSV sales files into a store")
    p.add_argument("--xml", required=True, nargs="+")
    p.add_argument("--csv", required=True, nargs="+")
    p.add_argument("--store", required=True)
    p.add_argument("--strict", action="store_true", help="fail on the first unreadable record or field")
    p = sub.add_parser("report", help="run one report and write it as Parquet")
    p.add_argument("name")
    p.add_argument("--tables", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--files", type=int, default=None, help="number of output files (default: one per task)")
    p = sub.add_parser("compact", help="rewrite a store table made of many appends into one folder")
    p.add_argument("table")
    p.add_argument("--store", required=True)
    p.add_argument("--files", type=int, default=None)
    p = sub.add_parser("explain", help="print a report's formatted physical plan without running it")
    p.add_argument("name")
    p.add_argument("--tables", required=True)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"starforge {args.command}").getOrCreate()
    if args.command == "refresh":
        loads.star_schema_refresh(spark, args.tables, store_root=args.store)
    elif args.command == "incremental":
        loads.load_incremental(spark, args.tables, TableStore(spark, args.store))
    elif args.command == "files":
        load_star_from_files(spark, args.xml, args.csv, store_root=args.store, strict=args.strict)
    elif args.command == "compact":
        TableStore(spark, args.store).compact(args.table, files=args.files)
    elif args.command == "explain":
        _report(args.name)(spark, args.tables).explain("formatted")
    else:
        write_parquet(_report(args.name)(spark, args.tables), args.out, "errorifexists", args.files)
    return 0


if __name__ == "__main__":
    sys.exit(main())
