"""Command line: run the warehouse jobs or print a report.

    python -m martwright refresh --input ROOT --output OUT [--landing LANDING]
    python -m martwright quality --input ROOT --output OUT
    python -m martwright report NAME --input ROOT [--star STAR_ROOT] [--limit N]

ROOT holds order_lines.parquet, products.parquet and landing_files.parquet. With
``--landing``, order lines come from the CSV files of that landing zone instead.
"""

from __future__ import annotations

import argparse

from martwright.plans import analytics, baskets, deliveries, jobs, quality_reports, recovery, star_reports, trends
from martwright.plans.warehouse import Warehouse
from martwright.session import build_session
from martwright.sources.inputs import RetailInputs

REPORT_MODULES = [quality_reports, star_reports, analytics, baskets, deliveries, recovery, trends]


def _report(name: str):
    for module in REPORT_MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise SystemExit(f"unknown report {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="martwright")
    parser.add_argument("--master", default=None, help="Spark master, such as local[8]; default: the launcher's")
    sub = parser.add_subparsers(dest="command", required=True)
    for command in ("refresh", "quality"):
        p = sub.add_parser(command)
        p.add_argument("--input", required=True)
        p.add_argument("--output", required=True)
        if command == "refresh":
            p.add_argument("--landing", default=None, help="landing zone whose CSV files hold the order lines")
    p = sub.add_parser("report")
    p.add_argument("name")
    p.add_argument("--input", required=True)
    p.add_argument("--star", default=None, help="a star published by refresh (OUT/star): read facts and dimensions from it")
    p.add_argument("--limit", type=int, default=20, help="rows to print")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    src = RetailInputs(spark, args.input)
    if args.command == "refresh" and args.landing:
        jobs.run_landing_refresh(spark, args.landing, src.products(), args.output, [src.path("products")]).show(truncate=False)
    elif args.command == "refresh":
        jobs.run_refresh(spark, src, args.output).show(truncate=False)
    elif args.command == "quality":
        out = args.output.rstrip("/")
        jobs.run_quality(
            spark, src.order_lines(), src.products(), f"{out}/staging", f"{out}/quarantine", f"{out}/report", src.input_paths()
        ).show(truncate=False)
    else:
        report = _report(args.name)
        if args.star:
            report(spark, args.input, warehouse=Warehouse.over_published(spark, args.input, args.star)).show(args.limit, truncate=False)
        else:
            report(spark, args.input).show(args.limit, truncate=False)


if __name__ == "__main__":
    main()
