"""Command line: run one report mode for every drop of a landing.

    spark-submit --py-files routewise.zip -m routewise \\
        --mode review --landing s3://bucket/landing --out s3://bucket/reports [--convert] [--folder]

``--landing`` is a folder of landing tables (Parquet), or with ``--folder`` a
folder tree of raw CSV and .xlsx files. ``--convert`` first writes each workbook
of such a tree as a CSV file under ``<out>/converted`` and reads that. Each drop's report is written under ``<out>/<mode>``, and
one line per drop tells whether it succeeded.
"""

from __future__ import annotations

import argparse

from routewise.plans.export import run_reports
from routewise.session import build_session
from routewise.sources.folders import load_landing
from routewise.sources.landing import Landing


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="routewise", description="Run a route report for every drop.")
    parser.add_argument("--mode", choices=("daily", "period", "review"), required=True)
    parser.add_argument("--landing", required=True, help="landing tables folder, or raw files with --folder")
    parser.add_argument("--out", required=True, help="output folder")
    parser.add_argument("--convert", action="store_true", help="turn the workbooks of --folder into CSV first and read those")
    parser.add_argument("--folder", action="store_true", help="read raw CSV and xlsx files")
    args = parser.parse_args(argv)
    if args.convert and not args.folder:
        parser.error("--convert needs --folder: landing tables hold no workbooks")

    spark = build_session()
    if args.folder:
        landing = load_landing(spark, args.landing, f"{args.out.rstrip('/')}/converted" if args.convert else None)
    else:
        landing = Landing.load(spark, args.landing)
    outcome = run_reports(spark, landing, args.out, args.mode)
    for row in outcome.orderBy("drop_name").collect():
        print(f"{row.drop_name}\t{row.mode}\t{row.status}\t{row.rows if row.rows is not None else ''}\t{row.message or ''}")


if __name__ == "__main__":
    main()
