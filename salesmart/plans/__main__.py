"""Command line: ``python -m salesmart.plans daily --raw DIR --out DIR``.

On a cluster: ``spark-submit --py-files salesmart.zip salesmart/plans/__main__.py daily ...``.

Runs the daily mart build (stage, check, publish dimensions and fact, check
again) against a folder of raw Parquet tables.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from salesmart.operators.quality import DataQualityError
from salesmart.plans import daily


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="salesmart.plans")
    sub = parser.add_subparsers(dest="job", required=True)
    d = sub.add_parser("daily", help="build and publish the marts")
    d.add_argument("--raw", required=True, help="folder of raw tables (<table>.parquet)")
    d.add_argument("--out", required=True, help="folder the marts are published to")
    new = sub.add_parser("land", help="load new landing files, then build and publish the marts")
    new.add_argument("--landing", required=True, help="folder of the seven landing folders")
    new.add_argument("--out", required=True, help="folder for raw tables, load progress and marts")
    for job in (d, new):
        job.add_argument("--as-of", help="run time for future-date checks (default: now)")
        job.add_argument("--report-only", action="store_true", help="publish even when a data check fails")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("salesmart-daily").getOrCreate()
    as_of = dt.datetime.fromisoformat(args.as_of) if args.as_of else None
    try:
        if args.job == "land":
            daily.landing_to_marts(spark, args.landing, args.out, as_of, args.report_only)
        else:
            daily.build_marts(spark, args.raw, args.out, as_of, args.report_only)
    except DataQualityError as exc:
        print(exc, file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
