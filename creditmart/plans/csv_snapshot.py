"""Command-line job: land one date's raw ledger rows as a CSV bronze snapshot.

    python -m creditmart.plans.csv_snapshot --tables DIR --out DIR --snapshot-date yyyy-MM-dd

The date is validated before any data is read; a bad date exits with status 2.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from creditmart.plans.pipeline import ledger_csv_snapshot, validate_snapshot_date
from creditmart.sources.tables import LEDGER, read_source


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--tables", required=True, help="folder holding loan_ledger.parquet")
    parser.add_argument("--out", required=True, help="bronze folder for CSV snapshots")
    parser.add_argument("--snapshot-date", required=True, help="date written yyyy-MM-dd")
    args = parser.parse_args(argv)
    try:
        validate_snapshot_date(args.snapshot_date)
    except ValueError as exc:
        print(f"error: {exc}", file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName("ledger-csv-snapshot").getOrCreate()
    path = ledger_csv_snapshot(read_source(spark, args.tables, LEDGER), args.out, args.snapshot_date)
    print(path)
    return 0


if __name__ == "__main__":
    sys.exit(main())
