"""Table-building jobs over the raw feeds in ``tables_dir``.

Each job builds its table into a fresh folder under the cluster's shared checkpoint folder
and returns the table as written, read back. They are the entry points a scheduler calls;
the month range defaults to the mart's full calendar.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from creditmart.functions.dates import month_list
from creditmart.operators import labels as lab
from creditmart.operators import ledger as led
from creditmart.operators.schema import MONEY_COLUMNS, enforce_schema
from creditmart.plans import layers
from creditmart.plans.layers import FEEDS, FIRST_MONTH, LAST_MONTH
from creditmart.plans.pipeline import (
    MartLayout,
    feature_backfill,
    ingest_bronze,
    label_backfill,
    ledger_csv_snapshot,
    read_feature_store,
    read_label_store,
    save_report,
)
from creditmart.sources.sinks import write_partitions
from creditmart.sources.tables import LEDGER, read_csv, read_source, scan_all_snapshots
from creditmart.sources.workspace import run_folder

# Month ranges the label and feature pipelines run over by default.
LABEL_RANGE = (date(2023, 1, 1), date(2024, 12, 1))
FEATURE_RANGE = (date(2023, 1, 1), date(2023, 12, 1))
REFRESH_MONTH = date(2024, 3, 1)
CSV_SNAPSHOT_DATE = "2023-01-01"


def sources(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The four raw feeds the pipelines read, keyed as the pipeline expects."""
    out = {"ledger": read_source(spark, tables_dir, LEDGER)}
    for feed, (table, _) in FEEDS.items():
        out[feed] = read_source(spark, tables_dir, table)
    return out


def _written(spark: SparkSession, path: str, frame: DataFrame) -> DataFrame:
    return scan_all_snapshots(spark, path, frame.schema, frame.columns)


def _bronze(spark: SparkSession, tables_dir: str, table: str, start=FIRST_MONTH, end=LAST_MONTH) -> DataFrame:
    source = read_source(spark, tables_dir, table)
    root = run_folder(spark, "bronze")
    path = f"{root}/{table}"
    counts = ingest_bronze(source, path, month_list(start, end))
    save_report(spark, root, {"run_id": uuid.uuid4().hex, table: counts})
    return _written(spark, path, led.normalize_snapshot(source))


def bronze_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw ledger rows on first-of-month dates of the calendar, date normalized."""
    return _bronze(spark, tables_dir, LEDGER)


def bronze_clickstream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _bronze(spark, tables_dir, FEEDS["clickstream"][0])


def bronze_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _bronze(spark, tables_dir, FEEDS["attributes"][0])


def bronze_financials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw financials with key aliases resolved (CustomerId, Snapshot_Date)."""
    return _bronze(spark, tables_dir, FEEDS["financials"][0])


def write_all(spark: SparkSession, frame: DataFrame, name: str, partition_by=("snapshot_date",)) -> DataFrame:
    """Write a whole table partitioned by ``partition_by`` and read it back."""
    path = f"{run_folder(spark, name)}/{name}"
    write_partitions(frame, path, [], partition_by=partition_by)
    return scan_all_snapshots(spark, path, frame.schema, frame.columns)


def silver_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed ledger with delinquency columns (guarded variant), written by snapshot date."""
    return write_all(spark, layers.silver_loans(spark, tables_dir), "silver_loans")


def silver_loans_zero_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed ledger with the zero-filled delinquency variant, written by snapshot date."""
    return write_all(spark, layers.silver_loans(spark, tables_dir, "zero_filled"), "silver_loans")


def silver_clickstream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return write_all(spark, layers.silver_feed(spark, tables_dir, "clickstream"), "silver_clickstream")


def silver_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return write_all(spark, layers.silver_feed(spark, tables_dir, "attributes"), "silver_attributes")


def silver_financials(spark: SparkSession, tables_dir: str) -> DataFrame:
    return write_all(spark, layers.silver_feed(spark, tables_dir, "financials"), "silver_financials")


def label_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold label store (30 dpd at 6 months on book) over every snapshot date."""
    return write_all(spark, layers.label_store(spark, tables_dir), "label_store")


def feature_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold feature store: one row per labelled customer and month, same-month features."""
    return write_all(spark, layers.feature_store(spark, tables_dir), "feature_store")


def label_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label stores for thresholds 30/60/90 at 3/6/12 months on book, in one table."""
    grid = lab.label_grid(layers.silver_loans(spark, tables_dir))
    return write_all(spark, grid, "label_grid", partition_by=("label_def", "snapshot_date"))


def label_backfill_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The label pipeline over its default range; returns the label store as written."""
    src = sources(spark, tables_dir)
    root = run_folder(spark, "mart")
    label_backfill(spark, src["ledger"], root, *LABEL_RANGE)
    return read_label_store(spark, root, src["ledger"])


def csv_sources(spark: SparkSession, csv_dir: str) -> dict[str, DataFrame]:
    """The four raw feeds delivered as CSV, each a file or folder ``<csv_dir>/<name>.csv``.

    Columns are found by the names in the header line, in any order.
    """
    out = {feed: read_csv(spark, f"{csv_dir}/{table}.csv") for feed, (table, _) in FEEDS.items()}
    money = {c: DoubleType() for c in MONEY_COLUMNS}
    return {"ledger": enforce_schema(read_csv(spark, f"{csv_dir}/{LEDGER}.csv"), money), **out}


def feature_backfill_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature pipeline over its default range; returns the feature store as written."""
    return _feature_backfill(spark, sources(spark, tables_dir))


def csv_feature_backfill_job(spark: SparkSession, csv_dir: str) -> DataFrame:
    """The feature pipeline over its default range, from feeds delivered as CSV files."""
    return _feature_backfill(spark, csv_sources(spark, csv_dir))


def _feature_backfill(spark: SparkSession, src: dict[str, DataFrame]) -> DataFrame:
    root = run_folder(spark, "mart")
    feature_backfill(spark, src, root, *FEATURE_RANGE)
    return read_feature_store(spark, root, src)


def month_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build both pipelines over their ranges, then refresh one month in every layer.

    Returns that month's label-store rows after the refresh.
    """
    from creditmart.plans.pipeline import month_refresh

    src = sources(spark, tables_dir)
    root = run_folder(spark, "mart")
    label_backfill(spark, src["ledger"], root, *LABEL_RANGE)
    feature_backfill(spark, src, root, *FEATURE_RANGE)
    month_refresh(spark, src, root, REFRESH_MONTH)
    labels = read_label_store(spark, root, src["ledger"])
    return labels.where(F.col("snapshot_date") == F.lit(REFRESH_MONTH))


def ledger_csv_snapshot_job(spark: SparkSession, tables_dir: str, snapshot_date: str = CSV_SNAPSHOT_DATE) -> DataFrame:
    """One date's raw ledger rows landed as a CSV snapshot, read back with ledger types."""
    source = read_source(spark, tables_dir, LEDGER)
    out_dir = MartLayout(run_folder(spark, "mart")).ledger_csv
    path = ledger_csv_snapshot(source, out_dir, snapshot_date)
    return read_csv(spark, path, source.schema)
