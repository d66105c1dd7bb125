"""Readers for the mart's inputs and layers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# Names of the raw feeds the mart ingests.
LEDGER = "loan_ledger"
RESTATEMENTS = "ledger_restatements"
CLICKSTREAM = "feature_clickstream"
ATTRIBUTES = "feature_attributes"
FINANCIALS = "feature_financials"


def read_source(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw feed stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


#: How the mart writes and reads CSV: every value survives, and NULL stays apart from empty text.
CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "multiLine": "true",
    "escape": '"',
}


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read CSV files with a header line; without a schema every column is text.

    A quoted empty field is an empty text and a bare one is NULL. The reader tells them apart
    only if they get different values, so an empty text is read as a NUL character first. Texts
    may hold line breaks, so a file is read by one task: deliver large feeds in many files.
    """
    reader = spark.read.options(**(CSV_OPTIONS | {"emptyValue": "\0"}))
    read = (reader.schema(schema) if schema else reader).csv(path)
    texts = {f.name for f in read.schema.fields if isinstance(f.dataType, StringType)}
    return read.select(*[
        F.when(F.col(c) == "\0", "").otherwise(F.col(c)).alias(c) if c in texts else c for c in read.columns
    ])


def scan_all_snapshots(
    spark: SparkSession, path: str, schema: StructType | None = None, columns: list[str] | None = None
) -> DataFrame:
    """Read every snapshot of a month-partitioned table as one DataFrame.

    With ``schema`` the read works even for a table whose months are all empty. ``columns``
    restores the column order of the written frame (partition columns come back last).
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    if columns is not None:
        df = df.select(*columns)
    return df


def scan_snapshot(
    spark: SparkSession,
    path: str,
    snapshot_date: date | str,
    schema: StructType | None = None,
    columns: list[str] | None = None,
) -> DataFrame:
    """One month of a partitioned table; the filter prunes partitions, other months are not read."""
    d = snapshot_date if isinstance(snapshot_date, date) else date.fromisoformat(snapshot_date)
    return scan_all_snapshots(spark, path, schema, columns).where(F.col("snapshot_date") == F.lit(d))


def scan_snapshots(
    spark: SparkSession,
    path: str,
    months: list[date],
    schema: StructType | None = None,
    columns: list[str] | None = None,
) -> DataFrame:
    """Several months of a partitioned table, pruned to those partitions."""
    return scan_all_snapshots(spark, path, schema, columns).where(
        F.col("snapshot_date").isin(list(months))
    )
