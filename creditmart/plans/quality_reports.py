"""Data-quality and feed-health jobs over the raw feeds in ``tables_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditmart.functions.dates import normalize_date, parse_ymd
from creditmart.operators import features as feat
from creditmart.operators import ledger as led
from creditmart.operators import quality as q
from creditmart.plans import layers
from creditmart.plans.layers import FEEDS, FIRST_MONTH, LAST_MONTH
from creditmart.sources.sinks import write_partitions
from creditmart.sources.tables import LEDGER, RESTATEMENTS, read_source, scan_all_snapshots
from creditmart.sources.workspace import run_folder


def ledger_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.ledger_quality_report(read_source(spark, tables_dir, LEDGER))


def ledger_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split the raw ledger into a quarantine table (by reason) and clean rows for silver.

    The tagged ledger is saved first, so the two tables do not each recompute the row-level
    window. Rows per reason are saved beside them as ``reason_counts``. Returns the quarantine
    as written.
    """
    root = run_folder(spark, "quarantine")
    q.quarantine_reasons(read_source(spark, tables_dir, LEDGER)).write.parquet(f"{root}/tagged")
    return split_quarantine(spark.read.parquet(f"{root}/tagged"), root)


def split_quarantine(tagged: DataFrame, root: str) -> DataFrame:
    """Write tagged ledger rows to ``quarantine`` or ``silver_loans`` under ``root``, with the counts."""
    spark = tagged.sparkSession
    failing = tagged.where(F.col("reason").isNotNull())
    write_partitions(failing, f"{root}/quarantine", [], partition_by=("reason",))
    counts = failing.groupBy("reason").agg(F.count("*").alias("rows"))
    counts.coalesce(1).write.mode("overwrite").parquet(f"{root}/reason_counts")  # a row for each reason
    passing = tagged.where(F.col("reason").isNull()).drop("reason")
    write_partitions(led.silver_loans(passing), f"{root}/silver_loans", [])
    return scan_all_snapshots(spark, f"{root}/quarantine", failing.schema, failing.columns)


def _feed_stages(spark: SparkSession, tables_dir: str, feed: str):
    table, rule = FEEDS[feed]
    raw = read_source(spark, tables_dir, table)
    normalized = led.normalize_snapshot(raw)
    bronze = led.bronze_rows(raw, FIRST_MONTH, LAST_MONTH)
    cleaned = feat.clean_feed(bronze.withColumn("_raw_id", F.col("Customer_ID")), rule, keep=("_raw_id",))
    silver = feat.silver_feed(bronze, rule)
    return normalized, cleaned, silver


def feed_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.feed_quality_report({f: _feed_stages(spark, tables_dir, f) for f in FEEDS})


def duplicate_key_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.duplicate_key_report({f: layers.clean_feed(spark, tables_dir, f) for f in FEEDS})


def numeric_column_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    feeds = {}
    for feed, (table, rule) in FEEDS.items():
        raw = read_source(spark, tables_dir, table)
        renamed = led.resolve_key_aliases(raw).columns
        key_names = [c for c, r in zip(raw.columns, renamed) if r in ("Customer_ID", "snapshot_date")]
        feeds[feed] = (raw, rule, key_names)
    return q.numeric_column_selection(spark, feeds)


def date_parse_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Layouts of date text in every table, and how many rows of each layout parse."""
    parts = []
    for table in (LEDGER, RESTATEMENTS):
        df = read_source(spark, tables_dir, table)
        parts.append(
            q.date_layouts(df, table, {
                "snapshot_date": normalize_date(F.col("snapshot_date").cast("string")),
                "loan_start_date": parse_ymd(F.col("loan_start_date").cast("string")),
            })
        )
    for table, _ in FEEDS.values():
        df = read_source(spark, tables_dir, table)
        col = "snapshot_date" if "snapshot_date" in df.columns else "Snapshot_Date"
        parts.append(q.date_layouts(df, table, {col: normalize_date(F.col(col).cast("string"))}))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def snapshot_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per snapshot date in each layer, as the pipelines print for checking."""
    built = {
        "bronze_ledger": led.bronze_rows(layers.ledger(spark, tables_dir), FIRST_MONTH, LAST_MONTH),
        "silver_loans": layers.silver_loans(spark, tables_dir),
        "label_store": layers.label_store(spark, tables_dir),
        "silver_clickstream": layers.silver_feed(spark, tables_dir, "clickstream"),
        "silver_attributes": layers.silver_feed(spark, tables_dir, "attributes"),
        "silver_financials": layers.silver_feed(spark, tables_dir, "financials"),
        "feature_store": layers.feature_store(spark, tables_dir),
    }
    parts = [
        df.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("layer"), "snapshot_date", "rows"
        )
        for name, df in built.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def feature_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.feature_profile({f: layers.silver_feed(spark, tables_dir, f) for f in FEEDS})


def approx_feature_deciles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.approx_feature_deciles({f: layers.silver_feed(spark, tables_dir, f) for f in FEEDS})


def occupation_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occupation history per customer, written as a table that each run replaces."""
    history = q.occupation_history(layers.silver_feed(spark, tables_dir, "attributes"))
    path = f"{run_folder(spark, 'occupation_history')}/occupation_history"
    history.write.mode("overwrite").parquet(path)
    return spark.read.schema(history.schema).parquet(path)
