"""Feature-store variants and feature reports over the raw feeds in ``tables_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditmart.operators import features as feat
from creditmart.operators import labels as lab
from creditmart.operators import ledger as led
from creditmart.operators import quality as q
from creditmart.plans import layers
from creditmart.sources.sinks import write_partitions
from creditmart.sources.tables import scan_all_snapshots
from creditmart.sources.workspace import run_folder


def _write(spark: SparkSession, frame: DataFrame, name: str) -> DataFrame:
    path = f"{run_folder(spark, name)}/{name}"
    write_partitions(frame, path, [])
    return scan_all_snapshots(spark, path, frame.schema, frame.columns)


def application_feature_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels paired with features from each loan's start month, written by snapshot date."""
    silver = layers.silver_loans(spark, tables_dir)
    store = feat.application_feature_store(
        lab.label_store(silver), led.loan_start_dates(silver), *layers.silver_feeds(spark, tables_dir)
    )
    return _write(spark, store, "application_feature_store")


def asof_feature_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feat.asof_feature_store(layers.label_store(spark, tables_dir), *layers.silver_feeds(spark, tables_dir))


def customer_month_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unlabelled feature rows for scoring, written by snapshot date."""
    return _write(spark, feat.customer_month_features(*layers.silver_feeds(spark, tables_dir)), "customer_month_features")


def feature_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    keys = lab.one_label_per_key(layers.label_store(spark, tables_dir)).select("Customer_ID", "snapshot_date")
    return q.feature_coverage(q.feed_match_flags(keys, *layers.silver_feeds(spark, tables_dir)))


def unmatched_label_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.unmatched_label_keys(layers.label_store(spark, tables_dir), *layers.silver_feeds(spark, tables_dir))


def bad_rate_by_credit_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = layers.feature_store(spark, tables_dir)
    return (
        store.groupBy("Credit_Mix")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("label").cast("long").alias("bads"))
        .withColumn("bad_rate", F.col("bads") / F.col("rows"))
    )
