"""Applying late ledger corrections to the silver and gold tables.

The silver loan table that takes corrections carries ``restated_at``: NULL for rows as the
ledger delivered them, else the arrival time of the correction applied. Merging a batch of
corrections rewrites only the months that hold corrected keys, and keeps whichever of the
applied and incoming correction arrived last -- so replaying a batch, or a batch that
arrives out of order, changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditmart.operators import labels as lab
from creditmart.operators import restatements as rs
from creditmart.plans import layers
from creditmart.plans.layers import LABEL_DPD, LABEL_MOB
from creditmart.sources.sinks import last_events, record_event, write_partitions
from creditmart.sources.tables import RESTATEMENTS, read_source, scan_all_snapshots, scan_snapshots
from creditmart.sources.workspace import run_folder

APPLIED_AT = "restated_at"
#: Days whose state of knowledge is kept for reports: the ends of the mart's calendar years.
REPORT_DAYS = (date(2023, 12, 31), date(2024, 12, 31), date(2025, 12, 31))


def mergeable_silver(silver: DataFrame) -> DataFrame:
    """Silver loans with an empty ``restated_at`` column, ready to take corrections."""
    return silver.withColumn(APPLIED_AT, F.lit(None).cast("timestamp"))


def apply_corrections(spark: SparkSession, silver_path: str, silver_columns: list[str], corrections: DataFrame) -> dict:
    """Merge typed corrections into the silver table at ``silver_path`` in place.

    ``corrections`` are typed like silver loans and carry ``received_at``. Returns the
    months rewritten. Merged months are staged beside the table and published from there, so
    a merge that stops half-way loses nothing: the next one publishes them first.
    """
    finish_interrupted_merges(spark, silver_path)
    latest = rs.latest_corrections(corrections).select(
        *silver_columns, F.col("received_at").alias(APPLIED_AT)
    )
    months = sorted(r[0] for r in latest.select("snapshot_date").distinct().collect())
    if not months:
        return {"months_rewritten": []}
    schema = spark.read.parquet(silver_path).select(*silver_columns, APPLIED_AT).schema
    current = scan_snapshots(spark, silver_path, months, schema=schema, columns=schema.fieldNames())
    # The applied correction of a key competes with the incoming one; the later arrival wins.
    applied = current.where(F.col(APPLIED_AT).isNotNull())
    winners = rs.latest_corrections(applied.unionByName(latest), arrived=APPLIED_AT)
    untouched = current.where(F.col(APPLIED_AT).isNull()).join(
        winners.select(*rs.LOAN_KEY), rs.LOAN_KEY, "left_anti"
    )
    run_id = uuid.uuid4().hex
    untouched.unionByName(winners).write.parquet(_staged(silver_path, run_id))
    record_event(spark, silver_path, f"merge:{run_id}", months, run_id, finished=False)
    result = _publish(spark, silver_path, run_id, months)
    result["months_rewritten"] = months
    return result


def _staged(path: str, run_id: str) -> str:
    return f"{path.rstrip('/')}/_staged/{run_id}"


def _publish(spark: SparkSession, path: str, run_id: str, months: list[date]) -> dict:
    result = write_partitions(spark.read.parquet(_staged(path, run_id)), path, months)
    record_event(spark, path, f"merge:{run_id}", months, run_id, finished=True)
    return result


def finish_interrupted_merges(spark: SparkSession, path: str) -> None:
    """Publish months that an earlier merge had staged in full but not finished writing."""
    waiting: dict[str, list[date]] = {}
    for event in last_events(spark, path):
        if event.job_key.startswith("merge:") and not event.finished:
            waiting.setdefault(event.run_id, []).append(event.snapshot_date)
    for run_id, months in waiting.items():
        _publish(spark, path, run_id, sorted(months))


def _corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rs.typed_restatements(read_source(spark, tables_dir, RESTATEMENTS))


def restatement_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver loans with every correction merged in place; returns the merged table."""
    silver = layers.silver_loans(spark, tables_dir)
    table = mergeable_silver(silver)
    path = f"{run_folder(spark, 'restatements')}/silver_loans"
    write_partitions(table, path, [])
    apply_corrections(spark, path, silver.columns, _corrections(spark, tables_dir))
    return scan_all_snapshots(spark, path, table.schema, table.columns).select(*silver.columns)


def merged_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merge result as a lazy frame (no table written)."""
    silver = layers.silver_loans(spark, tables_dir)
    latest = rs.latest_corrections(_corrections(spark, tables_dir))
    return rs.merge_corrections(silver, latest)


def restated_label_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label store recomputed for the months that hold corrected loans only.

    Builds silver and the label store, merges the corrections into silver, then rewrites
    the label-store partitions of the months the merge touched.
    """
    silver = layers.silver_loans(spark, tables_dir)
    table = mergeable_silver(silver)
    root = run_folder(spark, "restatements")
    silver_path, label_path = f"{root}/silver_loans", f"{root}/label_store"
    write_partitions(table, silver_path, [])
    labels = lab.label_store(silver, LABEL_DPD, LABEL_MOB)
    write_partitions(labels, label_path, [])
    merged = apply_corrections(spark, silver_path, silver.columns, _corrections(spark, tables_dir))
    months = merged["months_rewritten"]
    if months:
        fresh = scan_snapshots(spark, silver_path, months, schema=table.schema, columns=table.columns)
        write_partitions(lab.label_store(fresh, LABEL_DPD, LABEL_MOB), label_path, months)
    return scan_all_snapshots(spark, label_path, labels.schema, labels.columns)


def label_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    old = layers.label_store(spark, tables_dir)
    new = lab.label_store(merged_silver(spark, tables_dir), LABEL_DPD, LABEL_MOB)
    return rs.label_changes(old, new, lab.label_definition(LABEL_DPD, LABEL_MOB))


def silver_loans_as_known(spark: SparkSession, tables_dir: str, days: Sequence[date] = REPORT_DAYS) -> DataFrame:
    """The silver loan table as it was known at the end of each year that was reported on."""
    return rs.as_known(layers.silver_loans(spark, tables_dir), _corrections(spark, tables_dir), list(days))


def restatement_lag_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rs.restatement_lag_profile(read_source(spark, tables_dir, RESTATEMENTS))
