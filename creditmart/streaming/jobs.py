"""Structured Streaming versions of the mart's jobs.

Each job reads a folder where feed files land (``readStream`` over parquet), keeps its
progress in a checkpoint folder, and is meant to run with ``trigger(availableNow=True)``
from a scheduler or continuously. Restarting with the same checkpoint resumes where the
last committed batch ended.

Exactly-once output comes from one of two mechanisms:

* the parquet file sink (bronze ledger, silver clickstream), whose commit log makes a
  replayed batch invisible to readers;
* ``foreachBatch`` upserts whose result depends only on the rows seen, never on how many
  times a batch is applied (corrections, alerts, portfolio totals), so a batch replayed
  after a failure changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from creditmart.functions.dates import month_list
from creditmart.operators import ledger as led
from creditmart.operators import portfolio as pf
from creditmart.operators import restatements as rs
from creditmart.operators.dedup import pick_first
from creditmart.operators.features import clean_feed
from creditmart.operators.schema import KEYS, NumericRule
from creditmart.plans.restatement_jobs import apply_corrections
from creditmart.sources.sinks import finish_staged, path_exists, replace_staged, write_partitions
from creditmart.sources.tables import scan_snapshots


def _stream(spark: SparkSession, landing: str, schema: StructType, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing)


def _start(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def observed_total(query: StreamingQuery, metric_set: str, name: str) -> int:
    """Sum of one observed metric over the batches this query run reported."""
    total = 0
    for progress in query.recentProgress:
        metrics = progress.get("observedMetrics", {}) if isinstance(progress, dict) else {}
        row = metrics.get(metric_set)
        if row is not None:
            total += int(row[name] if not isinstance(row, dict) else row.get(name, 0))
    return total


def ledger_bronze_stream(
    spark: SparkSession, landing: str, schema: StructType, bronze_path: str, checkpoint: str,
    start: date, end: date, max_files: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Land ledger files into the bronze table as they arrive (file sink, exactly once).

    Unparseable snapshot dates are counted in the observed metric ``bronze_drops``.
    """
    months = month_list(start, end)
    normalized = led.normalize_snapshot(_stream(spark, landing, schema, max_files))
    observed = normalized.observe(
        "bronze_drops", F.count(F.when(F.col("snapshot_date").isNull(), 1)).alias("unparseable_dates")
    )
    kept = observed.where(F.col("snapshot_date").isin(months))
    writer = (
        kept.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("snapshot_date")
        .outputMode("append")
        .option("path", bronze_path)
    )
    return _start(writer, available_now)


def clickstream_silver_stream(
    spark: SparkSession, landing: str, schema: StructType, silver_path: str, checkpoint: str,
    rule: NumericRule, start: date, end: date, max_files: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Clean clickstream files as they land and keep the first row seen per customer-month.

    The de-duplication state holds one entry per key and lives in the checkpoint; a key
    emitted once is never emitted again.
    """
    bronze = led.bronze_rows(_stream(spark, landing, schema, max_files), start, end)
    silver = clean_feed(bronze, rule).dropDuplicates(KEYS)
    writer = (
        silver.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("snapshot_date")
        .outputMode("append")
        .option("path", silver_path)
    )
    return _start(writer, available_now)


def upsert_partitions(
    batch: DataFrame,
    path: str,
    partition_col: str,
    resolve: Callable[[DataFrame], DataFrame],
) -> list:
    """Merge ``batch`` into the partitioned table at ``path``, rewriting touched partitions.

    ``resolve`` turns the union of existing and incoming rows into the rows to keep; it must
    give the same result however often the same rows are merged. A merge that stops half-way loses
    nothing: the merged rows are staged first, and the next merge completes it.
    """
    spark = batch.sparkSession
    finish_staged(spark, path)
    parts = sorted(r[0] for r in batch.select(partition_col).distinct().collect())
    if not parts:
        return []
    incoming = batch
    if path_exists(spark, path):
        current = scan_snapshots_generic(spark, path, partition_col, parts, batch.schema)
        incoming = current.unionByName(batch)
    replace_staged(resolve(incoming).select(*batch.columns), path, parts, partition_col)
    return parts


def scan_snapshots_generic(spark: SparkSession, path: str, partition_col: str, parts: list, schema: StructType) -> DataFrame:
    if partition_col == "snapshot_date":
        return scan_snapshots(spark, path, parts, schema=schema, columns=schema.fieldNames())
    return spark.read.schema(schema).parquet(path).where(F.col(partition_col).isin(parts)).select(*schema.fieldNames())


def restatement_upsert_stream(
    spark: SparkSession, landing: str, schema: StructType, silver_path: str, silver_columns: list[str],
    checkpoint: str, max_files: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Merge corrections into the silver loan table as they arrive; the latest arrival wins."""
    corrections = rs.typed_restatements(_stream(spark, landing, schema, max_files))

    def merge(batch: DataFrame, batch_id: int) -> None:
        apply_corrections(batch.sparkSession, silver_path, silver_columns, batch)

    writer = corrections.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return _start(writer, available_now)


ALERT_BUCKETS = 64


def delinquency_alert_stream(
    spark: SparkSession, landing: str, schema: StructType, alerts_path: str, checkpoint: str,
    dpd: int = 30, max_files: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """One alert per loan, dated the first time it is seen ``dpd`` or more days past due.

    A streaming aggregate keeps, per loan, the earliest bad date, the highest dpd on that
    date and a customer ID from those rows; rows may arrive in any order. Each batch's
    changed loans replace their alert in a table bucketed by loan, rewriting only the
    buckets touched.
    """
    silver = led.silver_loans(_stream(spark, landing, schema, max_files))
    bad = silver.where(F.col("dpd") >= dpd)
    best = F.min(F.struct("snapshot_date", (-F.col("dpd")).alias("neg_dpd"), "Customer_ID")).alias("_b")
    state = bad.groupBy("loan_id").agg(best).select(
        "loan_id",
        F.col("_b.snapshot_date").alias("first_bad_date"),
        (-F.col("_b.neg_dpd")).alias("dpd"),
        F.col("_b.Customer_ID").alias("Customer_ID"),
        F.pmod(F.xxhash64("loan_id"), F.lit(ALERT_BUCKETS)).cast("int").alias("bucket"),
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_partitions(
            batch, alerts_path, "bucket",
            lambda rows: pick_first(rows, ["loan_id"], [("first_bad_date", True, True), ("dpd", False, True)]),
        )

    writer = (
        state.writeStream.outputMode("update").foreachBatch(merge).option("checkpointLocation", checkpoint)
    )
    return _start(writer, available_now)


def restatement_count_stream(
    spark: SparkSession, landing: str, schema: StructType, counts_path: str, checkpoint: str,
    watermark: str = "30 days", max_files: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Corrections per UTC day of arrival, in event-time windows bounded by a watermark.

    Update mode sends each window's current counts; the sink replaces that window's row,
    so the table always holds the latest counts and replays change nothing.
    """
    stream = _stream(spark, landing, schema, max_files).withWatermark("received_at", watermark)
    counts = stream.groupBy(F.window("received_at", "1 day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.size(F.collect_set("loan_id")).cast("long").alias("loans"),
        F.size(F.collect_set("batch_id")).cast("long").alias("batches"),
    ).select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "rows", "loans", "batches",
        F.date_format(F.col("window.start"), "yyyy-MM").alias("arrival_month"),
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_partitions(
            batch, counts_path, "arrival_month",
            lambda rows: pick_first(rows, ["window_start"], [("rows", False, True)]),
        )

    writer = counts.writeStream.outputMode("update").foreachBatch(merge).option("checkpointLocation", checkpoint)
    return _start(writer, available_now)


def portfolio_summary_stream(
    spark: SparkSession, landing: str, schema: StructType, status_path: str, summary_path: str,
    checkpoint: str, max_files: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Monthly portfolio totals kept current as ledger rows arrive, late months included.

    Each batch merges its loan-month rows into a loan-month status table (the most
    delinquent row of a key wins, whatever the arrival order), then recomputes the totals
    of the months it touched from that table.
    """
    silver = led.silver_loans(_stream(spark, landing, schema, max_files))
    rows = silver.where(F.dayofmonth("snapshot_date") == 1).select(*led.LOAN_MONTH_COLUMNS)

    def merge(batch: DataFrame, batch_id: int) -> None:
        sess = batch.sparkSession
        months = upsert_partitions(
            batch, status_path, "snapshot_date",
            lambda r: pick_first(r, ["loan_id", "snapshot_date"], led.LOAN_MONTH_ORDER),
        )
        if not months:
            return
        status = scan_snapshots(sess, status_path, months, schema=batch.schema, columns=batch.columns)
        status = status.withColumn("dpd_bucket", F.lit(None).cast("string"))
        summary = pf.portfolio_monthly_summary(status)
        write_partitions(summary, summary_path, months)

    writer = rows.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return _start(writer, available_now)
