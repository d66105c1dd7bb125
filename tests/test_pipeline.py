"""Pipeline behaviour: idempotent re-runs, single-month refresh, emptied months, resume."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from creditmart.functions.dates import month_list, normalize_date
from creditmart.plans import layers, pipeline, restatement_jobs
from creditmart.plans.builds import sources
from creditmart.plans.pipeline import (
    MartLayout,
    label_backfill,
    month_refresh,
    read_label_store,
    read_silver_loans,
    validate_snapshot_date,
)
from creditmart.sources import sinks
from creditmart.sources.sinks import finish_times, write_partitions
from creditmart.sources.workspace import run_folder
from creditmart.streaming import jobs as streams

import pytest

D = dt.date


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_rerun_and_split_runs_give_the_same_tables(spark, small):
    src = sources(spark, small)
    a, b = run_folder(spark, "test"), run_folder(spark, "test")
    label_backfill(spark, src["ledger"], a, "2023-01-01", "2023-06-01")
    label_backfill(spark, src["ledger"], a, "2023-01-01", "2023-06-01")
    for m in month_list("2023-01-01", "2023-06-01"):
        label_backfill(spark, src["ledger"], b, m, m)
    assert _rows(read_label_store(spark, a, src["ledger"])) == _rows(read_label_store(spark, b, src["ledger"]))
    assert _rows(read_silver_loans(spark, a, src["ledger"])) == _rows(read_silver_loans(spark, b, src["ledger"]))


def test_refresh_touches_one_month_and_clears_an_emptied_month(spark, small):
    src = sources(spark, small)
    root = run_folder(spark, "test")
    label_backfill(spark, src["ledger"], root, "2023-01-01", "2023-04-01")
    before = read_label_store(spark, root, src["ledger"])
    other = _rows(before.where(F.col("snapshot_date") != D(2023, 3, 1)))
    # The month's source rows are gone: every layer's partition must end empty.
    def drop_march(df):
        col = "Snapshot_Date" if "Snapshot_Date" in df.columns else "snapshot_date"
        return df.where(~F.coalesce(normalize_date(col) == F.lit(D(2023, 3, 1)), F.lit(False)))

    emptied = {k: drop_march(v) for k, v in src.items()}
    month_refresh(spark, emptied, root, "2023-03-01")
    after = read_label_store(spark, root, src["ledger"])
    assert after.where(F.col("snapshot_date") == D(2023, 3, 1)).count() == 0
    assert _rows(after.where(F.col("snapshot_date") != D(2023, 3, 1))) == other
    assert read_silver_loans(spark, root, src["ledger"]).where(F.col("snapshot_date") == D(2023, 3, 1)).count() == 0


def test_resume_finishes_only_missing_months(spark, small):
    src = sources(spark, small)
    root = run_folder(spark, "test")
    label_backfill(spark, src["ledger"], root, "2023-01-01", "2023-03-01")
    report = label_backfill(spark, src["ledger"], root, "2023-01-01", "2023-06-01", resume=True)
    assert report["processed"]["bronze"] == month_list("2023-04-01", "2023-06-01")
    full = run_folder(spark, "test")
    label_backfill(spark, src["ledger"], full, "2023-01-01", "2023-06-01")
    assert _rows(read_label_store(spark, root, src["ledger"])) == _rows(read_label_store(spark, full, src["ledger"]))
    finished = finish_times(spark, MartLayout(root).label_store, "label_store:30dpd_6mob")
    assert sorted(finished) == month_list("2023-01-01", "2023-06-01")


@pytest.mark.parametrize("layer", ["build_silver_loans", "build_label_store"])
def test_resume_after_a_stopped_rerun_on_changed_input(spark, small, monkeypatch, layer):
    ledger = sources(spark, small)["ledger"]
    changed = ledger.where("loan_id > 'LN3000000500' or installment_num > 6")
    root, full = run_folder(spark, "test"), run_folder(spark, "test")
    label_backfill(spark, ledger, root, "2023-02-01", "2023-03-01")

    def stop(*args):
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(pipeline, layer, stop)
        with pytest.raises(InterruptedError):
            label_backfill(spark, changed, root, "2023-02-01", "2023-03-01")
    label_backfill(spark, changed, root, "2023-02-01", "2023-03-01", resume=True)
    label_backfill(spark, changed, full, "2023-02-01", "2023-03-01")
    for read in (read_silver_loans, read_label_store):
        assert _rows(read(spark, root, changed)) == _rows(read(spark, full, changed))


def test_interrupted_merge_is_published_by_the_next(spark, small, monkeypatch):
    silver = layers.silver_loans(spark, small).where("snapshot_date = date'2023-03-01'").dropDuplicates(["loan_id"])
    table = restatement_jobs.mergeable_silver(silver)
    path = f"{run_folder(spark, 'test')}/silver"
    write_partitions(table, path, [])
    before = spark.read.parquet(path).count()
    # A made-up correction of every loan's balance.
    fixed = silver.withColumn("balance", F.lit(1.5).cast("float")).withColumn("received_at", F.timestamp_seconds(F.lit(1.7e9)))

    def stop(rows, path, months):
        write_partitions(rows.limit(0), path, months)  # the old rows are gone, the new ones not there yet
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(restatement_jobs, "write_partitions", stop)
        with pytest.raises(InterruptedError):
            restatement_jobs.apply_corrections(spark, path, silver.columns, fixed)
    assert spark.read.parquet(path).count() == 0
    restatement_jobs.apply_corrections(spark, path, silver.columns, fixed.limit(0))
    after = spark.read.parquet(path)
    assert after.count() == before and after.where("balance = 1.5").count() == before


def test_bronze_counts_dropped_dates(spark, odd):
    src = sources(spark, odd)
    report = label_backfill(spark, src["ledger"], run_folder(spark, "test"), "2023-01-01", "2023-03-01")
    assert report["bronze"]["unparseable_dates"] > 0
    assert report["bronze"]["rows_read"] == src["ledger"].count()


def test_snapshot_date_argument_is_validated():
    assert validate_snapshot_date("2023-01-01") == D(2023, 1, 1)
    for bad in ("2023-1-1", "2023-02-30", "2023/01/01", " 2023-01-01"):
        with pytest.raises(ValueError):
            validate_snapshot_date(bad)


def test_interrupted_upsert_loses_nothing(spark, tmp_path, monkeypatch):
    """Made-up batches; the second stops after the old rows have gone, and comes again."""
    path = str(tmp_path / "table")
    batch = lambda *rows: spark.createDataFrame(rows, "id int, value int, bucket int")
    latest = lambda rows: rows.groupBy("id", "bucket").agg(F.max("value").alias("value"))
    streams.upsert_partitions(batch((1, 1, 0), (2, 1, 0), (3, 1, 1)), path, "bucket", latest)

    def stop(rows, path, parts, partition_by):
        write_partitions(rows.limit(0), path, parts, partition_by)
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(sinks, "write_partitions", stop)
        with pytest.raises(InterruptedError):
            streams.upsert_partitions(batch((2, 5, 0)), path, "bucket", latest)
    assert spark.read.parquet(path).count() == 1
    streams.upsert_partitions(batch((2, 5, 0)), path, "bucket", latest)
    assert {tuple(r) for r in spark.read.parquet(path).select("id", "value").collect()} == {(1, 1), (2, 5), (3, 1)}


def test_reports_outlive_the_run(spark, odd):
    src, root = sources(spark, odd), run_folder(spark, "test")
    report = pipeline.feature_backfill(spark, src, root, "2022-07-01", "2022-09-01")
    saved = pipeline.read_reports(spark, root).collect()
    assert report["skipped_months"] and sorted(r.snapshot_date for r in saved if r.measure == "skipped_month") == report["skipped_months"]
    counts = {(r.table_name, r.measure): r.value for r in saved}
    assert counts["bronze", "unparseable_dates"] > 0 and counts["bronze", "rows_read"] == src["ledger"].count()
    # Nothing lands in a month long before the first; dropped dates are counted all the same.
    nothing = pipeline.ingest_bronze(src["ledger"], f"{root}/none", [D(1990, 1, 1)])
    assert nothing["unparseable_dates"] == counts["bronze", "unparseable_dates"]
