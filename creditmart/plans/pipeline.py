"""Bronze, silver and gold builds for a range of months, one job per table.

Each layer reads the previous one back from its month partitions (partition-pruned to the
requested months), so every source is scanned once per run however many months are asked
for, lineage is cut at every layer, and a lost executor only costs the current layer's
tasks. Writes replace exactly the requested months (see ``creditmart.sources.sinks``).

A backfill records the months each layer finished in the table's ``_completed`` manifest.
Run again with ``resume=True`` it redoes only unfinished months (and everything downstream
of them); the result equals an uninterrupted run because every write of a month is a full
replacement of that month.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from creditmart.functions.dates import month_list, month_spine
from creditmart.operators import features as feat
from creditmart.operators import labels as lab
from creditmart.operators import ledger as led
from creditmart.operators.schema import NumericRule
from creditmart.plans.layers import FEEDS, LABEL_DPD, LABEL_MOB
from creditmart.sources.sinks import finish_times, record_event, write_partitions
from creditmart.sources.tables import CSV_OPTIONS, LEDGER, scan_all_snapshots, scan_snapshots


@dataclass(frozen=True)
class MartLayout:
    """Folder of every table of one mart, under a root folder."""

    root: str

    def bronze(self, table: str) -> str:
        return f"{self.root}/bronze/{table}"

    @property
    def silver_loans(self) -> str:
        return f"{self.root}/silver/loans"

    def silver_feed(self, feed: str) -> str:
        return f"{self.root}/silver/{feed}"

    @property
    def label_store(self) -> str:
        return f"{self.root}/gold/label_store"

    @property
    def feature_store(self) -> str:
        return f"{self.root}/gold/feature_store"

    @property
    def ledger_csv(self) -> str:
        return f"{self.root}/bronze/loan_ledger_csv"


def _bronze_schema(source: DataFrame) -> StructType:
    return led.normalize_snapshot(source).schema


def ingest_bronze(source: DataFrame, path: str, months: list[date]) -> dict:
    """Land the rows of ``source`` dated on one of ``months`` (first-of-month dates).

    The snapshot date is normalized; unparseable, mid-month and out-of-range rows are left
    out and counted during the same scan (``unparseable_dates``, ``mid_month_dates``).
    """
    normalized = led.normalize_snapshot(source)
    obs = Observation()
    normalized = normalized.observe(obs, *[c.alias(n) for n, c in led.bronze_metrics().items()])
    kept = normalized.where(F.col("snapshot_date").isin(list(months)))
    result = write_partitions(kept, path, months)
    try:
        result.update(obs.get)
    except Exception:
        # Nothing landed, so the counts were lost with the empty plan; count in a pass of its own.
        metrics = [c.alias(n) for n, c in led.bronze_metrics().items()]
        result.update(led.normalize_snapshot(source).agg(*metrics).first().asDict())
    return result


REPORT = "run_id string, table_name string, measure string, snapshot_date date, value long"


def save_report(spark: SparkSession, root: str, report: dict) -> None:
    """Keep what a run counted and which months it skipped beside the tables, in ``<root>/_reports``."""
    run_id = report["run_id"]
    rows = [
        (run_id, table, measure, None, value)
        for table, counts in report.items() if isinstance(counts, dict)
        for measure, value in counts.items() if isinstance(value, int)
    ]
    rows += [(run_id, "feature_store", "skipped_month", month, None) for month in report.get("skipped_months", [])]
    spark.createDataFrame(rows, REPORT).coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/_reports")


def read_reports(spark: SparkSession, root: str) -> DataFrame:
    """Counts and skipped months of all runs that wrote to a mart."""
    return spark.read.schema(REPORT).parquet(f"{root.rstrip('/')}/_reports")


def _read_layer(spark: SparkSession, path: str, months: list[date], schema: StructType) -> DataFrame:
    return scan_snapshots(spark, path, months, schema=schema, columns=schema.fieldNames())


def build_silver_loans(
    spark: SparkSession, bronze_path: str, bronze_schema: StructType, path: str, months: list[date],
    variant: str = "guarded",
) -> dict:
    bronze = _read_layer(spark, bronze_path, months, bronze_schema)
    return write_partitions(led.silver_loans(bronze, variant=variant), path, months)


def build_label_store(
    spark: SparkSession, silver_path: str, silver_schema: StructType, path: str, months: list[date],
    dpd: int = LABEL_DPD, mob: int = LABEL_MOB,
) -> dict:
    silver = _read_layer(spark, silver_path, months, silver_schema)
    return write_partitions(lab.label_store(silver, dpd=dpd, mob=mob), path, months)


def build_silver_feed(
    spark: SparkSession, bronze_path: str, bronze_schema: StructType, path: str, months: list[date],
    rule: NumericRule,
) -> dict:
    bronze = _read_layer(spark, bronze_path, months, bronze_schema)
    return write_partitions(feat.silver_feed(bronze, rule), path, months)


class _Stages:
    """Runs layers month by month of need, and records in each table what is finished."""

    def __init__(self, spark: SparkSession, months: list[date], resume: bool, run_id: str):
        self.spark, self.months, self.resume, self.run_id = spark, months, resume, run_id

    def run(
        self, path: str, job_key: str, build: Callable[[list[date]], dict], upstream: Sequence[tuple[str, str]] = ()
    ) -> tuple[list[date], dict]:
        """Build the months that need it; returns them with the build's report.

        On resume a month needs no work if it was finished after its months in the upstream
        tables, given as (path, job key), and no later run has started on it.
        """
        todo = self.months
        if self.resume:
            done = finish_times(self.spark, path, job_key)
            before = [finish_times(self.spark, *table) for table in upstream]
            todo = [m for m in todo if m not in done or any(m not in t or t[m] > done[m] for t in before)]
        if not todo:
            return [], {}
        record_event(self.spark, path, job_key, todo, self.run_id, finished=False)
        report = build(todo)
        record_event(self.spark, path, job_key, todo, self.run_id, finished=True)
        return todo, report


def _schemas(ledger_source: DataFrame, dpd: int, mob: int) -> dict[str, StructType]:
    bronze = _bronze_schema(ledger_source)
    silver = led.silver_loans(ledger_source).schema
    labels = lab.label_store(led.silver_loans(ledger_source), dpd=dpd, mob=mob).schema
    return {"bronze": bronze, "silver": silver, "labels": labels}


def label_backfill(
    spark: SparkSession,
    ledger_source: DataFrame,
    root: str,
    start: date | str,
    end: date | str,
    dpd: int = LABEL_DPD,
    mob: int = LABEL_MOB,
    resume: bool = False,
) -> dict:
    """Bronze ledger, silver loans and the gold label store for every month of a range.

    Three jobs, one per table, each over all requested months. Returns a report with the
    months each layer processed and the observed counters (rows written, dropped dates).
    """
    layout = MartLayout(root.rstrip("/"))
    months = month_list(start, end)
    run_id = uuid.uuid4().hex
    schemas = _schemas(ledger_source, dpd, mob)
    stages = _Stages(spark, months, resume, run_id)
    report: dict = {"run_id": run_id, "months": months}
    bronze, silver, labels = layout.bronze(LEDGER), layout.silver_loans, layout.label_store
    label_key = f"label_store:{lab.label_definition(dpd, mob)}"

    todo_b, report["bronze"] = stages.run(bronze, "bronze", lambda todo: ingest_bronze(ledger_source, bronze, todo))
    todo_s, report["silver"] = stages.run(
        silver, "silver", lambda todo: build_silver_loans(spark, bronze, schemas["bronze"], silver, todo),
        [(bronze, "bronze")],
    )
    todo_g, report["label_store"] = stages.run(
        labels, label_key, lambda todo: build_label_store(spark, silver, schemas["silver"], labels, todo, dpd, mob),
        [(silver, "silver")],
    )
    report["processed"] = {"bronze": todo_b, "silver": todo_s, "label_store": todo_g}
    save_report(spark, root, report)
    return report


def read_label_store(spark: SparkSession, root: str, ledger_source: DataFrame,
                     dpd: int = LABEL_DPD, mob: int = LABEL_MOB) -> DataFrame:
    schema = _schemas(ledger_source, dpd, mob)["labels"]
    return scan_all_snapshots(spark, MartLayout(root).label_store, schema, schema.fieldNames())


def read_silver_loans(spark: SparkSession, root: str, ledger_source: DataFrame) -> DataFrame:
    schema = led.silver_loans(ledger_source).schema
    return scan_all_snapshots(spark, MartLayout(root).silver_loans, schema, schema.fieldNames())


def labelled_months(spine: DataFrame, labels: DataFrame) -> DataFrame:
    """Each spine month with the number of label rows dated exactly on it.

    The spine is tiny (one row per month) and is the preserved side of the join, so the
    label rows are first reduced to counts per date with a partial aggregate; nothing of the
    label store is broadcast or collected.
    """
    counts = labels.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("label_rows"))
    return (
        spine.join(counts, "snapshot_date", "left")
        .select(
            "snapshot_date",
            (F.coalesce(F.col("label_rows"), F.lit(0)) > 0).alias("has_labels"),
            F.coalesce(F.col("label_rows"), F.lit(0)).cast("long").alias("label_rows"),
        )
    )


def feature_backfill(
    spark: SparkSession,
    sources: dict[str, DataFrame],
    root: str,
    start: date | str,
    end: date | str,
    resume: bool = False,
) -> dict:
    """Every layer of the feature pipeline for a range of months.

    ``sources`` maps 'ledger', 'clickstream', 'attributes' and 'financials' to the raw
    feeds. The label layers are built as in ``label_backfill``; each feed is landed and
    cleaned; the gold feature store is built for months that have labels, and the others
    are reported under ``skipped_months``.
    """
    layout = MartLayout(root.rstrip("/"))
    report = label_backfill(spark, sources["ledger"], root, start, end, resume=resume)
    months, run_id, reported = report["months"], report["run_id"], set(report)
    stages = _Stages(spark, months, resume, run_id)
    upstream = _build_feeds(stages, layout, sources, report)

    labels = read_label_store(spark, root, sources["ledger"])
    spine = month_spine(spark, start, end)
    flags = labelled_months(spine, labels.where(F.col("snapshot_date").isin(months))).collect()
    labelled = sorted(r["snapshot_date"] for r in flags if r["has_labels"])
    report["skipped_months"] = sorted(r["snapshot_date"] for r in flags if not r["has_labels"])
    report["labelled_months"] = labelled
    # Unlabelled months are written too: they come out empty instead of keeping old rows.
    report["processed"]["feature_store"], report["feature_store"] = stages.run(
        layout.feature_store, "feature_store", lambda todo: build_feature_store(spark, layout, sources, todo), upstream
    )
    save_report(spark, root, {k: v for k, v in report.items() if k == "run_id" or k not in reported})
    return report


def _build_feeds(
    stages: _Stages, layout: MartLayout, sources: dict[str, DataFrame], report: dict
) -> list[tuple[str, str]]:
    """Land and clean the three feeds; returns the tables that the feature store is built from."""
    tables = [(layout.label_store, f"label_store:{lab.label_definition(LABEL_DPD, LABEL_MOB)}")]
    for feed, (table, rule) in FEEDS.items():
        source, bronze, silver = sources[feed], layout.bronze(table), layout.silver_feed(feed)
        _, report[f"bronze_{feed}"] = stages.run(
            bronze, "bronze", lambda todo, s=source, b=bronze: ingest_bronze(s, b, todo)
        )
        _, report[f"silver_{feed}"] = stages.run(
            silver,
            "silver",
            lambda todo, s=source, b=bronze, t=silver, r=rule: build_silver_feed(
                stages.spark, b, _bronze_schema(s), t, todo, r
            ),
            [(bronze, "bronze")],
        )
        tables.append((silver, "silver"))
    return tables


def _feed_schemas(sources: dict[str, DataFrame]) -> dict[str, StructType]:
    return {
        feed: feat.silver_feed(led.normalize_snapshot(sources[feed]), rule).schema
        for feed, (_, rule) in FEEDS.items()
    }


def build_feature_store(
    spark: SparkSession, layout: MartLayout, sources: dict[str, DataFrame], months: list[date]
) -> dict:
    """Gold feature store for ``months`` from the written label store and silver feeds.

    Months without label rows come out empty, so a month that lost its labels does not keep
    old feature rows.
    """
    label_schema = _schemas(sources["ledger"], LABEL_DPD, LABEL_MOB)["labels"]
    labels = _read_layer(spark, layout.label_store, months, label_schema)
    feed_schemas = _feed_schemas(sources)
    feeds = [
        _read_layer(spark, layout.silver_feed(feed), months, feed_schemas[feed]) for feed in FEEDS
    ]
    store = feat.feature_store(labels, *feeds)
    return write_partitions(store, layout.feature_store, months)


def read_feature_store(spark: SparkSession, root: str, sources: dict[str, DataFrame]) -> DataFrame:
    labels = lab.label_store(led.silver_loans(sources["ledger"]))
    feeds = [feat.silver_feed(led.normalize_snapshot(sources[f]), r) for f, (_, r) in FEEDS.items()]
    schema = feat.feature_store(labels, *feeds).schema
    return scan_all_snapshots(spark, MartLayout(root).feature_store, schema, schema.fieldNames())


def month_refresh(
    spark: SparkSession, sources: dict[str, DataFrame], root: str, month: date | str
) -> dict:
    """Rebuild one month in every layer from current inputs; other months are untouched.

    A month without source rows ends empty in every layer, and the feature store is
    rewritten for the month even when it no longer has labels.
    """
    m = month_list(month, month)
    layout = MartLayout(root.rstrip("/"))
    report = label_backfill(spark, sources["ledger"], root, m[0], m[0])
    stages = _Stages(spark, m, False, report["run_id"])
    _build_feeds(stages, layout, sources, report)
    _, report["feature_store"] = stages.run(
        layout.feature_store, "feature_store", lambda todo: build_feature_store(spark, layout, sources, todo)
    )
    return report


ISO_DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")


def validate_snapshot_date(text: str) -> date:
    """Check a job argument is a real calendar date written ``yyyy-MM-dd``."""
    if not isinstance(text, str) or not ISO_DATE.fullmatch(text):
        raise ValueError(f"snapshot date must be written yyyy-MM-dd, got {text!r}")
    try:
        return datetime.strptime(text, "%Y-%m-%d").date()
    except ValueError as exc:
        raise ValueError(f"{text!r} is not a calendar date") from exc


def ledger_csv_snapshot(source: DataFrame, out_dir: str, snapshot_date: str) -> str:
    """Land one date's raw ledger rows as a CSV snapshot with a header line.

    The date is validated before anything is read. Rows are those whose snapshot-date text
    equals the argument exactly -- no normalization, so other layouts of the same day do
    not match. The snapshot folder ``<out_dir>/<yyyy-MM-dd>`` is replaced; other dates stay.
    Executors write the part files; nothing is collected to the driver.
    """
    d = validate_snapshot_date(snapshot_date)
    path = f"{out_dir.rstrip('/')}/{d.isoformat()}"
    rows = source.where(F.col("snapshot_date") == F.lit(snapshot_date))
    rows.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return path
