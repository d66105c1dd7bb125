"""Removing customers from a whole mart, as a privacy request demands."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditmart.functions.text import clean_text
from creditmart.operators import features as feat
from creditmart.operators import labels as lab
from creditmart.operators import ledger as led
from creditmart.plans.builds import sources
from creditmart.plans.layers import FEEDS, FIRST_MONTH, LABEL_DPD, LABEL_MOB, LAST_MONTH
from creditmart.sources.sinks import finish_staged, replace_staged, write_partitions
from creditmart.sources.tables import scan_all_snapshots, scan_snapshots
from creditmart.sources.workspace import run_folder

#: Tables that hold loans, and those that hold a feed's customers.
LOAN_TABLES = ("bronze_ledger", "silver_loans", "label_store")
FEED_TABLES = tuple(f"{layer}_{feed}" for layer in ("bronze", "silver") for feed in FEEDS)
TABLES = (*LOAN_TABLES, *FEED_TABLES, "feature_store")
#: Customers whose erasure is asked for.
REQUESTED = ("CUS_0x5e1d", "CUS_0x10000001")


def build_mart(spark: SparkSession, feeds: dict[str, DataFrame], root: str) -> None:
    """Write all ten tables of the mart under ``root``, each over the whole calendar."""

    def save(name: str, frame: DataFrame) -> DataFrame:
        write_partitions(frame, f"{root}/{name}", [])
        return scan_all_snapshots(spark, f"{root}/{name}", frame.schema, frame.columns)

    save("bronze_ledger", led.bronze_rows(feeds["ledger"], FIRST_MONTH, LAST_MONTH))
    labels = save("label_store", lab.label_store(save("silver_loans", led.silver_loans(feeds["ledger"])), LABEL_DPD, LABEL_MOB))
    silver = []
    for feed, (_, rule) in FEEDS.items():
        bronze = save(f"bronze_{feed}", led.bronze_rows(feeds[feed], FIRST_MONTH, LAST_MONTH))
        silver.append(save(f"silver_{feed}", feat.silver_feed(bronze, rule)))
    save("feature_store", feat.feature_store(labels, *silver))


def belongs_to(customer_id: Column | str, customers: Sequence[str]) -> Column:
    """Whether an ID, cleaned and whatever its case, is one of ``customers``."""
    return F.coalesce(F.upper(clean_text(customer_id)).isin([c.upper() for c in customers]), F.lit(False))


def loans_of(ledger: DataFrame, customers: Sequence[str]) -> DataFrame:
    """Loans with any ledger row of the customers; all their rows count as theirs."""
    return ledger.where(belongs_to("Customer_ID", customers)).select("loan_id").distinct()


def erase_customers(spark: SparkSession, root: str, ledger: DataFrame, customers: Sequence[str]) -> None:
    """Remove customers and all their loans from every table of the mart at ``root``.

    ``ledger`` is the raw ledger, which tells whose a loan is even where the mart's rows don't.
    Only months that hold such rows are rewritten. Erasing again changes nothing and completes an
    erasure that stopped half-way.
    """
    folder = run_folder(spark, "erasure")
    loans_of(ledger, customers).write.parquet(folder)  # joined with three tables below
    loans = spark.read.parquet(folder)
    for name in (*LOAN_TABLES, *FEED_TABLES):
        path = f"{root}/{name}"
        finish_staged(spark, path)
        table = spark.read.parquet(path)
        if name in LOAN_TABLES:
            theirs = table.join(loans, "loan_id", "left_semi")
        else:
            theirs = table.where(belongs_to("Customer_ID", customers))
        months = [r[0] for r in theirs.select("snapshot_date").distinct().collect()]
        if months:
            rows = scan_snapshots(spark, path, months, table.schema, table.columns)
            kept = rows.join(loans, "loan_id", "left_anti") if name in LOAN_TABLES else rows.where(~belongs_to("Customer_ID", customers))
            replace_staged(kept.select(*table.columns), path, months)
    # A month's features are built anew: a customer who shared a month with an erased loan may keep another label.
    finish_staged(spark, f"{root}/feature_store")
    labelled = lab.label_store(led.silver_loans(ledger).join(loans, "loan_id", "left_semi"), LABEL_DPD, LABEL_MOB)
    months = [r[0] for r in labelled.select("snapshot_date").distinct().collect()]
    if months:
        inputs = [f"{root}/{name}" for name in ("label_store", *(f"silver_{feed}" for feed in FEEDS))]
        schemas = [spark.read.parquet(path).schema for path in inputs]
        parts = [scan_snapshots(spark, p, months, s, s.fieldNames()) for p, s in zip(inputs, schemas, strict=True)]
        replace_staged(feat.feature_store(*parts), f"{root}/feature_store", months)


def check_erased(spark: SparkSession, root: str, customers: Sequence[str]) -> None:
    """Fail if any table of the mart still holds one of the customers."""
    for name in TABLES:
        left = spark.read.parquet(f"{root}/{name}").where(belongs_to("Customer_ID", customers)).count()
        if left:
            raise RuntimeError(f"{name} still holds {left} rows of erased customers")


def customer_erasure(spark: SparkSession, tables_dir: str, customers: Sequence[str] = REQUESTED) -> DataFrame:
    """Build the mart, erase customers from all of it, and report the rows of each table before and after."""
    feeds, root = sources(spark, tables_dir), run_folder(spark, "mart")
    build_mart(spark, feeds, root)
    count = lambda: [spark.read.parquet(f"{root}/{name}").count() for name in TABLES]
    before = count()
    erase_customers(spark, root, feeds["ledger"], customers)
    check_erased(spark, root, customers)
    rows = list(zip(TABLES, before, count(), strict=True))
    return spark.createDataFrame(rows, "table_name string, rows_before long, rows_after long")
