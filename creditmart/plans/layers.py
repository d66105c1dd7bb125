"""Each mart layer as a lazy DataFrame over the raw feeds, without writing anything.

Reports and checks compose these; the pipeline writes the same frames to month-partitioned
tables. ``tables_dir`` is the folder holding the raw feeds as ``<name>.parquet``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from creditmart.operators import features as feat
from creditmart.operators import labels as lab
from creditmart.operators import ledger as led
from creditmart.operators.schema import (
    ATTRIBUTES_RULE,
    CLICKSTREAM_RULE,
    FINANCIALS_RULE,
    NumericRule,
)
from creditmart.sources.tables import (
    ATTRIBUTES,
    CLICKSTREAM,
    FINANCIALS,
    LEDGER,
    read_source,
)

# The mart's calendar: first and last snapshot month delivered by the feeds.
FIRST_MONTH = date(2022, 7, 1)
LAST_MONTH = date(2025, 6, 1)

# Label definition the models are trained on: 30 days past due at six months on book.
LABEL_DPD = 30
LABEL_MOB = 6

# Feed name -> (raw table, numeric name rule).
FEEDS: dict[str, tuple[str, NumericRule]] = {
    "clickstream": (CLICKSTREAM, CLICKSTREAM_RULE),
    "attributes": (ATTRIBUTES, ATTRIBUTES_RULE),
    "financials": (FINANCIALS, FINANCIALS_RULE),
}


def ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_source(spark, tables_dir, LEDGER)


def silver_loans(spark: SparkSession, tables_dir: str, variant: str = "guarded") -> DataFrame:
    """Typed ledger with delinquency columns, every parseable snapshot date (any day)."""
    return led.silver_loans(ledger(spark, tables_dir), variant=variant)


def label_store(
    spark: SparkSession, tables_dir: str, dpd: int = LABEL_DPD, mob: int = LABEL_MOB
) -> DataFrame:
    return lab.label_store(silver_loans(spark, tables_dir), dpd=dpd, mob=mob)


def loan_month_status(spark: SparkSession, tables_dir: str, highest: str | None = None) -> DataFrame:
    return led.loan_month_status(silver_loans(spark, tables_dir), highest)


def bronze_feed(
    spark: SparkSession, tables_dir: str, feed: str, start=FIRST_MONTH, end=LAST_MONTH
) -> DataFrame:
    table, _ = FEEDS[feed]
    return led.bronze_rows(read_source(spark, tables_dir, table), start, end)


def clean_feed(
    spark: SparkSession, tables_dir: str, feed: str, start=FIRST_MONTH, end=LAST_MONTH
) -> DataFrame:
    """Bronze rows of a feed after silver cleaning, before de-duplication."""
    _, rule = FEEDS[feed]
    return feat.clean_feed(bronze_feed(spark, tables_dir, feed, start, end), rule)


def silver_feed(
    spark: SparkSession, tables_dir: str, feed: str, start=FIRST_MONTH, end=LAST_MONTH
) -> DataFrame:
    _, rule = FEEDS[feed]
    return feat.silver_feed(bronze_feed(spark, tables_dir, feed, start, end), rule)


def silver_feeds(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        silver_feed(spark, tables_dir, "clickstream"),
        silver_feed(spark, tables_dir, "attributes"),
        silver_feed(spark, tables_dir, "financials"),
    )


def feature_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    click, attrs, fin = silver_feeds(spark, tables_dir)
    return feat.feature_store(label_store(spark, tables_dir), click, attrs, fin)
