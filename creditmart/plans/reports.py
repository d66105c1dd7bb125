"""Report jobs over the raw feeds in ``tables_dir``: portfolio, labels, analysis curves.

Each job composes the lazy layers of ``creditmart.plans.layers`` with an operator and
returns the result DataFrame; nothing is written and nothing is collected.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditmart.functions.dates import month_spine
from creditmart.operators import labels as lab
from creditmart.operators import ledger as led
from creditmart.operators import portfolio as pf
from creditmart.plans import layers
from creditmart.plans.layers import FIRST_MONTH, LAST_MONTH
from creditmart.plans.pipeline import labelled_months as labelled_months_op

# Cohort cutoff and installment of the label pipeline's analysis notebook.
ANALYSIS_CUTOFF = date(2024, 1, 1)
FINAL_INSTALLMENT = 10


def loan_month_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return layers.loan_month_status(spark, tables_dir)


def labelled_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar months of the mart and whether each has label rows."""
    return labelled_months_op(month_spine(spark, FIRST_MONTH, LAST_MONTH), layers.label_store(spark, tables_dir))


def label_store_preview(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """First ``n`` label rows in a stated order, each carrying the store's total row count."""
    labels = layers.label_store(spark, tables_dir)
    total = labels.count()
    order = [F.col(c).asc_nulls_last() for c in ("snapshot_date", "loan_id", "label", "Customer_ID")]
    return labels.orderBy(*order).limit(n).withColumn("total_rows", F.lit(total).cast("long"))


def bad_rate_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.bad_rate_curve(layers.silver_loans(spark, tables_dir), 30, ANALYSIS_CUTOFF)


def final_installment_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.final_installment_outcomes(
        layers.silver_loans(spark, tables_dir), FINAL_INSTALLMENT, 30, ANALYSIS_CUTOFF
    )


def ever_bad_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lab.ever_bad_label(layers.loan_month_status(spark, tables_dir))


def vintage_bad_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    silver = layers.silver_loans(spark, tables_dir)
    return pf.vintage_bad_rate(led.loan_month_status(silver), led.loan_start_dates(silver))


def dpd_bucket_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.dpd_bucket_distribution(layers.loan_month_status(spark, tables_dir))


def roll_rate_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.roll_rate_matrix(layers.loan_month_status(spark, tables_dir))


def portfolio_monthly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.portfolio_monthly_summary(layers.loan_month_status(spark, tables_dir))


def customer_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.customer_exposure(layers.loan_month_status(spark, tables_dir))


def loan_lifetime_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.loan_lifetime_summary(layers.loan_month_status(spark, tables_dir))


def cure_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.cure_events(layers.loan_month_status(spark, tables_dir))


def top_exposures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.top_exposures(pf.customer_exposure(layers.loan_month_status(spark, tables_dir)))


def arrears_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.arrears_reconciliation(layers.silver_loans(spark, tables_dir))


def collection_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.collection_rate(layers.loan_month_status(spark, tables_dir))


def new_and_ended_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.new_and_ended_loans(layers.loan_month_status(spark, tables_dir))


def ledger_month_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.ledger_month_gaps(layers.loan_month_status(spark, tables_dir))


def label_rate_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.label_rate_by_month(layers.label_store(spark, tables_dir))


def approx_distinct_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.approx_distinct_customers(layers.loan_month_status(spark, tables_dir))


def approx_balance_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.approx_balance_quantiles(layers.loan_month_status(spark, tables_dir))
