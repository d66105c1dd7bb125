"""Credit-risk jobs over the raw feeds in ``tables_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditmart.operators import risk
from creditmart.plans import layers
from creditmart.plans.builds import write_all


def repayment_behaviour_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing repayment behaviour of every loan and month, written by snapshot date."""
    status = layers.loan_month_status(spark, tables_dir, highest="due_amt")
    return write_all(spark, risk.repayment_behaviour(status), "repayment_behaviour")


def delinquency_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Today's loans by delinquency bucket over the next twelve months."""
    return risk.forecast_buckets(layers.loan_month_status(spark, tables_dir))


def loan_survival_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of loans never yet 30 days late, by month on book."""
    return risk.survival_curve(layers.silver_loans(spark, tables_dir))


def expected_credit_losses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Provision for every loan in every month."""
    return risk.expected_losses(layers.loan_month_status(spark, tables_dir, highest="balance"))
