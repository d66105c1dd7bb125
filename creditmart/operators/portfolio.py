"""Portfolio reports over the loan-month status and the silver ledger.

Inputs named ``status`` are the output of ``loan_month_status``: one row per loan and
first-of-month date, hash-partitioned by ``loan_id``. Per-loan windows over it are bounded
by the number of months a loan is observed and need no further shuffle; monthly and
per-customer rollups are partial aggregates, so a customer holding a large share of the
loans is combined on the map side rather than landing in one task.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditmart.functions.credit import dpd_flag
from creditmart.functions.dates import is_month_start


def _by_loan():
    return Window.partitionBy("loan_id").orderBy("snapshot_date")


def _sum_double(c: str):
    return F.sum(F.col(c).cast("double"))


def bad_rate_curve(silver: DataFrame, dpd: int = 30, cutoff: date = date(2024, 1, 1)) -> DataFrame:
    """Bad rate by month on book over loans started strictly before ``cutoff``."""
    cohort = silver.where((F.col("loan_start_date") < F.lit(cutoff)) & F.col("mob").isNotNull())
    return (
        cohort.groupBy("mob")
        .agg(F.count(F.lit(1)).alias("rows"), F.avg(dpd_flag("dpd", dpd).cast("double")).alias("bad_rate"))
        .orderBy("mob")
    )


def final_installment_outcomes(
    silver: DataFrame, installment: int = 10, dpd: int = 30, cutoff: date = date(2024, 1, 1)
) -> DataFrame:
    """Observations at one installment of loans started before ``cutoff``, with dpd flag."""
    return silver.where(
        (F.col("loan_start_date") < F.lit(cutoff)) & (F.col("installment_num") == installment)
    ).select(
        "loan_id", "Customer_ID", "snapshot_date", "tenure", "dpd", dpd_flag("dpd", dpd).alias("dpd_flag")
    )


def vintage_bad_rate(status: DataFrame, loan_starts: DataFrame, dpd: int = 30) -> DataFrame:
    """Bad rate by origination month and month on book (vintage curves)."""
    joined = status.join(loan_starts, "loan_id", "inner").where(F.col("mob").isNotNull())
    return (
        joined.groupBy(F.trunc("loan_start_date", "month").alias("start_month"), "mob")
        .agg(
            F.count_distinct("loan_id").alias("loans"),
            F.count_distinct(F.when(F.col("dpd") >= dpd, F.col("loan_id"))).alias("bad_loans"),
        )
        .withColumn("bad_rate", F.col("bad_loans") / F.col("loans"))
    )


def dpd_bucket_distribution(status: DataFrame) -> DataFrame:
    return status.groupBy("snapshot_date", "dpd_bucket").agg(
        F.count(F.lit(1)).alias("loans"),
        _sum_double("balance").alias("total_balance"),
        _sum_double("overdue_amt").alias("total_overdue"),
    )


def roll_rate_matrix(status: DataFrame) -> DataFrame:
    """Transitions between delinquency buckets from one calendar month to the next."""
    pairs = status.select(
        "snapshot_date",
        F.col("dpd_bucket").alias("to_bucket"),
        F.lag("dpd_bucket").over(_by_loan()).alias("from_bucket"),
        F.lag("snapshot_date").over(_by_loan()).alias("_prev"),
    ).where(F.col("_prev") == F.add_months("snapshot_date", -1))
    counts = pairs.groupBy("snapshot_date", "from_bucket", "to_bucket").agg(F.count(F.lit(1)).alias("loans"))
    per_from = Window.partitionBy("snapshot_date", "from_bucket")
    return counts.withColumn("share", F.col("loans") / F.sum("loans").over(per_from))


def portfolio_monthly_summary(status: DataFrame) -> DataFrame:
    return status.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("loans"),
        F.count_distinct("Customer_ID").alias("customers"),
        _sum_double("balance").alias("total_balance"),
        _sum_double("overdue_amt").alias("total_overdue"),
        F.count(F.when(F.col("dpd") > 0, 1)).alias("delinquent_loans"),
        (F.count(F.when(F.col("dpd") >= 30, 1)) / F.count(F.lit(1))).alias("share_30plus"),
    )


def customer_exposure(status: DataFrame) -> DataFrame:
    """Live loans, balance, arrears and worst dpd per customer and month."""
    return status.groupBy("Customer_ID", "snapshot_date").agg(
        F.count(F.lit(1)).alias("loans"),
        _sum_double("balance").alias("total_balance"),
        _sum_double("overdue_amt").alias("total_overdue"),
        F.max("dpd").alias("max_dpd"),
    )


def top_exposures(exposure: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` customers with the largest balance per month.

    ``row_number() <= k`` lets Spark keep only the top ``k`` per month inside each task
    before the shuffle (a partial window group limit), so a month never gathers all of its
    customers in one place.
    """
    w = Window.partitionBy("snapshot_date").orderBy(F.col("total_balance").desc(), F.col("Customer_ID").asc())
    ranked = exposure.where(F.col("Customer_ID").isNotNull() & F.col("total_balance").isNotNull()).withColumn(
        "rank", F.row_number().over(w)
    )
    return ranked.where(F.col("rank") <= k).select(
        "snapshot_date", F.col("rank").cast("int"), "Customer_ID", "loans", "total_balance", "max_dpd"
    )


def loan_lifetime_summary(status: DataFrame) -> DataFrame:
    last = F.max_by("balance", "snapshot_date")
    return (
        status.groupBy("loan_id")
        .agg(
            F.min("snapshot_date").alias("first_snapshot"),
            F.max("snapshot_date").alias("last_snapshot"),
            F.count(F.lit(1)).alias("months_observed"),
            F.max("dpd").alias("max_dpd"),
            F.coalesce(F.bool_or(F.col("dpd") >= 30), F.lit(False)).alias("ever_30"),
            F.coalesce(F.bool_or(F.col("dpd") >= 90), F.lit(False)).alias("ever_90"),
            last.alias("last_balance"),
        )
        .withColumn(
            "paid_off",
            F.when(F.col("last_balance").isNull(), F.lit(None).cast("boolean")).otherwise(
                F.col("last_balance") == 0
            ),
        )
    )


def cure_events(status: DataFrame, dpd: int = 30) -> DataFrame:
    """Loans at ``dpd`` or more days past due one month and exactly current the next."""
    s = status.select(
        "loan_id",
        "snapshot_date",
        "dpd",
        F.lag("snapshot_date").over(_by_loan()).alias("_prev"),
        F.lag("dpd").over(_by_loan()).alias("previous_dpd"),
        F.lag("overdue_amt").over(_by_loan()).alias("previous_overdue"),
    )
    return s.where(
        (F.col("_prev") == F.add_months("snapshot_date", -1))
        & (F.col("previous_dpd") >= dpd)
        & (F.col("dpd") == 0)
    ).select("loan_id", "snapshot_date", "previous_dpd", "previous_overdue")


def arrears_reconciliation(silver: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Month pairs where arrears do not follow last arrears + due - paid.

    Only first-of-month keys with exactly one ledger row take part; a pair is two
    consecutive calendar months of the same loan.
    """
    single = (
        silver.where(is_month_start("snapshot_date"))
        .groupBy("loan_id", "snapshot_date")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.first("overdue_amt").alias("overdue_amt"),
            F.first("due_amt").alias("due_amt"),
            F.first("paid_amt").alias("paid_amt"),
        )
        .where(F.col("_n") == 1)
    )
    s = single.select(
        "loan_id",
        "snapshot_date",
        "overdue_amt",
        "due_amt",
        "paid_amt",
        F.lag("snapshot_date").over(_by_loan()).alias("_prev"),
        F.lag("overdue_amt").over(_by_loan()).alias("_prev_overdue"),
    ).where(F.col("_prev") == F.add_months("snapshot_date", -1))
    expected = (
        F.col("_prev_overdue").cast("double") + F.col("due_amt").cast("double") - F.col("paid_amt").cast("double")
    )
    incomplete = (
        F.col("_prev_overdue").isNull() | F.col("due_amt").isNull() | F.col("paid_amt").isNull()
        | F.col("overdue_amt").isNull()
    )
    status = (
        F.when(incomplete, F.lit("incomplete"))
        .when(F.abs(F.col("overdue_amt").cast("double") - expected) > tolerance, F.lit("mismatch"))
        .otherwise(F.lit("ok"))
    )
    return (
        s.select(
            "loan_id",
            "snapshot_date",
            "overdue_amt",
            F.when(~incomplete, expected).alias("expected_overdue"),
            status.alias("status"),
        )
        .where(F.col("status") != "ok")
    )


def collection_rate(status: DataFrame) -> DataFrame:
    return (
        status.groupBy("snapshot_date")
        .agg(_sum_double("due_amt").alias("total_due"), _sum_double("paid_amt").alias("total_paid"))
        .withColumn("collection_rate", F.try_divide(F.col("total_paid"), F.col("total_due")))
    )


def new_and_ended_loans(status: DataFrame) -> DataFrame:
    w = Window.partitionBy("loan_id")
    s = status.select(
        "snapshot_date",
        (F.col("snapshot_date") == F.min("snapshot_date").over(w)).alias("_first"),
        (F.col("snapshot_date") == F.max("snapshot_date").over(w)).alias("_last"),
    )
    return s.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("loans"),
        F.count(F.when(F.col("_first"), 1)).alias("new_loans"),
        F.count(F.when(F.col("_last"), 1)).alias("last_seen_loans"),
    )


def ledger_month_gaps(status: DataFrame) -> DataFrame:
    """Months strictly between a loan's first and last observation that have no row.

    Candidate months are generated per loan (bounded by its observed span) and removed by
    an anti join on the same loan partitioning, so no extra shuffle of the status frame.
    """
    spans = status.groupBy("loan_id").agg(
        F.min("snapshot_date").alias("_first"), F.max("snapshot_date").alias("_last")
    )
    inner = F.when(
        F.add_months("_first", 1) <= F.add_months("_last", -1),
        F.sequence(F.add_months("_first", 1), F.add_months("_last", -1), F.expr("INTERVAL 1 MONTH")),
    )
    candidates = spans.select("loan_id", F.explode(inner).alias("snapshot_date"))
    return candidates.join(status.select("loan_id", "snapshot_date"), ["loan_id", "snapshot_date"], "left_anti")


def label_rate_by_month(labels: DataFrame) -> DataFrame:
    return (
        labels.groupBy("snapshot_date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("loan_id").alias("distinct_loans"),
            F.sum("label").cast("long").alias("bads"),
        )
        .withColumn("bad_rate", F.col("bads") / F.col("rows"))
        .select("snapshot_date", "rows", "distinct_loans", "bads", "bad_rate")
    )


def approx_distinct_customers(status: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct customers per month (relative error ``rsd``)."""
    return status.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("loans"),
        F.approx_count_distinct("Customer_ID", rsd).cast("double").alias("customers_estimate"),
    )


def approx_balance_quantiles(status: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of balance and dpd per month."""
    qs = [0.5, 0.9, 0.99]
    agg = status.groupBy("snapshot_date").agg(
        F.percentile_approx(F.col("balance").cast("double"), qs, accuracy).alias("_b"),
        F.percentile_approx(F.col("dpd").cast("double"), qs, accuracy).alias("_d"),
    )
    names = ["p50", "p90", "p99"]
    return agg.select(
        "snapshot_date",
        *[F.col("_b")[i].alias(f"balance_{n}") for i, n in enumerate(names)],
        *[F.col("_d")[i].alias(f"dpd_{n}") for i, n in enumerate(names)],
    )
