"""Credit-risk measures of single loans and of the portfolio, from the ledger's own history.

Inputs named ``status`` are loan-month statuses: one row per loan and first-of-month date,
hash-partitioned by loan, so windows over a loan need no further shuffle and hold at most the
months it was observed. Rates are worked out on counts per calendar month, whose number does
not grow with the loans.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditmart.functions.credit import DPD_BUCKETS
from creditmart.operators.features import customer_month_features, join_spread
from creditmart.operators.schema import KEYS

LOAN_KEYS = ["loan_id", "snapshot_date"]

DEFAULT_DPD = 90
STATES = [*(name for name, _ in DPD_BUCKETS), "unknown", "ended"]
ENDED = STATES[-1]


def month_number(d: Column | str) -> Column:
    """Calendar months counted from year 0, so that neighbouring months differ by one."""
    return 12 * F.year(d) + F.month(d)


def _months(first: int, last: int):
    """Rows of the same loan from ``first`` to ``last`` calendar months away; gaps stay gaps."""
    return Window.partitionBy("loan_id").orderBy("_month").rangeBetween(first, last)


def repayment_behaviour(status: DataFrame) -> DataFrame:
    """Trailing repayment behaviour of every loan in every month it was observed.

    ``_12`` and ``_3`` columns cover that many calendar months, the present one included. A share
    paid is the sum paid over the sum due; it is NULL if nothing was due or either is unknown.
    ``months_since_late`` counts calendar months since the loan was last past due.
    """
    year, quarter, ever = _months(-11, 0), _months(-2, 0), _months(Window.unboundedPreceding, 0)
    late = F.col("dpd") > 0

    def paid_share(window) -> Column:
        paid, due = (F.sum(F.col(c).cast("double")).over(window) for c in ("paid_amt", "due_amt"))
        return F.try_divide(paid, due)

    return status.withColumn("_month", month_number("snapshot_date")).select(
        "loan_id",
        "snapshot_date",
        F.count(F.lit(1)).over(year).alias("months_seen_12"),
        F.count(F.when(late, 1)).over(year).alias("months_late_12"),
        F.max("dpd").over(quarter).alias("max_dpd_3"),
        F.max("dpd").over(year).alias("max_dpd_12"),
        paid_share(quarter).alias("paid_share_3"),
        paid_share(year).alias("paid_share_12"),
        (F.col("_month") - F.max(F.when(late, F.col("_month"))).over(ever)).cast("int").alias("months_since_late"),
    )


def bucket_moves(status: DataFrame, months: int = 12) -> DataFrame:
    """Moves between delinquency buckets in the last ``months`` months, as (``state``, ``to``, ``moves``).

    A loan moves from each month to the next. One that is never seen again has ended; one that is
    missing for a while makes no move over the gap.
    """
    by_loan = Window.partitionBy("loan_id").orderBy("_month")
    last = status.agg(F.max(month_number("snapshot_date")).alias("_last"))  # one row
    steps = (
        status.withColumn("_month", month_number("snapshot_date"))
        .select(
            F.col("dpd_bucket").alias("state"), "_month",
            (F.lead("_month").over(by_loan) - F.col("_month")).alias("_gap"),
            F.lead("dpd_bucket").over(by_loan).alias("_next"),
        )
        .join(F.broadcast(last), (F.col("_month") < F.col("_last")) & (F.col("_month") >= F.col("_last") - months))
        .where("_gap = 1 or _gap is null")
    )
    return steps.groupBy("state", F.coalesce("_next", F.lit(ENDED)).alias("to")).agg(F.count(F.lit(1)).alias("moves"))


def forecast_buckets(status: DataFrame, horizon: int = 12, months: int = 12) -> DataFrame:
    """Expected number of today's loans in each delinquency bucket over the next ``horizon`` months.

    A Markov chain: the moves of the last ``months`` months, pooled, give each bucket's rates,
    which are applied again for every month ahead. Ended loans stay ended, and a bucket without
    moves keeps its loans, so every month adds up to today's loans. No loans, no forecast.
    """
    spark = status.sparkSession
    today = status.agg(F.max("snapshot_date")).first()[0]
    # Both tables hold at most one row for each pair of states.
    now = {r["dpd_bucket"]: r["count"] for r in status.where(F.col("snapshot_date") == F.lit(today)).groupBy("dpd_bucket").count().collect()}
    moves: dict[str, dict[str, int]] = {s: {} for s in STATES}
    for r in bucket_moves(status, months).collect():
        moves[r["state"]][r["to"]] = r["moves"]
    rates = {s: {to: n / sum(own.values()) for to, n in own.items()} or {s: 1.0} for s, own in moves.items()}
    loans = {s: float(now.get(s, 0)) for s in STATES}
    rows = []
    for ahead in range(horizon + 1 if today else 0):
        rows += [(ahead, s, n) for s, n in loans.items()]
        loans = {to: sum(n * rates[s].get(to, 0.0) for s, n in loans.items()) for to in STATES}
    forecast = spark.createDataFrame(rows, "horizon int, state string, expected_loans double")
    date = F.add_months(F.lit(today).cast("date"), F.col("horizon"))
    return forecast.select("horizon", date.alias("snapshot_date"), "state", "expected_loans")


def survival_curve(silver: DataFrame, dpd: int = 30) -> DataFrame:
    """Share of loans never yet ``dpd`` days late by month on book (Kaplan-Meier estimate).

    A loan leaves the curve when it is first late, or after its last month on book; it counts as
    at risk until then. Repeated rows change nothing.
    """
    ends = silver.where(F.col("mob").isNotNull()).groupBy("loan_id").agg(
        F.min(F.when(F.col("dpd") >= dpd, F.col("mob"))).alias("late_at"), F.max("mob").alias("last")
    )
    at_end = ends.groupBy(F.coalesce("late_at", "last").alias("mob")).agg(
        F.count("late_at").alias("late"), F.count(F.when(F.col("late_at").isNull(), 1)).alias("ended")
    )
    # From here on there is one row for each month on book.
    table = silver.where(F.col("mob").isNotNull()).select("mob").distinct().join(at_end, "mob", "left").fillna(0)
    later = Window.orderBy("mob").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    so_far = Window.orderBy("mob").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    late, at_risk = F.col("late"), F.col("at_risk")
    return (
        table.withColumn("at_risk", F.sum(F.col("late") + F.col("ended")).over(later))
        .where("at_risk > 0")
        .withColumn("share_not_late", F.product(1 - late / at_risk).over(so_far))
        .withColumn("_spread", F.sum(F.try_divide(late, at_risk * (at_risk - late))).over(so_far))
        .select(
            "mob", "at_risk", "late", "ended", "share_not_late",
            F.when(F.col("share_not_late") > 0, F.col("share_not_late") * F.sqrt("_spread")).alias("std_error"),
        )
    )


def _rates_from_past(monthly: DataFrame, keys: list[str], part: str, whole: str, rate: str) -> DataFrame:
    """Rates that hold for a month, from the twelve months whose following year was over by then."""
    held = monthly.withColumn("_month", F.explode(F.sequence(F.col("_month") + 12, F.col("_month") + 23)))
    return held.groupBy("_month", *keys).agg(F.try_divide(F.sum(part), F.sum(whole)).alias(rate))


def expected_losses(status: DataFrame, dpd: int = DEFAULT_DPD) -> DataFrame:
    """What each loan must be expected to lose within a year, in every month.

    The balance times the share of such loans that default within a year times the share of the
    balance that is still owed a year after a default. Month T takes both shares from the months T-23 to
    T-12, so nothing dated later changes it. Loans in default have a default rate of 1. A share that
    can't be known is NULL, and so is the loss.
    """
    rows = status.withColumn("_month", month_number("snapshot_date"))
    default = F.col("dpd") >= dpd
    soon = F.coalesce(F.max(default.cast("int")).over(_months(1, 12)), F.lit(0))
    by_bucket = rows.select("_month", "dpd_bucket", soon.alias("soon")).groupBy("_month", "dpd_bucket").agg(
        F.sum("soon").alias("defaults"), F.count(F.lit(1)).alias("rows")
    )
    default_rates = _rates_from_past(by_bucket, ["dpd_bucket"], "defaults", "rows", "_default_rate")

    first = F.min(F.when(default, F.col("_month"))).over(Window.partitionBy("loan_id"))
    balance = F.col("balance").cast("double")
    defaulted = (
        rows.select("loan_id", "_month", balance.alias("balance"), first.alias("_first"))
        .where("_month between _first and _first + 12")
        .groupBy("loan_id", "_first")
        .agg(
            F.max(F.when(F.col("_month") == F.col("_first"), F.col("balance"))).alias("owed"),
            F.max_by("balance", "_month").alias("left"),
        )
        .where("owed is not null and left is not null")
    )
    by_month = defaulted.groupBy(F.col("_first").alias("_month")).agg(F.sum("left").alias("left"), F.sum("owed").alias("owed"))
    loss_rates = _rates_from_past(by_month, [], "left", "owed", "loss_rate")

    # Both tables of rates have a few rows for each calendar month, whatever the number of loans.
    rated = rows.join(F.broadcast(default_rates), ["_month", "dpd_bucket"], "left").join(F.broadcast(loss_rates), "_month", "left")
    default_rate = F.when(F.col("dpd_bucket") == DPD_BUCKETS[-1][0], 1.0).otherwise(F.col("_default_rate"))
    return rated.withColumn("default_rate", default_rate).select(
        "loan_id", "snapshot_date", "dpd_bucket", "balance", "default_rate", "loss_rate",
        (F.col("balance").cast("double") * F.col("default_rate") * F.col("loss_rate")).alias("expected_loss"),
    )


def early_warning_rows(
    status: DataFrame, clickstream: DataFrame, attributes: DataFrame, financials: DataFrame, last_month: date,
    dpd: int = 30, months: int = 3,
) -> DataFrame:
    """Loans that are up to date, what is known about them, and whether they soon fall behind.

    ``label`` is 1 if the loan is ``dpd`` or more days past due in any of the next ``months`` months,
    else 0, also where months are missing. It is NULL while those months are not over at
    ``last_month``. The features are the repayment behaviour, the state of the loan and the
    customer's features of the same month.
    """
    soon = F.max((F.col("dpd") >= dpd).cast("int")).over(_months(1, months))
    over = F.col("snapshot_date") <= F.add_months(F.lit(last_month), -months)
    current = status.withColumn("_month", month_number("snapshot_date")).select(
        *LOAN_KEYS, "Customer_ID", "dpd",
        F.when(over, F.coalesce(soon, F.lit(0))).alias("label"),
        *[F.col(c).cast("double").alias(c) for c in ("mob", "due_amt", "balance", "overdue_amt")],
        F.try_divide(F.col("balance").cast("double"), F.col("due_amt").cast("double")).alias("installments_left"),
    )
    behaviour = repayment_behaviour(status)
    behaviour = behaviour.select(*LOAN_KEYS, *[F.col(c).cast("double").alias(c) for c in behaviour.columns[2:]])
    rows = current.where("dpd = 0").drop("dpd").join(behaviour, LOAN_KEYS)
    features = customer_month_features(clickstream, attributes, financials)
    return join_spread(rows, features.drop("has_clickstream", "has_attributes", "has_financials"), KEYS, "loan_id")
