"""Late corrections of ledger rows: typing, latest-wins merge, label impact, lateness."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditmart.functions.dates import utc_date
from creditmart.operators import ledger as led
from creditmart.operators.dedup import pick_first

LOAN_KEY = ["loan_id", "snapshot_date"]


def typed_restatements(raw: DataFrame) -> DataFrame:
    """Corrections typed and derived by the silver-loan rules; unparseable dates dropped.

    ``received_at`` and ``batch_id`` follow the silver columns.
    """
    return led.silver_loans(raw)


def latest_corrections(typed: DataFrame, arrived: str = "received_at") -> DataFrame:
    """One correction per (loan_id, snapshot_date): the one that arrived last.

    Ties on the arrival time are broken on the other columns so the choice is repeatable.
    A grouped aggregate, so a key corrected many times is combined before the shuffle.
    """
    return pick_first(typed, LOAN_KEY, [(arrived, False, True)])


def merge_corrections(silver: DataFrame, latest: DataFrame) -> DataFrame:
    """Silver rows of keys never corrected, plus the latest correction of every corrected key.

    Corrected keys absent from the ledger are inserted. The anti join shuffles both sides
    on the loan key; adaptive execution broadcasts the corrections when they are small.
    """
    kept = silver.join(latest.select(*LOAN_KEY), LOAN_KEY, "left_anti")
    return kept.unionByName(latest.select(*silver.columns))


def as_known(silver: DataFrame, corrections: DataFrame, days: list[date]) -> DataFrame:
    """The silver ledger as it was known at the end of each of some days (UTC), under ``as_of``.

    A ledger row is known from its snapshot date on, a typed correction from its arrival. Of a
    key's corrections the latest known one counts; equal arrivals are decided by the columns in
    order, ascending, NULLs last. All days are worked out in one pass.
    """
    columns, key = silver.columns, ["as_of", *LOAN_KEY]

    def known(rows: DataFrame, since: Column) -> DataFrame:
        day = F.explode(F.array(*[F.lit(d) for d in days])).alias("as_of")
        return rows.withColumn("_since", since).select(day, "*").where("_since <= as_of").drop("_since")

    latest = pick_first(
        known(corrections, utc_date("received_at")).select("as_of", *columns, "received_at"), key, [("received_at", False, True)]
    )
    kept = known(silver, F.col("snapshot_date")).join(latest.select(*key), key, "left_anti")
    return kept.select("as_of", *columns).unionByName(latest.select("as_of", *columns))


def label_changes(old_labels: DataFrame, new_labels: DataFrame, label_def: str) -> DataFrame:
    """Loan-months whose highest label differs before and after corrections (NULL is a value)."""
    old = old_labels.groupBy(*LOAN_KEY).agg(F.max("label").alias("old_label"))
    new = new_labels.groupBy(*LOAN_KEY).agg(F.max("label").alias("new_label"))
    both = old.join(new, LOAN_KEY, "full_outer")
    return both.where(~F.col("old_label").eqNullSafe(F.col("new_label"))).select(
        "loan_id", "snapshot_date", F.lit(label_def).alias("label_def"), "old_label", "new_label"
    )


def restatement_lag_profile(raw: DataFrame) -> DataFrame:
    """How many days after its snapshot each correction arrived, per snapshot date.

    The median is the lower median (smallest lag with at least half the rows at or below
    it); ``percentile_disc`` keeps a count per distinct lag, so its memory is bounded by the
    number of distinct lags, not rows.
    """
    typed = led.normalize_snapshot(raw).where(F.col("snapshot_date").isNotNull())
    lag = F.datediff(utc_date("received_at"), F.col("snapshot_date"))
    return (
        typed.select("snapshot_date", lag.alias("lag_days"))
        .groupBy("snapshot_date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("lag_days").alias("min_lag"),
            F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY lag_days)").cast("int").alias("median_lag"),
            F.max("lag_days").alias("max_lag"),
            F.count(F.when(F.col("lag_days") > 90, 1)).alias("over_90"),
        )
    )
