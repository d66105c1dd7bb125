"""Gold labels: which loans went bad, by a dpd threshold at a month on book."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditmart.functions.credit import dpd_flag, label_definition

LABEL_COLUMNS = ["loan_id", "Customer_ID", "label", "label_def", "snapshot_date"]


def label_store(silver: DataFrame, dpd: int = 30, mob: int = 6) -> DataFrame:
    """Label each loan observed at exactly ``mob`` months on book: 1 when dpd >= ``dpd``.

    It looks at one month on book only, not "ever bad by then". A NULL dpd gives 0, and a
    loan with two rows that month gets two labels.
    """
    return silver.where(F.col("mob") == mob).select(
        "loan_id",
        "Customer_ID",
        dpd_flag("dpd", dpd).alias("label"),
        F.lit(label_definition(dpd, mob)).alias("label_def"),
        "snapshot_date",
    )


def label_grid(
    silver: DataFrame, thresholds: Sequence[int] = (30, 60, 90), mobs: Sequence[int] = (3, 6, 12)
) -> DataFrame:
    """Label stores for every (threshold, mob) pair in one pass over silver.

    Rows at one of the mobs are read once and fanned out to one row per threshold with
    ``explode`` -- no union of nine scans and no join.
    """
    thresholds = sorted(set(thresholds))
    t = F.explode(F.array(*[F.lit(x) for x in thresholds])).alias("_threshold")
    fanned = silver.where(F.col("mob").isin(list(mobs))).select(
        "loan_id", "Customer_ID", "dpd", "mob", "snapshot_date", t
    )
    return fanned.select(
        "loan_id",
        "Customer_ID",
        F.when(F.col("dpd") >= F.col("_threshold"), 1).otherwise(0).alias("label"),
        F.concat(
            F.col("_threshold").cast("string"), F.lit("dpd_"), F.col("mob").cast("string"), F.lit("mob")
        ).alias("label_def"),
        "snapshot_date",
    )


def ever_bad_label(status: DataFrame, dpd: int = 30, mob: int = 6) -> DataFrame:
    """Label a loan bad when dpd reached ``dpd`` at any month on book 1..``mob``.

    Input is the loan-month status (one row per loan and month, clustered by loan). The
    label is dated at the loan's earliest row with ``mob`` months on book, and only rows
    not after that date count.
    """
    w = Window.partitionBy("loan_id")
    s = status.withColumn(
        "_at", F.min(F.when(F.col("mob") == mob, F.col("snapshot_date"))).over(w)
    ).where(F.col("_at").isNotNull())
    in_window = (F.col("mob") >= 1) & (F.col("mob") <= mob) & (F.col("snapshot_date") <= F.col("_at"))
    return (
        s.groupBy("loan_id")
        .agg(
            F.max_by("Customer_ID", (F.col("snapshot_date") == F.col("_at")).cast("int")).alias("Customer_ID"),
            F.max(F.when(in_window & (F.col("dpd") >= dpd), 1).otherwise(0)).alias("label"),
            F.min("_at").alias("snapshot_date"),
        )
        .select(
            "loan_id",
            "Customer_ID",
            F.col("label").cast("int"),
            F.lit(f"{dpd}dpd_ever{mob}mob").alias("label_def"),
            "snapshot_date",
        )
    )


def one_label_per_key(labels: DataFrame, keys: Sequence[str] = ("Customer_ID", "snapshot_date")) -> DataFrame:
    """One label per key; a bad label wins over a good one.

    A grouped aggregate with map-side combine, so a customer with very many loans in a
    month does not stall a task.
    """
    best = F.max(F.struct("label", "label_def")).alias("_l")
    return labels.groupBy(*keys).agg(best).select(
        *keys, F.col("_l.label").alias("label"), F.col("_l.label_def").alias("label_def")
    )
