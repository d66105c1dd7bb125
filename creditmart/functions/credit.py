"""Delinquency and feature rules of the credit mart, as Column expressions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def months_on_book(installment_num: Column | str = "installment_num") -> Column:
    """Months on book is the installment number itself, not a date difference."""
    return _as_column(installment_num).try_cast("int")


def _ratio(overdue: Column, due: Column) -> Column:
    # Float money is divided in double precision.
    return F.try_divide(overdue.cast("double"), due.cast("double"))


def installments_missed_guarded(
    overdue_amt: Column | str = "overdue_amt", due_amt: Column | str = "due_amt"
) -> Column:
    """ceil(overdue / due); 0 when due is 0 or NULL; NULL when only overdue is NULL."""
    overdue, due = _as_column(overdue_amt), _as_column(due_amt)
    return F.when(due.isNull() | (due == 0), F.lit(0)).otherwise(
        F.ceil(_ratio(overdue, due)).try_cast("int")
    )


def installments_missed_ratio(
    overdue_amt: Column | str = "overdue_amt", due_amt: Column | str = "due_amt"
) -> Column:
    """ceil(overdue / due) without a guard: NULL when due is 0 or NULL.

    The zero-filled variant applies this and then fills NULLs with 0.
    """
    return F.ceil(_ratio(_as_column(overdue_amt), _as_column(due_amt))).try_cast("int")


def first_missed_date(
    snapshot_date: Column | str = "snapshot_date",
    installments_missed: Column | str = "installments_missed",
) -> Column:
    """Snapshot date minus the missed count in calendar months, when the count is positive.

    ``add_months`` clamps the day to the end of the target month. Arrears so large beside the
    installment that the date would lie before year 1 give NULL; days past due are then
    unknown too, and the loan counts as not past the threshold.
    """
    n, snapshot = _as_column(installments_missed), _as_column(snapshot_date)
    return F.when((n > 0) & (n < 12 * (F.year(snapshot) - 1)), F.add_months(snapshot, -n))


def days_past_due(
    snapshot_date: Column | str = "snapshot_date",
    first_missed: Column | str = "first_missed_date",
    overdue_amt: Column | str = "overdue_amt",
) -> Column:
    """Days from the first missed date to the snapshot when arrears are positive, else 0.

    Calendar months make one missed March payment 28 or 29 days, never ``30 * missed``.
    Positive arrears without a first missed date give NULL.
    """
    return F.when(
        _as_column(overdue_amt) > 0,
        F.datediff(_as_column(snapshot_date), _as_column(first_missed)),
    ).otherwise(F.lit(0))


def dpd_flag(dpd: Column | str = "dpd", threshold: int = 30) -> Column:
    """1 when dpd reaches the threshold, else 0 (NULL dpd gives 0)."""
    return F.when(_as_column(dpd) >= threshold, F.lit(1)).otherwise(F.lit(0))


def label_definition(dpd: int, mob: int) -> str:
    """Name of a label definition, e.g. ``30dpd_6mob``."""
    return f"{dpd}dpd_{mob}mob"


# Delinquency buckets of portfolio reports: label and inclusive lower bound of dpd.
DPD_BUCKETS = (("current", 0), ("1-29", 1), ("30-59", 30), ("60-89", 60), ("90+", 90))


def dpd_bucket(dpd: Column | str = "dpd") -> Column:
    """Bucket name for a dpd value; 'unknown' for NULL."""
    d = _as_column(dpd)
    expr = F.when(d.isNull(), F.lit("unknown"))
    for name, low in reversed(DPD_BUCKETS):
        expr = expr.when(d >= low, F.lit(name))
    # Negative dpd cannot arise from the rules; report it as unknown rather than guess.
    return expr.otherwise(F.lit("unknown"))


def click_sum(columns: list[str]) -> Column:
    """Left-to-right sum of the click columns as double; any NULL term makes it NULL."""
    if not columns:
        raise ValueError("click_sum needs at least one column")
    return reduce(lambda a, b: a + b, [F.col(c).cast("double") for c in columns])


def income_per_click(
    annual_income: Column | str = "Annual_Income", clicks: Column | str = "click_sum"
) -> Column:
    """Income divided by clicks; NULL for a zero or NULL divisor. Negative divisors allowed."""
    return F.try_divide(_as_column(annual_income).cast("double"), _as_column(clicks))
