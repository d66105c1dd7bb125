"""Loan ledger: bronze normalization, silver typing and delinquency, loan-month status."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FloatType

from creditmart.functions.credit import (
    days_past_due,
    dpd_bucket,
    first_missed_date,
    installments_missed_guarded,
    installments_missed_ratio,
    months_on_book,
)
from creditmart.functions.dates import date_column, is_month_start, to_date_value
from creditmart.operators.dedup import pick_first
from creditmart.operators.schema import (
    KEY_ALIASES,
    LEDGER_COLUMNS,
    LEDGER_TYPES,
    MONEY_COLUMNS,
    enforce_schema,
    fill_numeric_nulls,
)

DERIVED_COLUMNS = ["mob", "installments_missed", "first_missed_date", "dpd"]
SILVER_LOAN_COLUMNS = LEDGER_COLUMNS + DERIVED_COLUMNS


def resolve_key_aliases(df: DataFrame, aliases: dict[str, tuple[str, ...]] = KEY_ALIASES) -> DataFrame:
    """Rename the first alias present to each missing key name; values untouched."""
    renames = {}
    for canonical, candidates in aliases.items():
        if canonical in df.columns:
            continue
        for cand in candidates:
            if cand in df.columns:
                renames[cand] = canonical
                break
    return df.withColumnsRenamed(renames) if renames else df


def normalize_snapshot(df: DataFrame) -> DataFrame:
    """Resolve key aliases and turn ``snapshot_date`` text into a date (NULL if unparseable)."""
    df = resolve_key_aliases(df)
    return df.withColumn("snapshot_date", date_column(df, "snapshot_date"))


def in_month_range(d: Column | str, start: date | str, end: date | str) -> Column:
    """First-of-month dates from the month of ``start`` through ``end``."""
    c = F.col(d) if isinstance(d, str) else d
    first = to_date_value(start).replace(day=1)
    return is_month_start(c) & (c >= F.lit(first)) & (c <= F.lit(to_date_value(end)))


def bronze_rows(df: DataFrame, start: date | str, end: date | str) -> DataFrame:
    """Rows of a raw feed that land in bronze for a range of months.

    The snapshot date is normalized; rows whose date does not parse, falls mid-month or
    lies outside the range are left out. Everything else is kept as given.
    """
    return normalize_snapshot(df).where(in_month_range("snapshot_date", start, end))


def bronze_metrics() -> dict[str, Column]:
    """Counters over a normalized feed, observed while it is written."""
    d = F.col("snapshot_date")
    return {
        "rows_read": F.count(F.lit(1)),
        "unparseable_dates": F.count(F.when(d.isNull(), 1)),
        "mid_month_dates": F.count(F.when(d.isNotNull() & ~is_month_start(d), 1)),
    }


def silver_loans(
    df: DataFrame, variant: str = "guarded", money_type: DataType = FloatType()
) -> DataFrame:
    """Type the ledger and add months on book, installments missed, first missed date, dpd.

    ``variant="guarded"`` (the one labels are built on) gives 0 missed installments when
    nothing is due; ``variant="zero_filled"`` leaves that ratio NULL and then fills NULL and
    NaN with 0 in every numeric column before dates are derived. Rows whose snapshot date
    does not parse are dropped; extra columns pass through after the ledger columns.
    """
    if variant not in ("guarded", "zero_filled"):
        raise ValueError(f"unknown variant {variant!r}")
    df = normalize_snapshot(df).where(F.col("snapshot_date").isNotNull())
    types = dict(LEDGER_TYPES)
    for m in MONEY_COLUMNS:
        types[m] = money_type
    typed = enforce_schema(df, types)
    extras = [c for c in typed.columns if c not in LEDGER_TYPES and c not in DERIVED_COLUMNS]
    typed = typed.select(*LEDGER_COLUMNS, *extras)
    if variant == "guarded":
        out = typed.withColumns(
            {
                "mob": months_on_book("installment_num"),
                "installments_missed": installments_missed_guarded("overdue_amt", "due_amt"),
            }
        )
    else:
        out = fill_numeric_nulls(
            typed.withColumns(
                {
                    "mob": months_on_book("installment_num"),
                    "installments_missed": installments_missed_ratio("overdue_amt", "due_amt"),
                }
            )
        )
    out = out.withColumn(
        "first_missed_date", first_missed_date("snapshot_date", "installments_missed")
    )
    out = out.withColumn("dpd", days_past_due("snapshot_date", "first_missed_date", "overdue_amt"))
    return out.select(*LEDGER_COLUMNS, *DERIVED_COLUMNS, *extras)


LOAN_MONTH_COLUMNS = [
    "loan_id", "snapshot_date", "Customer_ID", "mob", "due_amt", "paid_amt",
    "balance", "overdue_amt", "dpd",
]

# Which of a loan's several rows in one month represents it: the most delinquent one.
LOAN_MONTH_ORDER = [("dpd", False, True), ("overdue_amt", False, True), ("paid_amt", True, True)]


def loan_month_status(silver: DataFrame, highest: str | None = None) -> DataFrame:
    """One row per loan and first-of-month date, with its delinquency bucket.

    Among several rows of a key the highest dpd wins, then the highest arrears, then the
    lowest payment (NULLs lose each time); remaining ties go to the highest value of the column
    ``highest``, if given, and are then broken on the other columns so the result is repeatable. The frame is hash-partitioned by ``loan_id`` so per-loan
    windows and aggregates built on it need no further shuffle.
    """
    month_rows = (
        silver.where(is_month_start("snapshot_date"))
        .select(*LOAN_MONTH_COLUMNS)
        .repartition("loan_id")
    )
    order = LOAN_MONTH_ORDER + ([(highest, False, True)] if highest else [])
    picked = pick_first(month_rows, ["loan_id", "snapshot_date"], order)
    return picked.withColumn("dpd_bucket", dpd_bucket("dpd"))


def loan_start_dates(silver: DataFrame) -> DataFrame:
    """Each loan's start date: its first non-NULL ``loan_start_date`` by snapshot date."""
    return (
        silver.where(F.col("loan_start_date").isNotNull())
        .groupBy("loan_id")
        .agg(
            F.min(F.struct("snapshot_date", "loan_start_date"))
            .getField("loan_start_date")
            .alias("loan_start_date")
        )
    )
