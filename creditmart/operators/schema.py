"""Schemas, typing and column selection rules.

Feed columns are open sets, so numeric columns are found by name rules applied to the
schema on the driver (metadata only) and then converted in one projection.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    NumericType,
    StringType,
)

from creditmart.functions.credit import click_sum, income_per_click
from creditmart.functions.dates import date_column, parse_ymd

# Ledger columns and their silver types; money is 32-bit float as the loan system books it.
LEDGER_TYPES: dict[str, DataType] = {
    "loan_id": StringType(),
    "Customer_ID": StringType(),
    "loan_start_date": DateType(),
    "tenure": IntegerType(),
    "installment_num": IntegerType(),
    "loan_amt": FloatType(),
    "due_amt": FloatType(),
    "paid_amt": FloatType(),
    "overdue_amt": FloatType(),
    "balance": FloatType(),
    "snapshot_date": DateType(),
}
LEDGER_COLUMNS = list(LEDGER_TYPES)
MONEY_COLUMNS = ["loan_amt", "due_amt", "paid_amt", "overdue_amt", "balance"]

KEYS = ["Customer_ID", "snapshot_date"]

# Alternative spellings of the key columns, tried in order when the canonical name is
# missing (case-sensitive).
KEY_ALIASES: dict[str, tuple[str, ...]] = {
    "Customer_ID": ("customer_id", "CustomerId", "customerId"),
    "snapshot_date": ("Snapshot_Date", "date", "Date"),
}


def typed_column(df: DataFrame, name: str, dtype: DataType) -> Column:
    """Column ``name`` converted to ``dtype`` without failing on bad values.

    Dates are read from text only when written ``yyyy-M-d`` with '-'; other values that do
    not convert become NULL.
    """
    src = df.schema[name].dataType
    if isinstance(dtype, DateType):
        if isinstance(src, StringType):
            return parse_ymd(F.col(name))
        return date_column(df, name)
    if src == dtype:
        return F.col(name)
    return F.col(name).try_cast(dtype)


def enforce_schema(df: DataFrame, types: dict[str, DataType]) -> DataFrame:
    """Cast the named columns to their types (bad values become NULL); keep the others."""
    present = {n: t for n, t in types.items() if n in df.columns}
    return df.withColumns({n: typed_column(df, n, t) for n, t in present.items()})


def standardize_keys(
    df: DataFrame, aliases: dict[str, tuple[str, ...]] = KEY_ALIASES
) -> DataFrame:
    """Rename the first alias present to each missing key name, and make the ID text."""
    renames = {}
    for canonical, candidates in aliases.items():
        if canonical in df.columns:
            continue
        for cand in candidates:
            if cand in df.columns:
                renames[cand] = canonical
                break
    if renames:
        df = df.withColumnsRenamed(renames)
    if "Customer_ID" in df.columns and not isinstance(
        df.schema["Customer_ID"].dataType, StringType
    ):
        df = df.withColumn("Customer_ID", F.col("Customer_ID").cast("string"))
    return df


@dataclass(frozen=True)
class NumericRule:
    """Which feed columns hold numbers, decided from the column name.

    A name matches when it starts with one of ``prefixes`` (case-sensitive) or ends with one
    of ``suffixes`` (case-insensitive, no word boundary). ``include`` and ``exclude`` pin
    individual columns either way.
    """

    prefixes: tuple[str, ...] = ()
    suffixes: tuple[str, ...] = ()
    include: tuple[str, ...] = ()
    exclude: tuple[str, ...] = field(default=("Customer_ID", "snapshot_date"))

    def match(self, name: str) -> str | None:
        """The rule that makes ``name`` numeric: the prefix, the longest suffix, or None."""
        if name in self.exclude:
            return None
        if name in self.include:
            return "include"
        for p in self.prefixes:
            if name.startswith(p):
                return p
        lower = name.lower()
        hits = [s for s in self.suffixes if lower.endswith(s)]
        if hits:
            return max(hits, key=len)
        return None

    def columns(self, names: Sequence[str]) -> list[str]:
        return [n for n in names if self.match(n) is not None]


# Name rules of the three feeds: clickstream counters start with 'fe_'; attribute and
# financial numbers are recognised by the end of their names.
CLICKSTREAM_RULE = NumericRule(prefixes=("fe_",))
ATTRIBUTES_RULE = NumericRule(suffixes=("age", "num", "count", "score"))
FINANCIALS_RULE = NumericRule(
    suffixes=(
        "amount", "amt", "income", "expense", "spend", "balance",
        "ratio", "rate", "limit", "num", "count", "score",
    )
)


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def fill_numeric_nulls(df: DataFrame, value: int = 0) -> DataFrame:
    """Replace NULL and NaN with ``value`` in every numeric column; dates and text untouched."""
    return df.fillna(value, subset=numeric_columns(df))


def derive_click_features(df: DataFrame, prefix: str = "fe_") -> DataFrame:
    """Add ``click_sum`` when the frame has click columns; otherwise leave it unchanged."""
    clicks = [c for c in df.columns if c.startswith(prefix)]
    if not clicks:
        return df
    return df.withColumn("click_sum", click_sum(clicks))


def derive_income_per_click(df: DataFrame) -> DataFrame:
    """Add ``income_per_click`` when both inputs exist; otherwise leave the frame unchanged."""
    if "Annual_Income" not in df.columns or "click_sum" not in df.columns:
        return df
    return df.withColumn("income_per_click", income_per_click("Annual_Income", "click_sum"))


def as_double_if_present(df: DataFrame, name: str) -> DataFrame:
    """Cast ``name`` to double when the column exists."""
    if name not in df.columns or isinstance(df.schema[name].dataType, DoubleType):
        return df
    return df.withColumn(name, F.col(name).try_cast("double"))
