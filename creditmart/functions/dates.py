"""Date rules for feeds that deliver dates as text.

Every rule here is a Column expression, so it runs inside whole-stage codegen and is
safe under ANSI mode: text that does not parse becomes NULL instead of failing the job.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, TimestampNTZType, TimestampType

# Year-month-day text: four-digit year, one- or two-digit month and day, '-' separated.
# \z (not $) so a trailing newline does not slip through.
YMD_DASH_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
YMD_SLASH_PATTERN = r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}\z"


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_ymd(text: Column | str) -> Column:
    """Parse strict ``yyyy-M-d`` text to a date; anything else (or an impossible date) is NULL."""
    t = _as_column(text)
    return F.when(t.rlike(YMD_DASH_PATTERN), t.try_cast("date"))


def normalize_date(text: Column | str) -> Column:
    """Snapshot-date rule of the bronze layer.

    Every '.' and '/' becomes '-', then the text is read as ``yyyy-M-d``. Day-first text,
    junk, blanks and NULL give NULL.
    """
    t = _as_column(text)
    # Most feeds write '-' throughout, and need no replacement.
    return F.when(t.rlike(YMD_DASH_PATTERN), t.try_cast("date")).otherwise(parse_ymd(F.translate(t, "./", "--")))


def parse_date_formats(text: Column | str) -> Column:
    """First of ``yyyy-MM-dd``, ``yyyy-M-d``, ``yyyy/MM/dd``, ``yyyy/M/d`` that parses.

    Together those four formats accept one- or two-digit months and days with either '-'
    or '/' (not mixed, and never '.').
    """
    t = _as_column(text)
    return F.when(
        t.rlike(YMD_DASH_PATTERN) | t.rlike(YMD_SLASH_PATTERN),
        F.translate(t, "/", "-").try_cast("date"),
    )


def date_column(df: DataFrame, name: str, rule=normalize_date) -> Column:
    """Read column ``name`` of ``df`` as a date.

    Date and timestamp inputs are cast straight to date; only text goes through ``rule``.
    """
    dtype = df.schema[name].dataType
    if isinstance(dtype, DateType):
        return F.col(name)
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        return F.to_date(F.col(name))
    if not isinstance(dtype, StringType):
        return rule(F.col(name).cast("string"))
    return rule(F.col(name))


def is_month_start(d: Column | str) -> Column:
    """True when the date is the first day of its month."""
    return F.dayofmonth(_as_column(d)) == 1


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone is."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_as_column(ts)) / 86400).cast("int"))


def to_date_value(d: date | str) -> date:
    """Accept a ``date`` or ISO text for job parameters."""
    return d if isinstance(d, date) else date.fromisoformat(d)


def month_spine(spark: SparkSession, start: date | str, end: date | str) -> DataFrame:
    """First-of-month dates from the month of ``start`` through ``end``, inclusive.

    The start is floored to day 1; the spine is empty when that is after ``end``. One row
    per month in a single small partition: its size is the number of months requested, not
    a function of any table.
    """
    first = to_date_value(start).replace(day=1)
    last = to_date_value(end)
    months = max(0, (last.year - first.year) * 12 + (last.month - first.month) + 1)
    if first > last:
        months = 0
    return (
        spark.range(0, months, 1, numPartitions=1)
        .select(F.add_months(F.lit(first), F.col("id").cast("int")).alias("snapshot_date"))
    )


def month_list(start: date | str, end: date | str) -> list[date]:
    """The spine of ``month_spine`` as a Python list of job parameters."""
    first = to_date_value(start).replace(day=1)
    last = to_date_value(end)
    out = []
    cur = first
    while cur <= last:
        out.append(cur)
        cur = date(cur.year + (cur.month // 12), cur.month % 12 + 1, 1)
    return out
