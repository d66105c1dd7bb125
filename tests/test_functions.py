"""Scalar rules on hand-made rows, with ANSI mode on and off."""

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from creditmart.functions import credit, dates, text
from creditmart.functions.dates import month_list, month_spine


@pytest.fixture(params=["true", "false"])
def ansi(spark, request):
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", old)


def _apply(spark, fn, values, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


D = dt.date


def test_normalize_date(spark, ansi):
    got = _apply(spark, dates.normalize_date,
                 ["2023/1/1", "2023.01.1", "1/1/2023", "n/a", "2023-02-30", " 2023-01-01", "0000-00-00", None, ""])
    assert got == [D(2023, 1, 1), D(2023, 1, 1), None, None, None, None, None, None, None]


def test_parse_date_formats(spark, ansi):
    got = _apply(spark, dates.parse_date_formats, ["2023/3/5", "2023.3.5", "2023-03-05", "2023-3/5"])
    assert got == [D(2023, 3, 5), None, D(2023, 3, 5), None]


def test_scrub_text(spark, ansi):
    # Made-up strings carrying the encoding debris the feeds deliver.
    inputs = ["a\tb", "\ufeffa\u200bb", " a\u00c2\u00a0 b ", "\u00ef\u00bb\u00bfid", "\u00c2ngela", " \u00a0 ", "caf\u00e9"]
    assert _apply(spark, text.scrub_text, inputs) == ["ab", "ab", "a b", "id", "ngela", None, "caf\u00e9"]


def test_normalize_underscores(spark, ansi):
    inputs = ["__a___b__", "_______", "a_p_", "a_p_p", "_p", "_ a", "__Nurse_p"]
    assert _apply(spark, text.normalize_underscores, inputs) == ["a_b", None, "a", "a_p", "p", " a", "Nurse"]


def test_parse_numeric_text(spark, ansi):
    inputs = ["$1,234.50", "12 %", "-500", "52_", "(5)", "$", "unknown", "1,5"]
    assert _apply(spark, text.parse_numeric_text, inputs) == [1234.5, 12.0, -500.0, None, None, None, None, 15.0]
    assert _apply(spark, lambda c: text.parse_numeric_text(c, "int"), ["12.7", "1e3", "7"]) == [12, None, 7]


def test_clean_then_number(spark, ansi):
    got = _apply(spark, lambda c: text.parse_numeric_text(text.clean_text(c)), ["$52,300.25_", "__10000__", "34_"])
    assert got == [52300.25, 10000.0, 34.0]


def test_plain_texts_skip_the_patterns_unchanged(spark, ansi):
    # Made-up texts of every kind of character that cleaning treats differently, in all short orders.
    parts = ["a", "7", "_", " ", "p", "-", "\u00c2", "\u00f1", "\u00ef\u00bb\u00bf", "\u00a0", "\u200b", "$"]
    inputs = ["".join(t) for n in range(1, 5) for t in itertools.product(parts, repeat=n)] + [None, ""]
    df = spark.createDataFrame([(v,) for v in inputs], "v string")
    by_steps = text.normalize_underscores(text.scrub_text("v"))
    differs = df.where(~text.clean_text("v").eqNullSafe(by_steps) | ~text.clean_number("v").eqNullSafe(text.parse_numeric_text(by_steps)))
    assert differs.collect() == []


DELINQUENCY = [
    # snapshot, overdue, due, guarded missed, zero-filled missed, first missed, dpd, label
    (D(2023, 7, 1), 0.0, 0.0, 0, 0, None, 0, 0),
    (D(2023, 7, 1), 100.0, 100.0, 1, 1, D(2023, 6, 1), 30, 1),
    (D(2023, 7, 1), 150.0, 100.0, 2, 2, D(2023, 5, 1), 61, 1),
    (D(2023, 3, 1), 100.0, 100.0, 1, 1, D(2023, 2, 1), 28, 0),
    (D(2024, 3, 1), 100.0, 100.0, 1, 1, D(2024, 2, 1), 29, 0),
    (D(2023, 3, 31), 100.0, 100.0, 1, 1, D(2023, 2, 28), 31, 1),
    (D(2023, 7, 1), 100.0, 0.0, 0, 0, None, None, 0),
    (D(2023, 7, 1), 100.0, None, 0, 0, None, None, 0),
    (D(2023, 7, 1), None, 100.0, None, 0, None, 0, 0),
    (D(2023, 7, 1), -150.0, 100.0, -1, -1, None, 0, 0),
]


def test_delinquency_guarded(spark, ansi):
    df = spark.createDataFrame([r[:3] for r in DELINQUENCY], "snapshot_date date, overdue_amt float, due_amt float")
    out = (
        df.withColumn("installments_missed", credit.installments_missed_guarded())
        .withColumn("first_missed_date", credit.first_missed_date())
        .withColumn("dpd", credit.days_past_due())
        .withColumn("label", credit.dpd_flag("dpd", 30))
        .collect()
    )
    for row, exp in zip(out, DELINQUENCY):
        assert (row.installments_missed, row.first_missed_date, row.dpd, row.label) == (exp[3], exp[5], exp[6], exp[7])


def test_float_ratio_rounding(spark, ansi):
    df = spark.createDataFrame([(0.3, 0.1)], "overdue_amt float, due_amt float")
    assert df.select(credit.installments_missed_guarded()).first()[0] == 4


def test_dpd_bucket(spark):
    got = _apply(spark, credit.dpd_bucket, [None, 0, 1, 29, 30, 59, 60, 89, 90, 400], "int")
    assert got == ["unknown", "current", "1-29", "1-29", "30-59", "30-59", "60-89", "60-89", "90+", "90+"]


def test_click_sum_and_income_per_click(spark):
    df = spark.createDataFrame(
        [(1.0, None, 100.0), (2.0, -2.0, 100.0), (3.0, 1.0, 100.0), (-1.0, -1.0, 100.0)],
        "fe_1 double, fe_2 double, Annual_Income double",
    )
    out = df.select(credit.click_sum(["fe_1", "fe_2"]).alias("s")).select(
        "s", credit.income_per_click(F.lit(100.0), "s").alias("ipc")
    ).collect()
    assert [tuple(r) for r in out] == [(None, None), (0.0, None), (4.0, 25.0), (-2.0, -50.0)]


def test_month_spine(spark):
    assert [r[0] for r in month_spine(spark, "2023-11-15", "2024-01-01").collect()] == [
        D(2023, 11, 1), D(2023, 12, 1), D(2024, 1, 1)]
    assert month_spine(spark, "2023-03-01", "2023-01-01").count() == 0
    assert month_list("2023-11-15", "2024-01-01") == [D(2023, 11, 1), D(2023, 12, 1), D(2024, 1, 1)]
