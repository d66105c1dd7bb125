"""Data-quality checks that gate the monthly build, and feed health reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditmart.functions.dates import is_month_start, normalize_date, parse_ymd
from creditmart.operators.schema import KEYS, NumericRule

# Ledger checks, in report order.
LEDGER_CHECKS = (
    "total", "bad_snapshot_date", "mid_month", "bad_start_date", "null_customer_id",
    "untrimmed_customer_id", "null_amount", "negative_overdue", "arrears_without_due",
    "bad_installment", "repeated_row", "conflicting_key",
)

# Reasons a ledger row is quarantined, in the order they are tested.
QUARANTINE_REASONS = (
    "bad_snapshot_date", "null_customer_id", "bad_installment", "null_amount",
    "negative_overdue", "arrears_without_due", "repeated_row",
)


def ledger_row_checks() -> dict[str, Column]:
    """Row-level checks over the raw ledger, as boolean columns (never NULL)."""
    snap = normalize_date("snapshot_date")
    cid = F.col("Customer_ID")
    inst, ten = F.col("installment_num"), F.col("tenure")
    overdue, due = F.col("overdue_amt"), F.col("due_amt")
    checks = {
        "bad_snapshot_date": snap.isNull(),
        "mid_month": snap.isNotNull() & ~is_month_start(snap),
        "bad_start_date": parse_ymd("loan_start_date").isNull(),
        "null_customer_id": cid.isNull(),
        "untrimmed_customer_id": cid.rlike(r"^\s|\s\z"),
        "null_amount": due.isNull() | F.col("paid_amt").isNull() | overdue.isNull() | F.col("balance").isNull(),
        "negative_overdue": overdue < 0,
        "arrears_without_due": (overdue > 0) & (due.isNull() | (due == 0)),
        "bad_installment": inst.isNull() | ten.isNull() | (inst < 0) | (inst > ten),
    }
    return {k: F.coalesce(v, F.lit(False)) for k, v in checks.items()}


def _identical_rows(ledger: DataFrame) -> DataFrame:
    """Distinct ledger rows with their number of copies (NULLs compare equal)."""
    return ledger.groupBy(*ledger.columns).agg(F.count(F.lit(1)).alias("_copies"))


def ledger_quality_report(ledger: DataFrame) -> DataFrame:
    """Rows meeting each data-quality check; every check appears, 0 when none.

    One shuffle groups identical rows (needed for the repeated-row check anyway); the
    row-level checks are then counted on the distinct rows weighted by their copies, and
    the key conflicts with one more partial aggregate on that reduced frame.
    """
    rows = _identical_rows(ledger)
    checks = ledger_row_checks()
    weighted = [
        F.sum(F.when(cond, F.col("_copies")).otherwise(0)).alias(name) for name, cond in checks.items()
    ]
    per_key = rows.groupBy("loan_id", "snapshot_date").agg(
        F.count(F.lit(1)).alias("_variants"), F.sum("_copies").alias("_rows")
    )
    conflicting = per_key.agg(
        F.lit("conflicting_key").alias("check"),
        F.coalesce(F.sum(F.when(F.col("_variants") > 1, F.col("_rows"))), F.lit(0)).cast("long").alias("rows"),
    )
    totals = rows.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).alias("total"),
        *weighted,
        F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).alias("repeated_row"),
    )
    row_checks = [c for c in LEDGER_CHECKS if c != "conflicting_key"]
    stack = ", ".join(f"'{c}', CAST(`{c}` AS BIGINT)" for c in row_checks)
    return totals.selectExpr(f"stack({len(row_checks)}, {stack}) AS (check, rows)").unionByName(conflicting)


def quarantine_reasons(ledger: DataFrame) -> DataFrame:
    """The ledger with ``reason``: the first failing check, or NULL for rows that pass.

    Among identical rows that pass every other check, one copy passes and the others are
    'repeated_row'. The window groups identical rows only, so its partitions are as small
    as the number of copies of a row.
    """
    checks = ledger_row_checks()
    first_fail = F.lit(None).cast("string")
    for reason in reversed(QUARANTINE_REASONS[:-1]):
        first_fail = F.when(checks[reason], F.lit(reason)).otherwise(first_fail)
    cols = ledger.columns
    w = Window.partitionBy(*cols).orderBy(F.lit(1))
    tagged = ledger.withColumn("reason", first_fail)
    copy_no = F.row_number().over(w)
    return tagged.withColumn(
        "reason",
        F.when(F.col("reason").isNull() & (copy_no > 1), F.lit("repeated_row")).otherwise(F.col("reason")),
    )


def feed_quality_report(
    feeds: dict[str, tuple[DataFrame, DataFrame, DataFrame]],
) -> DataFrame:
    """Rows lost or altered at each cleaning step, per feed.

    ``feeds`` maps a feed name to (raw rows with normalized date, cleaned bronze rows,
    silver rows). Cleaned rows keep the raw ``Customer_ID`` as ``_raw_id``.
    """
    parts = []
    checks = ["total", "bad_snapshot_date", "null_customer_id", "changed_customer_id", "repeated_key", "silver_rows"]
    no = F.lit(False)
    for name, (normalized, cleaned, silver) in feeds.items():
        # One aggregate over the three stages, tagged by stage.
        tagged = (
            normalized.select(F.lit("raw").alias("_stage"), F.col("snapshot_date").isNull().alias("_bad_date"),
                              no.alias("_null_id"), no.alias("_changed"))
            .unionByName(cleaned.select(
                F.lit("bronze").alias("_stage"), no.alias("_bad_date"),
                F.col("Customer_ID").isNull().alias("_null_id"),
                (~F.col("_raw_id").eqNullSafe(F.col("Customer_ID"))).alias("_changed"),
            ))
            .unionByName(silver.select(F.lit("silver").alias("_stage"), no.alias("_bad_date"),
                                       no.alias("_null_id"), no.alias("_changed")))
        )
        stage = F.col("_stage")
        row = tagged.agg(
            F.count(F.when(stage == "raw", 1)).alias("total"),
            F.count(F.when(F.col("_bad_date"), 1)).alias("bad_snapshot_date"),
            F.count(F.when(F.col("_null_id"), 1)).alias("null_customer_id"),
            F.count(F.when(F.col("_changed"), 1)).alias("changed_customer_id"),
            (F.count(F.when(stage == "bronze", 1)) - F.count(F.when(stage == "silver", 1))).alias("repeated_key"),
            F.count(F.when(stage == "silver", 1)).alias("silver_rows"),
        )
        stack = ", ".join(f"'{c}', CAST({c} AS BIGINT)" for c in checks)
        parts.append(row.selectExpr(f"'{name}' AS feed", f"stack({len(checks)}, {stack}) AS (check, rows)"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_key_report(cleaned: dict[str, DataFrame], keys: Sequence[str] = KEYS) -> DataFrame:
    """Keys that arrive more than once per feed, and whether their copies agree.

    Two partial aggregates: identical cleaned rows first, then keys -- so a key with many
    copies is combined on the map side.
    """
    parts = []
    for name, df in cleaned.items():
        variants = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        per_key = (
            variants.groupBy(*keys)
            .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
            .where(F.col("rows") > 1)
        )
        parts.append(
            per_key.select(
                F.lit(name).alias("feed"), *keys, "rows", "distinct_rows",
                (F.col("distinct_rows") > 1).alias("conflicting"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def numeric_column_selection(spark: SparkSession, feeds: dict[str, tuple[DataFrame, NumericRule, list[str]]]) -> DataFrame:
    """For every feed column except the keys: does the name rule make it numeric, and why.

    Only schemas are read. ``feeds`` maps a feed name to (raw frame, rule, raw key names).
    """
    rows = []
    for name, (df, rule, key_names) in feeds.items():
        for pos, col in enumerate(df.columns, start=1):
            if col in key_names:
                continue
            matched = rule.match(col)
            rows.append((name, col, pos, "double" if matched else "string", matched.lower() if matched else None))
    return spark.createDataFrame(
        rows, "feed string, column_name string, position int, becomes string, matched string"
    )


def date_layouts(df: DataFrame, table: str, columns: dict[str, Column]) -> DataFrame:
    """Layouts of date text (digits shown as 9) per column, with how many rows parse.

    ``columns`` maps a column name to the parse rule that applies to it. All columns of a
    table are profiled in one scan by exploding (column, text, parsed) triples.
    """
    triples = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(c).cast("string").alias("text"),
                    rule.isNotNull().alias("ok"),
                )
                for c, rule in columns.items()
            ]
        )
    ).alias("t")
    return (
        df.select(triples)
        .select(
            F.lit(table).alias("table_name"),
            F.col("t.column_name").alias("column_name"),
            F.regexp_replace("t.text", "[0-9]", "9").alias("layout"),
            F.col("t.ok").alias("ok"),
        )
        .groupBy("table_name", "column_name", "layout")
        .agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("ok"), 1)).alias("parsed_rows"))
    )


def feed_match_flags(
    keys: DataFrame, clickstream: DataFrame, attributes: DataFrame, financials: DataFrame
) -> DataFrame:
    """Label keys with whether each silver feed has a row with exactly that ID and month."""
    out = keys
    for name, feed in (("clickstream", clickstream), ("attributes", attributes), ("financials", financials)):
        present = feed.select(*KEYS).where(F.col("Customer_ID").isNotNull()).distinct().withColumn(
            f"in_{name}", F.lit(True)
        )
        out = out.join(present, KEYS, "left").withColumn(f"in_{name}", F.coalesce(f"in_{name}", F.lit(False)))
    return out


def feature_coverage(flags: DataFrame) -> DataFrame:
    """Per label month: labelled keys and how many each feed (and all three) covers."""
    return flags.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("label_keys"),
        F.count(F.when(F.col("in_clickstream"), 1)).alias("with_clickstream"),
        F.count(F.when(F.col("in_attributes"), 1)).alias("with_attributes"),
        F.count(F.when(F.col("in_financials"), 1)).alias("with_financials"),
        F.count(F.when(F.col("in_clickstream") & F.col("in_attributes") & F.col("in_financials"), 1)).alias("with_all"),
    )


def _loose_id(c: Column) -> Column:
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def unmatched_label_keys(
    label_keys: DataFrame, clickstream: DataFrame, attributes: DataFrame, financials: DataFrame
) -> DataFrame:
    """Label keys missing from at least one feed, flagging IDs that differ only by cleaning.

    ``dirty_id`` is true when a feed without an exact match has a row that month whose ID
    equals this one after trimming whitespace and ignoring case.
    """
    keys = label_keys.where(F.col("Customer_ID").isNotNull()).select(*KEYS).distinct()
    flags = feed_match_flags(keys, clickstream, attributes, financials)
    flags = flags.where(~(F.col("in_clickstream") & F.col("in_attributes") & F.col("in_financials")))
    flags = flags.withColumn("_loose", _loose_id(F.col("Customer_ID")))
    dirty = F.lit(False)
    for name, feed in (("clickstream", clickstream), ("attributes", attributes), ("financials", financials)):
        loose = (
            feed.where(F.col("Customer_ID").isNotNull())
            .select(_loose_id(F.col("Customer_ID")).alias("_loose"), "snapshot_date")
            .distinct()
            .withColumn(f"_near_{name}", F.lit(True))
        )
        flags = flags.join(loose, ["_loose", "snapshot_date"], "left")
        dirty = dirty | (~F.col(f"in_{name}") & F.coalesce(F.col(f"_near_{name}"), F.lit(False)))
    return flags.select(
        "Customer_ID", "snapshot_date", "in_clickstream", "in_attributes", "in_financials", dirty.alias("dirty_id")
    )


def long_numeric(feeds: dict[str, DataFrame]) -> DataFrame:
    """Every double column of every feed as (feed, column_name, snapshot_date, value) rows."""
    parts = []
    for name, df in feeds.items():
        cols = [f.name for f in df.schema.fields if f.dataType.typeName() == "double" and f.name not in KEYS]
        if not cols:
            continue
        parts.append(
            df.unpivot(["snapshot_date"], cols, "column_name", "value").select(
                F.lit(name).alias("feed"), "column_name", "snapshot_date", "value"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def feature_profile(feeds: dict[str, DataFrame]) -> DataFrame:
    """Monthly count, NULLs, mean, sample stddev and range of every numeric feature."""
    v = F.col("value")
    return long_numeric(feeds).groupBy("feed", "column_name", "snapshot_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(v.isNull(), 1)).alias("nulls"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("stddev"),
        F.min(v).alias("min_value"),
        F.max(v).alias("max_value"),
    )


def approx_feature_deciles(feeds: dict[str, DataFrame], accuracy: int = 10000) -> DataFrame:
    """Approximate decile cut points of every numeric feature per month."""
    cuts = long_numeric(feeds).groupBy("feed", "column_name", "snapshot_date").agg(
        F.percentile_approx("value", [i / 10 for i in range(1, 10)], accuracy).alias("_cuts")
    )
    return cuts.select(
        "feed", "column_name", "snapshot_date", F.explode(F.sequence(F.lit(1), F.lit(9))).alias("decile"), "_cuts"
    ).select("feed", "column_name", "snapshot_date", "decile", F.element_at("_cuts", F.col("decile")).alias("cut"))


def occupation_history(attributes: DataFrame) -> DataFrame:
    """Periods during which each customer's occupation stayed the same (NULL equals NULL).

    Windows partition by customer, so each holds one customer's months; the grouping that
    follows reuses that partitioning.
    """
    by_cust = Window.partitionBy("Customer_ID").orderBy("snapshot_date")
    s = attributes.where(F.col("Customer_ID").isNotNull()).select("Customer_ID", "snapshot_date", "Occupation")
    prev = F.lag(F.struct("Occupation")).over(by_cust)
    s = s.withColumn(
        "_new", F.when(prev.isNull() | ~prev.getField("Occupation").eqNullSafe(F.col("Occupation")), 1).otherwise(0)
    )
    s = s.withColumn("_run", F.sum("_new").over(by_cust.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    runs = s.groupBy("Customer_ID", "_run").agg(
        F.min("snapshot_date").alias("valid_from"),
        F.min_by("Occupation", "snapshot_date").alias("Occupation"),
    )
    by_start = Window.partitionBy("Customer_ID").orderBy("valid_from")
    return runs.select(
        "Customer_ID",
        "valid_from",
        F.lead("valid_from").over(by_start).alias("valid_to"),
        "Occupation",
    ).withColumn("is_current", F.col("valid_to").isNull())
