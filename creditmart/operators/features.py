"""Feature feeds: silver cleaning, and the gold feature stores built from them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditmart.functions.text import clean_number, clean_text, parse_numeric_text
from creditmart.operators.dedup import dedup_by_key, pick_first
from creditmart.operators.labels import one_label_per_key
from creditmart.operators.ledger import normalize_snapshot
from creditmart.operators.schema import (
    KEYS,
    NumericRule,
    derive_click_features,
    derive_income_per_click,
    standardize_keys,
    string_columns,
)

#: Most frequent keys whose rows are split, and the tasks that share the rows of each.
HEAVY_KEYS, SPREAD = 1000, 32


def clean_feed(df: DataFrame, rule: NumericRule, keep: Sequence[str] = ()) -> DataFrame:
    """Clean every text column and read the rule's columns as numbers.

    The customer ID is cleaned like any other text; columns named in ``keep`` pass through
    untouched. Rows are not de-duplicated here. Each column comes from its own source column
    alone, so whoever needs only the keys cleans only the keys.
    """
    df = standardize_keys(normalize_snapshot(df))
    texts, numbers = set(string_columns(df)), set(rule.columns(df.columns))

    def cleaned(c: str) -> Column:
        if c in keep:
            return F.col(c)
        if c in numbers:
            return clean_number(c) if c in texts else parse_numeric_text(c)
        return clean_text(c) if c in texts else F.col(c)

    return df.select(*[cleaned(c).alias(c) for c in df.columns])


def silver_feed(df: DataFrame, rule: NumericRule) -> DataFrame:
    """Cleaned feed with one row per (Customer_ID, snapshot_date); NULL IDs group per date."""
    return dedup_by_key(clean_feed(df, rule), KEYS)


def check_no_shared_columns(frames: dict[str, DataFrame], keys: Sequence[str] = KEYS) -> None:
    """Fail clearly when two inputs of a join share a non-key column name."""
    seen: dict[str, str] = {}
    for name, frame in frames.items():
        for c in frame.columns:
            if c in keys:
                continue
            if c in seen:
                raise ValueError(
                    f"column {c!r} appears in both {seen[c]} and {name}; rename one before joining"
                )
            seen[c] = name


def join_feeds(
    left: DataFrame,
    clickstream: DataFrame,
    attributes: DataFrame,
    financials: DataFrame,
    left_keys: Sequence[str] = KEYS,
) -> DataFrame:
    """Left-join the three feeds to ``left`` on (Customer_ID, month); derive click features.

    ``left_keys`` names the customer and month columns of ``left``. Labels without features
    keep their row with NULL features; feed rows without a label vanish; NULL keys never
    match. Join strategy is left to the optimizer: sort-merge on the shared key, or a
    broadcast when adaptive execution sees a side small enough at run time.
    """
    cust, month = left_keys
    click = derive_click_features(clickstream)
    check_no_shared_columns(
        {"labels": left, "clickstream": click, "attributes": attributes, "financials": financials},
        keys=list(KEYS) + [cust, month],
    )
    out = left
    for feed in (click, attributes, financials):
        renamed = feed.withColumnsRenamed({"Customer_ID": cust, "snapshot_date": month})
        out = out.join(renamed, [cust, month], "left")
    return derive_income_per_click(out)


def feature_store(
    labels: DataFrame, clickstream: DataFrame, attributes: DataFrame, financials: DataFrame
) -> DataFrame:
    """One training row per labelled (Customer_ID, snapshot_date) with same-month features.

    The label is taken per key first (a bad label wins), which is the same as joining and
    then de-duplicating because silver feeds hold one row per key. Features come from the
    label month, so they can carry information about the outcome.
    """
    keyed = one_label_per_key(labels)
    out = join_feeds(keyed, clickstream, attributes, financials)
    head = ["Customer_ID", "snapshot_date", "label", "label_def"]
    return out.select(*head, *[c for c in out.columns if c not in head])


def application_feature_store(
    labels: DataFrame,
    loan_starts: DataFrame,
    clickstream: DataFrame,
    attributes: DataFrame,
    financials: DataFrame,
) -> DataFrame:
    """One row per labelled loan and month, with features from the loan's start month.

    ``loan_starts`` holds one ``loan_start_date`` per loan. Using the application month
    keeps the outcome out of the features. Feeds are joined once for each customer and month;
    loans then take the joined features, those of the busiest customers over several tasks.
    """
    per_loan = pick_first(
        labels,
        ["loan_id", "snapshot_date"],
        [("label", False, True), ("label_def", True, True), ("Customer_ID", True, True)],
    )
    with_app = per_loan.join(loan_starts, "loan_id", "left").select(
        "loan_id",
        "Customer_ID",
        "snapshot_date",
        "label",
        "label_def",
        F.trunc("loan_start_date", "month").alias("app_month"),
    )
    keys = ["Customer_ID", "app_month"]
    features = join_feeds(with_app.select(*keys).distinct(), clickstream, attributes, financials, left_keys=keys)
    check_no_shared_columns({"labels": with_app, "features": features}, keys=keys)
    return join_spread(with_app, features, keys, "loan_id")


def join_spread(rows: DataFrame, lookup: DataFrame, keys: Sequence[str], spread_by: str) -> DataFrame:
    """Left-join ``rows`` to the one row that ``lookup`` has for each key; NULL keys never match.

    Rows of the ``HEAVY_KEYS`` most frequent keys are dealt out over ``SPREAD`` tasks by a hash of
    ``spread_by``, and their lookup row is repeated for each. No other key can hold more than
    one in ``HEAVY_KEYS`` of all rows.
    """
    heavy = rows.groupBy(*keys).count().orderBy(F.desc("count"), *keys).limit(HEAVY_KEYS)
    heavy = F.broadcast(heavy.select(*[F.col(k).alias(f"_{k}") for k in keys], F.lit(True).alias("_heavy")))

    def marked(df: DataFrame) -> DataFrame:
        same = [df[k].eqNullSafe(heavy[f"_{k}"]) for k in keys]
        return df.join(heavy, same, "left").drop(*[f"_{k}" for k in keys])

    part = F.when(F.col("_heavy"), F.pmod(F.xxhash64(spread_by), F.lit(SPREAD)).cast("int")).otherwise(0)
    parts = F.when(F.col("_heavy"), F.sequence(F.lit(0), F.lit(SPREAD - 1))).otherwise(F.array(F.lit(0)))
    left = marked(rows).withColumn("_part", part).drop("_heavy")
    right = marked(lookup).withColumn("_part", F.explode(parts)).drop("_heavy")
    return left.join(right, [*keys, "_part"], "left").select(
        *rows.columns, *[c for c in lookup.columns if c not in keys]
    )


def asof_feature_store(
    labels: DataFrame, clickstream: DataFrame, attributes: DataFrame, financials: DataFrame
) -> DataFrame:
    """Feature-store rows where each feed gives its latest row at or before the label month.

    Label keys and the rows of all three feeds are unioned and ordered by date inside each
    customer; one window pass carries each feed's latest row forward to the label rows. That
    is a single shuffle by customer, holds at most a customer's months in a partition key,
    and never pairs every label month with every feed month.
    """
    keyed = one_label_per_key(labels)
    click = derive_click_features(clickstream)
    feeds = {"clickstream": click, "attributes": attributes, "financials": financials}
    check_no_shared_columns({"labels": keyed, **feeds})
    value_cols = {n: [c for c in f.columns if c not in KEYS] for n, f in feeds.items()}

    def payload(name: str, present: bool):
        fields = [F.col(c) for c in value_cols[name]] + [F.col("snapshot_date").alias("_date")]
        if present:
            return F.struct(*fields).alias(f"_{name}")
        f = feeds[name]
        return F.lit(None).cast(f.select(F.struct(*fields)).schema[0].dataType).alias(f"_{name}")

    parts = [
        keyed.select(
            "Customer_ID", "snapshot_date", F.lit(1).alias("_is_label"), "label", "label_def",
            *[payload(n, False) for n in feeds],
        )
    ]
    for name, f in feeds.items():
        parts.append(
            f.where(F.col("Customer_ID").isNotNull()).select(
                "Customer_ID", "snapshot_date", F.lit(0).alias("_is_label"),
                F.lit(None).cast("int").alias("label"), F.lit(None).cast("string").alias("label_def"),
                *[payload(n, n == name) for n in feeds],
            )
        )
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    w = (
        Window.partitionBy("Customer_ID")
        .orderBy("snapshot_date", "_is_label")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    carried = u.select(
        "Customer_ID", "snapshot_date", "_is_label", "label", "label_def",
        *[F.last(f"_{n}", ignorenulls=True).over(w).alias(f"_{n}") for n in feeds],
    ).where(F.col("_is_label") == 1)
    # NULL customer IDs never match a feed row.
    nothing = F.col("Customer_ID").isNull()
    cols = ["Customer_ID", "snapshot_date", "label", "label_def"]
    for n in feeds:
        for c in value_cols[n]:
            cols.append(F.when(~nothing, F.col(f"_{n}.{c}")).alias(c))
    out = carried.select(
        *cols,
        *[F.when(~nothing, F.col(f"_{n}._date")).alias(f"{n}_date") for n in feeds],
    )
    out = derive_income_per_click(out)
    dates = [f"{n}_date" for n in feeds]
    return out.select(*[c for c in out.columns if c not in dates], *dates)


def customer_month_features(
    clickstream: DataFrame, attributes: DataFrame, financials: DataFrame
) -> DataFrame:
    """One unlabelled row per (Customer_ID, month) present in any feed (NULL IDs excluded).

    The three feeds are unioned and grouped once by key -- one shuffle with map-side
    combine, instead of two full outer joins. Each feed holds one row per key, so each
    key's group has at most one row per feed.
    """
    click = derive_click_features(clickstream)
    feeds = {"clickstream": click, "attributes": attributes, "financials": financials}
    check_no_shared_columns(feeds)
    value_cols = {n: [c for c in f.columns if c not in KEYS] for n, f in feeds.items()}
    struct_types = {
        n: f.select(F.struct(*value_cols[n])).schema[0].dataType for n, f in feeds.items()
    }
    parts = []
    for name, f in feeds.items():
        parts.append(
            f.where(F.col("Customer_ID").isNotNull()).select(
                "Customer_ID", "snapshot_date",
                *[
                    (F.struct(*value_cols[n]) if n == name else F.lit(None).cast(struct_types[n])).alias(f"_{n}")
                    for n in feeds
                ],
            )
        )
    u = parts[0].unionByName(parts[1]).unionByName(parts[2])
    grouped = u.groupBy(*KEYS).agg(*[F.max(f"_{n}").alias(f"_{n}") for n in feeds])
    cols = [F.col("Customer_ID"), F.col("snapshot_date")]
    for n in feeds:
        cols += [F.col(f"_{n}.{c}").alias(c) for c in value_cols[n]]
    flags = [F.col(f"_{n}").isNotNull().alias(f"has_{n}") for n in feeds]
    out = derive_income_per_click(grouped.select(*cols, *flags))
    flag_names = [f"has_{n}" for n in feeds]
    return out.select(*[c for c in out.columns if c not in flag_names], *flag_names)
