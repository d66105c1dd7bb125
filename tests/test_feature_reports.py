"""Feature reports, quarantine and CSV snapshots against plain recomputations in Python."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from creditmart.operators import features as feat
from creditmart.operators import quality as q
from creditmart.plans import feature_reports, layers, quality_reports
from creditmart.plans.pipeline import ledger_csv_snapshot
from creditmart.sources.tables import LEDGER, read_csv, read_source


def _keys(frame):
    return {(r.Customer_ID, r.snapshot_date) for r in frame.select("Customer_ID", "snapshot_date").collect()}


def test_spread_join_equals_plain_join(spark):
    # Made up for the test: one customer holds most rows, and one key is NULL.
    rows = [(f"L{i}", "big" if i % 4 else f"c{i % 40}", i % 2) for i in range(400)] + [("L400", None, 1)]
    loans = spark.createDataFrame(rows, "loan_id string, customer string, month int")
    lookup = spark.createDataFrame(
        [(c, m, f"{c}{m}") for c in ("big", "c0", "c4", None) for m in (0, 1)], "customer string, month int, value string"
    )
    spread = feat.join_spread(loans, lookup, ["customer", "month"], "loan_id")
    plain = loans.join(lookup, ["customer", "month"], "left").select(*spread.columns)
    assert Counter(map(tuple, spread.collect())) == Counter(map(tuple, plain.collect()))
    assert spread.count() == len(rows)


def test_application_features_come_from_the_start_month(spark, odd):
    store = feature_reports.application_feature_store(spark, odd)
    rows = store.select("loan_id", "snapshot_date", "Customer_ID", "app_month", "fe_1", "Name", "Interest_Rate").collect()
    assert len({(r.loan_id, r.snapshot_date) for r in rows}) == len(rows)
    labels = layers.label_store(spark, odd)
    assert len(rows) == labels.select("loan_id", "snapshot_date").distinct().count()
    for feed, column in zip(layers.silver_feeds(spark, odd), ("fe_1", "Name", "Interest_Rate")):
        known = {(r[0], r[1]): r[2] for r in feed.select("Customer_ID", "snapshot_date", column).collect() if r[0]}
        assert all(r[column] == known.get((r.Customer_ID, r.app_month)) for r in rows)


def test_duplicate_keys_are_counted_per_feed(spark, odd):
    expected = set()
    for feed in layers.FEEDS:
        groups = defaultdict(list)
        for r in layers.clean_feed(spark, odd, feed).collect():
            groups[r.Customer_ID, r.snapshot_date].append(tuple(r))
        expected |= {(feed, *k, len(v), len(set(v)), len(set(v)) > 1) for k, v in groups.items() if len(v) > 1}
    found = quality_reports.duplicate_key_report(spark, odd)
    columns = ["feed", "Customer_ID", "snapshot_date", "rows", "distinct_rows", "conflicting"]
    assert {tuple(r) for r in found.select(*columns).collect()} == expected


def test_coverage_and_unmatched_keys_agree_with_the_feeds(spark, odd):
    labels = _keys(layers.label_store(spark, odd))
    feeds = [_keys(f) for f in layers.silver_feeds(spark, odd)]
    match = {k: [k[0] is not None and k in f for f in feeds] for k in labels}
    coverage = defaultdict(lambda: [0] * 5)
    for (_, month), flags in match.items():
        for i, one in enumerate([True, *flags, all(flags)]):
            coverage[month][i] += one
    columns = ["label_keys", "with_clickstream", "with_attributes", "with_financials", "with_all"]
    found = feature_reports.feature_coverage(spark, odd).collect()
    assert {r.snapshot_date: [r[c] for c in columns] for r in found} == dict(coverage)

    unmatched = feature_reports.unmatched_label_keys(spark, odd).collect()
    flags = {(r.Customer_ID, r.snapshot_date): [r.in_clickstream, r.in_attributes, r.in_financials] for r in unmatched}
    assert flags == {k: v for k, v in match.items() if k[0] is not None and not all(v)}


def test_customer_months_cover_every_feed_key_once(spark, odd):
    feeds = [{k for k in _keys(f) if k[0] is not None} for f in layers.silver_feeds(spark, odd)]
    rows = feature_reports.customer_month_features(spark, odd).collect()
    found = {(r.Customer_ID, r.snapshot_date): (r.has_clickstream, r.has_attributes, r.has_financials) for r in rows}
    assert len(found) == len(rows)
    assert found == {k: tuple(k in f for f in feeds) for k in set().union(*feeds)}


def test_bad_rate_by_credit_mix_counts_every_row(spark, odd):
    groups = defaultdict(list)
    for r in layers.feature_store(spark, odd).select("Credit_Mix", "label").collect():
        groups[r.Credit_Mix].append(r.label)
    found = {r.Credit_Mix: (r.rows, r.bads, r.bad_rate) for r in feature_reports.bad_rate_by_credit_mix(spark, odd).collect()}
    assert found == {k: (len(v), sum(v), sum(v) / len(v)) for k, v in groups.items()}


def test_quarantine_counts_are_saved_per_reason(spark, odd, tmp_path):
    tagged = q.quarantine_reasons(read_source(spark, odd, LEDGER))
    failing = quality_reports.split_quarantine(tagged, str(tmp_path))
    saved = {r.reason: r.rows for r in spark.read.parquet(f"{tmp_path}/reason_counts").collect()}
    assert saved and saved == Counter(r.reason for r in failing.select("reason").collect())


def test_csv_snapshot_keeps_empty_text_apart_from_null(spark, odd, tmp_path):
    schema = read_source(spark, odd, LEDGER).schema
    # Made up for the test: texts that CSV could confuse.
    texts = ["", None, "  padded ", '""', '"', "a,b", "two\nlines", "NULL"]
    rows = spark.createDataFrame([(f"L{i}", t) for i, t in enumerate(texts)], "loan_id string, Customer_ID string")
    others = [F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields[2:-1]]
    source = rows.select("loan_id", "Customer_ID", *others, F.lit("2023-01-01").alias("snapshot_date"))
    path = ledger_csv_snapshot(source, str(tmp_path), "2023-01-01")
    read = read_csv(spark, path, schema)
    assert {r.loan_id: r.Customer_ID for r in read.collect()} == {f"L{i}": t for i, t in enumerate(texts)}


@pytest.mark.parametrize("feed", ["clickstream", "attributes", "financials"])
def test_keys_of_a_feed_are_read_without_its_other_columns(spark, small, feed):
    keys = layers.silver_feed(spark, small, feed).where("Customer_ID is not null").select("Customer_ID", "snapshot_date")
    read = {a.name().lower() for a in _leaves(keys)}
    assert read == {{"financials": "customerid"}.get(feed, "customer_id"), "snapshot_date"}


def _leaves(df):
    """Columns that ``df`` reads from its files."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    return [a for i in range(leaves.size()) for output in [leaves.apply(i).output()] for a in map(output.apply, range(output.size()))]
