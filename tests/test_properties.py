"""Laws the outputs must obey, checked on the odd tables."""

from collections import Counter

from pyspark.sql import functions as F

from creditmart.operators import labels as lab
from creditmart.operators import portfolio as pf
from creditmart.operators.dedup import dedup_by_key
from creditmart.plans import feature_reports, layers, quality_reports, reports


def test_silver_keys_unique_and_partitioning_does_not_matter(spark, odd):
    for feed in layers.FEEDS:
        silver = layers.silver_feed(spark, odd, feed)
        assert silver.groupBy("Customer_ID", "snapshot_date").count().where("count > 1").count() == 0
    cleaned = layers.clean_feed(spark, odd, "attributes")
    one = Counter(tuple(r) for r in dedup_by_key(cleaned.repartition(1)).collect())
    many = Counter(tuple(r) for r in dedup_by_key(cleaned.repartition(13, "Name")).collect())
    assert one == many


def test_raising_threshold_never_adds_bad_loans(spark, odd):
    silver = layers.silver_loans(spark, odd)
    bad = [lab.label_store(silver, dpd=t).agg(F.sum("label")).first()[0] for t in (30, 60, 90)]
    assert bad[0] >= bad[1] >= bad[2]


def test_feature_store_has_one_row_per_label_key(spark, odd):
    labels = layers.label_store(spark, odd)
    store = layers.feature_store(spark, odd)
    assert store.count() == labels.select("Customer_ID", "snapshot_date").distinct().count()


def test_feed_quality_law(spark, odd):
    rows = {(r.feed, r.check): r.rows for r in quality_reports.feed_quality_report(spark, odd).collect()}
    for feed in ("clickstream", "attributes", "financials"):
        assert rows[(feed, "total")] >= rows[(feed, "bad_snapshot_date")] + rows[(feed, "repeated_key")] + rows[(feed, "silver_rows")]


def test_lifetime_plus_gaps_spans_first_to_last(spark, odd):
    status = layers.loan_month_status(spark, odd)
    life = pf.loan_lifetime_summary(status)
    gaps = pf.ledger_month_gaps(status).groupBy("loan_id").count()
    joined = life.join(gaps, "loan_id", "left").select(
        (F.col("months_observed") + F.coalesce("count", F.lit(0))).alias("seen"),
        (F.months_between("last_snapshot", "first_snapshot") + 1).cast("int").alias("span"),
    )
    assert joined.where("seen != span").count() == 0


def test_roll_rate_shares_sum_to_one(spark, odd):
    roll = reports.roll_rate_matrix(spark, odd)
    sums = roll.groupBy("snapshot_date", "from_bucket").agg(F.sum("share").alias("s"))
    assert sums.where(F.abs(F.col("s") - 1) > 1e-9).count() == 0


def test_ever_bad_never_below_label_store(spark, odd):
    ever = reports.ever_bad_label(spark, odd)
    labels = layers.label_store(spark, odd).groupBy("loan_id", "snapshot_date").agg(F.max("label").alias("l"))
    joined = ever.join(labels, ["loan_id", "snapshot_date"])
    assert joined.where(F.col("label") < F.col("l")).count() == 0


def test_asof_join_equals_feature_store_where_month_present(spark, odd):
    asof = feature_reports.asof_feature_join(spark, odd)
    store = layers.feature_store(spark, odd)
    a = asof.where(F.col("clickstream_date") == F.col("snapshot_date")).select("Customer_ID", "snapshot_date", "fe_1", "click_sum")
    s = store.select("Customer_ID", "snapshot_date", "fe_1", "click_sum")
    assert a.exceptAll(s).count() == 0


def test_approx_distinct_within_five_percent(spark, odd):
    approx = reports.approx_distinct_customers(spark, odd)
    exact = layers.loan_month_status(spark, odd).groupBy("snapshot_date").agg(F.count_distinct("Customer_ID").alias("n"))
    joined = approx.join(exact, "snapshot_date")
    assert joined.where(F.abs(F.col("customers_estimate") - F.col("n")) > 0.05 * F.col("n")).count() == 0


def test_quality_report_lists_every_check(spark, odd):
    checks = {r.check for r in quality_reports.ledger_quality_report(spark, odd).collect()}
    assert len(checks) == 12


def test_quarantine_plus_passing_equals_input(spark, odd):
    from creditmart.operators.quality import quarantine_reasons
    from creditmart.sources.tables import LEDGER, read_source
    ledger = read_source(spark, odd, LEDGER)
    tagged = quarantine_reasons(ledger)
    assert tagged.count() == ledger.count()
    passing = tagged.where("reason IS NULL").drop("reason")
    assert passing.count() == passing.distinct().count()
