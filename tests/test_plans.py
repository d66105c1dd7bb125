"""Physical plans: pruning, no Python in the hot path, bounded windows."""

from pyspark.sql import functions as F

from creditmart.plans import builds, layers, reports
from creditmart.sources.tables import scan_snapshot


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_partition_pruning_on_snapshot_reads(spark, small):
    labels = builds.label_store(spark, small)
    path = labels.inputFiles()[0].rsplit("/snapshot_date=", 1)[0]
    one = scan_snapshot(spark, path, "2023-07-01")
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(snapshot_date" in plan
    assert one.count() == labels.where(F.col("snapshot_date") == "2023-07-01").count()


def test_no_python_udfs_in_main_queries(spark, small):
    for df in (layers.feature_store(spark, small), reports.portfolio_monthly_summary(spark, small)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_filters_reach_the_scan(spark, small):
    plan = _plan(layers.label_store(spark, small))
    assert "PushedFilters: [IsNotNull(installment_num), EqualTo(installment_num,6)]" in plan


def test_top_k_limits_inside_tasks(spark, small):
    df = reports.top_exposures(spark, small)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_no_cartesian_products(spark, small):
    from creditmart.plans import quality_reports
    for df in (quality_reports.ledger_quality_report(spark, small), quality_reports.feed_quality_report(spark, small)):
        assert "CartesianProduct" not in _plan(df) and "BroadcastNestedLoopJoin" not in _plan(df)
