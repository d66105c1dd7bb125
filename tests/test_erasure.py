"""Erased customers leave a mart as if it had been built without them."""

from collections import Counter

from pyspark.sql import functions as F

from creditmart.plans import erasure
from creditmart.plans.builds import sources
from creditmart.sources.workspace import run_folder


def _tables(spark, root):
    return {name: Counter(map(tuple, spark.read.parquet(f"{root}/{name}").collect())) for name in erasure.TABLES}


def test_erasure_equals_a_mart_without_the_customers(spark, odd):
    feeds = sources(spark, odd)
    labelled = feeds["ledger"].where("installment_num = 6 and Customer_ID is not null").select("Customer_ID").distinct()
    first, second = (r[0] for r in labelled.orderBy("Customer_ID").limit(2).collect())
    # Made up for the test: one row of each loan lacks the customer, and one has the ID in another spelling.
    own, at = F.col("Customer_ID"), F.col("installment_num")
    spelled = F.when(at == 3, None).when((at == 4) & (own == first), F.concat(F.lit(" "), F.lower(own))).otherwise(own)
    feeds["ledger"] = feeds["ledger"].withColumn("Customer_ID", spelled)
    root, without = run_folder(spark, "test"), run_folder(spark, "test")
    erasure.build_mart(spark, feeds, root)
    for customer in (first, second.lower(), first):
        erasure.erase_customers(spark, root, feeds["ledger"], [customer])
    erasure.check_erased(spark, root, [first, second])

    loans = [r[0] for r in erasure.loans_of(feeds["ledger"], [first, second]).collect()]
    left = {"ledger": feeds["ledger"].where(~F.col("loan_id").isin(loans))}
    for feed in ("clickstream", "attributes", "financials"):
        name = "CustomerId" if feed == "financials" else "Customer_ID"
        left[feed] = feeds[feed].where(~erasure.belongs_to(name, [first, second]))
    erasure.build_mart(spark, left, without)
    assert loans and _tables(spark, root) == _tables(spark, without)

