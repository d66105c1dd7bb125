"""Connected components of links between hashed nodes, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditmart.sources.workspace import run_folder


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node, as (``node``, ``component``).

    ``links`` has columns ``a`` and ``b`` of one sortable type, in any direction and order,
    repeats and self-links included. Each round ties every node to the smallest one next to
    it, first from above and then from below, until nothing moves. Rounds are saved in the shared
    run folder, so a lost executor costs one round. Hubs are joined, never gathered.
    """
    spark = links.sparkSession
    folder = run_folder(spark, "components")
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    before = None
    for turn in range(100):
        path = f"{folder}/{turn}"
        (links if turn == 0 else _small_star(_large_star(links))).write.parquet(path)
        links = spark.read.parquet(path)
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
    raise RuntimeError("components did not settle")


def _large_star(links: DataFrame) -> DataFrame:
    """Tie the larger neighbours of each node to the smallest node next to it or itself."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Tie the smaller neighbours of each node, and itself, to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    tied = links.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return tied.union(least.select("a", F.col("m").alias("b"))).where("a > b").distinct()
