"""Connected components of a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystream.session import checkpoint_root

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, with its lineage cut.

    What was shuffled for it is removed from the executors' disks at once.  Otherwise
    it would stay until the driver happens to collect its garbage, and jobs of many steps fill the disks.
    """
    conf = df.sparkSession.conf
    checkpoint_root(df.sparkSession)
    before = conf.get(SHUFFLE_CLEANUP, "false")
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        return df.select("*").checkpoint(eager=True)  # a new plan, which takes up the setting
    finally:
        conf.set(SHUFFLE_CLEANUP, before)


def components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``; a component is named by its smallest node.

    Alternates two steps until no edge changes: every node hooks its larger
    neighbours to its smallest neighbour, then every node hooks all smaller
    neighbours to the smallest one.  Chains halve in length, so the number of
    rounds grows with the logarithm of the longest chain.  Edges stay
    distributed; only a row count and a checksum reach the driver.
    """
    edges = saved(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        hooked = large.join(lowest, "a")
        small = hooked.select(F.col("b").alias("a"), F.col("m").alias("b")).union(hooked.select("a", F.col("m").alias("b")))
        edges = saved(small.where("a <> b").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
