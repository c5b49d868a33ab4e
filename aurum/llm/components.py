"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aurum.llm.staging import stage


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links(a, b)`` but the roots; a root is the least node of its component.

    Each round hangs the greater neighbours of a node, then its smaller ones,
    on the least node next to it, until all components are stars.  The number
    of rounds grows with the logarithm of the longest chain.  Links are only
    grouped and joined, never collected.
    """
    edges = stage(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).filter("node <> root").distinct())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("least")).withColumn("least", F.least("node", "least"))
        large = both.join(least, "node").filter("root > node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        large = stage(large.distinct())
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least, "node").filter("root <> least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        edges = stage(small.unionByName(least.withColumnRenamed("least", "root")).distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(20,0)"))).first()
        if now == before:
            return edges
        before = now
