"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.stored import stored


def _to_smallest(links: DataFrame) -> DataFrame:
    """Each ``b`` with the smallest ``a`` it is linked to, for links a < b, and that smallest for each such ``a``."""
    least = stored(links.groupBy("b").agg(F.min("a").alias("m")))
    moved = links.join(least, "b").filter("a > m").select(F.col("m").alias("a"), F.col("a").alias("b"))
    return least.select(F.col("m").alias("a"), "b").union(moved).distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named by its smallest node.

    Alternates two steps until nothing changes: link all larger neighbours of
    a node to the smallest one, then all smaller ones. The number of rounds
    grows with the logarithm of the longest path. Links to the node itself
    and repeated links are allowed.
    """
    links = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).filter("a < b").distinct()
    links = stored(links)
    before = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = stored(both.groupBy("b").agg(F.least(F.min("a"), F.col("b")).alias("m")))
        # Larger neighbours go to the smallest node around, then smaller ones do.
        larger = links.select(F.col("a").alias("n"), F.col("b").alias("v")).join(
            least.select(F.col("b").alias("n"), "m"), "n"
        )
        links = stored(larger.select(F.col("m").alias("a"), F.col("v").alias("b")).distinct())
        links = stored(_to_smallest(links))
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            break
        before = now
    nodes = links.select(F.col("b").alias("node"), F.col("a").alias("component"))
    roots = links.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
    return nodes.union(roots)
