"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilewatch.llm.tables import save


def _nearest(links: DataFrame) -> DataFrame:
    """``links`` with ``least``: the smallest of ``a`` and all its partners."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    return links.join(least.withColumn("least", F.least("a", "least")), "a")


def _settled(links: DataFrame) -> bool:
    """Whether every node has one smaller partner or none, and that one has none."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        links.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``); a component is named by its smallest node.

    Alternates large-star and small-star steps: nodes hand their partners to
    the smallest node they know, until every node points at its component's
    smallest.  Each step shuffles the links; none of them reaches the driver.
    The number of steps grows with the logarithm of the longest path.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    links = save(links, "links")
    while not _settled(links):
        large = _nearest(links.union(links.select("b", "a"))).where("b > a")
        large = large.select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b").distinct()
        small = _nearest(large)
        small = small.select(F.col("b").alias("a"), F.col("least").alias("b")).union(small.select("a", "least"))
        links = save(small.where("a != b").distinct(), "links")
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
