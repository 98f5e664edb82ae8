"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestage.llm.tables import settle


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (a, b) with the smallest node it is linked to.

    Returns (node, root) for every linked node but the roots themselves.  Each round hangs
    the larger neighbours, then the smaller ones, of every node on its smallest
    neighbour, which shortens long chains by a factor each time.  The smallest
    neighbour is found by partial aggregation and joined back, so a node linked to
    much of the graph stays spread over many tasks.
    """
    edges = settle(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a > b").distinct(), "links")
    if edges.isEmpty():
        return edges.selectExpr("a as node", "b as root")
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .union(edges.join(least, "a").where("least = b").select("a", "b")))
        large = settle(large.where("a > b").distinct(), "links")
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = (large.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .union(least))
        small = settle(small.distinct(), "links")
        if small.exceptAll(edges).isEmpty() and edges.exceptAll(small).isEmpty():
            return small.selectExpr("a as node", "b as root")
        edges = small
