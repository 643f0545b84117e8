"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.staging import staged


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Map every linked node to the smallest node it can reach.

    Returns ``(node, component)`` for each node of a link between two different
    nodes. Links with a null end, links of a node to itself and repeated links
    change nothing; an empty table gives an empty table.

    Each round hangs every node's larger neighbours under its smallest one, then
    every node's smaller neighbours likewise, which needs about log(n) rounds
    (the alternating star contraction). Links are staged after each round; only
    a count and a checksum reach the driver, to see whether a round changed them.
    """
    edges = staged(links.select(F.greatest(left, right).alias("high"), F.least(left, right).alias("low"))
                   .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col(left) != F.col(right)))
                   .distinct(), "links")
    before = None
    while True:
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if seen[0] == 0 or seen == before:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
        before = seen
        edges = staged(_hang_smaller(_hang_larger(edges)), "links")


def _hang_larger(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("smallest"))
    return (both.where("other > node").join(least, "node")
            .select(F.col("other").alias("high"), F.least("node", "smallest").alias("low"))
            .distinct())


def _hang_smaller(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    moved = (edges.join(least, "high").where("low > smallest")
             .select(F.col("low").alias("high"), F.col("smallest").alias("low")))
    return moved.union(least.select("high", "smallest")).distinct()
