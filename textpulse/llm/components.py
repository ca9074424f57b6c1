"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textpulse.llm.ordering import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` of every node in a link: the smallest node of its component.

    ``links`` has the columns ``a`` and ``b``. Nodes are ranked by a hash. In each round every
    node joins its neighbour of the lowest rank, if that is below its own, and links move along
    until none is left between two nodes. As ranks are random, a good part of the nodes
    vanishes in every round, in long chains too.
    """

    def ranked(node: str) -> Column:
        return F.struct(F.xxhash64(node).alias("rank"), F.col(node).alias("node"))

    links = cut_lineage(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    labels = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("root", F.col("node"))
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min(ranked("b")).alias("lowest")).where(F.col("lowest") < ranked("a"))
        joins = cut_lineage(lowest.select(F.col("a").alias("from"), F.col("lowest.node").alias("to")))
        labels = cut_lineage(
            labels.join(joins, labels["root"] == joins["from"], "left").select(
                "node", F.coalesce("to", "root").alias("root")
            )
        )
        ends = links
        for end in ("a", "b"):
            ends = ends.join(joins, ends[end] == joins["from"], "left").withColumn(end, F.coalesce("to", end)).drop("from", "to")
        links = cut_lineage(
            ends.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
        )
    smallest = labels.groupBy("root").agg(F.min("node").alias("smallest"))
    return labels.join(smallest, "root").select("node", F.col("smallest").alias("root"))
