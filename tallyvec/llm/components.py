"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def roots(parents: DataFrame) -> DataFrame:
    """Follows parents up to the nodes that are their own, halving the way at each step."""
    while True:
        above = parents.select(F.col("node").alias("parent"), F.col("parent").alias("root"))
        jumped = parents.join(above, "parent").select("node", F.col("root").alias("parent"),
                                                      (F.col("root") != F.col("parent")).alias("moved")).checkpoint()
        if not jumped.where("moved").take(1):
            return jumped.select("node", "parent")
        parents = jumped.select("node", "parent")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in ``links`` (a, b); the component is its smallest node.

    Each node points to its smallest neighbour, the trees that this makes are drawn
    together into their roots, and the links between roots form the next, much smaller graph.
    Nothing is gathered by node, so a node may have any number of links. Links from a
    node to itself give a component of one; an empty table gives no rows.
    """
    links = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    found = None
    while links.take(1):
        parents = roots(links.groupBy("a").agg(F.least("a", F.min("b")).alias("parent")).withColumnRenamed("a", "node"))
        if found is None:
            found = parents
        else:
            up = parents.select(F.col("node").alias("parent"), F.col("parent").alias("root"))
            found = found.join(up, "parent", "left").select("node", F.coalesce("root", "parent").alias("parent")).checkpoint()
        ends = (parents.select(F.col("node").alias(x), F.col("parent").alias(f"{x}_root")) for x in "ab")
        links = (links.join(next(ends), "a").join(next(ends), "b").where("a_root != b_root")
                 .select(F.col("a_root").alias("a"), F.col("b_root").alias("b")).distinct().checkpoint())
    if found is None:
        found = links.select(F.col("a").alias("node"), F.col("b").alias("parent"))
    return found.withColumnRenamed("parent", "component")
