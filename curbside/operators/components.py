"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.sinks.storage import StagedSteps


def smallest_links(links: DataFrame) -> DataFrame:
    """node (as a one-field struct) and least, its smallest smaller neighbour.

    The struct is a join key of its own: the join then shuffles this side anew, and Spark can split the
    partitions of nodes with very many links.
    """
    return links.groupBy("a").agg(F.min("b").alias("least")).select(F.struct("a").alias("node"), "least")


def connected_components(edges: DataFrame) -> DataFrame:
    """node and component (its smallest node) for every node on `edges` (columns a and b, not NULL, of one
    type that has an order, structs included).

    Every round ties the larger neighbours of each node to its smallest neighbour, then the smaller ones,
    until each component is a star around its smallest node. The number of links never grows, and rounds
    grow with the logarithm of the longest path. Links live in the shared folder.
    """
    rounds = StagedSteps("links")
    links = rounds.write(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        both = links.select("a", F.lit(1).alias("up")).unionByName(links.select(F.col("b").alias("a"), F.lit(0).alias("up")))
        # Done when every node has one link, or only links to it.
        if both.groupBy("a").agg(F.sum("up").alias("ups"), F.min("up").alias("least")).where("ups > 1 OR (ups > 0 AND least = 0)").isEmpty():
            break
        larger = links.join(smallest_links(links), F.struct("b") == F.col("node"), "left")
        larger = larger.select("a", F.coalesce("least", "b").alias("b")).distinct()
        smaller = larger.join(smallest_links(larger), F.struct("a") == F.col("node"))
        ends = smaller.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        links = rounds.write(ends.where("a <> b").distinct())
    roots = links.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
