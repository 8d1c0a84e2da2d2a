"""Connected components of a links table, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.stored import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b), with its component's least node.

    Each round hangs the larger neighbours of every node on its least neighbour, then does
    so again among the links that leaves, until each component is one star around its least
    node. The number of rounds grows with the logarithm of the component size. Minima are
    aggregated before the shuffle and the joins may split, so a node with very many links
    does not fill a task. A link from a node to itself keeps it in the result.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = stored(edges.distinct())
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        hung = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = hung.groupBy("a").agg(F.min("b").alias("low"))
        edges = stored(
            hung.join(low, "a")
            .select(F.when(F.col("b") > F.col("low"), F.col("b")).otherwise(F.col("a")).alias("a"), F.col("low").alias("b"))
            .distinct()
        )
        # Stars: no node hangs on two others, or on one that itself hangs on another.
        centers = edges.select(F.col("b").alias("a")).distinct()
        tangled = edges.groupBy("a").count().where("count > 1").select("a").unionByName(edges.join(centers, "a").select("a"))
        if tangled.isEmpty():
            break
    alone = links.where("a = b").select(F.col("a").alias("node"), F.col("a").alias("component"))
    stars = edges.select(F.explode(F.array("a", "b")).alias("node"), F.col("b").alias("component"))
    return stars.unionByName(alone).groupBy("node").agg(F.min("component").alias("component"))
