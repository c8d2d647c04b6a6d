"""Connected components of a graph that is held in Spark tables only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagrun.session import stage_table


def components(links: DataFrame) -> DataFrame:
    """(node, component) for each node of links (a, b); the component is its smallest node.

    Each step merges every node into its smallest neighbour, so that stars fold at
    once and chains at least halve.  The smallest node of a component is never merged.
    """
    edges = stage_table(links.where("a <> b").select("a", "b")
                        .union(links.where("a <> b").select("b", "a")).distinct(), "edges")
    merged = None
    while not edges.isEmpty():
        parents = stage_table(edges.groupBy("a").agg(F.least("a", F.min("b")).alias("parent")), "parents")
        if merged is None:
            merged = parents.select(F.col("a").alias("node"), F.col("parent").alias("component"))
        else:
            up = parents.select(F.col("a").alias("component"), "parent")
            merged = stage_table(merged.join(up, "component", "left").select(
                "node", F.coalesce("parent", "component").alias("component")), "merged")
        left = parents.select("a", F.col("parent").alias("pa"))
        right = parents.select(F.col("a").alias("b"), F.col("parent").alias("pb"))
        edges = stage_table(edges.join(left, "a").join(right, "b").where("pa <> pb")
                            .select(F.col("pa").alias("a"), F.col("pb").alias("b")).distinct(), "edges")
    if merged is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return merged
