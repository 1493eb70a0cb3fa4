"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsieve.llm.stored import store


def _point_to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link neighbours of each node to the smallest node near it: the larger ones, or the smaller ones and itself."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = both.filter("b > a" if larger_only else "b < a")
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    moved = near.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    if not larger_only:
        moved = moved.unionByName(smallest.select("a", F.col("m").alias("b")))
    return moved.filter("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """One row (node, component) per linked node; component is its smallest connected node.

    links has columns a and b; both orders, repeats and links to oneself are
    fine, nulls are not. Alternates between linking the larger neighbours and
    the smaller neighbours of each node to the smallest one near it, until
    every node points straight at its component. The number of passes grows
    with the logarithm of the longest chain. Each pass is written to the shared
    folder, so the plan stays short and lost executors cost one pass at most.
    """
    links = store(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct(), "links"
    )
    while True:
        # Done when no node points at two others and no target points further.
        nodes = links.groupBy("a").agg(F.count("*").alias("n"))
        if nodes.filter("n > 1").isEmpty() and links.join(nodes.select(F.col("a").alias("b")), "b", "left_semi").isEmpty():
            break
        links = store(_point_to_smallest(_point_to_smallest(links, True), False), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
