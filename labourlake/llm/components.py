"""Connected components of a link table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labourlake.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root``: the smallest node that each node of ``links`` (``a, b``) can reach.

    Each round points larger neighbours, then smaller ones, at the smallest
    neighbour, until every component is a star. Rounds are written to the
    shared folder. Nodes without a link to another node are not returned.
    """
    edges = stored(oriented(links), "links")
    seen = None
    while True:
        edges = stored(small_star(large_star(edges)), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select("b", "b").distinct()
            )
        seen = state


def oriented(links: DataFrame) -> DataFrame:
    """Distinct links with the larger node as ``a``."""
    return links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def large_star(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to its smallest neighbour or itself."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return oriented(both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")))


def small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return oriented(moved.union(least))
