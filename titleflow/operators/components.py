"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from titleflow.sources.scratch import saved


def _to_lowest(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Link each node's neighbours, and itself, to the lowest of them. ``a`` is the larger end of an edge."""
    seen = edges.select("a", "b")
    if both_ways:
        seen = seen.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = seen.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    joined = seen.join(lowest, "a")
    if both_ways:
        out = joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        out = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).union(lowest.select("a", F.col("low").alias("b")))
    return out.where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for each node of the links (a, b); a component is named by its smallest node.

    Alternates linking larger neighbours and smaller neighbours to the lowest node in reach until nothing
    changes, which takes about as many rounds as the logarithm of the longest chain. Each round is written, so a lost
    executor costs no more than that round. No links give no rows; links from a node to itself are left out. Nodes are of any
    type that can be ordered."""
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    edges, before = saved(edges, "links"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        edges = saved(_to_lowest(_to_lowest(edges, True), False), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
