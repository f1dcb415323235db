"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from eventflow.llm.storage import saved


def _lowest_neighbour(links: DataFrame, node: str, other: str) -> DataFrame:
    lowest = links.groupBy(node).agg(F.min(other).alias("low"))
    return links.join(lowest, node)


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (columns ``a``, ``b`` of one orderable type) with its component's smallest node.

    Alternates two steps until nothing changes: each node hands its larger neighbours to its smallest one, then its
    smaller neighbours. The number of steps grows with the logarithm of the longest path, and no task ever holds a
    component: neighbours are only joined and aggregated. Returns ``node`` and ``root``; links with a null end and links
    of a node to itself are ignored.
    """
    links = saved(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        new = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if new == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select("b", "b").distinct())
        state = new
        both = links.union(links.select("b", "a"))
        large = _lowest_neighbour(both, "a", "b").where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
        small = _lowest_neighbour(large.distinct(), "a", "b")
        links = saved(small.select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("x"))
                      .select("x.*").where("a != b").distinct(), "links")
