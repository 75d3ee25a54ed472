"""Connected components of large graphs, by alternating star contractions on DataFrames.

Each round hangs every node's greater neighbours, then its lesser ones, under the least node it
knows. Chains halve with each round, so a chain of a million links settles in some twenty
rounds. Edges are checkpointed every round: lineage stays short and a lost executor costs at most
one round. A node with very many neighbours is handled by map-side partial aggregation and
adaptive skew-join splitting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _hung(edges: DataFrame) -> DataFrame:
    """``(u, v, least)``: each edge with the least of ``u`` and all its neighbours."""
    least = edges.groupBy("u").agg(F.min("v").alias("least"))
    return edges.join(least.select("u", F.least("u", "least").alias("least")), "u")


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, component)`` for every node of an undirected edge; the component is its least node.

    Loops, repeated edges and edges with a null end make no difference.
    """
    e = edges.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a != b")
    e = e.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct().checkpoint()
    before = None
    while True:
        state = tuple(e.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if state == before or state[0] == 0:
            break
        before = state
        both = e.union(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _hung(both).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        small = _hung(large)
        e = (
            small.where("v != least").select(F.col("v").alias("u"), F.col("least").alias("v"))
            .union(small.select("u", F.col("least").alias("v")))
            .distinct()
            .checkpoint()
        )
    return e.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        e.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )


def bipartite_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``(left, component)`` for every left node with an edge; the component is the least
    left node reachable through shared right values (code-point order for strings)."""
    e = edges.select(F.col(left).alias("l"), F.col(right).alias("r")).where("l IS NOT NULL").distinct()
    hubs = e.groupBy("r").agg(F.min("l").alias("hub"))
    # Every left node hangs under the least one that shares a right value with it.
    links = e.join(hubs, "r").select("l", "hub").distinct()
    found = connected_components(links, "l", "hub")
    return (
        e.select("l").distinct().join(found, F.col("l") == F.col("node"), "left")
        .select(F.col("l").alias(left), F.coalesce("component", "l").alias("component"))
    )
