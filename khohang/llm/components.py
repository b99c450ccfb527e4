"""Connected components of a large undirected graph.

Alternates the large-star and small-star steps: each is one aggregate and one
join, every edge moves towards the smallest node it can see, and the graph
ends as one star per component. Each round is cut off with a reliable
checkpoint, so a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it.

    The small star that follows removes repeated links.
    """
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m"))
    return (
        both.where("v > u")
        .join(least, "u")
        .select(F.col("v").alias("u"), F.least("u", "m").alias("v"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges`` (two long columns) to its component.

    Returns ``node`` and ``component``, the smallest node it can reach. Nodes
    that occur in no edge, and edges with a null end, are left out; a loop
    alone makes no component. An empty graph gives an empty result.
    """
    a, b = (F.col(c) for c in edges.columns[:2])
    graph = (
        edges.where(a != b)
        .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .distinct()
        .checkpoint()
    )
    seen = None
    while True:
        state = graph.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state[0] == 0 or state == seen:
            break
        seen = state
        graph = _small_star(_large_star(graph)).checkpoint()
    roots = graph.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return graph.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
