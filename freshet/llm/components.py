"""Connected components of a graph held in a DataFrame, by alternating large-star and small-star steps.

Each step relinks nodes to the smallest node they know.  The alternation ends
with every node linked straight to its component's smallest node, after a
number of rounds that grows with the logarithm of the graph, not with its
longest path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from freshet.llm.spread import keep, with_group


def _with_least(edges: DataFrame) -> DataFrame:
    """Each edge (u, v) with m, the smallest of u and all its listed neighbours."""
    return with_group(edges, "u", F.least("u", F.min("v")).alias("m"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest one known to the node."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return _with_least(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them; each edge is (larger, smaller)."""
    return _with_least(edges).select(F.explode(F.array(F.struct("v", "m"), F.struct(F.col("u").alias("v"), "m"))).alias("e")).select(
        F.col("e.v").alias("u"), F.col("e.m").alias("v")
    ).where("u <> v")


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Rows (node, component) for every node of ``links`` that isn't its component's smallest node.

    ``component`` is the smallest node reachable over the links in columns
    ``a`` and ``b`` (integers).  Repeated links, links in both directions and
    links of a node with itself change nothing; links with a null end are
    ignored.  No links give no rows.
    """
    edges = keep(
        links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "links"
    )
    mark = None
    while True:
        edges = keep(_small_star(_large_star(edges)).distinct(), "links")
        # Unchanged edges end the loop; their sum of hashes stands for them.
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == mark:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        mark = now
