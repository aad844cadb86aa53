"""Connected components of a link table, computed as joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lathe.workspace import cut_lineage, release


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` for every node of the links ``a``-``b``.

    A component is named by its smallest node.  Links may repeat and run either
    way; a link from a node to itself counts for nothing, and no links give no
    rows.  Each round joins nodes to their smallest neighbour (large star, then
    small star), so paths shrink by half or more and hubs never gather their
    neighbours in one task.  A round's links are written to the shared folder,
    and joined by sorting: there may be as many as documents, too many to broadcast.
    """
    edges = cut_lineage(
        links.where("a != b")
        .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .distinct()
    )
    before = None
    while (state := _fingerprint(edges)) != before:
        before = state
        shorter = cut_lineage(_small_star(_large_star(edges)))
        release(edges)
        edges = shorter
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Every node's larger neighbours move to its smallest neighbour."""
    both = edges.union(edges.select("v", "u"))
    least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    return both.join(least.hint("merge"), "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Every node and its smaller neighbours move to the smallest of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least.hint("merge"), "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least).distinct()
