"""Connected components by alternating star contraction.

Every round rewrites the links so that each node points to a smaller one it is
connected to: first each node's larger neighbours are linked to its smallest
neighbour, then its smaller ones are.  Components turn into stars around their
smallest node in a number of rounds that grows with the logarithm of the longest
chain, and the number of links never grows.  Each round is stored in the
session's shared folder, so a lost executor costs at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.session import stored


def group_links(memberships: DataFrame, node: str, group: list[str]) -> DataFrame:
    """Links ``(a, b)`` that connect all members of a group through its smallest member.

    A group of n members gives n links instead of all its pairs.  Rows with a null
    node are left out; null group values are values like any other.
    """
    members = memberships.where(F.col(node).isNotNull())
    hubs = members.groupBy(*[F.col(g).alias(f"_{g}") for g in group]).agg(F.min(node).alias("b"))
    same = [F.col(g).eqNullSafe(F.col(f"_{g}")) for g in group]
    return members.join(hubs, same).select(F.col(node).alias("a"), "b").where("a <> b")


def component_roots(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every linked node; component is the smallest node reachable.

    ``links`` holds columns ``a`` and ``b`` in any direction, repeats allowed.  Links
    with a null end and from a node to itself say nothing and are left out, as are
    nodes without a link.
    """
    edges = stored(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while (now := _state(edges)) != before:
        before = now
        edges = stored(_to_lower_neighbours(_to_lowest_neighbour(edges)))
    roots = edges.select(F.col("b").alias("a")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        roots.select("a", "a"))


def _to_lowest_neighbour(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node among it and its neighbours."""
    both = edges.union(edges.select("b", "a"))
    lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _to_lower_neighbours(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    lowest = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(lowest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(lowest.select("a", "m")).distinct()


def _state(edges: DataFrame) -> tuple:
    """Number and order-free digest of the links; equal digests mean nothing moved."""
    mark = F.xxhash64("a", "b")
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(mark), F.bit_xor(F.xxhash64(mark))).first())
