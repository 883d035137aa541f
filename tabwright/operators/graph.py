"""Connected components, without emitting pairs and in few rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.runtime import cut_lineage, release


def connected_components(edges: DataFrame, left: str = "left", right: str = "right") -> DataFrame:
    """The component of every node that stands in an edge.

    Two steps alternate until no edge changes (the large-star and small-star
    operations of Kiveris et al., 2014): every node first links its larger
    neighbours to its smallest one, then its smaller neighbours.  Each step
    keeps at most as many edges as it was given, and the longest path shrinks
    by a constant factor, so a chain of a million nodes takes some twenty
    rounds and there is no limit on rounds.  A node's smallest neighbour is an
    aggregate that combines map-side, and the join that hands it back is one
    whose hot keys Spark can split.  Every round is a written table, so a lost
    executor repeats one round at most.

    Returns (node, component); component is the smallest node reachable.  Edges
    with a null end are ignored; an edge from a node to itself keeps the node.
    """
    given = cut_lineage(edges.select(F.col(left).alias("u"), F.col(right).alias("v"))
                        .where("u is not null and v is not null"))
    current = cut_lineage(_larger_first(given, "u", "v"))
    before = None
    while (state := _checksum(current)) != before:
        before, previous = state, current
        current = cut_lineage(_small_star(_large_star(previous)))
        release(previous)
    nodes = given.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    return (nodes.join(current, nodes["node"] == current["u"], "left")
            .select("node", F.coalesce("v", "node").alias("component")))


def _larger_first(edges: DataFrame, a: str, b: str) -> DataFrame:
    return edges.where(f"{a} <> {b}").select(
        F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Every node links each larger neighbour to the smallest of itself and its neighbours."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy("u").agg(F.min("v").alias("m"))
    return (both.join(smallest, "u").where("v > u")
            .select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Every node links itself and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(smallest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(smallest.select("u", F.col("m").alias("v"))).distinct()


def _checksum(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def components_by_shared_keys(members: DataFrame, node: str = "node", key: str = "key") -> DataFrame:
    """Connected components of nodes linked by sharing any key.

    ``members`` holds (node, key) rows; two nodes are linked when they share
    a key, transitively.  Instead of listing the pairs inside a key (which
    grows with the square of a popular key's size), each node is linked to
    its key's smallest node only.

    Returns (node, component) with component = the smallest node id in it.
    Nodes must be non-null and comparable; every node of ``members`` appears.
    """
    rows = cut_lineage(members.select(F.col(node).alias("node"), F.col(key).alias("key")).distinct())
    keyed = rows.where("key is not null")
    first = keyed.groupBy("key").agg(F.min("node").alias("first"))
    links = keyed.join(first, "key").select("node", "first")
    alone = rows.select("node", F.col("node").alias("first"))
    found = connected_components(links.union(alone), "node", "first")
    return found.select(F.col("node").alias(node), "component")
