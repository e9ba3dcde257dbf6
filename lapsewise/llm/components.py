"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (src, dst).

    The component is its smallest node. Alternates two steps until nothing
    changes: every node hands its larger neighbours to the smallest one it
    knows, then its smaller ones. Each step is a minimum per node and a join, so
    a node with very many links is never gathered, and the number of steps grows
    with the logarithm of the longest chain. Each round is written to shared
    storage, which cuts the lineage.
    """
    edges = materialize(links.select(F.greatest("src", "dst").alias("u"),
                                     F.least("src", "dst").alias("v")).where("u <> v").distinct(),
                        "components")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        edges = _to_smallest(both, F.col("v") > F.col("u"))
        edges = materialize(_to_smallest(edges, F.lit(True)), "components")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    members = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return members.unionByName(members.select(F.col("component").alias("node"),
                                              "component").distinct())


def _to_smallest(edges: DataFrame, moved) -> DataFrame:
    """Link each node u, and those of its neighbours that are ``moved``, to the smallest of them."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("_v")).select(
        "u", F.least("u", "_v").alias("m"))
    linked = edges.where(moved).join(smallest, "u").select(F.col("v").alias("a"), "m")
    own = smallest.select(F.col("u").alias("a"), "m")
    return linked.unionByName(own).where("a <> m").distinct().select(
        F.col("a").alias("u"), F.col("m").alias("v"))
