"""Connected components of an undirected graph, in rounds that grow with the logarithm of its longest chain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hybridrec.session import save


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is named by its smallest node.

    Each round hooks every node's larger neighbours, then its smaller ones, to
    the smallest node next to it. That shortens all paths at once and ends in
    stars around the smallest nodes. Minima are combined before the shuffle and the
    joins carry no neighbour lists, so a node with very many edges is no single task's
    work. An edge with a null end is left out; a node may be linked to itself.
    """
    nodes = edges.where("a IS NOT NULL AND b IS NOT NULL").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = save(nodes, "links")
    alone = links.where("a = b").select(F.col("a").alias("node"), F.col("a").alias("component"))
    stars, before = links.where("a > b"), None
    while True:
        both = stars.union(stars.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        stars = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = stars.groupBy("a").agg(F.min("b").alias("low"))
        hooked = stars.join(low, "a")
        stars = hooked.select("a", F.col("low").alias("b")).union(hooked.where("b > low").select("b", "low")).distinct()
        stars = save(stars, "links")
        state = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before = state
    found = stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return found.union(stars.select("b", "b")).union(alone).groupBy("node").agg(F.min("component").alias("component"))
