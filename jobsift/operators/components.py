"""Connected components of an edge table, by alternating stars.

Each round has two steps, both plain aggregations and joins. In the large-star
step every neighbour above a node is linked to the node's smallest neighbour; in
the small-star step every neighbour below a node, and the node itself, is. Paths
shorten by about half a round, so a chain of n nodes settles in about log n
rounds, and a hub with very many neighbours is only ever a join key, never one
group in memory. The rounds end when the edges no longer change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.session import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges(src, dst)``.

    ``component`` is the smallest node that can be reached. Edges are undirected;
    a self-loop yields its node alone, and edges with a null end are ignored.
    """
    linked = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    links = stored(
        linked.select(F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo")).distinct(), "links"
    )
    alone = links.where("hi = lo").select(F.col("hi").alias("node"))
    current, before = links.where("hi <> lo"), None
    while True:
        both = current.select(F.col("hi").alias("node"), F.col("lo").alias("other")).unionByName(
            current.select(F.col("lo").alias("node"), F.col("hi").alias("other"))
        )
        smallest = both.groupBy("node").agg(F.min("other").alias("low")).select("node", F.least("node", "low").alias("low"))
        large = (
            both.where("other > node").join(smallest, "node").select(F.col("other").alias("hi"), F.col("low").alias("lo")).distinct()
        )
        below = large.groupBy("hi").agg(F.min("lo").alias("low"))
        small = (
            large.join(below, "hi")
            .where("lo <> low")
            .select(F.col("lo").alias("hi"), F.col("low").alias("lo"))
            .unionByName(below.select("hi", F.col("low").alias("lo")))
            .distinct()
        )
        current = stored(small, "stars")
        now = tuple(current.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))).first())
        if now == before:
            break
        before = now
    stars = current.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component")).unionByName(
        alone.select("node", F.col("node").alias("component"))
    ).groupBy("node").agg(F.min("component").alias("component"))
