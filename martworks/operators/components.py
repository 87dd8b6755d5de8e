"""Connected components of an undirected graph given as an edge table.

The edges are rewritten until every component is a star around its smallest
node.  One round links each node's larger neighbours to its smallest neighbour,
then each node's smaller neighbours and the node itself to the smallest of them.
Both steps keep components intact and never add edges, and the number of rounds
grows with the logarithm of the longest chain, not with its length.

Each step is a grouped ``min`` (combined before the shuffle) and a join back to
the edges.  A node with a large share of all edges is split over several tasks
(``counted_join``).  Every round is written to the shared checkpoint folder, so
lineage stays one round long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martworks.operators.skew import counted_join
from martworks.session import stored, stored_with


def _link_to_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Replace each ``(node, neighbour)`` edge by one from the neighbour to the node's smallest neighbour or itself."""
    low = stored(edges.groupBy("node").agg(F.least("node", F.min("other")).alias("low"), F.count(F.lit(1)).alias("_rows")), "lowest")
    moved = edges.filter(F.col("other") > F.col("node")) if larger_only else edges
    linked = counted_join(moved, low.drop("_rows"), ["node"], low.select("node", "_rows")).select(
        F.col("other").alias("node"), F.col("low").alias("other"))
    if not larger_only:
        linked = linked.unionByName(low.select("node", F.col("low").alias("other")))
    return linked.filter(F.col("node") != F.col("other")).distinct()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Return ``(node, component)`` where ``component`` is the smallest node id of the node's component.

    ``edges`` holds node pairs in any order, repeats included; self-pairs make
    isolated nodes.  Pairs with a null end are ignored.
    """
    pairs = stored(edges.select(F.col(src).alias("node"), F.col(dst).alias("other")).dropna().distinct(), "edges")
    nodes = pairs.select("node").unionByName(pairs.select(F.col("other").alias("node"))).distinct()
    stars = pairs.filter(F.col("node") != F.col("other")).select(
        F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")).distinct()
    before = None
    while True:
        both = stars.unionByName(stars.select(F.col("other").alias("node"), F.col("node").alias("other")))
        stars, after = stored_with(
            _link_to_smallest(_link_to_smallest(both, larger_only=True), larger_only=False), "stars",
            edges=F.count(F.lit(1)), digest=F.sum(F.xxhash64("node", "other").cast("decimal(38,0)")))
        if after == before or not after["edges"]:
            break
        before = after
    return nodes.join(stars, "node", "left").select("node", F.coalesce("other", "node").alias("component"))
