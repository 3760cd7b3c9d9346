"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select(F.col("dst"), F.col("src"))).toDF("node", "near")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest one."""
    near = _both_ways(edges)
    least = near.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("least"))
    return (near.where("near > node").join(least, "node")
            .select(F.col("near").alias("src"), F.col("least").alias("dst")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("near"))
    least = down.groupBy("node").agg(F.min("near").alias("least"))
    moved = (down.join(least, "node").where("near <> least")
             .select(F.col("near").alias("src"), F.col("least").alias("dst")))
    return moved.union(least.toDF("src", "dst")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node that each node can reach.

    ``edges`` has columns src and dst; direction, repeats, self-links and links
    with a null end do not matter.  Returns (node, component) for every node
    with a link to another, the component's smallest node included.  Minima are
    aggregated before rows are sent and joined back, so that a node with very
    many neighbours needs no task of its own.  An empty table gives no rows.
    """
    edges = stored(edges.where("src <> dst").select("src", "dst").distinct(), "components")
    before = None
    while True:
        edges = stored(_small_star(_large_star(edges)), "components")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("src", "dst"))).first()
        if now == before:
            break
        before = now
    return edges.toDF("node", "component").union(edges.select("dst", "dst").distinct())
