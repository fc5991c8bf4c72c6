"""Connected components of a large graph of integer nodes.

Alternating star contraction: each round points every node's larger neighbours
at its smallest neighbour (large star), then every node and its smaller
neighbours at the smallest of them (small star).  Both steps keep what is
connected connected and never add edges, and after a number of rounds that
grows with the logarithm of the longest chain every edge points at the smallest
node of its component.

Each step is a grouped minimum and a join, so a node with very many neighbours
is aggregated before the shuffle and its join partition can be split.  Every
round is written to the shared run folder: a lost executor costs at most one
round.  Only row counts reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmpulse.workspace import pin


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    smallest = both.groupBy("high").agg(F.min("low").alias("target")).withColumnRenamed("high", "node")
    around = both.select(F.col("high").alias("node"), F.col("low").alias("other"))
    return around.join(smallest, "node").where("other > node").select(
        F.col("other").alias("high"), F.least("target", "node").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("high").agg(F.min("low").alias("target"))
    moved = edges.join(smallest, "high").where("low > target").select(F.col("low").alias("high"), F.col("target").alias("low"))
    return moved.union(smallest.select("high", F.col("target").alias("low")))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable from it, for every node but that smallest one.

    ``edges`` holds two integer columns, one row per link in either direction.
    Self-links, NULL ends and repeated links are ignored; no links give an
    empty result.
    """
    a, b = (F.col(c) for c in edges.columns[:2])
    edges = pin(
        edges.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(), "links"
    )
    before = _signature(edges)
    while True:
        edges = pin(_small_star(_large_star(edges).distinct()).distinct(), "links")
        now = _signature(edges)
        if now == before:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
        before = now


def _signature(edges: DataFrame) -> tuple:
    """The number of links and a hash of their set: equal once a round changes nothing."""
    link = F.xxhash64("high", "low")
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(link), F.bit_xor(F.xxhash64(link))).first())
