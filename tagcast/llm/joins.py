"""Join helpers: broadcasts behind a size check, and connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagcast.session import stage_table

BROADCAST_ROWS = 500_000


def broadcast_if_small(rows: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a table of short rows for broadcast if it has at most ``most`` rows; else leave the join to Spark."""
    return F.broadcast(rows) if rows.count() <= most else rows


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the edges ``a``, ``b`` (longs).

    Every round links each node's greater neighbours, then its smaller ones,
    to the smallest node near it, until each component is a star. The number
    of edges never grows, and rounds grow with the logarithm of its length.
    """
    edges = stage_table(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "edges")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a > b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        near = large.join(least, "a")
        small = near.select(F.greatest("b", "least").alias("a"), F.least("b", "least").alias("b")).where("a > b").unionByName(
            least.select("a", F.col("least").alias("b"))).distinct()
        edges = stage_table(small, "edges")
        after = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = after
