"""Connected components of an undirected graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtrends.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """``edges(a, b)`` of ids or names to ``(id, component)``: the smallest one within reach.

    Alternates two steps until nothing changes: every vertex sends its larger neighbours,
    then its smaller ones, to the smallest it knows. The number of edges never grows, and
    a vertex with very many neighbours is only ever summed up (a minimum) or joined, never
    gathered. Self-loops keep a lone vertex; null ends are dropped; no edges, no rows.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a is not null and b is not null")
    edges = cut_lineage(edges.distinct())
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        larger = both.where("b >= a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = larger.union(least).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least)
        after = cut_lineage(smaller.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
        if _digest(after) == _digest(edges):
            return after.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("id"), F.col("m").alias("component"))
        edges = after


def _digest(edges: DataFrame) -> tuple:
    """Row count and an order-free checksum: equal for equal sets of edges."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())
