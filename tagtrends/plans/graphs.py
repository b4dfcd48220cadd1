"""Jobs on the tag co-occurrence graph: clusters, centrality and communities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtrends.operators import graphs as G
from tagtrends.operators import messages as M
from tagtrends.operators.components import connected_components
from tagtrends.plans import inputs
from tagtrends.plans.trends import cooccurrence_pairs


def cooccurrence_edges(spark: SparkSession, base_dir: str, min_messages: int) -> DataFrame:
    """Edges ``tag_a, tag_b, w`` of tag pairs sharing at least ``min_messages`` messages."""
    pairs = cooccurrence_pairs(M.message_tags(inputs.messages(spark, base_dir)))
    return pairs.where(F.col("n_messages") >= min_messages).select("tag_a", "tag_b", F.col("n_messages").alias("w"))


def tag_cooccurrence_components(spark: SparkSession, base_dir: str, min_messages: int = 3) -> DataFrame:
    """Connected clusters of tags that share at least ``min_messages`` messages."""
    edges = cooccurrence_edges(spark, base_dir, min_messages).select(F.col("tag_a").alias("a"), F.col("tag_b").alias("b"))
    out = G.with_group_size(connected_components(edges), "component", "component_size")
    return out.select(F.col("id").alias("tag"), "component", "component_size")


def tag_pagerank(spark: SparkSession, base_dir: str, min_messages: int = 2) -> DataFrame:
    """Weighted PageRank of tags in the co-occurrence graph."""
    scores = G.pagerank(cooccurrence_edges(spark, base_dir, min_messages))
    return scores.select(F.col("node").alias("tag"), "score")


def tag_communities(spark: SparkSession, base_dir: str, min_messages: int = 2) -> DataFrame:
    """Communities of related tags by weighted label propagation."""
    comms = G.label_propagation(cooccurrence_edges(spark, base_dir, min_messages))
    out = G.with_group_size(comms, "community", "community_size")
    return out.select(F.col("node").alias("tag"), "community", "community_size")
