"""Graph algorithms over the tag co-occurrence graph, as iterative DataFrame jobs.

Each round is a join of the current node values with the edge list and a grouped
aggregate, so every round is distributed; the driver only loops and tests convergence
(one number per round). Rounds are checkpointed to the shared folder to cut lineage.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtrends.session import cut_lineage


def undirected(edges: DataFrame) -> DataFrame:
    """Both directions of each edge ``(tag_a, tag_b, w)`` as ``(src, dst, w)``."""
    return edges.select(F.col("tag_a").alias("src"), F.col("tag_b").alias("dst"), "w").unionByName(
        edges.select(F.col("tag_b").alias("src"), F.col("tag_a").alias("dst"), "w")
    )


def pagerank(
    edges: DataFrame, damping: float = 0.85, tol: float = 1e-6, checkpoint_every: int = 10
) -> DataFrame:
    """``node, score``: weighted PageRank on the undirected graph; scores sum to 1.

    Every node has an edge, so no rank leaks. Iteration stops when no score changes by more
    than ``tol`` relative to itself in a round, which bounds the remaining error of each
    score by about ``tol * damping / (1 - damping)`` relative. Rounds are cached, and
    checkpointed every ``checkpoint_every`` rounds to cut the lineage.
    """
    arcs = undirected(edges)
    out_weight = arcs.groupBy("src").agg(F.sum("w").alias("out_w"))
    arcs = cut_lineage(arcs.join(out_weight, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p")))
    nodes = cut_lineage(arcs.select(F.col("src").alias("node")).distinct())
    m = nodes.count()
    if m == 0:
        return nodes.withColumn("score", F.lit(None).cast("double"))
    scores = cut_lineage(nodes.withColumn("score", F.lit(1.0 / m)))
    for round_no in itertools.count(1):
        flow = arcs.join(scores.withColumnRenamed("node", "src"), "src").groupBy(F.col("dst").alias("node")).agg(
            F.sum(F.col("score") * F.col("p")).alias("inflow")
        )
        new = nodes.join(flow, "node", "left").select(
            "node", (F.lit((1 - damping) / m) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("score")
        )
        new = cut_lineage(new) if round_no % checkpoint_every == 0 else new.persist()
        change = new.join(scores.withColumnRenamed("score", "old"), "node").agg(
            F.max(F.abs(F.col("score") - F.col("old")) / F.col("score"))
        ).collect()[0][0]
        scores.unpersist()
        scores = new
        if change is None or change < tol:
            break
    return scores


def label_propagation(edges: DataFrame) -> DataFrame:
    """``node, community``: weighted label propagation.

    A node prefers the label with the largest total edge weight among its neighbours; ties
    keep its own, then take the smallest. Each round about half of the nodes, drawn by a
    hash of node and round, adopt their preference, so that neighbours do not swap labels
    for ever. It ends when every node has the label it prefers.
    """
    arcs = cut_lineage(undirected(edges))
    labels = cut_lineage(arcs.select(F.col("src").alias("node")).distinct().withColumn("label", F.col("node")))
    for round_no in itertools.count():
        votes = arcs.join(labels.withColumnRenamed("node", "src"), "src").groupBy(
            F.col("dst").alias("node"), "label"
        ).agg(F.sum("w").alias("weight"))
        votes = votes.join(labels.withColumnRenamed("label", "own"), "node")
        best = F.min_by("label", F.struct(-F.col("weight"), F.col("label") != F.col("own"), "label"))
        wanted = votes.groupBy("node", "own").agg(best.alias("best"))
        moves = F.xxhash64("node", F.lit(round_no)) % 2 == 0
        wanted = cut_lineage(wanted.select("node", "own", "best", F.when(moves, F.col("best")).otherwise(F.col("own")).alias("label")))
        if wanted.where("own != best").isEmpty():
            return labels.select("node", F.col("label").alias("community"))
        labels = wanted.select("node", "label")


def with_group_size(df: DataFrame, group: str, name: str) -> DataFrame:
    """Add ``name``: the number of rows sharing ``group``."""
    sizes = df.groupBy(group).agg(F.count(F.lit(1)).alias(name))
    return df.join(sizes, group)
