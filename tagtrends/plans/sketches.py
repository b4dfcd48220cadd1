"""Cheap estimates for monitoring at scale: distinct counts and heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtrends.operators import messages as M
from tagtrends.plans import inputs

# HyperLogLog++ relative standard deviation of the distinct-count estimates.
DISTINCT_RSD = 0.01


def approx_distinct_tags_per_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct tags per hour (HyperLogLog++, 1% standard error)."""
    rows = M.message_tags(inputs.messages(spark, base_dir))
    return rows.groupBy(F.date_trunc("hour", "ts").alias("hour_start")).agg(
        F.approx_count_distinct("tag", DISTINCT_RSD).cast("double").alias("n_tags_est")
    )


def approx_distinct_authors_per_tag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct authors per tag (HyperLogLog sketches, 1% standard error).

    Sketches of few authors are small and all but exact. They merge map-side, so a tag pushed by a flood of messages costs one small
    sketch per task, not one row per message, in the shuffle.
    """
    rows = M.tag_rows(inputs.messages(spark, base_dir), extra=("author_id",)).where(F.col("author_id").isNotNull())
    return rows.groupBy("tag").agg(F.hll_sketch_estimate(F.hll_sketch_agg("author_id", 14)).cast("double").alias("n_authors_est"))


def approx_heavy_hitters_per_day(spark: SparkSession, base_dir: str, share: float = 0.01) -> DataFrame:
    """Tags holding at least ``share`` of a day's tag occurrences, with their counts.

    Counting is exact: the partial aggregation keeps one row per (day, tag) per task in the
    shuffle and spills when it must, so memory stays bounded, and exact counts are within
    any error bound the estimate promises.
    """
    rows = M.message_tags(inputs.messages(spark, base_dir))
    counts = rows.groupBy(F.to_date("ts").alias("day"), "tag").agg(F.count(F.lit(1)).alias("est_cnt"))
    # One row per day: bounded by the time span, not by the data volume.
    days = F.broadcast(counts.groupBy("day").agg(F.sum("est_cnt").alias("_n")))
    kept = counts.join(days, "day").where(F.col("est_cnt") >= F.lit(share) * F.col("_n"))
    return kept.select("day", "tag", "est_cnt")
