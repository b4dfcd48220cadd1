"""Jobs that count, rank and label hashtags per time window of the message archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtrends.functions import payload as P
from tagtrends.operators import messages as M
from tagtrends.operators import windows as W
from tagtrends.plans import inputs


def _tag_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.message_tags(inputs.messages(spark, base_dir)).select("msg_id", "ts", "tag")


def window_tag_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every tag's count in every 120-second tumbling window, with no cut."""
    return W.window_counts(_tag_rows(spark, base_dir))


def window_cardinality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct tags per 120-second window, before any top-k cut."""
    return W.window_cardinality(W.window_counts(_tag_rows(spark, base_dir)))


def window_top_tags(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` leading tags of each window with rank and count."""
    ranked = W.top_k(W.window_counts(_tag_rows(spark, base_dir)), k)
    return ranked.select("window_end", F.col("rank").cast("int"), "tag", "cnt")


def sliding_window_counts(
    spark: SparkSession, base_dir: str, size: str = "120 seconds", slide: str = "60 seconds"
) -> DataFrame:
    """Tag counts over ``size`` windows sliding every ``slide``; each row falls in size/slide windows."""
    return W.window_counts(_tag_rows(spark, base_dir), size, slide)


def offset_window_counts(spark: SparkSession, base_dir: str, offset_seconds: int = 60) -> DataFrame:
    """Tag counts per 120-second window shifted by ``offset_seconds`` (0 to 119)."""
    if not 0 <= offset_seconds < 120:
        raise ValueError("offset_seconds must lie in [0, 120)")
    offset = f"{offset_seconds} seconds" if offset_seconds else None
    return W.window_counts(_tag_rows(spark, base_dir), offset=offset)


def event_time_window_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tag counts per 120-second window of the status's own ``created_at`` time."""
    parsed = M.with_tags(M.parse_messages(inputs.messages(spark, base_dir).select("msg_id", "value")))
    rows = parsed.select("msg_id", P.created_at(F.col("doc")).alias("event_ts"), F.explode_outer("raw_tags").alias("raw_tag"))
    rows = rows.where(F.col("event_ts").isNotNull() & F.col("raw_tag").isNotNull()).dropDuplicates(["msg_id", "raw_tag"])
    rows = rows.select("msg_id", "event_ts", P.normalise_tag(F.col("raw_tag")).alias("tag"))
    return W.window_counts(rows, ts_col="event_ts")


def window_console_report(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Per window: distinct-tag count and a ``tag (cnt), ...`` line of its top ``k``."""
    return W.window_report(W.window_counts(_tag_rows(spark, base_dir)), k)


def top_window_cells(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Each window's top ``k`` tags as history cells ``day, hour, minute, tag, cnt``."""
    return W.top_window_cells(W.window_counts(_tag_rows(spark, base_dir)), k)


def hourly_trending_tags(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Which tags trended in each hour: sums of their top-``k`` window counts per hour.

    The windows' leaders are cut first and then summed, as the stored history does, so the
    totals are lower bounds of the true hourly counts.
    """
    kept = W.top_k(W.window_counts(_tag_rows(spark, base_dir)), k)
    return W.hour_totals(kept)


def true_hourly_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact per-hour tag totals (no cut), labelled by the hour of the window end."""
    return W.hour_totals(W.window_counts(_tag_rows(spark, base_dir)))


def tag_rank_timeline(spark: SparkSession, base_dir: str, tag: str | None = None) -> DataFrame:
    """For one tag, its count, rank and the window's distinct-tag count in every window.

    Without ``tag`` the tag with the most occurrences is followed (ties: smaller tag).
    """
    counts = W.window_counts(_tag_rows(spark, base_dir))
    if tag is None:
        tag = W.leading_tag(counts)
    return W.rank_timeline(counts, tag)
