"""Jobs that follow hashtags over the whole archive: first sightings, bursts, authors, pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtrends.operators import messages as M
from tagtrends.operators import windows as W
from tagtrends.plans import inputs


def _tag_rows(spark: SparkSession, base_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    return M.message_tags(inputs.messages(spark, base_dir)) if not extra else M.tag_rows(
        inputs.messages(spark, base_dir), extra=extra
    )


def first_seen(rows: DataFrame) -> DataFrame:
    """Per tag: earliest ``ts``, the smallest ``msg_id`` at that time, distinct messages."""
    per_msg = rows.groupBy("tag", "msg_id").agg(F.min("ts").alias("ts"))
    return per_msg.groupBy("tag").agg(
        F.min(F.struct("ts", "msg_id")).alias("f"), F.count(F.lit(1)).alias("n_messages")
    ).select("tag", F.col("f.ts").alias("first_ts"), F.col("f.msg_id").alias("first_msg_id"), "n_messages")


def tag_first_seen(spark: SparkSession, base_dir: str) -> DataFrame:
    """When and in which message each tag first appeared, with its message count."""
    return first_seen(_tag_rows(spark, base_dir))


def new_tags_per_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of tags first seen in each hour."""
    firsts = first_seen(_tag_rows(spark, base_dir))
    return firsts.groupBy(F.date_trunc("hour", "first_ts").alias("hour_start")).agg(F.count(F.lit(1)).alias("n_new"))


def tag_burst_scores(spark: SparkSession, base_dir: str, history_hours: int = 24) -> DataFrame:
    """Each tag's hourly count scored against its previous ``history_hours`` hours.

    Hours without rows count as 0. Only hours where the tag occurs are materialised: a
    range frame over the hour number sums the counts and squared counts of the preceding
    hours that exist, which is the same as summing over a zero-filled grid. The variance
    is kept in exact integer form (``h * sum(n^2) - sum(n)^2``) so flat histories give a
    standard deviation of exactly 0.
    """
    messages = inputs.messages(spark, base_dir)
    first_hour = messages.agg(F.min(F.date_trunc("hour", "ts")).alias("h")).collect()[0]["h"]
    rows = M.message_tags(messages)
    hour_no = F.floor(F.unix_seconds(F.date_trunc("hour", "ts")) / 3600).cast("bigint")
    counts = rows.groupBy("tag", hour_no.alias("h")).agg(F.count(F.lit(1)).alias("n"))
    prev = Window.partitionBy("tag").orderBy("h").rangeBetween(-history_hours, -1)
    s1 = F.coalesce(F.sum("n").over(prev), F.lit(0))
    s2 = F.coalesce(F.sum(F.col("n") * F.col("n")).over(prev), F.lit(0))
    scored = counts.withColumn("s1", s1).withColumn("s2", s2)
    first_h = int(first_hour.timestamp()) // 3600 if first_hour is not None else 0
    enough = F.col("h") - F.lit(history_hours) >= F.lit(first_h)
    hsz = float(history_hours)
    var_num = F.lit(history_hours) * F.col("s2") - F.col("s1") * F.col("s1")
    mean_prev = F.when(enough, F.col("s1") / F.lit(hsz))
    sd_prev = F.when(enough, F.sqrt(F.greatest(var_num, F.lit(0)).cast("double")) / F.lit(hsz))
    out = scored.select(
        F.timestamp_seconds(F.col("h") * 3600).alias("hour_start"),
        "tag",
        F.col("n").cast("bigint").alias("n"),
        mean_prev.cast("double").alias("mean_prev"),
        sd_prev.cast("double").alias("sd_prev"),
    )
    z = F.when(F.col("sd_prev") > 0, (F.col("n") - F.col("mean_prev")) / F.col("sd_prev"))
    return out.withColumn("z", z.cast("double"))


def author_tag_concentration(spark: SparkSession, base_dir: str, min_messages: int = 20) -> DataFrame:
    """Tags with at least ``min_messages`` messages and the share of their top author."""
    rows = _tag_rows(spark, base_dir, extra=("author_id",)).select("tag", "msg_id", "author_id").distinct()
    per_author = rows.groupBy("tag", "author_id").agg(F.count(F.lit(1)).alias("n"))
    per_tag = per_author.groupBy("tag").agg(
        F.sum("n").cast("bigint").alias("n_messages"),
        F.count("author_id").alias("n_authors"),
        F.max(F.when(F.col("author_id").isNotNull(), F.col("n"))).alias("top"),
    )
    return per_tag.where(F.col("n_messages") >= min_messages).select(
        "tag",
        "n_messages",
        "n_authors",
        (F.coalesce(F.col("top"), F.lit(0)) / F.col("n_messages")).cast("double").alias("top_author_share"),
    )


def top_tags_per_day(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` leading tags of each UTC day by exact count."""
    rows = _tag_rows(spark, base_dir)
    counts = rows.groupBy(F.to_date("ts").alias("day"), "tag").agg(F.count(F.lit(1)).alias("cnt"))
    ranked = W.top_k(counts, k, partition="day")
    return ranked.select("day", F.col("rank").cast("int"), "tag", "cnt")


def cooccurrence_pairs(rows: DataFrame) -> DataFrame:
    """Messages holding both tags, per unordered pair ``tag_a < tag_b``.

    Pairs are formed inside each message from its own distinct tags, a set bounded by the
    payload size, and counted with a map-side partial aggregation.
    """
    sets = rows.groupBy("msg_id").agg(F.array_sort(F.collect_set("tag")).alias("tags"))
    pairs = sets.where(F.size("tags") >= 2).select(
        F.explode(
            F.flatten(
                F.transform(
                    "tags",
                    lambda a: F.transform(
                        F.filter("tags", lambda b: b > a), lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b"))
                    ),
                )
            )
        ).alias("p")
    )
    return pairs.groupBy(F.col("p.tag_a").alias("tag_a"), F.col("p.tag_b").alias("tag_b")).agg(
        F.count(F.lit(1)).alias("n_messages")
    )


def tag_cooccurrence_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many messages hold each pair of different tags."""
    return cooccurrence_pairs(_tag_rows(spark, base_dir))


def author_posting_sessions(spark: SparkSession, base_dir: str, gap_seconds: int = 600) -> DataFrame:
    """Each author's messages split into sessions at quiet gaps longer than ``gap_seconds``.

    A difference of exactly the gap stays inside a session.
    """
    return posting_sessions(M.message_facts(inputs.messages(spark, base_dir)), gap_seconds)


def posting_sessions(facts: DataFrame, gap_seconds: int = 600) -> DataFrame:
    """Sessions of record facts (``author_id, ts, n_tags`` per record id) per author.

    Messages of one author within the same ``gap_seconds`` slot of the clock always share a
    session, so they are summed up first, with a partial step in each task. What is left of
    an author to put in order is a row per slot, however much it posts.
    """
    slot = F.floor(F.unix_micros("ts") / F.lit(gap_seconds * 1_000_000))
    facts = facts.where(F.col("author_id").isNotNull())
    slots = facts.groupBy("author_id", slot.alias("slot")).agg(
        F.min("ts").alias("first"),
        F.max("ts").alias("last"),
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("n_tags") > 0, 1)).alias("tagged"),
    )
    in_order = Window.partitionBy("author_id").orderBy("slot")
    quiet = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order)) > gap_seconds * 1_000_000
    slots = slots.withColumn("starts", F.coalesce(quiet, F.lit(True)).cast("int"))
    slots = slots.withColumn("session", F.sum("starts").over(in_order))
    return slots.groupBy("author_id", "session").agg(
        F.min("first").alias("session_start"),
        F.max("last").alias("session_end"),
        F.sum("n").alias("n_messages"),
        F.sum("tagged").alias("n_tagged"),
    ).drop("session")
