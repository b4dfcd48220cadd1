"""Statuses as a typed table, and their erasure when the feed takes them back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtrends.functions import payload as P
from tagtrends.operators import messages as M
from tagtrends.session import work_path
from tagtrends.sources.sinks import write_parquet


def status_table(messages: DataFrame) -> DataFrame:
    """One typed row per status: the fields that jobs use, taken out of its payload once.

    Records that share a status id are one status, represented by the earliest of them (then
    the smallest record id); a record without one is its own. Values of another JSON type
    than expected are null; strings stay as decoded.
    """
    parsed = M.with_tags(M.parse_messages(messages.select("msg_id", "ts", "topic", "author_id", "value")))
    doc = F.col("doc")
    fields = parsed.where(F.col("kind") == "status").select(
        "msg_id",
        "ts",
        "topic",
        "author_id",
        P.integer_field(doc, "$.id").alias("status_id"),
        P.created_at(doc).alias("created_at"),
        P.string_field(doc, "$.lang").alias("lang"),
        F.coalesce(P.string_field(doc, "$.extended_tweet.full_text"), P.string_field(doc, "$.text")).alias("text"),
        P.integer_field(doc, "$.retweeted_status.id").alias("retweet_of"),
        F.array_sort(F.array_distinct(F.transform("raw_tags", P.normalise_tag))).alias("tags"),
    )
    alone = F.when(F.col("status_id").isNull(), F.col("msg_id")).alias("alone")
    first = F.min_by(F.struct(*fields.columns), F.struct("ts", "msg_id")).alias("s")
    return fields.groupBy("status_id", alone).agg(first).select("s.*")


def deletions(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What the feed's delete notices ask for, and which records it concerns.

    The first table has a row per named status, ``status_id, n_notices``; the second one per
    record that carries such a status, before or after the notice: ``status_id, msg_id, ts``.

    Kinds and ids are written to the shared folder first. Both tables start from there, so
    each payload is parsed once, and no filter on an id repeats the parsing that gives it.
    """
    parsed = M.parse_messages(messages.select("msg_id", "ts", "value"))
    named = F.when(F.col("kind") == "delete", P.integer_field(F.col("doc"), "$.delete.status.id"))
    own = F.when(F.col("kind") == "status", P.integer_field(F.col("doc"), "$.id"))
    ids = parsed.select("msg_id", "ts", "kind", F.coalesce(named, own).alias("status_id"))
    ids = write_parquet(ids, work_path(messages.sparkSession, "status-ids")).where("status_id is not null").distinct()
    notices = ids.where("kind = 'delete'").groupBy("status_id").agg(F.count("*").alias("n_notices"))
    records = ids.where("kind = 'status'").join(notices.select("status_id"), "status_id", "left_semi")
    return notices, records.select("status_id", "msg_id", "ts")
