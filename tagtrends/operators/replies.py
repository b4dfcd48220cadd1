"""Who answers, retweets and quotes whom, and the conversations that answers form."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtrends.functions import payload as P
from tagtrends.operators.components import connected_components
from tagtrends.operators.messages import message_tags, parse_messages


def lookup(rows: DataFrame, table: DataFrame, key: str, hot: int = 1000) -> DataFrame:
    """Inner join of ``rows`` with a table that holds each ``key`` once, whatever the skew.

    Keys with more than a ``hot``-th of all rows can be no more than ``hot``, so theirs are
    broadcast and the rows stay where they are. All other keys meet in a shuffle.
    """
    counts = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("_n"))
    often = counts.agg(F.sum("_n")).first()[0] or 0
    heavy = F.broadcast(counts.where(F.col("_n") > often / hot).select(key))
    few = F.broadcast(table.join(heavy, key, "left_semi"))
    return rows.join(few, key).unionByName(rows.join(heavy, key, "left_anti").join(table, key))


def author_interactions(messages: DataFrame, replies: DataFrame) -> DataFrame:
    """Per (author, target author): distinct messages that retweet, quote and answer the target.

    An answer's target is the author that the log of ``replies`` names, or else the author of
    the answered message. Unknown targets and messages without an author count nothing.
    """
    parsed = parse_messages(messages.where("author_id is not null").select("msg_id", "author_id", "value"))
    users = [("retweet", "$.retweeted_status.user.id"), ("quote", "$.quoted_status.user.id")]
    acts = F.array(*(F.struct(F.lit(kind).alias("kind"), P.integer_field(F.col("doc"), path).alias("target")) for kind, path in users))
    embedded = parsed.select("msg_id", "author_id", F.explode(acts).alias("act")).select("msg_id", "author_id", "act.*")
    authors = messages.where("author_id is not null").select("msg_id", "author_id").distinct()
    answers = replies.distinct().join(authors, "msg_id")
    known = answers.where("parent_author_id is not null").select("msg_id", "author_id", F.col("parent_author_id").alias("target"))
    parents = authors.select(F.col("msg_id").alias("parent_msg_id"), F.col("author_id").alias("target"))
    found = lookup(answers.where("parent_author_id is null and parent_msg_id is not null"), parents, "parent_msg_id")
    answers = known.unionByName(found.select(*known.columns)).withColumn("kind", F.lit("reply"))
    acts = embedded.unionByName(answers).where("target is not null").distinct()
    count = lambda kind: F.count(F.when(F.col("kind") == kind, 1))
    return acts.groupBy("author_id", F.col("target").alias("target_author_id")).agg(
        count("retweet").alias("n_retweets"), count("quote").alias("n_quotes"), count("reply").alias("n_replies")
    )


def conversation_threads(messages: DataFrame, replies: DataFrame) -> DataFrame:
    """Conversations of two stored messages or more, joined by answers however long the chain.

    Answers to a message that is not stored still belong together. Sizes, times and authors
    are first summed up by author, and tags by tag, so a giant thread is never gathered.
    """
    links = replies.where("parent_msg_id is not null").select(F.col("msg_id").alias("a"), F.col("parent_msg_id").alias("b"))
    threads = connected_components(links).withColumnRenamed("id", "msg_id")
    members = messages.select("msg_id", "ts", "author_id").dropDuplicates(["msg_id"]).join(threads, "msg_id")
    by_author = members.groupBy("component", "author_id").agg(
        F.count("*").alias("n"), F.min("msg_id").alias("first"), F.min("ts").alias("start"), F.max("ts").alias("end")
    )
    sizes = by_author.groupBy("component").agg(
        F.min("first").alias("thread_id"),
        F.sum("n").cast("bigint").alias("n_messages"),
        F.count("author_id").alias("n_authors"),
        F.min("start").alias("started_at"),
        F.max("end").alias("ended_at"),
    )
    tags = message_tags(messages).select("msg_id", "tag").join(threads, "msg_id").select("component", "tag").distinct()
    tags = tags.groupBy("component").agg(F.array_sort(F.collect_list("tag")).alias("tags"))
    none = F.array().cast("array<string>")
    return sizes.where("n_messages >= 2").join(tags, "component", "left").select(
        "thread_id", "n_messages", "n_authors", "started_at", "ended_at", F.coalesce("tags", none).alias("tags")
    )
