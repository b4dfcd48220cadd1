"""Jobs over the message archive: validation, deduplication and hashtag extraction."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtrends.functions import payload as P
from tagtrends.operators import history as H
from tagtrends.operators import messages as M
from tagtrends.operators import replies as R
from tagtrends.operators import statuses as S
from tagtrends.operators import windows as W
from tagtrends.operators.windows import WINDOW
from tagtrends.plans import inputs
from tagtrends.session import work_path
from tagtrends.sources import sinks


def validate_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per record id: number of stored copies and the payload kind."""
    return M.validate_messages(inputs.messages(spark, base_dir))


def quarantine_invalid_payloads(
    spark: SparkSession, base_dir: str, path: str | None = None, readable: str | None = None
) -> DataFrame:
    """Write records with unreadable payloads to a quarantine table and return its content.

    All other records go on to the folder ``readable`` unchanged, for the jobs that follow.
    """
    messages = inputs.messages(spark, base_dir)
    sinks.write_parquet(M.readable_payloads(messages), sinks.output_path(spark, "readable", readable))
    return sinks.write_parquet(M.invalid_payloads(messages), sinks.output_path(spark, "quarantine", path))


def build_status_table(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Write the archive's statuses as a typed table that other jobs read without parsing.

    A rerun replaces the table. Unreadable payloads are set aside and the readable records
    passed on, as :func:`quarantine_invalid_payloads` does.
    """
    quarantine_invalid_payloads(spark, base_dir)
    statuses = S.status_table(inputs.messages(spark, base_dir))
    # A status keeps its bucket whichever of its records comes first, so none is left behind.
    bucket = F.pmod(F.xxhash64(F.coalesce("status_id", "msg_id")), F.lit(32)).cast("int")
    out = statuses.withColumn("bucket", bucket).hint("rebalance", "bucket")
    place = sinks.output_path(spark, "statuses", path)
    return sinks.write_parquet(out, place, partition_by=("bucket",), mode="overwrite").drop("bucket")


def erase_deleted_statuses(
    spark: SparkSession, base_dir: str, path: str | None = None, table: str | None = None
) -> DataFrame:
    """Honour delete notices: write the archive without deleted statuses, and correct the history.

    ``table`` is the history that was filled from this archive; without one it is built
    first. Only windows that lose a record are counted again. Returns, for each status that
    a notice names, the notices and the records erased.
    """
    messages = inputs.messages(spark, base_dir)
    if table is None:
        table = f"history_{uuid.uuid4().hex[:12]}"
        H.create_history(spark, table, work_path(spark, table))
        H.upsert_history(W.top_window_cells(W.window_counts(M.message_tags(messages))), table)
    notices, records = S.deletions(messages)
    records = sinks.write_parquet(records, work_path(spark, "erased-records"))
    rest = messages.join(records.select("msg_id"), "msg_id", "left_anti").select(*messages.columns)
    rest = sinks.write_parquet(rest, sinks.output_path(spark, "archive", path))
    end = F.window("ts", WINDOW).end
    ends = sinks.write_parquet(records.select(end.alias("window_end")).distinct(), work_path(spark, "changed-windows"))
    changed = rest.withColumn("window_end", end).join(ends, "window_end", "left_semi")
    cells = W.top_window_cells(W.window_counts(M.message_tags(changed)))
    H.replace_windows(spark, table, cells, ends.select(*W.cell_labels(F.col("window_end"))))
    erased = records.groupBy("status_id").agg(F.count("*").alias("n_records"))
    return notices.join(erased, "status_id", "left").select("status_id", "n_notices", F.coalesce("n_records", F.lit(0)).cast("bigint").alias("n_records"))


def author_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Who retweets, quotes and answers whom, and how often."""
    return R.author_interactions(inputs.messages(spark, base_dir), inputs.replies(spark, base_dir))


def conversation_threads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole conversations with their size, authors, duration and hashtags."""
    return R.conversation_threads(inputs.messages(spark, base_dir), inputs.replies(spark, base_dir))


def dedupe_message_copies(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Write one row per record id (with its copy count) and return the written table."""
    deduped = M.dedupe_copies(inputs.messages(spark, base_dir))
    return sinks.write_parquet(deduped, sinks.output_path(spark, "messages-deduped", path))


def dedupe_status_resends(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statuses delivered under several record ids, with the earliest record of each."""
    return M.status_resends(inputs.messages(spark, base_dir))


def message_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct hashtags of each message from the standard entity paths, lower-cased."""
    return M.message_tags(inputs.messages(spark, base_dir))


def message_tags_deep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hashtags found at any depth under ``entities``/``hashtags``, for backfills."""
    return M.deep_message_tags(inputs.messages(spark, base_dir))


def tag_case_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tags written in several raw forms that lower-case alike."""
    rows = M.message_tags(inputs.messages(spark, base_dir))
    per_tag = rows.groupBy("tag").agg(
        F.array_sort(F.collect_set("raw_tag")).alias("forms"), F.count(F.lit(1)).alias("n_rows")
    )
    return per_tag.where(F.size("forms") >= 2).select(
        "tag", F.size("forms").cast("bigint").alias("n_forms"), "forms", "n_rows"
    )


def embedded_tag_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per tag: messages carrying it, and how many carry it in their own entities."""
    rows = M.tag_rows_with_origin(inputs.messages(spark, base_dir))
    per_msg = rows.groupBy("tag", "msg_id").agg(F.max(F.col("own").cast("int")).alias("own"))
    per_tag = per_msg.groupBy("tag").agg(
        F.count(F.lit(1)).alias("n_messages"), F.sum("own").cast("bigint").alias("n_own")
    )
    return per_tag.withColumn("n_embedded_only", F.col("n_messages") - F.col("n_own"))


def tags_per_message_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many status messages carry 0, 1, 2, ... hashtags."""
    return M.tags_per_message_histogram(inputs.messages(spark, base_dir))


def build_tag_occurrences_table(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Write tag occurrences partitioned by day and hour; a rerun replaces its partitions."""
    rows = M.message_tags(inputs.messages(spark, base_dir))
    out = rows.select(
        "msg_id", "ts", "raw_tag", "tag", F.to_date("ts").alias("day"), F.hour("ts").alias("hour")
    ).hint("rebalance", "day", "hour")
    return sinks.write_parquet(
        out, sinks.output_path(spark, "tag-occurrences", path), partition_by=("day", "hour"), mode="overwrite"
    )


def lang_tag_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages carrying each tag per payload language (null language is its own group)."""
    rows = M.tag_rows(inputs.messages(spark, base_dir), extra_doc={"lang": "$.lang"})
    return rows.groupBy("lang", "tag").agg(F.count_distinct("msg_id").alias("n_messages"))


def message_volume_per_window(spark: SparkSession, base_dir: str, size: str = WINDOW) -> DataFrame:
    """Per window of record time: rows, distinct messages, statuses and tagged messages."""
    facts = M.message_facts(inputs.messages(spark, base_dir))
    return M.volume_per_window(facts, size)


def topic_volume_per_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per stored topic name and hour: messages, readable statuses and tagged messages."""
    facts = M.message_facts(inputs.messages(spark, base_dir))
    return facts.groupBy("topic", F.date_trunc("hour", "ts").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count(F.when(F.col("kind") == "status", 1)).alias("n_status"),
        F.count(F.when(F.col("n_tags") > 0, 1)).alias("n_tagged"),
    )


def late_arrival_report(spark: SparkSession, base_dir: str, max_lag_seconds: int = 120) -> DataFrame:
    """Statuses that reached the topic more than ``max_lag_seconds`` after creation."""
    parsed = M.parse_messages(inputs.messages(spark, base_dir).select("msg_id", "ts", "value"))
    statuses = parsed.where(F.col("kind") == "status").select(
        "msg_id", P.created_at(F.col("doc")).alias("created_at"), "ts"
    )
    lag = (F.unix_micros("ts") - F.unix_micros("created_at")).cast("double") / F.lit(1e6)
    late = statuses.where(F.col("created_at").isNotNull()).withColumn("lag_seconds", lag)
    return late.where(F.col("lag_seconds") > max_lag_seconds).dropDuplicates(["msg_id"])


def out_of_order_records(
    spark: SparkSession, base_dir: str, min_behind_seconds: int = 60, block: int = 100_000
) -> DataFrame:
    """Records whose time is more than ``min_behind_seconds`` behind an earlier offset.

    The running maximum of ``ts`` along each topic partition is computed in two levels so
    no task has to hold a whole partition: offsets are cut into blocks of ``block``, each
    block's maximum is taken, a running maximum over the (much smaller) block table gives
    each block the maximum of all earlier blocks, and a window inside each block adds the
    earlier offsets of the same block.
    """
    rows = inputs.messages(spark, base_dir).select("msg_id", "source_partition", "source_offset", "ts")
    rows = rows.dropDuplicates(["msg_id"]).withColumn("_block", F.floor(F.col("source_offset") / block))
    earlier_blocks = Window.partitionBy("source_partition").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    blocks = rows.groupBy("source_partition", "_block").agg(F.max("ts").alias("_bmax"))
    blocks = blocks.select("source_partition", "_block", F.max("_bmax").over(earlier_blocks).alias("_before"))
    within = Window.partitionBy("source_partition", "_block").orderBy("source_offset").rangeBetween(
        Window.unboundedPreceding, -1
    )
    scanned = rows.withColumn("_inside", F.max("ts").over(within)).join(blocks, ["source_partition", "_block"])
    prior = F.greatest("_inside", "_before")
    behind = (F.unix_micros("max_prior_ts") - F.unix_micros("ts")).cast("double") / F.lit(1e6)
    out = scanned.withColumn("max_prior_ts", prior).withColumn("behind_seconds", behind)
    return out.where(F.col("behind_seconds") > min_behind_seconds).select(
        "msg_id", "source_partition", "source_offset", "ts", "max_prior_ts", "behind_seconds"
    )
