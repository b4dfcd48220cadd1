"""Streaming jobs run over the message archive until it is fully read, then read back.

Each job replays the archive as a stream (``availableNow``), with its checkpoint and
outputs in fresh folders under the shared root unless given, and returns its final output.
Run again with the same folders, a job resumes from its checkpoint.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtrends.operators import history as H
from tagtrends.operators.windows import day_hour_key
from tagtrends.plans import inputs
from tagtrends.session import work_path
from tagtrends.sources.tables import MESSAGES_SCHEMA
from tagtrends.streaming import jobs as J
from tagtrends.streaming.source import message_stream


def _folders(spark: SparkSession, name: str, work: str | None) -> str:
    return work or work_path(spark, name)


def _run(queries) -> None:
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()


def _messages_path(base_dir: str) -> str:
    return f"{base_dir.rstrip('/')}/messages.parquet"


def stream_dedupe_messages(spark: SparkSession, base_dir: str, work: str | None = None, source: str | None = None) -> DataFrame:
    """Each record once, in a deduplicated table fed by the stream."""
    work = _folders(spark, "stream-dedupe", work)
    _run(J.dedupe_messages(message_stream(spark, source or _messages_path(base_dir)), f"{work}/out", f"{work}/checkpoint"))
    return spark.read.schema(MESSAGES_SCHEMA).parquet(f"{work}/out")


def stream_quarantine_invalid(spark: SparkSession, base_dir: str, work: str | None = None, source: str | None = None) -> DataFrame:
    """The quarantine table of unreadable payloads, fed by the stream."""
    work = _folders(spark, "stream-quarantine", work)
    stream = message_stream(spark, source or _messages_path(base_dir))
    _run(J.quarantine_invalid(stream, f"{work}/quarantine", f"{work}/readable", f"{work}/checkpoint"))
    return spark.read.schema("msg_id bigint, ts timestamp, reason string, value string").parquet(f"{work}/quarantine")


def stream_topic_routing(spark: SparkSession, base_dir: str, work: str | None = None, source: str | None = None) -> DataFrame:
    """(topic, record) pairs routed by keyword match, fed by the stream."""
    work = _folders(spark, "stream-routing", work)
    stream = message_stream(spark, source or _messages_path(base_dir))
    _run(J.route_topics(stream, inputs.topics(spark, base_dir), f"{work}/out", f"{work}/checkpoint"))
    out = spark.read.schema("msg_id bigint, ts timestamp, value string, topic_id bigint").parquet(f"{work}/out")
    return out.select("topic_id", "msg_id", "ts", "value")


def stream_window_counts(spark: SparkSession, base_dir: str, work: str | None = None, source: str | None = None) -> DataFrame:
    """Tag counts per 120-second window, kept current by the stream."""
    work = _folders(spark, "stream-window-counts", work)
    stream = message_stream(spark, source or _messages_path(base_dir))
    _run(J.window_counts(stream, f"{work}/out", work, f"{work}/checkpoint"))
    return spark.read.schema("window_start timestamp, window_end timestamp, tag string, cnt bigint, day date, hour int").parquet(f"{work}/out").select("window_start", "window_end", "tag", "cnt")


def _history_stream(spark: SparkSession, base_dir: str, work: str, source: str | None, hour_totals: str | None = None) -> str:
    # The table name follows from the work folder, so a rerun reopens the same history.
    table = f"history_{hashlib.sha1(work.encode()).hexdigest()[:12]}"
    H.create_history(spark, table, f"{work}/history")
    stream = message_stream(spark, source or _messages_path(base_dir))
    _run(J.hashtag_history(stream, table, work, f"{work}/checkpoint", hour_totals=hour_totals))
    return table


def stream_hashtag_history(spark: SparkSession, base_dir: str, work: str | None = None, source: str | None = None) -> DataFrame:
    """The history table's current view after streaming the archive's window leaders into it."""
    work = _folders(spark, "stream-history", work)
    table = _history_stream(spark, base_dir, work, source)
    return H.current_cells(H.read_history(spark, table)).select(*H.CELL_KEY, "cnt")


def tracked_topic_trends(spark: SparkSession, base_dir: str, work: str | None = None, source: str | None = None) -> DataFrame:
    """Hourly word clouds of every tracked topic, from the history that its own stream keeps."""
    work = _folders(spark, "topic-trends", work)
    table = f"topic_history_{hashlib.sha1(work.encode()).hexdigest()[:12]}"
    stream, topics = message_stream(spark, source or _messages_path(base_dir)), inputs.topics(spark, base_dir)
    H.create_history(spark, table, f"{work}/history", topics=True)
    _run(J.topic_trends(stream, topics, table, work, f"{work}/checkpoint"))
    hour = day_hour_key(F.col("day"), F.col("hour")).alias("hour_key")
    totals = H.current_cells(H.read_history(spark, table)).groupBy("topic_id", hour, "tag").agg(F.sum("cnt").cast("bigint").alias("total"))
    names = topics.select("topic_id", F.col("name").alias("topic"))
    return H.cloud_weights(totals.join(names, "topic_id")).select("topic_id", "topic", "hour_key", "tag", "total", "size")


def stream_hour_to_date(spark: SparkSession, base_dir: str, work: str | None = None, source: str | None = None) -> DataFrame:
    """Hourly totals of the window leaders, kept current by the history stream."""
    work = _folders(spark, "stream-hour-to-date", work)
    _history_stream(spark, base_dir, work, source, hour_totals=f"{work}/hour-totals")
    return spark.read.schema("hour_key string, tag string, total bigint, day date, hour int").parquet(f"{work}/hour-totals").select("hour_key", "tag", "total")


def stream_window_report(spark: SparkSession, base_dir: str, work: str | None = None, source: str | None = None) -> DataFrame:
    """Per window: distinct-tag count and top-ten line, as the history stream last printed it.

    Each batch reports every window it touched; a window that spans batches is reported
    again with its updated counts, so the report of the latest batch per window is kept.
    """
    work = _folders(spark, "stream-report", work)
    _history_stream(spark, base_dir, work, source)
    parts = spark.read.schema("window_end timestamp, n_tags bigint, report string, batch_id bigint").parquet(f"{work}/report")
    latest = parts.groupBy("window_end").agg(F.max_by(F.struct("n_tags", "report"), "batch_id").alias("r"))
    return latest.select("window_end", "r.n_tags", "r.report")


def stream_message_volume(spark: SparkSession, base_dir: str, work: str | None = None, source: str | None = None) -> DataFrame:
    """Per-window record and message volumes, kept current by the stream."""
    work = _folders(spark, "stream-volume", work)
    stream = message_stream(spark, source or _messages_path(base_dir))
    _run(J.message_volume(stream, f"{work}/out", work, f"{work}/checkpoint"))
    return spark.read.schema("window_end timestamp, n_rows bigint, n_messages bigint, n_status bigint, n_tagged bigint, day date, hour int").parquet(f"{work}/out").select("window_end", "n_rows", "n_messages", "n_status", "n_tagged")


def stream_tag_first_seen(spark: SparkSession, base_dir: str, work: str | None = None, source: str | None = None) -> DataFrame:
    """Each tag's first appearance and message count, kept current by the stream."""
    work = _folders(spark, "stream-first-seen", work)
    stream = message_stream(spark, source or _messages_path(base_dir))
    _run(J.tag_first_seen(stream, f"{work}/out", work, f"{work}/checkpoint"))
    return spark.read.schema("tag string, first_ts timestamp, first_msg_id bigint, n_messages bigint, bucket int").parquet(f"{work}/out").select("tag", "first_ts", "first_msg_id", "n_messages")


def stream_event_time_windows(
    spark: SparkSession, base_dir: str, work: str | None = None, source: str | None = None, delay: str = "10 minutes"
) -> DataFrame:
    """Tag counts per window of creation time, for windows the watermark has closed."""
    work = _folders(spark, "stream-event-time", work)
    stream = message_stream(spark, source or _messages_path(base_dir))
    _run(J.event_time_windows(stream, f"{work}/out", f"{work}/checkpoint", delay=delay))
    return spark.read.schema("window_start timestamp, window_end timestamp, tag string, cnt bigint").parquet(f"{work}/out")
