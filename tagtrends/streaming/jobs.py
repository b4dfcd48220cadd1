"""Streaming jobs: each builds a streaming query over a message stream and starts it.

Exactly-once output comes from two rules. Per-batch outputs are written under a
``batch_id`` partition with dynamic overwrite, so a replayed batch replaces its own earlier
output. Result tables are recomputed for the partitions a batch touched and overwritten
as whole partitions. Copies of a record are dropped by streaming deduplication on
``msg_id``; its state grows with the number of distinct records and lives in RocksDB, on
the executors' disks, unless the session names another state store.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagtrends.functions import payload as P
from tagtrends.operators import history as H
from tagtrends.operators import keywords as K
from tagtrends.operators import messages as M
from tagtrends.operators import windows as W

Trigger = dict[str, object]
AVAILABLE_NOW: Trigger = {"availableNow": True}
EVERY_SECOND: Trigger = {"processingTime": "1 second"}


def _start(
    stream: DataFrame, checkpoint: str, on_batch: Callable[[DataFrame, int], None], trigger: Trigger, name: str
) -> StreamingQuery:
    return (
        stream.writeStream.queryName(name)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(on_batch)
        .trigger(**trigger)
        .start()
    )


def write_batch_part(df: DataFrame, path: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write one batch's rows under ``batch_id``, replacing what a replay of it wrote."""
    out = df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    overwrite_partitions(out, path, (*partition_by, "batch_id"))


def merge_part(
    df: DataFrame,
    path: str,
    batch_id: int,
    keys: tuple[str, ...],
    values: list[str],
    folders: tuple[str, ...] = ("day", "hour"),
    max_parts: int = 32,
) -> DataFrame:
    """Add one batch's rows, and return them merged with what earlier batches had in their folders.

    ``values`` aggregate the rows of equal ``folders`` and ``keys``. Each keeps its column's
    name and must allow merging in steps, as sums, least and greatest values do. The result
    also has ``last_batch``, the last batch with a row for these keys.

    Every folder holds one part per batch. After ``max_parts`` parts a batch adds a snapshot of
    all rows so far, and later ones read the newest snapshot and the parts after it. So a
    batch costs the same however long the stream has run, and rows of any age still count. A
    replayed batch reads only what came before it. Replaced parts and snapshots stay on disk.
    The names of the touched folders reach the driver, one per hour that the batch has rows for.
    """
    spark = df.sparkSession
    df = df.withColumn("last_batch", F.lit(batch_id).cast("bigint")).persist()
    write_batch_part(df.withColumn("snapshot", F.lit(0)), path, batch_id, (*folders, "snapshot"))
    touched = ["/".join(f"{c}={r[c]}" for c in folders) for r in df.select(*folders).distinct().collect()]
    df.unpersist()
    reader = spark.read.schema(df.schema).option("basePath", path)
    if not touched:
        return spark.createDataFrame([], df.schema)
    written = defaultdict(set)
    for file in reader.parquet(*(f"{path}/{folder}" for folder in touched)).inputFiles():
        folder, snapshot, batch = re.search(r"([^/]+(?:/[^/]+){%d})/snapshot=(\d)/batch_id=(\d+)/" % (len(folders) - 1), file).groups()
        written[folder, int(snapshot)].add(int(batch))
    places, full = [], []
    for folder in touched:
        last = max((b for b in written[folder, 1] if b < batch_id), default=-1)
        parts = [b for b in written[folder, 0] if last < b <= batch_id]
        places += [f"{path}/{folder}/snapshot=0/batch_id={b}" for b in parts]
        if last >= 0:
            places.append(f"{path}/{folder}/snapshot=1/batch_id={last}")
        if len(parts) >= max_parts:
            full.append(folder)
    merged = reader.parquet(*places).groupBy(*folders, *keys).agg(*map(F.expr, values), F.max("last_batch").alias("last_batch"))
    if full:
        name = F.concat_ws("/", *(F.concat(F.lit(f"{c}="), F.col(c).cast("string")) for c in folders))
        snapshot = merged.where(name.isin(full)).select(*df.columns, F.lit(1).alias("snapshot"))
        write_batch_part(snapshot, path, batch_id, (*folders, "snapshot"))
    return merged


def overwrite_partitions(df: DataFrame, path: str, partition_by: tuple[str, ...]) -> None:
    """Replace the partitions of ``path`` that ``df`` holds; others stay as they are."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)


# ---------------------------------------------------------------------------------------
# Deduplication and routing


def dedupe_messages(stream: DataFrame, output: str, checkpoint: str, trigger: Trigger = AVAILABLE_NOW) -> StreamingQuery:
    """Append each record once to the Parquet folder ``output``; later copies are dropped."""
    deduped = stream.dropDuplicates(["msg_id"])
    return (
        deduped.writeStream.queryName("dedupe_messages")
        .format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def quarantine_invalid(
    stream: DataFrame, quarantine: str, readable: str, checkpoint: str, trigger: Trigger = AVAILABLE_NOW
) -> list[StreamingQuery]:
    """Route unreadable payloads to ``quarantine`` (one row per record) and pass the rest on.

    Parsing never raises, so a bad payload cannot stop the stream. Two queries share the
    source: the quarantine branch deduplicates only the (few) bad records.
    """
    reason = P.invalid_reason("value", P.parse_document("value"))
    flagged = stream.withColumn("reason", reason)
    bad = flagged.where(F.col("reason").isNotNull()).select("msg_id", "ts", "reason", "value").dropDuplicates(["msg_id"])
    good = flagged.where(F.col("reason").isNull()).drop("reason")
    q1 = (
        bad.writeStream.queryName("quarantine").format("parquet").option("path", quarantine)
        .option("checkpointLocation", f"{checkpoint}/quarantine").trigger(**trigger).start()
    )
    q2 = (
        good.writeStream.queryName("readable").format("parquet").option("path", readable)
        .option("checkpointLocation", f"{checkpoint}/readable").trigger(**trigger).start()
    )
    return [q1, q2]


def route_topics(
    stream: DataFrame, topics: DataFrame, output: str, checkpoint: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Route each message to every active topic whose keywords it matches.

    Each batch matches its own messages against all phrases. Every (topic, record) pair is
    written once, into a folder per topic.
    """
    active = topics.where(F.col("active"))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        matches = K.keyword_matches(batch, active).select("topic_id", "msg_id")
        write_batch_part(matches.join(batch, "msg_id"), output, batch_id, ("topic_id",))
        batch.unpersist()

    return _start(stream.select("msg_id", "ts", "value").dropDuplicates(["msg_id"]), checkpoint, on_batch, trigger, "route_topics")


# ---------------------------------------------------------------------------------------
# Window counts and the trend history

TOTAL = "sum(cnt) AS cnt"


def window_counts(stream: DataFrame, output: str, work: str, checkpoint: str, trigger: Trigger = AVAILABLE_NOW) -> StreamingQuery:
    """Keep ``output`` equal to the tag counts of every 120-second window seen so far.

    Each batch's counts are merged with those of the hours that it touched, and these
    partitions of ``output`` overwritten. No row is dropped as late.
    """

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        counts = W.window_counts(M.exploded_tags(batch))
        part = counts.select(*W.cell_labels(F.col("window_end"))[:2], "window_start", "window_end", "tag", "cnt")
        totals = merge_part(part, f"{work}/window-counts", batch_id, ("window_start", "window_end", "tag"), [TOTAL])
        overwrite_partitions(totals.drop("last_batch"), output, ("day", "hour"))

    return _start(M.read_once(stream).dropDuplicates(["msg_id"]), checkpoint, on_batch, trigger, "window_counts")


def hashtag_history(
    stream: DataFrame,
    table: str,
    work: str,
    checkpoint: str,
    k: int = 10,
    trigger: Trigger = AVAILABLE_NOW,
    hour_totals: str | None = None,
) -> StreamingQuery:
    """Count tags per 120-second window, keep each window's top ``k`` and upsert them as cells.

    Per batch: unreadable payloads are flagged to a quarantine folder; the batch's window
    counts are merged with earlier ones; every window the batch touched is ranked again and
    its cells replaced in ``table`` (later writes win; cells that left the top
    ``k`` get deletion markers); a console-style report of those windows is written. With
    ``hour_totals``, the hourly totals of the touched hours are recomputed from the history
    and their partitions of that folder replaced, for a live dashboard.
    """

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        bad = batch.where(F.col("reason").isNotNull()).drop("raw_tags")
        write_batch_part(bad, f"{work}/quarantine", batch_id)
        counts = W.window_counts(M.exploded_tags(batch))
        part = counts.select(*W.cell_labels(F.col("window_end")), "window_end", "tag", "cnt")
        every = merge_part(part, f"{work}/history-counts", batch_id, ("minute", "window_end", "tag"), [TOTAL]).persist()
        touched = every.where(F.col("last_batch") == batch_id).select("window_end").distinct()
        totals = every.join(touched, "window_end", "left_semi").select("window_end", "tag", "cnt").persist()
        slots = touched.select(*W.cell_labels(F.col("window_end")))
        H.replace_windows(spark, table, W.top_window_cells(totals, k), slots)
        write_batch_part(W.window_report(totals, k), f"{work}/report", batch_id)
        if hour_totals is not None:
            hours = slots.select("day", "hour").distinct()
            current = H.current_cells(H.read_history(spark, table).join(hours, ["day", "hour"], "left_semi"))
            overwrite_partitions(H.hourly_totals(current), hour_totals, ("day", "hour"))
        totals.unpersist()
        every.unpersist()
        batch.unpersist()

    # Payloads are read before copies are dropped, so only what counting needs is shuffled.
    return _start(M.read_once(stream).dropDuplicates(["msg_id"]), checkpoint, on_batch, trigger, "hashtag_history")


def topic_trends(
    stream: DataFrame, topics: DataFrame, table: str, work: str, checkpoint: str, k: int = 10, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Run the service for every active topic: filter by keywords, publish, count, store.

    Each batch adds the payloads that match a topic to its folder of ``work/published``,
    recounts the topic's windows that it touched, and replaces their top ``k`` cells in
    ``table``, a history with topics. A topic's cells depend on its own messages alone.
    """
    active = topics.where(F.col("active"))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        matches = K.keyword_matches(batch, active).select("topic_id", "msg_id").persist()
        write_batch_part(matches.join(batch, "msg_id"), f"{work}/published", batch_id, ("topic_id",))
        read = M.read_once(batch)
        write_batch_part(read.where(F.col("reason").isNotNull()).drop("raw_tags"), f"{work}/quarantine", batch_id)
        end = F.window("ts", W.WINDOW).end.alias("window_end")
        counts = M.exploded_tags(read).join(matches, "msg_id").groupBy("topic_id", end, "tag").agg(F.count("*").alias("cnt"))
        part = counts.select("topic_id", *W.cell_labels(F.col("window_end")), "window_end", "tag", "cnt")
        keys = ("topic_id", "minute", "window_end", "tag")
        every = merge_part(part, f"{work}/topic-counts", batch_id, keys, [TOTAL]).persist()
        touched = every.where(F.col("last_batch") == batch_id).select("topic_id", "window_end").distinct()
        totals = every.join(touched, ["topic_id", "window_end"], "left_semi")
        cells = W.top_k(totals, k, ["topic_id", "window_end"]).select("topic_id", *W.cell_labels(F.col("window_end")), "tag", "cnt")
        H.replace_windows(batch.sparkSession, table, cells, touched.select("topic_id", *W.cell_labels(F.col("window_end"))))
        every.unpersist()
        matches.unpersist()
        batch.unpersist()

    return _start(stream.select("msg_id", "ts", "value").dropDuplicates(["msg_id"]), checkpoint, on_batch, trigger, "topic_trends")


def message_volume(stream: DataFrame, output: str, work: str, checkpoint: str, trigger: Trigger = AVAILABLE_NOW) -> StreamingQuery:
    """Keep ``output`` equal to the per-window record and message volumes seen so far.

    Batches keep message-grain facts (window, record id, copies in the batch, kind,
    tagged), so copies that arrive in different batches still count once; the touched
    hours are re-aggregated and their partitions of ``output`` overwritten. No state store.
    """
    facts_of = ["sum(n_rows) AS n_rows", "max(kind) AS kind", "max(n_tags) AS n_tags"]

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        facts = M.message_facts(batch).withColumn("window_end", F.window("ts", W.WINDOW).end)
        part = facts.select(*W.cell_labels(F.col("window_end"))[:2], "window_end", "msg_id", "n_rows", "kind", "n_tags")
        per_msg = merge_part(part, f"{work}/volumes", batch_id, ("window_end", "msg_id"), facts_of)
        volume = per_msg.groupBy("day", "hour", "window_end").agg(
            F.sum("n_rows").cast("bigint").alias("n_rows"),
            F.count(F.lit(1)).alias("n_messages"),
            F.count(F.when(F.col("kind") == "status", 1)).alias("n_status"),
            F.count(F.when(F.col("n_tags") > 0, 1)).alias("n_tagged"),
        )
        overwrite_partitions(volume, output, ("day", "hour"))

    return _start(stream, checkpoint, on_batch, trigger, "message_volume")


def tag_first_seen(
    stream: DataFrame, output: str, work: str, checkpoint: str, buckets: int = 64, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Keep ``output`` holding each tag's first appearance and message count.

    Tags are spread over ``buckets`` hash buckets; each batch merges its per-tag summary with
    the buckets it touched and rewrites these. A late row with an earlier time moves the
    tag's first appearance back.
    """
    bucket = F.pmod(F.xxhash64("tag"), F.lit(buckets)).cast("int")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        rows = M.exploded_tags(batch)
        per_msg = rows.groupBy("tag", "msg_id").agg(F.min("ts").alias("ts"))
        part = per_msg.groupBy("tag").agg(
            F.min(F.struct("ts", "msg_id")).alias("first"), F.count(F.lit(1)).alias("n")
        ).withColumn("bucket", bucket)
        earliest = ["min(first) AS first", "sum(n) AS n"]
        merged = merge_part(part, f"{work}/first-seen", batch_id, ("tag",), earliest, ("bucket",))
        out = merged.select(
            "bucket", "tag", F.col("first.ts").alias("first_ts"), F.col("first.msg_id").alias("first_msg_id"), F.col("n").alias("n_messages")
        )
        overwrite_partitions(out, output, ("bucket",))

    return _start(M.read_once(stream).dropDuplicates(["msg_id"]), checkpoint, on_batch, trigger, "tag_first_seen")


def event_time_windows(
    stream: DataFrame,
    output: str,
    checkpoint: str,
    size: str = W.WINDOW,
    delay: str = "10 minutes",
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Tag counts per window of the status creation time, emitted once the watermark passes.

    Records whose creation time is more than ``delay`` behind the latest seen are dropped,
    which bounds the state to the open windows.
    """
    parsed = M.with_tags(M.parse_messages(stream.select("msg_id", "ts", "value")))
    rows = parsed.select(
        "msg_id", P.created_at(F.col("doc")).alias("event_ts"), F.explode_outer("raw_tags").alias("raw_tag")
    ).where(F.col("event_ts").isNotNull() & F.col("raw_tag").isNotNull())
    rows = rows.withWatermark("event_ts", delay).dropDuplicatesWithinWatermark(["msg_id", "raw_tag"])
    rows = rows.select("event_ts", P.normalise_tag(F.col("raw_tag")).alias("tag"))
    counts = rows.groupBy(F.window("event_ts", size).alias("w"), "tag").agg(F.count(F.lit(1)).alias("cnt"))
    out = counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "tag", "cnt")
    return (
        out.writeStream.queryName("event_time_windows").outputMode("append").format("parquet")
        .option("path", output).option("checkpointLocation", checkpoint).trigger(**trigger).start()
    )
