"""Record-level operators: parse, classify, deduplicate and extract hashtags.

Sink retries leave identical copies of a record (same ``msg_id``). Rather than shuffling
whole payloads to drop copies first, each row is parsed where it lies (a narrow step) and
only the small derived rows (ids, tags, flags) are shuffled to collapse the copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtrends.functions import payload as P


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add ``doc`` (the payload as VARIANT, null when unreadable) and ``kind``."""
    doc = P.parse_document("value")
    return messages.withColumn("doc", doc).withColumn("kind", P.payload_kind("value", F.col("doc")))


def with_tags(parsed: DataFrame, paths=P.STANDARD_HASHTAGS) -> DataFrame:
    """Add ``raw_tags``: the message's distinct non-empty hashtag texts from ``paths``."""
    return parsed.withColumn("raw_tags", P.distinct_tags(P.hashtag_texts(F.col("doc"), paths)))


def validate_messages(messages: DataFrame) -> DataFrame:
    """One row per record id: how many copies were stored and the payload's kind."""
    parsed = parse_messages(messages.select("msg_id", "value"))
    return parsed.groupBy("msg_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.max("kind").alias("kind")
    )


def invalid_payloads(messages: DataFrame) -> DataFrame:
    """Records whose payload is not a readable JSON object, with the reason, one per id."""
    reason = P.invalid_reason("value", P.parse_document("value"))
    bad = messages.select("msg_id", "ts", reason.alias("reason"), "value").where(F.col("reason").isNotNull())
    return bad.dropDuplicates(["msg_id"])


def readable_payloads(messages: DataFrame) -> DataFrame:
    """The records that downstream jobs may parse: the complement of ``invalid_payloads``."""
    reason = P.invalid_reason("value", P.parse_document("value"))
    return messages.where(reason.isNull())


def dedupe_copies(messages: DataFrame) -> DataFrame:
    """One row per record id with all its columns and ``n_copies``.

    Copies are identical, so grouping by every column keeps one of each; the map-side
    partial aggregation collapses copies before the shuffle.
    """
    cols = messages.columns
    return messages.groupBy(*cols).agg(F.count(F.lit(1)).alias("n_copies"))


def status_resends(messages: DataFrame) -> DataFrame:
    """Statuses delivered under several record ids, with the earliest record of each.

    A status is identified by its top-level integer ``id``; the earliest record is the one
    with the smallest ``ts``, then the smallest ``msg_id``.
    """
    parsed = parse_messages(messages.select("msg_id", "ts", "value"))
    statuses = parsed.where(F.col("kind") == "status").select(P.integer_field(F.col("doc"), "$.id").alias("status_id"), "msg_id", "ts")
    statuses = statuses.where("status_id is not null")
    per_record = statuses.dropDuplicates(["status_id", "msg_id"])
    return per_record.groupBy("status_id").agg(
        F.min(F.struct("ts", "msg_id")).getField("msg_id").alias("msg_id"),
        F.count(F.lit(1)).alias("n_records"),
    )


def tag_rows(
    messages: DataFrame,
    paths=P.STANDARD_HASHTAGS,
    extra: tuple[str, ...] = (),
    extra_doc: dict[str, str] | None = None,
) -> DataFrame:
    """One row per (record id, distinct raw tag): ``msg_id, ts, raw_tag, tag`` plus extras.

    ``extra`` names message columns to carry along (e.g. ``author_id``, ``topic``);
    ``extra_doc`` maps output names to JSON paths of string fields of the payload (e.g.
    ``{"lang": "$.lang"}``). Copies of a record give the same rows and are collapsed by the
    final distinct, which shuffles only these small rows.
    """
    extra_doc = extra_doc or {}
    parsed = with_tags(parse_messages(messages.select("msg_id", "ts", "value", *extra)), paths)
    doc_cols = [P.string_field(F.col("doc"), path).alias(name) for name, path in extra_doc.items()]
    names = [*extra, *extra_doc]
    # An outer explode plus a null test: a plain explode makes Spark add a filter on the
    # array's size, which would evaluate the whole extraction a second time.
    rows = parsed.select("msg_id", "ts", *extra, *doc_cols, F.explode_outer("raw_tags").alias("raw_tag"))
    rows = rows.where(F.col("raw_tag").isNotNull()).dropDuplicates(["msg_id", "raw_tag"])
    return rows.withColumn("tag", P.normalise_tag(F.col("raw_tag"))).select(
        "msg_id", "ts", "raw_tag", "tag", *names
    )


def read_once(messages: DataFrame) -> DataFrame:
    """What counting needs of each record, from one parse: ``msg_id, ts, raw_tags`` and, for
    unreadable payloads only, ``reason`` and ``value``. Works on streams."""
    parsed = with_tags(parse_messages(messages.select("msg_id", "ts", "value")))
    rows = parsed.select("msg_id", "ts", "raw_tags", P.invalid_reason("value", F.col("doc")).alias("reason"), "value")
    return rows.withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value")))


def exploded_tags(read: DataFrame) -> DataFrame:
    """``msg_id, ts, tag`` rows of records that :func:`read_once` gave, each record once."""
    rows = read.select("msg_id", "ts", F.explode_outer("raw_tags").alias("tag")).where(F.col("tag").isNotNull())
    return rows.withColumn("tag", P.normalise_tag(F.col("tag")))


def message_tags(messages: DataFrame) -> DataFrame:
    """Hashtags of each message from the four standard entity paths, lower-cased."""
    return tag_rows(messages)


def tag_rows_with_origin(messages: DataFrame) -> DataFrame:
    """Tag rows plus ``own``: whether the raw tag is in the message's own entities."""
    parsed = parse_messages(messages.select("msg_id", "ts", "value"))
    parsed = with_tags(parsed).withColumn(
        "own_tags", P.distinct_tags(P.hashtag_texts(F.col("doc"), (P.OWN_HASHTAGS,)))
    )
    rows = parsed.select("msg_id", "own_tags", F.explode_outer("raw_tags").alias("raw_tag"))
    rows = rows.where(F.col("raw_tag").isNotNull()).dropDuplicates(["msg_id", "raw_tag"])
    return rows.select(
        "msg_id",
        "raw_tag",
        P.normalise_tag(F.col("raw_tag")).alias("tag"),
        F.array_contains("own_tags", F.col("raw_tag")).alias("own"),
    )


def deep_message_tags(messages: DataFrame) -> DataFrame:
    """Tag rows with hashtags taken from any depth of the payload (see ``deep_hashtag_texts``).

    Only readable JSON objects are searched, so every row of ``message_tags`` is also a
    row here.
    """
    parsed = parse_messages(messages.select("msg_id", "ts", "value"))
    objects = parsed.where(F.col("kind") != "invalid").where(P.is_object_text("value"))
    raw = P.distinct_tags(P.deep_hashtag_texts(F.col("value")))
    rows = objects.select("msg_id", "ts", F.explode_outer(raw).alias("raw_tag")).where(F.col("raw_tag").isNotNull())
    rows = rows.dropDuplicates(["msg_id", "raw_tag"])
    return rows.select("msg_id", "ts", "raw_tag", P.normalise_tag(F.col("raw_tag")).alias("tag"))


def message_facts(messages: DataFrame) -> DataFrame:
    """One row per record id: ``ts, topic, author_id, n_rows`` (copies), ``kind``, ``n_tags``."""
    parsed = with_tags(parse_messages(messages.select("msg_id", "ts", "topic", "author_id", "value")))
    per_row = parsed.select("msg_id", "ts", "topic", "author_id", "kind", F.size("raw_tags").alias("n_tags"))
    return per_row.groupBy("msg_id").agg(
        F.min("ts").alias("ts"),
        F.min("topic").alias("topic"),
        F.min("author_id").alias("author_id"),
        F.count(F.lit(1)).alias("n_rows"),
        F.max("kind").alias("kind"),
        F.max("n_tags").alias("n_tags"),
    )


def volume_per_window(facts: DataFrame, size: str = "120 seconds") -> DataFrame:
    """Per window of record time: rows with copies, messages, statuses, tagged messages."""
    w = F.window("ts", size)
    return facts.groupBy(w.alias("w")).agg(
        F.sum("n_rows").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_messages"),
        F.count(F.when(F.col("kind") == "status", 1)).alias("n_status"),
        F.count(F.when(F.col("n_tags") > 0, 1)).alias("n_tagged"),
    ).select(F.col("w.end").alias("window_end"), "n_rows", "n_messages", "n_status", "n_tagged")


def tags_per_message_histogram(messages: DataFrame) -> DataFrame:
    """How many status messages carry 0, 1, 2, ... hashtags."""
    facts = message_facts(messages).where(F.col("kind") == "status")
    return facts.groupBy(F.col("n_tags").cast("bigint").alias("n_tags")).agg(
        F.count(F.lit(1)).alias("n_messages")
    )
