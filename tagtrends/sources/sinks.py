"""Writing job outputs to files and reading them back.

Outputs go to folders the caller names (or fresh folders under the session's shared
checkpoint root), as Parquet or JSON, optionally partitioned. Reading back what was written
lets a job return the sink's real content rather than the plan that produced it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagtrends.session import work_path


def output_path(spark: SparkSession, name: str, path: str | None = None) -> str:
    """``path`` when given, else a fresh folder for ``name`` under the shared root."""
    return path or work_path(spark, name)


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: list[str] | tuple[str, ...] = (),
    mode: str = "errorifexists",
) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the folder's content as read back.

    With ``mode="overwrite"`` and partition columns, only the partitions present in ``df``
    are replaced (dynamic partition overwrite), so a rerun over the same input replaces
    what it wrote before instead of appending to it.
    """
    spark = df.sparkSession
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
        if mode == "overwrite":
            writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def write_json(df: DataFrame, path: str, partition_by: list[str] | tuple[str, ...] = ()) -> None:
    """Write ``df`` as JSON lines at ``path``, one folder per partition value."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.json(path)


# Topic name used when a publisher is given an empty one, as the feed client does.
DEFAULT_TOPIC = "tweettopic"


def publish_messages(
    messages: DataFrame,
    path: str,
    format: str = "parquet",
    options: dict[str, str] | None = None,
    topic: str = "",
) -> None:
    """Publish payloads unchanged and unkeyed to ``topic``.

    With an empty ``topic``, rows keep their own ``topic`` column, or go to
    ``DEFAULT_TOPIC`` when they have none. ``format="kafka"`` sends each ``value`` as a record
    of its broker topic (``options`` hold the broker settings; ``path`` is unused). File formats
    write the message rows into ``path``, one folder per topic, next to what was there.
    """
    out = addressed(messages, topic)
    if format == "kafka":
        broker_records(out).write.format("kafka").options(**(options or {})).save()
        return
    out.write.mode("append").format(format).options(**(options or {})).partitionBy("topic").save(path)


def publish_stream(
    messages: DataFrame,
    path: str,
    checkpoint: str,
    format: str = "parquet",
    options: dict[str, str] | None = None,
    topic: str = "",
    trigger: dict[str, object] | None = None,
) -> StreamingQuery:
    """Publish a stream of messages as :func:`publish_messages` does, for as long as it runs.

    A batch starts each second unless ``trigger`` says otherwise. Started again with the same
    ``checkpoint``, publishing goes on after the last batch. Files then hold every message
    once; a broker may get those of an interrupted batch twice.
    """
    out = addressed(messages, topic)
    writer = broker_records(out).writeStream if format == "kafka" else out.writeStream.partitionBy("topic").option("path", path)
    writer = writer.format(format).options(**(options or {})).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "1 second"})).start()


def addressed(messages: DataFrame, topic: str = "") -> DataFrame:
    """Messages with the topic that they go to."""
    if topic or "topic" not in messages.columns:
        return messages.withColumn("topic", F.lit(topic or DEFAULT_TOPIC))
    return messages


def broker_records(messages: DataFrame) -> DataFrame:
    """Broker records of addressed messages: the payload's bytes and the topic, without a key."""
    return messages.select(F.col("value").cast("binary").alias("value"), "topic")
