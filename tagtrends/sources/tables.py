"""Declared schemas and readers for the service's tables.

Every read uses a declared schema, so no job pays for (or depends on) schema inference,
and a malformed file fails loudly instead of silently changing column types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MESSAGES_SCHEMA = StructType(
    [
        StructField("msg_id", LongType()),
        StructField("topic", StringType()),
        StructField("source_partition", IntegerType()),
        StructField("source_offset", LongType()),
        StructField("ts", TimestampType()),
        StructField("author_id", LongType()),
        StructField("value", StringType()),
    ]
)

TOPICS_SCHEMA = StructType(
    [
        StructField("topic_id", LongType()),
        StructField("name", StringType()),
        StructField("keywords", StringType()),
        StructField("active", BooleanType()),
        StructField("created_at", TimestampType()),
    ]
)

HISTORY_SCHEMA = StructType(
    [
        StructField("day", DateType()),
        StructField("hour", IntegerType()),
        StructField("minute", IntegerType()),
        StructField("tag", StringType()),
        StructField("cnt", LongType()),
        StructField("version", LongType()),
    ]
)

LEGACY_ROWS_SCHEMA = StructType(
    [
        StructField("row_key", StringType()),
        StructField(
            "cells",
            ArrayType(
                StructType(
                    [
                        StructField("qualifier", StringType()),
                        StructField("value", BinaryType()),
                        StructField("written", TimestampType()),
                    ]
                )
            ),
        ),
    ]
)

RELEVANCE_LABELS_SCHEMA = StructType(
    [
        StructField("msg_id", LongType()),
        StructField("label", IntegerType()),
        StructField("annotator", StringType()),
        StructField("labeled_at", TimestampType()),
    ]
)

REPLIES_SCHEMA = StructType(
    [
        StructField("msg_id", LongType()),
        StructField("parent_msg_id", LongType()),
        StructField("parent_author_id", LongType()),
    ]
)

HOURLY_ROLLUPS_SCHEMA = StructType(
    [
        StructField("writer_id", LongType()),
        StructField("hour_start", TimestampType()),
        StructField("tag", StringType()),
        StructField("total", LongType()),
        StructField("written_at", TimestampType()),
    ]
)

SCHEMAS = {
    "messages": MESSAGES_SCHEMA,
    "topics": TOPICS_SCHEMA,
    "trend_cells": HISTORY_SCHEMA,
    "legacy_rows": LEGACY_ROWS_SCHEMA,
    "relevance_labels": RELEVANCE_LABELS_SCHEMA,
    "replies": REPLIES_SCHEMA,
    "hourly_rollups": HOURLY_ROLLUPS_SCHEMA,
}


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def read_messages(
    spark: SparkSession,
    path: str,
    format: str = "parquet",
    options: dict[str, str] | None = None,
    streaming: bool = False,
) -> DataFrame:
    """Read the message archive or topic, as a batch or a stream.

    ``format="kafka"`` reads the broker topics listed in the option ``subscribe`` (see
    :func:`broker_messages`); any file format reads rows already in the message layout.
    """
    reader = spark.readStream if streaming else spark.read
    reader = reader.format(format).options(**(options or {}))
    if format == "kafka":
        return broker_messages(reader.load(), [t.strip() for t in options["subscribe"].split(",")])
    return reader.schema(MESSAGES_SCHEMA).load(path)


#: Bits of a record id that hold the partition and the offset; the topic's place comes first.
PARTITION_BITS, OFFSET_BITS = 12, 44


def broker_messages(records: DataFrame, topics: list[str]) -> DataFrame:
    """Map broker records onto the message columns: payload as text, record time as ``ts``.

    ``msg_id`` joins the topic's place in ``topics``, the partition and the offset, so no two
    records share an id, a record read again keeps its own, and ids follow the offsets of
    a partition. New topics belong at the end of the list. It has room for 128 topics of 4,096
    partitions with 17 trillion records each; a record beyond that, or of a topic that is not
    listed, stops the job instead of taking another record's id.
    """
    place = F.array_position(F.array(*map(F.lit, topics)), F.col("topic")) - 1
    number, offset = F.col("partition").cast("bigint"), F.col("offset")
    fits = place.between(0, 127) & number.between(0, 2**PARTITION_BITS - 1) & offset.between(0, 2**OFFSET_BITS - 1)
    joined = F.shiftleft(F.shiftleft(place, PARTITION_BITS) + number, OFFSET_BITS) + offset
    payload = F.col("value").cast("string")
    return records.select(
        F.when(fits, joined).otherwise(F.raise_error(F.concat(F.lit("No record id for topic "), "topic")).cast("bigint")).alias("msg_id"),
        "topic",
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
        F.col("timestamp").alias("ts"),
        F.try_variant_get(F.try_parse_json(payload), "$.user.id", "bigint").alias("author_id"),
        payload.alias("value"),
    )
