"""Keyword matching, ingest and topic reports against brute-force Python."""

from __future__ import annotations

import collections
from collections import Counter
from datetime import datetime

import pytest
from tagtrends.sources.sinks import addressed, broker_records
from tagtrends.sources.tables import MESSAGES_SCHEMA, broker_messages
from tests.conftest import data_dir

FOLDERS = ["sf0.001", "odd"]


def test_publish_round_trip_keeps_payloads(spark, scratch):
    import os

    from tagtrends.plans import inputs
    from tagtrends.sources.sinks import publish_messages

    base = data_dir("odd")
    messages = inputs.messages(spark, base)
    out = os.path.join(scratch, "published")
    publish_messages(messages, out)
    back = spark.read.parquet(out)
    assert sorted(map(tuple, back.select("msg_id", "value", "topic").collect()), key=repr) == sorted(
        map(tuple, messages.select("msg_id", "value", "topic").collect()), key=repr
    )
    publish_messages(messages.select("msg_id", "value"), out)
    assert {r.topic for r in spark.read.parquet(out).select("topic").distinct().collect()} >= {"tweettopic"}
    assert spark.read.parquet(out).count() == 2 * messages.count()


def test_broker_records_keep_payload_and_get_ordered_ids(spark):
    """Records shaped like a broker's; the payloads are made up."""
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
    at = datetime(2026, 3, 2, 8)
    places = [("b", 0, 0), ("a", 1, 0), ("a", 0, 2**44 - 1), ("a", 0, 3), ("b", 4095, 5)]
    records = [(None, b'{"user": {"id": 7}}' if o else None, t, p, o, at, 0) for t, p, o in places]
    got = broker_messages(spark.createDataFrame(records, schema), ["a", "b"])
    assert [(f.name, f.dataType) for f in got.schema] == [(f.name, f.dataType) for f in MESSAGES_SCHEMA]
    rows = got.orderBy("msg_id").collect()
    assert [(r.topic, r.source_partition, r.source_offset) for r in rows] == sorted(places)
    assert {(r.author_id, r.value) for r in rows} == {(7, '{"user": {"id": 7}}'), (None, None)}
    sent = broker_records(addressed(got, "")).collect()
    assert Counter((r.value, r.topic) for r in sent) == Counter((r[1], r[2]) for r in records)
    for odd in [("c", 0, 0), ("a", 4096, 0), ("a", 0, 2**44)]:
        with pytest.raises(Exception, match="No record id"):
            broker_messages(spark.createDataFrame([(None, b"", *odd, at, 0)], schema), ["a", "b"]).collect()
