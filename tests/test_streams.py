"""Streams equal their batch jobs, also when stopped and restarted from the checkpoint.

The archive is split into several files; a first run reads only some of them (one file
per batch), the rest arrive, and a second run resumes from the same checkpoint.
"""

from __future__ import annotations

import os
from collections import Counter
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pyspark.sql import functions as F

from tagtrends.plans import inputs, messages, streams, trends, windows
from tagtrends.sources.sinks import publish_stream
from tagtrends.streaming.jobs import merge_part
from tagtrends.streaming.source import message_stream
from tests import reference as ref
from tests.conftest import data_dir, rows_of, same_rows


@pytest.fixture(scope="module")
def split_archive(scratch):
    """The odd archive, shuffled into 4 files, plus the folder it will be streamed from."""
    src = data_dir("odd")
    table = pq.read_table(os.path.join(src, "messages.parquet"))
    order = sorted(range(table.num_rows), key=lambda i: (i * 7919) % table.num_rows)
    table = table.take(order)
    files = []
    folder = os.path.join(scratch, f"split-{os.getpid()}")
    os.makedirs(folder)
    step = (table.num_rows + 3) // 4
    for k in range(4):
        path = os.path.join(folder, f"part-{k}.parquet")
        pq.write_table(table.slice(k * step, step), path)
        files.append(path)
    return src, files


def _restarted(spark, job, split_archive, scratch, name):
    """Run ``job`` over the first two files, add the rest, run again on the same checkpoint."""
    src, files = split_archive
    source = os.path.join(scratch, f"stream-src-{name}")
    os.makedirs(source)
    work = os.path.join(scratch, f"stream-work-{name}")
    for path in files[:2]:
        os.link(path, os.path.join(source, os.path.basename(path)))
    job(spark, src, work=work, source=source)
    for path in files[2:]:
        os.link(path, os.path.join(source, os.path.basename(path)))
    return job(spark, src, work=work, source=source)


CASES = [
    ("window_counts", streams.stream_window_counts, windows.window_tag_counts),
    ("hashtag_history", streams.stream_hashtag_history, windows.top_window_cells),
    ("hour_to_date", streams.stream_hour_to_date, windows.hourly_trending_tags),
    ("report", streams.stream_window_report, windows.window_console_report),
    ("volume", streams.stream_message_volume, messages.message_volume_per_window),
    ("first_seen", streams.stream_tag_first_seen, trends.tag_first_seen),
    ("quarantine", streams.stream_quarantine_invalid, messages.quarantine_invalid_payloads),
    ("routing", streams.stream_topic_routing, None),
    ("dedupe", streams.stream_dedupe_messages, None),
]


def test_event_time_stream_drops_only_late_rows(spark, split_archive, scratch):
    """All files come in one batch, so only windows that the watermark leaves open are missing."""
    src = split_archive[0]
    out = rows_of(streams.stream_event_time_windows(spark, src, work=os.path.join(scratch, "event-time"), delay="10 minutes"))
    batch = rows_of(windows.event_time_window_counts(spark, src))
    closed = max(r[1] for r in batch) - timedelta(minutes=12)
    assert {r for r in batch if r[1] <= closed} <= set(out) <= set(batch)


def test_every_tracked_topic_has_its_own_history(spark, split_archive, scratch):
    """The word clouds follow from each topic's messages alone, also across a restart."""
    src, _ = split_archive
    pairs, cells = ref.keyword_pairs(src, active_only=True), Counter()
    seen = ref.message_tags(src)
    for topic, msg in pairs:
        for i, ts, _, tag in seen:
            if i == msg:
                cells[topic, ref.window_end(ts), tag] += 1
    totals = Counter()
    for topic, end in {k[:2] for k in cells}:
        own = sorted((-n, tag) for (t, e, tag), n in cells.items() if (t, e) == (topic, end))
        for n, tag in own[:10]:
            totals[topic, f"{end:%Y/%m/%d}:{end.hour}", tag] -= n
    names = {t["topic_id"]: t["name"] for t in ref.table(src, "topics")}
    expected = [(t, names[t], hour, tag, n, 9 + 0.09 * n) for (t, hour, tag), n in totals.items()]
    assert expected
    same_rows(rows_of(_restarted(spark, streams.tracked_topic_trends, split_archive, scratch, "topics")), expected)


def test_stream_survives_first_batch_without_tags(spark, scratch):
    # Made-up payloads: the first file holds no hashtag at all, the second one does.
    source = os.path.join(scratch, f"quiet-{os.getpid()}")
    os.makedirs(source)
    schema = pq.read_schema(os.path.join(data_dir("odd"), "messages.parquet"))
    work = os.path.join(scratch, f"quiet-work-{os.getpid()}")
    tagged = '{"text": "a", "entities": {"hashtags": [{"text": "New"}]}}'
    for i, (value, tags) in enumerate([('{"text": "a"}', set()), (tagged, {"new"})]):
        row = {"msg_id": i, "topic": "t", "source_partition": 0, "source_offset": i, "ts": datetime(2026, 3, 2), "author_id": None, "value": value}
        pq.write_table(pa.Table.from_pylist([row], schema=schema), os.path.join(source, f"part-{i}.parquet"))
        for job in (streams.stream_hashtag_history, streams.stream_window_counts, streams.stream_tag_first_seen, streams.stream_hour_to_date):
            rows = job(spark, data_dir("odd"), work=f"{work}-{job.__name__}", source=source).collect()
            assert {r.tag for r in rows} == tags, job.__name__


def test_batch_reads_one_snapshot_and_newer_parts(spark, scratch):
    """Sums stay right for old and new folders, whatever snapshots replaced, also in a replay."""
    path, seen = os.path.join(scratch, "merged-parts"), Counter()

    def add(batch, rows):
        df = spark.createDataFrame(rows, "day int, hour int, tag string, n long")
        return merge_part(df, path, batch, ("tag",), ["sum(n) AS n"], max_parts=3)

    for batch in range(9):
        rows = [(1, 0, "a", batch + 1), (1, batch % 2, "b", 1)]
        if batch == 8:
            rows.append((2, 5, "late", 7))
        for day, hour, tag, n in rows:
            seen[day, hour, tag] += n
        for _ in range(2):
            merged = add(batch, rows)
            touched = {r[:2] for r in rows}
            assert {(r.day, r.hour, r.tag): r.n for r in merged.collect()} == {k: n for k, n in seen.items() if k[:2] in touched}
            assert {(r.day, r.hour, r.tag) for r in merged.where(F.col("last_batch") == batch).collect()} == {r[:3] for r in rows}
        read = {os.path.dirname(f).split("day=1/hour=0/")[1] for f in merged.inputFiles() if "day=1/hour=0/" in f}
        assert len([f for f in read if "snapshot=1" in f]) == (batch > 2)
        assert len([f for f in read if "snapshot=0" in f]) <= 3
    assert add(9, []).count() == 0


def test_published_stream_goes_on_after_restart(spark, split_archive, scratch):
    src, files = split_archive
    source, out = os.path.join(scratch, "publish-src"), os.path.join(scratch, "publish-out")
    os.makedirs(source)
    for path in files:
        os.link(path, os.path.join(source, os.path.basename(path)))
        stream = message_stream(spark, source)
        publish_stream(stream, out, os.path.join(scratch, "publish-log"), trigger={"availableNow": True}).awaitTermination()
    columns = ["msg_id", "topic", "ts", "value"]
    same_rows(rows_of(spark.read.parquet(out).select(*columns)), rows_of(inputs.messages(spark, src).select(*columns)))
