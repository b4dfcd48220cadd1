"""The status table, deletions, interactions, threads and forecasts against plain Python."""

from __future__ import annotations

import collections
import datetime as dt
import json
import os
import uuid

import pyarrow.parquet as pq
import pytest

from tagtrends.operators import history as H
from tagtrends.operators import statuses as S
from tagtrends.operators.replies import lookup
from tagtrends.plans import forecast, messages, windows
from tests import reference as ref
from tests.conftest import data_dir, rows_of, same_rows

FOLDERS = ["odd", "sf0.001"]


def node(value, *path):
    doc, _ = ref.parse(value)
    for key in path:
        doc = doc.get(key) if isinstance(doc, dict) else None
    return doc


def integer(value, *path):
    found = node(value, *path)
    return found if type(found) is int and -(2**63) <= found < 2**63 else None


def string(value, *path):
    found = node(value, *path)
    return found if isinstance(found, str) else None


def created(value):
    try:
        return dt.datetime.strptime(string(value, "created_at") or "", "%a %b %d %H:%M:%S +0000 %Y")
    except ValueError:
        return None


def records(base):
    """Distinct records by id."""
    return {m["msg_id"]: m for m in ref.table(base, "messages")}


def tags_of(value):
    return sorted({ref.lower(t) for t in ref.raw_tags(value)})


@pytest.mark.parametrize("folder", FOLDERS)
def test_status_table(spark, scratch, folder):
    base, path = data_dir(folder), f"{scratch}/statuses-{folder}"
    first = {}
    for m in records(base).values():
        if ref.kind(m["value"]) == "status":
            own = integer(m["value"], "id")
            key = (own, m["msg_id"] if own is None else None)
            first[key] = min(first.get(key, m), m, key=lambda r: (r["ts"], r["msg_id"]))
    expected = [
        (
            m["msg_id"], m["ts"], m["topic"], m["author_id"], integer(m["value"], "id"), created(m["value"]), string(m["value"], "lang"),
            string(m["value"], "extended_tweet", "full_text") if string(m["value"], "extended_tweet", "full_text") is not None else string(m["value"], "text"),
            integer(m["value"], "retweeted_status", "id"), tags_of(m["value"]),
        )
        for m in first.values()
    ]
    for _ in range(2):
        same_rows(rows_of(messages.build_status_table(spark, base, path=path)), expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_readable_payloads_pass_on_unchanged(spark, scratch, folder):
    base, path = data_dir(folder), f"{scratch}/readable-{folder}"
    bad = {r.msg_id for r in messages.quarantine_invalid_payloads(spark, base, readable=path).collect()}
    kept = [tuple(m.values()) for m in ref.table(base, "messages") if m["msg_id"] not in bad]
    same_rows(rows_of(spark.read.parquet(path)), kept)
    assert all((m["msg_id"] in bad) != isinstance(ref.parse(m["value"])[0], dict) for m in ref.table(base, "messages"))


def with_notices(base, folder):
    """The archive plus made-up delete notices for statuses that it holds, some of them resent."""
    table = pq.read_table(os.path.join(base, "messages.parquet"))
    rows = table.to_pylist()
    own = sorted({i for m in rows if ref.kind(m["value"]) == "status" and (i := integer(m["value"], "id")) is not None})
    for n, i in enumerate([*own[::9], own[0], 5, 2**70]):
        rows.append({**rows[0], "msg_id": 10 + n, "author_id": None, "value": json.dumps({"delete": {"status": {"id": i}}})})
    os.makedirs(folder)
    pq.write_table(table.from_pylist(rows, schema=table.schema), os.path.join(folder, "messages.parquet"))
    return folder


@pytest.mark.parametrize("folder", FOLDERS)
def test_deleted_statuses_are_erased(spark, scratch, folder):
    base = with_notices(data_dir(folder), f"{scratch}/deletes-{folder}")
    named, erased = collections.defaultdict(set), collections.defaultdict(set)
    for m in records(base).values():
        if ref.kind(m["value"]) == "delete" and (i := integer(m["value"], "delete", "status", "id")) is not None:
            named[i].add(m["msg_id"])
    for m in records(base).values():
        if ref.kind(m["value"]) == "status" and (i := integer(m["value"], "id")) in named:
            erased[i].add(m["msg_id"])
    gone = set().union(*erased.values())
    assert gone
    table, path = f"t_{uuid.uuid4().hex[:12]}", f"{scratch}/after-{folder}/messages.parquet"
    H.create_history(spark, table, f"{scratch}/{table}")
    H.upsert_history(windows.top_window_cells(spark, base), table)
    same_rows(rows_of(messages.erase_deleted_statuses(spark, base, path=path, table=table)), [(i, len(n), len(erased[i])) for i, n in named.items()])
    same_rows(rows_of(spark.read.parquet(path)), [tuple(m.values()) for m in ref.table(base, "messages") if m["msg_id"] not in gone])
    view = H.current_cells(H.read_history(spark, table)).drop("version")
    same_rows(rows_of(view), rows_of(windows.top_window_cells(spark, f"{scratch}/after-{folder}")))
    again = messages.erase_deleted_statuses(spark, f"{scratch}/after-{folder}", table=table).collect()
    assert {r.n_records for r in again} == {0} and len(again) == len(named)


def test_deletions_parse_payloads_once(spark, capsys):
    # Made-up payloads: a status and a notice that deletes it.
    values = ['{"id": 7, "text": "a"}', '{"delete": {"status": {"id": 7}}}']
    rows = [(i, dt.datetime(2026, 3, 2), v) for i, v in enumerate(values)]
    notices, erased = S.deletions(spark.createDataFrame(rows, "msg_id long, ts timestamp, value string"))
    assert rows_of(notices) == [(7, 1)] and [r.msg_id for r in erased.collect()] == [0]
    for found in (notices, erased):
        found.explain()
        assert "variant" not in capsys.readouterr().out.lower()


@pytest.mark.parametrize("folder", FOLDERS)
def test_author_interactions(spark, folder):
    base, acts = data_dir(folder), set()
    known = records(base)
    for m in known.values():
        if m["author_id"] is not None:
            for kind, path in ((0, "retweeted_status"), (1, "quoted_status")):
                acts.add((m["author_id"], integer(m["value"], path, "user", "id"), kind, m["msg_id"]))
    for r in ref.table(base, "replies"):
        author = known.get(r["msg_id"], {}).get("author_id")
        target = r["parent_author_id"] if r["parent_author_id"] is not None else known.get(r["parent_msg_id"], {}).get("author_id")
        if author is not None:
            acts.add((author, target, 2, r["msg_id"]))
    counts = collections.defaultdict(lambda: [0, 0, 0])
    for author, target, kind, _ in acts:
        if target is not None:
            counts[author, target][kind] += 1
    same_rows(rows_of(messages.author_interactions(spark, base)), [(*k, *v) for k, v in counts.items()])


@pytest.mark.parametrize("folder", FOLDERS)
def test_conversation_threads(spark, folder):
    base, parent = data_dir(folder), {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in ref.table(base, "replies"):
        if r["parent_msg_id"] is not None:
            parent[find(r["msg_id"])] = find(r["parent_msg_id"])
    threads = collections.defaultdict(list)
    for m in records(base).values():
        if m["msg_id"] in parent:
            threads[find(m["msg_id"])].append(m)
    expected = [
        (
            min(m["msg_id"] for m in own), len(own), len({m["author_id"] for m in own} - {None}),
            min(m["ts"] for m in own), max(m["ts"] for m in own), sorted({t for m in own for t in tags_of(m["value"])}),
        )
        for own in threads.values()
        if len(own) > 1
    ]
    same_rows(rows_of(messages.conversation_threads(spark, base)), expected)


def test_lookup_of_a_key_that_most_rows_share(spark):
    rows = spark.createDataFrame([(i, 1 if i % 3 else i) for i in range(300)] + [(300, None), (301, -7)], "n int, k int")
    table = spark.createDataFrame([(k, k * 2) for k in range(300)], "k int, v int")
    for hot in (1, 5, 1000):
        assert sorted((r.n, r.v) for r in lookup(rows, table, "k", hot).collect()) == [(i, 2 if i % 3 else 2 * i) for i in range(300)]


@pytest.mark.parametrize("folder", [*FOLDERS, "sf0.1"])
def test_forecasts_beat_last_week(spark, folder):
    base, latest = data_dir(folder), {}
    for r in ref.table(base, "hourly_rollups"):
        key = (r["writer_id"], r["hour_start"], r["tag"])
        latest[key] = max(latest.get(key, (r["written_at"], r["total"])), (r["written_at"], r["total"]))
    count = collections.Counter()
    for (_, hour, tag), (_, total) in latest.items():
        count[tag, hour.replace(tzinfo=None)] += total
    end = max(h for _, h in count).replace(hour=0) + dt.timedelta(days=1)
    start = end - dt.timedelta(days=7)
    rows = [(r.tag, r.hour_start, r.actual, r.forecast) for r in forecast.backtest_tag_forecasts(spark, base).collect()]
    seen = {t for (t, h), n in count.items() if h < start and n > 0}
    assert {(t, h): a for t, h, a, _ in rows} == {(t, start + dt.timedelta(hours=i)): count[t, start + dt.timedelta(hours=i)] for t in seen for i in range(168)}
    week = dt.timedelta(days=7)
    assert all(f >= 0 for *_, f in rows)
    assert sum(abs(f - a) for *_, a, f in rows) <= 0.9 * sum(abs(count[t, h - week] - a) for t, h, a, _ in rows)


def test_a_forecast_ignores_its_own_and_later_days(spark):
    rows = [("a", h, h % 7) for h in range(24 * 30)]
    table = lambda rs: spark.createDataFrame(rs, "tag string, h bigint, y bigint")
    day = 24 * 27
    plain = forecast.weekly_forecast(table(rows), 0, day, day + 24)
    other = forecast.weekly_forecast(table([(t, h, 99 if h >= day else y) for t, h, y in rows]), 0, day, day + 24)
    same_rows(rows_of(plain), rows_of(other))
    assert plain.count() == 24
