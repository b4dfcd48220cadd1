"""Window counts, ranking and hourly labels against brute force and their laws."""

from __future__ import annotations

import collections

import pytest

from tagtrends.plans import trends, windows
from tests import reference as ref
from tests.conftest import data_dir

FOLDERS = ["sf0.001", "odd"]


def _counts(base, size=120, offset=0):
    c = collections.Counter()
    for msg_id, ts, raw, tag in ref.message_tags(base):
        c[(ref.window_end(ts, size, offset), tag)] += 1
    return c


def _naive(ts):
    return ts.replace(tzinfo=None) if ts.tzinfo else ts


@pytest.mark.parametrize("folder", FOLDERS)
def test_window_tag_counts(spark, folder):
    base = data_dir(folder)
    got = {(_naive(r.window_end), r.tag): r.cnt for r in windows.window_tag_counts(spark, base).collect()}
    assert got == dict(_counts(base))


@pytest.mark.parametrize("folder", FOLDERS)
def test_top_tags_and_hourly_trending(spark, folder):
    base = data_dir(folder)
    per_window = collections.defaultdict(list)
    for (end, tag), n in _counts(base).items():
        per_window[end].append((-n, tag))
    top = {}
    for end, items in per_window.items():
        for rank, (neg, tag) in enumerate(sorted(items)[:10], 1):
            top[(end, tag)] = (rank, -neg)
    got = {(_naive(r.window_end), r.tag): (r.rank, r.cnt) for r in windows.window_top_tags(spark, base).collect()}
    assert got == top
    hourly = collections.Counter()
    for (end, tag), (_, n) in top.items():
        hourly[(f"{end:%Y/%m/%d}:{end.hour}", tag)] += n
    got_h = {(r.hour_key, r.tag): r.total for r in windows.hourly_trending_tags(spark, base).collect()}
    assert got_h == dict(hourly)


@pytest.mark.parametrize("offset", [0, 60, 119])
def test_offset_windows(spark, offset):
    base = data_dir("sf0.001")
    got = {(_naive(r.window_end), r.tag): r.cnt for r in windows.offset_window_counts(spark, base, offset).collect()}
    assert got == dict(_counts(base, 120, offset))
    if offset == 60:
        assert all(end.minute % 2 == 1 for end, _ in got)


def test_sliding_windows_count_each_row_twice(spark):
    base = data_dir("sf0.001")
    rows = windows.sliding_window_counts(spark, base).collect()
    assert sum(r.cnt for r in rows) == 2 * len(ref.message_tags(base))
    got = {(_naive(r.window_end), r.tag): r.cnt for r in rows}
    expected = collections.Counter()
    for _, ts, _, tag in ref.message_tags(base):
        end = ref.window_end(ts, 60)
        expected[(end, tag)] += 1
        expected[(end + (end - end.replace(second=0)) + __import__("datetime").timedelta(seconds=60), tag)] += 1
    assert got == dict(expected)


def test_report_lines(spark):
    base = data_dir("sf0.001")
    counts = _counts(base)
    per_window = collections.defaultdict(list)
    for (end, tag), n in counts.items():
        per_window[end].append((-n, tag))
    for r in windows.window_console_report(spark, base).collect():
        items = sorted(per_window[_naive(r.window_end)])
        assert r.n_tags == len(items)
        assert r.report == ", ".join(f"{t} ({-n})" for n, t in items[:10])


def test_rank_timeline_agrees_with_full_ranking(spark):
    base = data_dir("sf0.01")
    from tagtrends.operators import windows as W
    from tagtrends.operators import messages as M
    from tagtrends.plans import inputs

    counts = W.window_counts(M.message_tags(inputs.messages(spark, base)))
    tag = W.leading_tag(counts)
    full = {(r.window_end, r.tag): r.rank for r in W.top_k(counts, None).collect()}
    for r in windows.tag_rank_timeline(spark, base, tag).collect():
        assert full[(r.window_end, tag)] == r.rank


@pytest.mark.parametrize("folder", FOLDERS)
def test_first_seen_and_new_tags(spark, folder):
    base = data_dir(folder)
    first = {}
    msgs = collections.defaultdict(set)
    for msg_id, ts, _, tag in ref.message_tags(base):
        msgs[tag].add(msg_id)
        if tag not in first or (ts, msg_id) < first[tag]:
            first[tag] = (ts, msg_id)
    got = {r.tag: (_naive(r.first_ts), r.first_msg_id, r.n_messages) for r in trends.tag_first_seen(spark, base).collect()}
    assert got == {t: (f[0], f[1], len(msgs[t])) for t, f in first.items()}
    new = trends.new_tags_per_hour(spark, base).collect()
    assert sum(r.n_new for r in new) == len(first)


def test_burst_scores_against_zero_filled_grid(spark):
    base = data_dir("sf0.01")
    import datetime as dt
    import math

    rows = ref.message_tags(base)
    first_hour = min(m["ts"] for m in ref.table(base, "messages")).replace(tzinfo=None, minute=0, second=0, microsecond=0)
    n = collections.Counter((ts.replace(minute=0, second=0, microsecond=0), tag) for _, ts, _, tag in rows)
    got = {(_naive(r.hour_start), r.tag): r for r in trends.tag_burst_scores(spark, base).collect()}
    assert set(got) == set(n)
    for (h, tag), cnt in list(n.items())[:400]:
        r = got[(h, tag)]
        if h - dt.timedelta(hours=24) < first_hour:
            assert r.mean_prev is None and r.sd_prev is None and r.z is None
            continue
        prev = [n.get((h - dt.timedelta(hours=i), tag), 0) for i in range(1, 25)]
        mean = sum(prev) / 24
        sd = math.sqrt(sum((x - mean) ** 2 for x in prev) / 24)
        assert r.mean_prev == pytest.approx(mean) and r.sd_prev == pytest.approx(sd, abs=1e-9)
        assert (r.z is None) if sd == 0 else r.z == pytest.approx((cnt - mean) / sd)


def test_cooccurrence_pairs(spark):
    base = data_dir("odd")
    tags = collections.defaultdict(set)
    for msg_id, _, _, tag in ref.message_tags(base):
        tags[msg_id].add(tag)
    expected = collections.Counter()
    for s in tags.values():
        for a in s:
            for b in s:
                if a < b:
                    expected[(a, b)] += 1
    got = {(r.tag_a, r.tag_b): r.n_messages for r in trends.tag_cooccurrence_pairs(spark, base).collect()}
    assert got == dict(expected)


def test_author_sessions_split_on_gaps(spark):
    import datetime as dt

    from tagtrends.operators import messages as M

    t0 = dt.datetime(2026, 3, 2, 8, 0, 0)
    times = [t0, t0 + dt.timedelta(seconds=600), t0 + dt.timedelta(seconds=1200, microseconds=1)]
    # Made-up records for the test: one author, an exact 600 s gap, then a longer one.
    df = spark.createDataFrame(
        [(i, "t", 0, i, ts, 7, '{"text":"x"}') for i, ts in enumerate(times)],
        "msg_id bigint, topic string, source_partition int, source_offset bigint, ts timestamp, author_id bigint, value string",
    )
    sessions = trends.posting_sessions(M.message_facts(df), 600).collect()
    assert sorted((r.n_messages, r.n_tagged) for r in sessions) == [(1, 0), (2, 0)]
    assert sorted(r.session_start for r in sessions) == [t0, times[2]]
