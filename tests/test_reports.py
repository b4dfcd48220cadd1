"""Reports over the archive and the history against brute-force Python."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from datetime import datetime

import pytest

from tagtrends.plans import history, messages, trends, windows
from tests import reference as ref
from tests.conftest import data_dir, rows_of, same_rows


@pytest.fixture(scope="module")
def base():
    return data_dir("odd")


@pytest.fixture(scope="module")
def archive(base):
    """The first copy of every record, with its document (None if unreadable) and tag rows."""
    records = {m["msg_id"]: m | {"ts": m["ts"].replace(tzinfo=None)} for m in reversed(ref.table(base, "messages"))}
    tags = defaultdict(set)
    for i, _, raw, tag in ref.message_tags(base):
        tags[i].add((raw, tag))
    for i, m in records.items():
        doc = ref.parse(m["value"])[0]
        m.update(kind=ref.kind(m["value"]), doc=doc if isinstance(doc, dict) else {}, tags=tags[i])
    return records


def hour_key(at):
    return f"{at:%Y/%m/%d}:{at.hour}"


def leaders(counts, k):
    """``(group, rank, tag, count)`` of the ``k`` leading tags of each group."""
    groups = defaultdict(list)
    for (group, tag), n in counts.items():
        groups[group].append((-n, tag))
    return [(g, i, tag, -n) for g, own in groups.items() for i, (n, tag) in enumerate(sorted(own)[:k], 1)]


def test_counts_per_window_hour_and_day(spark, base, archive):
    windowed, hourly, daily = defaultdict(set), Counter(), Counter()
    for m in archive.values():
        for _, tag in m["tags"]:
            end = ref.window_end(m["ts"])
            windowed[end].add(tag)
            hourly[hour_key(end), tag] += 1
            daily[m["ts"].date(), tag] += 1
    same_rows(rows_of(windows.window_cardinality(spark, base)), [(end, len(tags)) for end, tags in windowed.items()])
    same_rows(rows_of(windows.true_hourly_totals(spark, base)), [(*k, n) for k, n in hourly.items()])
    same_rows(rows_of(trends.top_tags_per_day(spark, base)), leaders(daily, 10))


def test_tag_reports(spark, base, archive):
    langs, forms, rows, whole, own = Counter(), defaultdict(set), Counter(), Counter(), Counter()
    for m in archive.values():
        lang = m["doc"].get("lang")
        top = {ref.lower(raw) for raw in ref.raw_tags(m["value"], (("entities",),))}
        for raw, tag in m["tags"]:
            forms[tag].add(raw)
            rows[tag] += 1
        for tag in {t for _, t in m["tags"]}:
            langs[lang, tag] += 1
            whole[tag] += 1
            own[tag] += tag in top
    same_rows(rows_of(messages.lang_tag_counts(spark, base)), [(*k, n) for k, n in langs.items()])
    variants = [(t, len(f), sorted(f), rows[t]) for t, f in forms.items() if len(f) > 1]
    same_rows(rows_of(messages.tag_case_variants(spark, base)), variants)
    same_rows(rows_of(messages.embedded_tag_share(spark, base)), [(t, n, own[t], n - own[t]) for t, n in whole.items()])


def test_tag_occurrences_are_replaced_by_a_rerun(spark, base, archive, scratch):
    path = f"{scratch}/occurrences"
    expected = [(i, m["ts"], raw, tag, m["ts"].date(), m["ts"].hour) for i, m in archive.items() for raw, tag in m["tags"]]
    for _ in range(2):
        same_rows(rows_of(messages.build_tag_occurrences_table(spark, base, path)), expected)


def test_volume_lag_and_resends(spark, base, archive):
    volume, late, sent = defaultdict(Counter), [], defaultdict(set)
    for i, m in archive.items():
        status = m["kind"] == "status"
        volume[m["topic"], m["ts"].replace(minute=0, second=0, microsecond=0)].update(n=1, status=status, tagged=bool(m["tags"]))
        if not status:
            continue
        if type(m["doc"].get("id")) is int:
            sent[m["doc"]["id"]].add((m["ts"], i))
        try:
            made = datetime.strptime(m["doc"].get("created_at") or "", "%a %b %d %H:%M:%S +0000 %Y")
        except (TypeError, ValueError):
            continue
        if (lag := (m["ts"] - made).total_seconds()) > 120:
            late.append((i, made, m["ts"], lag))
    same_rows(rows_of(messages.topic_volume_per_hour(spark, base)), [(*k, v["n"], v["status"], v["tagged"]) for k, v in volume.items()])
    same_rows(rows_of(messages.late_arrival_report(spark, base)), late)
    same_rows(rows_of(messages.dedupe_status_resends(spark, base)), [(s, min(r)[1], len(r)) for s, r in sent.items()])


def newest(cells):
    """Counts by day, hour, minute and tag: the largest version counts, then the larger count."""
    found = {}
    for c in cells:
        key = c["day"], c["hour"], c["minute"], c["tag"]
        found[key] = max(found.get(key, (-1, -1)), (c["version"], c["cnt"]))
    return {k: n for k, (_, n) in found.items()}


def test_history_reports(spark, base):
    stored = ref.table(base, "trend_cells")
    points, daily = defaultdict(Counter), Counter()
    for (day, hour, _, tag), n in newest(stored).items():
        points[f"{day:%Y/%m/%d}:{hour}"][tag] += n
    got = {r.hour_key: (r.n_points, json.loads(r.points)) for r in history.export_hourly_points(spark, base).collect()}
    assert got == {h: (len(p), [{"dataKey": t, "dataValue": p[t]} for t in sorted(p)]) for h, p in points.items()}

    migrated = [r.asDict() for r in history.import_legacy_rows(spark, base).collect()]
    assert migrated
    for (day, _, _, tag), n in newest([*stored, *migrated]).items():
        daily[day, tag] += n
    same_rows(rows_of(history.unified_daily_history(spark, base)), [(*k, n) for k, n in daily.items()])
