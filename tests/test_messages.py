"""Message parsing, classification and hashtag extraction against brute-force Python."""

from __future__ import annotations

import collections

import pytest
from pyspark.sql import functions as F

from tagtrends.functions import payload as P
from tagtrends.plans import messages as jobs
from tests import reference as ref
from tests.conftest import data_dir, rows_of

FOLDERS = ["sf0.001", "odd"]


def _naive(rows):
    return {tuple(v.replace(tzinfo=None) if hasattr(v, "tzinfo") and v.tzinfo else v for v in r) for r in rows}


@pytest.mark.parametrize("folder", FOLDERS)
def test_message_tags_match_brute_force(spark, folder):
    base = data_dir(folder)
    got = rows_of(jobs.message_tags(spark, base))
    assert len(got) == len(set(got)), "a (msg_id, raw_tag) row appears twice"
    assert _naive(got) == ref.message_tags(base)


@pytest.mark.parametrize("folder", FOLDERS)
def test_validate_messages_match_brute_force(spark, folder):
    base = data_dir(folder)
    expected: dict[int, list] = {}
    for m in ref.table(base, "messages"):
        e = expected.setdefault(m["msg_id"], [0, ref.kind(m["value"])])
        e[0] += 1
    got = {r.msg_id: [r.n_rows, r.kind] for r in jobs.validate_messages(spark, base).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_quarantine_reasons(spark, folder):
    base = data_dir(folder)
    expected = {}
    for m in ref.table(base, "messages"):
        v = m["value"]
        doc, ok = ref.parse(v)
        reason = (
            "null" if v is None else "empty" if v.strip(" \t\r\n\f\v") == "" else "malformed" if not ok
            else "not_object" if not isinstance(doc, dict) else None
        )
        if reason:
            expected[m["msg_id"]] = reason
    got = {r.msg_id: r.reason for r in jobs.quarantine_invalid_payloads(spark, base).collect()}
    assert got == expected


def test_lowercasing_rules(spark):
    row = spark.range(1).select(
        P.normalise_tag(F.lit("İstanbul")).alias("a"), P.normalise_tag(F.lit("ΟΔΟΣ")).alias("b"),
        P.normalise_tag(F.lit(" Sad ")).alias("c"),
    ).collect()[0]
    assert row.a == "i̇stanbul" and row.b == "οδος" and row.c == " sad "


def test_repeats_removed_case_sensitively_then_lowered(spark):
    # Made-up payloads for the test.
    payloads = [
        (1, '{"text":"x","entities":{"hashtags":[{"text":"Sad"},{"text":"sad"},{"text":"sad"},{"text":""},{"text":" "}]}}'),
        (2, '{"entities":{"hashtags":[{"text":"a"},{"text":null},{}, {"text": 5}]},'
            ' "retweeted_status":{"entities":{"hashtags":[{"text":"b"}]},"quoted_status":{"entities":{"hashtags":[{"text":"c"}]}}},'
            ' "quoted_status":{"entities":{"hashtags":[{"text":"d"}]}}, "extended_tweet":{"entities":{"hashtags":[{"text":"e"}]}}}'),
        (3, '{"entities":{"hashtags":[{"text":"x"}]}} trailing'),
        (4, '[{"entities":{"hashtags":[{"text":"y"}]}}]'),
    ]
    df = spark.createDataFrame(
        [(i, "t", 0, i, None, None, v) for i, v in payloads],
        "msg_id bigint, topic string, source_partition int, source_offset bigint, ts timestamp, author_id bigint, value string",
    )
    from tagtrends.operators import messages as M

    got = sorted((r.msg_id, r.raw_tag, r.tag) for r in M.message_tags(df).collect())
    assert got == [(1, " ", " "), (1, "Sad", "sad"), (1, "sad", "sad"), (2, "a", "a"), (2, "b", "b"), (2, "c", "c"), (2, "d", "d")]
    deep = sorted((r.msg_id, r.raw_tag) for r in M.deep_message_tags(df).collect())
    assert (2, "e") in deep and (3, "x") not in deep and (4, "y") not in deep


@pytest.mark.parametrize("folder", FOLDERS)
def test_deep_tags_contain_standard_tags(spark, folder):
    base = data_dir(folder)
    deep = set(rows_of(jobs.message_tags_deep(spark, base)))
    standard = set(rows_of(jobs.message_tags(spark, base)))
    assert standard <= deep


@pytest.mark.parametrize("folder", FOLDERS)
def test_histogram_sums_to_status_messages(spark, folder):
    base = data_dir(folder)
    hist = jobs.tags_per_message_histogram(spark, base).collect()
    statuses = {m["msg_id"] for m in ref.table(base, "messages") if ref.kind(m["value"]) == "status"}
    assert sum(r.n_messages for r in hist) == len(statuses)
    per_msg = collections.Counter()
    for m in ref.table(base, "messages"):
        if m["msg_id"] in statuses:
            per_msg[m["msg_id"]] = len(ref.raw_tags(m["value"]))
    assert {r.n_tags: r.n_messages for r in hist} == dict(collections.Counter(per_msg.values()))


def test_dedupe_copies_one_row_per_record(spark):
    base = data_dir("odd")
    out = jobs.dedupe_message_copies(spark, base)
    counts = collections.Counter(m["msg_id"] for m in ref.table(base, "messages"))
    assert {r.msg_id: r.n_copies for r in out.collect()} == dict(counts)


def test_out_of_order_matches_brute_force(spark):
    base = data_dir("sf0.01")
    rows = {m["msg_id"]: m for m in ref.table(base, "messages")}
    by_part = collections.defaultdict(list)
    for m in rows.values():
        by_part[m["source_partition"]].append(m)
    expected = set()
    for part in by_part.values():
        for m in part:
            prior = max((p["ts"] for p in part if p["source_offset"] < m["source_offset"]), default=None)
            if prior is not None and (prior - m["ts"]).total_seconds() > 60:
                expected.add(m["msg_id"])
    got = {r.msg_id for r in jobs.out_of_order_records(spark, base, block=50).collect()}
    assert got == expected


def test_one_complete_document(spark):
    # Made-up payloads: readable ones first, then text behind or around the first document.
    from tagtrends.functions import payload as P

    good = ['{"text":"a"}', ' [1, 2] ', "7", "null"]
    bad = ['{"text":"a"}]', '{"text":"a"}] junk', '{"text":"a"}],[1', "1,2", '{"a":1} x', "", " ", None]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(good + bad)], "i int, value string")
    valid = {r.i for r in rows.where(P.parse_document("value").isNotNull()).collect()}
    assert valid == set(range(len(good)))


def test_deep_tags_survive_unpaired_surrogates(spark):
    # Made-up payload with half of a surrogate pair as its hashtag.
    from tagtrends.functions import payload as P

    rows = spark.createDataFrame([('{"entities": {"hashtags": [{"text": "\\ud83d"}]}}',)], "value string")
    assert rows.select(P.deep_hashtag_texts("value").alias("t")).first().t == ["?"]
