"""Co-occurrence graphs, estimates and the relevance model against exact computations."""

from __future__ import annotations

import collections

import numpy as np
import pytest

from tagtrends.operators import graphs as G
from tagtrends.operators.components import connected_components
from tagtrends.plans import graphs, sketches, trends
from tests import reference as ref
from tests.conftest import data_dir


def _edges(base, min_messages):
    tags = collections.defaultdict(set)
    for msg_id, _, _, tag in ref.message_tags(base):
        tags[msg_id].add(tag)
    pairs = collections.Counter((a, b) for s in tags.values() for a in s for b in s if a < b)
    return {p: n for p, n in pairs.items() if n >= min_messages}


def test_components_match_union_find(spark):
    base = data_dir("sf0.01")
    edges = _edges(base, 3)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = collections.defaultdict(list)
    for node in list(parent):
        members[find(node)].append(node)
    expected = {n: (min(ms), len(ms)) for ms in members.values() for n in ms}
    got = {r.tag: (r.component, r.component_size) for r in graphs.tag_cooccurrence_components(spark, base).collect()}
    assert got == expected


def test_components_on_a_long_path(spark):
    names = [f"t{i:03d}" for i in range(40)]
    edges = spark.createDataFrame([(names[i], names[i + 1]) for i in range(39)], "a string, b string")
    got = {r.id: r.component for r in connected_components(edges).collect()}
    assert set(got.values()) == {"t000"} and len(got) == 40


def test_pagerank_matches_power_iteration(spark):
    base = data_dir("sf0.001")
    edges = _edges(base, 2)
    nodes = sorted({n for e in edges for n in e})
    idx = {n: i for i, n in enumerate(nodes)}
    m = len(nodes)
    w = np.zeros((m, m))
    for (a, b), n in edges.items():
        w[idx[a], idx[b]] += n
        w[idx[b], idx[a]] += n
    p = w / w.sum(axis=1, keepdims=True)
    s = np.full(m, 1.0 / m)
    for _ in range(1000):
        s = 0.15 / m + 0.85 * s @ p
    got = {r.tag: r.score for r in graphs.tag_pagerank(spark, base).collect()}
    assert set(got) == set(nodes)
    assert sum(got.values()) == pytest.approx(1.0, rel=1e-6)
    for n in nodes:
        assert got[n] == pytest.approx(s[idx[n]], rel=1e-4)


def test_communities_cover_graph_nodes(spark):
    base = data_dir("sf0.001")
    nodes = {n for e in _edges(base, 2) for n in e}
    rows = graphs.tag_communities(spark, base).collect()
    assert {r.tag for r in rows} == nodes
    sizes = collections.Counter(r.community for r in rows)
    assert all(r.community_size == sizes[r.community] for r in rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_estimates_within_bounds(spark, folder):
    base = data_dir(folder)
    rows = ref.message_tags(base)
    per_hour = collections.defaultdict(set)
    for _, ts, _, tag in rows:
        per_hour[ts.replace(minute=0, second=0, microsecond=0)].add(tag)
    for r in sketches.approx_distinct_tags_per_hour(spark, base).collect():
        exact = len(per_hour[r.hour_start.replace(tzinfo=None)])
        assert abs(r.n_tags_est - exact) <= 0.05 * exact
    authors = {m["msg_id"]: m["author_id"] for m in ref.table(base, "messages")}
    per_tag = collections.defaultdict(set)
    for msg_id, _, _, tag in rows:
        if authors[msg_id] is not None:
            per_tag[tag].add(authors[msg_id])
    got = {r.tag: r.n_authors_est for r in sketches.approx_distinct_authors_per_tag(spark, base).collect()}
    assert got.keys() == per_tag.keys()
    for tag, a in per_tag.items():
        assert abs(got[tag] - len(a)) <= 0.05 * len(a)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_hitters(spark, folder):
    base = data_dir(folder)
    per_day = collections.defaultdict(collections.Counter)
    for _, ts, _, tag in ref.message_tags(base):
        per_day[ts.date()][tag] += 1
    got = {(r.day, r.tag): r.est_cnt for r in sketches.approx_heavy_hitters_per_day(spark, base).collect()}
    for day, c in per_day.items():
        total = sum(c.values())
        for tag, n in c.items():
            if n >= 0.01 * total:
                assert abs(got[(day, tag)] - n) <= 0.001 * total
            if n < 0.009 * total:
                assert (day, tag) not in got


def test_author_concentration(spark):
    base = data_dir("sf0.01")
    authors = {m["msg_id"]: m["author_id"] for m in ref.table(base, "messages")}
    msgs = collections.defaultdict(set)
    for msg_id, _, _, tag in ref.message_tags(base):
        msgs[tag].add(msg_id)
    got = {r.tag: r for r in trends.author_tag_concentration(spark, base).collect()}
    expected = {t: m for t, m in msgs.items() if len(m) >= 20}
    assert got.keys() == expected.keys()
    for tag, m in expected.items():
        by_author = collections.Counter(authors[i] for i in m if authors[i] is not None)
        assert got[tag].n_authors == len(by_author)
        top = max(by_author.values(), default=0)
        assert got[tag].top_author_share == pytest.approx(top / len(m))


def test_relevance_scores_beat_chance_out_of_fold(spark):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    from tagtrends.plans import inputs, relevance

    base = data_dir("sf0.1")
    scores = relevance.score_message_relevance(spark, base)
    labels = relevance.majority_labels(inputs.relevance_labels(spark, base))
    joined = scores.join(labels, "msg_id")
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_on_topic", metricName="areaUnderROC").evaluate(joined)
    assert auc >= 0.75
    assert scores.count() == scores.select("msg_id").distinct().count()


def test_communities_settle(spark):
    from tagtrends.operators.graphs import label_propagation

    def parts(edges):
        rows = label_propagation(spark.createDataFrame(edges, "tag_a string, tag_b string, w bigint")).collect()
        groups = collections.defaultdict(set)
        for r in rows:
            groups[r.community].add(r.node)
        return sorted(map(sorted, groups.values()))

    assert parts([("a", "b", 1)]) == [["a", "b"]]
    assert parts([("hub", x, 1) for x in "abcd"]) == [["a", "b", "c", "d", "hub"]]
