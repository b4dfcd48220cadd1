"""Repeated byte strings against plain search; all texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagtrends.llm import repeated_bytes
from tagtrends.llm.run_length_index import RunLengthIndex


def expected(rows, width):
    """(doc_id, bytes, removed, spans, kept) of each text, by looking every string up."""
    earliest, out = {}, []
    for doc, text in rows:
        raw = (text or "").encode()
        for i in range(len(raw) - width + 1):
            s = raw[i : i + width]
            earliest[s] = min(doc, earliest.get(s, doc))
    for doc, text in rows:
        raw = (text or "").encode()
        gone = np.zeros(len(raw) + 2, bool)
        for i in range(len(raw) - width + 1):
            if earliest[raw[i : i + width]] < doc:
                gone[i + 1 : i + 1 + width] = True
        kept = bytes(b for b, g in zip(raw, gone[1:], strict=False) if not g)
        out.append((doc, len(raw), len(raw) - len(kept), int((gone[1:] & ~gone[:-1]).sum()), kept))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    prose = lambda n: "".join(rng.choice("abcdéf gh") for _ in range(n))
    shared = [prose(rng.randint(45, 300)) for _ in range(8)]
    texts = []
    for i in range(150):
        text = "".join(rng.choice(shared)[rng.randint(0, 40) :] if rng.random() < 0.4 else prose(rng.randint(1, 90)) for _ in range(rng.randint(0, 7)))
        texts.append((i * 3 - 30, text))
    texts += [(500 + i, texts[40][1]) for i in range(5)] + [(7, shared[0] * 3), (7, shared[0]), (7, shared[0]), (8, "a" * 3000), (9, "a" * 70), (10, None), (11, "")]
    return texts


@pytest.mark.parametrize(("width", "most"), [(50, 50_000), (34, 50_000), (50, 3)])
def test_matches_plain_search(spark, rows, width, most, monkeypatch):
    monkeypatch.setattr(repeated_bytes, "TOGETHER", 20)
    monkeypatch.setattr(repeated_bytes.repeated_spans, "__defaults__", (most, None, 3))
    docs = spark.createDataFrame([(*r, 1, "x") for r in [*rows, (None, rows[5][1])]], "doc_id long, text string, start int, mark string")
    result = repeated_bytes.without_repeats(docs.repartition(3), width)
    assert sorted((*r[:4], bytes(r[4])) for r in result.collect()) == expected(rows, width)


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_bytes.without_repeats(empty).count() == 0
    assert repeated_bytes.without_repeats(spark.range(3).select(F.col("id").alias("doc_id"), F.lit("short").alias("text"))).count() == 3


@pytest.mark.parametrize("letters", [2, 3, 150])
def test_index_finds_first_places(letters):
    rng = random.Random(letters)
    for _ in range(10):
        base = bytes(97 + rng.randrange(letters) for _ in range(rng.randint(1, 300)))
        text = b"\xff".join([base, base[rng.randrange(len(base)) :], base])
        asked = [base[:200] + b"zz" + base[rng.randrange(len(base)) :], text[::-1], base[5:], b""]
        index = RunLengthIndex(np.frombuffer(text, np.uint8), 34)
        found = index.first_places(np.frombuffer(b"".join(asked), np.uint8), np.cumsum([len(a) for a in asked]))
        want = [text.find(a[i : i + 34]) if i + 34 <= len(a) else -1 for a in asked for i in range(len(a))]
        assert list(found) == want


def test_pieces_are_shuffled_once(spark, rows, monkeypatch):
    plans = {}
    keep = repeated_bytes.stored

    def noted(df, name):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return keep(df, name)

    monkeypatch.setattr(repeated_bytes, "stored", noted)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert repeated_bytes.without_repeats(docs).count() == len(rows)
    assert plans["matches"].count("Exchange ") == 1
