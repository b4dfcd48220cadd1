"""Collocations against exhaustive counting; all texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tagtrends.llm import collocations


def all_collocations(rows, least, top):
    counts, total = {}, Counter()
    for text, lang in rows:
        known = counts.setdefault(lang or "und", Counter())
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\v\f\r]", lower):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, 5):
                known.update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, known in counts.items():
        often = {p: a for p, a in known.items() if len(p) > 1 and a >= least}
        gone = set()
        for p, a in often.items():
            inner = {p[i:j] for i in range(len(p)) for j in range(i + 2, len(p) + 1)} - {p}
            gone |= {q for q in inner if 100 * a >= 80 * known[q]}
        best = []
        for p, a in often.items():
            if p not in gone:
                cuts = [(2_000_000 * a // (known[p[:k]] + known[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                best.append((-score, -a, " ".join(p).encode(), known[p[:k]], known[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(best)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    words = ["é" + c if i % 9 == 0 else c * (1 + i % 3) for i, c in enumerate("abcdefghijklmnopqrstuvwxyz")]
    fixed = [rng.sample(words, rng.randint(2, 6)) for _ in range(12)]
    out = []
    for i in range(400):
        text = []
        for _ in range(rng.randint(0, 12)):
            text += rng.choice(fixed) if rng.random() < 0.6 else [rng.choice(words)]
            text[-1] += rng.choice(["", "", "", ",", ".", "\n", "! "])
        out.append((rng.choice([" ", "  ", "\t"]).join(w.upper() if rng.random() < 0.1 else w for w in text), rng.choice(["en", "en", "fr", None])))
    return [*out, *out[:20], (None, "en"), ("", "xx"), ("x" * 70_000, "en"), ("la la la la la la " * 40, "la")]


@pytest.mark.parametrize(("top", "ahead"), [(2000, 3), (40, 2), (5, 1), (1, 1)])
def test_matches_exhaustive_counting(spark, rows, top, ahead):
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "text string, lang string, n int, phrase string")
    found = collocations.collocations(docs.repartition(3), least=5, top=top, ahead=ahead)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(tuple(r) for r in found.collect()) == all_collocations(rows, 5, top)


def test_no_texts(spark):
    assert collocations.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
