"""The stages of the corpus pipeline over a small corpus that the test makes up."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

RANDOM = random.Random(11)
VOCABULARY = ["".join(RANDOM.choice("abdeghiklmnoprstu") for _ in range(RANDOM.randint(3, 8))) for _ in range(2000)]
#: ``mix``, ``found`` and ``word`` are columns of the corpus that operators also use as names.
COLUMNS = "doc_id bigint, text string, source string, lang string, n_chars int, mix string, found int, word string"


def prose(n):
    return [RANDOM.choice(VOCABULARY) for _ in range(n)]


@pytest.fixture(scope="module")
def corpus(spark, scratch):
    """A folder of tables: toxic texts, near copies, a benchmark passage, and odd rows."""
    texts = {i: prose(60) for i in range(200)}
    for i in range(0, 100, 4):
        texts[i] += ["zabbel", "grumok"]
    copied, passage = prose(120), prose(15)
    texts[201], texts[202] = copied, [*copied[:-1], "other"]
    texts[203] = [*prose(30), *passage, *prose(30)]
    rows = [(i, " ".join(t), f"s{i % 3}") for i, t in texts.items()]
    rows += [(204, None, "s1"), (205, "", None), (None, " ".join(prose(40)), "s2"), rows[1], (206, "long " * 20_000, "s0")]
    folder = os.path.join(scratch, f"corpus-{os.getpid()}")
    frame = [(i, t, s, "en", len(t) if t else None, "m", 1, None) for i, t, s in rows]
    spark.createDataFrame(frame, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i % 4 == 0 and i < 100), 1) for i in range(200)] + [(None, 1, None), (3, None, None)]
    spark.createDataFrame(labels, "doc_id bigint, toxic int, quality int").write.parquet(f"{folder}/labels.parquet")
    items = [(1, " ".join(passage)), (2, None), (3, "")]
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, " ".join(passage)


def test_each_stage_keeps_clean_documents(spark, corpus):
    folder, passage = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    texts = {r.doc_id: r.text for r in docs.collect()}
    stages = dict(corpus_pipeline.STAGES)

    def kept(name):
        out = stages[name](spark, docs, folder)
        assert out.schema.simpleString() == docs.schema.simpleString()
        return out.collect()

    toxic = set(range(0, 100, 4))
    assert sorted(str(r.doc_id) for r in kept("toxicity")) == sorted(str(r.doc_id) for r in docs.collect() if r.doc_id not in toxic)
    assert sorted(str(r.doc_id) for r in kept("near_duplicates")) == sorted(str(i) for i in texts if i != 202)
    clean = kept("decontamination")
    assert len(clean) == docs.count()
    changed = [r for r in clean if r.text != texts[r.doc_id]]
    assert [r.doc_id for r in changed] == [203] and passage not in changed[0].text
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in clean)
    mixed = kept("mixing")
    assert {r.text for r in mixed} <= set(texts.values()) - {None, ""}
    assert {(r.mix, r.found, r.word) for r in mixed} == {("m", 1, None)}
    tokens = stages["token_files"](spark, docs.where("doc_id is not null").dropDuplicates(["doc_id"]), folder).orderBy("doc_id").collect()
    assert [r.doc_id for r in tokens] == sorted(i for i in texts if i is not None)
    assert [r.start for r in tokens] == [sum(r.n_tokens for r in tokens[:i]) for i in range(len(tokens))]


def test_run_ends_with_token_files(spark, corpus, scratch):
    folder, _ = corpus
    assert corpus_pipeline.run(spark, folder).agg(F.min("n_tokens")).first()[0] > 1
