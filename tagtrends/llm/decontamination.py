"""Passages of benchmark items in documents: found, reported and cut out."""

from __future__ import annotations

import math
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtrends.llm.automaton import PassageAutomaton, plain_words
from tagtrends.llm.store import stored

#: Benchmark words in one automaton; about 100 MB of a Python worker's memory.
PART_WORDS = 200_000
FOUND = "struct<n_words: bigint, spans: array<struct<first: bigint, last: bigint>>, items: array<bigint>>"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, part_words: int = PART_WORDS) -> DataFrame:
    """Add column ``found`` to ``docs``: where its ``text`` repeats ``benchmark(item_id, text)``.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lower-cased. A
    passage is any ``window`` consecutive words of an item, or a whole item that has fewer.
    ``found`` holds the text's number of words, the word spans (first, last exclusive) that
    passages cover and the item_ids they come from.

    The automaton of the items goes to every task. A benchmark of more than ``part_words``
    words is split into several automata, and the documents pass through one after the
    other, so a task's memory stays bounded. Null texts have no words; null or empty items
    match nothing; an item without an id covers words but is not listed; no items, no
    passages. Other columns stay as they are.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("binary").alias("text")).where("text is not null")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = max(1, math.ceil(size / 4 / part_words))  # a word takes four bytes at least, rare texts aside

    def finder(automaton):
        def found(texts: pa.Array) -> pa.Array:
            rows = []
            for text in texts:
                words = plain_words(text.as_py())
                spans, keys = automaton.value.find(words)
                rows.append({"n_words": len(words), "spans": [{"first": a, "last": b} for a, b in spans], "items": sorted(k for k in keys if k is not None)})
            span = pa.struct([("first", pa.int64()), ("last", pa.int64())])
            return pa.array(rows, pa.struct([("n_words", pa.int64()), ("spans", pa.list_(span)), ("items", pa.list_(pa.int64()))]))

        return F.arrow_udf(found, FOUND)

    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).distinct().collect()
        automaton = spark.sparkContext.broadcast(PassageAutomaton([(r.item_id, plain_words(bytes(r.text))) for r in own], window))
        new = finder(automaton)(F.col("text").cast("binary"))
        if not part:
            docs = docs.withColumn("found", new)
            continue
        docs = stored(docs, "passages").withColumn("more", new)
        docs = docs.withColumn(
            "found",
            F.struct(
                "found.n_words",
                F.concat("found.spans", "more.spans").alias("spans"),
                F.array_union("found.items", "more.items").alias("items"),
            ),
        ).drop("more")
    return docs


def covered_words(spans: F.Column) -> F.Column:
    """Number of words that word spans cover together, overlaps counted once."""
    start = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n"))
    step = lambda acc, s: F.struct(
        F.greatest(acc.end, s["last"]).alias("end"),
        (acc.n + F.greatest(F.lit(0).cast("long"), s["last"] - F.greatest(acc.end, s["first"]))).alias("n"),
    )
    return F.aggregate(F.array_sort(spans), start, step, lambda acc: acc.n)


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = 10, max_share: float = 0.5) -> DataFrame:
    """Cut benchmark passages out of the ``text`` of ``docs``.

    Every span of words that passages of ``window`` words cover goes, with what stands
    between its words. A document of which more than ``max_share`` of the words are covered
    goes as a whole. Documents without a passage stay exactly as they are, null and empty
    texts included.
    """

    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, own in zip(texts.to_pylist(), spans.to_pylist(), strict=True):
            if own:
                at = [m.span() for m in WORD.finditer(text)]
                kept, end = [], 0
                for s in sorted(own, key=lambda s: (s["first"], s["last"])):
                    kept.append(text[end : max(end, at[s["first"]][0])])
                    end = max(end, at[s["last"] - 1][1])
                text = "".join([*kept, text[end:]])
            out.append(text)
        return pa.array(out, pa.string())

    columns = docs.columns
    # An input column of that name makes room for what is found, and comes back at the end.
    found = benchmark_passages(docs.withColumnRenamed("found", "_found"), benchmark, window)
    found = found.where(covered_words(F.col("found.spans")) <= max_share * F.col("found.n_words"))
    clean = F.arrow_udf(cut, "string")(F.col("text"), F.col("found.spans"))
    return found.withColumn("text", F.when(F.size("found.spans") > 0, clean).otherwise(F.col("text"))).select(
        *(F.col("_found").alias("found") if c == "found" else c for c in columns)
    )
