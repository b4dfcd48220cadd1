"""Choosing documents that read like good ones, by importance resampling."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtrends.llm.store import stored
from tagtrends.llm.text import flat_words, gather, mix, slices

#: Runs of letters and digits, and runs of other characters, are tokens of their own.
TOKEN = re.compile(r"\w+|[^\w\s]+")


def hashed_ngrams(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, bucket) of every token and of every two tokens in a row."""
    flat, counts = flat_words(texts)
    tokens = [TOKEN.findall(w.decode()) for w in flat.dictionary.to_pylist()]
    size = np.fromiter(map(len, tokens), np.int64, len(tokens))
    names, kind = np.unique(np.array([t for ts in tokens for t in ts], dtype=object), return_inverse=True) if size.sum() else ([], np.empty(0, np.int64))
    hashes = pd.util.hash_array(np.asarray(names, dtype=object), categorize=False)[kind] if len(kind) else np.empty(0, np.uint64)
    codes = flat.indices.to_numpy(zero_copy_only=False)
    picked, taken = gather(size, codes)
    one, row = hashes[picked], np.repeat(np.repeat(np.arange(len(texts)), counts), taken)
    together = row[1:] == row[:-1]
    two = mix(one[:-1] * np.uint64(3) + one[1:])[together]
    return np.concatenate([row, row[1:][together]]), (np.concatenate([one, two]) % np.uint64(buckets)).astype(np.int64)


def _counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """How often each bucket occurs in all ``texts(text)``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for part in slices(batches):
            total += np.bincount(hashed_ngrams(part.column("text"), buckets)[1], minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(total)], ["bucket", "n"])

    summed = texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(buckets)
    out[summed["bucket"].to_numpy(np.int64)] = summed["n"]
    return out


def resample(
    docs: DataFrame, good: DataFrame, share: float, buckets: int = 10_000, max_good: int = 20_000, seed: int = 0
) -> DataFrame:
    """Sample a ``share`` of ``docs(doc_id, text)``, in favour of texts like those in ``good(doc_id)``.

    Two generative models, each a distribution over hashed single and paired tokens, describe
    the good texts (``max_good`` of them at most, picked by a hash of their id) and all
    texts. A text's ``log_weight`` is its log probability under the first less that under the
    second. Adding Gumbel noise drawn from ``seed`` and the doc_id gives ``priority``; the
    texts with the highest priorities are a sample without replacement in proportion to the
    weights. Returns ``doc_id, log_weight, priority, kept``, one row per input row.

    Null and empty texts have weight 0. Equal texts differ by their noise only; rows that
    share a doc_id are kept or not together. Without good texts all weights are 0.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    some = good.select("doc_id").where("doc_id is not null").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_good)
    target, raw = _counts(texts.join(F.broadcast(some), "doc_id", "left_semi"), buckets), _counts(texts, buckets)
    ratio = np.log((target + 1) / (target.sum() + buckets)) - np.log((raw + 1) / (raw.sum() + buckets))
    shared = spark.sparkContext.broadcast(ratio if target.any() else np.zeros(buckets))

    def weigh(column: pa.Array) -> pa.Array:
        out = []
        for part in slices([pa.RecordBatch.from_arrays([column], ["text"])]):
            row, bucket = hashed_ngrams(part.column("text"), buckets)
            out.append(np.bincount(row, shared.value[bucket], part.num_rows))
        return pa.array(np.concatenate(out) if out else [], pa.float64())

    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) + 0.5) / 2.0**53
    weighed = texts.select("doc_id", F.arrow_udf(weigh, "double")("text").alias("log_weight"))
    weighed = stored(weighed.withColumn("priority", F.col("log_weight") - F.log(-F.log(uniform))), "weights")
    least = _kth_largest(weighed, F.col("priority"), round(share * weighed.count()))
    return weighed.withColumn("kept", F.col("priority") >= least)


def _kth_largest(rows: DataFrame, value: Column, k: int, parts: int = 4096) -> float:
    """The k-th largest value, found by counting ever finer parts of its range."""
    low, high = rows.agg(F.min(value), F.max(value)).first()
    if k <= 0 or low is None:
        return float("inf")
    above = 0
    while True:
        width = (high - low) / parts
        inside = rows.where(value.between(low, high))
        part = F.least(F.floor((value - low) / width), F.lit(parts - 1)) if width > 0 else F.lit(0)
        counted = inside.groupBy(part.alias("part")).agg(F.count("*").alias("n"), F.min(value).alias("low"), F.max(value).alias("high"))
        for row in sorted(counted.collect(), key=lambda r: -r.part):
            if above + row.n >= k:
                break
            above += row.n
        if above + row.n == k or row.low == row.high:
            return float(row.low)
        low, high = row.low, row.high
