"""Toxicity of whole texts: words restored from disguise, then weighed by what labels show."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtrends.llm.deobfuscation import CharacterModel, character_model, restored_words
from tagtrends.llm.text import flat_words, mix, slices

#: Hash cells for features. A feature is a word, or its first 4, 5 or 6 letters.
CELLS = 1 << 20
STARTS = (4, 5, 6)
DOUBLED = re.compile(r"(.)\1+")


@dataclass
class ToxicityModel:
    """What scoring needs; small whatever the corpus holds."""

    characters: CharacterModel
    cells: np.ndarray
    weights: np.ndarray
    #: Logistic regression on a constant, the evidence and the size.
    slopes: tuple[float, float, float] = (0.0, 0.0, 0.0)

    def evidence(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Summed weight of each text's distinct telling features, and the logarithm of its size.

        A long text meets some telling feature by chance more often than a short one.
        """
        row, cell = features(texts, self.characters, self.cells)
        size = np.log(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False) + 100.0) - np.log(100.0)
        weight = self.weights[np.searchsorted(self.cells, cell)]
        # Without any feature bincount returns integers, whatever the type of the weights.
        total = np.bincount(row, weight, len(texts)).astype(np.float64)
        return np.minimum(total, 100), np.where(np.bincount(row, minlength=len(texts)) > 0, size, 0.0)

    def probability(self, evidence: np.ndarray, size: np.ndarray) -> np.ndarray:
        constant, slope, length = self.slopes
        return 1 / (1 + np.exp(-(constant + slope * evidence + length * size)))


def features(texts: pa.Array, characters: CharacterModel, only: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, cell) pairs of all features of the restored texts, or of those in ``only``.

    Three or more one-letter words in a row are also read as one word written apart.
    Doubled letters count as one, so "idiiot" and "idiot" are the same feature.
    """
    flat, counts = flat_words(texts)
    codes, distinct = flat.indices.to_numpy(zero_copy_only=False), [w.decode().lower() for w in flat.dictionary.to_pylist()]
    row = np.repeat(np.arange(len(texts)), counts)
    single = np.fromiter((len(w) == 1 for w in distinct), bool, len(distinct))[codes] if len(codes) else np.empty(0, bool)
    edge = np.flatnonzero(np.diff(np.concatenate([[0], single, [0]]).astype(np.int8)) | np.append(np.diff(row, prepend=-1) > 0, True))
    apart = [(a, b) for a, b in zip(edge, edge[1:], strict=False) if b - a > 2 and single[a]]
    spelled = {run: i for i, run in enumerate(dict.fromkeys(" ".join(distinct[c] for c in codes[a:b]) for a, b in apart))}
    runs = [spelled[" ".join(distinct[c] for c in codes[a:b])] + len(distinct) for a, b in apart]
    restored = restored_words(distinct, characters) + [characters.restore(run) for run in spelled]

    parts = [r.split() if " " in r else (r,) for r in restored]
    owner = np.repeat(np.arange(len(parts)), np.fromiter(map(len, parts), np.int64, len(parts)))
    squeezed = DOUBLED.sub(r"\1", "\n".join(w for ws in parts for w in ws))
    cells = _cells(squeezed.split("\n")) if len(owner) else np.empty((len(STARTS) + 1, 0), np.int64)
    word, cell = np.tile(owner, len(cells)), cells.ravel()
    if only is not None:
        at = np.searchsorted(only, cell)
        known = at < len(only)
        known[known] = only[at[known]] == cell[known]
        word, cell = word[known], cell[known]
    # From words to the texts that hold them.
    order = np.argsort(word, kind="stable")
    word, cell = word[order], cell[order]
    first, last = (np.searchsorted(word, np.arange(len(restored)), side) for side in ("left", "right"))
    codes, row = np.concatenate([codes, np.array(runs, np.int64)]), np.concatenate([row, row[[a for a, _ in apart]]])
    n = (last - first)[codes]
    pick = np.repeat(first[codes] - (np.cumsum(n) - n), n) + np.arange(n.sum())
    pairs = np.sort(np.repeat(row, n) * CELLS + cell[pick])
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return pairs // CELLS, pairs % CELLS


def _cells(plain: list[str]) -> np.ndarray:
    """Hash cells of every word (first line) and of its first letters (one line per length)."""
    size = np.fromiter(map(len, plain), np.int64, len(plain))
    letters = np.frombuffer(("".join(plain) + "\n" * max(STARTS)).encode("utf-32-le"), np.uint32).astype(np.uint64)
    begin, start, out = np.cumsum(size) - size, np.zeros(len(plain), np.uint64), {}
    for n in range(max(STARTS)):
        start = mix(start + np.where(n < size, letters[begin + n], np.uint64(10)) + np.uint64(1))
        out[n + 1] = start
    whole = pd.util.hash_array(np.array(plain, dtype=object), categorize=False)
    return (np.stack([whole, *(out[n] for n in STARTS)]) % np.uint64(CELLS)).astype(np.int64)


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_labels: int = 20_000, least_gain: float = 25.0) -> ToxicityModel:
    """Learn from ``labels(doc_id, toxic)`` which words of ``docs(doc_id, text)`` tell toxic texts.

    At most ``max_labels`` labelled documents are used, picked by a hash of their id. A
    feature tells if its log-likelihood ratio statistic, over documents with and without
    it, reaches ``least_gain`` and it is commoner in toxic ones. The character model learns
    from all texts. Null labels and ids are left out; without toxic labels every text gets
    the same low score.
    """
    characters = character_model(docs)
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(characters)
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labels)
    texts = docs.join(F.broadcast(known), "doc_id").select(F.col("text").cast("binary").alias("text"), "toxic")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, CELLS + 1), np.int32)  # the last cell counts documents
        for part in slices(batches):
            toxic = part.column("toxic").to_numpy(zero_copy_only=False) > 0
            row, cell = features(part.column("text"), shared.value)
            for kind in (0, 1):
                totals[kind] += np.bincount(cell[toxic[row] == kind], minlength=CELLS + 1).astype(np.int32)
                totals[kind, CELLS] += (toxic == kind).sum()
        used = np.flatnonzero(totals.any(axis=0))
        for some in np.array_split(used, len(used) // 100_000 + 1):
            yield pa.RecordBatch.from_arrays([pa.array(some), *(pa.array(t[some]) for t in totals)], ["cell", "clean", "toxic"])

    counted = texts.mapInArrow(count, "cell long, clean int, toxic int").groupBy("cell").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    # Fewer than three toxic documents never reach the gain; the rest is bounded by the labels.
    top = counted.where(f"toxic >= 3 or cell = {CELLS}").orderBy("cell").toPandas().astype(float)
    all_ = top[top.cell == CELLS]
    clean, toxic = (float(all_[k].sum()) for k in ("clean", "toxic"))
    top = top[top.cell < CELLS]
    share, base = toxic / max(clean + toxic, 1), np.array([clean, toxic])
    seen = top[["clean", "toxic"]].to_numpy()

    def fit(n: np.ndarray, total: np.ndarray) -> np.ndarray:
        """Log-likelihood of toxic and clean counts with their own rate, less that with the overall one."""
        with np.errstate(divide="ignore", invalid="ignore"):
            return np.nansum(n * np.log(n / (total[..., None] * np.array([1 - share, share]))), axis=-1)

    gain = 2 * (fit(seen, seen.sum(axis=1)) + fit(base - seen, (base - seen).sum(axis=1)))
    odds = np.log((seen[:, 1] + 0.5) / (toxic + 1)) - np.log((seen[:, 0] + 0.5) / (clean + 1))
    tells = (gain >= least_gain) & (odds > 0)
    model = ToxicityModel(characters, top.cell.to_numpy(np.int64)[tells], odds[tells])
    weigh = spark.sparkContext.broadcast(model)

    def evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            value, size = weigh.value.evidence(part.column("text"))
            yield pa.RecordBatch.from_arrays([*(pa.array(np.round(x, 1)) for x in (value, size)), part.column("toxic")], ["evidence", "size", "toxic"])

    table = texts.mapInArrow(evidence, "evidence double, size double, toxic int").groupBy("evidence", "size")
    table = table.agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")).toPandas().astype(float)
    model.slopes = _logistic(table[["evidence", "size"]].to_numpy(), table["toxic"].to_numpy(), table["n"].to_numpy())
    return model


def _logistic(x: np.ndarray, hits: np.ndarray, n: np.ndarray) -> tuple[float, ...]:
    """Logistic regression by Newton's method, with a light pull towards a rare, flat start."""
    design, start, pull = np.column_stack([np.ones(len(x)), x]), np.array([-3.0, 0.5, 0.0]), 0.1

    def loss(at: np.ndarray) -> float:
        z = design @ at
        return float(n @ np.logaddexp(0, z) - hits @ z + pull / 2 * ((at - start) ** 2).sum())

    at = start
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ at, -30, 30)))
        curve = (design.T * (n * p * (1 - p))) @ design + pull * np.eye(3)
        step = np.linalg.solve(curve, design.T @ (hits - n * p) - pull * (at - start))
        while loss(at + step) > loss(at) and np.abs(step).max() > 1e-9:
            step = step / 2
        at = at + step
    return tuple(float(v) for v in at)


def toxicity(model: ToxicityModel, docs: DataFrame, text: str | Column = "text") -> Column:
    """Probability (0 to 1) that a whole text is toxic, as a column for ``docs``.

    Null and empty texts show no evidence and get the same low score as texts without any.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> pa.Array:
        if not len(texts):
            return pa.array([], pa.float64())
        parts = slices([pa.RecordBatch.from_arrays([texts], ["text"])])
        return pa.array(np.concatenate([shared.value.probability(*shared.value.evidence(p.column("text"))) for p in parts]))

    column = F.col(text) if isinstance(text, str) else text
    return F.arrow_udf(score, "double")(column.cast("binary"))
