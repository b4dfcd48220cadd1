"""The strongest collocations of each language, by best-first growth of phrases."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtrends.llm.store import stored
from tagtrends.llm.text import mix, slices

#: Bytes that no UTF-8 text holds: one marks the end of a piece, the other that of a text.
PIECE, TEXT = b"\xff", b"\xfe"
#: Lower-cases A-Z and turns what separates pieces into PIECE.
READ = bytes(0xFF if chr(i) in ".,;:!?\n\v\f\r" else i + 32 if 65 <= i <= 90 else i for i in range(256))
#: Bits of a phrase filter, sent to every task. A full filter only costs speed.
FILTER_BITS = 26
COUNTS = "lang string, phrase binary, word binary, n long"


def runs(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """All words of the texts in a row, with one token between pieces.

    Per token its code (negative: no word), its hash and the row of its text; per code its
    hash's word.
    """
    text = (b" " + TEXT + b" ").join(t or b"" for t in part.column("text").to_pylist())
    flat = pa.array(text.translate(READ).replace(PIECE, b" " + PIECE + b" ").split(), pa.binary()).dictionary_encode()
    words = flat.dictionary.to_pylist()
    codes = flat.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    hashes = pd.util.hash_array(np.array([*words, b""], dtype=object), categorize=False)[codes]
    row = np.cumsum(codes == words.index(TEXT)) if TEXT in words else np.zeros(len(codes), np.int64)
    for mark in (PIECE, TEXT):
        if mark in words:
            codes[codes == words.index(mark)] = -1
    return codes, hashes, row, flat.dictionary


def starts(codes: np.ndarray, length: int) -> np.ndarray:
    """Where ``length`` words follow each other within a piece."""
    n = max(len(codes) - length + 1, 0)
    whole = np.ones(n, bool)
    for j in range(length):
        whole &= codes[j : j + n] >= 0
    return np.flatnonzero(whole)


def cells(hashes: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """The filter bit of the phrase of ``length`` words at each place."""
    out = np.zeros(len(at), np.uint64)
    for j in range(length):
        out = mix(out + hashes[at + j])
    return (out >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def counted(texts: DataFrame, least: int, choose: Callable[[np.ndarray, np.ndarray], Iterator[tuple[int, np.ndarray]]]) -> DataFrame:
    """Exact counts of chosen phrases with ``least`` occurrences or more, by language.

    ``choose(codes, hashes)`` gives lengths and places. It must decide by the words of a
    phrase alone, so that all of its occurrences count or none. The empty phrase counts all
    words. A phrase is the 64-bit hashes of its words in a row.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, limit=8 << 20):
            codes, hashes, row, words = runs(part)
            langs = part.column("lang").dictionary_encode()
            lang = langs.indices.to_numpy(zero_copy_only=False).astype(np.int64)[row] if len(row) else row
            for length, at in choose(codes, hashes):
                same = lang[at]
                for j in range(length):
                    if j > 1:
                        same = np.unique(same, return_inverse=True)[1]
                    same = same * (len(words) + 1) + codes[at + j]
                _, first, n = np.unique(same, return_index=True, return_counts=True)
                at = at[first]
                phrase = np.stack([hashes[at + j] for j in range(length)], axis=1).tobytes() if length else b""
                phrases = pa.Array.from_buffers(pa.binary(8 * length), len(at), [None, pa.py_buffer(phrase)]) if length else pa.array([b""] * len(at))
                word = words.take(pa.array(codes[at])) if length == 1 else pa.nulls(len(at), pa.binary())
                columns = [langs.dictionary.take(pa.array(lang[at])), phrases.cast(pa.binary()), word, pa.array(n)]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "word", "n"])

    found = texts.mapInArrow(count, COUNTS).groupBy("lang", "phrase", "word").agg(F.sum("n").alias("n"))
    return found.where((F.col("n") >= least) | (F.octet_length("phrase") == 0))


def phrase_filter(phrases: DataFrame) -> np.ndarray:
    """Bits that are set for every phrase of the table (and for few others, unless it is huge)."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = batch.column("phrase").to_pylist()
            if raw:
                hashes = np.frombuffer(b"".join(raw), np.uint64)
                length = len(hashes) // len(raw)
                cell = np.unique(cells(hashes, np.arange(0, len(hashes), length), length))
                yield pa.RecordBatch.from_arrays([pa.array(cell >> 20), pa.array(cell % (1 << 20))], ["piece", "cell"])

    def pack(piece: pd.DataFrame) -> pd.DataFrame:
        bits = np.zeros(1 << 20, bool)
        bits[piece["cell"]] = True
        return pd.DataFrame({"piece": piece["piece"][:1], "bits": [np.packbits(bits).tobytes()]})

    placed = phrases.select("phrase").mapInArrow(place, "piece long, cell long").distinct()
    out = np.zeros((1 << (FILTER_BITS - 20), 1 << 17), np.uint8)
    for r in placed.groupBy("piece").applyInPandas(pack, "piece long, bits binary").collect():
        out[r.piece] = np.frombuffer(r.bits, np.uint8)
    return out.ravel()


def holds(bits: np.ndarray, cell: np.ndarray) -> np.ndarray:
    return (bits[cell >> 3] >> (7 - (cell & 7)).astype(np.uint8)) & 1 > 0


def first_words(phrase: str | Column, left_out: int = 1) -> Column:
    phrase = F.col(phrase) if isinstance(phrase, str) else phrase
    return F.substring(phrase, F.lit(1), F.octet_length(phrase) - 8 * left_out)


def last_words(phrase: str | Column) -> Column:
    phrase = F.col(phrase) if isinstance(phrase, str) else phrase
    return F.substring(phrase, F.lit(9), F.octet_length(phrase) - 8)


def scored(longer: DataFrame, shorter: DataFrame) -> DataFrame:
    """Phrases with their lowest-scoring cut, given all they start and end with.

    ``l`` and ``r`` list the counts of both parts for every cut; those of a phrase follow from
    the phrases without its last and its first word.
    """
    start = shorter.select("lang", F.col("phrase").alias("start"), F.array_append("ls", F.col("n")).alias("ls"))
    end = shorter.select("lang", F.col("phrase").alias("end"), F.array_prepend("rs", F.col("n")).alias("rs"))
    rows = longer.select("lang", "phrase", "n", first_words("phrase").alias("start"), last_words("phrase").alias("end"))
    rows = rows.join(start, ["lang", "start"]).join(end, ["lang", "end"])
    cut = """array_min(transform(arrays_zip(ls, rs), (c, k) -> struct(
        (cast(n as decimal(38, 0)) * 2000000) div (cast(c.ls as decimal(20, 0)) + c.rs) as score, k, c.ls as l, c.rs as r)))"""
    rows = rows.select("lang", "phrase", "n", "ls", "rs", F.expr(cut).alias("cut"))
    # What a phrase grows into occurs no more often than it, and still has to be cut after the first word.
    bound = F.expr("(cast(n as decimal(38, 0)) * 2000000) div (cast(ls[0] as decimal(20, 0)) + n)")
    return rows.select("*", F.struct(F.col("cut.score").alias("s"), "n").alias("value"), F.struct(bound.alias("s"), "n").alias("bound"))


def surviving(phrases: DataFrame, longer: DataFrame) -> DataFrame:
    """Phrases that no phrase one word longer replaces, being at least four fifths as frequent."""
    inside = longer.select("lang", first_words("phrase").alias("phrase"), F.col("n").alias("m"))
    inside = inside.union(longer.select("lang", last_words("phrase"), "n")).groupBy("lang", "phrase").agg(F.max("m").alias("m"))
    return phrases.join(inside, ["lang", "phrase"], "left").where("m is null or m < n - n div 5").drop("m")


def _grown(texts: DataFrame, pairs: DataFrame, bar: DataFrame, least: int) -> DataFrame:
    """All phrases of 2 to 4 words that reach the ``bar`` of their language and survive."""

    def reaching(phrases: DataFrame, what: str) -> DataFrame:
        return phrases.join(bar, "lang", "left").where(F.col("bar").isNull() | (F.col(what) >= F.col("bar"))).drop("bar")

    def shared(phrases: DataFrame):
        return texts.sparkSession.sparkContext.broadcast(phrase_filter(phrases))

    # Growing to the right finds new candidates, growing to the left only what replaces known ones.
    grown, good = shared(reaching(pairs, "bound")), shared(reaching(pairs, "value"))

    def triples(codes: np.ndarray, hashes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        at = starts(codes, 3)
        yield 3, at[holds(grown.value, cells(hashes, at, 2)) | holds(good.value, cells(hashes, at + 1, 2))]

    three = stored(scored(counted(texts, least, triples), pairs), "triples")
    ends = reaching(three, "bound").select(last_words("phrase").alias("phrase"))
    grown3, good3, ends = shared(reaching(three, "bound")), shared(reaching(three, "value")), shared(ends)

    def fours(codes: np.ndarray, hashes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        at = starts(codes, 4)
        yield 4, at[holds(grown3.value, cells(hashes, at, 3)) | holds(good3.value, cells(hashes, at + 1, 3))]
        # The last three words of four, to score cuts after the first.
        at = starts(codes, 3)
        yield 3, at[holds(ends.value, cells(hashes, at, 2))]

    longer = stored(counted(texts, least, fours), "fours")
    four, rest = longer.where("octet_length(phrase) = 32"), longer.where("octet_length(phrase) = 24")
    every = three.union(scored(rest, pairs).join(three, ["lang", "phrase"], "left_anti").select(*three.columns))
    found = surviving(reaching(pairs, "value"), three).unionByName(surviving(reaching(three, "value"), four))
    return found.unionByName(reaching(scored(four, every), "value")).select("lang", "phrase", "n", "cut", "value")


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, ahead: int = 3) -> DataFrame:
    """The ``top`` collocations of 2 to 4 words of each language in ``docs(text, lang)``.

    Texts are cut into pieces at ``. , ; : ! ?`` and line breaks, and those into words at
    blanks and tabs; only A-Z are lower-cased. A phrase with ``a >= least`` occurrences is a
    candidate. Its score is floor(2,000,000 a / (l + r)), l and r being the counts of the two
    parts of its lowest-scoring cut (the first of equal ones). Candidates inside a longer one
    that is at least 80% as frequent are dropped. Returns ``lang, rank, phrase, a, l, r, n,
    score`` in the order of score, count (both falling) and phrase; n is the language's words.

    A phrase can't outscore ``count / (count of its first word + count)`` of the phrase it
    grew from. So only the most promising pairs are grown: first those that could beat the
    ``ahead * top``-th best pair. If fewer than ``top`` phrases as good as that survive, the
    bar is lowered until they do or nothing is left to grow.

    Null texts are empty, a null language is ``und``; no phrases, no rows. Equal texts count as
    often as they occur. Other columns are ignored. Words are told apart by 64-bit hashes.
    """
    texts = docs.select(F.col("text").cast("binary").alias("text"), F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"))

    def words_and_pairs(codes: np.ndarray, hashes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        for length in (0, 1, 2):
            yield length, starts(codes, max(length, 1))

    basis = stored(counted(texts, least, words_and_pairs), "words-and-pairs")
    words = basis.where("word is not null")
    none = F.array().cast("array<long>")
    pairs = stored(scored(basis.where("octet_length(phrase) = 16"), words.select("lang", "phrase", "n", none.alias("ls"), none.alias("rs"))), "pairs")
    best = Window.partitionBy("lang").orderBy(F.desc("value"))
    depth = ahead * top
    while True:
        # The bar of each language; below everything where it has fewer pairs.
        bar = pairs.withColumn("i", F.row_number().over(best)).where(F.col("i") <= depth).groupBy("lang").agg(
            F.when(F.count("*") == depth, F.min("value")).alias("bar")
        )
        bar = stored(bar, "bars")
        found = stored(_grown(texts, pairs, bar, least), "collocations")
        short = bar.join(found.groupBy("lang").count(), "lang", "left").where((F.coalesce("count", F.lit(0)) < top) & F.col("bar").isNotNull())
        if short.isEmpty():
            break
        depth *= 8
    best = Window.partitionBy("lang").orderBy(F.desc("value"))
    close = found.withColumn("i", F.rank().over(best)).where(F.col("i") <= top)
    parts = F.transform(F.sequence(F.lit(1), F.octet_length("phrase"), F.lit(8)), lambda at: F.substring(F.col("phrase"), at, F.lit(8)))
    names = words.select("lang", F.col("phrase").alias("part"), F.col("word").cast("string").alias("word"))
    spelled = close.select("lang", "phrase", F.posexplode(parts).alias("at", "part")).join(names, ["lang", "part"])
    spelled = spelled.groupBy("lang", "phrase").agg(F.array_join(F.array_sort(F.collect_list(F.struct("at", "word"))).getField("word"), " ").alias("name"))
    total = basis.where("octet_length(phrase) = 0").select("lang", F.col("n").alias("total"))
    order = Window.partitionBy("lang").orderBy(F.desc("value"), F.col("name").cast("binary"))
    ranked = close.join(spelled, ["lang", "phrase"]).withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return ranked.join(total, "lang").select(
        "lang", "rank", F.col("name").alias("phrase"), F.col("n").alias("a"), "cut.l", "cut.r", F.col("total").alias("n"), "cut.score"
    )
