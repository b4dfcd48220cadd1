"""Groups of near-duplicate texts by weighted MinHash."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtrends.operators.components import connected_components
from tagtrends.llm.store import stored
from tagtrends.llm.text import mix, slices, weighted_shingles, words

#: Members of a bucket up to which all of its pairs are formed, and those compared at once beyond.
CROWD, BLOCK = 50, 1024
#: Likely pairs of a block whose texts are cut into shingles together.
STEP = 256
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def signatures(row: np.ndarray, element: np.ndarray, weight: np.ndarray, rows: int, registers: int) -> np.ndarray:
    """Probability-MinHash signatures of ``rows`` weighted sets, one line each.

    Every element is a Poisson process whose rate is its weight; each of its arrivals
    falls into a random register, which keeps the element that arrived first. Two sets
    agree in a register with the probability of their probability Jaccard similarity.
    All elements advance together, and one leaves as soon as its latest arrival is later
    than the fullest register of its set, since none of the following can win any more.
    """
    best = np.full(rows * registers, np.inf)
    winner = np.zeros(rows * registers, np.uint64)
    time, state = np.zeros(len(row)), element.copy()
    while len(row):
        state = state + GOLDEN
        draw = mix(state)
        slot = row * registers + (mix(draw ^ GOLDEN) % np.uint64(registers)).astype(np.int64)
        time = time - np.log(((draw >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53) / weight
        np.minimum.at(best, slot, time)
        won = best[slot] == time
        winner[slot[won]] = element[won]
        alive = time < best.reshape(rows, registers).max(axis=1)[row]
        row, element, weight, time, state = row[alive], element[alive], weight[alive], time[alive], state[alive]
    return winner.reshape(rows, registers)


def probability_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Exact similarity of two weighted sets (sorted hashes, weights).

    The sum over shared elements i of 1 / sum over all j of max(a_j / a_i, b_j / b_i):
    with the shared elements ordered by a_i / b_i, each inner sum is a prefix of the a
    weights and the rest of the b weights.
    """
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    if not len(i):
        return 0.0
    x, y = a[1][i], b[1][j]
    order = np.argsort(y / x, kind="stable")
    x, y = x[order], y[order]
    only_a, only_b = a[1].sum() - x.sum(), b[1].sum() - y.sum()
    # At element i the maximum is b's share where y_j / x_j >= y_i / x_i, else a's.
    rest_b = np.cumsum(y[::-1])[::-1]
    before_a = np.cumsum(x) - x
    return float(np.sum(1 / ((only_a + before_a) / x + (only_b + rest_b) / y)))


def near_duplicates(
    docs: DataFrame, shingle: int = 5, similarity: float = 0.8, bands: int = 25, band_rows: int = 5
) -> DataFrame:
    """Group the texts of ``docs(doc_id, text)`` that are near copies of each other.

    Two texts are linked when the probability Jaccard similarity of their shingles of
    ``shingle`` words, weighted by 1 + ln(count), is at least ``similarity``; a group is
    what links connect. Returns ``doc_id, group_id`` (the group's smallest doc_id) and
    ``kept`` (doc_id = group_id), one row per doc_id.

    Texts of the same words form one class first, however many they are. Class
    representatives meet in the buckets of their signature's bands (a link of similarity
    0.8 misses all 25 with probability 5e-5). Every member of a bucket is first compared
    with the bucket's smallest id; after that, only members of one bucket that are still
    in different groups are compared. In large buckets, blocks of texts are compared in place,
    the likeliest pairs first, until no pair of different groups is left. So no link between
    groups is lost, and a large bucket writes out only the links that join groups.

    Null texts, and texts without words, are alone in their group. Texts shorter than a
    shingle match only equal texts. Rows without a doc_id are left out. Rows that share
    a doc_id count as one document. Other columns are ignored.
    """
    registers = bands * band_rows

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts = part.column("text")
            signature = signatures(*weighted_shingles(texts, shingle), part.num_rows, registers)
            keys = np.zeros((part.num_rows, bands), np.uint64)
            for j in range(band_rows):
                keys = mix(keys * GOLDEN + signature[:, j::band_rows])
            keys = mix(keys + np.arange(bands, dtype=np.uint64) * GOLDEN).astype(np.int64)
            own = [words(t) for t in texts.to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    pa.array([hashlib.blake2b(b" ".join(w), digest_size=16).digest() if w else None for w in own], pa.binary()),
                    pa.array([s.tobytes() for s in signature.astype(np.uint16)], pa.binary()),
                    pa.array(list(keys), pa.list_(pa.int64())),
                ],
                ["doc_id", "digest", "signature", "buckets"],
            )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")).where("doc_id is not null")
    signed = stored(texts.mapInArrow(sign, "doc_id long, digest binary, signature binary, buckets array<long>"), "signatures")

    copies = signed.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    copies = stored(signed.select("doc_id", "digest").join(copies, "digest").select("doc_id", "first_id"), "copies")
    unique = signed.join(copies.where("doc_id = first_id").select("doc_id"), "doc_id", "left_semi")

    members = unique.select(F.explode("buckets").alias("bucket"), "doc_id")
    hubs = members.groupBy("bucket").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")).where("hub < last")
    members = stored(members.join(hubs.select("bucket", "hub"), "bucket"), "buckets")
    involved = members.select("doc_id").distinct()
    candidates = stored(
        signed.select("doc_id", "signature").join(involved, "doc_id").join(texts, "doc_id"), "candidates"
    )

    stars = members.where("doc_id > hub").select(F.col("hub").alias("a"), F.col("doc_id").alias("b")).distinct()
    links = stored(_verified(stars, candidates, shingle, similarity, registers), "links")

    def split_buckets(links: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Members of buckets that hold several groups: of those with few, and of those with many."""
        groups = connected_components(links)
        part = F.coalesce("component", "doc_id").alias("part")
        placed = stored(members.join(groups, members.doc_id == groups.id, "left").select("bucket", "doc_id", part), "placed")
        sizes = placed.groupBy("bucket").agg(F.min("part").alias("p"), F.max("part").alias("q"), F.count("*").alias("n")).where("p < q")
        placed = stored(placed.join(sizes.select("bucket", "n"), "bucket"), "split-buckets")
        return placed.where(F.col("n") <= CROWD), placed.where(F.col("n") > CROWD)

    few, many = split_buckets(links)
    if not many.isEmpty():
        crowded = signed.select("doc_id", "signature", "buckets").join(texts, "doc_id")
        links = stored(links.union(_crowd_links(many, crowded, shingle, similarity, registers)), "links")
        few, _ = split_buckets(links)
    apart = few.alias("x").join(few.alias("y"), (F.col("x.bucket") == F.col("y.bucket")) & (F.col("x.part") < F.col("y.part")))
    apart = apart.select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b")).distinct()
    more = _verified(apart.join(stars, ["a", "b"], "left_anti"), candidates, shingle, similarity, registers)

    edges = links.union(more).union(copies.select(F.col("first_id").alias("a"), F.col("doc_id").alias("b")))
    groups = connected_components(edges)
    ids = signed.select("doc_id").distinct()
    group = F.coalesce("component", "doc_id")
    return ids.join(groups, ids.doc_id == groups.id, "left").select("doc_id", group.alias("group_id"), (group == F.col("doc_id")).alias("kept"))


def _least(similarity: float, registers: int) -> float:
    """The share of equal registers that a pair of this similarity all but surely reaches."""
    return similarity - 4 * (similarity * (1 - similarity) / registers) ** 0.5


def _crowd_links(placed: DataFrame, candidates: DataFrame, shingle: int, similarity: float, registers: int) -> DataFrame:
    """Links (a, b) that join all parts of ``placed(bucket, doc_id, part, n)`` that links within a bucket can join.

    Each pair of a bucket's blocks is one group, so no group grows with the bucket. The
    likeliest pairs come first, and those whose parts are joined by then are passed over, so
    a block gives fewer links than it has members, however many pairs are alike. A pair that
    shares several buckets is compared in the first of them only.
    """
    blocks = F.ceil(F.col("n") / BLOCK)
    own = F.pmod(F.xxhash64("doc_id"), blocks).alias("own")
    rows = placed.select("bucket", "doc_id", "part", own, F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
    rows = rows.select("bucket", "doc_id", "part", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    rows = rows.join(candidates, "doc_id")
    least = int(np.ceil(_least(similarity, registers) * registers))

    def compare(block: pa.Table) -> pa.Table:
        doc, part, bucket = (block[c].to_numpy() for c in ("doc_id", "part", "bucket"))
        texts = block["text"].combine_chunks()
        signature = np.frombuffer(b"".join(block["signature"].to_pylist()), np.uint16).reshape(-1, registers).T.copy()
        buckets = np.array(block["buckets"].to_pylist(), np.int64)
        part = np.unique(part, return_inverse=True)[1]
        equal = np.zeros((len(doc), len(doc)), np.uint16)
        for register in signature:
            equal += register[:, None] == register
        equal = np.triu(np.where(part[:, None] == part, 0, equal))
        sets: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        links = []
        for level in range(registers, least - 1, -1):
            pairs = np.argwhere(equal == level)
            for start in range(0, len(pairs), STEP):
                one, two = pairs[start : start + STEP].T
                first = (buckets[one] == buckets[two]).argmax(axis=1)
                here = (part[one] != part[two]) & (buckets[one, first] == bucket[0])
                one, two = one[here], two[here]
                _fill(sets, np.union1d(one, two), texts, shingle)
                for x, y in zip(one.tolist(), two.tolist(), strict=True):
                    if part[x] != part[y] and probability_jaccard(sets[x], sets[y]) >= similarity:
                        part[part == part[y]] = part[x]
                        links.append((min(doc[x], doc[y]), max(doc[x], doc[y])))
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})

    return rows.groupBy("bucket", "i", "j").applyInArrow(compare, "a long, b long").distinct()


def _fill(sets: dict[int, tuple[np.ndarray, np.ndarray]], rows: np.ndarray, texts: pa.Array, shingle: int) -> None:
    """Add the weighted shingles of those ``rows`` of ``texts`` that ``sets`` lacks."""
    rows = np.array([r for r in rows.tolist() if r not in sets], np.int64)
    if len(rows):
        row, element, weight = weighted_shingles(texts.take(pa.array(rows)), shingle)
        cuts = np.searchsorted(row, np.arange(1, len(rows)))
        sets.update(zip(rows.tolist(), zip(np.split(element, cuts), np.split(weight, cuts), strict=True), strict=True))


def _verified(pairs: DataFrame, candidates: DataFrame, shingle: int, similarity: float, registers: int) -> DataFrame:
    """Those ``pairs(a, b)`` whose texts reach the similarity.

    Signatures, which are small, rule out pairs that estimate it four standard errors too
    low; only the texts of the others are brought together.
    """
    least = _least(similarity, registers)

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, two = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, registers) for c in ("s", "t"))
            yield batch.select(["a", "b"]).filter(pa.array((one == two).mean(axis=1) >= least))

    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "x"):
            sets = []
            for column in ("x", "y"):
                row, element, weight = weighted_shingles(part.column(column), shingle)
                cuts = np.searchsorted(row, np.arange(1, part.num_rows))
                sets.append(zip(np.split(element, cuts), np.split(weight, cuts), strict=True))
            near = [probability_jaccard(a, b) >= similarity for a, b in zip(*sets, strict=True)]
            yield part.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    def side(name: str, column: str, alias: str) -> DataFrame:
        return candidates.select(F.col("doc_id").alias(name), F.col(column).alias(alias))

    near = pairs.join(side("a", "signature", "s"), "a").join(side("b", "signature", "t"), "b").select("a", "b", "s", "t")
    near = near.mapInArrow(likely, "a long, b long")
    near = near.join(side("a", "text", "x"), "a").join(side("b", "text", "y"), "b").select("a", "b", "x", "y")
    return near.mapInArrow(exact, "a long, b long")
