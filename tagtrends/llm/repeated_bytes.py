"""Long byte strings that documents repeat from earlier ones, found and cut out."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtrends.llm.collocations import cells, holds, phrase_filter
from tagtrends.llm.run_length_index import RunLengthIndex
from tagtrends.llm.store import stored
from tagtrends.llm.text import gather, mix, slices

#: Bytes of an anchor, the part of a string by which tasks find out who else may hold it.
ANCHOR = 24
FACTOR = 0x9E3779B97F4A7C15
#: Bits left out of anchors while their texts are counted, which shortens what is shuffled.
SHORT = np.uint64(15)
#: Pieces indexed together; small indexes are the fastest.
TOGETHER = 3000


def _anchor_filter(anchors: DataFrame) -> np.ndarray:
    """Bits for the anchors of a table, given as strings of eight bytes."""
    return phrase_filter(anchors.select(F.unhex(F.lpad(F.hex("anchor"), 16, "0")).alias("phrase")))


def _marked(bits: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    return holds(bits, cells(anchors.byteswap(), np.arange(len(anchors)), 1))


def cut(texts: pa.Array, width: int, avoid: np.ndarray | None) -> tuple[np.ndarray, ...]:
    """Cut texts into overlapping pieces so that equal strings of ``width`` bytes share an anchor.

    The anchor of a string is its 24 bytes of least hash, those in ``avoid`` coming last. A
    piece covers successive strings with the same anchor. Returns the bytes of all texts and,
    by piece, its text's row, where it starts and ends in them and in its text, and its anchor.
    """
    parts = [t or b"" for t in texts.to_pylist()]
    size = np.fromiter(map(len, parts), np.int64, len(parts))
    text = np.frombuffer(b"".join(parts), np.uint8)
    anchor = text.astype(np.uint64) + np.uint64(1)
    for step in (1, 2, 4):
        anchor = anchor[:-step] * np.uint64(pow(FACTOR, step, 1 << 64)) + anchor[step:]
    far, near = (np.uint64(pow(FACTOR, step, 1 << 64)) for step in (16, 8))
    anchor = mix(anchor[:-16] * far + anchor[8:-8] * near + anchor[16:]) >> np.uint64(1)
    if avoid is not None:
        anchor |= _marked(avoid, anchor).astype(np.uint64) << np.uint64(63)
    room, step = width - ANCHOR + 1, 1
    while 2 * step <= room:
        anchor, step = np.minimum(anchor[:-step], anchor[step:]), 2 * step
    anchor = np.minimum(anchor[: len(anchor) - room + step], anchor[room - step :]) if len(text) >= width else anchor[:0]
    # Strings that lie within one text.
    whole = np.maximum(size - width + 1, 0)
    at, _ = gather(size, np.arange(len(size)))
    row = np.repeat(np.arange(len(size)), size)
    at = at[at - (np.cumsum(size) - size)[row] < whole[row]]
    anchor, row = anchor[at], row[at]
    new = np.ones(len(at), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(at)) - 1 if len(at) else first
    anchor, row = anchor[first] & np.uint64((1 << 63) - 1), row[first]
    return text, row, at[first], at[last] + width, at[first] - (np.cumsum(size) - size)[row], anchor


def earlier_strings(text: np.ndarray, ends: np.ndarray, doc: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans of each piece that consist of strings which pieces of smaller documents hold.

    ``ends`` cuts ``text`` into pieces, in ascending order of ``doc``. Returns the piece and
    the start and end in it of every span.
    """
    place = np.arange(len(text)) + np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    apart = np.full(len(text) + len(ends), 255, np.uint8)
    apart[place] = text
    found = RunLengthIndex(apart, width).first_places(text, ends)
    piece = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    holder = np.searchsorted(ends + np.arange(len(ends)), found, side="right")
    old = np.concatenate([[False], (found >= 0) & (doc[np.minimum(holder, len(doc) - 1)] < doc[piece]), [False]])
    # A string at the end of a piece is followed by at least width - 1 places that start none.
    start, end = np.flatnonzero(old[1:] & ~old[:-1]), np.flatnonzero(old[:-1] & ~old[1:])
    begin = (ends - np.diff(ends, prepend=0))[piece[start]]
    return piece[start], start - begin, end - begin + width - 1


def repeated_spans(texts: DataFrame, width: int, most: int = 50_000, avoid: Broadcast | None = None, rounds: int = 3) -> DataFrame:
    """Spans (``doc, copy, start, end``) of ``texts(doc, copy, text)`` held by texts of smaller ``doc``.

    Only pieces whose anchor several documents hold leave their task, and equal ones meet as
    one. Where more than ``most`` different pieces share an anchor, they are cut again by
    other anchors, so that no task has to index an unbounded number of them.
    """
    spark = texts.sparkSession

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            _, row, *_, anchor = cut(part.column("text"), width, avoid and avoid.value)
            order = np.lexsort((row, anchor >> SHORT))
            anchor, row = anchor[order] >> SHORT, row[order]
            new = np.ones(len(row), bool)
            new[1:] = (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])
            anchor, texts = np.unique(anchor[new], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(anchor.view(np.int64)), pa.array(texts)], ["anchor", "texts"])

    held = texts.mapInArrow(anchors, "anchor long, texts long").groupBy("anchor").agg(F.sum("texts").alias("texts"))
    shared = spark.sparkContext.broadcast(_anchor_filter(held.where("texts > 1")))

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            text, row, start, end, at, anchor = cut(part.column("text"), width, avoid and avoid.value)
            some = np.flatnonzero(_marked(shared.value, anchor >> SHORT))
            place = np.repeat(start[some], (end - start)[some])
            size = (end - start)[some]
            place += np.arange(len(place)) - np.repeat(np.cumsum(size) - size, size)
            offsets = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
            piece = pa.Array.from_buffers(pa.binary(), len(some), [None, pa.py_buffer(offsets), pa.py_buffer(text[place])])
            own = [part.column(c).take(pa.array(row[some])) for c in ("doc", "copy")]
            yield pa.RecordBatch.from_arrays([*own, pa.array(at[some]), pa.array(anchor[some].view(np.int64)), piece], ["doc", "copy", "at", "anchor", "piece"])

    found = texts.mapInArrow(pieces, "doc long, copy long, at long, anchor long, piece binary")
    found = stored(found.select("*", F.xxhash64("piece").alias("mark"), F.octet_length("piece").alias("size")), "pieces")

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Index the pieces of whole anchors, some thousands at a time; crowds pass on as they are."""
        names = ["anchor", "mark", "doc", "piece", "start", "end"]
        waiting: list[pa.RecordBatch] = []

        def settle(rows: pa.Table, crowd: bool) -> Iterator[pa.RecordBatch]:
            none = pa.nulls(len(rows), pa.int64())
            text = rows["piece"].combine_chunks() if crowd else pa.nulls(len(rows), pa.binary())
            yield from pa.table([rows["anchor"], rows["mark"], rows["doc"], text, none, none], names).to_batches(2000)
            anchor = rows["anchor"].to_numpy()
            many = np.concatenate([[False], anchor[1:] == anchor[:-1], [False]])
            rows = rows.filter(pa.array(many[1:] | many[:-1])).sort_by("doc")
            if len(rows) and not crowd:
                doc, own = rows["doc"].to_numpy(), rows["piece"].to_pylist()
                piece, start, end = earlier_strings(np.frombuffer(b"".join(own), np.uint8), np.cumsum([len(p) for p in own]), doc, width)
                mark = rows["mark"].to_numpy()[piece]
                none = pa.nulls(len(piece), pa.int64()), pa.nulls(len(piece), pa.binary())
                yield pa.RecordBatch.from_arrays([none[0], *(pa.array(c) for c in (mark, doc[piece])), none[1], pa.array(start), pa.array(end)], names)

        crowd = None
        for batch in batches:
            if not batch.num_rows:
                continue
            waiting.append(batch)
            if sum(b.num_rows for b in waiting) < TOGETHER:
                continue
            rows = pa.Table.from_batches(waiting)
            anchor = rows["anchor"].to_numpy()
            # The last anchor may go on in the next batch.
            last = int(np.searchsorted(anchor, anchor[-1]))
            begin = int(np.searchsorted(anchor, crowd, side="right")) if crowd is not None else 0
            if begin:
                yield from settle(rows.slice(0, begin), True)
            if last > begin:
                yield from settle(rows.slice(begin, last - begin), False)
            rest = rows.slice(max(last, begin))
            if len(rest) > most:
                crowd = anchor[-1]
                yield from settle(rest, True)
                rest = rest.slice(0, 0)
            waiting = rest.to_batches()
        if waiting:
            rows = pa.Table.from_batches(waiting)
            begin = int(np.searchsorted(rows["anchor"].to_numpy(), crowd, side="right")) if crowd is not None else 0
            if begin:
                yield from settle(rows.slice(0, begin), True)
            if len(rows) > begin:
                yield from settle(rows.slice(begin), False)

    # Dealt by anchor at once, pieces travel a single time, and without their marks.
    dealt = found.select("anchor", "piece", "doc").repartition("anchor")
    distinct = dealt.groupBy("anchor", "piece").agg(F.min("doc").alias("doc")).withColumn("mark", F.xxhash64("piece"))
    matched = distinct.sortWithinPartitions("anchor")
    matched = stored(matched.mapInArrow(match, "anchor long, mark long, doc long, piece binary, start long, end long"), "matches")
    crowds = matched.where("piece is not null")
    matched = matched.drop("piece")
    if not crowds.isEmpty():
        again = crowds.select("doc", F.col("mark").alias("copy"), F.col("piece").alias("text"))
        bits = _anchor_filter(crowds.select("anchor").distinct())
        if avoid is not None:
            bits |= avoid.value
        again = repeated_spans(again, width, most if rounds else 1 << 62, spark.sparkContext.broadcast(bits), rounds - 1)
        matched = matched.unionByName(again.withColumnRenamed("copy", "mark"), allowMissingColumns=True)
    # Later holders of a piece repeat all of it; its first one only what the index found.
    whole = (found.anchor == F.col("m.anchor")) & (found.doc > F.col("m.doc"))
    own = F.col("m.start").isNotNull() & (found.doc == F.col("m.doc"))
    spans = found.drop("piece").join(matched.alias("m"), (found.mark == F.col("m.mark")) & (whole | own))
    start, end = F.coalesce("m.start", F.lit(0)), F.coalesce("m.end", "size")
    return spans.select(found.doc, "copy", (F.col("at") + start).alias("start"), (F.col("at") + end).alias("end"))


def without_repeats(docs: DataFrame, width: int = 50) -> DataFrame:
    """Cut out of ``docs(doc_id, text)`` what repeats strings of ``width`` bytes of earlier documents.

    A byte goes if it lies in a string of ``width`` bytes (34 to 64) that also occurs in a
    document with a smaller doc_id. Texts are UTF-8 bytes and judged as they came, not by what
    is left of them. Returns ``doc_id, n_bytes, n_removed, n_spans`` (of adjoining removed
    bytes) and ``kept``, the remaining bytes, which may start or end within a character.

    Null texts are empty, and shorter ones stay whole. Rows that share a doc_id are separate
    texts, none of them earlier than the other. Rows without a doc_id are left out. Other
    columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc"), F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text")).where("doc is not null")
    # Equal texts repeat all of the first one, so only that one has to be searched.
    equal = [F.xxhash64("text").alias("copy"), F.xxhash64(F.lit(1), "text").alias("seal")]
    first = texts.select("doc", *equal).groupBy("copy", "seal").agg(F.min("doc").alias("first"), F.max("doc").alias("last"))
    first = stored(first.where("first < last").drop("last"), "equal-texts")
    texts = texts.select("doc", *equal, "text").join(first, ["copy", "seal"], "left")
    spans = repeated_spans(texts.where("first is null or doc = first").select("doc", "copy", "text"), width)
    spans = spans.groupBy("doc", "copy").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    size = F.octet_length("text").cast("long")
    whole = F.array(F.struct(F.lit(0).cast("long").alias("start"), size.alias("end")))
    spans_of = F.when(F.col("doc") > F.col("first"), F.when(size >= width, whole)).otherwise(F.col("spans")).alias("spans")

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            out = []
            for text, spans in zip(part.column("text").to_pylist(), part.column("spans").to_pylist(), strict=True):
                kept, at, n = [], 0, 0
                for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
                    if start > at or not n:
                        kept.append(text[at:start])
                        n += 1
                    at = max(at, end)
                kept.append(text[at:])
                left = b"".join(kept)
                out.append((len(text), len(text) - len(left), n, left))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            columns = [pa.array(c, t) for c, t in zip(zip(*out, strict=True), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([part.column("doc"), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return texts.join(spans, ["doc", "copy"], "left").select("doc", "text", spans_of).mapInArrow(
        drop, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )
