"""Token ids of documents as Arrow files of equal-length sequences."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtrends.llm.text import byte_hashes, gather, ranges, slices, split

FILES = "file string, part int, n_documents long, n_tokens long"


class WordEncoder:
    """Encodes words with a tokenizer whose tokens never reach across white space.

    A text's ids are then those of its words in a row, so only words not met lately are
    encoded. Words are known by their hash; once there are more than ``keep``, the half that
    was not met for longest is forgotten.
    """

    def __init__(self, definition: str, keep: int = 1_000_000) -> None:
        from tokenizers import Tokenizer

        self.tokenizer, self.keep, self.calls = Tokenizer.from_str(definition), keep, 0
        self.hashes, self.ids = np.empty(0, np.uint64), np.empty(0, np.uint32)
        #: By hash: where the word's ids start, how many it has, and the call that met it last.
        self.starts, self.sizes, self.met = (np.empty(0, np.int64) for _ in range(3))

    def __call__(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of distinct words in a row, and how many each has.

        ``hashes`` are sorted; each word lies in ``data`` from its start to its end.
        """
        self.calls += 1
        if len(self.hashes) > self.keep:
            self._forget()
        new = np.flatnonzero(~np.isin(hashes, self.hashes, assume_unique=True))
        for at in range(0, len(new), 20_000):
            some = new[at : at + 20_000]
            ids, sizes = self._encode(data, starts[some], ends[some])
            place = np.searchsorted(self.hashes, hashes[some])
            self.hashes, self.sizes = np.insert(self.hashes, place, hashes[some]), np.insert(self.sizes, place, sizes)
            self.starts = np.insert(self.starts, place, len(self.ids) + np.cumsum(sizes) - sizes)
            self.met, self.ids = np.insert(self.met, place, self.calls), np.concatenate([self.ids, ids])
        at = np.searchsorted(self.hashes, hashes)
        self.met[at] = self.calls
        return self.ids[ranges(self.starts[at], self.sizes[at])], self.sizes[at]

    def _encode(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode words as lines of one text, and tell their ids apart by the characters they come from."""
        size = ends - starts
        begins = np.cumsum(size + 1) - size - 1
        lines = np.full(size.sum() + len(size), ord("\n"), np.uint8)
        lines[ranges(begins, size)] = data[ranges(starts, size)]
        encoding = self.tokenizer.encode(lines.tobytes().decode(), add_special_tokens=False)
        # Bytes that go on with a character do not start one.
        characters = np.cumsum((lines & 0xC0) != 0x80)
        cuts = np.searchsorted([start for start, _ in encoding.offsets], [*(characters[begins] - 1), len(lines)])
        return np.array(encoding.ids, np.uint32), np.diff(cuts)

    def _forget(self) -> None:
        stay = np.sort(np.argsort(-self.met, kind="stable")[: self.keep // 2])
        self.hashes, self.met = self.hashes[stay], self.met[stay]
        self.ids, self.sizes = self.ids[ranges(self.starts[stay], self.sizes[stay])], self.sizes[stay]
        self.starts = np.cumsum(self.sizes) - self.sizes


def worker_encoder(definition: str) -> WordEncoder:
    """The encoder of this Python process, which outlives its tasks and so knows most words."""
    if definition not in _encoders:
        _encoders.clear()
        _encoders[definition] = WordEncoder(definition)
    return _encoders[definition]


_encoders: dict[str, WordEncoder] = {}


def encoded(texts: pa.Array, encoder: WordEncoder, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in a row, each closed by ``end_id``, and where each text's ids end."""
    data, starts, ends, counts = split(texts, lower=False)
    hashes, first, codes = np.unique(byte_hashes(data, starts, ends), return_index=True, return_inverse=True)
    ids, sizes = encoder(hashes, data, starts[first], ends[first])
    codes = np.insert(codes, np.cumsum(counts), len(sizes))
    source, taken = gather(np.append(sizes, 1), codes)
    return np.append(ids, np.uint32(end_id))[source], np.cumsum(taken)[np.cumsum(counts + 1) - 1]


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str | Path, end_id: int = 2, length: int = 2048, rows_per_batch: int = 256
) -> DataFrame:
    """Write the token ids of ``docs(doc_id, text)`` in ascending doc_id order.

    ``tokenizer`` is a definition file of the tokenizers library that drops white space;
    ``folder`` is a path or URI that all executors reach. Each file is in Arrow's random
    access format. A row is one sequence of ``length`` ids, so that any row of a memory-
    mapped file is read in place:

    * ``tokens``: the ids, 16-bit if the vocabulary allows, else 32-bit;
    * ``mask``: false on the padding behind a file's last id;
    * ``ends``: true on the last id of a document, which is always ``end_id``;
    * ``documents``: the doc_ids of the documents that end in the row, in order.

    Returns one row per file: ``file, part`` (its place in the order), ``n_documents,
    n_tokens``. Files appear under their name when complete, so a repeated task replaces
    its file by the same one. Null and empty texts have the end id only; null doc_ids come
    first, repeated ones stay apart; no rows, no files. Other columns are ignored.
    """
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(definition.value)
        kind = np.uint16 if encoder.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        lists = [pa.list_(t, length) for t in (pa.from_numpy_dtype(kind), pa.bool_(), pa.bool_())]
        schema = pa.schema(zip(["tokens", "mask", "ends", "documents"], [*lists, pa.list_(pa.int64())], strict=True))
        context = TaskContext.get()
        part = context.partitionId()
        store, root = FileSystem.from_uri(folder)
        name, draft = f"{root}/part-{part:06d}.arrow", f"{root}/_part-{part:06d}-{context.taskAttemptId()}"
        ids, ends, closed, n_tokens, n_documents = np.empty(0, kind), np.empty(0, bool), np.empty(0, np.int64), 0, 0
        writer = None

        def put(rows: int, mask: np.ndarray | None = None) -> None:
            nonlocal ids, ends, closed
            size = rows * length
            stops = np.cumsum(ends[:size].reshape(rows, length).sum(axis=1))
            known = mask if mask is not None else np.ones(size, bool)
            columns = [pa.FixedSizeListArray.from_arrays(pa.array(x), length) for x in (ids[:size], known, ends[:size])]
            who = pa.ListArray.from_arrays(pa.array([0, *stops], pa.int32()), closed[: stops[-1]])
            writer.write_batch(pa.RecordBatch.from_arrays([*columns, who], schema=schema))
            ids, ends, closed = ids[size:], ends[size:], closed.slice(stops[-1])

        closed = pa.array([], pa.int64())
        for piece in slices(batches):
            if writer is None:
                sink = store.open_output_stream(draft)
                writer = pa.ipc.new_file(sink, schema)
            new, stops = encoded(piece.column("text"), encoder, end_id)
            last = np.zeros(len(new), bool)
            last[stops - 1] = True
            ids, ends = np.concatenate([ids, new.astype(kind)]), np.concatenate([ends, last])
            closed = pa.concat_arrays([closed, piece.column("doc_id")])
            n_tokens, n_documents = n_tokens + len(new), n_documents + piece.num_rows
            while len(ids) >= length:
                put(min(rows_per_batch, len(ids) // length))
        if writer is not None:
            if len(ids):
                mask = np.arange(length) < len(ids)
                ids, ends = np.pad(ids, (0, length - len(ids))), np.pad(ends, (0, length - len(ends)))
                put(1, mask)
            writer.close()
            sink.close()
            store.move(draft, name)
            yield pa.RecordBatch.from_pydict(
                {"file": [name.rpartition("/")[2]], "part": pa.array([part], pa.int32()), "n_documents": [n_documents], "n_tokens": [n_tokens]}
            )

    store, root = FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(write, FILES)


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """One row per document of the ``files`` that :func:`write_token_files` returned.

    ``doc_id, start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``, the
    unsigned CRC-32 of its ids as little-endian 32-bit integers; all taken from the files.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = FileSystem.from_uri(folder)
        for batch in batches:
            for file, start in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist(), strict=True):
                crc = size = 0
                with store.open_input_file(f"{root}/{file}") as source:
                    reader = pa.ipc.open_file(source)
                    for i in range(reader.num_record_batches):
                        rows = reader.get_batch(i)
                        ids, mask, ends = (rows.column(c).flatten().to_numpy(zero_copy_only=False) for c in ("tokens", "mask", "ends"))
                        ids, stops = ids[mask].astype("<u4"), np.flatnonzero(ends) + 1
                        raw, out, at = memoryview(ids).cast("B"), [], 0
                        for stop in stops:
                            out.append((start, size + stop - at, zlib.crc32(raw[4 * at : 4 * stop], crc)))
                            start, crc, size, at = start + out[-1][1], 0, 0, stop
                        crc, size = zlib.crc32(raw[4 * at :], crc), size + len(ids) - at
                        values = np.array(out, np.int64).reshape(-1, 3)
                        yield pa.RecordBatch.from_arrays(
                            [rows.column("documents").flatten(), *(pa.array(v) for v in values.T)], ["doc_id", "start", "n_tokens", "ids_crc32"]
                        )

    # One row per file, not per document: the running sum is over a short list.
    before = F.sum("n_tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    placed = files.select("file", F.coalesce(before, F.lit(0)).alias("start"))
    return _one_task_each(placed).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def _one_task_each(files: DataFrame) -> DataFrame:
    """Spread the files over as many tasks, which a given number keeps Spark from merging."""
    return files.repartition(max(files.count(), 1), "file")


def token_table(spark: SparkSession, files: DataFrame, folder: str) -> DataFrame:
    """The sequences themselves: ``file, row, tokens, mask`` of every file, for readers in Spark."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = FileSystem.from_uri(folder)
        for batch in batches:
            for file in batch.column("file").to_pylist():
                with store.open_input_file(f"{root}/{file}") as source:
                    reader, row = pa.ipc.open_file(source), 0
                    for i in range(reader.num_record_batches):
                        rows = reader.get_batch(i)
                        tokens = rows.column("tokens").cast(pa.list_(pa.int32()))
                        names = pa.array([file] * rows.num_rows)
                        number = pa.array(np.arange(row, row + rows.num_rows))
                        row += rows.num_rows
                        yield pa.RecordBatch.from_arrays([names, number, tokens, rows.column("mask").cast(pa.list_(pa.bool_()))], ["file", "row", "tokens", "mask"])

    return _one_task_each(files.select("file")).mapInArrow(read, "file string, row long, tokens array<int>, mask array<boolean>")
