"""Words, hashes and shingles of whole texts, vectorised over Arrow batches.

A word is a run of bytes other than ASCII white space; only A-Z are lower-cased.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at once; bounds a task's memory whatever the batch holds.
SLICE_BYTES = 1 << 20
#: By byte: whether it is white space, and its lower case.
SPACE = np.isin(np.arange(256), list(b" \t\n\r\x0b\f"))
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` takes about ``limit`` bytes in each (one row at least)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // limit
        starts = np.flatnonzero(np.diff(part, prepend=-1))
        for start, end in zip(starts, [*starts[1:], batch.num_rows], strict=True):
            yield batch.slice(start, end - start)
        release_memory()


def release_memory() -> None:
    """Give freed memory back to the system, since a Python worker outlives its task."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def words(text: bytes | None) -> list[bytes]:
    """Lower-cased words of a UTF-8 text; none for null."""
    return text.lower().split() if text else []


def split(texts: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Where the words of binary ``texts`` lie: all bytes, each word's start and end, each text's word count."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if offsets[-1] > offsets[0] else np.empty(0, np.uint8)
    offsets = offsets - offsets[0]
    # A word begins behind white space or where a text does, and ends likewise.
    inside = ~SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:-1]
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    starts = np.flatnonzero(begins)
    return LOWER[data] if lower else data, starts, np.flatnonzero(ends) + 1, np.diff(np.searchsorted(starts, offsets))


def flat_words(texts: pa.Array, lower: bool = True) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All words of all texts in order, dictionary-encoded, and each text's word count."""
    data, starts, ends, counts = split(texts, lower)
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
    flat = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[~SPACE[data]])])
    return flat.dictionary_encode(), counts


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions of runs of ``sizes`` from ``starts``, one run after the other."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


def gather(sizes: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the parts of each coded item, where items have ``sizes`` parts side by side.

    Returns the positions in the order of ``codes``, and how many each code has.
    """
    taken = sizes[codes]
    return ranges((np.cumsum(sizes) - sizes)[codes], taken), taken


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser: near inputs give unrelated outputs."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: What each byte adds to the hash of a word, the base of its place, and that base's inverse.
BYTES, BASE = mix(np.arange(1, 257, dtype=np.uint64)), 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word in order, and each text's word count."""
    data, starts, ends, counts = split(texts)
    return byte_hashes(data, starts, ends), counts


def byte_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes between each start and end.

    It is a polynomial in an odd base, so that differences of one running sum over all
    bytes give it for every word at once.
    """
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTES[data] * _powers(BASE, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(INVERSE, len(data))[starts])


def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of a 64-bit number, from 1."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, out=out)


def rolling(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` consecutive entries (by its first entry)."""
    n = max(len(hashes) - width + 1, 0)
    out = np.zeros(n, np.uint64)
    for j in range(width):
        out = out * np.uint64(0x9E3779B97F4A7C15) + hashes[j : j + n]
    return mix(out)


def shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words and, for each, the row it belongs to.

    A text with fewer words, but not none, has one shingle: all of it.
    """
    hashes, counts = word_hashes(texts)
    # Short texts are filled up with a constant so that they have exactly one full run.
    padded = np.where(counts > 0, np.maximum(counts, width), 0)
    starts, row_of = np.cumsum(padded) - padded, np.repeat(np.arange(len(counts)), counts)
    room = np.zeros(padded.sum(), np.uint64)
    room[np.arange(len(hashes)) - np.repeat(np.cumsum(counts) - counts, counts) + starts[row_of]] = hashes
    row = np.repeat(np.arange(len(counts)), padded)
    runs = rolling(room, width)
    whole = row[: len(runs)] == row[width - 1 :] if len(runs) else np.empty(0, bool)
    return runs[whole], row[: len(runs)][whole]


def weighted_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles as (row, hash, weight), sorted by row and hash.

    The weight 1 + ln(count) lets repetition count without letting a repeated line
    outweigh the rest of its text.
    """
    hashes, row = shingles(texts, width)
    order = np.lexsort((hashes, row))
    hashes, row = hashes[order], row[order]
    first = np.ones(len(row), bool)
    first[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    at = np.flatnonzero(first)
    counts = np.diff(np.append(at, len(row)))
    return row[at], hashes[at], 1 + np.log(counts)
