"""A run-compressed Burrows-Wheeler transform that tells where a byte string occurs first."""

from __future__ import annotations

import numpy as np


def _ranks(values: np.ndarray) -> np.ndarray:
    """The place of each value among the distinct ones."""
    return np.unique(values, return_inverse=True)[1]


class RunLengthIndex:
    """Index of a byte text for strings of up to ``width`` bytes, 34 to 64.

    Places of the text are ordered by the ``width`` bytes that follow them; places that agree
    in these are a context, and are ordered by the byte before them. That byte forms the
    transform. It comes in runs that never cross a context, so a text with many copies has
    few of them. A run keeps its first place in the text; places are kept for no other row.
    The byte 255, which UTF-8 texts never hold, separates strings and is never searched for.
    """

    def __init__(self, text: np.ndarray, width: int = 50) -> None:
        text = np.append(text, np.uint8(255))
        n, self.width = len(text), width
        wide = np.concatenate([text, np.zeros(width + 8, np.uint8)]).astype(np.uint64)
        packed = np.zeros(n + width, np.uint64)
        for j in range(8):
            packed = packed << np.uint64(8) | wide[j : j + n + width]
        order = _ranks(packed)
        for step in (8, 16):
            order = _ranks(order[:-step] * np.int64(n + width + 1) + order[step:])
        # 32 bytes from the start and the 32 that end the string cover all of it.
        rest = width - 32
        context = _ranks(order[:n] * np.int64(n + width + 1) + order[rest : rest + n])
        before = np.concatenate([[255], text[:-1]]).astype(np.int64)
        self.runs, first, size = np.unique(context * 256 + before, return_index=True, return_counts=True)
        owner = self.runs >> 8
        #: For each byte, the runs that hold it, and the rows before each of them that do.
        self.by_byte = np.argsort(self.runs & 255, kind="stable")
        held = (self.runs & 255)[self.by_byte]
        self.key = held * np.int64(len(self.runs) + 1) + self.by_byte
        rows = np.concatenate([[0], np.cumsum(size[self.by_byte])])
        self.start = np.concatenate([[0], np.cumsum(np.bincount(owner, size).astype(np.int64))])
        self.context_of = np.repeat(np.arange(len(self.start)), np.append(np.diff(self.start), 1))
        self.run_start = np.searchsorted(owner, np.arange(len(self.start)))
        #: The first place of each context in the text.
        self.earliest = np.minimum.reduceat(first, self.run_start[:-1])
        # Contexts that agree in all bytes but the last are neighbours.
        some = self.earliest
        same = (order[some[1:]] == order[some[:-1]]) & (order[some[1:] + rest - 1] == order[some[:-1] + rest - 1])
        family = np.cumsum(np.concatenate([[0], ~same]))
        edges = np.searchsorted(family, np.arange(family[-1] + 2))
        self.low, self.high = edges[family], edges[family + 1]
        # The k-th row that holds a byte leads to the k-th row that starts with it.
        starts = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=256))[:-1]])
        self.rows = rows
        self.shift = starts - rows[np.searchsorted(self.key, np.arange(256) * np.int64(len(self.runs) + 1))]

    def extend(self, low: np.ndarray, high: np.ndarray, byte: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Contexts (from, to) that start with ``byte`` and go on like those in [low, high)."""

        def row(context: np.ndarray) -> np.ndarray:
            before = np.searchsorted(self.key, byte * np.int64(len(self.runs) + 1) + self.run_start[context])
            return self.rows[before] + self.shift[byte]

        return self.context_of[row(low)], self.context_of[row(high)]

    def first_places(self, text: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Where the ``width`` bytes from each place of ``text`` first occur in the index, or -1.

        ``ends`` cuts the text into strings, which are all matched at once, from their last
        byte to the first. A match grows by a byte a step and, once full, sheds its last one.
        """
        out = np.full(len(text), -1)
        at, stop = ends - 1, np.concatenate([[0], ends[:-1]])
        low, high, size = np.zeros(len(ends), np.int64), np.full(len(ends), len(self.low)), np.zeros(len(ends), np.int64)
        live = np.flatnonzero(at >= stop)
        while len(live):
            full = live[size[live] == self.width]
            low[full], high[full], size[full] = self.low[low[full]], self.high[low[full]], self.width - 1
            a, b = self.extend(low[live], high[live], text[at[live]].astype(np.int64))
            found = a < b
            hit, miss = live[found], live[~found]
            low[hit], high[hit] = a[found], b[found]
            size[hit] += 1
            done = hit[size[hit] == self.width]
            out[at[done]] = self.earliest[low[done]]
            at[hit] -= 1
            # No match holds what failed here: start anew just before the end of what did match.
            at[miss] += size[miss] - 1
            low[miss], high[miss], size[miss] = 0, len(self.low), 0
            live = live[at[live] >= stop[live]]
        return out
