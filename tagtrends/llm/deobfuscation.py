"""Restoring disguised words: a noisy channel decoded under a character language model."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtrends.llm.text import flat_words, slices

#: Letters that a character may stand for.
STANDS_FOR = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "*": "aeiou",
}
#: Characters put between letters to break a word up.
BREAKS = " .-_*,'/"
#: Costs, as negative log probabilities: a stand-in, a repeated letter, a break, anything else dropped.
STAND_IN, AGAIN, BREAK, DROP = 2.0, 1.0, 1.0, 6.0
START = "\n\n\n"
OPENING = "\"'([{<#%&=~`^.,:;?-_/"
EDGES = ".,;:!?\"'()[]{}<>|#%&*+-_=/\\~`^"
#: A letter three times in a row, anything but letters before a letter, or one stand-in after
#: the last letter, as in "idio7"; one word a line.
DISGUISED = re.compile(r"(\w)\1\1|(?:[^\w\n]|[\d_])[^\W\d_]|[^\W\d_][01345789€]$", re.MULTILINE)


class CharacterModel:
    """Probability of a character after the three before it, from counts of runs of four.

    ``grams`` are runs of four characters packed into 64 bits, sorted. Estimates of shorter
    contexts fill in for what longer ones have not seen.
    """

    def __init__(self, grams: np.ndarray, counts: np.ndarray) -> None:
        self.levels = []
        for width in (4, 3, 2, 1):
            tails, back = np.unique(grams & np.uint64((1 << 16 * width) - 1), return_inverse=True)
            sums = np.bincount(back, counts, len(tails))
            heads, back = np.unique(tails >> np.uint64(16), return_inverse=True)
            self.levels.append((width, tails, sums, heads, np.bincount(back, sums, len(heads))))
        self.log = lru_cache(1 << 16)(self._log)

    def __reduce__(self):
        _, grams, counts, _, _ = self.levels[0]
        return CharacterModel, (grams, counts)

    def _log(self, before: str, char: str) -> float:
        code = 0
        for c in (before + char)[-4:]:
            code = code << 16 | min(ord(c), 0xFFFF)
        probability = 1e-4
        for width, tails, sums, heads, totals in reversed(self.levels):
            own = np.uint64(code & ((1 << 16 * width) - 1))
            at, over = np.searchsorted(tails, own), np.searchsorted(heads, own >> np.uint64(16))
            n = sums[at] if at < len(tails) and tails[at] == own else 0.0
            total = totals[over] if over < len(heads) and heads[over] == own >> np.uint64(16) else 0.0
            probability = (n + 5 * probability) / (total + 5)
        return float(np.log(probability))

    def restore(self, seen: str) -> str:
        """The likeliest words behind ``seen``, by Viterbi search over what each character may be."""
        paths = {START: (0.0, "")}
        for at, char in enumerate(seen):
            options = [(char, 0.0)] if char.isalpha() else [(c, STAND_IN) for c in STANDS_FOR.get(char, "")]
            options += [("", AGAIN)] * (at > 0 and char == seen[at - 1])
            if char in BREAKS:
                options += [("", BREAK), (" ", BREAK)]
            elif not char.isalpha():
                options.append(("", DROP))
            after: dict[str, tuple[float, str]] = {}
            for before, (score, text) in paths.items():
                for out, cost in options:
                    new, state = score - cost, before
                    if out == " ":
                        new, state = new + self.log(before, "\n"), START
                    elif out:
                        new, state = new + self.log(before, out), before[1:] + out
                    if state not in after or new > after[state][0]:
                        after[state] = (new, text + out)
            # States that are hopelessly behind cannot catch up.
            most = max(score for score, _ in after.values())
            paths = {s: v for s, v in after.items() if v[0] > most - 15}
        return max((score + self.log(state, "\n"), text) for state, (score, text) in paths.items())[1]


def character_model(docs: DataFrame, most: int = 1 << 18) -> CharacterModel:
    """Learn the model from the plain words of all texts of ``docs(text)``.

    Every distinct word of about 1 MB of text counts once, so that no single text or line
    rules. The ``most`` most frequent runs are kept, which bounds the model's size.
    """

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            distinct = (w.decode().lower().strip(EDGES) for w in flat_words(part.column("text"))[0].dictionary.to_pylist())
            joined = START + START.join(w for w in distinct if w.isalpha()) + START
            codes = np.minimum(np.frombuffer(joined.encode("utf-32-le"), np.uint32), 0xFFFF).astype(np.uint64)
            runs = np.zeros(len(codes) - 3, np.uint64)
            for j in range(4):
                runs = runs << np.uint64(16) | codes[j : len(codes) - 3 + j]
            # A run is of use if something ends in it: a letter, or a word right before its end.
            runs = runs[(codes[3:] != 10) | (codes[2:-1] != 10)]
            keys, counts = np.unique(runs, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["gram", "n"])

    texts = docs.select(F.col("text").cast("binary").alias("text"))
    counted = texts.mapInArrow(grams, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    top = counted.orderBy(F.desc("n"), "gram").limit(most).toPandas()
    return CharacterModel(top["gram"].to_numpy(np.int64).view(np.uint64), top["n"].to_numpy(np.float64))


def restored_words(distinct: list[str], model: CharacterModel) -> list[str]:
    """Each word without punctuation at its ends, decoded if it looks disguised."""
    # An opening stand-in belongs to the word, as in "$cum"; decorations behind it do not.
    cores = [w if w.isalpha() else w.rstrip(EDGES + "$@").lstrip(OPENING) for w in distinct]
    joined = "\n".join(cores)
    ends = np.cumsum(np.fromiter(map(len, cores), np.int64, len(cores)) + 1)
    found = np.fromiter((m.start() for m in DISGUISED.finditer(joined)), np.int64)
    for i in np.unique(np.searchsorted(ends, found, "right")):
        cores[i] = model.restore(cores[i])
    return cores
