"""Words and their hashes and ids, found in arrays of bytes, against Python's own splitting.

All texts are made up for the tests.
"""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pyarrow as pa

from tagtrends.llm import text, token_files

TEXTS = [None, b"", b" \t ", b"Ab cd", b"AB", b"cd \x0b\x0cx\x00y", "zÄ   é 日本\U0001f600".encode(), None, b" q\r\nab"]


def test_words_and_hashes():
    for column in (pa.array(TEXTS, pa.binary()), pa.array([b"zz", *TEXTS], pa.binary()).slice(1), pa.array([], pa.binary()), pa.array([None], pa.binary())):
        want = [text.words(t) for t in column.to_pylist()]
        flat, counts = text.flat_words(column)
        assert flat.to_pylist() == [w for ws in want for w in ws] and list(counts) == [len(w) for w in want]
        hashes, counts = text.word_hashes(column)
        known = dict(zip(flat.to_pylist(), hashes, strict=True))
        assert [known[w] for ws in want for w in ws] == list(hashes) and len(set(known.values())) == len(known)
    # A word has one hash, wherever it stands.
    assert text.word_hashes(pa.array([b"abc"]))[0][0] == text.word_hashes(pa.array([b"xx yy", b"z ABC"]))[0][3]


def test_encoder_that_forgets_words():
    encoder = token_files.WordEncoder((Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json").read_text(), keep=8)
    own = [*TEXTS, b"it's <|endoftext|> 12", *(b"made up word%d ab" % i for i in range(30))]
    for at in [*range(0, len(own), 3), 0, 9]:
        part = own[at : at + 3]
        ids, stops = token_files.encoded(pa.array(part, pa.binary()), encoder, 2)
        want = [[*encoder.tokenizer.encode((t or b"").decode(), add_special_tokens=False).ids, 2] for t in part]
        assert [list(i) for i in np.split(ids, stops[:-1])] == want
    assert len(encoder.hashes) < 30
