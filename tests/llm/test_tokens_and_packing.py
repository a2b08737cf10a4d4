"""Token counts against the tokenizer's library, and packing as an exact round trip."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from reelshift.llm.packing import OpenWindows, pack_sequences
from reelshift.llm.tokens import tokenizer_file

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")

TEXTS = ["", "a", "the cat's ears, they'll re-grow  soon\n\n\n then stop", "ünï cödé 漢字漢字 😀 x" * 3, "x" * 300, "a <|endoftext|>  <|endoftext|> b"]


@lru_cache(maxsize=1)
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file())


def library(text: str) -> list[int]:
    return tokenizer().encode(text, add_special_tokens=False).ids


def test_windows_are_the_tightest_that_fit():
    windows = OpenWindows(16)
    for name, room in enumerate([3, 9, 5, 5]):
        windows.put(name, room)
    assert windows.take(4)[1] == 5 and windows.take(4)[1] == 5 and windows.take(4) == (1, 9)
    assert windows.take(4) is None and windows.take(1) == (0, 3) and windows.take(16) is None


def test_packing_keeps_every_token_once(spark):
    texts = [*TEXTS, None, "long words here " * 1500, *(f"doc {i} " * (i % 90) for i in range(400)), "again", "again"]
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    rows = pack_sequences(df, window=64).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc_id, text in enumerate(texts):
        ids, at = np.array([*library(text or ""), 0], "<u4"), 0
        for r in sorted(pieces[doc_id], key=lambda r: r.start):
            part = ids[r.start : r.start + r.length]
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(part.tobytes()))
            at += len(part)
        assert at == len(ids)
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64
    assert sum(r.length for r in rows) > 0.95 * 64 * len(sequences)
    assert pack_sequences(df.limit(0)).count() == 0
