"""Order MinHash against a plain version, and its feeling for order and repeats."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from reelshift.llm.order_minhash import DIGITS, SLOTS, fingerprint, fingerprint_columns, likeness, mixed, numbered_kmers

WORDS = [f"w{i}x{i * i % 97}" for i in range(400)]


def alike(a: str, b: str) -> float:
    a, b = fingerprint(a), fingerprint(b)
    return sum(a[i : i + DIGITS] == b[i : i + DIGITS] for i in range(0, len(a), DIGITS)) / SLOTS


def test_kmers_are_told_apart_by_occurrence():
    text = "abcdefghij" * 3 + "é😀" + "abcdefghij"
    kmers, numbered = numbered_kmers(text, 8)
    plain = [text[i : i + 8] for i in range(len(text) - 7)]
    seen, expected = Counter(), []
    for kmer in plain:
        expected.append((kmer, seen[kmer]))
        seen[kmer] += 1
    assert len(set(zip(plain, kmers.tolist()))) == len(set(plain)) == len(set(kmers.tolist()))
    assert len(set(zip(expected, numbered.tolist()))) == len(expected) == len(set(numbered.tolist()))


def test_slots_hold_the_least_numbered_kmers_in_text_order():
    text = " ".join(random.Random(1).choices(WORDS, k=300)) * 2
    kmers, numbered = numbered_kmers(text, 8)
    found = fingerprint(text)
    factors = [int(f) & 0xFFFFFFFF | 1 for f in mixed(np.arange(1, SLOTS + 1, dtype=np.uint64))]
    for slot in (0, 1, 40, SLOTS - 1):
        hashes = [(int(n) >> 32) * factors[slot] % (1 << 32) for n in numbered]
        value = np.zeros(1, np.uint64)
        for place in sorted(sorted(range(len(hashes)), key=lambda i: (hashes[i], i))[:2]):
            value = mixed(value + kmers[place])
        assert found[slot * DIGITS : (slot + 1) * DIGITS] == f"{int(value[0]) >> (64 - 4 * DIGITS):0{DIGITS}x}"


def test_likeness_falls_with_edits_moves_and_repeats():
    draw = random.Random(2)
    words = draw.choices(WORDS, k=600)
    text = " ".join(words)
    few, many = words.copy(), words.copy()
    for changed, edits in ((few, 6), (many, 90)):
        for at in draw.sample(range(600), edits):
            changed[at] = "other"
    moved = " ".join(words[300:] + words[:300])
    assert alike(text, text) == 1
    assert alike(text, " ".join(few)) > 0.75 > alike(text, " ".join(many)) > 0.1
    assert alike(text, moved) < 0.8  # the same k-mers but for two, in another order
    assert alike(text, text + " " + text) < 0.8  # the same k-mers, twice
    assert alike(text, " ".join(draw.choices([w[::-1] for w in WORDS], k=600))) < 0.1


def test_odd_texts_keep_their_rows_and_columns(spark):
    long = "word " * 400_000
    rows = [(1, None, 5), (2, "", 5), (3, "ab", 5), (3, "ab", 5), (None, long, 5), (4, " \n", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, print int")
    found = fingerprint_columns(docs, {"text": "print"})
    assert found.columns == ["doc_id", "print"]
    got = Counter(map(tuple, found.collect()))
    assert got == Counter((i, fingerprint(t)) for i, t, _ in rows)
    assert fingerprint(None) == fingerprint("") != fingerprint("ab")
    same = found.select(likeness("print", "print").alias("own"), likeness("print", found.doc_id.cast("string")).alias("other"))
    assert {r.own for r in same.collect()} == {1.0}
    assert fingerprint_columns(docs.limit(0), {"text": "print"}).count() == 0
