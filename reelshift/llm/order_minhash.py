"""Document fingerprints whose likeness follows edit distance: order MinHash.

Plain MinHash sees a text as a set of k-mers, so moving or repeating passages goes unnoticed.
Order MinHash (Marcais et al., 2019) numbers the occurrences of each k-mer and, for each of
many hash functions, takes the few numbered k-mers with the least hashes in the order in which
they stand in the text. Two texts agree on a slot of the fingerprint if both choose the same
k-mers in the same order, which texts of a small edit distance do often.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

LENGTH, PICKS, SLOTS = 8, 2, 64
DIGITS = 4  # hexadecimal digits a slot
BLOCK = 1 << 15  # hashes compared at a time, so that they stay in the processor's cache


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit values scrambled one to one (the finalizer of SplitMix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def numbered_kmers(text: str, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the text's k-mers in order, and of the same with their occurrence numbers.

    ``length`` is a power of two. A shorter text is one k-mer; an empty one has none.
    """
    chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    if 0 < len(chars) < length:
        chars = np.concatenate([chars, np.zeros(length - len(chars), np.uint64)])
    # A polynomial over the code points, from windows of half the length at a time.
    kmers, width, factor = chars + np.uint64(1), 1, 0x9E3779B97F4A7C15
    while width < length:
        kmers = kmers[:-width] * np.uint64(factor) + kmers[width:]
        width, factor = 2 * width, factor * factor % (1 << 64)
    kmers, count = mixed(kmers), len(kmers)
    # Equal k-mers come together, in text order, when their places fill the hashes' lowest bits.
    bits = np.uint64(count.bit_length())
    low = (np.uint64(1) << bits) - np.uint64(1)
    ordered = np.sort((kmers & ~low) | np.arange(count, dtype=np.uint64))
    run = ordered >> bits
    repeats = np.flatnonzero(run[1:] == run[:-1]) + 1
    numbered = kmers
    if len(repeats):
        # In a row of neighbouring repeats, the first is the second occurrence of its k-mer.
        breaks = np.concatenate([[True], np.diff(repeats) != 1])
        first = np.maximum.accumulate(np.where(breaks, repeats, 0))
        numbered = kmers.copy()
        places = (ordered[repeats] & low).astype(np.int64)
        numbered[places] = mixed(kmers[places] + (repeats - first + 1).astype(np.uint64))
    return kmers, numbered


def fingerprint(text: str | None, length: int = LENGTH, picks: int = PICKS, slots: int = SLOTS) -> str:
    """The fingerprint of a whole text, ``DIGITS`` hexadecimal digits for each slot."""
    kmers, numbered = numbered_kmers(text or "", length)
    count = len(kmers)
    if not count:
        return "0" * (DIGITS * slots)
    factors = mixed(np.arange(1, slots + 1, dtype=np.uint64)).astype(np.uint32)[:, None] | np.uint32(1)
    numbered = (numbered >> np.uint64(32)).astype(np.uint32)
    picks = min(picks, count)
    rows = min(slots, max(1, BLOCK // count))
    space = np.empty((rows, count), np.uint32)
    chosen = np.empty((slots, picks), np.int64)
    for at in range(0, slots, rows):
        hashes = np.multiply(numbered, factors[at : at + rows], out=space[: min(rows, slots - at)])
        lines = np.arange(len(hashes))
        for pick in range(picks):
            least = hashes.argmin(axis=1)
            chosen[at : at + rows, pick] = least
            hashes[lines, least] = ~np.uint32(0)
    chosen.sort(axis=1)
    tuples = np.zeros(slots, np.uint64)
    for pick in range(picks):
        tuples = mixed(tuples + kmers[chosen[:, pick]])
    return (tuples >> np.uint64(64 - 4 * DIGITS)).astype(f">u{DIGITS // 2}").tobytes().hex()


def fingerprint_columns(docs: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """``docs`` with text columns replaced by their fingerprints.

    ``columns`` maps each text column to the name of its fingerprint, which takes the place of
    any column of that name. Null and empty texts share the fingerprint of zeros. Every other
    column and row stays as it is, repeated ones included. Memory grows with the longest text.
    """
    kept = [c for c in docs.columns if c not in columns and c not in columns.values()]
    texts = docs.select(*kept, *[F.col(c).cast("string").alias(name) for c, name in columns.items()])
    schema = StructType([*texts.schema.fields[: len(kept)], *[StructField(name, StringType()) for name in columns.values()]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [pa.array([fingerprint(t.as_py()) for t in column], pa.string()) for column in batch.columns[len(kept) :]]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], *prints], names=schema.names)

    return texts.mapInArrow(run, schema)


def likeness(a: str | Column, b: str | Column, slots: int = SLOTS) -> Column:
    """The share of slots, 0 to 1, on which two fingerprints agree; null if one is null."""
    a, b = (F.col(c) if isinstance(c, str) else c for c in (a, b))
    slot = lambda column, i: column.substr(i * DIGITS + 1, F.lit(DIGITS))
    same = F.filter(F.sequence(F.lit(0), F.lit(slots - 1)), lambda i: slot(a, i) == slot(b, i))
    return F.when(a.isNotNull() & b.isNotNull(), F.size(same) / slots)
