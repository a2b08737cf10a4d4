"""Near-duplicate documents by SimHash fingerprints within a Hamming distance.

Cut into few enough segments, two fingerprints within the distance agree on one segment up
to a single bit: with 3 segments, 4 or 5 differing bits leave a segment with at most one.
Each fingerprint is therefore indexed under every segment as it is and with one bit left out
(67 keys in all); such a pair shares the key that leaves out its differing bit. An equality
join finds the candidates and the full distance verifies them.

These keys hold about 20 bits, so chance candidates grow with the square of the fingerprints.
Where there are many, each key also takes a part of the remaining bits: with at most 4 bits
differing there, one of 5 parts is equal. That makes four times as many keys of about 30 bits,
a thousandth of the chance candidates, and the same links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelshift.llm.common import TEXT_BYTES, linked_groups, map_batches, read_table, saved

BITS = 64
MANY = 8_000_000  # fingerprints from which longer keys cost less than the candidates they save


def simhash(text: str | None, shingle: int) -> int:
    """The signed 64-bit fingerprint of a text's word shingles.

    A bit is set if it is set in over half of the XXH64 hashes (seed 42). Only A-Z is
    lower-cased; fewer words than a shingle holds count as one shingle; no words give 0.
    """
    from xxhash import xxh64_digest

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        return int.from_bytes(xxh64_digest(joined, 42), "big", signed=True)
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts, ends = [0, *(gaps + 1).tolist()], [*gaps.tolist(), len(joined)]
    set_bits = np.zeros(BITS, np.int64)
    ends = ends[shingle - 1 :]
    for at in range(0, len(ends), 65_536):
        block = b"".join([xxh64_digest(joined[a:b], 42) for a, b in zip(starts[at : at + 65_536], ends[at : at + 65_536])])
        set_bits += np.unpackbits(np.frombuffer(block, np.uint8)).reshape(-1, BITS).sum(0, dtype=np.uint32)
    return int.from_bytes(np.packbits(set_bits * 2 > len(ends)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """(doc_id, text_hash, simhash) of every whole text."""

    def run(batches: Iterator[dict]) -> Iterator[dict]:
        for batch in batches:
            yield {"doc_id": batch["doc_id"], "text_hash": batch["text_hash"], "simhash": [simhash(t, shingle) for t in batch["text"]]}

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), F.col("text").cast("string").alias("text"))
    return map_batches(texts, run, "doc_id long, text_hash long, simhash long", TEXT_BYTES)


def cut(bits: list[int], parts: int) -> list[list[int]]:
    """``bits`` in ``parts`` runs of nearly equal length."""
    edges = [round(i * len(bits) / parts) for i in range(parts + 1)]
    return [bits[low:high] for low, high in zip(edges, edges[1:])]


def mask(bits: list[int]) -> int:
    """The signed 64-bit number with these bits set."""
    value = sum(1 << bit for bit in bits)
    return value - (value >> 63 << 64)


def close_pairs(prints: DataFrame, distance: int = 4, long_keys: bool | None = None) -> DataFrame:
    """Pairs (a, b), a < b, of different fingerprints that differ in at most ``distance`` bits.

    ``prints`` has one column, simhash, without repeats. ``long_keys`` (by default, where there
    are many fingerprints) changes the cost, never the pairs.
    """
    if long_keys is None:
        long_keys = prints.count() > MANY
    different = F.col("a.simhash").bitwiseXOR(F.col("b.simhash"))
    differing = lambda bits: F.bit_count(different.bitwiseAND(F.lit(mask(bits))))
    # A kind is a segment with 0 or 1 differing bits and an equal part of the rest. A pair may share
    # keys of several kinds; it counts at the first kind that it fits, where it shares just one key.
    keys, fits = [], []
    for segment in cut(list(range(BITS)), distance // 2 + 1):  # distance // segments <= 1
        rest = [bit for bit in range(BITS) if bit not in segment]
        for n, left_out in enumerate(([None], segment)):
            for part in cut(rest, max(1, distance + 1 - n)) if long_keys else [[]]:
                kind = len(fits)
                fits.append(F.when((differing(segment) == n) & (differing(part) == 0), F.lit(kind)))
                for at, bit in enumerate(left_out):
                    kept = F.lit(mask([b for b in segment if b != bit] + part))
                    keys.append(F.struct(F.lit(kind * BITS + at).cast("short").alias("key"), kept.alias("mask")))
    index = prints.select("simhash", F.explode(F.array(*keys)).alias("k"))
    index = index.select("simhash", "k.key", F.col("simhash").bitwiseAND(F.col("k.mask")).alias("kept"))
    # The keys are many times the table that Spark estimates them by; unless told to sort them, it may gather all in the driver.
    a, b = index.alias("a").hint("merge"), index.alias("b")
    near = (F.bit_count(different) <= distance) & (F.floor(F.col("a.key") / BITS) == F.coalesce(*fits))
    joined = a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.kept") == F.col("b.kept")) & (F.col("a.simhash") < F.col("b.simhash")) & near)
    return joined.select(F.col("a.simhash").alias("a"), F.col("b.simhash").alias("b"))


def group_near_copies(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """(doc_id, text_hash, simhash, group, component_id): documents linked, directly or through others, within ``distance`` bits.

    ``component_id`` is the group's smallest doc_id (null only if all of the group's ids are) and
    ``group`` one of its fingerprints, which tells groups apart even where ids repeat.
    Documents with equal fingerprints meet once, as one fingerprint named by its smallest id, so
    a group of exact copies of any size adds one row to the search, and the smallest name in a
    group holds its component_id. Texts that are null or have no words share fingerprint 0 and
    form one group. Repeated rows stay repeated.
    """
    prints = saved(fingerprints(docs, shingle), "simhash")
    # Documents without an id come last; the fingerprint tells apart those that share one.
    name = F.struct(F.col("first").isNull().alias("unnamed"), "first", "simhash").alias("node")
    nodes = saved(prints.groupBy("simhash").agg(F.min("doc_id").alias("first")).select("simhash", name), "simhash-distinct")
    pairs = saved(close_pairs(nodes.select("simhash"), distance), "simhash-pairs")
    for end in ("a", "b"):
        pairs = pairs.join(nodes.select(F.col("simhash").alias(end), F.col("node").alias(f"node_{end}")), end)
    links = pairs.select(F.col("node_a").alias("a"), F.col("node_b").alias("b"))
    groups = linked_groups(nodes.select("node"), links, purpose="simhash-groups")
    named = groups.select("node.simhash", F.col("root.simhash").alias("group"), F.col("root.first").alias("component_id"))
    return prints.join(named, "simhash").select("doc_id", "text_hash", "simhash", "group", "component_id")


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The near-copy group of every document: 4-word shingles, at most 4 differing bits."""
    found = group_near_copies(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each near-copy group: the one with the smallest doc_id, of several the first by text hash.

    Rows are told apart by doc_id and text, so an id that comes with different texts loses none
    of them, and a row that is repeated exactly is kept once. Rows without a doc_id come last.
    """
    groups = saved(group_near_copies(docs), "near-copies")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    first = groups.groupBy("group").agg(F.min(order).alias("first")).select("first.doc_id", "first.text_hash")
    rows = groups.groupBy("doc_id", "text_hash").agg(F.count("*").alias("n"))

    def matched(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
        return left.join(right, left.doc_id.eqNullSafe(right.doc_id) & (left.text_hash == right.text_hash), how)

    # Few rows go, so their keys travel to the texts and not the texts to them.
    hashed = docs.withColumnsRenamed({c: f"__{c}" for c in docs.columns}).select(
        "*", F.col("__doc_id").cast("long").alias("doc_id"), F.xxhash64("__text").alias("text_hash")
    )
    kept = matched(hashed, saved(matched(rows, first, "left_anti"), "near-copies-dropped"), "left_anti")
    repeated = saved(matched(rows.filter("n > 1"), first, "left_semi"), "near-copies-repeated")
    if not repeated.isEmpty():
        once = matched(kept, repeated, "left_semi").dropDuplicates(["doc_id", "text_hash"])
        kept = matched(kept, repeated, "left_anti").unionByName(once)
    return kept.select(*[F.col(f"__{c}").alias(c) for c in docs.columns])
