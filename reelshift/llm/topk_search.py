"""Exact top-k inner-product search over a bit-sliced index.

Each block of rows stores every attribute as bitmaps, one per binary digit, with one bit per
row. A query adds the attributes' slices, shifted by the digits of its own values, in
carry-save form: a few AND and XOR operations score all rows of a block at once. The best
rows are then chosen from the most significant slice downward, and rows tied at the boundary
are taken in the order of their ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelshift.llm.common import map_batches, read_table, saved
from reelshift.session import fresh_folder


def signed_digits(value: int) -> list[tuple[int, int]]:
    """(sign, shift) pairs whose sum of sign * 2**shift is ``value``, with the fewest terms."""
    out, shift = [], 0
    while value:
        if value & 1:
            sign = 2 - (value & 3)
            out.append((sign, shift))
            value -= sign
        value >>= 1
        shift += 1
    return out


class BitSlicedIndex:
    """Integer vectors of one block, sorted by id, as one bitmap per attribute and digit."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order].astype(np.int64)
        self.low = int(self.vectors.min())
        self.width = max(1, int(self.vectors.max() - self.low).bit_length())
        rest = (self.vectors - self.low).T
        packed = [np.packbits((rest >> b) & 1, axis=1, bitorder="little") for b in range(self.width)]
        pad = -packed[0].shape[1] % 8
        self.slices = np.pad(np.stack(packed, 1), ((0, 0), (0, 0), (0, pad))).view(np.uint64)  # attribute, digit, rows
        valid = np.packbits(np.ones(len(ids), np.uint8), bitorder="little")
        self.rows = np.pad(valid, (0, pad)).view(np.uint64)

    def scores(self, query: np.ndarray) -> np.ndarray:
        """Bitmaps of every row's score plus a constant, least significant first."""
        depth = self.width + int(np.abs(query).sum() * 2).bit_length() + 2
        total = np.zeros((depth, len(self.rows)), np.uint64)
        carry = np.zeros_like(total)
        for attribute, value in enumerate(query.tolist()):
            for sign, shift in signed_digits(value):
                # Subtracting a value is adding its complement, up to a constant.
                part = self.slices[attribute] if sign > 0 else ~self.slices[attribute]
                end = shift + self.width
                half = total ^ carry
                both = total & carry
                both[shift:end] |= half[shift:end] & part
                half[shift:end] ^= part
                total = half
                carry[1:] = both[:-1]
                carry[0] = 0
        while carry.any():
            total, both = total ^ carry, total & carry
            carry[1:] = both[:-1]
            carry[0] = 0
        return total

    def top(self, query: np.ndarray, k: int, leave_out: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The ids and exact scores of the k rows with the highest scores, ties to smaller ids."""
        sure, maybe = np.zeros_like(self.rows), self.rows.copy()
        if leave_out is not None:
            at = slice(*np.searchsorted(self.ids, [leave_out, leave_out + 1]))
            out = np.zeros(len(self.rows) * 64, np.uint8)
            out[at] = 1
            maybe &= ~np.packbits(out, bitorder="little").view(np.uint64)
        n_sure = 0
        for digit in self.scores(query)[::-1]:
            ones = maybe & digit
            n = int(np.bitwise_count(ones).sum())
            if n_sure + n > k:
                maybe = ones
            else:
                sure |= ones
                maybe &= ~digit
                n_sure += n
        rows = lambda bits: np.flatnonzero(np.unpackbits(bits.view(np.uint8), bitorder="little"))
        found = np.concatenate([rows(sure), rows(maybe)[: k - n_sure]])
        scores = self.vectors[found] @ query
        order = np.lexsort((self.ids[found], -scores))
        return self.ids[found][order], scores[order]


def quantised(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """(vec_id, v): floor(scale * x) of each component; vectors with a null or non-finite one are left out."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.filter(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & finite & F.col("vec_id").isNotNull())
    return usable.select(F.col("vec_id").cast("long").alias("vec_id"), F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("v"))


def search_top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, batch: int = 4096, block: int = 32_768) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k best rows by exact integer inner product.

    Both inputs have (vec_id, v) with vectors of one length. Queries travel to the rows in
    batches of about ``batch``, one after the other: a batch's finds are written and its
    broadcast is given up before the next one is read, so what is held never grows with the
    data. Every row is scored where it lies, and only k rows per query and block are shuffled.
    A query's own id is left out. Rows that repeat an id are found as rows of their own; queries
    that repeat one share its k places. Without rows or queries the result is empty, and
    further columns are ignored.
    """
    numbered = saved(queries.select("vec_id", "v"), "top-k-queries").withColumn("n", F.monotonically_increasing_id())
    numbered = saved(numbered, "top-k-queries")
    count = numbered.count()
    parts = -(-count // batch) or 1
    path = fresh_folder(vectors.sparkSession, "top-k-found")
    columns = "query_id long, vec_id long, score long"
    for part in range(parts):
        # Consecutive numbers within each partition, dealt in turn: no batch exceeds its size by more than the partitions.
        asked = numbered.filter(F.col("n") % parts == part).orderBy("vec_id").select("vec_id", "v").collect()
        sent = vectors.sparkSession.sparkContext.broadcast([(r.vec_id, np.array(r.v, np.int64)) for r in asked])

        def score(batches: Iterator[dict], sent=sent) -> Iterator[dict]:
            def blocks() -> Iterator[BitSlicedIndex]:
                ids, rows = [], []
                for got in batches:
                    ids += got["vec_id"]
                    rows += got["v"]
                    while len(ids) >= block:
                        yield BitSlicedIndex(np.array(ids[:block]), np.array(rows[:block]))
                        ids, rows = ids[block:], rows[block:]
                if ids:
                    yield BitSlicedIndex(np.array(ids), np.array(rows))

            for index in blocks():
                out: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
                for query_id, query in sent.value:
                    ids, scores = index.top(query, k, leave_out=query_id)
                    out["query_id"] += [query_id] * len(ids)
                    out["vec_id"] += ids.tolist()
                    out["score"] += scores.tolist()
                yield out

        map_batches(vectors.select("vec_id", "v"), score, columns).write.mode("append").parquet(path)
        sent.destroy()
    best = vectors.sparkSession.read.schema(columns).parquet(path)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    vectors = quantised(read_table(spark, folder, "embeddings"))
    return search_top_k(vectors, vectors.filter("vec_id % 100 = 0"))
