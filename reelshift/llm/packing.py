"""Pack documents into fixed-length training sequences by best-fit decreasing."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelshift.llm.common import TEXT_BYTES, map_batches, read_table
from reelshift.llm.tokens import encoder, tokenizer_file

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
PACKED = PIECES + ", sequence_id long, offset long"


class OpenWindows:
    """Windows with room left, found by the tightest fit.

    A segment tree over the remaining capacities 0 to ``size`` counts the open windows
    below each node. The tightest window that holds a piece is the first non-empty leaf
    at or after the piece's length, found in one climb and one descent.
    """

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.at: list[list[int]] = [[] for _ in range(self.leaves)]

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += by
            node >>= 1

    def put(self, window: int, room: int) -> None:
        self.at[room].append(window)
        self._change(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return the (window, room) with the least room of at least ``length``."""
        count, node = self.count, length + self.leaves
        while not count[node]:
            while node & 1:  # the last child: what follows hangs from an ancestor
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node *= 2
            if not count[node]:
                node += 1
        room = node - self.leaves
        self._change(room, -1)
        return self.at[room].pop(), room


def cut_documents(docs: DataFrame, window: int, tokenizer: str, end_id: int = 0) -> DataFrame:
    """Tokenise whole documents and cut each into full windows and one remainder.

    Each document's ids end with ``end_id``. A null or empty text is that one id. Returns
    per piece its place in the document and the CRC-32 of its little-endian 32-bit ids.
    """
    end = np.array([end_id], np.uint32)

    def cut(batches: Iterator[dict]) -> Iterator[dict]:
        encode = encoder(tokenizer).ids
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.concatenate([encode(text), end]).astype("<u4", copy=False)
                for start in range(0, len(ids), window):
                    piece = ids[start : start + window]
                    rows.append((doc_id, start, len(piece), zlib.crc32(piece.tobytes()), len(ids)))
            names = [c.split()[0] for c in PIECES.split(", ")]
            yield dict(zip(names, map(list, zip(*rows)))) if rows else {c: [] for c in names}

    return map_batches(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")), cut, PIECES, TEXT_BYTES)


def pack_sequences(docs: DataFrame, window: int = 1024, tokenizer: str | None = None, end_id: int = 0) -> DataFrame:
    """Pack all documents into sequences of at most ``window`` tokens.

    Texts never leave the task that reads them: only piece lengths are shuffled. Pieces are
    dealt evenly by a hash, sorted by falling length (Spark's sort, which spills), and each
    task places its pieces one by one into the tightest open window. Sequence ids are unique
    over all tasks; offsets within a sequence run from 0 without gaps. Repeated rows are
    packed as documents of their own; an empty table gives an empty result; extra columns
    are ignored.
    """
    pieces = cut_documents(docs, window, tokenizer_file(tokenizer), end_id)
    dealt = pieces.repartition(F.xxhash64("doc_id", "start", "ids_crc32")).sortWithinPartitions(
        F.desc("length"), "doc_id", "start"
    )

    def place(batches: Iterator[dict]) -> Iterator[dict]:
        windows = OpenWindows(window)
        following = (TaskContext.get().partitionId() if TaskContext.get() else 0) << 36
        for batch in batches:
            sequence, offset = [], []
            for length in batch["length"]:
                found = windows.take(length)
                if found is None:
                    found = following, window
                    following += 1
                name, room = found
                sequence.append(name)
                offset.append(window - room)
                if room > length:
                    windows.put(name, room - length)
            yield batch | {"sequence_id": sequence, "offset": offset}

    return map_batches(dealt, place, PACKED)


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of sequences of at most 1024 tokens."""
    return pack_sequences(read_table(spark, folder, "documents"))
