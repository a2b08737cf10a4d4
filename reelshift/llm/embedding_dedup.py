"""Near-duplicate embeddings by iterative quantisation and multi-index Hamming tables.

Iterative quantisation (Gong and Lazebnik 2011) turns vectors so that the signs of their
coordinates lose as little as possible, which gives balanced binary codes. Codes are cut
into short stretches, one table each: vectors that share a stretch are compared by the
cosine of the original vectors. There are as many tables as it takes for a pair right at the
threshold to share one with near certainty.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelshift.llm.common import linked_groups, map_batches, read_table, saved

KEY = ["label", "table", "code", "row", "column"]


def learn_rotation(vectors: np.ndarray, seed: int, rounds: int = 30) -> np.ndarray:
    """An orthogonal matrix that brings unit vectors close to the corners of a cube.

    Vectors are not centred: the signs of two close vectors then agree wherever they lie.
    """
    turn, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((vectors.shape[1],) * 2))
    for _ in range(rounds if len(vectors) else 0):
        left, _, right = np.linalg.svd(vectors.T @ np.where(vectors @ turn >= 0, 1.0, -1.0))
        turn = left @ right
    return turn


def table_plan(rows: int, threshold: float, missed: float) -> tuple[int, int]:
    """(bits per table, tables) for groups of ``rows`` vectors: short tables for few rows, more and longer ones for many."""
    bits = max(8, math.ceil(math.log2(max(rows, 1) / 32)))
    shared = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, math.ceil(math.log(missed) / math.log(1 - shared))


def compare(ids: np.ndarray, weights: np.ndarray, units: np.ndarray, codes: np.ndarray, sides: np.ndarray, table: int, threshold: float):
    """Links within one tile, as (id, id of its smallest linked member here, links) for each vector with any.

    A pair is counted in the first table it shares only. ``sides`` marks the two halves of an
    off-diagonal tile, between which alone pairs count; it is 0 throughout on the diagonal.
    """
    first, second = (np.flatnonzero(sides == 0), np.flatnonzero(sides == 1)) if sides.any() else (np.arange(len(ids)),) * 2
    a, b = np.nonzero(units[first] @ units[second].T >= threshold)
    a, b = first[a], second[b]
    if not sides.any():
        a, b = a[a < b], b[a < b]
    new = ~(codes[a, :table] == codes[b, :table]).any(1)
    a, b = a[new], b[new]
    links = np.bincount(a, weights[b], len(ids)) + np.bincount(b, weights[a], len(ids))
    root = ids.copy()
    while len(a):
        before = root.copy()
        np.minimum.at(root, a, before[b])
        np.minimum.at(root, b, before[a])
        if (before == root).all():
            break
    hit = links > 0
    return ids[hit], root[hit], links[hit].astype(np.int64)


def link_embeddings(vectors: DataFrame, threshold: float = 0.98, sample: int = 4000, missed: float = 0.001, tile: int = 1024) -> DataFrame:
    """(vec_id, n_links, component_id, kept): links between vectors of one label with cosine >= ``threshold``.

    Links are verified in double precision, so none lies below the threshold; a pair at it is
    missed with probability ``missed``. Equal vectors meet once, with their number, so a
    vector that fills a third of the table adds one row to the search. A bucket of more than
    ``tile`` vectors is compared in tiles by as many tasks as it needs. The rotations are
    fitted on at most ``sample`` vectors. Vectors that are null, zero, of another length than
    the first in the sample, or hold null or non-finite components, and those without a
    label, link with nothing.
    """
    number = F.transform("embedding", lambda x: x.cast("double"))
    usable = F.col("label").isNotNull() & F.col("embedding").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    vectors = vectors.select("vec_id", "label", number.alias("embedding"), F.coalesce(usable, F.lit(False)).alias("usable"))
    distinct = saved(vectors.filter("usable").groupBy("label", "embedding").agg(F.min("vec_id").alias("first"), F.count("*").alias("weight")), "embeddings-distinct")
    drawn = [np.array(r.embedding) for r in distinct.orderBy(F.xxhash64("embedding"), "first").select("embedding").limit(sample).collect()]
    everyone = vectors.select("vec_id", "label", "embedding", "usable")
    if not drawn:
        return everyone.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    size = len(drawn[0])
    units = np.array([v / np.linalg.norm(v) for v in drawn if len(v) == size])
    largest = distinct.groupBy("label").count().agg(F.max("count")).first()[0]
    bits, tables = table_plan(largest, threshold, missed)
    turns = np.hstack([learn_rotation(units, seed) for seed in range(-(-bits * tables // size))])[:, : bits * tables]

    def encode(batches: Iterator[dict]) -> Iterator[dict]:
        place = 1 << np.arange(bits, dtype=np.int64)
        for batch in batches:
            rows = [i for i, v in enumerate(batch["embedding"]) if len(v) == size]
            data = np.array([batch["embedding"][i] for i in rows]).reshape(-1, size)
            unit = data / np.linalg.norm(data, axis=1, keepdims=True)
            codes = ((unit @ turns >= 0).reshape(-1, tables, bits) * place).sum(2)
            yield {
                "first": [batch["first"][i] for i in rows], "weight": [batch["weight"][i] for i in rows],
                "label": [batch["label"][i] for i in rows], "unit": [u.tobytes() for u in unit], "codes": codes.tolist(),
            }

    kind = distinct.schema["label"].dataType.simpleString()
    encoded = map_batches(distinct.select("first", "weight", "label", "embedding"), encode, f"first long, weight long, label {kind}, unit binary, codes array<long>")
    encoded = saved(encoded, "embeddings-codes")
    placed = encoded.select("first", "label", F.posexplode("codes").alias("table", "code"))
    parts = placed.groupBy("label", "table", "code").agg(F.count("*").alias("n")).filter("n > 1")
    parts = parts.withColumn("parts", F.ceil(F.col("n") / tile).cast("int")).drop("n")
    dealt = encoded.select("*", F.posexplode("codes").alias("table", "code")).join(parts, ["label", "table", "code"])
    # Row r of the tiles holds part r on side 0, column c holds part c on side 1; only tiles with r <= c exist.
    own = F.pmod(F.xxhash64("first"), F.col("parts")).cast("int")
    tiles = dealt.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    tiles = tiles.select(
        "label", "table", "code", F.least("own", "other").alias("row"), F.greatest("own", "other").alias("column"),
        (F.col("own") > F.col("other")).cast("int").alias("side"), "first", "weight", "unit", "codes",
    )

    def link(batches: Iterator[dict]) -> Iterator[dict]:
        held: dict[str, list] | None = None

        def close(group: dict[str, list]) -> dict[str, list]:
            found = compare(
                np.array(group["first"]), np.array(group["weight"]), np.frombuffer(b"".join(group["unit"])).reshape(-1, size),
                np.array(group["codes"]), np.array(group["side"]), group["table"][0], threshold,
            )
            return dict(zip(("a", "b", "n"), (x.tolist() for x in found)))

        for batch in batches:
            keys = list(zip(*[batch[k] for k in KEY]))
            out: dict[str, list] = {"a": [], "b": [], "n": []}
            cuts = [0, *[i for i in range(1, len(keys)) if keys[i] != keys[i - 1]], len(keys)]
            for start, end in zip(cuts, cuts[1:]):
                group = {k: v[start:end] for k, v in batch.items()}
                if held and start < end and tuple(held[k][0] for k in KEY) == keys[start]:
                    held = {k: held[k] + group[k] for k in held}
                    continue
                if held:
                    for k, v in close(held).items():
                        out[k] += v
                held = group if start < end else held
            yield out
        if held:
            yield close(held)

    found = saved(map_batches(tiles.repartition(*KEY).sortWithinPartitions(*KEY), link, "a long, b long, n long"), "embeddings-links")
    counts = found.groupBy("a").agg(F.sum("n").alias("n"))
    roots = linked_groups(encoded.select(F.col("first").alias("node")), found.select("a", "b"), purpose="embeddings-groups")
    groups = distinct.join(roots, distinct["first"] == roots["node"], "left").join(counts, distinct["first"] == counts["a"], "left")
    groups = groups.select("label", "embedding", (F.coalesce("n", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("root", "first").alias("component_id"))
    linked = vectors.filter("usable").join(groups, ["label", "embedding"])
    alone = vectors.filter("NOT usable").withColumns({"n_links": F.lit(0).cast("long"), "component_id": F.col("vec_id")})
    columns = ["vec_id", "n_links", "component_id"]
    return linked.select(*columns).union(alone.select(*columns)).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def embedding_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate links and groups of all embeddings."""
    return link_embeddings(read_table(spark, folder, "embeddings"))
