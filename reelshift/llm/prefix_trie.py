"""The prefix trie of conversations, with totals over every subtree.

Conversations that begin with the same turns share a node for each turn they share. How much a
shared beginning saves, say in a cache of encoded prefixes, is a total over a subtree, and
these come from a centroid decomposition of the forest of parent edges: a component is split
at its centroid, the node whose removal leaves no part with over half of the weight, the total
below the centroid is added to every node on the path from it to the component's top, and the
parts are treated alike. No node is touched more often than the logarithm of the tree's size,
however long or bushy the tree.

Large components are split by joins over all of them at once; those that fit are finished
in tasks, one component at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelshift.llm.common import map_batches, saved

#: The weight up to which a task takes a whole component. A node weighs as many as share it.
COMPONENT = 50_000


def prefix_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every conversation's path through the trie: one row per prefix, from the empty one on.

    A prefix is named by a 128-bit hash of its turns and their places, so equal beginnings get
    equal names wherever they are computed. ``child`` is the next prefix of the same
    conversation (null at its end) and ``rest`` the number of prefixes from here to its end.
    """
    turn = turns.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    ids = turn.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.filter("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")))
    rows = turn.unionByName(ids.distinct(), allowMissingColumns=True)  # the empty prefix has no text
    order = [F.col("text").isNotNull(), F.asc_nulls_first("turn"), "role", "text"]
    ordered = Window.partitionBy("conv_id").orderBy(*order)
    depth = rows.withColumn("depth", F.row_number().over(ordered).cast("long") - 1)
    halves = []
    for salt in ("first", "second"):
        place = F.when(F.col("text").isNull(), F.lit(0).cast("long")).otherwise(F.xxhash64(F.lit(salt), "depth", "role", "text"))
        so_far = F.bit_xor(place).over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        halves.append((so_far, so_far.bitwiseXOR(place)))
    name = lambda parts: F.concat(*[F.lpad(F.hex(p), 16, "0") for p in parts])
    named = depth.select(
        "conv_id",
        "depth",
        F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("length"),
        name([h[0] for h in halves]).alias("node"),
        F.when(F.col("depth") > 0, name([h[1] for h in halves])).alias("parent"),
        F.count("*").over(Window.partitionBy("conv_id")).alias("prefixes"),
    )
    following = F.lead("node").over(Window.partitionBy("conv_id").orderBy("depth"))
    return named.withColumn("child", following).withColumn("rest", F.col("prefixes") - F.col("depth")).drop("prefixes")


def centroid_sums(parents: list[int], values: list[tuple[int, ...]]) -> list[list[int]]:
    """The sums of ``values`` over each node's subtree in one tree whose node 0 is the top.

    ``parents`` holds each node's parent (ignored for node 0).
    """
    children: list[list[int]] = [[] for _ in parents]
    for node, parent in enumerate(parents[1:], 1):
        children[parent].append(node)
    sums = [[0] * len(values[0]) for _ in parents]
    size = [0] * len(parents)
    removed = [False] * len(parents)

    def component(top: int) -> list[int]:
        nodes = [top]
        for node in nodes:
            nodes.extend(c for c in children[node] if not removed[c])
        return nodes

    tops = [0]
    while tops:
        top = tops.pop()
        nodes = component(top)
        for node in reversed(nodes):
            size[node] = 1 + sum(size[c] for c in children[node] if not removed[c])
        centroid = top
        while heavy := [c for c in children[centroid] if not removed[c] and 2 * size[c] > len(nodes)]:
            centroid = heavy[0]
        total = [sum(column) for column in zip(*(values[n] for n in (nodes if centroid == top else component(centroid))))]
        node = centroid
        while True:
            sums[node] = [a + b for a, b in zip(sums[node], total)]
            if node == top:
                break
            node = parents[node]
        removed[centroid] = True
        tops.extend(c for c in children[centroid] if not removed[c])
        if centroid != top:
            tops.append(top)
    return sums


def subtree_sums(tree: DataFrame, paths: DataFrame, values: list[str], component: int = COMPONENT) -> DataFrame:
    """(node, and each of ``values`` summed over the node's subtree).

    ``tree`` has node, parent, conv_id (of one path through the node), depth, weight (of the
    subtree, falling from parent to child) and the values; ``paths`` as ``prefix_paths`` gives it.
    Components above ``component`` are split at their centroids by joins. Each round at least
    halves them, so few rounds are needed, and each round's tree is written before the next.
    """
    added = [f"{v}_added" for v in values]
    state = tree.select(
        "node", "parent", "conv_id", "depth", "weight", *values, *[F.lit(0).cast("long").alias(a) for a in added]
    ).withColumn("top", F.lit("").cast("string"))
    done: list[DataFrame] = []
    while True:
        large = state.groupBy("top").agg(F.max("weight").alias("whole")).filter(F.col("whole") > component)
        centroid = F.min_by(F.struct("node", "conv_id", "depth", "weight"), "weight").alias("c")
        split = saved(
            state.join(large, "top").filter("2 * weight > whole").groupBy("top").agg(centroid).select(
                "top", F.col("c.node").alias("centroid"), F.col("c.conv_id").alias("through"),
                F.col("c.depth").alias("level"), F.col("c.weight").alias("removed"),
            ),
            "centroids",
        )
        if split.isEmpty():
            break
        # Paths through a centroid tell which nodes lie below it, and in which of its parts.
        below = paths.join(split, F.col("node") == F.col("centroid")).select("conv_id", "top", "level", F.col("child").alias("part"))
        placed = saved(
            state.join(below, ["conv_id", "top"], "left").withColumn("inside", F.coalesce(F.col("depth") >= F.col("level"), F.lit(False))),
            "trie-parts",
        )
        totals = placed.filter("inside").groupBy("top").agg(*[F.sum(v).alias(f"{v}_total") for v in values])
        upward = (
            paths.select(F.col("conv_id").alias("through"), "node", F.col("depth").alias("place"))
            .join(split.join(totals, "top"), "through")
            .filter("place <= level")
            .drop("through", "place", "level", "centroid")
        )
        grown = placed.join(upward, ["node", "top"], "left")
        for v, a in zip(values, added):
            grown = grown.withColumn(a, F.col(a) + F.coalesce(F.col(f"{v}_total"), F.lit(0)))
        centre = F.col("inside") & (F.col("depth") == F.col("level"))
        rest = ~F.col("inside")
        weight = F.when(rest, F.col("weight") - F.coalesce("removed", F.lit(0))).otherwise(F.col("weight"))
        top = F.when(rest, F.col("top")).otherwise(F.col("part"))
        after = saved(
            grown.select(
                "node", "parent", "conv_id", "depth", weight.alias("weight"), *values, *added, top.alias("top"), centre.alias("centre")
            ),
            "trie-components",
        )
        done.append(after.filter("centre").select("node", *[F.col(a).alias(v) for v, a in zip(values, added)]))
        state = after.filter("NOT centre").drop("centre")

    def finish(batches: Iterator[dict]) -> Iterator[dict]:
        def sums(rows: list[tuple]) -> Iterator[tuple]:
            place = {row[1]: i for i, row in enumerate(rows)}
            found = centroid_sums([place.get(r[2], -1) for r in rows], [r[3 : 3 + len(values)] for r in rows])
            for row, total in zip(rows, found):
                yield row[1], *[t + a for t, a in zip(total, row[3 + len(values) :])]

        held: list[tuple] = []
        for batch in batches:
            out = []
            for row in zip(*batch.values()):
                if held and held[0][0] != row[0]:
                    out.extend(sums(held))
                    held = []
                held.append(row)
            yield dict(zip(["node", *values], map(list, zip(*out)))) if out else {c: [] for c in ["node", *values]}
        if held:
            yield dict(zip(["node", *values], map(list, zip(*sums(held)))))

    components = state.repartition("top").sortWithinPartitions("top", "depth").select("top", "node", "parent", *values, *added)
    result = map_batches(components, finish, "node string, " + ", ".join(f"{v} long" for v in values))
    for part in done:
        result = result.unionByName(part)
    return result


def end_digests(paths: DataFrame) -> DataFrame:
    """(node, ends_sha256): SHA-256 of the ascending, comma-joined ids of the conversations that end at a node."""

    def run(batches: Iterator[dict]) -> Iterator[dict]:
        current, sha = None, None
        for batch in batches:
            nodes, digests = [], []
            for node, conv_id in zip(batch["node"], batch["conv_id"]):
                if node == current:
                    sha.update(f",{conv_id}".encode())
                    continue
                if current is not None:
                    nodes.append(current)
                    digests.append(sha.hexdigest())
                current, sha = node, hashlib.sha256(str(conv_id).encode())
            yield {"node": nodes, "ends_sha256": digests}
        if current is not None:
            yield {"node": [current], "ends_sha256": [sha.hexdigest()]}

    ends = paths.filter("child IS NULL").select("node", "conv_id").repartition("node").sortWithinPartitions("node", "conv_id")
    return map_batches(ends, run, "node string, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, component: int = COMPONENT) -> DataFrame:
    """One row per node of the trie of ``turns`` (conv_id, turn, role, text).

    A node stands for the distinct beginning of ``depth`` turns and is named by that and by
    ``conv_id``, the smallest id that begins so; ``n_convs`` counts them. ``n_leaves`` counts
    the childless nodes of its subtree and ``saved_tokens`` what sharing saves there: for each
    node the characters of its last turn, times the conversations that need not repeat it.
    ``ends_sha256`` digests the ids of the conversations that end here.

    Turns come by number, null first, then by role and text. A null role or text reads as empty;
    ids in ``conversations`` without turns end at the root; rows without a conv_id and other
    columns are ignored. Without any conversation there is no root and the result is empty.
    """
    paths = saved(prefix_paths(turns, conversations), "trie-paths")
    nodes = paths.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"),
        F.first("parent").alias("parent"),
        F.first("depth").alias("depth"),
        F.first("length").alias("length"),
        F.count("*").alias("n_convs"),
        F.sum("rest").alias("weight"),
    )
    nodes = saved(nodes, "trie-nodes")
    children = nodes.groupBy("parent").agg(F.count("*").alias("n_children")).withColumnRenamed("parent", "node")
    tree = saved(
        nodes.join(children, "node", "left")
        .withColumn("n_children", F.coalesce("n_children", F.lit(0)))
        .withColumn("n_leaves", (F.col("n_children") == 0).cast("long"))
        .withColumn("saved_tokens", (F.col("n_convs") - 1) * F.col("length")),
        "trie",
    )
    sums = subtree_sums(tree, paths, ["n_leaves", "saved_tokens"], component)
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (
        tree.drop("n_leaves", "saved_tokens")
        .join(sums, "node")
        .join(above, "parent", "left")
        .join(end_digests(paths), "node", "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
            F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
        )
    )
