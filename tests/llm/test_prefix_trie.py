"""The prefix trie against one built turn by turn. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from reelshift.llm.prefix_trie import centroid_sums, prefix_trie

COLUMNS = "conv_id long, turn long, role string, text string, depth int, node string"


def by_hand(turns: list[tuple], ids: set[int]) -> set[tuple]:
    """The expected rows, from every conversation's beginnings."""
    paths = {i: () for i in ids}
    for conv_id, _, role, text, *_ in sorted(turns, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        paths[conv_id] = (*paths.get(conv_id, ()), (role or "", text or ""))
    members: dict[tuple, list[int]] = {}
    for conv_id, path in paths.items():
        for depth in range(len(path) + 1):
            members.setdefault(path[:depth], []).append(conv_id)
    children = {p: [c for c in members if len(c) == len(p) + 1 and c[: len(p)] == p] for p in members}
    rows = set()
    for path, convs in members.items():
        below = [p for p in members if p[: len(path)] == path]
        ends = sorted(c for c in convs if paths[c] == path)
        rows.add(
            (
                min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs), len(children[path]),
                sum(not children[p] for p in below), sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p),
                hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
            )
        )
    return rows


def test_centroid_sums_match_plain_sums():
    draw = random.Random(4)
    for size in (1, 2, 3, 10, 60):
        for shape in (lambda i: i - 1, lambda i: 0, lambda i: draw.randrange(i)):
            parents = [-1] + [shape(i) for i in range(1, size)]
            values = [(draw.randrange(9), 1) for _ in parents]
            expected = [list(v) for v in values]
            for node in range(size - 1, 0, -1):
                expected[parents[node]] = [a + b for a, b in zip(expected[parents[node]], expected[node])]
            assert centroid_sums(parents, values) == expected


@pytest.mark.parametrize("component", [6, 1000])
def test_trie_of_shared_and_odd_conversations(spark, component):
    draw = random.Random(7)
    turns = []
    for conv_id in range(25):
        for turn in range(draw.randrange(1, 7)):
            turns.append((conv_id, turn, "ua"[turn % 2], "x" * draw.choice([1, 1, 1, 2]), 0, ""))
    turns += [(30, t, "u", "x", 0, "") for t in range(30)]  # a long chain
    turns += [(i, 0, "u", "x", 0, "") for i in range(40, 60)]  # copies
    turns += [(70, None, None, None, 0, ""), (70, 0, "u", "é😀", 0, ""), (70, 0, "u", "é😀", 0, "")]
    found = prefix_trie(
        spark.createDataFrame([*turns, (None, 0, "u", "no id", 0, "")], COLUMNS),
        spark.createDataFrame([(90,), (0,), (None,)], "conv_id long"),
        component=component,
    )
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == by_hand(turns, {90})


def test_no_conversations_have_no_trie(spark):
    assert prefix_trie(spark.createDataFrame([], COLUMNS)).count() == 0
