"""Repair the turn structure of conversations with the cheapest edits.

A sound conversation is empty or has an optional system turn followed by pairs of a user and
an assistant turn. The cheapest edits that make it so are found by iterative-deepening A*: a
depth-first search tries the edits of each turn in a fixed order under a cost bound that grows
by one until a path fits, and remembers for each place the largest budget that failed there.
The first path that fits is the answer, so ties go to the edits that come first in the order.

Long conversations are searched in blocks of turns. From the last block to the first, the
search gives the exact cost from each state to the end, which the block before it then counts
as the cost of leaving it. So the work grows with the number of turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelshift.llm.common import map_batches

WHITE_SPACE = " \t\n\x0b\x0c\r"
BLANK, DUPLICATE, TRUNCATED = 1, 2, 3

# What the last turn so far is: none, system, user or assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
KEEPS = {(START, "s"): SYSTEM} | {(s, "u"): USER for s in (START, SYSTEM, ASSISTANT)} | {(USER, "a"): ASSISTANT}
DELETE, INSERT, REROLE, UNFINISHED = 2, 5, 1, 5

# The cost of ending in each state, and the turns to insert there.
ENDS = (0, 2 * INSERT, INSERT, 0)
END_EDITS = ("", "II", "I", "")
BLOCK = 16

REPORT = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string,"
    " repaired_sha256 string"
)
REPAIRED = "conv_id long, position long, role string, text string, edit string"


def following(state: int) -> int:
    """The state after an inserted or re-roled turn, whose role is the one that fits."""
    return ASSISTANT if state == USER else USER


def least_cost(row: str) -> int:
    """What a turn costs at least, whatever surrounds it."""
    return DELETE if row == "d" or row.isupper() else REROLE if row == "x" else 0


@lru_cache(maxsize=1 << 16)
def cheapest_edits(rows: str, state: int, exits: tuple[int, ...]) -> tuple[int, str, int]:
    """(cost, edits, state after them) of the cheapest edits of a block, by iterative-deepening A*.

    ``rows`` has a letter per turn: s, u or a for its role and x for another, as a capital if
    the text is cut short, or d if it must go. ``exits`` is the cost that follows each state.
    The edits end with the one of the last turn, so no result is the beginning of another.
    """
    least = [min(exits)]
    for row in reversed(rows):
        least.append(least[-1] + least_cost(row))
    least.reverse()
    failed: dict[tuple[int, int], int] = {}

    def search(at: int, state: int, budget: int) -> tuple[str, int] | None:
        if at == len(rows):
            return ("", state) if exits[state] <= budget else None
        if least[at] > budget or failed.get((at, state), -1) >= budget:
            return None
        row = rows[at]
        steps = [("D", DELETE, at + 1, state), ("I", INSERT, at, following(state))]
        if row != "d":
            extra = UNFINISHED * row.isupper()
            if (state, row.lower()) in KEEPS:
                steps.append(("K", extra, at + 1, KEEPS[state, row.lower()]))
            steps.append(("R", REROLE + extra, at + 1, following(state)))
        for edit, cost, after, reached in steps:
            if cost <= budget and (found := search(after, reached, budget - cost)):
                return edit + found[0], found[1]
        failed[at, state] = budget
        return None

    bound = least[0]
    while not (found := search(0, state, bound)):
        bound += 1
    return bound, *found


def repair_edits(rows: str) -> tuple[int, str]:
    """(cost, edits) of the cheapest repair: D deletes, I inserts, K keeps, R changes the role.

    Of equally cheap edits the first in ASCII order are taken.
    """
    blocks = [rows[at : at + BLOCK] for at in range(0, len(rows), BLOCK)]
    exits, paid = [ENDS], 0
    for block in reversed(blocks[1:]):
        costs = [cheapest_edits(block, state, exits[-1])[0] for state in range(4)]
        paid += min(costs)
        exits.append(tuple(c - min(costs) for c in costs))
    cost = paid + cheapest_edits(blocks[0], START, exits[-1])[0] if blocks else 0
    state, edits = START, []
    for block in blocks:
        _, part, state = cheapest_edits(block, state, exits.pop())
        edits.append(part)
    return cost, "".join(edits) + END_EDITS[state]


class Digest:
    """SHA-256 of turns written as ``role:text`` lines."""

    def __init__(self):
        self.sha, self.empty = hashlib.sha256(), True

    def add(self, role: str, text: str, edit: str) -> None:
        self.sha.update(f"{'' if self.empty else chr(10)}{role}:{text}".encode())
        self.empty = False


class Turns:
    """Turns kept as rows."""

    def __init__(self):
        self.rows: list[tuple[str, str, str]] = []

    def add(self, role: str, text: str, edit: str) -> None:
        self.rows.append((role, text, edit))


class Conversation:
    """One conversation while its turns pass by: first without texts, then with them."""

    def __init__(self, conv_id: int | None, repaired: Digest | Turns):
        self.conv_id, self.repaired = conv_id, repaired
        self.rows: list[str] = []
        self.faults = [0, 0, 0, 0]
        self.illegal = self.numbers = 0
        self.initial: str | None = None
        self.first = self.last = None
        self.edits: str | None = None
        self.cost = self.at = 0
        self.state = START

    def see(self, turn: int | None, role: str, fault: int) -> None:
        initial = role[:1]
        if self.initial is not None:
            self.illegal += (self.initial + initial) not in ("su", "ua", "au")
        self.initial = initial
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last = turn
            self.numbers += 1
        self.faults[fault] += 1
        row = initial if initial in ("s", "u", "a") else "x"
        self.rows.append("d" if fault in (BLANK, DUPLICATE) else row.upper() if fault == TRUNCATED else row)

    def _plan(self) -> None:
        if self.edits is None:
            self.cost, self.edits = repair_edits("".join(self.rows))

    def _insert(self) -> None:
        while self.edits[self.at : self.at + 1] == "I":
            self.at += 1
            self.state = following(self.state)
            self.repaired.add(("user", "assistant")[self.state == ASSISTANT], "", "I")

    def write(self, role: str, text: str) -> None:
        self._plan()
        self._insert()
        edit = self.edits[self.at]
        self.at += 1
        if edit == "K":
            self.state = KEEPS[self.state, role[0]]
            self.repaired.add(role, text, edit)
        elif edit == "R":
            self.state = following(self.state)
            self.repaired.add(("user", "assistant")[self.state == ASSISTANT], text, edit)

    def finish(self) -> None:
        self._plan()
        self._insert()

    def gaps(self) -> int:
        return self.last - self.first + 1 - self.numbers if self.numbers else 0


def passing_turns(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Each conversation's turns in order, twice: without texts to plan on, then with them.

    One shuffle brings a conversation together; everything after it is sorted, which spills.
    Ids in ``conversations`` add a row without a turn (``written`` is null).
    """
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        rows = rows.unionByName(ids, allowMissingColumns=True)
    content = F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"))
    seen = F.row_number().over(Window.partitionBy("conv_id", "content").orderBy(F.asc_nulls_first("turn")))
    end = F.rtrim("text", F.lit(WHITE_SPACE))
    fault = (
        F.when(end == "", BLANK)
        .when(F.col("seen") > 1, DUPLICATE)
        .when(~F.substring(end, -1, 1).isin(".", "!", "?"), TRUNCATED)
        .otherwise(0)
    )
    passes = F.when(F.col("text").isNull(), F.array(F.lit(None).cast("boolean"))).otherwise(F.array(F.lit(False), F.lit(True)))
    return (
        rows.repartition("conv_id")
        .withColumn("content", content)
        .withColumn("seen", seen)
        .withColumn("fault", fault)
        .withColumn("written", F.explode(passes))
        .withColumn("text", F.when(F.col("written"), F.col("text")))
        .sortWithinPartitions("conv_id", "written", F.asc_nulls_first("turn"), "content", "seen")
        .select("conv_id", "written", "turn", "role", "text", "fault")
    )


def read_conversations(batches: Iterator[dict], repaired: type[Digest] | type[Turns]) -> Iterator[list[Conversation]]:
    """The conversations that end in each batch, every turn seen and written."""
    current = None
    for batch in batches:
        ended = []
        for conv_id, written, turn, role, text, fault in zip(*batch.values()):
            if current is None or current.conv_id != conv_id:
                if current is not None:
                    current.finish()
                    ended.append(current)
                current = Conversation(conv_id, repaired())
            if written:
                current.write(role, text)
            elif written is not None:
                current.see(turn, role, fault)
        yield ended
    if current is not None:
        current.finish()
        yield [current]


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """What is wrong with each conversation and the edits that repair it, one row each.

    ``turns`` has conv_id, turn, role and text; turns come by number, null first, and rows of
    one number in a fixed order. A turn counts for its first fault: blank text, the same role
    and text as an earlier turn, or text that does not end with a full stop, exclamation or
    question mark. ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles may
    not follow each other. ``audit`` has a letter per edit and ``repaired_sha256`` digests the
    repaired turns. Ids in ``conversations`` without turns get a row of zeros.

    A null role or text reads as empty; rows without a conv_id form a conversation of their
    own; other columns are ignored. A task holds one letter per turn of a conversation, as the
    report itself does, and never its texts.
    """

    def run(batches: Iterator[dict]) -> Iterator[dict]:
        for ended in read_conversations(batches, Digest):
            yield {
                "conv_id": [c.conv_id for c in ended],
                "gaps": [c.gaps() for c in ended],
                "blank": [c.faults[BLANK] for c in ended],
                "duplicate": [c.faults[DUPLICATE] for c in ended],
                "truncated": [c.faults[TRUNCATED] for c in ended],
                "illegal": [c.illegal for c in ended],
                "cost": [c.cost for c in ended],
                "audit": [c.edits for c in ended],
                "repaired_sha256": [c.repaired.sha.hexdigest() for c in ended],
            }

    return map_batches(passing_turns(turns, conversations), run, REPORT)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The repaired conversations: role, text and edit (I, K or R) by position from 0.

    Conversations whose turns are all deleted have no rows. See ``repair_report`` for the rules;
    here a task holds one repaired conversation at a time.
    """

    def run(batches: Iterator[dict]) -> Iterator[dict]:
        for ended in read_conversations(batches, Turns):
            rows = [(c.conv_id, at, *row) for c in ended for at, row in enumerate(c.repaired.rows)]
            yield {name: [row[i] for row in rows] for i, name in enumerate(("conv_id", "position", "role", "text", "edit"))}

    return map_batches(passing_turns(turns, None), run, REPAIRED)
