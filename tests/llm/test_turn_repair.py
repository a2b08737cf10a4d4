"""Conversation repair against trying every edit, and on odd rows. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from reelshift.llm.turn_repair import repair_edits, repair_report, repaired_turns

SOUND = re.compile("(s?(ua)+)?")
COSTS = {"K": 0, "R": 1, "D": 2, "I": 5}


def every_repair(rows: str) -> tuple[int, str]:
    """(cost, edits) of the cheapest repair, first in ASCII order, by trying all short ones."""
    inserts = ["", "u", "a", "ua", "au"]
    per_row = []
    for row in rows:
        options = [("D", "", 2)]
        if row != "d":
            extra = 5 * row.isupper()
            options += [("K", row.lower(), extra), ("R", "u", 1 + extra), ("R", "a", 1 + extra)]
        per_row.append([("I" * len(i) + e, i + kept, 5 * len(i) + c) for i in inserts for e, kept, c in options])
    last = [("I" * len(i), i, 5 * len(i)) for i in inserts]
    found = []
    for steps in itertools.product(*per_row, last):
        if SOUND.fullmatch("".join(s[1] for s in steps)):
            found.append((sum(s[2] for s in steps), "".join(s[0] for s in steps)))
    return min(found)


def by_suffixes(rows: str) -> tuple[int, str]:
    """The same answer for rows of any number, built from the end."""
    after = {"": (0, ""), "s": (10, "II"), "u": (5, "I"), "a": (0, "")}
    fits = {"": "su", "s": "u", "u": "a", "a": "u"}
    for row in reversed(rows):
        here = {}
        for last in after:
            options = [(2 + after[last][0], "D" + after[last][1])]
            if row != "d":
                extra = 5 * row.isupper()
                if row.lower() in fits[last]:
                    options.append((extra + after[row.lower()][0], "K" + after[row.lower()][1]))
                role = fits[last][-1]
                options.append((1 + extra + after[role][0], "R" + after[role][1]))
            here[last] = min(options)
        for _ in range(2):  # at most two turns are worth inserting in one place
            here = {s: min(here[s], (5 + here[fits[s][-1]][0], "I" + here[fits[s][-1]][1])) for s in here}
        after = here
    return after[""]


def test_repairs_are_the_cheapest_of_all():
    draw = random.Random(1)
    samples = ["", "d", "s", "sd", "aua", "uua", "xxu", "Uaa", "ssu"] + ["".join(draw.choices("suaxdSUA", k=3)) for _ in range(25)]
    for rows in samples:
        assert repair_edits(rows) == every_repair(rows) == by_suffixes(rows), rows


def test_long_conversations_are_repaired_as_well():
    draw = random.Random(2)
    for length in (15, 16, 17, 33, 100, 1000):
        rows = "".join(r if draw.random() < 0.7 else draw.choice("suaxdUA") for r in "ua" * (length // 2 + 1))[:length]
        assert repair_edits(rows) == by_suffixes(rows)


COLUMNS = "conv_id long, turn long, role string, text string, seen int, cost int"


def test_report_on_odd_conversations(spark):
    rows = [
        (1, 0, "user", "Hi there.", 9, 9),
        (1, 1, "assistant", "Hello!", 9, 9),
        (2, None, "system", "Be kind.", 9, 9),
        (2, 3, "user", "Why?", 9, 9),
        (2, 3, "user", "Why?", 9, 9),  # repeated
        (2, 6, "assistant", " \t\n", 9, 9),  # blank
        (2, 7, "assistant", "Because", 9, 9),  # cut short
        (3, 0, None, None, 9, 9),
        (4, 5, "", "No role.", 9, 9),
        (4, 6, "user", "x" * 300_000 + ". ", 9, 9),
        (None, 0, "user", "No id.", 9, 9),
    ]
    turns = spark.createDataFrame(rows, COLUMNS)
    ids = spark.createDataFrame([(1,), (8,), (8,)], "conv_id long")
    got = {r.conv_id: r for r in repair_report(turns, ids).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert set(got) == {1, 2, 3, 4, 8, None}
    assert tuple(got[1])[1:] == (0, 0, 0, 0, 0, 0, "KK", sha("user:Hi there.\nassistant:Hello!"))
    assert tuple(got[2])[1:8] == (2, 1, 1, 1, 2, 8, "RRDDD")
    assert tuple(got[3])[1:] == (0, 1, 0, 0, 0, 2, "D", sha(""))
    assert got[4].audit == "RR" and got[4].illegal == 1
    assert tuple(got[8])[1:] == (0, 0, 0, 0, 0, 0, "", sha(""))
    kept = [tuple(r)[1:] for r in repaired_turns(turns).filter("conv_id = 2").orderBy("position").collect()]
    assert kept == [(0, "user", "Be kind.", "R"), (1, "assistant", "Why?", "R")]


def test_no_turns_give_no_reports(spark):
    assert repair_report(spark.createDataFrame([], COLUMNS)).count() == 0
    assert repaired_turns(spark.createDataFrame([], COLUMNS)).count() == 0
