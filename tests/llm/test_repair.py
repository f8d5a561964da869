"""Repaired conversations against a search of all edits, and the memory that a repair takes."""

from __future__ import annotations

import hashlib
import random
import re
from functools import cache

from tidemark.llm import repair

FIELDS = "conv_id bigint, turn bigint, role string, text string, fault int, spans string"
SOUND = re.compile("(s?(ua)+)?")


def cheapest(rows: list[tuple[str, str | None]]) -> tuple[int, str, str]:
    """Cost, edits and role initials of the best repair, by trying every edit at every turn."""

    @cache
    def rest(i: int, end: str, inserted: int) -> tuple[int, str, str] | None:
        ways = []
        other = "a" if end == "u" else "u"
        if i == len(rows) and end in ("", "a"):
            ways.append((0, "", ""))
        if inserted < 3 and (later := rest(i, other, inserted + 1)):
            ways.append((later[0] + 2, "I" + later[1], other + later[2]))
        if i < len(rows):
            initial, fault = rows[i]
            if later := rest(i + 1, end, 0):
                ways.append((later[0] + 3, "D" + later[1], later[2]))
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                if later := rest(i + 1, other, 0):
                    ways.append((later[0] + 2 + extra, "R" + later[1], other + later[2]))
                follows = {"": "su", "s": "u", "u": "a", "a": "u"}[end]
                if initial and initial in follows and (later := rest(i + 1, initial, 0)):
                    ways.append((later[0] + extra, "K" + later[1], initial + later[2]))
        return min(ways, default=None)

    return rest(0, "", 0)


def test_edits_are_the_cheapest_and_least():
    rnd = random.Random(3)
    for _ in range(1500):
        rows = [(rnd.choice("uuuaaas x"), rnd.choice([None, None, None, "blank", "duplicate", "truncated"])) for _ in range(rnd.randrange(9))]
        work, edits = repair.Repair(), []
        for i, (initial, fault) in enumerate(rows):
            edits += work.add(i, initial, fault)
        edits += work.finish()
        cost, audit, roles = cheapest(rows)
        assert ("".join(e[0] for e in edits), work.cost) == (audit, cost), rows
        left = "".join((given or rows[turn][0])[0] for edit, turn, given in edits if edit != "D")
        assert left == roles and SOUND.fullmatch(left)
        assert [turn for edit, turn, _ in edits if edit != "I"] == list(range(len(rows)))


def test_only_turns_that_can_still_change_are_held():
    rnd = random.Random(4)
    work, held = repair.Repair(), 0
    for i in range(20_000):
        work.add(i, rnd.choice("uas"), rnd.choice([None, None, "blank", "truncated"]))
        held = max(held, len(work._open))
    assert held < 200


# Invented turns, some of them damaged on purpose.
TURNS = [
    (1, 0, "user", "Hello."), (1, 1, "assistant", "Hi!"), (1, 1, "assistant", "Hi!"), (1, 2, "user", "cut off"),
    (2, None, "system", "Be kind."), (2, 0, "assistant", "Yes?"), (3, 0, "user", " \t\n"), (4, 5, None, None),
    (None, 1, "user", "No id."), (5, 1, "user", "😀 é. \n"), (5, 2, "assistant", "x" * 300_000 + "."),
]


def test_repaired_turns_and_report(spark):
    turns = spark.createDataFrame([(*t, None, None) for t in TURNS], FIELDS)
    edited: dict = {}
    for r in repair.repair_turns(turns).collect():
        edited.setdefault(r.conv_id, []).append((r.edit, r.role, r.text))
    assert edited[1] == [
        ("K", "user", "Hello."), ("K", "assistant", "Hi!"), ("D", "assistant", "Hi!"), ("D", "user", "cut off")
    ]
    assert edited[2] == [("K", "system", "Be kind."), ("I", "user", ""), ("K", "assistant", "Yes?")]
    assert edited[3] == [("D", "user", " \t\n")] and edited[4] == [("D", "", "")]
    assert edited[None] == [("K", "user", "No id."), ("I", "assistant", "")]
    report = {r.conv_id: r for r in repair.repair_report(turns).collect()}
    assert report.keys() == edited.keys()
    assert tuple(report[1])[1:7] == (0, 1, 1, 1, 6, "KKDD")
    for conv_id, edits in edited.items():
        text = "\n".join(f"{role}:{text}" for edit, role, text in edits if edit != "D")
        assert report[conv_id].repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert report[conv_id].audit == "".join(e[0] for e in edits)


def test_no_turns(spark):
    nothing = spark.createDataFrame([], FIELDS)
    assert repair.repair_turns(nothing).count() == 0 and repair.repair_report(nothing).count() == 0
