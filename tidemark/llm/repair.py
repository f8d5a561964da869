"""Repair the order of turns in conversations with the fewest, cheapest edits.

A sound conversation is empty, or an optional system turn and then pairs of a user and an assistant
turn. Turns can be kept, deleted or given the other role, and empty ones can be inserted. The
cheapest way is found by the Viterbi algorithm while the turns stream past: for each role that the
repaired part can end in, one survivor, the cheapest way there. Survivors are leaves of one tree of
back pointers whose nodes count who refers to them. As soon as all survivors share an ancestor, the
edits up to it are final and leave memory, so what is held does not grow with the conversation.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.batches import bound_batches
from tidemark.llm.stored import free_name

DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"
EDIT_COST = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
TRUNCATED_COST = 1
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
ROLES = {"u": "user", "a": "assistant"}

# What the repaired turns end in ("" before the first) -> what may follow.
_NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
# How much more at most a survivor ending in one role pays for what another can still do: it inserts
# turns to get in step, and deletes a system turn that only the start of a conversation can take.
_CATCH_UP = {
    "": {"s": 0, "u": 2, "a": 0}, "s": {"": 4, "u": 2, "a": 4}, "u": {"": 5, "s": 2, "a": 2}, "a": {"": 3, "s": 0, "u": 2},
}


class _Step:
    """A node of the tree of back pointers: an edit, and how many survivors and later steps refer to it."""

    __slots__ = ("before", "edit", "later", "ends")

    def __init__(self, before: "_Step | None", edit: str):
        self.before, self.edit, self.later, self.ends = before, edit, [], 0


class Repair:
    """The cheapest edits of one conversation; of equally cheap ones, the least in ASCII order.

    ``add`` takes one turn after another and returns the edits that have become final, ``finish``
    the rest. Each edit comes with its turn (None for an inserted one) and the role it leaves.
    """

    def __init__(self) -> None:
        self.root = _Step(None, "")
        self.cost = 0
        self._open: deque = deque()  # turns whose edit is not final
        self._last = ""  # what the final edits end in
        self._survivors = {"": (0, self.root)}
        self.root.ends = 1
        self._replace(self._with_inserts({"": (0, self.root)}))

    def _path(self, step: _Step) -> str:
        edits = []
        while step is not self.root:
            edits.append(step.edit)
            step = step.before
        return "".join(reversed(edits))

    def _better(self, new: tuple[int, _Step, str], old: tuple[int, _Step, str] | None) -> bool:
        """Whether ``new`` (cost, step, edits after it) wins; ties compare all edits that are not final."""
        if old is None or new[0] != old[0]:
            return old is None or new[0] < old[0]
        return self._path(new[1]) + new[2] < self._path(old[1]) + old[2]

    def _with_inserts(self, found: dict[str, tuple]) -> dict[str, tuple]:
        """Survivors as cost, step and edits after the step; two turns are inserted in a row at most."""
        found = {end: (*s, "")[:3] for end, s in found.items()}
        for _ in range(2):
            for end, (cost, step, more) in list(found.items()):
                after = "a" if end == "u" else "u"
                new = (cost + EDIT_COST[INSERT], step, more + INSERT)
                if self._better(new, found.get(after)):
                    found[after] = new
        return found

    def _replace(self, found: dict[str, tuple[int, _Step, str]]) -> None:
        """Make ``found`` the survivors, without those that another one beats whatever follows."""
        kept = {
            end: s for end, s in found.items()
            if not any(o[0] + _CATCH_UP[other][end] < s[0] for other, o in found.items() if other != end)
        }
        before = self._survivors
        self._survivors = {}
        for end, (cost, step, more) in kept.items():
            for edit in more:
                same = [s for s in step.later if s.edit == edit]
                if same:
                    step = same[0]
                else:
                    step.later.append(new := _Step(step, edit))
                    step = new
            step.ends += 1
            self._survivors[end] = (cost, step)
        for _, step in before.values():
            step.ends -= 1
            while step is not self.root and not step.ends and not step.later:
                step.before.later.remove(step)
                step = step.before

    def _final(self) -> Iterator[tuple[str, object, str | None]]:
        """The edits from the root to the last ancestor that all survivors share."""
        while not self.root.ends and len(self.root.later) == 1:
            self.root = self.root.later[0]
            self.root.before = None
            edit = self.root.edit
            turn, initial = (None, "") if edit == INSERT else self._open.popleft()
            if edit == DELETE:
                yield edit, turn, None
                continue
            kept = edit == KEEP
            self._last = initial if kept else "a" if self._last == "u" else "u"
            yield edit, turn, None if kept else ROLES[self._last]

    def add(self, turn: object, initial: str, fault: str | None) -> list[tuple[str, object, str | None]]:
        self._open.append((turn, initial))
        found: dict[str, tuple] = {}
        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        for end, (cost, step) in self._survivors.items():
            ways = [(end, EDIT_COST[DELETE], DELETE)]
            if fault not in (BLANK, DUPLICATE):
                if initial and initial in _NEXT[end]:
                    ways.append((initial, EDIT_COST[KEEP] + extra, KEEP))
                ways.append(("a" if end == "u" else "u", EDIT_COST[REROLE] + extra, REROLE))
            for after, price, edit in ways:
                new = (cost + price, step, edit)
                if self._better(new, found.get(after)):
                    found[after] = new
        self._replace(self._with_inserts(found))
        return list(self._final())

    def finish(self) -> list[tuple[str, object, str | None]]:
        best = None
        for end in ("", "a"):
            if end in self._survivors and self._better(new := (*self._survivors[end], ""), best):
                best = new
        self._replace({"a": best})
        self.cost = best[0]
        self.root.ends, done = 0, self._survivors["a"][1]
        done.ends = 0
        return list(self._final())


def with_faults(turns: DataFrame, into: str) -> DataFrame:
    """All columns of ``turns``, and ``into``: a turn's first fault of blank, duplicate, truncated, or null.

    A duplicate has the role and text of an earlier turn of its conversation. Null roles and texts
    count as empty.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    # Equal turns are numbered within the partition of their conversation, so nothing is shuffled twice.
    same = Window.partitionBy("conv_id", role, text).orderBy(*_order(turns))
    seen = free_name(turns, "_seen")
    fault = (
        F.when(~F.rlike(text, F.lit(r"[^\x20\x09-\x0D]")), BLANK)
        .when(F.col(seen) > 1, DUPLICATE)
        .when(~F.rlike(text, F.lit(r"[.!?][\x20\x09-\x0D]*\z")), TRUNCATED)
    )
    return turns.withColumn(seen, F.row_number().over(same)).withColumn(into, fault).drop(seen)


def _order(turns: DataFrame) -> list[Column]:
    return [F.col("turn").asc_nulls_first(), F.col("role").asc_nulls_first(), F.col("text").asc_nulls_first()]


_TURNS = "conv_id bigint, edit string, turn bigint, role string, text string, fault string"
_REPORT = (
    "conv_id bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, "
    "repaired_sha256 string"
)
_SOUND = {"su", "ua", "au"}


class _Report:
    """Counts and a running digest of one conversation; its turns are not held."""

    def __init__(self) -> None:
        self.faults = dict.fromkeys((BLANK, DUPLICATE, TRUNCATED), 0)
        self.illegal, self.before, self.audit = 0, None, []
        self.digest, self.first = hashlib.sha256(), True

    def see(self, initial: str, fault: str | None) -> None:
        if fault:
            self.faults[fault] += 1
        self.illegal += self.before is not None and self.before + initial not in _SOUND
        self.before = initial

    def write(self, edit: str, role: str, text: str) -> None:
        self.audit.append(edit)
        if edit != DELETE:
            self.digest.update(f"{'' if self.first else chr(10)}{role}:{text}".encode("utf-8"))
            self.first = False

    def row(self, cost: int) -> tuple:
        return *self.faults.values(), self.illegal, cost, "".join(self.audit), self.digest.hexdigest()


def _repaired(batches: Iterator[pa.RecordBatch], report: bool) -> Iterator[pa.RecordBatch]:
    """Stream sorted turns through :class:`Repair`: the edited turns, or one row per conversation."""
    names = [f.split()[0] for f in (_REPORT if report else _TURNS).split(", ")]
    types = [pa.int64() if " bigint" in f else pa.string() for f in (_REPORT if report else _TURNS).split(", ")]
    repair, told, current, rows = None, None, None, []

    def put(edits: list) -> None:
        for edit, turn, given in edits:
            number, role, text, fault = turn or (None, None, "", None)
            role = given or role or ""
            if report:
                told.write(edit, role, text or "")
            else:
                rows.append((current, edit, number, role, text or "", fault))

    def end() -> None:
        put(repair.finish())
        if report:
            rows.append((current, *told.row(repair.cost)))

    def out() -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * len(names)
        rows.clear()
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    for batch in batches:
        for conv_id, *turn in zip(*(c.to_pylist() for c in batch.columns)):
            if repair is None or conv_id != current:
                if repair is not None:
                    end()
                repair, told, current = Repair(), _Report(), conv_id
            initial, fault = (turn[1] or "")[:1], turn[3]
            told.see(initial, fault)
            put(repair.add(turn, initial, fault))
        yield out()
    if repair is not None:
        end()
    yield out()


def _streamed(turns: DataFrame, report: bool) -> DataFrame:
    bound_batches(turns.sparkSession)
    own = turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
    ready = with_faults(own, "fault").sortWithinPartitions("conv_id", *_order(own))
    return ready.mapInArrow(lambda batches: _repaired(batches, report), _REPORT if report else _TURNS)


def repair_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, edit, turn, role, text, fault``: every turn with its edit, inserted ones included.

    ``turns`` has ``conv_id, turn`` (bigint), ``role, text``; other columns are ignored. Edits are D
    (delete), I (insert an empty turn), K (keep) and R (change the role to ``role``); the rows
    without D are the repaired conversation. Turns are taken in the order of ``turn``, null first,
    ties by role and text; repeated rows are repeated turns, null roles and texts are empty, and all
    rows without ``conv_id`` are one conversation. Rows of a conversation come out in order within
    one partition. Memory does not grow with a conversation's length.
    """
    return _streamed(turns, report=False)


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns``: faults, edits (``audit``), their cost, and a digest.

    ``illegal`` counts neighbours that may not follow each other. The digest is of the repaired
    turns as ``role:text``, joined by newlines. Odd rows are taken as by :func:`repair_turns`.
    """
    return _streamed(turns, report=True)
