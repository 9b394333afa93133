"""Repairs conversations whose turns are missing, empty, repeated, cut off or under the wrong role.

A sound conversation is an optional system turn, then user and assistant turns by turns, the assistant last.
The repair is the cheapest list of edits that makes one: keep a turn, give it the other role, delete it, or insert
an empty turn. Blank and repeated turns must go; keeping one that was cut off costs a little. Of equally cheap
lists the one whose letters (see ``EDITS``) come first in ASCII order is taken.

The search goes through a conversation once. For each state a sound conversation can be in, it holds the best
path so far as a branch of a tree of edits. An edit counts the branches that build on it; as soon as all
remaining paths share an edit, it is settled and leaves memory. Equally cheap paths that meet are compared over
all their unsettled edits. So a worker's memory follows the undecided part, not the conversation, however long.
Only an unbroken run of turns by one role stays undecided: which of them to change depends on how many follow.

Turns are ordered by ``turn`` (nulls first), then role and text. Null roles and texts are empty, a null
conversation id is an id of its own, and repeated rows are repeated turns. Roles are told by their first letter.
Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

WHITE = " \t\n\v\f\r"

#: What each letter of a list of edits does to a turn, and its cost.
EDITS = {"K": ("keep", 0), "R": ("give the other role", 2), "D": ("delete", 3), "I": ("insert an empty turn", 2)}
CUT_OFF_COST = 1
FAULTS = ("blank", "duplicate", "truncated")
SOUND_PAIRS = ("su", "ua", "au")

# States: nothing kept yet, or the role of the last turn kept.
_NOTHING, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = {"s": {_NOTHING: _SYSTEM}, "u": {_NOTHING: _USER, _SYSTEM: _USER, _ASSISTANT: _USER}, "a": {_USER: _ASSISTANT}}
_ROLES = {"u": "user", "a": "assistant"}

_EDITED = pa.schema([
    ("conv_id", pa.int64()), ("step", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string()),
])
_REPORT = pa.schema([
    ("conv_id", pa.int64()), *((name, pa.int64()) for name in ("gaps", *FAULTS, "illegal", "cost")),
    ("audit", pa.string()), ("repaired_sha256", pa.string()),
])


class _Edit:
    """One edit on a path; ``after`` holds the edits that build on it, ``ends`` the paths that end with it."""

    __slots__ = ("letter", "role", "text", "before", "after", "ends", "depth")

    def __init__(self, letter: str, role: str, text: str, before: _Edit | None):
        self.letter, self.role, self.text, self.before = letter, role, text, before
        self.after: set[_Edit] = set()
        self.ends = 0
        self.depth = before.depth + 1 if before else 0


def _comes_first(left: _Edit, left_letter: str, right: _Edit, right_letter: str) -> bool:
    """Whether the left path and its next letter come before the right ones in ASCII order."""
    a, b = left_letter, right_letter
    while left is not right:  # up to the last edit that both share
        if left.depth >= right.depth:
            a, left = left.letter, left.before
        else:
            b, right = right.letter, right.before
    return a < b


class Repair:
    """The search through one conversation. ``add`` and ``finish`` return the edits settled since, oldest first."""

    def __init__(self):
        self._settled = _Edit("", "", "", None)
        self._settled.ends = 1
        self._paths: dict[int, tuple[int, _Edit]] = {_NOTHING: (0, self._settled)}
        self._new: list[_Edit] = []
        self._step([])

    def _step(self, moves: list[tuple[int, int, int, str, str, str]]) -> list[_Edit]:
        """Follow the moves ``(state, next state, cost, letter, role, text)``, then insertions; keep the best path to each state."""
        old = self._paths
        best: dict[int, tuple[int, _Edit, str, str, str]] = {}
        for state, then, cost, letter, role, text in moves:
            total, path = old[state][0] + cost, old[state][1]
            held = best.get(then)
            if held is None or total < held[0] or total == held[0] and _comes_first(path, letter, held[1], held[2]):
                best[then] = total, path, letter, role, text
        new = {s: (total, self._grown(path, *edit)) for s, (total, path, *edit) in best.items()} if moves else dict(old)
        for state, then, role in ((_NOTHING, _USER, "u"), (_SYSTEM, _USER, "u"), (_ASSISTANT, _USER, "u"), (_USER, _ASSISTANT, "a")):
            if state in new:
                total, path = new[state][0] + EDITS["I"][1], new[state][1]
                held = new.get(then)
                if held is None or total < held[0] or total == held[0] and _comes_first(path, "I", held[1].before, held[1].letter):
                    new[then] = total, self._grown(path, "I", _ROLES[role], "")
        # What can follow a system turn or nothing can follow an assistant's turn too, at the price of a system turn.
        least = new[_ASSISTANT][0]
        if _SYSTEM in new and new[_SYSTEM][0] > least:
            del new[_SYSTEM]
        if _NOTHING in new and new[_NOTHING][0] > least + EDITS["D"][1]:
            del new[_NOTHING]
        return self._settle(new)

    def _grown(self, path: _Edit, letter: str, role: str, text: str) -> _Edit:
        edit = _Edit(letter, role, text, path)
        path.after.add(edit)
        self._new.append(edit)
        return edit

    def _settle(self, new: dict[int, tuple[int, _Edit]]) -> list[_Edit]:
        """Drop the branches that no path needs any more; return the edits that all paths share."""
        old, self._paths = self._paths, new
        for _, edit in new.values():
            edit.ends += 1
        for _, edit in old.values():
            edit.ends -= 1
        for edit in [*self._new, *(edit for _, edit in old.values())]:
            while edit.before and not edit.after and not edit.ends:
                before, edit.before = edit.before, None
                before.after.discard(edit)
                edit = before
        self._new = []
        done = []
        while len(self._settled.after) == 1 and not self._settled.ends:
            (self._settled,) = self._settled.after
            self._settled.before = None
            done.append(self._settled)
        return done

    def add(self, role: str, text: str, fault: str | None) -> list[_Edit]:
        """``fault``: the turn's first fault, one of ``FAULTS``, or None."""
        moves = [(state, state, EDITS["D"][1], "D", role, text) for state in self._paths]
        if fault not in ("blank", "duplicate"):
            extra = CUT_OFF_COST if fault == "truncated" else 0
            for letter in _NEXT:
                kept = role[:1] == letter
                if kept or letter in _ROLES:
                    edit = ("K", role) if kept else ("R", _ROLES[letter])
                    cost = EDITS[edit[0]][1] + extra
                    moves += [(s, then, cost, *edit, text) for s, then in _NEXT[letter].items() if s in self._paths]
        return self._step(moves)

    def finish(self) -> tuple[int, list[_Edit]]:
        """The cost of the whole repair, and the edits left."""
        paths = [self._paths[s] for s in (_ASSISTANT, _NOTHING) if s in self._paths]
        cost, path = paths[0]
        for total, other in paths[1:]:
            if total < cost or total == cost and _comes_first(other, "", path, ""):
                cost, path = total, other
        left = []
        while path is not self._settled:
            left.append(path)
            path = path.before
        return cost, left[::-1]


def with_faults(conversations: DataFrame) -> DataFrame:
    """``(conv_id, turn, role, text, fault)``: each turn's first fault, or null; a conversation's turns are in order in one partition."""
    rows = conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    ).repartition("conv_id")
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))) > 1
    last = F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))
    fault = F.when(last == "", "blank").when(F.col("again"), "duplicate").when(~last.isin(".", "!", "?"), "truncated")
    return rows.withColumn("again", earlier).withColumn("fault", fault).drop("again").sortWithinPartitions(
        "conv_id", F.asc_nulls_first("turn"), "role", "text"
    )


def _turns(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _in_batches(rows: Iterator[tuple], schema: pa.Schema, most_bytes: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*held), schema)], schema=schema)

    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 64 + len(row[-1] or "")
        if size > most_bytes:
            yield batch()
            held, size = [], 0
    if held:
        yield batch()


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """``(conv_id, turns)`` of rows in order; the turns are read as they are used."""
    return ((key, (turn[1:] for turn in turns)) for key, turns in groupby(_turns(batches), itemgetter(0)))


def repair_turns(conversations: DataFrame) -> DataFrame:
    """The edits of all conversations in order: ``(conv_id, step, edit, role, text)``, deleted turns included."""

    def edits(turns: Iterator[tuple]) -> Iterator[_Edit]:
        repair = Repair()
        for _, role, text, fault in turns:
            yield from repair.add(role, text, fault)
        yield from repair.finish()[1]

    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            (conv_id, step, edit.letter, edit.role, edit.text)
            for conv_id, turns in _conversations(batches)
            for step, edit in enumerate(edits(turns), 1)
        )
        yield from _in_batches(rows, _EDITED)

    return with_faults(conversations).mapInArrow(edited, from_arrow_schema(_EDITED))


def _report(turns: Iterator[tuple]) -> tuple:
    """What ``repair_report`` tells of one conversation; texts go into the digest and are not kept."""
    repair, digest, audit, counts = Repair(), hashlib.sha256(), bytearray(), Counter()
    first = last = before = None
    distinct, start = 0, ""

    def take(edits: list[_Edit]) -> None:
        nonlocal start
        for edit in edits:
            audit.extend(edit.letter.encode())
            if edit.letter != "D":
                digest.update(f"{start}{edit.role}:{edit.text}".encode())
                start = "\n"

    for turn, role, text, fault in turns:
        if turn is not None and turn != last:
            first, last, distinct = turn if first is None else first, turn, distinct + 1
        counts[fault] += 1
        counts["illegal"] += before is not None and before + role[:1] not in SOUND_PAIRS
        before = role[:1]
        take(repair.add(role, text, fault))
    cost, left = repair.finish()
    take(left)
    gaps = last - first + 1 - distinct if distinct else 0
    return gaps, *(counts[x] for x in (*FAULTS, "illegal")), cost, audit.decode(), digest.hexdigest()


def repair_report(conversations: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cost and letters of its repair, and a digest of the repaired turns.

    ``gaps`` counts numbers missing among the turns' numbers, ``illegal`` neighbours whose roles can't follow each other.
    """

    def reported(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _in_batches(((key, *_report(turns)) for key, turns in _conversations(batches)), _REPORT)

    return with_faults(conversations).mapInArrow(reported, from_arrow_schema(_REPORT))
