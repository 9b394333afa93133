"""The repair search against a plain one over all edits. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random

from airshed.llm.chat_repair import Repair, repair_report, repair_turns

SCHEMA = "conv_id long, turn long, role string, text string, fault string, step int"


def brute_force(turns):
    """``(cost, letters, repaired)`` by trying every edit; ``turns``: ``(role, text, fault)``."""
    results = []

    def extend(at, inserted, letters, rows, cost, state):
        follows = {"": "su", "s": "u", "u": "a", "a": "u"}[state]
        if at == len(turns) and state in ("", "a"):
            results.append((cost, letters, "\n".join(rows)))
        if cost > 3 * len(turns):
            return
        if inserted < 2:
            for role in ("user", "assistant"):
                if role[0] in follows:
                    extend(at, inserted + 1, letters + "I", [*rows, f"{role}:"], cost + 2, role[0])
        if at == len(turns):
            return
        role, text, fault = turns[at]
        extend(at + 1, 0, letters + "D", rows, cost + 3, state)
        if fault in ("blank", "duplicate"):
            return
        cut = fault == "truncated"
        if role[:1] and role[0] in follows:
            extend(at + 1, 0, letters + "K", [*rows, f"{role}:{text}"], cost + cut, role[0])
        for other in ("user", "assistant"):
            if other[0] in follows:
                extend(at + 1, 0, letters + "R", [*rows, f"{other}:{text}"], cost + 2 + cut, other[0])

    extend(0, 0, "", [], 0, "")
    return min(results)


def repaired(turns):
    repair, edits = Repair(), []
    for turn in turns:
        edits += repair.add(*turn)
    cost, left = repair.finish()
    edits += left
    return cost, "".join(e.letter for e in edits), "\n".join(f"{e.role}:{e.text}" for e in edits if e.letter != "D")


def test_repair_is_the_cheapest_and_first():
    draw = random.Random(5)
    faults = [None, None, None, "truncated", "blank", "duplicate"]
    for _ in range(1500):
        turns = [(draw.choice(["user", "assistant", "system", "tool", ""]), str(i), draw.choice(faults)) for i in range(draw.randint(0, 5))]
        assert repaired(turns) == brute_force(turns), turns


def test_settled_turns_leave_memory():
    for roles in (["user", "assistant"], ["tool", "user"], ["user", "user", "assistant"], ["system", "user"]):
        repair, settled, most = Repair(), 0, 0
        for i in range(3000):
            settled += len(repair.add(roles[i % len(roles)], "x", None))
            most = max(most, max(edit.depth for _, edit in repair._paths.values()) - settled)
        assert most < 5, roles


def test_report_of_faulty_conversations(spark):
    rows = [
        (1, 0, "user", "Hi.", "x", 7), (1, 1, "assistant", "Hello!", None, None),  # sound
        (2, 5, "user", "Who?", None, None), (2, 5, "user", "Who?", None, None), (2, 8, "assistant", "Me", None, None),
        (3, None, None, None, None, None), (3, 2, "system", " \n", None, None),
        (None, 1, "assistant", "So. \n", None, None),
    ]
    found = {r.conv_id: tuple(r)[1:] for r in repair_report(spark.createDataFrame(rows, SCHEMA)).collect()}

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KK", digest("user:Hi.\nassistant:Hello!")),
        2: (2, 0, 1, 1, 1, 4, "KDK", digest("user:Who?\nassistant:Me")),
        3: (0, 2, 0, 0, 1, 6, "DD", digest("")),
        None: (0, 0, 0, 0, 0, 2, "IK", digest("user:\nassistant:So. \n")),
    }
    edits = repair_turns(spark.createDataFrame(rows, SCHEMA)).filter("conv_id = 2").orderBy("step").collect()
    assert [tuple(r)[1:] for r in edits] == [(1, "K", "user", "Who?"), (2, "D", "user", "Who?"), (3, "K", "assistant", "Me")]
    assert repair_report(spark.createDataFrame([], SCHEMA)).collect() == []
