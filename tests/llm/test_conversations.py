"""Conversation repair against trying every edit, on conversations made up for the test."""

from __future__ import annotations

import random
import re

from copyproof.llm.conversations import faults, repair_conversations, repair_edits, repaired

SCHEMA = "conv_id long, turn long, role string, text string, cost string, turns int"


def cheapest(roles: str, faulty: str) -> tuple[int, str]:
    """Breadth over all edits, with up to two insertions."""
    found = {(0, "", "")}
    for at in range(len(roles) + 1):
        for _ in range(2):
            found |= {(c + 5, e + "I", out + r) for c, e, out in found for r in "ua" if e.count("I") < 2}
        if at == len(roles):
            break
        role, fault, after = roles[at], faulty[at], set()
        for c, e, out in found:
            after.add((c + 2, e + "D", out))
            if fault not in "bd":
                more = 5 * (fault == "t")
                after |= {(c + more, e + "K", out + role), *((c + 1 + more, e + "R", out + r) for r in "ua")}
        found = after
    return min((c, e) for c, e, out in found if re.fullmatch("(s?(ua)+)?", out))


def test_edits_are_the_cheapest():
    rng = random.Random(1)
    for n in [0, 1, 2, 3, 4, 5] * 12:
        roles, faulty = "".join(rng.choices("suaux", k=n)), "".join(rng.choices("...tbd", k=n))
        best = cheapest(roles, faulty)
        assert repair_edits(roles, faulty) == best, (roles, faulty)
        assert repair_edits(roles, faulty, piece=2) == best, (roles, faulty)


def test_long_conversations_are_put_together_from_pieces():
    rng = random.Random(2)
    for _ in range(5):
        roles, faulty = "s" + "".join(rng.choices(["ua", "u", "a", "x"], [9, 1, 1, 1], k=25)), ""
        faulty = "".join(rng.choices(".tb", [9, 1, 1], k=len(roles)))
        assert repair_edits(roles, faulty, piece=7) == repair_edits(roles, faulty, piece=100)
    cost, edits = repair_edits("ua" * 3000 + "u", "." * 6001)
    assert (cost, len(edits), edits.count("D")) == (2, 6001, 1)


def test_faults_and_edits():
    turns = [("user", "Hi."), ("user", "Hi."), ("assistant", " \n"), ("assistant", "and then"), ("user", "Why? \t")]
    assert faults(turns) == ".dbt."
    assert repaired([("system", "S."), ("assistant", "A."), ("x", "X.")], "KIKD") == [("system", "S."), ("user", ""), ("assistant", "A.")]


def test_conversations_with_odd_rows(spark):
    rows = [(1, 0, "user", "Hi."), (1, 3, "assistant", "Yes."), (2, None, None, None), (2, None, "user", "x" * 100_000),
            (None, 5, "user", "A?"), (None, 6, "", ""), (3, 1, "assistant", "B!"), (3, 1, "assistant", "B!")]
    table = spark.createDataFrame([(*r, "c", 7) for r in rows], SCHEMA)
    got = {r["conv_id"]: r for r in repair_conversations(table).collect()}
    seen = {i: (r["gaps"], r["blank"], r["duplicate"], r["truncated"], r["illegal"], r["cost"], r["audit"]) for i, r in got.items()}
    assert seen == {1: (2, 0, 0, 0, 0, 0, "KK"), 2: (0, 1, 0, 1, 1, 4, "DD"), None: (0, 1, 0, 0, 1, 4, "DD"), 3: (0, 0, 1, 0, 1, 4, "DD")}
    assert [tuple(t) for t in got[1]["turns"]] == [("user", "Hi."), ("assistant", "Yes.")] and got[2]["turns"] == []
    assert repair_conversations(table.limit(0)).count() == 0
