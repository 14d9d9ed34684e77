"""Repair the turn structure of conversations by alignment with an alternating grammar.

A conversation is well formed when it is empty, or consists of user and assistant turns in
turn, with at most one system turn before them.  The turns are aligned with the grammar's
string of each feasible length (Wagner-Fischer), within a band that follows from the cost
of the best alignment so far (Ukkonen).  The edits are read back from each alignment, and
the cheapest ones win; of equally cheap ones the first in alphabetical order.

Long conversations are aligned piece by piece: a piece gives the best edits for each role
that may be due before and after it, and those of successive pieces are put together.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Costs of the edits; keeping or changing the role of a turn that breaks off costs ``OPEN`` more.
CHANGE, DROP, INSERT, OPEN = 1, 2, 5, 5
ROLES = {"u": "user", "a": "assistant"}
#: What may come next: anything, a user turn because a system turn went before, a user or an assistant turn.
START, FIRST, USER, ASSISTANT = range(4)

_FAR = 1 << 60


def faults(turns: list[tuple[str, str]]) -> str:
    """The first fault of each (role, text): ``b`` blank, ``d`` a repeat of an earlier turn, ``t`` breaking off; ``.`` for none."""
    seen: set[tuple[str, str]] = set()
    out = []
    for turn in turns:
        last = turn[1].rstrip(" \t\n\v\f\r")[-1:]
        out.append("b" if not last else "d" if turn in seen else "." if last in ".!?" else "t")
        seen.add(turn)
    return "".join(out)


def aligned(roles: str, faulty: str, target: str, most: int) -> tuple[int, str] | None:
    """Cost and edits (K, R, D, I) that turn the roles into ``target``, unless they cost over ``most``.

    ``best[i][j]`` is the cost of the turns from ``i`` on against the target from ``j`` on.
    Cells whose surplus of turns or of roles alone would cost too much are left out.
    """
    n, m = len(roles), len(target)

    def least(surplus: int) -> int:
        return DROP * surplus if surplus > 0 else -INSERT * surplus

    best = [dict[int, int]() for _ in range(n + 1)]
    low, high = -(most // INSERT), most // DROP
    for i in range(n, -1, -1):
        row, below = best[i], best[i + 1] if i < n else {}
        for j in range(min(m, i - low), max(0, i - high) - 1, -1):
            if least(i - j) + least(n - i - m + j) > most:
                continue
            cost = 0 if i == n and j == m else _FAR
            if i < n:
                cost = below.get(j, _FAR) + DROP
                if j < m and faulty[i] not in "bd" and (roles[i] == target[j] or target[j] != "s"):
                    cost = min(cost, below.get(j + 1, _FAR) + (roles[i] != target[j]) * CHANGE + (faulty[i] == "t") * OPEN)
            if j < m and target[j] != "s":
                cost = min(cost, row.get(j + 1, _FAR) + INSERT)
            row[j] = cost
    total = best[0].get(0, _FAR)
    if total > most:
        return None
    i = j = 0
    edits = []
    while i < n or j < m:
        cost = best[i][j]
        if i < n and best[i + 1].get(j, _FAR) + DROP == cost:
            edit = "D"
        elif j < m and target[j] != "s" and best[i].get(j + 1, _FAR) + INSERT == cost:
            edit = "I"
        else:
            edit = "K" if roles[i] == target[j] else "R"
        edits.append(edit)
        i, j = i + (edit != "I"), j + (edit != "D")
    return total, "".join(edits)


def _targets(before: int, length: int, system: bool) -> Iterator[tuple[str, int]]:
    """The strings of ``length`` roles that may follow ``before``, each with what may come after it."""
    turns = "ua" * (length // 2 + 1)
    if not length:
        yield "", before
    elif before == ASSISTANT:
        yield turns[1:length + 1], USER if length % 2 else ASSISTANT
    else:
        yield turns[:length], ASSISTANT if length % 2 else USER
        if before == START and system:
            yield f"s{turns[:length - 1]}", FIRST if length == 1 else USER if length % 2 else ASSISTANT


def best_edits(roles: str, faulty: str, before: int) -> dict[int, tuple[int, str]]:
    """For each thing that may come after these turns: the least cost, and the first edits of that cost."""
    n, out = len(roles), {}
    kept = n - faulty.count("b") - faulty.count("d")
    # To be able to end anywhere takes three more roles than there are turns at most.
    for length in sorted(range(n + 4), key=lambda k: abs(k - kept)):
        for target, after in _targets(before, length, "s" in roles):
            most = out[after][0] if after in out else DROP * n + INSERT * length
            if DROP * (n - min(kept, length)) + INSERT * max(0, length - kept) <= most:
                found = aligned(roles, faulty, target, most)
                out[after] = min(filter(None, (out.get(after), found)), default=None) or (_FAR, "")
    return {after: found for after, found in out.items() if found[0] < _FAR}


def repair_edits(roles: str, faulty: str, piece: int = 24) -> tuple[int, str]:
    """Least cost and first edits for a whole conversation, ``piece`` turns at a time."""
    states = {START: (0, "")}
    for at in range(0, len(roles), piece):
        ahead: dict[int, tuple[int, str]] = {}
        for before, (cost, edits) in states.items():
            for after, (more, next_edits) in best_edits(roles[at:at + piece], faulty[at:at + piece], before).items():
                found = cost + more, edits + next_edits
                ahead[after] = min(ahead.get(after, found), found)
        states = ahead
    return min(states[s] for s in (START, USER) if s in states)


def repaired(turns: list[tuple[str, str]], edits: str) -> list[tuple[str, str]]:
    """The turns (role, text) after the edits."""
    out: list[tuple[str, str]] = []
    left, due = iter(turns), "u"
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(left)
        if edit == "D":
            continue
        if edit == "K" and role[:1] == "s" and not out:
            out.append((role, text))
            continue
        out.append((role if edit == "K" else ROLES[due], text))
        due = "a" if due == "u" else "u"
    return out


def repair_conversations(rows: DataFrame, id_column: str = "conv_id", turn_column: str = "turn",
                         role_column: str = "role", text_column: str = "text") -> DataFrame:
    """One row per conversation: its id, ``gaps``, counts of faults, ``cost``, ``audit`` and the repaired ``turns``.

    ``gaps`` counts the missing turn numbers, ``blank``, ``duplicate`` and ``truncated`` the turns by their
    first fault, ``illegal`` the neighbours whose roles may not follow each other, and ``audit`` has one letter
    for each edit: K keep, R change the role, D drop, I insert an empty turn.

    Turns are taken by number, missing numbers first, equal ones by role and text.  A missing role or text
    counts as one space.  Rows without a conversation id are one conversation; other columns are ignored.
    A conversation is handled as one record, as its audit and its repaired turns are one value each.
    """
    turn = F.struct(F.col(turn_column).cast("long").alias("turn"),
                    F.coalesce(F.col(role_column).cast("string"), F.lit(" ")).alias("role"),
                    F.coalesce(F.col(text_column).cast("string"), F.lit(" ")).alias("text"))
    whole = rows.groupBy(F.col(id_column)).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    numbers = F.col("turns.turn")
    gaps = F.coalesce(F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(F.array_distinct(F.array_compact(numbers))), F.lit(0))
    counts = ("blank", "duplicate", "truncated", "illegal", "cost")
    result = pa.struct([*((c, pa.int64()) for c in counts), ("audit", pa.string()),
                        ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])

    def repair(column: pa.Array) -> pa.Array:
        out, edits_of = [], lru_cache(100_000)(repair_edits)
        for conversation in column:
            turns = [(t["role"], t["text"]) for t in conversation.as_py()]
            roles, faulty = "".join(r[:1] or " " for r, _ in turns), faults(turns)
            cost, audit = edits_of(roles, faulty)
            illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
            out.append({"blank": faulty.count("b"), "duplicate": faulty.count("d"), "truncated": faulty.count("t"),
                        "illegal": illegal, "cost": cost, "audit": audit,
                        "turns": [{"role": r, "text": t} for r, t in repaired(turns, audit)]})
        return pa.array(out, result)

    kind = ", ".join(f"{c}: bigint" for c in counts)
    fixed = F.arrow_udf(repair, f"struct<{kind}, audit: string, turns: array<struct<role: string, text: string>>>")
    return (whole.select(id_column, gaps.alias("gaps"), fixed(F.transform("turns", lambda t: t.dropFields("turn"))).alias("fixed"))
            .select(id_column, "gaps", "fixed.*"))
