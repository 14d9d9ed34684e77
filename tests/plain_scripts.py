"""A plain walk through one script's words that lists its tables and procedures, to compare with."""

from __future__ import annotations

from copyproof.operators.script_calls import TOKENS
from copyproof.operators.script_tables import LIST_ENDS, NOT_ALIASES


def used_objects(text: str) -> set[tuple[str, str]]:
    """(object, usage) for the tables that one script reads or writes and the procedures it calls."""
    words = [t[1:-1] if t[0] == '"' else t for t in TOKENS.findall(text)
             if not t.isspace() and not t.startswith(("--", "/*", "'"))]
    found, aliases, updated = set(), {}, set()
    # Per open bracket: whether a query started in it, and whether a comma leads to another table.
    levels, wanted, at = [[True, False]], None, 0
    while at < len(words):
        word, before, at = words[at].upper(), words[at - 1].upper() if at else "", at + 1
        level = levels[-1]
        if word == ";":
            found |= {(aliases[name], "write") for name in updated if name in aliases}
            levels, wanted, aliases, updated = [[True, False]], None, {}, set()
        elif word == "(":
            levels.append([False, wanted == "read"])
            wanted = wanted if wanted == "read" else None
        elif word == ")":
            if len(levels) > 1:
                levels.pop()
            wanted = None
        elif word == ",":
            wanted = "read" if level[1] else None
        elif word in ("FROM", "JOIN", "USING"):
            if word != "FROM" or level[0]:
                wanted, level[1] = ("write" if before == "DELETE" else "read"), True
        elif word == "INTO":
            wanted = "write" if before in ("INSERT", "MERGE") else None
        elif word == "UPDATE":
            wanted = "write"
        elif word == "TABLE":
            leading = [w.upper() for w in words[max(0, at - 5):at - 1]]
            wanted = "write" if "CREATE" in leading and ";" not in leading[leading.index("CREATE"):] else None
        elif word == "CALL":
            wanted = "call"
        elif word in LIST_ENDS:
            level[0], level[1], wanted = level[0] or word in ("SELECT", "SEL"), False, None
        elif wanted:
            name = [word]
            while words[at:at + 1] == ["."] and at + 1 < len(words):
                name.append(words[at + 1].upper())
                at += 2
            if len(name) > 1:
                found.add((".".join(name), wanted))
                alias = at + (words[at:at + 1] != [] and words[at].upper() == "AS")
                if wanted != "call" and alias < len(words) and words[alias].upper() not in NOT_ALIASES:
                    aliases[words[alias].upper()] = ".".join(name)
            elif before == "UPDATE":
                updated.add(word)
            wanted = None
    return found | {(aliases[name], "write") for name in updated if name in aliases}
