"""Function calls in legacy scripts, where brackets must be matched.

Regular expressions alone cannot pair brackets and calls may be nested to any depth, so
this operator steps through a script's words once, in Arrow batches.  Each script is read
on its own.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Literal, quoted name, line comment, block comment, word, blanks, any other character.
TOKENS = re.compile(r"""'(?:[^']|'')*+'?|"[^"]*"?|--[^\n]*|/\*.*?(?:\*/|\Z)|[\w$#]+|\s+|.""", re.DOTALL)

# Functions of the legacy dialect: number of arguments and what the target dialect writes.
CALLS = {
    "NULLIFZERO": (1, "CASE WHEN {0} = 0 THEN NULL ELSE {0} END"),
    "ZEROIFNULL": (1, "COALESCE({0}, 0)"),
    "NVL": (2, "COALESCE({0}, {1})"),
    "INDEX": (2, "LOCATE({1}, {0})"),
    "POSITION": (2, "LOCATE({0}, {1})"),
    "OREPLACE": (3, "REPLACE({0}, {1}, {2})"),
    "TO_DATE": (2, "DATE({0})"),
    "TO_CHAR": (2, "VARCHAR_FORMAT({0}, {1})"),
}
REGISTERS = {"CURRENT_DATE": "CURRENT DATE", "CURRENT_TIMESTAMP": "CURRENT TIMESTAMP", "SYSDATE": "CURRENT TIMESTAMP"}
INTERVAL = re.compile(r"INTERVAL\s*'([0-9]+)'\s*(DAY|MONTH|YEAR|HOUR|MINUTE)\b(?!\s*(?:\(|TO\b))", re.IGNORECASE)


class _Bracket:
    """An open bracket: the call it belongs to, its text so far, its arguments' ends and its open CASE expressions."""

    def __init__(self, call: str | None, head: str):
        self.call, self.head, self.parts, self.ends, self.cases = call, head, [], [], 0

    def text(self) -> str:
        return self.head + "".join(self.parts)

    def rewritten(self) -> str | None:
        """The call in the target dialect, or None when its arguments are not the expected ones."""
        if self.call is None:
            return None
        count, form = CALLS[self.call]
        marks = [mark for _, mark in self.ends]
        if marks != (["IN"] if self.call == "POSITION" else [","] * (count - 1)):
            return None
        args, start = [], 0
        for end in [at for at, _ in self.ends] + [len(self.parts)]:
            words = [p for p in self.parts[start:end] if not p.isspace()]
            # A line comment needs its line end, or it would swallow what follows.
            args.append("".join(self.parts[start:end]).strip() + ("\n" if words and words[-1].startswith("--") else ""))
            start = end + 1
        if not all(args) or (self.call == "TO_DATE" and args[1] != "'YYYY-MM-DD'"):
            return None
        if self.call == "OREPLACE" and args[2].upper() == "NULL":
            args[2] = "''"
        return form.format(*args)


def rewrite_calls(text: str) -> tuple[str, int]:
    """One script with its function calls in the target dialect, and the number of rewritten places."""
    open_, done, before, at = [_Bracket(None, "")], 0, "", 0

    def close_all() -> None:
        for unclosed in open_[1:]:
            open_[0].parts += [unclosed.head, *unclosed.parts]
        del open_[1:]

    while at < len(text):
        found = TOKENS.match(text, at)
        token, at = found.group(), found.end()
        word, top = token.upper(), open_[-1]
        if token.isspace() or token.startswith(("--", "/*")):
            top.parts.append(token)
            continue
        if before != "." and word in CALLS and not (word == "INDEX" and before in ("PRIMARY", "UNIQUE", "CREATE")) \
                and (bracket := re.compile(r"\s*\(").match(text, at)):
            open_.append(_Bracket(word, token + bracket.group()))
            at, before = bracket.end(), "("
            continue
        if before != "." and word == "INTERVAL" and (span := INTERVAL.match(text, found.start())):
            top.parts.append(f"{span[1]} {span[2].upper()}S")
            at, done = span.end(), done + 1
        elif before != "." and word in REGISTERS:
            top.parts.append(REGISTERS[word])
            done += 1
        elif token == "(":
            open_.append(_Bracket(None, token))
        elif token == ")" and len(open_) > 1:
            closed = open_.pop()
            new = closed.rewritten()
            done += new is not None
            open_[-1].parts.append(closed.text() + token if new is None else new)
        else:
            if token == ";":
                close_all()
            elif token == "," or word == "IN" and top.call == "POSITION" and not top.cases:
                top.ends.append((len(top.parts), word))
            top.cases += (word == "CASE") - (word == "END")
            open_[-1].parts.append(token)
        before = word
    close_all()
    return open_[0].text(), done


def converted_calls(text: Column) -> Column:
    """Struct of ``text`` and ``n_rewritten``: function calls rewritten, nested ones included.

    Literals, quoted names, comments and all other text stay as they are.  A call that is
    not closed within its statement, or has other arguments, stays; calls inside it do not.
    """
    def convert(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([(None, 0) if t is None else rewrite_calls(t) for t in texts], columns=["text", "n_rewritten"])

    return F.pandas_udf(convert, "text string, n_rewritten int")(text)
