"""Personal data: base spans against plain searches, wider spans by their votes.  All addresses and numbers are made up."""

from __future__ import annotations

import random
import re
import time

from copyproof.llm.pii import base_spans, personal_data, wider_spans

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def valid(kind: str, span: str) -> bool:
    digits = [int(c) for c in re.sub("[^0-9]", "", span)]
    if kind == "card":
        doubled = [d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or kind == "ip" and max(map(int, span.split("."))) <= 255 or kind == "phone" and 9 <= len(digits) <= 15


def test_base_spans_are_those_of_plain_searches():
    rng, cards = random.Random(3), 0
    parts = ["a", "b.c", "@", ".", "_", "1", "255", "256", "+", "(", " ", "-", "x@y.z", "+1 555 123 99", "é", "4111 1111 ", "0000-", "11"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 14)))
        expected = [(*m.span(), kind) for kind, p in PATTERNS.items() for m in re.finditer(p, text) if valid(kind, m[0])]
        assert sorted(base_spans(text)) == sorted(expected), text
        cards += any(s[2] == "card" for s in expected)
    assert cards > 100


def test_long_texts_take_linear_time():
    start = time.process_time()
    for text in ("@ab.cd " * 1_000_000, "ab@" * 1_000_000, "1-" * 1_000_000, "call 555-123-4567, " * 100_000):
        wider_spans(text, base_spans(text))
    assert time.process_time() - start < 60


def test_labelers_accept_and_refuse_wider_spans(spark):
    rng = random.Random(4)

    def number(form: str) -> str:
        return re.sub("#", lambda _: str(rng.randint(0, 9)), form)

    kinds = [("write to ann (at) host.org now", True), ("ann (at) host.org", True), ("call (###) ###-####", True), ("phone ###-###-####", True),
             ("order ###-###-#### shipped", False), ("see invoice ###-###-####", False), ("then ###-###-#### of them", False),
             ("mail joe@host.com", False), ("reach +1 555 ### ####", False), ("at one (at) two.three", False)]
    for size in (1, 100):
        rows = [(i, number(text), real) for i, (text, real) in enumerate(kinds * size)]
        table = spark.createDataFrame([(i, t, "c", "d") for i, t, _ in rows], "doc_id int, text string, base string, kind string")
        got = {r["doc_id"]: len(r["spans"]) > len(r["base"]) for r in personal_data(table).collect()}
        assert {(rows[i][1] if size == 1 else i % len(kinds)) for i, more in got.items() if more != rows[i][2]} == set()


def test_positions_and_odd_rows(spark):
    texts = ["card 4111 1111 1111 1111 and 4111111111111112", "é mail joe (at) host.org now", "", None]
    table = spark.createDataFrame(enumerate(texts), "doc_id int, text string")
    got = personal_data(table).orderBy("doc_id").collect()
    assert [[tuple(s) for s in r["base"]] for r in got] == [[("card", 5, 24)], [], [], []]
    assert [[tuple(s) for s in r["spans"]] for r in got] == [[("card", 5, 24)], [("email", 7, 24)], [], []]
    assert personal_data(table.limit(0)).count() == 0
