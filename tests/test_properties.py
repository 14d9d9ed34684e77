"""Property checks of the keyed summary against a plain Python computation on random small tables."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from copyproof.operators import reconcile as rc

SCHEMA = "k string, a string, amt decimal(9,2)"

keys = st.sampled_from([None, "1", "2", "3"])
texts = st.sampled_from([None, "x", "NULL", "x ", "X"])
amounts = st.sampled_from([None, Decimal("1.00"), Decimal("1.50"), Decimal("0.00")])
rows = st.lists(st.tuples(keys, texts, amounts), max_size=8)


def expected(src: list[tuple], tgt: list[tuple]) -> dict:
    by_key: dict = {}
    for side, data in (("s", src), ("t", tgt)):
        for r in data:
            by_key.setdefault(r[0], {"s": [], "t": []})[side].append(r)
    both = [k for k, v in by_key.items() if v["s"] and v["t"]]
    return {
        "source_rows": len(src), "target_rows": len(tgt),
        "missing_in_target": sum(1 for v in by_key.values() if v["s"] and not v["t"]),
        "missing_in_source": sum(1 for v in by_key.values() if v["t"] and not v["s"]),
        "changed_keys": sum(1 for k in both if len(set(by_key[k]["s"] + by_key[k]["t"])) > 1),
        "duplicate_keys_source": sum(1 for v in by_key.values() if len(v["s"]) > 1),
        "duplicate_keys_target": sum(1 for v in by_key.values() if len(v["t"]) > 1),
        "same_content": Counter(src) == Counter(tgt),
    }


@settings(max_examples=12, deadline=None)
@given(rows, rows)
def test_summary_matches_definition(spark, src, tgt):
    s, t = spark.createDataFrame(src, SCHEMA), spark.createDataFrame(tgt, SCHEMA)
    got = rc.reconcile_summary(s, t, ["k"]).first().asDict()
    want = expected(src, tgt)
    assert {k: got[k] for k in want} == want
    swapped = rc.reconcile_summary(t, s, ["k"]).first().asDict()
    assert (swapped["missing_in_target"], swapped["missing_in_source"]) == (
        got["missing_in_source"], got["missing_in_target"])
    assert swapped["changed_keys"] == got["changed_keys"]
