"""Column functions and small helpers on hand-made rows."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from copyproof.functions import legacy as lg
from copyproof.operators.catalog import glob_regex
from copyproof.sources.tables import string_range_predicates


def test_glob_patterns_match_whole_names_without_case():
    rx = re.compile(glob_regex("ledger*").replace("(?is)", ""), re.I | re.S)
    assert rx.match("LEDGER_2024") and rx.match("ledger") and not rx.match("old_ledger")
    rx = re.compile(glob_regex("a?c.d").replace("(?is)", ""), re.I | re.S)
    assert rx.match("abc.d") and not rx.match("abcxd") and not rx.match("ac.d")


def test_range_predicates_cover_every_value_once(spark):
    rows = [(None,), ("",), ("0001",), ("0050",), ("0099",), ("0100",), ("9999",), ("zz",)]
    df = spark.createDataFrame(rows, "k string")
    preds = string_range_predicates("k", ["0050", "0100"])
    counts = [df.filter(F.expr(p)).count() for p in preds]
    assert sum(counts) == len(rows) and all(c > 0 for c in counts)


def test_normalize_identifier_rules(spark):
    # Made-up tax ids for the test, one per rule.
    cases = [
        ("NL123456789B01", "NL", "123456789"),
        ("123456789B01xx", "BE", "123456789"),
        ("1234567890V1", "DE", "234567890"),
        ("00123456789", "BE", "123456789"),
        ("812345678", "NL", "812345678"),
        ("01234567", "NL", "001234567"),
        ("1234567", "NL", "001234567"),
        ("123456789.0", "AT", "123456789"),
        ("1234567.0", "AT", "001234567"),
        ("N° 8.123-456 78", "NL", "812345678"),
        ("ABC", "NL", None),
    ]
    df = spark.createDataFrame(cases, "raw string, country string, want string")
    got = df.select("want", lg.normalize_identifier(F.col("raw"), F.col("country")).alias("got")).collect()
    assert [r["got"] for r in got] == [c[2] for c in cases]


def test_months_crossed_and_masks(spark):
    df = spark.createDataFrame([("2024-01-31", "2024-02-01"), ("2024-01-01", "2024-01-31"),
                                ("2023-12-31", "2024-01-01")], "a string, b string")
    out = df.select(lg.months_crossed(F.to_date("a"), F.to_date("b")).alias("m"),
                    lg.years_crossed(F.to_date("a"), F.to_date("b")).alias("y")).collect()
    assert [(r["m"], r["y"]) for r in out] == [(1, 0), (0, 0), (1, 1)]
    assert lg.mask_to_pattern("YYYY-MM-DD HH24:MI:SS") == "yyyy-MM-dd HH:mm:ss"
    assert lg.mask_to_pattern("DD-MM-YYYY") == "dd-MM-yyyy"
