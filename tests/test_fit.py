"""Values that a target type cannot hold, and groups of linked scripts, on made-up rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from copyproof.operators.fit import misfit_rows, target_types, value_problem
from copyproof.operators.units import linked_groups, migration_units

VALUES = [
    ("VARCHAR", 3, 0, {"abc": None, "ab  ": "too_long", "": None}),
    ("DATE", None, 0, {"2024-02-29": None, "2023-02-29": "malformed", "2024-2-9": "malformed", "0000-01-01": "malformed",
                       "2024-01-01\n": "malformed"}),
    ("TIMESTAMP", None, 6, {"2024-01-01 23:59:59": None, "2024-01-01 23:59:59.123456789": None, "2024-01-01": "malformed",
                            "2024-01-01 24:00:00": "malformed", "2024-13-01 00:00:00": "malformed"}),
    ("DECIMAL", 5, 2, {"-000123.45": None, "1234": "out_of_range", "123.450": None, "1.005": "rounded", "1.": "malformed",
                       " 1": "malformed", "": "malformed", "1234.999": "out_of_range", "0.5": None}),
    ("BYTEINT", None, 0, {"127": None, "-128": None, "128": "out_of_range", "-129": "out_of_range", "+5.00": None, "5.10": "rounded"}),
    ("BIGINT", None, 4, {"9223372036854775807": None, "9223372036854775808": "out_of_range", "9" * 60: "out_of_range", "1.5": "rounded"}),
    ("XML", None, 0, {"anything": None}),
]


def test_problem_of_a_value(spark):
    rows = [(t, n if n is not None else 2**31 - 1, s, v, want) for t, n, s, cases in VALUES for v, want in [*cases.items(), (None, None)]]
    df = spark.createDataFrame(rows, "t string, n int, s int, v string, want string")
    got = df.withColumn("got", value_problem(F.col("v"), F.col("t"), F.col("n"), F.col("s")))
    assert got.where("NOT got <=> want").collect() == []


def test_rows_keep_all_their_faults(spark):
    inventory = spark.createDataFrame(
        [("source", "A", "T", c, "VARCHAR", i, 50, None) for i, c in enumerate(["x", "Y", "only_here"])]
        + [("target", "B", "T", "X", "SMALLINT", 1, None, None), ("target", "B", "T", "y", "VARCHAR", 2, 2, None),
           ("target", "B", "T", "Y", "VARCHAR", 3, None, None)],
        "system string, schema_name string, table_name string, column_name string, data_type string, ordinal int, length int, scale int")
    rows = spark.createDataFrame(
        [("A.T", [("x", "70000"), ("Y", "abc"), ("only_here", "z" * 99), ("y", "not this name")]), ("A.T", [("x", "1"), ("Y", None)]),
         ("B.T", [("x", "q")]), ("A.T", [("x", "q"), ("x", "r")]), ("A.T", [])],
        "table_ref string, cells array<struct<name string, value string>>")
    got = misfit_rows(rows, target_types(inventory)).collect()
    assert sorted([tuple(f) for f in r["faults"]] for r in got) == [
        [("x", "malformed"), ("x", "malformed")], [("x", "out_of_range"), ("Y", "too_long")]]


def _roots(pairs):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in pairs:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {x: find(x) for x in root}


@pytest.mark.parametrize("kind", ["random", "chain", "star", "none"])
def test_linked_groups_match_a_plain_walk(spark, kind):
    rng = random.Random(5)
    shuffled = rng.sample(range(300), 300)
    pairs = {"random": [(rng.randrange(200), rng.randrange(200)) for _ in range(130)], "chain": list(zip(shuffled, shuffled[1:])),
             "star": [(150, i) for i in range(300)], "none": []}[kind]
    got = {r["id"]: r["group_id"] for r in linked_groups(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == {x: r for x, r in _roots(pairs).items() if x != r}


def test_scripts_form_units_by_their_tables(spark):
    scripts = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 5, 5, 6)], "script_id long")
    uses = spark.createDataFrame([(6, "A"), (3, "A"), (3, "B"), (2, "B"), (2, "B"), (4, "C"), (4, "D")], "script_id long, object_name string")
    got = sorted(tuple(r) for r in migration_units(scripts, uses).collect())
    assert got == [(1, 1, 1, 0), (2, 2, 3, 2), (3, 2, 3, 2), (4, 4, 1, 2), (5, 5, 1, 0), (6, 2, 3, 2)]
