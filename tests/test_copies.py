"""What became of rows, columns, keys and tables of a copy, against brute force on small rows made up for the test."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from copyproof.operators.copies import changed_counterparts, difference_groups, similar_columns
from copyproof.operators.keys import key_ranges, minimal_keys
from copyproof.operators.many_tables import compare_tables
from tests.compare import rows_of


def test_minimal_keys_are_all_found(spark):
    rng = random.Random(1)
    for columns, most in ((6, 9), (5, 3), (4, 40)):
        rows = [tuple(rng.choice([None, *range(most)]) if c == 1 else rng.randrange(most) for c in range(columns)) for _ in range(60)]
        table = spark.createDataFrame(rows + rows[:9], ", ".join(f"c{i} int" for i in range(columns)))
        different, keys = set(rows), []
        for size in (1, 2, 3):
            for s in combinations(range(columns), size):
                values = [tuple(r[i] for i in s) for r in different]
                if not any(set(k) <= set(s) for k in keys) and len(set(values)) == len(values) and not any(None in v for v in values):
                    keys.append(s)
        assert minimal_keys(table) == [tuple(f"c{i}" for i in k) for k in keys]
    assert minimal_keys(table.limit(0)) == []


@pytest.mark.parametrize("often", [0, 700, 5000])
def test_key_ranges_are_even(spark, often):
    rng = random.Random(2)
    keys = ["".join(rng.choices("abé", k=rng.randint(1, 9))) for _ in range(3000)] + ["abc"] * often + [None] * 50
    got = key_ranges(spark.createDataFrame([(k,) for k in keys], "k string").repartition(4), "k")
    assert len(got) <= 16 and got[0][0] is None and got[-1][1] is None and sum(n for *_, n in got) == len(keys)
    for (low, high, n), following in zip(got, [*got[1:], None]):
        own = [k for k in keys if (low is None or k is not None and k >= low) and (high is None or k is None or k < high)]
        assert len(own) == n > 0 and (n <= -(-len(keys) // 8) or len(set(own)) == 1)
        assert following is None or following[0] == high


def test_key_ranges_of_few_keys(spark):
    for keys in ([], ["a"], ["a"] * 9, ["a", "b"], [""] * 3 + ["x"] * 40):
        got = key_ranges(spark.createDataFrame([(k,) for k in keys], "k string"), "k")
        assert sum(n for *_, n in got) == len(keys) and len(got) == len(set(keys))


def test_changed_rows_find_their_copies(spark):
    rng = random.Random(3)
    columns = "id string, a string, b decimal(9,2), c int"
    source = [(str(i), rng.choice(["x", "y", None]), rng.randrange(3), rng.randrange(2)) for i in range(60)]
    other = [None, ["x", "z", None], [None, 0, 1, 2], [None, 0, 1, 2]]
    target = [tuple(rng.choice(other[k]) if k and rng.random() < 0.2 else v for k, v in enumerate(r)) for r in source if rng.random() < 0.9]
    target += [("mistyped", *source[5][1:])] * 2

    def frame(rows):
        return spark.createDataFrame([(r[0], r[1], None if r[2] is None else str(r[2]), r[3]) for r in rows],
                                     "id string, a string, b string, c int").selectExpr("id", "a", "cast(b as decimal(9,2)) b", "c")

    expected = []
    for s in set(source) - set(target):
        found = sorted((("id", "a", "b", "c")[k], t[k] is not None, "" if t[k] is None else str(t[k]), s[k])
                       for t in set(target) - set(source) for k in range(4) if all((s[i] == t[i]) == (i != k) for i in range(4)))
        first = found[0] if found else None
        expected.append((s[0], len(found), first and first[0], first and (None if first[3] is None else str(first[3])), first and (first[2] if first[1] else None)))
    got = changed_counterparts(frame(source), frame(target).selectExpr("c", "cast(b as decimal(11,3)) b", "a", "id"))
    assert sorted(map(str, map(tuple, got.select("id", "n_counterparts", "field", "source_value", "target_value").collect()))) == sorted(map(str, expected))
    assert changed_counterparts(frame(source), frame(source)).count() == 0


def test_similar_columns_are_matched_once(spark):
    source = spark.createDataFrame([(i, str(i % 7), "x", None) for i in range(50)], "n int, d string, one string, none string")
    target = spark.createDataFrame([("x", i + 5, str(i % 8), "x") for i in range(50)], "c1 string, c2 int, c3 string, c4 string")
    assert rows_of(similar_columns(source, target)) == rows_of(spark.createDataFrame(
        [("n", "c2", 45 / 55), ("d", "c3", 7 / 8), ("one", "c1", 1.0), ("none", None, None), (None, "c4", None)],
        "source_column string, target_column string, similarity double"))


def test_planted_faults_rank_first(spark):
    rows = [(i, "AB"[i % 2], ("w", "v", None)[i % 3], i % 5) for i in range(300)]
    copy = [(i, d, j, -1 if d == "A" and j is None else n) for i, d, j, n in rows]
    columns = "id int, dept string, job string, n int"
    got = difference_groups(spark.createDataFrame(rows, columns), spark.createDataFrame(copy, columns), ["id"], ["dept", "job"]).collect()
    assert [(r["group_columns"], r["dept"], r["job"], r["n_rows"], r["n_faulty"]) for r in got if r["place"] == 1] == [("dept,job", "A", None, 50, 50)]
    assert Counter(r["group_columns"] for r in got) == {"dept": 1, "job": 1, "dept,job": 1}


def test_many_tables_in_one_plan(spark):
    def row(table, **cells):
        return table, [(k, v) for k, v in cells.items()]

    rows = [row("S.A", ID="1", X="a"), row("S.A", ID="2", X="b"), row("S.A", ID="3", X=None), row("T.A", id="1", x="a"), row("T.A", id="2", x="B"),
            row("T.A", id="4", x="c"), row("S.B", V="1", W="1"), row("T.B", W="1", V="1"), row("T.B", W="1", V="1"),
            row("S.C", ID="1", X="a"), row("S.D", A="1", B="x"), row("T.D", A="1", B="y")]
    table = spark.createDataFrame(rows, "table_ref string, cells array<struct<name: string, value: string>>")
    pairs = [("a", "S.A", "T.A", [], None, []), ("b", "S.B", "T.B", ["nope"], [], []), ("c", "S.C", "T.C", ["id"], [], []),
             ("d", "S.D", "T.D", ["a"], [], ["b"]), ("e", "S.D", "T.D", ["a"], ["a", "b"], []), ("f", "S.X", "T.X", [], [], [])]
    kinds = "pair string, source_ref string, target_ref string, keys array<string>, include_fields array<string>, exclude_fields array<string>"
    got = {r["pair"]: tuple(r)[3:] for r in compare_tables(spark.createDataFrame(pairs, kinds), table).collect()}
    assert got == {"a": (3, 3, 1, 1, 1, "different"), "b": (1, 2, 0, 0, 0, "equal"), "c": (1, 0, 1, 0, 0, "failed"), "d": (1, 1, 0, 0, 0, "equal"),
                   "e": (1, 1, 0, 0, 1, "different"), "f": (0, 0, 0, 0, 0, "failed")}


def test_only_keys_are_verified_on_all_rows(spark, monkeypatch):
    from copyproof.operators import keys

    verified, repeating = [], keys._repeating

    def spy(rows, sets, *slices):
        verified.extend([] if slices else sets)
        return repeating(rows, sets, *slices)

    monkeypatch.setattr(keys, "_repeating", spy)
    # One value in twenty-five of column b occurs twice: too few for an estimate to rule it out.
    table = spark.range(20_000).selectExpr("id as a", "if(id % 25 = 0, id + 1, id) as b")
    assert minimal_keys(table) == [("a",)] and verified == [("a",)]
