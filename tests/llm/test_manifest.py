"""Merkle proofs against a tree built level by level, on made-up rows."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
from pyspark.sql import functions as F

from copyproof.llm.manifest import DIGITS, append_log, folded_root, log_places, merkle_proofs, row_digest


def digest(*texts: str) -> str:
    return sha256("".join(texts).encode()).hexdigest()


def tree(leaves: list[str], height: int | None = None) -> list[list[str]]:
    """All levels, from the leaves up."""
    levels = [leaves]
    while len(levels[-1]) > 1 if height is None else len(levels) <= height:
        levels.append([digest(*levels[-1][i:i + 2]) for i in range(0, len(levels[-1]), 2)])
    return levels


def test_log_places_are_those_of_the_nodes():
    for leaves in range(1, 40):
        for height in {(leaves - 1).bit_length(), 7}:
            levels = tree([digest(str(i)) for i in range(leaves)], height)
            log = append_log([x.encode() for x in levels[0]], height).decode()
            for level, nodes in enumerate(levels):
                at = log_places(level, np.arange(len(nodes)), leaves)
                assert [log[i * DIGITS:(i + 1) * DIGITS] for i in at] == nodes
            assert len(log) == DIGITS * sum(map(len, levels))


def test_row_digest(spark):
    row = spark.createDataFrame([(7, None, "é", "")], "a int, b string, c string, d string").select(row_digest("a", "b", "c", "d"))
    assert row.first()[0] == digest("1:7-2:é0:")


def test_proofs_lead_to_the_root(spark):
    sizes = {None: 1, "a": 70, "b": 3, "é": 16, "Z": 17}
    rows = [(i if i % 9 else None, group, digest(f"{group}{i}"), "p", i) for group, n in sizes.items() for i in range(n)]
    rows.append(rows[-1])
    table = spark.createDataFrame(rows, "id int, lang string, leaf string, proof string, tree int").repartition(5)
    got = merkle_proofs(table, "id", "lang", bits=2).withColumn("folded", folded_root(F.col("leaf"), F.col("proof"))).collect()
    subroots = {}
    for group in sizes:
        own = sorted((r[0] is not None, r[0] or 0, r[2]) for r in rows if r[1] == group)
        subroots[group] = tree([leaf for *_, leaf in own])[-1][0]
    root = tree([subroots[g] for g in sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))])[-1][0]
    assert sorted((r["id"] or -1, str(r["lang"]), r["leaf"], r["tree"]) for r in got) == sorted((r[0] or -1, str(r[1]), r[2], r[4]) for r in rows)
    assert all((r["subroot"], r["root"], r["folded"]) == (subroots[r["lang"]], root, root) for r in got)
    other = merkle_proofs(table, "id", bits=3).select(folded_root(F.col("leaf"), F.col("proof")), "root").distinct().collect()
    assert len(other) == 1 and other[0][0] == other[0][1] != root
    assert merkle_proofs(table.limit(0), "id", "lang").count() == 0
