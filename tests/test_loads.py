"""Loads, replays, ingestion checks and manifest-driven reconciliation on hand-made rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import types as T

from copyproof.operators import catalog as cat
from copyproof.plans import catalog as catalog_jobs

ROWS = "k string, name string, amount decimal(9,2)"


def test_manifest_pairs_reconcile_through_a_loader(spark, tmp_path):
    # Made-up tables and manifest rows for the test.
    a_src = spark.createDataFrame([("1", "x", Decimal("1.00")), ("2", "y", Decimal("2.00"))], ROWS)
    a_tgt = spark.createDataFrame([("1", "x", Decimal("1.00")), ("2", "Y", Decimal("2.00"))], ROWS)
    b_src = spark.createDataFrame([("1", "x", None)], ROWS)
    tables = {"S.A": a_src, "T.A": a_tgt, "S.B": b_src, "T.B": b_src}
    manifest = spark.createDataFrame(
        [("S.A", "K", "", "", "", "", "A", "source", "T.A", ""),
         ("T.A", "K", "", "", "", "", "A", "target", "", "S.A"),
         ("S.B", "k", "WHERE amount IS NULL", "", "", "", "B", "source", "T.B", ""),
         ("T.B", "k", "WHERE amount IS NULL", "", "", "", "B", "target", "", "S.B"),
         ("S.C", "nope", "", "", "", "", "C", "source", "T.C", ""),
         ("T.C", "nope", "", "", "", "", "C", "target", "", "S.C"),
         ("S.D", "k", "", "", "", "", "D", "source", "T.D", "")],
        "table_ref string, keys string, predicate string, exclude_fields string, include_fields string, "
        "groupby_fields string, comparison_pair string, role string, target_table string, source_table string")
    tables["S.C"], tables["T.C"] = b_src, b_src
    out = {r["pair"]: r.asDict() for r in
           catalog_jobs.reconcile_run(spark, manifest, tables.__getitem__, str(tmp_path), "r1").collect()}
    assert out["A"]["changed_keys"] == 1 and out["A"]["has_differences"]
    assert out["B"]["source_rows"] == 1 and not out["B"]["has_differences"]
    assert out["C"]["status"] == "error" and "nope" in out["C"]["error"]
    assert out["D"]["status"] == "missing_target"
    assert out["*"]["status"] == "2 of 4 compared" and out["*"]["source_rows"] == 3
    assert out["*"]["changed_keys"] == 1 and out["*"]["has_differences"] and not out["*"]["same_content"]
