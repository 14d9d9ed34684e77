"""Reconciliation on hand-made rows: NULLs, separators, column order, scale, duplicates, empties."""

from __future__ import annotations

import contextlib
import io
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from copyproof.operators import reconcile as rc

SCHEMA = "k string, a string, b string, amt decimal(9,2)"


def frame(spark, rows, schema=SCHEMA):
    return spark.createDataFrame(rows, schema)


def summary(src, tgt, keys=("k",)):
    return rc.reconcile_summary(src, tgt, list(keys)).first().asDict()


def test_null_is_not_the_text_null(spark):
    s = frame(spark, [("1", None, "x", Decimal("1.00"))])
    t = frame(spark, [("1", "NULL", "x", Decimal("1.00"))])
    assert summary(s, t)["changed_keys"] == 1
    cells = rc.field_mismatches(s, t, ["k"]).collect()
    assert [(c["field"], c["source_value"], c["target_value"]) for c in cells] == [("a", None, "NULL")]


def test_separators_inside_values_do_not_shift_fields(spark):
    s = frame(spark, [("1", "a|b", "c", None), ("2", None, "a", None)])
    t = frame(spark, [("1", "a", "b|c", None), ("2", "a", None, None)])
    out = summary(s, t)
    assert out["changed_keys"] == 2 and not out["same_content"]
    fp_s = rc.with_fingerprint(s).select("fingerprint").collect()
    fp_t = rc.with_fingerprint(t).select("fingerprint").collect()
    assert {r[0] for r in fp_s}.isdisjoint({r[0] for r in fp_t})


def test_column_order_case_and_scale_do_not_matter(spark):
    s = frame(spark, [("1", "x", "y", Decimal("12.50"))])
    t = spark.createDataFrame([(Decimal("12.500"), "y", "x", "1")], "AMT decimal(11,3), B string, A string, K string")
    out = summary(s, t)
    assert out["same_content"] and not out["has_differences"]
    cs = {r["side"]: r["checksum"] for r in rc.table_checksum(s, t).collect()}
    assert cs["source"] == cs["target"]


def test_null_keys_meet_null_keys(spark):
    s = frame(spark, [(None, "x", "y", None), ("2", "x", "y", None)])
    t = frame(spark, [(None, "x", "y", None)])
    out = summary(s, t)
    assert out["missing_in_target"] == 1 and out["missing_in_source"] == 0
    assert [r["k"] for r in rc.missing_in_target(s, t, ["k"]).collect()] == ["2"]


def test_duplicate_keys_are_counted_not_multiplied(spark):
    s = frame(spark, [("1", "x", "y", None)])
    t = frame(spark, [("1", "x", "y", None), ("1", "x", "y", None), ("2", "z", None, None)])
    out = summary(s, t)
    assert out["duplicate_keys_target"] == 1 and out["changed_keys"] == 0
    assert not out["same_content"] and out["target_rows"] == 3
    dup = rc.duplicate_keys(t, ["k"]).collect()
    assert [(r["k"], r["occurrences"], r["distinct_rows"]) for r in dup] == [("1", 2, 1)]


def test_empty_sides(spark):
    s = frame(spark, [])
    t = frame(spark, [("1", "x", "y", None)])
    out = summary(s, t)
    assert out["source_rows"] == 0 and out["missing_in_source"] == 1
    cs = {r["side"]: (r["row_count"], r["checksum"]) for r in rc.table_checksum(s, s).collect()}
    assert cs == {"source": (0, "0"), "target": (0, "0")}


def test_unknown_key_is_an_error(spark):
    s = frame(spark, [("1", "x", "y", None)])
    with pytest.raises(rc.UnknownColumnError):
        rc.reconcile_summary(s, s, ["no_such_key"])


def test_swapping_sides_swaps_missing_counts(spark, small_dir):
    s = spark.read.parquet(f"{small_dir}/staff_source.parquet")
    t = spark.read.parquet(f"{small_dir}/staff_target.parquet")
    a, b = summary(s, t, ["emp_no"]), summary(t, s, ["emp_no"])
    assert (a["missing_in_target"], a["missing_in_source"]) == (b["missing_in_source"], b["missing_in_target"])
    assert a["changed_keys"] == b["changed_keys"]


def test_table_equals_its_reordering(spark, small_dir):
    s = spark.read.parquet(f"{small_dir}/staff_source.parquet")
    shuffled = s.select(*reversed(s.columns)).repartition(7)
    out = summary(s, shuffled, ["emp_no"])
    assert out["same_content"] and not out["has_differences"]


def test_summary_plan_has_no_row_join(spark, small_dir):
    s = spark.read.parquet(f"{small_dir}/staff_source.parquet")
    t = spark.read.parquet(f"{small_dir}/staff_target.parquet")
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        rc.reconcile_summary(s, t, ["emp_no"]).explain("formatted")
    plan = buf.getvalue()
    assert "Join" not in plan and "CartesianProduct" not in plan and "Python" not in plan


def test_scope_rows_pushes_predicate(spark, small_dir):
    s = spark.read.parquet(f"{small_dir}/staff_source.parquet")
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        rc.scope_rows(s, "  where work_dept = 'D11'").explain("formatted")
    assert "EqualTo(work_dept,D11)" in buf.getvalue()


def test_bucket_checksums_agree_with_key_profile(spark, small_dir):
    s = spark.read.parquet(f"{small_dir}/staff_source.parquet")
    t = spark.read.parquet(f"{small_dir}/staff_target.parquet")
    buckets = rc.bucket_checksums(s, t, ["emp_no"], 16).collect()
    assert sum(b["source_rows"] for b in buckets) == s.count()
    assert sum(b["target_rows"] for b in buckets) == t.count()
    prof, _ = rc.key_profile(s, t, ["emp_no"])
    notable = prof.filter((F.col("kind") != "same") | (F.col("n_unbalanced") > 0))
    notable_buckets = {r[0] for r in notable.select(rc.key_bucket(["emp_no"], 16)).distinct().collect()}
    assert {b["bucket"] for b in buckets if b["status"] == "different"} == notable_buckets
    same = rc.bucket_checksums(s, s.select(*reversed(s.columns)), ["emp_no"], 16).collect()
    assert all(b["status"] == "equal" for b in same)
    wanted = sorted(notable_buckets)
    restricted = rc.restrict_to_buckets(s, ["emp_no"], 16, wanted)
    assert restricted.count() == sum(b["source_rows"] for b in buckets if b["bucket"] in notable_buckets)


def test_pair_run_stores_every_cell_difference(spark, small_dir, tmp_path):
    from copyproof.plans import reconcile as jobs
    from tests.compare import rows_of
    s = spark.read.parquet(f"{small_dir}/staff_source.parquet")
    t = spark.read.parquet(f"{small_dir}/staff_target.parquet")
    summary = jobs.reconcile_pair(spark, s, t, ["emp_no"], str(tmp_path), "r1", "staff").first()
    stored = spark.read.parquet(str(tmp_path / "cells" / "run_id=r1" / "pair=staff"))
    assert rows_of(stored) == rows_of(rc.field_mismatches(s, t, ["emp_no"]))
    samples = spark.read.parquet(str(tmp_path / "samples" / "run_id=r1" / "pair=staff"))
    totals = {r["kind"]: r["total"] for r in samples.select("kind", "total").distinct().collect()}
    assert totals.get("changed", 0) == summary["changed_keys"]
    assert totals.get("missing_in_target", 0) == summary["missing_in_target"]


def test_checksum_with_a_failed_side_never_matches(spark, small_dir, tmp_path):
    from copyproof.plans import reconcile as jobs
    folder = tmp_path / "tables"
    folder.mkdir()
    src = spark.read.parquet(f"{small_dir}/staff_source.parquet")
    src.write.parquet(str(folder / "staff_source.parquet"))
    rows = {r["side"]: r for r in jobs.table_checksum(spark, str(folder)).collect()}
    assert rows["target"]["checksum"] is None and not rows["target"]["checksums_match"]
    assert rows["source"]["row_count"] == src.count() and not rows["source"]["checksums_match"]
    with pytest.raises(Exception):
        jobs.reconcile_table_pair(spark, str(folder)).collect()


def test_changed_buckets_find_every_difference(spark, data_root):
    from copyproof.plans import reconcile as jobs
    for folder in (f"{data_root}/sf0.001", f"{data_root}/odd"):
        quick = jobs.reconcile_changed_buckets(spark, folder).first()
        full = jobs.reconcile_summary(spark, folder).first()
        for c in ("missing_in_target", "missing_in_source", "changed_keys", "has_differences"):
            assert quick[c] == full[c]
        assert 0 < quick["buckets_compared"] <= quick["buckets"]


def test_a_column_missing_on_one_side_is_never_clean(spark):
    s = frame(spark, [("1", "x", "y", Decimal("1.00"))])
    for a, b in ((s, s.drop("b")), (s.drop("b"), s)):
        out = summary(a, b)
        assert not out["same_content"] and out["has_differences"] and out["changed_keys"] == 0
        assert rc.align(a, b, ["k"]).one_sided == ["b"]
    assert rc.reconcile_summary(s, s.drop("b"), ["k"], ["a", "amt"]).first()["same_content"]


def test_padding_counts_unless_removed(spark):
    s = frame(spark, [("1  ", "x   ", None, None)])
    t = frame(spark, [("1", "x", None, None)])
    assert summary(s, t)["missing_in_target"] == 1
    out = summary(rc.without_padding(s), rc.without_padding(t))
    assert out["same_content"] and not out["has_differences"]


@pytest.mark.parametrize("number,double,same", [
    ("9007199254740993", 9007199254740992.0, False), ("9007199254740992", 9007199254740992.0, True),
    ("12.500", 12.5, True), ("0.1", 0.1, True), ("0", 0.0, True), ("0", float("nan"), False),
    ("10000000000000000000000", 1e22, True), ("0", 1e-30, False), (None, None, True), ("0", None, False)])
def test_decimals_and_doubles_compare_exactly(spark, number, double, same):
    s = spark.sql("SELECT 1 AS k").withColumn("v", F.lit(number).cast("decimal(38,3)"))
    t = spark.sql("SELECT 1 AS k").withColumn("v", F.lit(double).cast("double"))
    assert rc.reconcile_summary(s, t, ["k"]).first()["same_content"] is same
    assert rc.field_mismatches(s, t, ["k"]).count() == (0 if same else 1)


def test_each_difference_has_its_first_cause(spark):
    pairs = {"null_text": [(None, ""), ("NULL", None)], "null": [(None, "x"), (" ", None)],
             "padding": [("x", "x  ")], "unicode": [("e\u0301 ", "\u00e9")],
             "case": [("E\u0301", "\u00e9 ")], "value": [("x", " x"), ("1", "2"), ("1", "2")]}
    cells = [("k", "f", a, b) for ps in pairs.values() for a, b in ps]
    schema = "k string, field string, source_value string, target_value string"
    for rows in (cells, [(k, f, b, a) for k, f, a, b in cells]):
        out = rc.difference_causes(spark.createDataFrame(rows, schema), ["k"]).collect()
        assert {r["cause"]: (r["cells"], r["keys"]) for r in out} == {c: (len(p), 1) for c, p in pairs.items()}
