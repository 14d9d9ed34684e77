"""Catalog operators on small hand-made inventories: matching, drift, key guesses, manifests."""

from __future__ import annotations

from copyproof.operators import catalog as cat

INVENTORY = ("system string, schema_name string, table_name string, column_name string, data_type string, "
             "ordinal int, length int, scale int")


def inventory(spark, rows):
    return spark.createDataFrame([(*r, None, None)[:8] for r in rows], INVENTORY)


def table(system, schema, name, *columns):
    return [(system, schema, name, c, "INTEGER", i) for i, c in enumerate(columns, 1)]


def test_tables_pair_by_exact_name_then_without_case(spark):
    rows = (table("source", "A", "Both", "x") + table("source", "A", "BOTH", "x") + table("source", "A", "Other", "x")
            + table("source", "A", "lone", "x") + table("source", "sysx", "Hidden", "x")
            + table("target", "B", "BOTH", "x") + table("target", "B", "both", "x") + table("target", "B", "OTHER", "x")
            + table("target", "B", "New", "x"))
    got = {(r["source_table"], r["target_table"], r["match_type"])
           for r in cat.match_tables(inventory(spark, rows + rows[:2])).collect()}
    assert got == {("BOTH", "BOTH", "exact"), ("Both", "both", "case_insensitive"), ("Other", "OTHER", "case_insensitive"),
                   ("lone", None, "source_only"), (None, "New", "target_only")}


def test_drift_keeps_schemas_apart_and_names_every_kind(spark):
    rows = (table("source", "A", "T", "id", "Name", "gone") + table("target", "A", "T", "NAME", "id", "new")
            + [("source", "B", "T", "v", "CHAR", 1, 5), ("target", "B", "T", "v", "CHAR", 1, 6)])
    got = {(r["column_name"], r["kind"]) for r in cat.schema_drift(inventory(spark, rows)).collect()}
    assert got == {("id", "moved"), ("Name", "moved"), ("Name", "recased"), ("gone", "missing_in_target"),
                   ("new", "missing_in_source"), ("v", "retyped")}


def test_suggested_keys_follow_the_column_order(spark):
    rows = table("source", "A", "T", "zip", "emp_no", "CODE", "MidInit", "key") + table("source", "A", "U", "b", "a")
    got = {r["table_name"]: (r["suggested_keys"], r["by_name"]) for r in cat.suggest_keys(inventory(spark, rows)).collect()}
    assert got == {"T": (["emp_no", "CODE", "MidInit"], True), "U": (["b"], False)}


def test_inferred_key_is_complete_and_unique(spark):
    long = "x" * 40
    df = spark.createDataFrame([(1, long + "a", "k1", 5), (1, long + "b", "k2", None), (2, long + "b", "k3", 6)],
                               "id int, text string, code string, num int")
    got = {r["column_name"]: r for r in cat.infer_key(cat.column_profile_exact(df, "t")).collect()}
    assert {c: (r["name_candidate"], r["null_count"], r["distinct_count"], r["unique"], r["chosen"])
            for c, r in got.items()} == {
        "id": (True, 0, 2, False, False), "text": (False, 0, 2, False, False),
        "code": (False, 0, 3, True, True), "num": (True, 1, 2, False, False)}
    empty = cat.infer_key(cat.column_profile_exact(df.limit(0), "t")).collect()
    assert len(empty) == 4 and {r["null_count"] for r in empty} == {0}


def test_manifest_rows_without_a_role_pair_by_table_name(spark):
    schema = ("table_ref string, keys string, predicate string, exclude_fields string, include_fields string, "
              "groupby_fields string, comparison_pair string, role string")
    rows = [("Source_X.T", " a ,,B", "", "", "c, d", "", None, None), ("TARGET_X.T", "z", "", "", "", "", None, None),
            ("target_X.U", "k", "", "", "", "", None, None), ("S.V", "", "", "", "", "", "v", "source")]
    got = {r["pair"]: (r["source_ref"], r["target_ref"], r["status"], r["keys"], r["include_fields"])
           for r in cat.pair_manifest(spark.createDataFrame(rows, schema)).collect()}
    assert got == {"T": ("Source_X.T", "TARGET_X.T", "complete", ["a", "B"], ["c", "d"]),
                   "U": (None, "target_X.U", "missing_source", ["k"], []),
                   "v": ("S.V", None, "missing_target", [], [])}


def test_stored_schemas_give_the_inventory(spark):
    df = spark.sql("SELECT 1L AS A, CAST(1 AS decimal(9,2)) AS b, DATE'2024-01-01' AS c")
    got = [tuple(r) for r in cat.schema_inventory(spark, {"t": df}).collect()]
    assert got == [("t", "A", 1, "bigint", None, None), ("t", "b", 2, "decimal(9,2)", 9, 2), ("t", "c", 3, "date", None, None)]
