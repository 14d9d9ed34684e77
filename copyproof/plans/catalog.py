"""Catalog jobs: inventories, table matching, drift, key guesses, DDL and manifests."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from copyproof.operators import catalog as cat
from copyproof.operators import fit
from copyproof.operators import keys as ky
from copyproof.operators import many_tables as mt
from copyproof.operators import reconcile as rc
from copyproof.plans.reconcile import reconcile_pair
from copyproof.session import checkpoint_root, work_dir
from copyproof.sources.runstore import append_audit, write_run
from copyproof.sources.tables import parquet_table

PROJECT_TABLES = ["msg_header", "entity_feed", "entity_detail", "approvals", "entity_history",
                  "registry_periods", "staff_source", "staff_target", "column_inventory",
                  "compare_manifest", "scripts", "run_log"]


def _inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    return parquet_table(spark, base_dir, "column_inventory")


def catalog_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Column inventory of the stored tables themselves, read from their schemas."""
    tables = {n: parquet_table(spark, base_dir, n) for n in PROJECT_TABLES}
    return cat.schema_inventory(spark, tables)


def catalog_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """User tables of both catalogs with their column counts."""
    return cat.catalog_tables(_inventory(spark, base_dir)).select(
        "system", "schema_name", "table_name", "column_count", "max_ordinal")


_USER_INV = "(SELECT DISTINCT * FROM column_inventory WHERE NOT upper(schema_name) LIKE 'SYS%')"

CATALOG_TABLES_SQL = f"""
SELECT system, schema_name, table_name, COUNT(DISTINCT column_name) AS column_count,
       MAX(ordinal) AS max_ordinal
FROM {_USER_INV} GROUP BY ALL
"""


def select_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tables to move: names like ``ledger*`` or ``*_archive`` but not ``payment_*``."""
    return cat.select_tables(_inventory(spark, base_dir), ["ledger*", "*_archive"], ["payment_*"])


SELECT_TABLES_SQL = f"""
SELECT DISTINCT system, schema_name, table_name FROM {_USER_INV}
WHERE (lower(table_name) LIKE 'ledger%' ESCAPE '\\' OR lower(table_name) LIKE '%\\_archive' ESCAPE '\\')
  AND NOT lower(table_name) LIKE 'payment\\_%' ESCAPE '\\'
"""


def match_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pair source and target tables by exact name, then ignoring case."""
    return cat.match_tables(_inventory(spark, base_dir))


def schema_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns missing, retyped, moved or re-cased between paired tables."""
    return cat.schema_drift(_inventory(spark, base_dir))


def suggest_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Up to three likely key columns per catalog table from names alone."""
    return cat.suggest_keys(_inventory(spark, base_dir))


def table_ddl(spark: SparkSession, base_dir: str) -> DataFrame:
    """A CREATE TABLE statement per catalog table."""
    return cat.table_ddl(_inventory(spark, base_dir))


TABLE_DDL_SQL = f"""
SELECT system, schema_name, table_name,
       'CREATE TABLE ' || schema_name || '.' || table_name || ' (' ||
       string_agg(column_name || ' ' ||
         CASE WHEN upper(data_type) = 'DECIMAL' AND length IS NOT NULL AND scale IS NOT NULL
                THEN data_type || '(' || length || ',' || scale || ')'
              WHEN upper(data_type) IN ('VARCHAR', 'CHARACTER', 'CLOB') AND length IS NOT NULL
                THEN data_type || '(' || length || ')'
              ELSE data_type END, ', ' ORDER BY ordinal, column_name) || ');' AS ddl
FROM {_USER_INV} GROUP BY system, schema_name, table_name
"""


def discover_schema_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matched tables, unmatched tables per side and key suggestions per table."""
    return cat.discover_tables(_inventory(spark, base_dir))


def pair_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Comparison pairs from the manifest with their settings and completeness."""
    return cat.pair_manifest(parquet_table(spark, base_dir, "compare_manifest")).select(
        "pair", "source_ref", "target_ref", "status", "keys", "include_fields", "exclude_fields")


def infer_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pick and confirm a key per staff table from names and data."""
    profiles = [cat.column_profile_exact(parquet_table(spark, base_dir, n), n)
                for n in ("staff_source", "staff_target")]
    return cat.infer_key(profiles[0].unionByName(profiles[1]))


def reconcile_whole_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plan the comparison of every manifest pair against both catalogs.

    Per pair: the manifest status, keys (manifest keys checked against the
    source catalog without regard to case; when none are given, the schema-wide
    suggestion from column names), keys the catalog lacks, the compared
    columns after the include and exclude lists, and the schema drift found
    between the two sides.  ``ready`` is true when both sides exist in the
    catalogs, every key is known and the key is not empty.  The last row holds
    run totals under pair ``*``.
    """
    inv = _inventory(spark, base_dir)
    pairs = cat.pair_manifest(parquet_table(spark, base_dir, "compare_manifest"))
    cols = cat.user_inventory(inv).select("system", "schema_name", "table_name", "column_name", "ordinal")
    ref = F.concat_ws(".", "schema_name", "table_name")
    src_cols = cols.filter(F.col("system") == "source").select(ref.alias("source_ref"), "column_name", "ordinal")
    tgt_cols = cols.filter(F.col("system") == "target").select(ref.alias("target_ref"), "column_name")
    suggested = cat.suggest_keys(inv).filter(F.col("system") == "source").select(
        ref.alias("source_ref"), F.col("suggested_keys"))

    src_lc = src_cols.groupBy("source_ref").agg(
        F.array_sort(F.collect_list(F.struct("ordinal", F.lower("column_name").alias("lc")))).alias("_sc"))
    tgt_lc = tgt_cols.groupBy("target_ref").agg(F.collect_set(F.lower("column_name")).alias("_tc"))
    p = (pairs.join(src_lc, "source_ref", "left").join(tgt_lc, "target_ref", "left")
         .join(suggested, "source_ref", "left"))
    s_names = F.transform(F.coalesce(F.col("_sc"), F.array()), lambda x: x["lc"])
    keys = F.when(F.size("keys") > 0, F.col("keys")).otherwise(F.coalesce("suggested_keys", F.array()))
    keys_lc = F.transform(keys, lambda k: F.lower(k))
    inc_lc = F.transform("include_fields", lambda k: F.lower(k))
    exc_lc = F.transform("exclude_fields", lambda k: F.lower(k))
    t_names = F.coalesce(F.col("_tc"), F.array())
    shared = F.filter(s_names, lambda c: F.array_contains(t_names, c))
    kept = F.filter(shared, lambda c: (F.size(inc_lc) == 0) | F.array_contains(inc_lc, c))
    compared = F.filter(kept, lambda c: ~F.array_contains(exc_lc, c) & ~F.array_contains(keys_lc, c))
    missing_keys = F.filter(keys, lambda k: ~F.array_contains(s_names, F.lower(k)))
    per_pair = p.select(
        "pair", "source_ref", "target_ref", "status", keys.alias("keys"),
        missing_keys.alias("unknown_keys"), F.size(compared).alias("compared_columns"),
        F.size(F.filter(s_names, lambda c: ~F.array_contains(t_names, c))).alias("missing_in_target_columns"),
        F.size(F.filter(t_names, lambda c: ~F.array_contains(s_names, c))).alias("missing_in_source_columns"),
        F.coalesce(F.col("predicate"), F.lit("")).alias("predicate"))
    ready = ((F.col("status") == "complete") & F.col("source_ref").isNotNull() & (F.size("keys") > 0)
             & (F.size("unknown_keys") == 0) & (F.col("compared_columns") >= 0)
             & F.col("_has_src") & F.col("_has_tgt"))
    per_pair = (per_pair.join(src_lc.select("source_ref", F.lit(True).alias("_has_src")), "source_ref", "left")
                .join(tgt_lc.select("target_ref", F.lit(True).alias("_has_tgt")), "target_ref", "left")
                .fillna(False, ["_has_src", "_has_tgt"])
                .withColumn("ready", ready).drop("_has_src", "_has_tgt"))
    totals = per_pair.agg(
        F.lit("*").alias("pair"), F.lit(None).cast("string").alias("source_ref"),
        F.lit(None).cast("string").alias("target_ref"),
        F.concat(F.count_if("ready").cast("string"), F.lit(" of "), F.count(F.lit(1)).cast("string"),
                 F.lit(" ready")).alias("status"),
        F.array().cast("array<string>").alias("keys"), F.array().cast("array<string>").alias("unknown_keys"),
        F.sum("compared_columns").cast("int").alias("compared_columns"),
        F.sum("missing_in_target_columns").cast("int").alias("missing_in_target_columns"),
        F.sum("missing_in_source_columns").cast("int").alias("missing_in_source_columns"),
        F.lit("").alias("predicate"), F.lit(False).alias("ready"))
    cols_out = ["pair", "source_ref", "target_ref", "status", "keys", "unknown_keys", "compared_columns",
                "missing_in_target_columns", "missing_in_source_columns", "predicate", "ready"]
    return per_pair.select(*cols_out).unionByName(totals.select(*cols_out))


def reconcile_tables(spark: SparkSession, pairs: DataFrame, load: Callable[[str], DataFrame],
                     out_root: str, run_id: str, trim_padding: bool = False) -> DataFrame:
    """Reconcile every table pair of a pair manifest; one summary row per pair.

    ``load`` maps a table reference to a DataFrame (JDBC, Parquet, ...).  The
    manifest rows are few (one per table pair), so iterating over them on the
    driver is fine; each pair's comparison itself is a distributed job.  The
    row filter and the column lists apply to both sides; ``trim_padding``
    ignores trailing blanks.  A pair that lacks a side keeps the manifest's
    status.  Pairs whose key is unknown or whose side fails to load get the
    status ``error`` with its text, never a clean summary.  Every summary is
    stored under the run, so the returned union only reads small results.
    """
    done = []
    for row in pairs.toLocalIterator():
        if row["status"] != "complete":
            done.append(spark.createDataFrame([(row["pair"], row["status"])], "pair string, status string"))
            continue
        try:
            keys, sides = list(row["keys"]), []
            for ref in (row["source_ref"], row["target_ref"]):
                side = rc.scope_columns(rc.scope_rows(load(ref), row["predicate"]), keys,
                                        list(row["include_fields"]), list(row["exclude_fields"]))
                sides.append(rc.without_padding(side) if trim_padding else side)
            summary = reconcile_pair(spark, *sides, keys, out_root, run_id, row["pair"])
            done.append(summary.select(F.lit(row["pair"]).alias("pair"), "*"))
        except Exception as exc:
            done.append(spark.createDataFrame([(row["pair"], "error", str(exc))],
                                              "pair string, status string, error string"))
    none = spark.createDataFrame([], PAIR_RESULT)
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), done, none)


PAIR_RESULT = """pair string, status string, source_rows bigint, target_rows bigint, missing_in_target bigint,
    missing_in_source bigint, changed_keys bigint, duplicate_keys_source bigint, duplicate_keys_target bigint,
    same_content boolean, has_differences boolean, one_sided_columns array<string>, error string"""


def reconcile_run(spark: SparkSession, manifest: DataFrame, load: Callable[[str], DataFrame],
                  out_root: str, run_id: str, trim_padding: bool = False) -> DataFrame:
    """Reconcile a whole comparison manifest: a row per pair, then run totals under pair ``*``.

    The totals add up the compared pairs; their status says how many pairs
    were compared, and their ``has_differences`` is true when any pair differs
    or could not be compared.
    """
    pairs = reconcile_tables(spark, cat.pair_manifest(manifest), load, out_root, run_id, trim_padding)
    counts = ["source_rows", "target_rows", "missing_in_target", "missing_in_source", "changed_keys",
              "duplicate_keys_source", "duplicate_keys_target"]
    compared = F.count_if(F.col("status") == "ok")
    totals = pairs.agg(
        F.lit("*").alias("pair"),
        F.concat(compared.cast("string"), F.lit(" of "), F.count(F.lit(1)).cast("string"), F.lit(" compared"))
        .alias("status"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts],
        (F.count_if("same_content") == F.count(F.lit(1))).alias("same_content"),
        ((F.count_if("has_differences") > 0) | (compared < F.count(F.lit(1)))).alias("has_differences"))
    return pairs.unionByName(totals, allowMissingColumns=True)


def reconcile_many_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compare the stored rows of every complete manifest pair in one plan; one summary per pair.

    Stores the summaries, the incomplete pairs and the totals of the run.
    """
    root, pairs = work_dir(spark, "reconcile_many_tables"), cat.pair_manifest(parquet_table(spark, base_dir, "compare_manifest"))
    complete = pairs.where("status = 'complete'").select("pair", "source_ref", "target_ref", "keys", "include_fields", "exclude_fields")
    found = spark.read.parquet(write_run(mt.compare_tables(complete, parquet_table(spark, base_dir, "table_rows")), root, "r0001", "compared"))
    lacking = write_run(pairs.where("status != 'complete'").select("pair", "source_ref", "target_ref", "status"), root, "r0001", "incomplete")
    totals = found.agg(F.count(F.lit(1)).alias("pairs"), F.count_if(F.col("status") == "different").alias("different"),
                       F.count_if(F.col("status") == "failed").alias("failed"), F.coalesce(F.sum("source_rows"), F.lit(0)).alias("rows"))
    t = totals.first()
    append_audit(spark, root, "r0001", "reconcile_many_tables", "totals", None, t["rows"], "OK",
                 f"pairs={t['pairs']} different={t['different']} failed={t['failed']} incomplete={spark.read.parquet(lacking).count()}")
    return found


def find_minimal_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every smallest set of up to three columns that identifies the rows of a table."""
    checkpoint_root(spark)
    names = ("msg_header", "approvals", "entity_detail", "registry_periods", "run_log", "staff_target")
    found = [(n, ",".join(k), len(k)) for n in names for k in ky.minimal_keys(parquet_table(spark, base_dir, n))]
    return spark.createDataFrame(found, "table_name string, key_columns string, n_columns int")


def split_key_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Up to 16 ranges of similar size of the staff table by employee and of the feed by entity."""
    found = [(n, i, *r) for n, key in (("staff_source", "emp_no"), ("entity_feed", "entity_id"))
             for i, r in enumerate(ky.key_ranges(parquet_table(spark, base_dir, n), key), 1)]
    return spark.createDataFrame(found, "table_name string, range_no int, lower string, upper string, n_rows bigint")


def check_values_fit_target(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored source values that the target's column types cannot hold, counted per column and problem.

    The rows that hold them are set aside first, each with its table, columns and problems.
    """
    rows = fit.misfit_rows(parquet_table(spark, base_dir, "table_rows"), fit.target_types(_inventory(spark, base_dir)))
    aside = spark.read.parquet(write_run(rows, work_dir(spark, "check_values_fit_target"), "r0001", "quarantine"))
    column = ["source_schema", "source_table", "target_schema", "target_table", "column_name", "problem"]
    return (aside.select(*column[:4], F.inline("faults")).groupBy(*column).agg(F.count(F.lit(1)).alias("n_values"))
            .select("source_table", "target_table", "column_name", "problem", "n_values"))


CHECK_VALUES_FIT_TARGET_SQL = f"""
WITH tabs AS (SELECT DISTINCT system, schema_name AS sch, table_name AS tab FROM {_USER_INV}),
exact AS (
    SELECT s.sch AS s_sch, s.tab AS s_tab, t.sch AS t_sch, t.tab AS t_tab
    FROM (SELECT *, row_number() OVER (PARTITION BY tab ORDER BY sch) AS rn FROM tabs WHERE system = 'source') s
    JOIN (SELECT *, row_number() OVER (PARTITION BY tab ORDER BY sch) AS rn FROM tabs WHERE system = 'target') t
      USING (tab, rn)),
alone AS (
    SELECT *, row_number() OVER (PARTITION BY system, lower(tab) ORDER BY tab, sch) AS rn FROM tabs
    WHERE (system = 'source' AND (sch, tab) NOT IN (SELECT (s_sch, s_tab) FROM exact))
       OR (system = 'target' AND (sch, tab) NOT IN (SELECT (t_sch, t_tab) FROM exact))),
pairs AS (
    SELECT * FROM exact UNION ALL
    SELECT s.sch, s.tab, t.sch, t.tab FROM alone s JOIN alone t ON lower(s.tab) = lower(t.tab) AND s.rn = t.rn
    WHERE s.system = 'source' AND t.system = 'target'),
types AS (
    SELECT DISTINCT ON (s_sch, s_tab, s.column_name) s_sch, s_tab, t_tab, s.column_name, t.data_type AS ty,
           t.length AS len, coalesce(t.scale, 0) AS sc
    FROM pairs JOIN {_USER_INV} s ON s.system = 'source' AND s.schema_name = s_sch AND s.table_name = s_tab
    JOIN {_USER_INV} t ON t.system = 'target' AND t.schema_name = t_sch AND t.table_name = t_tab
     AND lower(t.column_name) = lower(s.column_name)
    ORDER BY s_sch, s_tab, s.column_name, ty, len NULLS LAST, sc),
cells AS (SELECT table_ref, unnest(cells) AS c FROM table_rows),
vals AS (
    SELECT types.*, c.value AS v, regexp_full_match(c.value, '[+-]?[0-9]+([.][0-9]+)?') AS is_number,
           split_part(c.value, '.', 1) AS whole, split_part(c.value, '.', 2) AS part
    FROM cells JOIN types ON table_ref = s_sch || '.' || s_tab AND c.name = column_name WHERE c.value IS NOT NULL),
found AS (
    SELECT *, CASE
        WHEN ty IN ('VARCHAR', 'CHARACTER', 'CLOB') THEN CASE WHEN length(v) > len THEN 'too_long' END
        WHEN ty = 'DATE' THEN CASE WHEN NOT regexp_full_match(v, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') OR try_strptime(v, '%Y-%m-%d') IS NULL
            THEN 'malformed' END
        WHEN ty = 'TIMESTAMP' THEN CASE WHEN NOT regexp_full_match(v, '[0-9]{{4}}(-[0-9]{{2}}){{2}} [0-9]{{2}}(:[0-9]{{2}}){{2}}([.][0-9]+)?')
            OR try_strptime(left(v, 19), '%Y-%m-%d %H:%M:%S') IS NULL THEN 'malformed' END
        WHEN ty NOT IN ('DECIMAL', 'BYTEINT', 'SMALLINT', 'INTEGER', 'BIGINT') THEN NULL
        WHEN NOT is_number THEN 'malformed'
        WHEN ty = 'DECIMAL' AND length(ltrim(ltrim(whole, '+-'), '0')) > len - sc THEN 'out_of_range'
        WHEN ty = 'BYTEINT' AND TRY_CAST(whole AS TINYINT) IS NULL THEN 'out_of_range'
        WHEN ty = 'SMALLINT' AND TRY_CAST(whole AS SMALLINT) IS NULL THEN 'out_of_range'
        WHEN ty = 'INTEGER' AND TRY_CAST(whole AS INTEGER) IS NULL THEN 'out_of_range'
        WHEN ty = 'BIGINT' AND TRY_CAST(whole AS BIGINT) IS NULL THEN 'out_of_range'
        WHEN regexp_matches(substr(part, 1 + CASE WHEN ty = 'DECIMAL' THEN sc ELSE 0 END), '[1-9]') THEN 'rounded' END AS problem
    FROM vals)
SELECT s_tab AS source_table, t_tab AS target_table, column_name, problem, count(*) AS n_values
FROM found WHERE problem IS NOT NULL GROUP BY s_sch, s_tab, t_tab, column_name, problem
"""
