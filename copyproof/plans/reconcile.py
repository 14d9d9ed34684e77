"""Reconciliation jobs over the staff table copied between two systems.

Each function takes a session and a folder of Parquet tables and returns a
DataFrame.  ``staff_source`` is the table in the old system, ``staff_target``
the migrated copy (other column order, wider salary scale, some drift); the
key is ``emp_no``.  The ``*_SQL`` constants state the same results in plain
SQL over tables registered under their own names; tests compare both.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from copyproof.functions.canonical import row_fingerprint_col
from copyproof.operators import copies as cp
from copyproof.operators import reconcile as rc
from copyproof.session import table_path, work_dir
from copyproof.sources.runstore import append_audit, read_run, write_run
from copyproof.sources.tables import parquet_table, read_if_stored

STAFF_KEY = ["emp_no"]


def _staff(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return parquet_table(spark, base_dir, "staff_source"), parquet_table(spark, base_dir, "staff_target")


# ---------------------------------------------------------------- missing rows

def missing_in_target(spark: SparkSession, base_dir: str) -> DataFrame:
    """Source staff rows whose emp_no never arrived in the target."""
    src, tgt = _staff(spark, base_dir)
    return rc.missing_in_target(src, tgt, STAFF_KEY).select("emp_no", "last_name", "salary")


MISSING_IN_TARGET_SQL = """
SELECT s.emp_no, s.last_name, s.salary FROM staff_source s
WHERE NOT EXISTS (SELECT 1 FROM staff_target t WHERE t.emp_no IS NOT DISTINCT FROM s.emp_no)
"""


def missing_in_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """Target staff rows whose emp_no does not exist in the source."""
    src, tgt = _staff(spark, base_dir)
    return rc.missing_in_source(src, tgt, STAFF_KEY).select("emp_no", "last_name", "salary")


MISSING_IN_SOURCE_SQL = """
SELECT t.emp_no, t.last_name, t.salary FROM staff_target t
WHERE NOT EXISTS (SELECT 1 FROM staff_source s WHERE s.emp_no IS NOT DISTINCT FROM t.emp_no)
"""


# ------------------------------------------------------------- changed rows

def changed_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys on both sides whose rows differ in any column, counted by rows."""
    src, tgt = _staff(spark, base_dir)
    return rc.changed_rows(src, tgt, STAFF_KEY)


_STAFF_COLS = ["first_name", "mid_init", "last_name", "work_dept", "phone_no", "hire_date", "job",
               "ed_level", "sex", "birth_date", "salary", "bonus", "comm"]

_DIFF_TERMS = " + ".join(
    f"CASE WHEN s.{c} IS DISTINCT FROM t.{c} THEN 1 ELSE 0 END" for c in _STAFF_COLS)
_ANY_DIFF = " OR ".join(f"s.{c} IS DISTINCT FROM t.{c}" for c in _STAFF_COLS)
_COL_DIFFS = " + ".join(
    f"MAX(CASE WHEN s.{c} IS DISTINCT FROM t.{c} THEN 1 ELSE 0 END)" for c in _STAFF_COLS)

CHANGED_ROWS_SQL = f"""
SELECT s.emp_no, COUNT(*) AS target_rows,
       SUM(CASE WHEN {_ANY_DIFF} THEN 1 ELSE 0 END) AS differing_rows,
       CAST({_COL_DIFFS} AS INTEGER) AS differing_columns
FROM staff_source s JOIN staff_target t ON s.emp_no IS NOT DISTINCT FROM t.emp_no
GROUP BY s.emp_no
HAVING SUM(CASE WHEN {_ANY_DIFF} THEN 1 ELSE 0 END) > 0
"""


def field_mismatches(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per differing cell between matched source and target staff rows."""
    src, tgt = _staff(spark, base_dir)
    return rc.field_mismatches(src, tgt, STAFF_KEY)


def _sql_text(col: str, alias: str) -> str:
    c = f"{alias}.{col}"
    if col in ("salary", "bonus", "comm"):
        return (f"CASE WHEN {c} IS NULL THEN NULL ELSE "
                f"regexp_replace(regexp_replace(CAST({c} AS VARCHAR), '0+$', ''), '\\.$', '') END")
    if col in ("hire_date", "birth_date"):
        return f"strftime({c}, '%Y-%m-%d')"
    if col == "ed_level":
        return f"CAST({c} AS VARCHAR)"
    return c


FIELD_MISMATCHES_SQL = "\nUNION ALL\n".join(
    f"SELECT s.emp_no, '{c}' AS field, {_sql_text(c, 's')} AS source_value, "
    f"{_sql_text(c, 't')} AS target_value FROM staff_source s JOIN staff_target t "
    f"ON s.emp_no IS NOT DISTINCT FROM t.emp_no WHERE s.{c} IS DISTINCT FROM t.{c}"
    for c in _STAFF_COLS)


# -------------------------------------------------------------- aggregates

def row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows on each side and the absolute gap."""
    src, tgt = _staff(spark, base_dir)
    return rc.row_counts(src, tgt)


ROW_COUNTS_SQL = """
SELECT (SELECT COUNT(*) FROM staff_source) AS source_rows,
       (SELECT COUNT(*) FROM staff_target) AS target_rows,
       abs((SELECT COUNT(*) FROM staff_source) - (SELECT COUNT(*) FROM staff_target)) AS gap
"""


def _fp_sql(table: str, cols: list[str]) -> str:
    parts = []
    for c in sorted(cols, key=str.lower):
        t = _sql_text(c, "x")
        parts.append(f"CASE WHEN {t} IS NULL THEN '-1:' ELSE CAST(length({t}) AS VARCHAR) || ':' || {t} END")
    text = " || ".join(parts)
    return (f"SELECT x.emp_no, CAST(('0x' || substr(md5({text}), 1, 15))::UBIGINT AS BIGINT) AS fingerprint "
            f"FROM {table} x")


ROW_FINGERPRINT_SQL = _fp_sql("staff_source", ["emp_no"] + _STAFF_COLS)


def row_fingerprint(spark: SparkSession, base_dir: str) -> DataFrame:
    """The portable 60-bit fingerprint of every source staff row."""
    src = parquet_table(spark, base_dir, "staff_source")
    return src.select("emp_no", row_fingerprint_col(src).alias("fingerprint"))


def table_checksum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order-independent checksum per side and whether they agree; a side that fails never matches."""
    return rc.table_checksum(read_if_stored(spark, table_path(base_dir, "staff_source")),
                             read_if_stored(spark, table_path(base_dir, "staff_target")))


TABLE_CHECKSUM_SQL = f"""
WITH s AS ({_fp_sql('staff_source', ['emp_no'] + _STAFF_COLS)}),
     t AS ({_fp_sql('staff_target', ['emp_no'] + _STAFF_COLS)}),
     a AS (SELECT (SELECT COUNT(*) FROM s) AS sn, (SELECT COUNT(*) FROM t) AS tn,
                  (SELECT COALESCE(SUM(CAST(fingerprint AS HUGEINT)), 0) FROM s) AS ss,
                  (SELECT COALESCE(SUM(CAST(fingerprint AS HUGEINT)), 0) FROM t) AS ts)
SELECT 'source' AS side, sn AS row_count, CAST(ss AS VARCHAR) AS checksum, ss = ts AS checksums_match FROM a
UNION ALL
SELECT 'target', tn, CAST(ts AS VARCHAR), ss = ts FROM a
"""


def reconcile_by_group(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-department counts, salary totals and checksums on both sides."""
    src, tgt = _staff(spark, base_dir)
    return rc.reconcile_by_group(src, tgt, ["work_dept"], "salary").withColumnsRenamed(
        {"source_amount": "source_salary", "target_amount": "target_salary"})


def _group_sql() -> str:
    def side(table):
        fp = _fp_sql(table, ["emp_no"] + _STAFF_COLS).replace(
            "SELECT x.emp_no,", "SELECT x.work_dept, x.salary,")
        return (f"SELECT work_dept, COUNT(*) AS n, SUM(salary) AS amt, "
                f"SUM(CAST(fingerprint AS HUGEINT)) AS ck FROM ({fp}) GROUP BY work_dept")

    return f"""
WITH s AS ({side('staff_source')}), t AS ({side('staff_target')})
SELECT COALESCE(s.work_dept, t.work_dept) AS work_dept,
       COALESCE(s.n, 0) AS source_rows, COALESCE(t.n, 0) AS target_rows,
       CAST(s.amt AS DECIMAL(38,3)) AS source_salary, CAST(t.amt AS DECIMAL(38,3)) AS target_salary,
       CAST(s.ck AS VARCHAR) AS source_checksum, CAST(t.ck AS VARCHAR) AS target_checksum,
       CASE WHEN t.n IS NULL THEN 'source_only' WHEN s.n IS NULL THEN 'target_only'
            WHEN s.n = t.n AND s.amt = t.amt AND s.ck = t.ck THEN 'equal' ELSE 'different' END AS status
FROM s FULL OUTER JOIN t ON s.work_dept IS NOT DISTINCT FROM t.work_dept
"""


RECONCILE_BY_GROUP_SQL = _group_sql()


def _summary_sql(src: str, tgt: str) -> str:
    cols = ["emp_no"] + _STAFF_COLS

    def fp(table):
        return _fp_sql(table, cols)

    return f"""
WITH s AS ({fp(src)}), t AS ({fp(tgt)}),
u AS (SELECT emp_no, fingerprint, 1 AS a, 0 AS b FROM s UNION ALL SELECT emp_no, fingerprint, 0, 1 FROM t),
c AS (SELECT emp_no, fingerprint, SUM(a) AS ns, SUM(b) AS nt FROM u GROUP BY ALL),
k AS (SELECT emp_no, SUM(ns) AS ns, SUM(nt) AS nt, COUNT(*) AS nc, SUM(CASE WHEN ns <> nt THEN 1 ELSE 0 END) AS nu
      FROM c GROUP BY emp_no)
SELECT CAST(SUM(ns) AS BIGINT) AS source_rows, CAST(SUM(nt) AS BIGINT) AS target_rows,
       COUNT(*) FILTER (WHERE nt = 0) AS missing_in_target,
       COUNT(*) FILTER (WHERE ns = 0) AS missing_in_source,
       COUNT(*) FILTER (WHERE ns > 0 AND nt > 0 AND nc > 1) AS changed_keys,
       COUNT(*) FILTER (WHERE ns > 1) AS duplicate_keys_source,
       COUNT(*) FILTER (WHERE nt > 1) AS duplicate_keys_target,
       COUNT(*) FILTER (WHERE nu > 0) = 0 AS same_content
FROM k
"""


def reconcile_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-row keyed comparison summary of staff_source against staff_target."""
    src, tgt = _staff(spark, base_dir)
    return rc.reconcile_summary(src, tgt, STAFF_KEY).select(
        "source_rows", "target_rows", "missing_in_target", "missing_in_source", "changed_keys",
        "has_differences", "self_comparison")


RECONCILE_SUMMARY_SQL = f"""
SELECT source_rows, target_rows, missing_in_target, missing_in_source, changed_keys,
       (missing_in_target + missing_in_source + changed_keys) > 0 AS has_differences,
       FALSE AS self_comparison
FROM ({_summary_sql('staff_source', 'staff_target')})
"""


def duplicate_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """emp_no values occurring more than once in the migrated staff table."""
    tgt = parquet_table(spark, base_dir, "staff_target")
    return rc.duplicate_keys(tgt, STAFF_KEY)


DUPLICATE_KEYS_SQL = """
SELECT emp_no, SUM(n) AS occurrences, COUNT(*) AS distinct_rows
FROM (SELECT *, COUNT(*) AS n FROM staff_target GROUP BY ALL) GROUP BY emp_no HAVING SUM(n) > 1
"""


def keyless_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Projected rows occurring more often on one side than the other (multisets)."""
    src, tgt = _staff(spark, base_dir)
    return rc.keyless_diff(src, tgt, ["emp_no", "last_name", "work_dept", "salary"],
                           casts={"salary": "decimal(12,3)"})


KEYLESS_DIFF_SQL = """
WITH u AS (SELECT emp_no, last_name, work_dept, CAST(salary AS DECIMAL(12,3)) AS salary, 1 AS a, 0 AS b FROM staff_source
           UNION ALL
           SELECT emp_no, last_name, work_dept, CAST(salary AS DECIMAL(12,3)), 0, 1 FROM staff_target),
g AS (SELECT emp_no, last_name, work_dept, salary, SUM(a) AS s, SUM(b) AS t FROM u GROUP BY ALL)
SELECT CASE WHEN s > t THEN 'source_only' ELSE 'target_only' END AS side,
       emp_no, last_name, work_dept, salary, CAST(abs(s - t) AS BIGINT) AS surplus
FROM g WHERE s <> t
"""


def sample_differences(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first ten keys of each difference kind with totals and truncation flags."""
    src, tgt = _staff(spark, base_dir)
    prof, al = rc.key_profile(src, tgt, STAFF_KEY)
    return rc.sample_differences(prof, al.keys, 10)


def sample_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same ten-percent key sample from both sides."""
    src, tgt = _staff(spark, base_dir)
    s = rc.sample_by_key(src, "emp_no").select(F.lit("source").alias("side"), "emp_no",
                                               F.col("salary").cast("decimal(12,3)").alias("salary"))
    t = rc.sample_by_key(tgt, "emp_no").select(F.lit("target").alias("side"), "emp_no",
                                               F.col("salary").cast("decimal(12,3)").alias("salary"))
    return s.unionByName(t)


SAMPLE_ROWS_SQL = """
SELECT 'source' AS side, emp_no, CAST(salary AS DECIMAL(12,3)) AS salary FROM staff_source
WHERE CAST(('0x' || substr(md5(emp_no), 1, 15))::UBIGINT % 100 AS INTEGER) < 10
UNION ALL
SELECT 'target', emp_no, CAST(salary AS DECIMAL(12,3)) FROM staff_target
WHERE CAST(('0x' || substr(md5(emp_no), 1, 15))::UBIGINT % 100 AS INTEGER) < 10
"""


def scope_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Key plus requested columns in table order; exclusion wins except over the key."""
    src = parquet_table(spark, base_dir, "staff_source")
    return rc.scope_columns(src, ["EMP_NO"],
                            include=["Salary", "bonus", "COMM", "LAST_NAME", "job", "no_such_col"],
                            exclude=["comm", "JOB"])


SCOPE_COLUMNS_SQL = "SELECT emp_no, last_name, salary, bonus FROM staff_source"


def scope_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply one SQL predicate to both sides and count what remains per side."""
    src, tgt = _staff(spark, base_dir)
    pred = "WHERE work_dept = 'D11' AND salary > 50000"
    s = rc.scope_rows(src, pred).select(F.lit("source").alias("side"))
    t = rc.scope_rows(tgt, pred).select(F.lit("target").alias("side"))
    counts = s.unionByName(t).groupBy("side").agg(F.count(F.lit(1)).alias("rows"))
    sides = s.sparkSession.createDataFrame([("source",), ("target",)], "side string")
    return sides.join(counts, "side", "left").select(
        "side", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"))


SCOPE_ROWS_SQL = """
SELECT 'source' AS side, COUNT(*) AS rows FROM staff_source WHERE work_dept = 'D11' AND salary > 50000
UNION ALL
SELECT 'target', COUNT(*) FROM staff_target WHERE work_dept = 'D11' AND salary > 50000
"""


# ------------------------------------------------------------ whole pair job

PAIR_SUMMARY_COLUMNS = ["source_rows", "target_rows", "missing_in_target", "missing_in_source",
                        "changed_keys", "duplicate_keys_source", "duplicate_keys_target",
                        "same_content", "has_differences"]

CELL_SCHEMA = T.StructType([
    T.StructField("emp_no", T.StringType()), T.StructField("field", T.StringType()),
    T.StructField("source_value", T.StringType()), T.StructField("target_value", T.StringType())])


def reconcile_pair(spark: SparkSession, src: DataFrame, tgt: DataFrame, keys: list[str],
                   out_root: str, run_id: str, pair: str,
                   columns: list[str] | None = None) -> DataFrame:
    """Compare one table pair and store everything needed to inspect it under the run.

    Writes, under ``out_root``: both schemas, the keys that are not equal on
    both sides (the profile of differences, usually tiny), the first ten keys
    of each kind with truncation flags, the cell differences of changed keys
    and the summary.  Returns the stored summary.  Its ``one_sided_columns``
    names columns that only one side has; with any, the pair is never clean.
    """
    schemas = spark.createDataFrame(
        [("source", f.name, f.dataType.simpleString(), i + 1) for i, f in enumerate(src.schema.fields)]
        + [("target", f.name, f.dataType.simpleString(), i + 1) for i, f in enumerate(tgt.schema.fields)],
        "side string, column_name string, data_type string, ordinal int")
    write_run(schemas, os.path.join(out_root, "schemas"), run_id, pair)

    prof, al = rc.key_profile(src, tgt, keys, columns)
    rows = Observation()
    prof = prof.observe(rows, F.sum("n_src").alias("source"), F.sum("n_tgt").alias("target"))
    notable = prof.filter((F.col("kind") != "same") | (F.col("n_src") > 1) | (F.col("n_tgt") > 1)
                          | (F.col("n_unbalanced") > 0))
    notable_path = write_run(notable, os.path.join(out_root, "key_differences"), run_id, pair)
    stored = spark.read.parquet(notable_path)
    counted = rows.get
    shared = F.lit(not al.one_sided)
    agg = stored.agg(
        F.count_if(F.col("kind") == "missing_in_target").alias("missing_in_target"),
        F.count_if(F.col("kind") == "missing_in_source").alias("missing_in_source"),
        F.count_if(F.col("kind") == "changed").alias("changed_keys"),
        F.count_if(F.col("n_src") > 1).alias("duplicate_keys_source"),
        F.count_if(F.col("n_tgt") > 1).alias("duplicate_keys_target"),
        F.count_if(F.col("n_unbalanced") > 0).alias("_unbalanced"))
    summary = agg.select(
        *[F.lit(counted[side] or 0).cast("long").alias(f"{side}_rows") for side in ("source", "target")],
        "missing_in_target", "missing_in_source", "changed_keys",
        "duplicate_keys_source", "duplicate_keys_target",
        ((F.col("_unbalanced") == 0) & shared).alias("same_content"),
        ((F.col("missing_in_target") + F.col("missing_in_source") + F.col("changed_keys") > 0) | ~shared)
        .alias("has_differences"),
        F.lit(al.one_sided).cast("array<string>").alias("one_sided_columns"),
        F.lit("ok").alias("status"))
    summary_path = write_run(summary, os.path.join(out_root, "summary"), run_id, pair)

    samples = rc.sample_differences(stored, al.keys, 10)
    write_run(samples, os.path.join(out_root, "samples"), run_id, pair)

    changed = stored.filter(F.col("kind") == "changed").select(*al.keys)
    cells = rc.field_mismatches(src, tgt, keys, columns, changed)
    write_run(cells, os.path.join(out_root, "cells"), run_id, pair)
    return spark.read.parquet(summary_path)


def reconcile_table_pair(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compare the migrated staff table with its source and store the run.

    A side that cannot be read stores an ``error`` summary and the job fails;
    it never reports a clean comparison.
    """
    root = work_dir(spark, "reconcile_table_pair")
    run_id, pair = "r0001", "staff"
    try:
        src, tgt = _staff(spark, base_dir)
        src.schema, tgt.schema
    except Exception as exc:
        append_audit(spark, root, run_id, "reconcile_table_pair", "load", pair, None, "error", str(exc))
        raise
    summary = reconcile_pair(spark, src, tgt, STAFF_KEY, root, run_id, pair)
    append_audit(spark, root, run_id, "reconcile_table_pair", "summary", pair, None, "ok")
    return summary.select(*PAIR_SUMMARY_COLUMNS)


RECONCILE_TABLE_PAIR_SQL = f"""
SELECT source_rows, target_rows, missing_in_target, missing_in_source, changed_keys,
       duplicate_keys_source, duplicate_keys_target, same_content,
       (missing_in_target + missing_in_source + changed_keys) > 0 AS has_differences
FROM ({_summary_sql('staff_source', 'staff_target')})
"""


def write_run_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store run r0001's cell differences for pair ``staff`` and read exactly them back."""
    root = work_dir(spark, "runs")
    src, tgt = _staff(spark, base_dir)
    cells = rc.field_mismatches(src, tgt, STAFF_KEY)
    write_run(cells, root, "r0001", "staff")
    return read_run(spark, root, CELL_SCHEMA, "r0001").select(
        "run_id", "pair", "emp_no", "field", "source_value", "target_value")


WRITE_RUN_SQL = f"""
SELECT 'r0001' AS run_id, 'staff' AS pair, emp_no, field, source_value, target_value
FROM ({FIELD_MISMATCHES_SQL})
"""


def bucket_checksums(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per key bucket of emp_no (64 buckets): rows and content checksums on both sides."""
    src, tgt = _staff(spark, base_dir)
    return rc.bucket_checksums(src, tgt, STAFF_KEY, 64)


SAMPLE_DIFFERENCES_SQL = f"""
WITH k AS (SELECT emp_no, CASE WHEN nt = 0 THEN 'missing_in_target' WHEN ns = 0 THEN 'missing_in_source'
                               WHEN nc > 1 THEN 'changed' END AS kind
           FROM ({_summary_sql('staff_source', 'staff_target').replace(
               'SELECT CAST(SUM(ns) AS BIGINT) AS source_rows', 'SELECT emp_no, ns, nt, nc, CAST(SUM(ns) AS BIGINT) AS source_rows').replace(
               'FROM k\n', 'FROM k GROUP BY emp_no, ns, nt, nc\n')})),
r AS (SELECT kind, emp_no, CAST(row_number() OVER (PARTITION BY kind ORDER BY emp_no) AS INTEGER) AS rank,
             COUNT(*) OVER (PARTITION BY kind) AS total FROM k WHERE kind IS NOT NULL)
SELECT kind, emp_no, rank, total, total > 10 AS truncated FROM r WHERE rank <= 10
"""


def reconcile_changed_buckets(spark: SparkSession, base_dir: str, buckets: int = 64) -> DataFrame:
    """Keyed differences found by comparing only the key buckets whose checksums disagree.

    A first pass checksums every bucket on both sides (one scan, a shuffle of
    ``buckets`` partial results); the keyed comparison then reads only rows of
    the disagreeing buckets.  A bucket that agrees holds the same rows on both
    sides, so the missing and changed counts equal those of a full comparison.
    The list of disagreeing buckets is bounded by ``buckets``.
    """
    src, tgt = _staff(spark, base_dir)
    sums = rc.bucket_checksums(src, tgt, STAFF_KEY, buckets)
    different = [r["bucket"] for r in sums.filter(F.col("status") == "different").select("bucket").collect()]
    prof, _ = rc.key_profile(rc.restrict_to_buckets(src, STAFF_KEY, buckets, different),
                             rc.restrict_to_buckets(tgt, STAFF_KEY, buckets, different), STAFF_KEY)
    counts = prof.agg(
        F.count_if(F.col("kind") == "missing_in_target").alias("missing_in_target"),
        F.count_if(F.col("kind") == "missing_in_source").alias("missing_in_source"),
        F.count_if(F.col("kind") == "changed").alias("changed_keys"))
    return counts.select(
        F.lit(buckets).alias("buckets"), F.lit(len(different)).alias("buckets_compared"),
        "missing_in_target", "missing_in_source", "changed_keys",
        ((F.col("missing_in_target") + F.col("missing_in_source") + F.col("changed_keys")) > 0)
        .alias("has_differences"))


def explain_differences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Differing staff cells per column and cause: padding, Unicode form, case, NULLs or real values."""
    src, tgt = _staff(spark, base_dir)
    return rc.difference_causes(rc.field_mismatches(src, tgt, STAFF_KEY), STAFF_KEY)


EXPLAIN_DIFFERENCES_SQL = f"""
SELECT field, CASE
    WHEN source_value IS NULL OR target_value IS NULL THEN
        CASE WHEN COALESCE(source_value, target_value) IN ('', 'NULL') THEN 'null_text' ELSE 'null' END
    WHEN rtrim(source_value, ' ') = rtrim(target_value, ' ') THEN 'padding'
    WHEN nfc_normalize(rtrim(source_value, ' ')) = nfc_normalize(rtrim(target_value, ' ')) THEN 'unicode'
    WHEN lower(nfc_normalize(rtrim(source_value, ' '))) = lower(nfc_normalize(rtrim(target_value, ' '))) THEN 'case'
    ELSE 'value' END AS cause, COUNT(*) AS cells, COUNT(DISTINCT emp_no) AS keys
FROM ({FIELD_MISMATCHES_SQL}) GROUP BY 1, 2
"""


def pair_keyless_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Without a key: each staff row that has no equal in the target, its changed copy and the column that changed."""
    return cp.changed_counterparts(*_staff(spark, base_dir)).select("emp_no", "n_counterparts", "field", "source_value", "target_value")


def locate_difference_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of staff by department, job, sex and education that hold more faults than an even spread would give them."""
    return cp.difference_groups(*_staff(spark, base_dir), ["emp_no"], ["work_dept", "job", "sex", "ed_level"])


LOCATE_DIFFERENCE_GROUPS_SQL = f"""
WITH bad AS (SELECT emp_no FROM ({MISSING_IN_TARGET_SQL}) UNION SELECT emp_no FROM ({CHANGED_ROWS_SQL})),
x AS (SELECT s.*, (emp_no IN (FROM bad))::INT AS bad FROM staff_source s),
n AS (SELECT COUNT(*) AS n, SUM(bad) AS b FROM x),
g AS (SELECT concat_ws(',', CASE WHEN GROUPING(work_dept) = 0 THEN 'work_dept' END, CASE WHEN GROUPING(job) = 0 THEN 'job' END,
                       CASE WHEN GROUPING(sex) = 0 THEN 'sex' END, CASE WHEN GROUPING(ed_level) = 0 THEN 'ed_level' END) AS group_columns,
             work_dept, job, sex, ed_level, COUNT(*) AS n_rows, SUM(bad)::BIGINT AS n_faulty
      FROM x GROUP BY CUBE (work_dept, job, sex, ed_level))
SELECT g.*, rank() OVER (ORDER BY n_faulty * n.n - n_rows * n.b DESC) AS place FROM g, n WHERE group_columns <> '' AND n_faulty > 0
"""
