"""Load jobs and run-log reports: full, incremental and verified loads of the staff table."""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from copyproof.operators import movement as mv
from copyproof.operators import reconcile as rc
from copyproof.session import table_path, work_dir
from copyproof.sources.runstore import append_audit, write_run
from copyproof.sources.tables import TableSource, observed_load, parquet_table, read_table

BATCH_TIME = _dt.datetime(2025, 1, 1)
STAFF_KEY = ["emp_no"]


def full_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replace the staff target with all source rows stamped with the batch time."""
    root = work_dir(spark, "full_load")
    src = parquet_table(spark, base_dir, "staff_source")
    target, n = mv.replace_table(spark, mv.full_load(src, BATCH_TIME), root, "staff")
    append_audit(spark, root, "full_load", "full_load", "load", "staff", n, "OK")
    return target


FULL_LOAD_SQL = "SELECT *, TIMESTAMP '2025-01-01 00:00:00' AS loaded_at FROM staff_source"


def incremental_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Move new and changed staff rows into the target, overwriting on a key clash."""
    root = work_dir(spark, "incremental_load")
    src = parquet_table(spark, base_dir, "staff_source")
    tgt = parquet_table(spark, base_dir, "staff_target")
    counts = mv.load_counts(src, tgt, STAFF_KEY).first()
    result, n = mv.replace_table(spark, mv.incremental_load(src, tgt, STAFF_KEY), root, "staff")
    append_audit(spark, root, "incremental_load", "incremental_load", "load", "staff", n, "OK",
                 f"inserted={counts['inserted']} overwritten={counts['overwritten']} kept={counts['kept']}")
    return result


INCREMENTAL_LOAD_SQL = """
SELECT emp_no, last_name, first_name, mid_init, work_dept, job, CAST(salary AS DECIMAL(11,3)) AS salary,
       bonus, comm, phone_no, hire_date, ed_level, sex, birth_date, 'source' AS origin FROM staff_source
UNION ALL
SELECT t.*, 'target' FROM staff_target t
WHERE NOT EXISTS (SELECT 1 FROM staff_source s WHERE s.emp_no IS NOT DISTINCT FROM t.emp_no)
"""


def verify_after_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load incrementally, then reconcile source against the new target to prove the copy."""
    root = work_dir(spark, "verify_after_load")
    src = parquet_table(spark, base_dir, "staff_source")
    tgt = parquet_table(spark, base_dir, "staff_target")
    new_tgt, _ = mv.replace_table(spark, mv.incremental_load(src, tgt, STAFF_KEY, origin_column=None),
                                  root, "staff")
    s = rc.reconcile_summary(src, new_tgt, STAFF_KEY)
    summary = s.select("source_rows", "target_rows", "missing_in_target", "missing_in_source",
                       "changed_keys",
                       ((F.col("missing_in_target") == 0) & (F.col("changed_keys") == 0)).alias("verified"))
    path = write_run(summary, os.path.join(root, "summary"), "r0001", "staff")
    return spark.read.parquet(path)


def read_table_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the whole migrated staff table in parallel splits and record its count."""
    src = TableSource("parquet", table_path(base_dir, "staff_target"))
    started = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    df, obs = observed_load(read_table(spark, src), "staff_target")
    root = work_dir(spark, "read_table")
    path = os.path.join(root, "staff_target")
    df.write.parquet(path)
    append_audit(spark, root, "read_table", "read_table", "load", "staff_target",
                 obs.get.get("rows"), "OK", f"started {started:%Y-%m-%d %H:%M:%S}")
    return spark.read.parquet(path)


READ_TABLE_SQL = "SELECT * FROM staff_target"


def movement_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tables moved and failed, rows moved and the step success rate from the run log."""
    return mv.movement_summary(parquet_table(spark, base_dir, "run_log"))


MOVEMENT_SUMMARY_SQL = """
WITH l AS (SELECT DISTINCT * FROM run_log)
SELECT COUNT(DISTINCT CASE WHEN result IN ('OK', 'WARNING') THEN target_table END) AS tables_moved,
       COUNT(DISTINCT CASE WHEN result = 'ERROR' THEN target_table END) AS tables_failed,
       CAST(COALESCE(SUM(CASE WHEN result IN ('OK', 'WARNING') THEN COALESCE(rows_moved, 0) END), 0) AS BIGINT) AS rows_moved,
       CAST(COUNT(*) FILTER (WHERE result IN ('OK', 'WARNING')) AS DOUBLE) / COUNT(result) AS success_rate
FROM l
"""


def latest_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logged steps of each target table's newest run."""
    return mv.latest_run(parquet_table(spark, base_dir, "run_log")).select(
        "target_table", "run_id", "step", "result", "rows_moved")


LATEST_RUN_SQL = """
WITH n AS (SELECT target_table, arg_max(run_id, (started_at, run_id)) AS run_id FROM run_log GROUP BY 1)
SELECT l.target_table, l.run_id, l.step, l.result, l.rows_moved FROM run_log l JOIN n USING (target_table, run_id)
"""


def running_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cumulative rows moved into each target table, step by step."""
    log = parquet_table(spark, base_dir, "run_log")
    return mv.running_sum(log, "rows_moved", ["target_table"], ["started_at", "run_id", "step"],
                          "cumulative_rows").select("target_table", "run_id", "step", "rows_moved",
                                                    "cumulative_rows")


RUNNING_SUM_SQL = """
SELECT target_table, run_id, step, rows_moved,
       CAST(SUM(rows_moved) OVER (PARTITION BY target_table ORDER BY started_at, run_id, step
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_rows
FROM run_log
"""


def run_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Totals of a run where each department is one table pair."""
    src = parquet_table(spark, base_dir, "staff_source")
    tgt = parquet_table(spark, base_dir, "staff_target")
    return mv.run_totals(mv.summaries_by_partition(src, tgt, STAFF_KEY, ["work_dept"]))


_STAFF_ROW = ("emp_no, first_name, mid_init, last_name, work_dept, phone_no, hire_date, job, ed_level, sex, "
              "birth_date, CAST(salary AS DECIMAL(11,3)) AS salary, bonus, comm")

RUN_TOTALS_SQL = f"""
WITH u AS (SELECT *, 1 AS a, 0 AS b FROM (SELECT {_STAFF_ROW} FROM staff_source)
           UNION ALL SELECT *, 0, 1 FROM (SELECT {_STAFF_ROW} FROM staff_target)),
c AS (SELECT * EXCLUDE (a, b), SUM(a) AS ns, SUM(b) AS nt FROM u GROUP BY ALL),
k AS (SELECT work_dept, emp_no, SUM(ns) AS ns, SUM(nt) AS nt, COUNT(*) AS nc FROM c GROUP BY work_dept, emp_no),
p AS (SELECT work_dept, SUM(ns) AS sr, SUM(nt) AS tr,
             COUNT(*) FILTER (WHERE nt = 0) + COUNT(*) FILTER (WHERE ns = 0)
             + COUNT(*) FILTER (WHERE ns > 0 AND nt > 0 AND nc > 1) AS diffs
      FROM k GROUP BY work_dept)
SELECT COUNT(*) AS tables, COUNT(*) FILTER (WHERE diffs > 0) AS tables_with_differences,
       CAST(SUM(diffs) AS BIGINT) AS total_differences, CAST(SUM(sr) AS BIGINT) AS source_rows,
       CAST(SUM(tr) AS BIGINT) AS target_rows
FROM p
"""

VERIFY_AFTER_LOAD_SQL = f"""
WITH nt AS (SELECT * EXCLUDE (origin) FROM ({INCREMENTAL_LOAD_SQL})),
u AS (SELECT *, 1 AS a, 0 AS b FROM (SELECT {_STAFF_ROW} FROM staff_source)
      UNION ALL SELECT *, 0, 1 FROM (SELECT {_STAFF_ROW} FROM nt)),
c AS (SELECT * EXCLUDE (a, b), SUM(a) AS ns, SUM(b) AS nt FROM u GROUP BY ALL),
k AS (SELECT emp_no, SUM(ns) AS ns, SUM(nt) AS nt, COUNT(*) AS nc FROM c GROUP BY emp_no),
s AS (SELECT CAST(SUM(ns) AS BIGINT) AS source_rows, CAST(SUM(nt) AS BIGINT) AS target_rows,
             COUNT(*) FILTER (WHERE nt = 0) AS missing_in_target, COUNT(*) FILTER (WHERE ns = 0) AS missing_in_source,
             COUNT(*) FILTER (WHERE ns > 0 AND nt > 0 AND nc > 1) AS changed_keys FROM k)
SELECT *, missing_in_target = 0 AND changed_keys = 0 AS verified FROM s
"""
