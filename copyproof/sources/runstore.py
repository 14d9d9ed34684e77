"""Run results and audit rows, stored as Parquet partitioned by run and pair.

Each run writes its own ``run_id=<id>/pair=<name>`` partition with Spark's
overwrite mode, so re-running a run id replaces exactly that run and never
touches another.  Readers pass the run id as a filter, which Spark turns into
partition pruning: other runs' files are never opened.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _part(value: str) -> str:
    bad = set('/\\=\0')
    if not value or any(ch in bad for ch in value):
        raise ValueError(f"run id or pair name not usable as a folder name: {value!r}")
    return value


def write_run(df: DataFrame, root: str, run_id: str, pair: str) -> str:
    """Store one run's rows for one pair, replacing that run's earlier rows for the pair."""
    path = os.path.join(root, f"run_id={_part(run_id)}", f"pair={_part(pair)}")
    df.write.mode("overwrite").parquet(path)
    return path


def read_run(spark: SparkSession, root: str, schema: T.StructType, run_id: str,
             pair: str | None = None) -> DataFrame:
    """Read back one run (optionally one pair); the run id prunes partitions.

    ``schema`` is the stored rows' schema without the partition columns; the
    partition columns are always read as text.
    """
    full = T.StructType(list(schema.fields) + [T.StructField("run_id", T.StringType()),
                                                T.StructField("pair", T.StringType())])
    df = spark.read.schema(full).option("basePath", root).parquet(root)
    df = df.filter(F.col("run_id") == run_id)
    if pair is not None:
        df = df.filter(F.col("pair") == pair)
    return df


AUDIT_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("job", T.StringType()),
    T.StructField("step", T.StringType()),
    T.StructField("target", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("result", T.StringType()),
    T.StructField("detail", T.StringType()),
    T.StructField("logged_at", T.TimestampNTZType()),
])


def append_audit(spark: SparkSession, root: str, run_id: str, job: str, step: str,
                 target: str | None, rows: int | None, result: str,
                 detail: str | None = None) -> None:
    """Append one audit row (one small file) to the audit table under ``root``."""
    now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    row = [(run_id, job, step, target, rows, result, detail, now)]
    spark.createDataFrame(row, AUDIT_SCHEMA).coalesce(1).write.mode("append").parquet(
        os.path.join(root, "audit"))


def read_audit(spark: SparkSession, root: str) -> DataFrame:
    """All audit rows written under ``root``."""
    return spark.read.schema(AUDIT_SCHEMA).parquet(os.path.join(root, "audit"))
