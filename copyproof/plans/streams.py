"""Streaming jobs over the entity feed's landing folder, run until the folder is drained.

Each call uses a fresh run folder under the shared checkpoint folder; running
the same query again on that folder resumes from its checkpoint and applies
nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from copyproof.operators import history as hi
from copyproof.plans.feed import FEED_SCHEMA
from copyproof.session import table_path, work_dir
from copyproof.sources.tables import parquet_table
from copyproof.streaming import feed_streams as fs


def _feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored feed as a stream; as a pattern, its path may be one file or a folder of part files."""
    return fs.feed_stream(spark, table_path(base_dir, "entity_feed")[:-1] + "[t]", FEED_SCHEMA)


def continuous_sync(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Keep the per-entity target in step with the feed; a late row never replaces a newer one."""
    root = root or work_dir(spark, "continuous_sync")
    fs.sync_latest(_feed(spark, base_dir), root)
    fs.sync_latest(_feed(spark, base_dir), root)
    return fs.synced_target(spark, root).select(
        "entity_id", "doc_id", "load_id", "op", "entity_name", "staged_at")


_SYNC_KEY = "(load_id, staged_at, seq, doc_id, op, entity_name IS NOT NULL, entity_name)"

CONTINUOUS_SYNC_SQL = f"""
SELECT entity_id, arg_max(doc_id, {_SYNC_KEY}) AS doc_id, MAX(load_id) AS load_id,
       arg_max(op, {_SYNC_KEY}) AS op, arg_max_null(entity_name, {_SYNC_KEY}) AS entity_name,
       arg_max(staged_at, {_SYNC_KEY}) AS staged_at
FROM entity_feed GROUP BY entity_id
"""


def streaming_load_counts(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Running rows, documents and entities per load and operation from the feed stream."""
    root = root or work_dir(spark, "streaming_load_counts")
    fs.load_counts_stream(_feed(spark, base_dir), root)
    fs.load_counts_stream(_feed(spark, base_dir), root)
    return fs.running_counts(spark, root)


STREAMING_LOAD_COUNTS_SQL = """
SELECT load_id, op, COUNT(*) AS rows, COUNT(DISTINCT doc_id) AS docs, COUNT(DISTINCT entity_id) AS entities
FROM entity_feed GROUP BY load_id, op
"""


def stream_feed_to_history(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Apply the feed to the history as a stream; returns the history after the last batch.

    The given history is taken as it is; ``validate_history`` reports its problems.
    """
    root = root or work_dir(spark, "stream_feed_to_history")
    header, approvals, history = (parquet_table(spark, base_dir, n) for n in ("msg_header", "approvals", "entity_history"))
    floor = hi.high_water_mark(history, 0)
    for _ in range(2):
        fs.stream_into_history(_feed(spark, base_dir), header, approvals, history, root, floor, require_clean_history=False)
    return fs.streamed_history(spark, root, history)


def stream_document_status(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Every reported document's status from the feed stream, also where a correction came first."""
    root = root or work_dir(spark, "stream_document_status")
    for _ in range(2):
        fs.document_status_stream(_feed(spark, base_dir), root)
    return fs.document_status(spark, root)


STREAM_DOCUMENT_STATUS_SQL = """
WITH c AS (SELECT corrects_doc_id AS doc_id, max(op) AS op, arg_min(doc_id, (load_id, staged_at, doc_id)) AS closed_by, max(load_id) AS last
           FROM entity_feed WHERE op IN ('A', 'D') AND corrects_doc_id != doc_id GROUP BY 1),
d AS (SELECT doc_id, max(load_id) AS last FROM entity_feed GROUP BY 1 HAVING bool_or(op IN ('I', 'A')))
SELECT d.doc_id, CASE c.op WHEN 'D' THEN 'deleted' WHEN 'A' THEN 'amended' ELSE 'open' END AS status, c.closed_by,
       greatest(d.last, c.last) AS last_load_id
FROM d LEFT JOIN c USING (doc_id)
"""
