"""Loads of a staged feed into a type-2 history and its detail rows.

A load takes the feed above the history's high-water mark, opens new documents, closes
corrected ones and then does the same for their detail rows, parents first.  It writes
every table anew under its run id; the run's audit row is written last and makes all of
them current at once.  A failed run therefore leaves the tables as they were.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from copyproof.operators import history as hi
from copyproof.functions.legacy import minus_seconds
from copyproof.sources.tables import read_if_stored

# Entities never loaded: the placeholder id and a withheld test entity.
DEFAULT_BLOCK_LIST = ["NOTIN", "800000001"]

# Feed columns a delta load uses (the payload is not carried into the history).
LOAD_COLUMNS = ["message_id", "sender", "country", "load_id", "body_id", "entity_id", "doc_id",
                "corrects_doc_id", "doc_type", "op", "seq", "entity_name", "staged_at"]


def gated_rows(feed: DataFrame, approvals: DataFrame, mark: int, block_list: list[str]) -> DataFrame:
    """Feed rows above the mark, of approved bodies, not blocked, latest load per document."""
    keys = ["message_id", "country", "load_id", "body_id"]
    approved = approvals.filter(F.col("process") == "Y").select(*keys).distinct()
    rows = (hi.rows_after_mark(feed, mark).join(approved, keys, "left_semi")
            .filter(~F.col("entity_id").isin(*block_list)))
    return hi.keep_latest(rows, ["doc_id"], "load_id")


def audit_row(taken: DataFrame, history: DataFrame, run_id: str, mark: int) -> DataFrame:
    """Documents opened, amended and deleted, targets closed, and the new high-water mark."""
    targets = taken.filter(F.col("op").isin("A", "D") & F.col("corrects_doc_id").isNotNull()).select(
        F.col("corrects_doc_id").alias("doc_id")).distinct()
    known = history.select("doc_id").unionByName(taken.select("doc_id"))
    closed = known.join(targets, "doc_id", "left_semi").agg(F.count_distinct("doc_id").alias("closed_targets"))
    counts = taken.agg(
        F.count_distinct(F.when(F.col("op") == "I", F.col("doc_id"))).alias("inserted"),
        F.count_distinct(F.when(F.col("op") == "A", F.col("doc_id"))).alias("amended"),
        F.count_distinct(F.when(F.col("op") == "D", F.col("doc_id"))).alias("deleted"),
        F.max("load_id").alias("_top"))
    return counts.crossJoin(closed).select(
        F.lit(run_id).alias("run_id"), "inserted", "amended", "deleted", "closed_targets",
        F.lit(mark).cast("bigint").alias("old_mark"),
        F.coalesce(F.col("_top"), F.lit(mark)).cast("bigint").alias("new_mark"), F.lit("OK").alias("result"))


def versions_after(history: DataFrame, rows: DataFrame, header: DataFrame, closing: DataFrame) -> DataFrame:
    """The history after gated feed rows and their closers: documents opened, and corrected ones closed, old and new alike."""
    opened = hi.open_versions(rows, header, history)
    every = history.select(*hi.HISTORY_COLUMNS).unionByName(opened.select(*hi.HISTORY_COLUMNS))
    return hi.close_corrected(every, closing).select(*hi.HISTORY_COLUMNS)


# ---------------------------------------------------------------- detail rows

#: A detail row belongs to the document that agrees with it in these columns.
PARENT_KEYS = ["entity_id", "doc_id", "body_id", "load_id"]


def _detail_rows(detail: DataFrame) -> DataFrame:
    """Distinct inserted and amended detail rows, dealt out by parent, as all later steps need them."""
    return detail.where(F.col("op").isin("I", "A")).repartition(*PARENT_KEYS).distinct()


def open_details(detail: DataFrame, parents: DataFrame, closing: DataFrame, order: str = "position") -> DataFrame:
    """The detail rows of ``parents`` as versions that start and end with their document.

    Rows are numbered anew within their document by ``order``, equal places sharing a
    number.  ``closing`` are the feed's closers; one that names the document and reaches
    the detail's load ends it.  Repeated rows count once, rows without a parent are left out.
    """
    starts = parents.groupBy(*PARENT_KEYS).agg(F.min("valid_from").alias("valid_from"))
    own = _detail_rows(detail).join(starts, PARENT_KEYS)
    return close_details(hi.resequence(own, PARENT_KEYS, order), closing)


def close_details(versions: DataFrame, closing: DataFrame) -> DataFrame:
    """Detail versions with ``valid_to`` and ``is_current``; what has ended before stays as it is."""
    ended = F.col("valid_to") if "valid_to" in versions.columns else F.lit(None).cast("timestamp_ntz")
    rows = versions.withColumn("_ended", ended).drop("valid_to", "is_current")
    end = F.coalesce("_ended", "closed_at")
    return (hi.cascade_close(rows, closing).withColumn("valid_to", end)
            .withColumn("is_current", F.when(end.isNull(), "Y").otherwise("N")).drop("_ended", "closed_at"))


def details_without_parent(detail: DataFrame, parents: DataFrame) -> DataFrame:
    """Detail rows that no document of the load claims."""
    return _detail_rows(detail).join(parents.select(*PARENT_KEYS), PARENT_KEYS, "left_anti")


# ---------------------------------------------------------------- stored loads

def _runs(spark: SparkSession, root: str) -> DataFrame | None:
    return read_if_stored(spark, os.path.join(root, "runs"))


def loaded(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """A table (``history`` or ``detail``) as the last complete load left it; None before the first."""
    runs = _runs(spark, root)
    last = None if runs is None else runs.agg(F.max_by("run_id", "logged_at")).first()[0]
    return None if last is None else spark.read.parquet(os.path.join(root, name, f"run={last}"))


def apply_load(spark: SparkSession, feed: DataFrame, detail: DataFrame, header: DataFrame, approvals: DataFrame,
               history: DataFrame, root: str, run_id: str, floor: int = 0, block_list: list[str] = DEFAULT_BLOCK_LIST,
               require_clean_history: bool = True) -> bool:
    """Apply the feed above the high-water mark; False if the run has been completed before.

    ``history`` is the starting point of the first load under ``root``; later loads go on
    from what the last one stored.  ``detail`` holds the staged detail rows.  A history
    that breaks its invariants is refused with a ``HistoryCheckError`` before anything is
    written, unless ``require_clean_history`` is False.
    """
    runs = _runs(spark, root)
    if runs is not None and not runs.where(F.col("run_id") == run_id).isEmpty():
        return False
    history = history if runs is None else loaded(spark, root, "history")
    if require_clean_history:
        hi.require_valid_history(hi.history_problems(history))

    def stored(df: DataFrame, name: str) -> DataFrame:
        path = os.path.join(root, name, f"run={run_id}")
        df.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    mark = hi.high_water_mark(history, floor)
    gated = gated_rows(feed, approvals, mark, block_list)
    rows = stored(gated.select(*[c for c in gated.columns if c in LOAD_COLUMNS]), "taken")
    closing = stored(hi.closers(rows, header), "closers")
    versions = stored(versions_after(history, rows, header, closing), "history")
    details = open_details(detail, versions.where(F.col("load_id") > mark), closing)
    before = loaded(spark, root, "detail")
    stored(details if before is None else close_details(before, closing).unionByName(details), "detail")
    (audit_row(rows, history, run_id, mark).withColumn("logged_at", F.current_timestamp())
     .write.mode("append").parquet(os.path.join(root, "runs")))
    return True
