"""Structured Streaming jobs over the staged entity feed.

The feed arrives as Parquet files in a landing folder; each job reads it with
``readStream`` (a fixed schema, optionally a file-name glob and a cap on files
per micro-batch), keeps its progress in a checkpoint folder and writes its
target after every micro-batch with ``foreachBatch``.  Every batch write goes
to a folder named by the batch id and replaces it, so a batch replayed after
a failure rewrites the same folder instead of adding rows: the target is
exactly-once even though ``foreachBatch`` itself is at-least-once.

``trigger(availableNow=True)`` processes what is there and stops, which suits
scheduled runs and tests; the same query runs continuously with a processing
time trigger.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from copyproof.operators import history as hi
from copyproof.operators import loads
from copyproof.sources.tables import read_if_stored


def feed_stream(spark: SparkSession, folder: str, schema: T.StructType, glob: str | None = None,
                max_files: int | None = None) -> DataFrame:
    """The landing folder as a stream of feed rows."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(folder)


def _batch_path(root: str, name: str, batch_id: int) -> str:
    return os.path.join(root, name, f"batch_id={batch_id}")


def _run(query_writer, checkpoint: str, continuous: bool) -> None:
    w = query_writer.option("checkpointLocation", checkpoint)
    w = w.trigger(processingTime="30 seconds") if continuous else w.trigger(availableNow=True)
    w.start().awaitTermination()


# ------------------------------------------------------------ latest row per entity

SYNC_ORDER = ["load_id", "staged_at", "seq", "doc_id"]
SYNC_CARRIED = ["op", "entity_name"]


def sync_latest(stream: DataFrame, root: str, key: str = "entity_id", continuous: bool = False,
                compact_every: int = 20) -> None:
    """Keep one row per key: the row ranking highest by load, staging time, seq and document.

    Each micro-batch is reduced to its highest-ranking row per key and written under
    its batch id; readers take the highest over all batches, so a late, lower-ranking
    row never replaces a newer one, repeated rows change nothing, and the stream holds
    no state.  Every ``compact_every`` batches the target is folded into a snapshot, so
    readers scan one snapshot plus the few batches after it.  Both writes are keyed by
    batch id and so idempotent.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        best = batch.groupBy(key).agg(F.max(F.struct(*SYNC_ORDER, *SYNC_CARRIED)).alias("r"))
        best.write.mode("overwrite").parquet(_batch_path(root, "updates", batch_id))
        if batch_id % compact_every == compact_every - 1:
            merged = _merged_updates(batch.sparkSession, root, key, upto=batch_id)
            merged.write.mode("overwrite").parquet(os.path.join(root, "snapshots", f"upto={batch_id}"))

    _run(stream.writeStream.foreachBatch(write), os.path.join(root, "_checkpoint"), continuous)


def _latest_snapshot(spark: SparkSession, root: str, upto: int | None = None) -> int | None:
    snaps = read_if_stored(spark, os.path.join(root, "snapshots"))
    if snaps is None:
        return None
    if upto is not None:
        snaps = snaps.filter(F.col("upto") < upto)
    return snaps.agg(F.max("upto")).first()[0]


def _merged_updates(spark: SparkSession, root: str, key: str, upto: int | None = None) -> DataFrame:
    """Per key the highest-ranking row over the latest snapshot and the batches after it."""
    snap = _latest_snapshot(spark, root, upto)
    updates = spark.read.parquet(os.path.join(root, "updates"))
    if upto is not None:
        updates = updates.filter(F.col("batch_id") <= upto)
    parts = updates.select(key, "r")
    if snap is not None:
        base = spark.read.parquet(os.path.join(root, "snapshots", f"upto={snap}")).select(key, "r")
        parts = base.unionByName(updates.filter(F.col("batch_id") > snap).select(key, "r"))
    return parts.groupBy(key).agg(F.max("r").alias("r"))


def synced_target(spark: SparkSession, root: str, key: str = "entity_id") -> DataFrame:
    """The target as of the last written micro-batch: per key, its highest-ranking row."""
    best = _merged_updates(spark, root, key)
    return best.select(key, *[F.col(f"r.{c}").alias(c) for c in SYNC_ORDER + SYNC_CARRIED])


# ------------------------------------------------------------ running counts

LOAD_KEYS = ["load_id", "op"]


def load_counts_stream(stream: DataFrame, root: str, continuous: bool = False) -> None:
    """Running rows, distinct documents and distinct entities per (load, op).

    Each micro-batch stores its distinct documents and entities per load with their
    number of rows, and then the counts of the loads that it holds rows of, over all
    batches so far.  Both writes are keyed by batch id and so idempotent; distinct
    counts stay exact across batches, splits and restarts, and the stream holds no state.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark, seen = batch.sparkSession, _batch_path(root, "seen", batch_id)
        batch.groupBy(*LOAD_KEYS, "doc_id", "entity_id").agg(F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(seen)
        present = [r[0] for r in spark.read.parquet(seen).select("load_id").distinct().collect()]  # one id per daily load
        (spark.read.parquet(os.path.join(root, "seen")).where(F.col("load_id").isin(present)).groupBy(*LOAD_KEYS)
         .agg(F.sum("n").alias("rows"), F.count_distinct("doc_id").alias("docs"), F.count_distinct("entity_id").alias("entities"))
         .write.mode("overwrite").parquet(_batch_path(root, "counts", batch_id)))

    _run(stream.writeStream.foreachBatch(write), os.path.join(root, "_checkpoint"), continuous)


def running_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per (load, op) the counts as of the last micro-batch that brought rows near it."""
    counts = ["rows", "docs", "entities"]
    last = spark.read.parquet(os.path.join(root, "counts")).groupBy(*LOAD_KEYS).agg(
        F.max(F.struct("batch_id", *counts)).alias("last"))
    return last.select(*LOAD_KEYS, *[f"last.{c}" for c in counts])


# ------------------------------------------------------------ feed into history

def stream_into_history(stream: DataFrame, header: DataFrame, approvals: DataFrame, history: DataFrame, root: str,
                        floor: int, block_list: list[str] = loads.DEFAULT_BLOCK_LIST, continuous: bool = False,
                        require_clean_history: bool = True) -> None:
    """Keep a history in step with the feed rows above ``floor``, however they are split into micro-batches.

    Each micro-batch stores its rows, and then works out the documents that they touch
    from all their rows so far, the way one load of everything would.  So it does not
    matter if a document's rows, or a document and its correction, come in different
    micro-batches or in any order.  All writes are keyed by batch id and so idempotent.
    A given history that breaks its invariants is refused at the start, unless
    ``require_clean_history`` is False.
    """
    if require_clean_history:
        hi.require_valid_history(hi.history_problems(history))

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession

        def stored(df: DataFrame, name: str) -> DataFrame:
            df.write.mode("overwrite").parquet(_batch_path(root, name, batch_id))
            return spark.read.parquet(_batch_path(root, name, batch_id))

        new = stored(batch.where(F.col("load_id") > floor).select(*loads.LOAD_COLUMNS), "rows")
        rows = spark.read.parquet(os.path.join(root, "rows")).where(F.col("batch_id") <= batch_id).drop("batch_id")
        first = batch_id == 0  # all rows so far are its own, so it touches and needs every one of them
        own = new if first else rows.join(new.select("doc_id"), "doc_id", "left_semi")
        corrected = F.col("corrects_doc_id").alias("doc_id")
        touched = stored(own.select("doc_id").unionAll(own.select(corrected)).where("doc_id is not null").distinct(), "touched")
        needed = new
        if not first:
            correcting = rows.join(touched.select(F.col("doc_id").alias("corrects_doc_id")), "corrects_doc_id", "left_semi")
            needed = rows.join(touched.unionAll(correcting.select("doc_id")), "doc_id", "left_semi")
        taken = stored(loads.gated_rows(needed, approvals, floor, block_list), "taken")
        versions = loads.versions_after(history.join(touched, "doc_id", "left_semi"), taken, header, hi.closers(taken, header))
        stored(versions if first else versions.join(touched, "doc_id", "left_semi"), "versions")

    _run(stream.writeStream.foreachBatch(apply), os.path.join(root, "_checkpoint"), continuous)


def streamed_history(spark: SparkSession, root: str, history: DataFrame) -> DataFrame:
    """The history with each touched document as its last micro-batch left it.

    All versions of the newest micro-batch count; only older ones are looked up.
    """
    touched = read_if_stored(spark, os.path.join(root, "touched"))
    if touched is None:
        return history.select(*hi.HISTORY_COLUMNS)
    last = touched.groupBy("doc_id").agg(F.max("batch_id").alias("batch_id"))
    newest = touched.agg(F.max("batch_id")).first()[0]
    versions = spark.read.parquet(os.path.join(root, "versions"))
    kept = versions.where(F.col("batch_id") == newest).select(*hi.HISTORY_COLUMNS)
    if newest:
        older = versions.where(F.col("batch_id") < newest).join(last, ["doc_id", "batch_id"], "left_semi")
        kept = kept.unionByName(older.select(*hi.HISTORY_COLUMNS))
    return history.join(last, "doc_id", "left_anti").select(*hi.HISTORY_COLUMNS).unionByName(kept)


# ------------------------------------------------------------ status per document

def document_status_stream(stream: DataFrame, root: str, continuous: bool = False) -> None:
    """Keep what is known of every document: whether it arrived, and its corrections so far.

    A feed row speaks for its own document and for the one that it corrects.  What is
    kept per document are smallest and greatest values only, in the stream's state, so
    rows may come in any order and split, and repeated ones change nothing.  Each
    micro-batch writes the documents that it changed under its batch id.
    """
    corrects = F.col("op").isin("A", "D") & (F.col("corrects_doc_id") != F.col("doc_id"))
    order = F.struct("load_id", "staged_at", F.col("doc_id").alias("by"))
    none = F.lit(None).cast("struct<load_id: bigint, staged_at: timestamp_ntz, by: string>")
    told = F.explode(F.array_compact(F.array(
        F.struct("doc_id", "load_id", F.col("op").isin("I", "A").alias("arrived"), F.lit(False).alias("deleted"), none.alias("closer")),
        F.when(corrects, F.struct(F.col("corrects_doc_id").alias("doc_id"), "load_id", F.lit(False).alias("arrived"),
                                  (F.col("op") == "D").alias("deleted"), order.alias("closer"))))))
    known = stream.select(told.alias("t")).select("t.*").groupBy("doc_id").agg(
        F.max("arrived").alias("arrived"), F.max("deleted").alias("deleted"), F.min("closer").alias("closer"),
        F.max("load_id").alias("last_load_id"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_path(root, "documents", batch_id))

    _run(known.writeStream.outputMode("update").foreachBatch(write), os.path.join(root, "_checkpoint"), continuous)


def document_status(spark: SparkSession, root: str) -> DataFrame:
    """Per document that has arrived: open, amended or deleted, by which first correction, and its last load."""
    last = (spark.read.parquet(os.path.join(root, "documents")).groupBy("doc_id")
            .agg(F.max_by(F.struct("arrived", "deleted", "closer", "last_load_id"), "batch_id").alias("d")).where("d.arrived"))
    status = F.when(F.col("d.deleted"), "deleted").when(F.col("d.closer").isNotNull(), "amended").otherwise("open")
    return last.select("doc_id", status.alias("status"), F.col("d.closer.by").alias("closed_by"), "d.last_load_id")
