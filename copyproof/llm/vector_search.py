"""Exact nearest vectors by inner product, pruned with segment statistics.

A vector is cut into segments.  With the segments' means and deviations the inner
product of two vectors is at most the sum over segments of
``length * (mean * mean + deviation * deviation)``.  Bounds from few long segments
discard most vectors, bounds from more and shorter ones further vectors, and only
the survivors are multiplied out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from copyproof.session import work_dir


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations per segment, weighted so that a dot product gives the bound."""
    out = []
    for part in np.array_split(vectors, segments, axis=1):
        weight = np.sqrt(part.shape[1])
        out += [part.mean(1) * weight, part.std(1) * weight]
    return np.stack(out, 1)


class QueryBlock:
    """Integer query vectors of one length with their statistics at each resolution."""

    def __init__(self, ids: list[int], vectors: np.ndarray, resolutions: tuple[int, ...]):
        self.ids, self.vectors = ids, vectors
        self.levels = [min(r, vectors.shape[1]) for r in resolutions if vectors.shape[1]]
        self.statistics = [segment_statistics(vectors, r) for r in self.levels]


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


def _search(block: QueryBlock, ids: np.ndarray, vectors: np.ndarray, k: int, best: list) -> None:
    """Take the candidates into each query's best list: bounds from coarse to fine, then products."""
    levels = [segment_statistics(vectors, r) for r in block.levels]
    slack = 1e-9 * np.linalg.norm(vectors, axis=1)
    for q, own in enumerate(block.ids):
        query = block.vectors[q]
        alive = np.flatnonzero(ids != own)
        scores, found = best[q]
        if levels and len(alive) > k:
            first = levels[0][alive] @ block.statistics[0][q]
            top = alive[np.argpartition(-first, k - 1)[:k]]
            scores, found = _best(np.concatenate([scores, vectors[top] @ query]),
                                  np.concatenate([found, ids[top]]), k)
            rest = np.ones(len(ids), bool)
            rest[top] = False
            edge = slack * np.linalg.norm(query) + 1e-6
            for level, (mine, theirs) in enumerate(zip(levels, block.statistics)):
                if len(scores) == k:
                    bound = first if level == 0 else mine[alive] @ theirs[q]
                    alive = alive[bound + edge[alive] >= scores[-1]]
            alive = alive[rest[alive]]
        if len(alive):
            scores, found = _best(np.concatenate([scores, vectors[alive] @ query]),
                                  np.concatenate([found, ids[alive]]), k)
        best[q] = scores, found


def _vectors(column: pa.Array, scale: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """By length: row numbers and floor(scale * x) of the vectors without missing or non-finite parts."""
    ends, every = column.offsets.to_numpy(), column.values.to_numpy(zero_copy_only=False).astype(np.float64)  # missing parts are NaN
    there, lengths, out = column.is_valid().to_numpy(zero_copy_only=False), np.diff(ends), {}
    for length in np.unique(lengths[there]).tolist():
        at = np.flatnonzero(there & (lengths == length))
        values = every[ends[at][:, None] + np.arange(length)]
        fine = np.isfinite(values).all(1)
        out[length] = at[fine], np.floor(values[fine] * scale)
    return out


def top_inner_products(candidates: DataFrame, queries: DataFrame, k: int = 10, id_column: str = "vec_id",
                       vector_column: str = "embedding", scale: int = 1024,
                       resolutions: tuple[int, ...] = (2, 8, 16), block_rows: int = 4096) -> DataFrame:
    """The ``k`` candidates with the highest inner product for each query, ties to the smaller id.

    Components become ``floor(scale * x)``, so scores are whole numbers (exact up to
    2**53).  Vectors that are missing, or hold missing or non-finite parts, take no part;
    vectors of different lengths are not compared; a vector is never its own result.
    Rows that repeat a query's id count as one query, the first by vector; rows that
    repeat a candidate's id are told apart only by score.  Queries are taken in blocks
    of at most about ``block_rows``, each of which passes once over the candidates;
    every task keeps ``k`` results per query.  The driver holds one block at a time: with
    several, each block's results are written before the next one is read.
    Returns ``query_id``, ``rank``, the candidate's id column and ``score``.
    """
    pairs = f"query_id long, {id_column} long, score long"
    wanted = queries.select(F.col(id_column).cast("long").alias("id"),
                            F.col(vector_column).cast("array<double>").alias("v")).where("id is not null")
    blocks = max(1, -(-wanted.count() // block_rows))
    own = candidates.select(F.col(id_column).cast("long"),
                            F.col(vector_column).cast("array<double>")).where(F.col(id_column).isNotNull())

    def searcher(shared):
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best = {n: [(np.empty(0), np.empty(0, np.int64))] * len(b.ids) for n, b in shared.items()}
            for batch in batches:
                ids = batch.column(0).to_numpy()
                for length, (at, vectors) in _vectors(batch.column(1), scale).items():
                    if length in best and len(at):
                        _search(shared[length], ids[at], vectors, k, best[length])
            for length, found in best.items():
                for query, (scores, ids) in zip(shared[length].ids, found):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([query] * len(ids), pa.int64()), pa.array(ids),
                         pa.array(scores.astype(np.int64))], names=["query_id", id_column, "score"])
        return search

    folder = work_dir(candidates.sparkSession, "nearest") if blocks > 1 else None
    for b in range(blocks):
        part = wanted.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == b) if blocks > 1 else wanted
        rows = pa.table({"id": [], "v": []}) if part.isEmpty() else part.toArrow()
        ids, shared = rows.column("id").to_pylist(), {}
        for length, (at, vectors) in _vectors(rows.column("v").combine_chunks(), scale).items():
            order = sorted(range(len(at)), key=lambda i: (ids[at[i]], vectors[i].tolist()))
            once = [i for n, i in enumerate(order) if not n or ids[at[order[n - 1]]] != ids[at[i]]]
            if once:
                shared[length] = QueryBlock([ids[at[i]] for i in once], vectors[once], resolutions)
        found = own.mapInArrow(searcher(shared), pairs)
        if folder:
            found.write.mode("append").parquet(folder)
    if folder:
        found = candidates.sparkSession.read.parquet(folder)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), F.asc(id_column))
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", id_column, "score"))
