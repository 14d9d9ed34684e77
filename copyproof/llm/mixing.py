"""Mix sources towards target sizes by balanced sampling of whole documents (cube method).

A source whose target is ``m`` times its size takes every document ``floor(m)`` times
and one more time with probability ``m - floor(m)``.  Drawing those extra copies
independently would miss the target by chance; the cube method moves the inclusion
probabilities along directions that change neither the expected number of documents
nor their expected words, until all but a few are 0 or 1.  Those few are settled by
trying every outcome.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from copyproof.llm.places import numbered
from copyproof.session import checkpoint_root, work_dir

#: Tables up to this number of sources are sent to every task; larger ones are joined by shuffling.
SENT_ROWS = 1_000_000
WEIGHTS = (5.0, 2.0, 1.0)


def target_sizes(sources: DataFrame, path: str, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5,
                 most: float = 2.0) -> DataFrame:
    """``sources`` (source, source_size) with ``target``, the words to take from each.

    Sources in code point order (a missing name last) weigh ``weights`` in turn and share
    ``share`` times all words.  No target exceeds ``most`` times its source; what is over
    goes to the other sources by weight until none is above.
    """
    ranked = numbered(sources.withColumns({"all": F.lit(0), "unnamed": F.col("source").isNull()}), "all", ["unnamed", "source"], path)
    ranked = ranked.withColumn("weight", F.array(*map(F.lit, weights))[(F.col("at") % len(weights)).cast("int")]).checkpoint()

    def above(unit: float) -> Column:
        return F.col("weight") * unit > most * F.col("source_size")

    unit, full = 0.0, -1
    while True:  # What is over only raises the others' shares, so sources that are full stay full.
        total, used, open_, now = ranked.agg(F.sum("source_size"), F.sum(F.when(above(unit), F.col("source_size"))),
                                             F.sum(F.when(~above(unit), F.col("weight"))), F.count_if(above(unit))).first()
        if now == full or not open_:
            break
        unit, full = (share * total - most * (used or 0)) / open_, now
    return ranked.select("source", "source_size", F.when(above(unit), most * F.col("source_size"))
                         .otherwise(F.col("weight") * unit).alias("target"))


def flight(chances: np.ndarray, sizes: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Chances moved until at most two are neither 0 nor 1, keeping their sum and their sum of sizes.

    Works on three undecided documents at a time.  Large documents come first, so that
    those left over at the end are small.
    """
    p, draws = chances.astype(float).tolist(), rng.random(2 * len(chances) + 2).tolist()
    size = sizes.astype(float).tolist()
    waiting = [i for i in np.argsort(-sizes, kind="stable")[::-1].tolist() if 0 < p[i] < 1]
    active: list[int] = []
    while True:
        while len(active) < 3 and waiting:
            active.append(waiting.pop())
        if len(active) < 3:
            if len(active) < 2 or size[active[0]] != size[active[1]]:
                return np.array(p)
            move = (1.0, -1.0)
        else:
            a, b, c = (size[i] for i in active)
            move = (b - c, c - a, a - b) if a != b or b != c else (1.0, -1.0, 0.0)
        up = min((1 - p[i]) / m if m > 0 else p[i] / -m for i, m in zip(active, move) if m)
        down = min(p[i] / m if m > 0 else (1 - p[i]) / -m for i, m in zip(active, move) if m)
        step = up if draws.pop() * (up + down) < down else -down
        for i, m in zip(active, move):
            p[i] += step * m
            p[i] = 0.0 if p[i] < 1e-9 else 1.0 if p[i] > 1 - 1e-9 else p[i]
        active = [i for i in active if 0 < p[i] < 1]


def landing(chances: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The outcome for the few undecided documents that keeps the words closest to what is expected."""
    at = np.flatnonzero((chances > 0) & (chances < 1))
    outcomes = np.array(list(product((0.0, 1.0), repeat=len(at)))).reshape(-1, len(at))
    gap = np.abs(outcomes @ sizes[at] - chances[at] @ sizes[at])
    out = chances.copy()
    out[at] = outcomes[gap.argmin()]
    return out


def settled(chances: np.ndarray, sizes: np.ndarray, rng: np.random.Generator, spare: int = 12) -> np.ndarray:
    """Every chance 0 or 1: ``spare`` documents of all sizes stay out of the flight for the landing."""
    order = np.argsort(sizes, kind="stable")
    aside = order[:0] if not len(order) else order[np.unique(np.linspace(0, len(order) - 1, spare).astype(int))]
    rest = np.setdiff1d(np.arange(len(sizes)), aside)
    out = chances.copy()
    out[rest] = flight(chances[rest], sizes[rest], rng)
    return landing(out, sizes)


def _decide(docs: DataFrame, last: bool, seed: int) -> DataFrame:
    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches)).sort_by([("order", "ascending"), ("id", "ascending"),
                                                              ("size", "ascending")])
        chances, sizes = table.column("chance").to_numpy(), table.column("size").to_numpy()
        if len(chances):
            rng = np.random.default_rng([seed, abs(table.column("order")[0].as_py())])
            done = (settled if last else flight)(chances, sizes, rng)
            at = table.schema.get_field_index("chance")
            yield from table.set_column(at, "chance", pa.array(done)).to_batches()

    return docs.groupBy("source", "block").applyInArrow(settle, docs.schema)


def balanced_mix(docs: DataFrame, sizes: DataFrame | None = None, id_column: str = "doc_id",
                 source_column: str = "source", text_column: str = "text", weights: tuple[float, ...] = WEIGHTS,
                 share: float = 1.5, most: float = 2.0, block_rows: int = 20_000, seed: int = 7) -> DataFrame:
    """How often to take each document: id, source, ``size``, ``source_size``, ``target``, ``copies``.

    A document's size is its number of white-space separated words, 0 for a missing text;
    documents of size 0 are never taken.  A missing source is a source of its own.  Every
    row counts as a document, repeated ones too, and the same rows always give the same mix.
    Large sources are settled in blocks of about ``block_rows`` documents; each block passes
    at most two undecided documents on to the next level, until a source fits one block.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    words = F.size(F.filter(F.split(F.col(text_column), r"[\x20\x09-\x0D]+"), lambda w: w != ""))
    rows = docs.select(F.col(id_column).alias("id"), F.col(source_column).cast("string").alias("source"),
                       F.coalesce(F.when(F.col(text_column).isNotNull(), words), F.lit(0)).cast("long").alias("size"))
    rows = rows.checkpoint()
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n")).checkpoint()
    count, most_rows = sources.agg(F.count(F.lit(1)), F.coalesce(F.max("n"), F.lit(0))).first()
    plan = target_sizes(sources.drop("n"), f"{work_dir(spark, 'mix')}/sources", weights, share, most).checkpoint()
    plan = F.broadcast(plan) if count <= SENT_ROWS else plan
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    whole = F.floor(ratio + 1e-12)
    rows = (rows.alias("r").join(plan.alias("p"), F.expr("r.source <=> p.source"))
            .select("id", "r.source", "size", "source_size", "target",
                    F.when(F.col("size") > 0, whole).otherwise(0).cast("int").alias("base"),
                    F.when(F.col("size") > 0, F.greatest(F.lit(0.0), ratio - whole)).otherwise(0.0).alias("chance"),
                    F.xxhash64("id", "size", F.lit(seed)).alias("order")))
    undecided = (F.col("chance") > 0) & (F.col("chance") < 1)
    left, parts = rows, []
    while True:
        blocks = max(1, -(-most_rows // block_rows))
        parts.append(left.where(~undecided))
        left = left.where(undecided).withColumn("block", F.pmod(F.col("order"), F.lit(blocks)))
        left = _decide(left, blocks == 1, seed).drop("block")
        if blocks == 1:
            parts.append(left)
            break
        left, most_rows = left.checkpoint(), 2 * blocks
    out = parts[0]
    for part in parts[1:]:
        out = out.unionAll(part)
    return out.select(F.col("id").alias(id_column), F.col("source").alias(source_column), "size", "source_size",
                      "target", (F.col("base") + F.col("chance").cast("int")).alias("copies"))
