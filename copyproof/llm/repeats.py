"""Remove passages that appeared before, anywhere in the corpus, word for word.

Every document is cut into fixed blocks of words, which serve as anchors: a repeat of
``width`` words always covers a whole block of ``width // 2``.  Every run of that many
words, at any position, is looked up among the blocks.  Hits are extended: each window
of ``width`` words around one is compared as a whole, and windows that started earlier
elsewhere join up to maximal repeats.

What travels between tasks are hashes and positions, packed per receiving task.  A
task settles its own repetitions first and passes on one of each, so that a passage
which much of the corpus shares reaches a receiver once per task, not once per copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from copyproof.llm.words import pack, rolling, unpack, word_hashes

#: Words that a sending task handles at a time, and hashes that a receiving one compares.
UNIT_WORDS = 500_000
RECEIVED = 2_000_000
#: Stands for a missing id; such documents stay whole.
_NO_ID = -2**63


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, list]]:
    """Documents by the unit: ids, first word and number of words of each, all word hashes, and positions to look at."""
    rows, count = [], 0

    def unit():
        starts = np.cumsum([0] + [n for _, n, _, _ in rows])
        return (np.array([i for i, _, _, _ in rows]), starts[:-1], np.diff(starts),
                np.concatenate([h for _, _, h, _ in rows]), [p for _, _, _, p in rows])

    for batch in batches:
        places = batch.column(2).to_pylist() if batch.num_columns > 2 else [None] * batch.num_rows
        for doc, text, place in zip(batch.column(0).to_pylist(), batch.column(1), places):
            words = (text.as_py() or b"").split() if doc != _NO_ID else []
            rows.append((doc, len(words), word_hashes(words), place))
            count += len(words)
            if count >= UNIT_WORDS:
                yield unit()
                rows, count = [], 0
    if count:
        yield unit()


def _packed_places(homes: int, ids: np.ndarray, starts: np.ndarray) -> pa.Table:
    """Positions packed by the part of the ids that a later task gathers."""
    home = ids % homes
    order = np.lexsort((starts, ids, home))
    used, cuts = np.unique(home[order], return_index=True)
    groups = np.split(order, cuts[1:]) if len(order) else []
    return pa.table({"home": pa.array(used, pa.int32()), "ids": pa.array([pack(np.diff(ids[g], prepend=0)) for g in groups], pa.binary()),
                     "starts": pa.array([pack(starts[g].astype(np.int32)) for g in groups], pa.binary())})


_PLACES = "home int, ids binary, starts binary"


def _gathered(places: DataFrame) -> DataFrame:
    """Ids and, for each, the list of its positions."""
    def gather(table: pa.Table) -> pa.Table:
        ids = np.concatenate([np.cumsum(unpack(x, np.int64)) for x in table.column("ids").to_pylist()])
        starts = np.concatenate([unpack(x, np.int32) for x in table.column("starts").to_pylist()])
        order = np.argsort(ids, kind="stable")
        first = np.flatnonzero(np.concatenate([[True], np.diff(ids[order]) != 0]))
        offsets = pa.array(np.append(first, len(ids)).astype(np.int32))
        return pa.table({"id": ids[order][first], "starts": pa.ListArray.from_arrays(offsets, pa.array(starts[order]))})

    return places.groupBy("home").applyInArrow(gather, "id long, starts array<int>")


def _steps(ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sorted positions as distances from the one before in the same document."""
    out = np.diff(starts, prepend=0)
    new = np.flatnonzero(np.diff(ids, prepend=ids[:1] - 1))
    out[new] = starts[new]
    return out.astype(np.int32)


def _from_steps(ids: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """The positions that ``_steps`` stored."""
    total = np.cumsum(steps.astype(np.int64))
    new = np.flatnonzero(np.diff(ids, prepend=ids[:1] - 1))
    before = total[new] - steps[new]
    return (total - np.repeat(before, np.diff(np.append(new, len(ids))))).astype(np.int32)


def _groups(keys: tuple[np.ndarray, ...], ids: np.ndarray, starts: np.ndarray):
    """Order by key, id and position; the group number of each, and each group's first place."""
    order = np.lexsort((starts, ids, *keys[::-1]))
    new = np.zeros(len(order), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[order][1:] != key[order][:-1]
    return order, np.cumsum(new) - 1, np.flatnonzero(new)


_MESSAGE = "part int, keys binary, more binary, ids binary, starts binary, known binary"


def _send(parts: int, part: np.ndarray, keys: np.ndarray, more: np.ndarray, ids: np.ndarray, starts: np.ndarray,
          known: tuple[np.ndarray, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """One packed row per receiving part; what is known already goes along to any of them."""
    order = np.lexsort((starts, ids, part))
    used, cuts = np.unique(part[order], return_index=True)
    rows = []
    for n, at in enumerate(np.split(order, cuts[1:]) if len(order) else []):
        rows.append({"part": int(used[n]), "keys": pack(keys[at]), "more": pack(more[at]),
                     "ids": pack(np.diff(ids[at], prepend=0)), "starts": pack(_steps(ids[at], starts[at])), "known": b""})
    if len(known[0]):
        rows.append({"part": int(abs(known[0][0]) % parts), "keys": b"", "more": b"", "ids": b"", "starts": b"",
                     "known": pack(np.stack([known[0], known[1]]).ravel())})
    for at in range(0, len(rows), 1000):
        yield pa.RecordBatch.from_pylist(rows[at:at + 1000], pa.schema(
            [("part", pa.int32())] + [(c, pa.binary()) for c in ("keys", "more", "ids", "starts", "known")]))


def _received(table: pa.Table, key: type, more: type):
    """Keys, ids and positions of all packed rows, and the places that were known before."""
    def column(name: str, kind: type) -> list[np.ndarray]:
        return [unpack(x, kind) for x in table.column(name).to_pylist()]

    known = np.concatenate([x.reshape(2, -1) for x in column("known", np.int64)], 1)
    ids = [np.cumsum(x) for x in column("ids", np.int64)]
    starts = [_from_steps(i, x) for i, x in zip(ids, column("starts", np.int32))]
    return (*map(np.concatenate, (column("keys", key), column("more", more), ids, starts)), known)


def _anchored(docs: DataFrame, block: int, parts: int) -> DataFrame:
    """Positions of runs of ``block`` words that occur elsewhere as well, once at least as a fixed block."""
    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs_, first, count, hashes, _ in _units(batches):
            runs = rolling(hashes, block)
            doc = np.repeat(np.arange(len(docs_)), count)[:len(runs)]
            at = np.arange(len(runs)) - first[doc]
            whole = at + block <= count[doc]
            runs, ids, at = runs[whole], docs_[doc[whole]], at[whole]
            order, group, new = _groups((runs,), ids, at)
            fixed = np.maximum.reduceat(at[order] % block == 0, new) if len(new) else np.zeros(0, bool)
            again = np.bincount(group, minlength=len(new))[group] > 1
            lead, known = order[new], order[again]
            part = (runs[lead] >> np.uint64(32)) % np.uint64(parts)
            yield from _send(parts, part, runs[lead].astype(np.uint32), fixed.astype(np.uint8), ids[lead], at[lead],
                             (ids[known], at[known]))

    def meet(table: pa.Table) -> pa.Table:
        keys, fixed, ids, starts, known = _received(table, np.uint32, np.uint8)
        order = np.argsort(keys, kind="stable")
        new = np.flatnonzero(np.concatenate([[True], keys[order][1:] != keys[order][:-1]]) if len(keys) else [])
        size = np.diff(np.append(new, len(keys)))
        hit = (size > 1) & (np.maximum.reduceat(fixed[order], new) > 0) if len(new) else size > 1
        found = order[np.repeat(hit, size)]
        return _packed_places(parts, np.concatenate([ids[found], known[0]]), np.concatenate([starts[found], known[1]]))

    return _gathered(docs.mapInArrow(probe, _MESSAGE).groupBy("part").applyInArrow(meet, _PLACES))


def _repeated(docs: DataFrame, block: int, width: int, parts: int) -> DataFrame:
    """Positions of windows of ``width`` words, near the given anchors, that start earlier elsewhere."""
    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs_, first, count, hashes, anchors in _units(batches):
            near = np.zeros(len(hashes) + width + 1, np.int64)
            for start, places in zip(first, anchors):
                near[start + np.array(places, np.int64) + 1] = 1
            near = near.cumsum()
            doc = np.repeat(np.arange(len(docs_)), count)
            at = np.arange(len(hashes)) - first[doc]
            index = np.arange(len(hashes))
            index = index[(at + width <= count[doc]) & (near[index + width - block + 1] > near[index])]
            if not len(index):
                continue
            keys, more = rolling(hashes, width)[index], rolling(hashes, width, 0xD6E8FEB86659FD93)[index]
            ids, at = docs_[doc[index]], at[index]
            order, group, new = _groups((keys, more), ids, at)
            lead = order[new]
            later = order[(ids[order] != ids[lead][group]) | (at[order] != at[lead][group])]
            part = (keys[lead] >> np.uint64(32)) % np.uint64(parts)
            yield from _send(parts, part, keys[lead], more[lead].astype(np.uint32), ids[lead], at[lead],
                             (ids[later], at[later]))

    def meet(table: pa.Table) -> pa.Table:
        keys, more, ids, starts, known = _received(table, np.uint64, np.uint32)
        order, group, new = _groups((keys, more), ids, starts)
        lead = order[new]
        later = order[(ids[order] != ids[lead][group]) | (starts[order] != starts[lead][group])]
        return _packed_places(parts, np.concatenate([ids[later], known[0]]), np.concatenate([starts[later], known[1]]))

    return _gathered(docs.mapInArrow(extend, _MESSAGE).groupBy("part").applyInArrow(meet, _PLACES))


def without_repeats(docs: DataFrame, width: int = 20, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Texts without words covered by a window of ``width`` words that also starts earlier.

    Earlier means in a document with a smaller id, or further up in the same one; all
    windows are judged on the input.  One row per row of ``docs``: id, ``n_words`` (between
    ASCII white space), ``n_removed`` and ``text`` (kept words joined by one space, empty if
    none).  A missing text has no words.  Rows that share an id and the text are one document
    and treated alike.  Rows without an id, or that share it with other texts, stay whole and do
    not count as earlier.
    """
    block = width // 2
    own = docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(_NO_ID)).alias("id"),
                      F.col(text_column).cast("string").cast("binary").alias("text"))
    size = docs.agg(F.sum(F.octet_length(F.col(text_column).cast("string")))).first()[0] or 0
    parts = max(1, -(-size // (6 * RECEIVED)))

    often = own.where(F.col("id") != _NO_ID).groupBy("id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("id")
    whole = own.limit(0)
    if not often.isEmpty():
        unclear = (own.join(often, "id", "left_semi").groupBy("id").agg(F.count_distinct(F.coalesce("text", F.lit(b""))).alias("n"))
                   .where("n > 1").select("id"))
        whole, own = own.join(unclear, "id", "left_semi"), own.join(unclear, "id", "left_anti")

    anchors = own.join(_anchored(own, block, parts), "id").select("id", "text", "starts")
    repeats = own.join(_repeated(anchors, block, width, parts), "id", "left").select("id", "text", "starts")
    repeats = repeats.unionAll(whole.select("id", "text", F.lit(None).cast("array<int>")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, kept = [], [], []
            for text, starts in zip(batch.column(1), batch.column(2)):
                words = (text.as_py() or b"").split()
                counts.append(len(words))
                if starts.is_valid:
                    cover = np.zeros(len(words) + 1, np.int64)
                    places = np.unique(starts.values.to_numpy())
                    cover[places] += 1
                    cover[places + width] -= 1
                    words = [w for w, c in zip(words, cover.cumsum()) if not c]
                removed.append(counts[-1] - len(words))
                kept.append(b" ".join(words))
            ids = [None if i == _NO_ID else i for i in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.binary())], names=[id_column, "n_words", "n_removed", "text"])

    return (repeats.mapInArrow(cut, f"{id_column} long, n_words long, n_removed long, text binary")
            .withColumn("text", F.col("text").cast("string")))
