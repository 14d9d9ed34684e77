"""Near-duplicate documents by MinHash with tensored banding.

A document's distinct word shingles give a few minimum hashes, taken together in small
bands.  Each pair of bands keys one table, so ``n`` bands make ``n * (n - 1) / 2``
tables, which would otherwise need a MinHash each.  Documents that share a key are
candidates; candidates are compared on their full shingle sets.

Documents with equal sets count as one class all along.  Candidates form groups; a
group's documents meet in one task, or, when the group is too large for that, block by
block, so that memory stays bounded and no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from copyproof.llm.words import BASE, mixed, pack, rolling, slices, unpack, word_hashes
from copyproof.session import checkpoint_root

#: Distinct shingles that one task compares at a time, and table entries that one task sorts.
GROUP_SHINGLES = 4_000_000
TABLE_ENTRIES = 2_000_000
#: Share of the pairs at the threshold that may never become candidates.
MISSED = 1 / 13_000


def shingle_sets(texts: list[bytes | None], width: int) -> list[np.ndarray]:
    """Sorted hashes of each text's distinct shingles; a shorter text is one shingle, an empty one none."""
    out = []
    for run in slices(texts):
        words = [t.lower().split() if t else [] for t in texts[run]]
        hashes = np.split(word_hashes([w for ws in words for w in ws]), np.cumsum([len(w) for w in words])[:-1])
        out += [np.unique(rolling(h, width) if len(h) >= width else rolling(h, len(h)) + np.uint64(len(h)))
                if len(h) else h for h in hashes]
    return out


def missed(percent: int, count: int, rows: int) -> float:
    """Chance that two sets with an overlap of ``percent`` % agree in fewer than two of ``count`` bands."""
    same = (percent / 100) ** rows
    return (1 - same) ** count + count * same * (1 - same) ** (count - 1)


def bands_needed(percent: int, rows: int) -> int:
    """Fewest bands, two at least, that miss a pair at the threshold less often than ``MISSED``."""
    if not 0 < percent <= 100:
        raise ValueError("percent must be above 0 and at most 100")
    return next(n for n in count(2) if missed(percent, n, rows) < MISSED)


def bands(sets: list[np.ndarray], count: int, rows: int) -> np.ndarray:
    """``count`` band hashes per non-empty set, each of ``rows`` minimum hashes."""
    flat = np.concatenate(sets)
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    rng = np.random.default_rng(1)
    out = np.zeros((len(sets), count), np.uint64)
    for band in range(count):
        for _ in range(rows):
            flip, factor = rng.integers(0, 2**63, 2, dtype=np.uint64)
            low = np.minimum.reduceat((flat ^ flip) * (factor | np.uint64(1)), starts)
            out[:, band] = mixed(out[:, band] * np.uint64(BASE) + low)
    return out


def _signatures(docs: DataFrame, width: int, count: int, rows: int) -> DataFrame:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1).to_pylist()
            for run in slices(texts):
                sets = shingle_sets(texts[run], width)
                full = [s for s in sets if len(s)]
                signed = iter(bands(full, count, rows) if full else ())
                same = [s.sum().tobytes() + mixed(s).sum().tobytes() if len(s) else None for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [ids[run], pa.array([len(s) for s in sets], pa.int64()), pa.array(same, pa.binary()),
                     pa.array([next(signed).tobytes() if len(s) else None for s in sets], pa.binary())],
                    names=["id", "n_shingles", "same", "bands"])

    return docs.mapInArrow(sign, "id long, n_shingles long, same binary, bands binary")


def _grouped(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per key the smallest id, as (keys, smallest); and all other (smallest, id) links."""
    order = np.lexsort((ids, keys))
    keys, ids = keys[order], ids[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]) if len(keys) else [])
    lead = np.repeat(ids[first], np.diff(np.append(first, len(keys))))
    return keys[first], ids[first], np.stack([lead, ids], 1)[lead != ids]


def _candidate_links(classes: DataFrame, count: int, tasks: int) -> DataFrame:
    """Links from the smallest id under each table key to every other; links within a task are settled at once."""
    tables = list(combinations(range(count), 2))

    def link_rows(links: np.ndarray) -> dict:
        links = np.unique(links, axis=0) if len(links) else links.reshape(0, 2)
        return {"a": pa.array(links[:, 0]), "b": pa.array(links[:, 1])}

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signed = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint64).reshape(-1, count)
            ids = batch.column(0).to_numpy()
            keys = np.concatenate([mixed(signed[:, i] * np.uint64(BASE) + signed[:, j] + np.uint64(t))
                                   for t, (i, j) in enumerate(tables)])
            keys, lead, links = _grouped(keys, np.tile(ids, len(tables)))
            part = ((keys >> np.uint64(40)) % np.uint64(tasks)).astype(np.int64)
            cut = np.searchsorted(np.sort(part), np.arange(tasks + 1))
            order = np.argsort(part, kind="stable")
            own = int(ids[0]) % tasks
            for p in range(tasks):
                at = order[cut[p]:cut[p + 1]]
                if not len(at) and p != own:
                    continue
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([p], pa.int32()), "keys": [pack(keys[at])], "ids": [pack(lead[at])],
                    "links": [pack(np.unique(links, axis=0).ravel()) if p == own and len(links) else b""]})

    def meet(table: pa.Table) -> pa.Table:
        def column(name, kind):
            return np.concatenate([unpack(x, kind) for x in table.column(name).to_pylist()])
        _, _, links = _grouped(column("keys", np.uint64), column("ids", np.int64))
        return pa.table(link_rows(np.concatenate([links, column("links", np.int64).reshape(-1, 2)])))

    return (classes.select("id", "bands").mapInArrow(spread, "part int, keys binary, ids binary, links binary")
            .groupBy("part").applyInArrow(meet, "a long, b long").distinct())


def connected(links: DataFrame) -> DataFrame:
    """Smallest id that each linked id can reach: ``id``, ``component``.

    Alternates between tying an id's larger neighbours and its smaller ones to the
    smallest neighbour, until nothing changes; every step is written to the shared
    checkpoint folder.
    """
    checkpoint_root(links.sparkSession)

    def tied(pairs: DataFrame, larger: bool) -> DataFrame:
        both = pairs.unionAll(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else \
            pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        moved = both.join(least, "a")
        moved = moved.where("b > a") if larger else moved.where("b != m").unionAll(least.select("a", F.col("a").alias("b"), "m"))
        return moved.select(F.col("m").alias("a"), "b").where("a != b").distinct()

    def digest(pairs: DataFrame):
        return pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    links, before = links.where("a != b"), None
    while True:
        links = tied(tied(links, True), False).checkpoint()
        now = digest(links)
        if now == before:
            return links.select(F.col("b").alias("id"), F.col("a").alias("component"))
        before = now


def _linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the position of the first one that it is linked with, over any number of links.

    A 1,024-bit parity sketch bounds how many shingles two sets can differ in from below;
    only pairs within the bound, and not yet connected, are compared exactly.
    """
    sizes = np.array([len(s) for s in sets])
    sketch = np.zeros((len(sets), 1024), np.uint8)
    for row, s in zip(sketch, sets):
        row[:] = np.bincount((s >> np.uint64(20)).astype(np.int64) & 1023, minlength=1024) & 1
    sketch = np.packbits(sketch, axis=1).view(np.uint64)
    root = np.arange(len(sets))
    for i in range(len(sets) - 1):
        total = sizes[i] + sizes[i + 1:]
        differ = np.bitwise_count(sketch[i] ^ sketch[i + 1:]).sum(1, dtype=np.int64)
        near = (root[i + 1:] != root[i]) & ((100 + percent) * differ <= (100 - percent) * total)
        for j in np.flatnonzero(near) + i + 1:
            if root[j] != root[i]:
                both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * both >= percent * (sizes[i] + sizes[j] - both):
                    low, high = sorted((root[i], root[j]))
                    root[root == high] = low
    return root


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, id_column: str = "doc_id",
                    text_column: str = "text", band_count: int | None = None, band_rows: int = 2) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles overlap by at least ``percent`` %.

    One row per row of ``docs``: id, ``n_shingles``, ``component_id`` (smallest id that is
    reachable over links, the document's own included) and ``kept`` (true for that smallest
    id).  ASCII letters are compared in lower case.  A text with fewer words is one shingle;
    one without words is linked with nothing.  Rows that share an id stay one document and
    are all reported; rows without an id are linked with nothing and kept.

    Without ``band_count``, there are as many bands as it takes to miss two documents that just
    reach ``percent`` as candidates less than once in 13,000 cases: 10 bands at 85 % (once in
    about 14,000), 13 at 80 % (once in about 24,000).  Every candidate is compared in full.
    """
    band_count = band_count or bands_needed(percent, band_rows)
    spark = docs.sparkSession
    checkpoint_root(spark)
    own = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").cast("binary").alias("text"))
    signed = _signatures(own, width, band_count, band_rows).checkpoint()
    classes = (signed.where("id is not null and same is not null").groupBy("same")
               .agg(F.min("id").alias("id"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands")))
    tables = band_count * (band_count - 1) // 2
    tasks = max(1, -(-signed.count() * tables // TABLE_ENTRIES))
    groups = connected(_candidate_links(classes, band_count, tasks))
    groups = groups.unionAll(groups.select(F.col("component").alias("id"), "component").distinct())

    members = groups.join(classes.select("id", "n"), "id")
    sizes = members.groupBy("component").agg(F.sum("n").alias("total"))
    tasks = max(1, -(-(sizes.agg(F.sum("total")).first()[0] or 0) // GROUP_SHINGLES))
    blocks = F.ceil(F.col("total") * 2 / GROUP_SHINGLES).cast("int")
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    meetings = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
        F.least(F.col("block"), other).alias("i"), F.greatest(F.col("block"), other).alias("j")))
    placed = (members.join(sizes, "component").withColumn("blocks", blocks).withColumn("block", block)
              .select("id", "component", F.explode(meetings).alias("m"), "blocks")
              .select("id", "component", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(tasks)))
                      .otherwise(F.xxhash64("component", "m.i", "m.j")).alias("meeting")))

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("component", "ascending"), ("id", "ascending")])
        ids, component = table.column("id").to_numpy(), table.column("component").to_numpy()
        texts, a, b = table.column("text"), [], []
        cuts = np.flatnonzero(np.concatenate([[True], component[1:] != component[:-1], [True]]))
        for start, end in zip(cuts, cuts[1:]):
            root = _linked(shingle_sets(texts[start:end].to_pylist(), width), percent)
            a.append(ids[start:end][root])
            b.append(ids[start:end])
        a, b = np.concatenate(a), np.concatenate(b)
        return pa.table({"a": a[a != b], "b": b[a != b]})

    texts = own.join(placed, "id").select("id", "component", "meeting", "text")
    links = texts.groupBy("meeting").applyInArrow(compare, "a long, b long")
    found = connected(links)
    classes = (classes.join(found, "id", "left").select("same", F.coalesce("component", "id").alias("component_id")))
    return (signed.join(classes, "same", "left")
            .select(F.col("id").alias(id_column), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_column) == F.col("component_id"), F.lit(True))))
