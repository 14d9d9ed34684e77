"""Keys of tables found in their data: minimal column sets, and even ranges of a text key."""

from __future__ import annotations

from itertools import combinations
from math import prod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Sketches err by under 1 % (one standard deviation); a column set that seems to have fewer than this share is no key.
SURE = 0.93


def _digest(columns: tuple[str, ...]) -> list[Column]:
    names = [F.col(f"`{c}`") for c in columns]
    return [F.xxhash64(*names), F.xxhash64(F.lit("second seed"), *names)]


def _estimates(rows: DataFrame, sets: list[tuple[str, ...]], at_once: int = 100) -> dict[tuple[str, ...], int]:
    """About how many different values each column set has."""
    out = {}
    for start in range(0, len(sets), at_once):
        some = sets[start:start + at_once]
        found = rows.agg(*[F.hll_sketch_estimate(F.hll_sketch_agg(_digest(s)[0], F.lit(14))).alias(f"e{i}") for i, s in enumerate(some)])
        out |= dict(zip(some, found.first()))
    return out


def _repeating(rows: DataFrame, sets: list[tuple[str, ...]], slices: int = 1) -> set[int]:
    """Numbers of the column sets in which two rows agree, looking at one in ``slices`` of their values.

    Equal values are in the same slice, so what a slice shows is true of the table.
    """
    values = F.array(*[F.struct(F.lit(i).alias("i"), *[h.alias(f"h{k}") for k, h in enumerate(_digest(s))]) for i, s in enumerate(sets)])
    if slices > 1:
        values = F.filter(values, lambda v: F.pmod(v["h0"], F.lit(slices)) == 0)
    repeated = rows.select(F.explode(values).alias("v")).groupBy("v").count().where("count > 1")
    return {r[0] for r in repeated.select("v.i").distinct().collect()}


def minimal_keys(table: DataFrame, most: int = 3) -> list[tuple[str, ...]]:
    """All minimal sets of up to ``most`` columns without NULLs in which no two different rows agree.

    Equal rows count as one.  Sets are searched by size, leaving out those that hold a
    smaller key.  Products of distinct counts, then sketches and then repeats among a
    few of the values rule out most sets; the rest are verified on all rows, in one pass
    for each size.
    """
    rows = table.distinct().checkpoint()
    total, *filled = rows.agg(F.count(F.lit(1)), *[F.count(f"`{c}`") for c in rows.columns]).first()
    columns = [c for c, n in zip(rows.columns, filled) if n == total]
    if not total or not columns:
        return []
    single = {c: n for (c,), n in _estimates(rows, [(c,) for c in columns]).items()}
    keys: list[tuple[str, ...]] = []
    for size in range(1, most + 1):
        sets = [s for s in combinations(columns, size) if not any(set(k) <= set(s) for k in keys)
                and prod(single[c] / SURE for c in s) >= total]
        seen = _estimates(rows, sets) if sets else {}
        sets = [s for s in sets if seen[s] >= SURE * total]
        refuted = _repeating(rows, sets, 64) if sets else set()
        sets = [s for i, s in enumerate(sets) if i not in refuted]
        repeating = _repeating(rows, sets) if sets else set()
        keys += [s for i, s in enumerate(sets) if i not in repeating]
    return keys


def key_ranges(table: DataFrame, key: str, ranges: int = 16, parts: int = 256) -> list[tuple[str | None, str | None, int]]:
    """Up to ``ranges`` ranges of a text key, each with its lower and upper bound (exclusive) and number of rows.

    A range holds at most twice the even share of the rows, unless all of them have one
    key.  Spark sorts the keys into many small parts; frequent keys are parts of their
    own.  Neighbouring parts are then put together.  The first range has no lower and the
    last no upper bound.  A missing key sorts first.
    """
    keys = table.select(F.col(key).alias("key"))
    total = keys.count()
    often = [r[0] for r in keys.groupBy("key").count().where(F.col("count") * 2 * ranges > total).select("key").collect()]
    # How many frequent keys lie below a key, counting an equal one half: at most 2 * ranges of them exist.
    known = sorted((k for k in often if k is not None))
    step = sum(((F.col("key") >= k).cast("int") + (F.col("key") > k).cast("int") for k in known), F.lit(0))
    cut = (keys.repartitionByRange(parts, "key").groupBy(F.spark_partition_id().alias("part"), F.coalesce(step, F.lit(-1)).alias("step"))
           .agg(F.min("key").alias("low"), F.count(F.lit(1)).alias("n")).collect())
    out: list[list] = []
    for low, n in sorted(((r["low"], r["n"]) for r in cut), key=lambda r: (r[0] is not None, r[0] or "")):
        full = not out or out[-1][1] * ranges >= total or (out[-1][1] + n) * ranges > 2 * total
        if full:
            out.append([low, n])
        else:
            out[-1][1] += n
    lows = [None, *(low for low, _ in out[1:]), None]
    return [(lows[i], lows[i + 1], n) for i, (_, n) in enumerate(out)]
