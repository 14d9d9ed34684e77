"""Skew-safe ordering within a key: next row and position, without one task per key.

A plain window partitioned by key sends all of a key's rows to one task, so a
key holding a third of the table becomes one enormous sort.  When the first
ordering column is a timestamp or date, rows can be cut into buckets (days by
default) that are monotone in the order.  Within ``(key, bucket)`` the window
is small; the first row and row count of every bucket are then carried
across buckets with a window over the key's buckets only, whose size is
bounded by the time span, not by the row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def _part(keys: list[str], bucket: Column) -> Column:
    """Key and bucket as one value that is never NULL.

    Rows with a NULL key then meet by plain equality, and a join on it reuses the
    partitioning and order that the window within a bucket has made.
    """
    return F.struct(*[F.col(k).alias(f"k{i}") for i, k in enumerate(keys)], bucket.alias("bucket"))


def _across_buckets(keys: list[str]):
    return Window.partitionBy(*[f"_part.k{i}" for i in range(len(keys))]).orderBy("_part.bucket")


def ordered_within_key(df: DataFrame, keys: list[str], order: list[str], bucket: Column,
                       with_next: bool = True, with_position: bool = False,
                       next_name: str = "_next", pos_name: str = "_pos") -> DataFrame:
    """Add the next row's order values (a struct) and/or the 1-based position in the key.

    ``bucket`` must be non-decreasing along ``order`` within a key (for
    example ``to_date`` of the first order column).  Ties in ``order`` are
    broken by every other column so the result is deterministic.
    """
    tie = [c for c in df.columns if c not in order and c not in keys]
    parted = df.withColumn("_part", _part(keys, bucket))
    w = Window.partitionBy("_part").orderBy(*order, *tie)
    values = F.struct(*order)
    rows = parted.select("*", F.lead(values).over(w).alias("_following"), F.row_number().over(w).alias("_place"))

    across = _across_buckets(keys)
    carried = (parted.groupBy("_part").agg(F.min(values).alias("_first"), F.count(F.lit(1)).alias("_n"))
               .select("_part", F.lead("_first").over(across).alias("_next_first"),
                       F.coalesce(F.sum("_n").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
                       .alias("_before")))
    extra = []
    if with_next:
        extra.append(F.coalesce("_following", "_next_first").alias(next_name))
    if with_position:
        extra.append((F.col("_before") + F.col("_place")).cast("int").alias(pos_name))
    return rows.join(carried, "_part", "left").select(*df.columns, *extra)


def running_total_within_key(df: DataFrame, keys: list[str], order: list[str], value: str,
                             bucket: Column, name: str = "running_total") -> DataFrame:
    """Cumulative sum of ``value`` up to and including each row, in ``order`` within a key.

    The sum is the total of the key's earlier buckets plus a running sum
    inside the row's own bucket, so no task holds more than one bucket of a
    key.  NULL values are ignored; the result is NULL while every value so far
    is NULL.  Ties in ``order`` are broken by the other columns.
    """
    tie = [c for c in df.columns if c not in order and c not in keys]
    parted = df.withColumn("_part", _part(keys, bucket))
    w = (Window.partitionBy("_part").orderBy(*order, *tie)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = parted.select("*", F.sum(value).over(w).alias("_local"))
    earlier = _across_buckets(keys).rowsBetween(Window.unboundedPreceding, -1)
    carried = (parted.groupBy("_part").agg(F.sum(value).alias("_sum"))
               .select("_part", F.sum("_sum").over(earlier).alias("_before")))
    total = F.coalesce(F.col("_before") + F.col("_local"), "_before", "_local")
    return rows.join(carried, "_part", "left").select(*df.columns, total.alias(name))
