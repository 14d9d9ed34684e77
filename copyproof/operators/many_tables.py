"""Comparison of many stored tables in one plan.

The rows of all tables lie in one table: ``table_ref`` and ``cells``, a list of
(name, value) texts.  Hundreds of small tables are then one job instead of hundreds:
rows become (pair, key, content) digests and are counted by pair and key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Names that suggest a key column where a pair states none.
KEY_HINT = "empno|id|key|pk|num"


def table_columns(rows: DataFrame) -> DataFrame:
    """Per ``table_ref`` its lower-cased column names in order of their first place in a row."""
    cells = rows.select("table_ref", F.posexplode("cells").alias("place", "cell"))
    names = cells.groupBy("table_ref", F.lower("cell.name").alias("name")).agg(F.min("place").alias("place"))
    return names.groupBy("table_ref").agg(F.array_sort(F.collect_list(F.struct("place", "name")))["name"].alias("columns"))


def _lower(names: Column | str) -> Column:
    return F.transform(F.coalesce(names, F.array().cast("array<string>")), F.lower)


def pair_columns(pairs: DataFrame, columns: DataFrame) -> DataFrame:
    """Pairs with the ``keys`` and the ``compared`` columns that both sides have, as lower-cased names.

    A pair without keys takes the source's first column whose name suggests one, else its
    first.  If a side lacks a key column, all compared columns together form the key.
    """
    def side(ref: str, name: str) -> DataFrame:
        return columns.select(F.col("table_ref").alias(ref), F.col("columns").alias(name))

    both = pairs.join(side("source_ref", "_s"), "source_ref", "left").join(side("target_ref", "_t"), "target_ref", "left")
    own, other = (F.coalesce(c, F.array().cast("array<string>")) for c in ("_s", "_t"))
    include, exclude = _lower("include_fields"), _lower("exclude_fields")
    compared = F.filter(F.array_intersect(own, other), lambda c: (
        (F.size(include) == 0) | F.array_contains(include, c)) & ~F.array_contains(exclude, c))
    hinted = F.filter(own, lambda c: c.rlike(KEY_HINT))
    guessed = F.slice(F.when(F.size(hinted) > 0, hinted).otherwise(own), 1, 1)
    keys = F.when(F.size("keys") > 0, _lower("keys")).otherwise(guessed)
    both = both.select("pair", "source_ref", "target_ref", compared.alias("compared"), keys.alias("keys"),
                       F.array_intersect(own, other).alias("_shared"))
    whole = (F.size("keys") == 0) | (F.size(F.array_except("keys", "_shared")) > 0)
    return both.withColumn("keys", F.when(whole, F.col("compared")).otherwise(F.col("keys"))).drop("_shared")


def _digest(names: str) -> Column:
    """Digest of a row's values in the named columns; of cells with one name the first counts, none is NULL."""
    held = F.transform("cells", lambda c: F.lower(c["name"]))

    def part(name: Column) -> Column:
        value = F.try_element_at("cells", F.nullif(F.array_position(held, name), F.lit(0)).cast("int"))["value"]
        return F.coalesce(F.concat(F.length(value), F.lit(":"), value), F.lit("-"))

    return F.unhex(F.md5(F.array_join(F.transform(names, part), "")))


def compare_tables(pairs: DataFrame, rows: DataFrame) -> DataFrame:
    """One summary per pair (pair, source_ref, target_ref, keys, include_fields, exclude_fields).

    Values compare as text.  ``status`` is ``failed`` when a side has no rows, else
    ``different`` or ``equal``.  The number of jobs doesn't depend on the number of pairs.
    """
    plan = pair_columns(pairs, table_columns(rows))
    sides = (plan.select("pair", F.col("source_ref").alias("table_ref"), "keys", "compared", F.lit(1).alias("s"), F.lit(0).alias("t"))
             .unionAll(plan.select("pair", "target_ref", "keys", "compared", F.lit(0), F.lit(1))))
    contents = (rows.join(sides, "table_ref").select("pair", "s", "t", _digest("keys").alias("key"), _digest("compared").alias("content"))
                .groupBy("pair", "key", "content").agg(F.sum("s").alias("s"), F.sum("t").alias("t")))
    keys = contents.groupBy("pair", "key").agg(F.sum("s").alias("s"), F.sum("t").alias("t"), F.count(F.lit(1)).alias("contents"))
    counts = {"source_rows": F.sum("s"), "target_rows": F.sum("t"), "missing_in_target": F.count_if(F.col("t") == 0),
              "missing_in_source": F.count_if(F.col("s") == 0), "changed_keys": F.count_if((F.col("s") > 0) & (F.col("t") > 0) & (F.col("contents") > 1))}
    found = keys.groupBy("pair").agg(*[c.alias(name) for name, c in counts.items()])
    status = (F.when((F.col("source_rows") == 0) | (F.col("target_rows") == 0), "failed")
              .when(F.col("missing_in_target") + F.col("missing_in_source") + F.col("changed_keys") > 0, "different").otherwise("equal"))
    return (plan.select("pair", "source_ref", "target_ref").join(found, "pair", "left").fillna(0, list(counts))
            .withColumn("status", status))
