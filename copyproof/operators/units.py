"""Groups of things that are linked, directly or over any number of others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def linked_groups(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id reaches: ``id`` and ``group_id``.

    ``links`` has two columns of comparable ids.  The smallest id of a group has no row,
    nor has an id that is linked with nothing else.  Each pass links every id with the smallest one known near
    it, first from its larger and then from its smaller neighbours, until only stars
    around the smallest ids are left.  The number of links never grows and long
    chains shorten by a factor each pass.  Neighbours are never gathered in one row:
    the smallest one is an aggregate, joined back to the links.
    """
    a, b = links.columns
    links = links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("id"), F.least(a, b).alias("near")).distinct().checkpoint()
    state = None
    while (now := links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("id", "near"))).first()) != state:
        state = now
        both = links.unionAll(links.select(F.col("near"), F.col("id")))
        least = both.groupBy("id").agg(F.least("id", F.min("near")).alias("_least"))
        # The larger neighbours of an id move to the smallest id around it.
        links = links.join(least.withColumnRenamed("id", "near"), "near").select("id", F.col("_least").alias("near")).distinct()
        # An id keeps its smallest neighbour, which the others are linked with instead.
        least = links.groupBy("id").agg(F.min("near").alias("_least"))
        links = links.join(least, "id").select(F.explode(F.array(
            F.struct("id", F.col("_least").alias("near")), F.struct(F.col("near").alias("id"), F.col("_least").alias("near")))).alias("l"))
        links = links.select("l.*").where("id != near").distinct().checkpoint()
    return links.withColumnRenamed("near", "group_id")


def migration_units(scripts: DataFrame, objects: DataFrame) -> DataFrame:
    """Scripts that must move together because they name the same tables, over any number of others.

    ``scripts`` has ``script_id``; ``objects`` one row per ``script_id`` and
    ``object_name`` it reads or writes.  Returns per script its ``unit_id`` (smallest
    script of the unit) and the unit's scripts and tables.  A table's scripts are
    linked with its smallest one, never with each other.
    """
    uses = objects.select("script_id", "object_name").distinct().checkpoint()
    first = uses.groupBy("object_name").agg(F.min("script_id").alias("first_script"))
    groups = linked_groups(uses.join(first, "object_name").select("script_id", "first_script"))
    unit = F.coalesce("group_id", "script_id").alias("unit_id")
    members = scripts.select("script_id").distinct().join(groups.withColumnRenamed("id", "script_id"), "script_id", "left").select("script_id", unit)
    tables = (first.withColumnRenamed("first_script", "script_id").join(members, "script_id")
              .groupBy("unit_id").agg(F.count(F.lit(1)).alias("n_tables")))
    sizes = members.groupBy("unit_id").agg(F.count(F.lit(1)).alias("n_scripts")).join(tables, "unit_id", "left")
    return members.join(sizes, "unit_id").select("script_id", "unit_id", "n_scripts", F.coalesce("n_tables", F.lit(0)).cast("bigint").alias("n_tables"))
