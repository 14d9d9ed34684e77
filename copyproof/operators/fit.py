"""Stored values that a column of another system cannot hold.

Rows come as exported text: ``table_ref`` (``SCHEMA.TABLE``) and ``cells``, a list
of ``name`` and ``value``.  Every row meets the target types of its own table once,
as a map from column name to type, so rows are never multiplied by columns and a
table with most of the rows can be split over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from copyproof.operators.catalog import match_tables, user_inventory

TEXT_TYPES = ("VARCHAR", "CHARACTER", "CLOB")
# Signed integer types and their number of bits.
INTEGER_BITS = {"BYTEINT": 8, "SMALLINT": 16, "INTEGER": 32, "BIGINT": 64}
DAY = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?"


def target_types(inventory: DataFrame) -> DataFrame:
    """One row per paired source column with the type of its target column.

    Tables pair as in ``match_tables``, columns by name in any case.  Of several
    target columns the smallest (data type, length, scale) counts, where a missing
    length is the largest and a missing scale is 0.
    """
    columns = user_inventory(inventory)
    pairs = match_tables(inventory).where("source_table IS NOT NULL AND target_table IS NOT NULL").drop("match_type")
    side = {s: columns.where(F.col("system") == s).withColumn("_name", F.lower("column_name")).withColumnsRenamed(
        {"schema_name": f"{s}_schema", "table_name": f"{s}_table"}) for s in ("source", "target")}
    key = ["target_schema", "target_table", "_name"]
    types = side["target"].groupBy(*key).agg(F.min(F.struct(
        "data_type", F.coalesce("length", F.lit(2**31 - 1)).alias("length"), F.coalesce("scale", F.lit(0)).alias("scale"))).alias("type"))
    names = side["source"].select("source_schema", "source_table", "column_name", "_name").distinct()
    return names.join(pairs, ["source_schema", "source_table"]).join(types, key).drop("_name")


def value_problem(value: Column, data_type: Column, length: Column, scale: Column) -> Column:
    """Why a value of the given text does not fit a type, or NULL when it fits or is NULL.

    ``too_long``, ``malformed``, ``out_of_range`` or ``rounded``, the first that holds.
    Integer types are checked by the digits before the point; those after it round.
    """
    digits = F.regexp_extract(value, r"\A[+-]?0*([0-9]*)", 1)
    kept = F.when(data_type == "DECIMAL", scale).otherwise(0)
    beyond = F.substring_index(value, ".", -1).substr(kept + 1, F.length(value))
    rounds = value.contains(".") & beyond.rlike("[1-9]")
    whole = F.substring_index(value, ".", 1).try_cast("decimal(38,0)")
    outside = F.lit(False)
    for name, bits in INTEGER_BITS.items():
        fits = whole.between(F.lit(-(2 ** (bits - 1))), F.lit(2 ** (bits - 1) - 1))
        outside = F.when(data_type == name, ~F.coalesce(fits, F.lit(False))).otherwise(outside)
    number = data_type.isin("DECIMAL", *INTEGER_BITS)
    real_day = F.substring(value, 1, 10).try_cast("date").isNotNull() & ~value.startswith("0000")
    return (F.when(value.isNull(), None)
            .when(data_type.isin(*TEXT_TYPES), F.when(F.length(value) > length, "too_long"))
            .when(data_type == "DATE", F.when(~(value.rlike(rf"\A{DAY}\z") & real_day), "malformed"))
            .when(data_type == "TIMESTAMP", F.when(~(value.rlike(rf"\A{DAY} {TIME}\z") & real_day), "malformed"))
            .when(number & ~value.rlike(r"\A[+-]?[0-9]+(\.[0-9]+)?\z"), "malformed")
            .when((data_type == "DECIMAL") & (F.length(digits) > length - scale), "out_of_range")
            .when(outside, "out_of_range")
            .when(number & rounds, "rounded"))


def misfit_rows(rows: DataFrame, types: DataFrame) -> DataFrame:
    """The source rows that hold a value their target cannot, with ``faults``: column and problem of each.

    ``types`` is the result of ``target_types``.
    """
    tables = ["source_schema", "source_table", "target_schema", "target_table"]
    per_table = types.groupBy(*tables).agg(F.map_from_entries(F.collect_list(F.struct("column_name", "type"))).alias("_types"))
    per_table = per_table.withColumn("table_ref", F.concat_ws(".", "source_schema", "source_table"))

    def fault(cell: Column) -> Column:
        kind = cell["type"]
        return F.struct(cell["name"].alias("column_name"),
                        value_problem(cell["value"], kind["data_type"], kind["length"], kind["scale"]).alias("problem"))

    # Types are looked up once per cell, before the checks that read them many times.
    typed = F.transform("cells", lambda c: F.struct(c["name"].alias("name"), c["value"].alias("value"),
                                                    F.try_element_at("_types", c["name"]).alias("type")))
    faults = F.filter(F.transform(typed, fault), lambda f: f["problem"].isNotNull())
    return (rows.select("table_ref", "cells").join(per_table, "table_ref").select(*tables, "cells", faults.alias("faults"))
            .where(F.size("faults") > 0))
