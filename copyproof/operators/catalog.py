"""Catalog operators over a column inventory: one row per column of a table.

The inventory has ``system`` (``source``/``target``), ``schema_name``,
``table_name``, ``column_name``, ``data_type``, ``ordinal``, ``length`` and
``scale``.  It may come from a database catalog view read over JDBC or from the
schemas of stored tables (``schema_inventory``).  System catalog schemas
(``SYS...`` in any case) are left out and repeated rows count once.

Per-table work (ordered column lists, DDL text) groups by table, so a group is
bounded by the width of one table, never by the number of rows of any data table.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

TABLE = ["system", "schema_name", "table_name"]

INVENTORY_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("ordinal", T.IntegerType()),
    T.StructField("data_type", T.StringType()),
    T.StructField("precision", T.IntegerType()),
    T.StructField("scale", T.IntegerType()),
])


def schema_inventory(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column of each stored table, read from its schema (no data pass)."""
    rows = []
    for name, df in tables.items():
        for i, f in enumerate(df.schema.fields, start=1):
            dt = f.dataType
            prec = dt.precision if isinstance(dt, T.DecimalType) else None
            scale = dt.scale if isinstance(dt, T.DecimalType) else None
            rows.append((name, f.name, i, dt.simpleString().lower(), prec, scale))
    return spark.createDataFrame(rows, INVENTORY_SCHEMA)


def user_inventory(inv: DataFrame) -> DataFrame:
    """Inventory without system catalog schemas, repeated rows once."""
    return inv.filter(~F.upper(F.col("schema_name")).startswith("SYS")).distinct()


def catalog_tables(inv: DataFrame) -> DataFrame:
    """Each user table with its distinct column count and largest ordinal."""
    return (user_inventory(inv).groupBy(*TABLE)
            .agg(F.count_distinct("column_name").alias("column_count"),
                 F.max("ordinal").alias("max_ordinal")))


def glob_regex(pattern: str) -> str:
    """Whole-name, case-insensitive regex for a ``*``/``?`` wildcard pattern."""
    out = []
    for ch in pattern:
        if ch == "*":
            out.append(".*")
        elif ch == "?":
            out.append(".")
        else:
            out.append(re.escape(ch))
    return "(?is)^" + "".join(out) + "$"


def _any_match(col: Column, patterns: list[str]) -> Column:
    if not patterns:
        return F.lit(False)
    conds = [col.rlike(glob_regex(p)) for p in patterns]
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def select_tables(inv: DataFrame, include: list[str], exclude: list[str] | None = None) -> DataFrame:
    """Tables whose name matches an include pattern and no exclude pattern."""
    tables = user_inventory(inv).select(*TABLE).distinct()
    name = F.col("table_name")
    return tables.filter(_any_match(name, include) & ~_any_match(name, exclude or []))


def _tables(inv: DataFrame, system: str) -> DataFrame:
    return (user_inventory(inv).filter(F.col("system") == system)
            .select("schema_name", "table_name").distinct())


def match_tables(inv: DataFrame) -> DataFrame:
    """Pair source and target tables: exact name first, then one-to-one ignoring case.

    Within one name, candidates pair in ascending order of (exact name,
    schema), so every table appears in at most one row.  Unpaired tables give
    ``source_only`` / ``target_only`` rows with the other side NULL.
    """
    s = _tables(inv, "source")
    t = _tables(inv, "target")
    w_exact = Window.partitionBy("table_name").orderBy("schema_name")
    se = s.withColumn("_rn", F.row_number().over(w_exact))
    te = t.withColumn("_rn", F.row_number().over(w_exact))
    exact = se.alias("s").join(te.alias("t"), ["table_name", "_rn"]).select(
        F.col("s.schema_name").alias("source_schema"), F.col("table_name").alias("source_table"),
        F.col("t.schema_name").alias("target_schema"), F.col("table_name").alias("target_table"),
        F.lit("exact").alias("match_type"))
    s_left = s.join(exact.select(F.col("source_schema").alias("schema_name"),
                                 F.col("source_table").alias("table_name")),
                    ["schema_name", "table_name"], "left_anti")
    t_left = t.join(exact.select(F.col("target_schema").alias("schema_name"),
                                 F.col("target_table").alias("table_name")),
                    ["schema_name", "table_name"], "left_anti")
    w_ci = Window.partitionBy("_lower").orderBy("table_name", "schema_name")
    sl = s_left.withColumn("_lower", F.lower("table_name")).withColumn("_rn", F.row_number().over(w_ci))
    tl = t_left.withColumn("_lower", F.lower("table_name")).withColumn("_rn", F.row_number().over(w_ci))
    rest = sl.alias("s").join(tl.alias("t"), ["_lower", "_rn"], "full_outer").select(
        F.col("s.schema_name").alias("source_schema"), F.col("s.table_name").alias("source_table"),
        F.col("t.schema_name").alias("target_schema"), F.col("t.table_name").alias("target_table"),
        F.when(F.col("s.table_name").isNull(), F.lit("target_only"))
        .when(F.col("t.table_name").isNull(), F.lit("source_only"))
        .otherwise(F.lit("case_insensitive")).alias("match_type"))
    return exact.unionByName(rest)


_KEY_HINT = r"id|pk|key|code|num|no"


def suggest_keys(inv: DataFrame, hint: str = _KEY_HINT, max_keys: int = 3) -> DataFrame:
    """Up to ``max_keys`` columns per table whose lower-cased name contains a key hint.

    Without any such column, the first column alone (``by_name`` false).
    """
    cols = user_inventory(inv).select(*TABLE, "column_name", "ordinal").distinct()
    qual = F.lower(F.col("column_name")).rlike(hint)
    order = [F.col("ordinal").asc_nulls_last(), F.col("column_name")]
    w_all = Window.partitionBy(*TABLE).orderBy(*order)
    w_q = Window.partitionBy(*TABLE, "_q").orderBy(*order)
    ranked = (cols.withColumn("_q", qual)
              .withColumn("_pos", F.row_number().over(w_all))
              .withColumn("_qpos", F.row_number().over(w_q)))
    picked = ranked.filter((F.col("_q") & (F.col("_qpos") <= max_keys)) | (F.col("_pos") == 1))
    agg = picked.groupBy(*TABLE).agg(
        F.array_sort(F.collect_list(F.when(F.col("_q"), F.struct("_pos", "column_name")))).alias("_qs"),
        F.max_by("column_name", F.when(F.col("_pos") == 1, F.lit(1)).otherwise(F.lit(0))).alias("_first"))
    return agg.select(
        *TABLE,
        F.when(F.size("_qs") > 0, F.transform("_qs", lambda x: x["column_name"]))
        .otherwise(F.array(F.col("_first"))).alias("suggested_keys"),
        (F.size("_qs") > 0).alias("by_name"))


def table_ddl(inv: DataFrame) -> DataFrame:
    """A ``CREATE TABLE`` statement per table, columns in ordinal then name order."""
    cols = user_inventory(inv)
    dtype = F.col("data_type")
    up = F.upper(dtype)
    length, scale = F.col("length").cast("string"), F.col("scale").cast("string")
    typ = (F.when((up == "DECIMAL") & F.col("length").isNotNull() & F.col("scale").isNotNull(),
                  F.concat(dtype, F.lit("("), length, F.lit(","), scale, F.lit(")")))
           .when(up.isin("VARCHAR", "CHARACTER", "CLOB") & F.col("length").isNotNull(),
                 F.concat(dtype, F.lit("("), length, F.lit(")")))
           .otherwise(dtype))
    defs = cols.select(*TABLE, "ordinal", "column_name",
                       F.concat(F.col("column_name"), F.lit(" "), typ).alias("_def"))
    agg = defs.groupBy(*TABLE).agg(
        F.array_sort(F.collect_list(F.struct(F.col("ordinal"), F.col("column_name"), F.col("_def"))))
        .alias("_cols"))
    body = F.array_join(F.transform("_cols", lambda x: x["_def"]), ", ")
    return agg.select(*TABLE, F.concat(F.lit("CREATE TABLE "), F.col("schema_name"), F.lit("."),
                                       F.col("table_name"), F.lit(" ("), body, F.lit(");")).alias("ddl"))


def schema_drift(inv: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Columns missing, retyped, moved or re-cased between paired tables."""
    pairs = pairs if pairs is not None else match_tables(inv)
    paired = pairs.filter(F.col("source_table").isNotNull() & F.col("target_table").isNotNull())
    cols = user_inventory(inv).select("system", "schema_name", "table_name", "column_name",
                                      "data_type", "ordinal", "length", "scale").distinct()
    sc = cols.filter(F.col("system") == "source").drop("system")
    tc = cols.filter(F.col("system") == "target").drop("system")
    s = paired.alias("p").join(sc.alias("c"), (F.col("p.source_schema") == F.col("c.schema_name"))
                               & (F.col("p.source_table") == F.col("c.table_name"))).select(
        "p.source_schema", "p.target_schema", "p.source_table", "p.target_table", F.lower("c.column_name").alias("_lc"),
        F.col("c.column_name").alias("s_name"), F.col("c.data_type").alias("s_type"),
        F.col("c.ordinal").alias("s_ord"), F.col("c.length").alias("s_len"), F.col("c.scale").alias("s_scale"))
    t = paired.alias("p").join(tc.alias("c"), (F.col("p.target_schema") == F.col("c.schema_name"))
                               & (F.col("p.target_table") == F.col("c.table_name"))).select(
        "p.source_schema", "p.target_schema", "p.source_table", "p.target_table", F.lower("c.column_name").alias("_lc"),
        F.col("c.column_name").alias("t_name"), F.col("c.data_type").alias("t_type"),
        F.col("c.ordinal").alias("t_ord"), F.col("c.length").alias("t_len"), F.col("c.scale").alias("t_scale"))
    j = s.join(t, ["source_schema", "target_schema", "source_table", "target_table", "_lc"], "full_outer")
    both = F.col("s_name").isNotNull() & F.col("t_name").isNotNull()
    kinds = F.array(
        F.when(F.col("t_name").isNull(), F.lit("missing_in_target")),
        F.when(F.col("s_name").isNull(), F.lit("missing_in_source")),
        F.when(both & ~(F.col("s_type").eqNullSafe(F.col("t_type"))
                        & F.col("s_len").eqNullSafe(F.col("t_len"))
                        & F.col("s_scale").eqNullSafe(F.col("t_scale"))), F.lit("retyped")),
        F.when(both & ~F.col("s_ord").eqNullSafe(F.col("t_ord")), F.lit("moved")),
        F.when(both & (F.col("s_name") != F.col("t_name")), F.lit("recased")))
    return (j.select("source_table", "target_table",
                     F.coalesce("s_name", "t_name").alias("column_name"),
                     F.explode(F.filter(kinds, lambda k: k.isNotNull())).alias("kind"),
                     F.col("s_type").alias("source_type"), F.col("t_type").alias("target_type"),
                     F.col("s_ord").alias("source_ordinal"), F.col("t_ord").alias("target_ordinal")))


def discover_tables(inv: DataFrame) -> DataFrame:
    """Matched tables with key suggestions and column counts of the describing side."""
    pairs = match_tables(inv)
    keys = suggest_keys(inv).select("system", "schema_name", "table_name", "suggested_keys")
    counts = catalog_tables(inv).select("system", "schema_name", "table_name", "column_count")
    info = keys.join(counts, ["system", "schema_name", "table_name"])
    side = F.when(F.col("source_table").isNotNull(), F.lit("source")).otherwise(F.lit("target"))
    p = pairs.select("*", side.alias("_sys"),
                     F.coalesce("source_schema", "target_schema").alias("_schema"),
                     F.coalesce("source_table", "target_table").alias("_table"))
    j = p.join(info, (p["_sys"] == info["system"]) & (p["_schema"] == info["schema_name"])
               & (p["_table"] == info["table_name"]), "left")
    return j.select("source_schema", "source_table", "target_schema", "target_table", "match_type",
                    "suggested_keys", F.col("column_count").cast("int").alias("column_count"))


def split_list(col: Column) -> Column:
    """Comma-separated text to a list: items trimmed, empty items dropped, order kept."""
    parts = F.split(F.coalesce(col, F.lit("")), ",")
    return F.filter(F.transform(parts, lambda x: F.trim(x)), lambda x: x != "")


def pair_manifest(manifest: DataFrame) -> DataFrame:
    """Comparison pairs from manifest rows, with keys and column lists, and their status.

    Rows with a role pair on ``comparison_pair``.  Older rows without a role
    pair on the table name after the last dot; a reference containing
    ``source`` (any case) is the source side, one containing ``target`` the target.
    """
    role = F.col("role")
    ref = F.col("table_ref")
    bare = F.substring_index(ref, ".", -1)
    legacy_side = (F.when(F.lower(ref).contains("source"), F.lit("source"))
                   .when(F.lower(ref).contains("target"), F.lit("target")))
    rows = manifest.select(
        F.when(role.isNull(), bare).otherwise(F.col("comparison_pair")).alias("pair"),
        F.when(role.isNull(), legacy_side).otherwise(role).alias("side"),
        ref.alias("ref"), split_list(F.col("keys")).alias("keys"),
        split_list(F.col("include_fields")).alias("include_fields"),
        split_list(F.col("exclude_fields")).alias("exclude_fields"),
        F.col("predicate"), F.col("groupby_fields"))
    rows = rows.filter(F.col("side").isin("source", "target") & F.col("pair").isNotNull())
    settings = F.struct("ref", "keys", "include_fields", "exclude_fields", "predicate",
                        split_list(F.col("groupby_fields")).alias("groupby_fields"))
    agg = rows.groupBy("pair").agg(
        F.min(F.when(F.col("side") == "source", settings)).alias("s"),
        F.min(F.when(F.col("side") == "target", settings)).alias("t"))

    def pick(f: str) -> Column:
        return F.coalesce(F.col(f"s.{f}"), F.col(f"t.{f}"))

    status = (F.when(F.col("s").isNull(), F.lit("missing_source"))
              .when(F.col("t").isNull(), F.lit("missing_target")).otherwise(F.lit("complete")))
    return agg.select("pair", F.col("s.ref").alias("source_ref"), F.col("t.ref").alias("target_ref"),
                      status.alias("status"), pick("keys").alias("keys"),
                      pick("include_fields").alias("include_fields"),
                      pick("exclude_fields").alias("exclude_fields"),
                      pick("predicate").alias("predicate"),
                      pick("groupby_fields").alias("groupby_fields"))


def column_profile_exact(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: NULL count and exact distinct non-NULL count, in one pass.

    The table is unpivoted to (column index, value as text) and aggregated
    twice; partial aggregation collapses repeated values before each shuffle.
    Texts of over 16 bytes travel as their 128-bit digest.
    """
    def value(name: str) -> Column:
        text = F.col(f"`{name}`").cast("string")
        return F.when(F.octet_length(text) > 16, F.unhex(F.md5(text))).otherwise(text.cast("binary"))

    fields = df.schema.fields
    stack = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), value(f.name).alias("v")) for i, f in enumerate(fields)]))
    long = df.select(stack.alias("c")).select("c.i", "c.v")
    per_value = long.groupBy("i", "v").agg(F.count(F.lit(1)).alias("n"))
    per_col = per_value.groupBy("i").agg(
        F.sum(F.when(F.col("v").isNull(), F.col("n")).otherwise(0)).alias("null_count"),
        F.count("v").alias("distinct_count"),
        F.sum("n").alias("rows"),
        F.max(F.when(F.col("v").isNotNull(), F.col("n"))).alias("max_repeat"))
    names = df.sparkSession.createDataFrame(
        [(i, f.name, i + 1) for i, f in enumerate(fields)], "i int, column_name string, ordinal int")
    return names.join(per_col, "i", "left").select(
        F.lit(table_name).alias("table_name"), "column_name", "ordinal",
        F.coalesce("null_count", F.lit(0)).cast("bigint").alias("null_count"),
        F.coalesce("distinct_count", F.lit(0)).cast("bigint").alias("distinct_count"),
        F.coalesce((F.col("null_count") == 0) & (F.coalesce(F.col("max_repeat"), F.lit(0)) <= 1)
                   & (F.col("rows") > 0), F.lit(False)).alias("unique"))


def infer_key(profile: DataFrame, hint: str = r"empno|id|key|pk|num") -> DataFrame:
    """Mark one key column per table: the first unique name candidate, else the first unique column."""
    cand = F.lower(F.col("column_name")).rlike(hint)
    p = profile.withColumn("name_candidate", cand)
    w = Window.partitionBy("table_name").orderBy(
        F.when(F.col("unique") & F.col("name_candidate"), 0).when(F.col("unique"), 1).otherwise(2),
        F.col("ordinal"))
    ranked = p.withColumn("_r", F.row_number().over(w))
    return ranked.select("table_name", "column_name", F.col("ordinal").cast("int").alias("ordinal"),
                         "name_candidate", "null_count", "distinct_count", "unique",
                         ((F.col("_r") == 1) & F.col("unique")).alias("chosen"))
