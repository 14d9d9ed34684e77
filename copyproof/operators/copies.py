"""What became of the rows and columns of a copy: changed rows without a key, renamed columns, groups of faults."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from copyproof.functions.canonical import value_text
from copyproof.operators import reconcile as rc


def _cells(df: DataFrame, other: DataFrame, columns: list[str]) -> DataFrame:
    """``cells``: per column its name, text and two hashes of its typed value; ``d1``, ``d2``: the row's digest, which XORs them."""
    own, theirs = ({f.name: f.dataType for f in x.schema.fields} for x in (df, other))
    cells = []
    for c in sorted(columns):
        value = F.col(f"`{c}`")
        shared = value.cast(rc.common_type(own[c], theirs[c])) if own[c] != theirs[c] else value
        cells.append(F.struct(F.lit(c).alias("field"), value_text(value, own[c]).alias("text"),
                              F.xxhash64(F.lit(c), shared, shared.isNull()).alias("a"),
                              F.xxhash64(F.lit(f"{c} 2"), shared, shared.isNull()).alias("b")))

    def whole(part: str) -> Column:
        return reduce(lambda x, y: x.bitwiseXOR(y), [c[part] for c in cells])

    return df.select("*", F.array(*cells).alias("cells"), whole("a").alias("d1"), whole("b").alias("d2"))


def changed_counterparts(src: DataFrame, tgt: DataFrame) -> DataFrame:
    """Source rows that no target row equals, with the target rows that differ in one column only.

    Adds ``n_counterparts`` and, of the first counterpart by column and value, ``field``,
    ``source_value`` and ``target_value``.  A row has one digest for each column left out,
    so that rows which differ in that column alone meet by equality; they are counted
    before they meet, so no pairs are formed among many similar rows.
    """
    al = rc.align(src, tgt, [])
    source, target = _cells(al.source, al.target, al.compared), _cells(al.target, al.source, al.compared)
    digest = ["d1", "d2"]
    lost = source.join(target.select(digest).distinct(), digest, "left_anti")
    new = target.join(source.select(digest).distinct(), digest, "left_anti")

    def without_one(rows: DataFrame) -> DataFrame:
        rows = rows.dropDuplicates(digest).select(*digest, F.explode("cells").alias("c"))
        return rows.select(*digest, "c.field", "c.text", F.col("d1").bitwiseXOR(F.col("c.a")).alias("r1"),
                           F.col("d2").bitwiseXOR(F.col("c.b")).alias("r2"))

    rest = ["field", "r1", "r2"]
    offers = without_one(new).groupBy(rest).agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("text")).alias("first"))
    found = (without_one(lost).join(offers, rest).groupBy(digest)
             .agg(F.sum("n").alias("n"), F.min(F.struct("field", F.col("first.text").alias("target"), F.col("text").alias("source"))).alias("m")))
    return lost.join(found, digest, "left").select(
        *[F.col(f"`{c}`") for c in al.source.columns], F.coalesce("n", F.lit(0)).alias("n_counterparts"), F.col("m.field").alias("field"),
        F.col("m.source").alias("source_value"), F.col("m.target").alias("target_value"))


def similar_columns(src: DataFrame, tgt: DataFrame, least: float = 0.5) -> DataFrame:
    """Which target column holds which source column's data, whatever their names: one row per pair and per column left over.

    ``similarity`` is the number of distinct values in both columns divided by those in
    either.  The most similar columns are matched first, ties in stored order.
    """
    def values(df: DataFrame, side: int) -> DataFrame:
        cells = F.array(*[F.struct(F.lit(i).alias("i"), value_text(F.col(f"`{f.name}`"), f.dataType).alias("text"))
                          for i, f in enumerate(df.schema.fields)])
        return df.select(F.explode(cells).alias("c")).select(F.lit(side).alias("side"), "c.i", "c.text").where("text is not null")

    # Per value the columns that hold it: at most as many as the tables have.
    held = values(src, 0).unionAll(values(tgt, 1)).groupBy("text").agg(F.collect_set(F.struct("side", "i")).alias("held"))

    def of(side: int) -> Column:
        return F.explode_outer(F.filter("held", lambda h: h["side"] == side)["i"])

    alone = {(r[0], r[1]): r[2] for r in held.select(F.explode("held").alias("h")).groupBy("h.side", "h.i").count().collect()}
    shared = (held.withColumn("s", of(0)).withColumn("t", of(1)).where("s is not null and t is not null").groupBy("s", "t").count().collect())
    ranked = sorted((-r[2] / (alone[0, r[0]] + alone[1, r[1]] - r[2]), r[0], r[1]) for r in shared)
    rows, used = [], (set(), set())
    for score, s, t in ranked:
        if -score >= least and s not in used[0] and t not in used[1]:
            rows.append((src.columns[s], tgt.columns[t], -score))
            used[0].add(s)
            used[1].add(t)
    rows += [(c, None, None) for i, c in enumerate(src.columns) if i not in used[0]]
    rows += [(None, c, None) for i, c in enumerate(tgt.columns) if i not in used[1]]
    return src.sparkSession.createDataFrame(rows, "source_column string, target_column string, similarity double")


def difference_groups(src: DataFrame, tgt: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Groups of source rows by any of ``columns`` that hold faults, ranked by their surplus over an even spread.

    A row is faulty if its key is missing in the target or changed.  The surplus is the
    group's faulty rows times all rows, minus its rows times all faulty rows.
    """
    bad = rc.key_profile(src, tgt, keys)[0].where("kind in ('missing_in_target', 'changed')").select(*[k.lower() for k in keys])
    own = rc.resolve(src, keys)
    flagged = src.alias("x").join(bad.toDF(*own).withColumn("_bad", F.lit(1)).alias("b"), rc.null_safe_on("x", "b", own), "left").select(
        *[F.col(f"x.`{c}`") for c in columns], F.coalesce("_bad", F.lit(0)).alias("_bad"))
    inside = [F.when(F.grouping(c) == 0, F.lit(c)) for c in columns]
    groups = flagged.cube(*columns).agg(F.concat_ws(",", *inside).alias("group_columns"), F.count(F.lit(1)).alias("n_rows"),
                                        F.sum("_bad").alias("n_faulty"))
    total, faulty = flagged.agg(F.count(F.lit(1)), F.coalesce(F.sum("_bad"), F.lit(0))).first()
    surplus = F.col("n_faulty").cast("decimal(20,0)") * total - F.col("n_rows").cast("decimal(20,0)") * faulty
    # The ranking sees one row per group, of which there are as many as the columns have combinations of values.
    return (groups.where("group_columns != '' and n_faulty > 0")
            .withColumn("place", F.rank().over(Window.orderBy(surplus.desc())).cast("bigint"))
            .select("group_columns", *columns, "n_rows", "n_faulty", "place"))
