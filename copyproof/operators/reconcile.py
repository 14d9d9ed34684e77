"""Reconciliation operators: compare a source and a target table on whole tables.

Conventions shared by every operator here:

- Column names resolve without regard to case.  Compared columns are those
  present on both sides; keys are always kept.  A column that only one side has
  means that the contents are not the same (``Aligned.one_sided`` names it).
- Keys match null-safely (a NULL key meets a NULL key).
- Values compare by typed value: decimals numerically, text exactly as stored,
  NULL equal to NULL only.  Where the two sides' types differ we compare the
  canonical text of ``copyproof.functions.canonical``.

Scale notes.  The summary operators and ``changed_rows`` never join
row-to-row: they hash each row's typed values (both sides cast to a common
type per column), union both sides and aggregate by ``(key, hash)`` then by
key.  Partial aggregation runs before every shuffle, so a key that holds a
third of all rows costs one row per map task, and no pairs are formed inside
a key.  Only ``field_mismatches``, whose output is per pair of rows, joins
source and target rows, and only those of keys found changed; adaptive
execution splits a skewed key's partition.
"""

from __future__ import annotations

import re
import unicodedata
from dataclasses import dataclass
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from copyproof.functions.canonical import md5_60, number_text, row_digest, row_fingerprint_col, value_text


class UnknownColumnError(KeyError):
    """A key or required column is not in the table."""


def _q(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def resolve(df: DataFrame, names: list[str], strict: bool = True) -> list[str]:
    """Map names to the table's own column names, ignoring case.

    Unknown names raise ``UnknownColumnError`` when ``strict``; otherwise they
    are dropped.  An unknown key is an error, never a silent keyless compare.
    """
    by_lower = {}
    for c in df.columns:
        by_lower.setdefault(c.lower(), c)
    out = []
    for n in names:
        hit = by_lower.get(n.strip().lower())
        if hit is None:
            if strict:
                raise UnknownColumnError(f"column {n!r} not in {df.columns}")
            continue
        if hit not in out:
            out.append(hit)
    return out


def scope_columns(df: DataFrame, keys: list[str], include: list[str] | None = None,
                  exclude: list[str] | None = None) -> DataFrame:
    """Keep the key plus the included columns, minus the excluded ones, in table order.

    Exclusion wins over inclusion but never over the key.  Unknown include or
    exclude names are ignored; an empty or missing include list means all columns.
    """
    key_cols = set(resolve(df, keys))
    inc = set(resolve(df, include, strict=False)) if include else set(df.columns)
    exc = set(resolve(df, exclude, strict=False)) if exclude else set()
    kept = [c for c in df.columns if c in key_cols or (c in inc and c not in exc)]
    return df.select(*[F.col(_q(c)) for c in kept])


_WHERE = re.compile(r"^\s*where\b", re.IGNORECASE)


def clean_predicate(predicate: str | None) -> str | None:
    """Drop a leading WHERE (any case) and surrounding blanks; None when empty."""
    if predicate is None:
        return None
    text = _WHERE.sub("", predicate, count=1).strip()
    return text or None


def scope_rows(df: DataFrame, predicate: str | None) -> DataFrame:
    """Apply one SQL predicate; rows where it is false or unknown are removed.

    The predicate is a plain Catalyst filter, so it reaches the Parquet or JDBC
    scan as a pushed filter where the source supports it.
    """
    cond = clean_predicate(predicate)
    return df if cond is None else df.filter(F.expr(cond))


@dataclass(frozen=True)
class Aligned:
    """Both sides with lower-cased column names, restricted to keys and shared columns."""

    source: DataFrame
    target: DataFrame
    keys: list[str]
    compared: list[str]
    source_key_names: list[str]
    one_sided: list[str]


def without_padding(df: DataFrame) -> DataFrame:
    """The table with trailing blanks removed from every text column.

    Fixed-width text arrives padded to its declared length.  Apply this to both
    sides before a comparison when a copy changed fixed-width to variable text.
    """
    return df.select(*[F.rtrim(F.col(_q(f.name))).alias(f.name) if isinstance(f.dataType, T.StringType)
                       else F.col(_q(f.name)) for f in df.schema.fields])


_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FLOATING = (T.FloatType, T.DoubleType)


def align(src: DataFrame, tgt: DataFrame, keys: list[str],
          columns: list[str] | None = None) -> Aligned:
    """Lower-case both sides' names and keep keys plus the columns both sides share.

    Columns that have no exact common type (``common_type``) are compared through
    their canonical text, so ``12.5`` as decimal equals ``12.5`` as text or double.
    Wanted columns that only one side has are named in ``one_sided``; a wanted
    column that neither side has is an error.
    """
    sk = resolve(src, keys)
    tk = resolve(tgt, keys)
    s_fields = {f.name.lower(): f for f in reversed(src.schema.fields)}
    t_fields = {f.name.lower(): f for f in reversed(tgt.schema.fields)}
    key_lower = [k.lower() for k in sk]
    wanted = [c.strip().lower() for c in columns] if columns else [*s_fields, *t_fields]
    unknown = [c for c in wanted if c not in s_fields and c not in t_fields]
    if unknown:
        raise UnknownColumnError(f"columns {unknown} on neither side")
    wanted = [c for c in dict.fromkeys(wanted) if c not in key_lower]
    compared = [c for c in wanted if c in s_fields and c in t_fields]

    def pick(own: dict, other: dict) -> list[Column]:
        out = []
        for c in compared:
            col, a, b = F.col(_q(own[c].name)), own[c].dataType, other[c].dataType
            if common_type(a, b) is None:
                col = number_text(col, a) if isinstance(a, _FLOATING) else value_text(col, a)
            out.append(col.alias(c))
        return out

    return Aligned(
        src.select(*[F.col(_q(s)).alias(k) for s, k in zip(sk, key_lower)], *pick(s_fields, t_fields)),
        tgt.select(*[F.col(_q(t)).alias(k) for t, k in zip(tk, key_lower)], *pick(t_fields, s_fields)),
        key_lower, compared, sk, [c for c in wanted if c not in compared])


def common_type(a: T.DataType, b: T.DataType) -> T.DataType | None:
    """A type that holds both sides' values exactly, or None where no such type exists."""
    if a == b:
        return a
    if isinstance(a, T.StringType) and isinstance(b, T.StringType):
        return T.StringType()
    if isinstance(a, _FLOATING) and isinstance(b, _FLOATING):
        return T.DoubleType()
    if isinstance(a, _INTEGRAL) and isinstance(b, _INTEGRAL):
        return T.LongType()
    a, b = (T.DecimalType(20, 0) if isinstance(t, _INTEGRAL) else t for t in (a, b))
    if isinstance(a, T.DecimalType) and isinstance(b, T.DecimalType):
        scale = max(a.scale, b.scale)
        precision = scale + max(a.precision - a.scale, b.precision - b.scale)
        return T.DecimalType(precision, scale) if precision <= 38 else None
    return None


def typed_row_hash(al: Aligned) -> tuple[Column, Column]:
    """Fast 64-bit hash of each side's compared values, equal when the values are equal.

    Both sides' columns are cast to a common type and hashed typed (no text
    building); every value is followed by its NULL flag, so NULLs in different
    columns never hash alike.
    """
    s_types = {f.name: f.dataType for f in al.source.schema.fields}
    t_types = {f.name: f.dataType for f in al.target.schema.fields}
    s_parts, t_parts = [], []
    for c in sorted(al.compared):
        ct = common_type(s_types[c], t_types[c])
        for parts, types in ((s_parts, s_types), (t_parts, t_types)):
            col = F.col(_q(c))
            col = col if types[c] == ct else col.cast(ct)
            parts += [col, col.isNull()]
    if not s_parts:
        return F.lit(0).cast("bigint"), F.lit(0).cast("bigint")
    return F.xxhash64(*s_parts), F.xxhash64(*t_parts)


def null_safe_on(left: str, right: str, keys: list[str]) -> Column:
    """Null-safe equality of the key columns of two aliased frames."""
    return reduce(lambda a, b: a & b,
                  [F.col(f"{left}.{_q(k)}").eqNullSafe(F.col(f"{right}.{_q(k)}")) for k in keys])


def missing_in_target(src: DataFrame, tgt: DataFrame, keys: list[str]) -> DataFrame:
    """Source rows whose key occurs in no target row (null-safe), unchanged."""
    sk = resolve(src, keys)
    tk = resolve(tgt, keys)
    tkeys = tgt.select(*[F.col(_q(t)).alias(s) for s, t in zip(sk, tk)]).distinct()
    return src.alias("s").join(tkeys.alias("t"), null_safe_on("s", "t", sk), "left_anti")


def missing_in_source(src: DataFrame, tgt: DataFrame, keys: list[str]) -> DataFrame:
    """Target rows whose key occurs in no source row; the mirror of ``missing_in_target``."""
    return missing_in_target(tgt, src, keys)


def matched_pairs(src: DataFrame, tgt: DataFrame, keys: list[str],
                  columns: list[str] | None = None) -> tuple[DataFrame, Aligned]:
    """Inner null-safe join of aligned source and target rows on the key."""
    al = align(src, tgt, keys, columns)
    joined = al.source.alias("s").join(al.target.alias("t"), null_safe_on("s", "t", al.keys), "inner")
    return joined, al


def changed_rows(src: DataFrame, tgt: DataFrame, keys: list[str],
                 columns: list[str] | None = None) -> DataFrame:
    """Keys on both sides whose rows differ, counting rows rather than cells.

    Per key: ``target_rows``, ``differing_rows`` (target rows equal to no
    source row of the key) and ``differing_columns`` (compared columns whose
    value is not the same in every row of the key on both sides).  No rows
    are joined: each row carries a hash of its content and one hash per
    column, and two partial aggregations, by (key, content) and then by key,
    keep the minimum and maximum of every column hash; a column differs
    exactly when they disagree.  A key holding a third of all rows therefore
    costs one row per task, and no pairs are formed inside a key.
    """
    al = align(src, tgt, keys, columns)
    h_s, h_t = typed_row_hash(al)
    s_types = {f.name: f.dataType for f in al.source.schema.fields}
    t_types = {f.name: f.dataType for f in al.target.schema.fields}

    def col_hashes(types_here: dict, types_other: dict) -> list[Column]:
        out = []
        for i, c in enumerate(al.compared):
            ct = common_type(types_here[c], types_other[c])
            col = F.col(_q(c)) if types_here[c] == ct else F.col(_q(c)).cast(ct)
            out.append(F.xxhash64(col, col.isNull()).alias(f"_c{i}"))
        return out

    kc = [F.col(_q(k)) for k in al.keys]
    n = len(al.compared)
    s = al.source.select(*kc, h_s.alias("_h"), *col_hashes(s_types, t_types),
                         F.lit(1).alias("_s"), F.lit(0).alias("_t"))
    t = al.target.select(*kc, h_t.alias("_h"), *col_hashes(t_types, s_types),
                         F.lit(0).alias("_s"), F.lit(1).alias("_t"))
    per_content = s.unionByName(t).groupBy(*al.keys, "_h").agg(
        F.sum("_s").alias("ns"), F.sum("_t").alias("nt"), *[F.min(f"_c{i}").alias(f"_c{i}") for i in range(n)])
    per_key = per_content.groupBy(*al.keys).agg(
        F.sum("ns").alias("_ns"), F.sum("nt").alias("target_rows"),
        F.sum(F.when(F.col("ns") == 0, F.col("nt")).otherwise(0)).alias("differing_rows"),
        *[F.min(f"_c{i}").alias(f"_lo{i}") for i in range(n)],
        *[F.max(f"_c{i}").alias(f"_hi{i}") for i in range(n)])
    differing = [F.when(F.col(f"_lo{i}") != F.col(f"_hi{i}"), 1).otherwise(0) for i in range(n)]
    n_cols = reduce(lambda a, b: a + b, differing) if differing else F.lit(0)
    return per_key.filter((F.col("_ns") > 0) & (F.col("target_rows") > 0) & (F.col("differing_rows") > 0)).select(
        *[F.col(_q(k)).alias(name) for k, name in zip(al.keys, al.source_key_names)],
        F.col("target_rows").cast("bigint").alias("target_rows"),
        F.col("differing_rows").cast("bigint").alias("differing_rows"),
        n_cols.cast("int").alias("differing_columns"))


def only_keys(df: DataFrame, key_rows: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``df`` whose key (names matched without case, values null-safe) is among ``key_rows``."""
    own = resolve(df, keys)
    wanted = key_rows.select(*[F.col(_q(k)).alias(o) for k, o in zip(keys, own)])
    return df.alias("x").join(wanted.alias("c"), null_safe_on("x", "c", own), "left_semi")


def field_mismatches(src: DataFrame, tgt: DataFrame, keys: list[str], columns: list[str] | None = None,
                     changed: DataFrame | None = None) -> DataFrame:
    """One row per differing cell: key, lower-cased field name, source and target text.

    Only rows of changed keys meet in a join.  ``changed`` holds these keys where a
    profile has found them already; otherwise row hashes are compared first.
    """
    if changed is None:
        changed = key_profile(src, tgt, keys, columns)[0].where("kind = 'changed'")
    names = [k.lower() for k in resolve(src, keys)]
    changed = changed.select(*[F.col(_q(k)) for k in names])
    joined, al = matched_pairs(only_keys(src, changed, names), only_keys(tgt, changed, names), keys, columns)
    s_types = {f.name: f.dataType for f in al.source.schema.fields}
    t_types = {f.name: f.dataType for f in al.target.schema.fields}
    cells = []
    for c in al.compared:
        sc, tc = F.col(f"s.{_q(c)}"), F.col(f"t.{_q(c)}")
        cell = F.struct(F.lit(c).alias("field"),
                        value_text(sc, s_types[c]).alias("source_value"),
                        value_text(tc, t_types[c]).alias("target_value"))
        cells.append(F.when(~sc.eqNullSafe(tc), cell))
    key_out = [F.col(f"s.{_q(k)}").alias(n) for k, n in zip(al.keys, al.source_key_names)]
    if not cells:
        none = F.lit(None).cast("string")
        return joined.select(*key_out, none.alias("field"), none.alias("source_value"),
                             none.alias("target_value")).filter(F.lit(False))
    arr = F.filter(F.array(*cells), lambda x: x.isNotNull())
    return (joined.select(*key_out, arr.alias("cells"))
            .filter(F.size("cells") > 0)
            .select(*[F.col(_q(n)) for n in al.source_key_names], F.inline("cells")))


@F.pandas_udf(T.StringType())
def _composed(text: pd.Series) -> pd.Series:
    """Text in Unicode form NFC, for which Spark has no built-in function."""
    return text.map(lambda v: unicodedata.normalize("NFC", v), na_action="ignore")


def difference_causes(cells: DataFrame, keys: list[str]) -> DataFrame:
    """Differing cells per field and cause, to tell harmless copy effects from real damage.

    ``cells`` comes from ``field_mismatches``.  The cause is the first that applies:
    ``null_text`` (NULL against an empty text or the word NULL), ``null`` (NULL
    against anything else), then what must be levelled, step by step, before the
    texts agree: ``padding`` (trailing blanks), ``unicode`` (composed or decomposed
    characters) and ``case``.  What still differs is ``value``.  ``cells`` counts
    the rows, ``keys`` their distinct keys.
    """
    a, b = F.rtrim("source_value"), F.rtrim("target_value")
    null = F.col("source_value").isNull() | F.col("target_value").isNull()
    composed = cells.withColumn("_a", _composed(a)).withColumn("_b", _composed(b))
    cause = (F.when(null & F.coalesce("source_value", "target_value").isin("", "NULL"), "null_text")
             .when(null, "null").when(a == b, "padding").when(F.col("_a") == F.col("_b"), "unicode")
             .when(F.lower("_a") == F.lower("_b"), "case").otherwise("value"))
    per_key = composed.groupBy("field", cause.alias("cause"), *keys).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.groupBy("field", "cause").agg(F.sum("_n").alias("cells"), F.count(F.lit(1)).alias("keys"))


def _tagged_union(src: DataFrame, tgt: DataFrame, cols: list[Column]) -> DataFrame:
    s = src.select(*cols, F.lit(True).alias("_is_src"))
    t = tgt.select(*cols, F.lit(False).alias("_is_src"))
    return s.unionByName(t)


def row_counts(src: DataFrame, tgt: DataFrame) -> DataFrame:
    """Rows on each side and the absolute gap, in one pass over both tables."""
    u = _tagged_union(src, tgt, [])
    agg = u.agg(F.count_if(F.col("_is_src")).alias("source_rows"),
                F.count_if(~F.col("_is_src")).alias("target_rows"))
    return agg.select("source_rows", "target_rows",
                      F.abs(F.col("source_rows") - F.col("target_rows")).alias("gap"))


def with_fingerprint(df: DataFrame, name: str = "fingerprint") -> DataFrame:
    """Add the portable 60-bit fingerprint over all columns (lower-cased name order)."""
    return df.withColumn(name, row_fingerprint_col(df))


def table_checksum(src: DataFrame | None, tgt: DataFrame | None) -> DataFrame:
    """Order-independent checksum per side and whether both sides agree.

    Each side's fingerprint runs over its own columns in lower-cased name order;
    the checksum is the exact ``decimal(38,0)`` sum, ``0`` for an empty table.
    A side given as None (it failed to load) has NULL count and checksum, and
    ``checksums_match`` is false on both rows.
    """
    if src is None or tgt is None:
        return _one_sided_checksum(src, tgt)
    s = src.select(row_fingerprint_col(src).cast("decimal(38,0)").alias("fp"), F.lit(True).alias("_is_src"))
    t = tgt.select(row_fingerprint_col(tgt).cast("decimal(38,0)").alias("fp"), F.lit(False).alias("_is_src"))
    zero = F.lit(0).cast("decimal(38,0)")
    agg = s.unionByName(t).agg(
        F.count_if(F.col("_is_src")).alias("source_rows"),
        F.count_if(~F.col("_is_src")).alias("target_rows"),
        F.coalesce(F.sum(F.when(F.col("_is_src"), F.col("fp"))), zero).alias("source_sum"),
        F.coalesce(F.sum(F.when(~F.col("_is_src"), F.col("fp"))), zero).alias("target_sum"),
    )
    match = F.col("source_sum") == F.col("target_sum")
    rows = F.array(
        F.struct(F.lit("source").alias("side"), F.col("source_rows").alias("row_count"),
                 F.col("source_sum").cast("string").alias("checksum"), match.alias("checksums_match")),
        F.struct(F.lit("target").alias("side"), F.col("target_rows").alias("row_count"),
                 F.col("target_sum").cast("string").alias("checksum"), match.alias("checksums_match")),
    )
    return agg.select(F.inline(rows))


def _one_sided_checksum(src: DataFrame | None, tgt: DataFrame | None) -> DataFrame:
    present = src if src is not None else tgt
    if present is None:
        raise ValueError("neither side could be loaded")
    side = "source" if src is not None else "target"
    zero = F.lit(0).cast("decimal(38,0)")
    agg = present.select(row_fingerprint_col(present).cast("decimal(38,0)").alias("fp")).agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("fp"), zero).alias("c"))
    missing = "target" if side == "source" else "source"
    rows = F.array(
        F.struct(F.lit(side).alias("side"), F.col("n").alias("row_count"),
                 F.col("c").cast("string").alias("checksum"), F.lit(False).alias("checksums_match")),
        F.struct(F.lit(missing).alias("side"), F.lit(None).cast("bigint").alias("row_count"),
                 F.lit(None).cast("string").alias("checksum"), F.lit(False).alias("checksums_match")))
    return agg.select(F.inline(rows))


def key_profile(src: DataFrame, tgt: DataFrame, keys: list[str],
                columns: list[str] | None = None) -> tuple[DataFrame, Aligned]:
    """Per-key row counts on both sides, distinct row contents and multiset balance.

    Columns: keys, ``n_src``, ``n_tgt``, ``n_contents`` (distinct row contents
    over both sides) and ``n_unbalanced`` (contents that occur a different
    number of times on the two sides), plus ``kind``: ``missing_in_target``,
    ``missing_in_source``, ``changed`` or ``same``.
    """
    al = align(src, tgt, keys, columns)
    h_s, h_t = (h.alias("_h") for h in typed_row_hash(al))
    kc = [F.col(_q(k)) for k in al.keys]
    s = al.source.select(*kc, h_s, F.lit(1).alias("_s"), F.lit(0).alias("_t"))
    t = al.target.select(*kc, h_t, F.lit(0).alias("_s"), F.lit(1).alias("_t"))
    per_content = (s.unionByName(t).groupBy(*al.keys, "_h")
                   .agg(F.sum("_s").alias("ns"), F.sum("_t").alias("nt")))
    prof = per_content.groupBy(*al.keys).agg(
        F.sum("ns").alias("n_src"), F.sum("nt").alias("n_tgt"),
        F.count(F.lit(1)).alias("n_contents"),
        F.count_if(F.col("ns") != F.col("nt")).alias("n_unbalanced"))
    kind = (F.when(F.col("n_tgt") == 0, F.lit("missing_in_target"))
            .when(F.col("n_src") == 0, F.lit("missing_in_source"))
            .when(F.col("n_contents") > 1, F.lit("changed"))
            .otherwise(F.lit("same")))
    return prof.withColumn("kind", kind), al


def summarize_profile(prof: DataFrame, self_comparison: bool = False,
                      one_sided: list[str] | None = None) -> DataFrame:
    """One summary row from a key profile.

    With columns that only one side has, the contents are never the same and
    there are differences, whatever the shared columns hold.
    """
    shared = F.lit(not one_sided)
    agg = prof.agg(
        F.coalesce(F.sum("n_src"), F.lit(0)).cast("bigint").alias("source_rows"),
        F.coalesce(F.sum("n_tgt"), F.lit(0)).cast("bigint").alias("target_rows"),
        F.count_if(F.col("kind") == "missing_in_target").alias("missing_in_target"),
        F.count_if(F.col("kind") == "missing_in_source").alias("missing_in_source"),
        F.count_if(F.col("kind") == "changed").alias("changed_keys"),
        F.count_if(F.col("n_src") > 1).alias("duplicate_keys_source"),
        F.count_if(F.col("n_tgt") > 1).alias("duplicate_keys_target"),
        F.count_if(F.col("n_unbalanced") > 0).alias("_unbalanced_keys"),
    )
    return agg.select(
        "source_rows", "target_rows", "missing_in_target", "missing_in_source", "changed_keys",
        "duplicate_keys_source", "duplicate_keys_target",
        ((F.col("_unbalanced_keys") == 0) & shared).alias("same_content"),
        ((F.col("missing_in_target") + F.col("missing_in_source") + F.col("changed_keys") > 0) | ~shared)
        .alias("has_differences"),
        F.lit(self_comparison).alias("self_comparison"),
    )


def reconcile_summary(src: DataFrame, tgt: DataFrame, keys: list[str],
                      columns: list[str] | None = None) -> DataFrame:
    """One row: counts, the three difference counts and the content flags.

    ``self_comparison`` is true when both sides are the same logical plan.
    """
    prof, al = key_profile(src, tgt, keys, columns)
    return summarize_profile(prof, src.sameSemantics(tgt), al.one_sided)


def duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keys occurring in more than one row, with occurrences and distinct row contents.

    Distinct contents are counted by a 128-bit digest of all columns (NULL
    equal to NULL), so only the key and 16 bytes per row are shuffled; that
    grouping partially aggregates, so repeated rows of a hot key collapse
    before the shuffle.
    """
    kc = resolve(df, keys)
    per_row = (df.select(*[F.col(_q(k)) for k in kc], *row_digest(df))
               .groupBy(*[F.col(_q(k)) for k in kc], "_d1", "_d2").agg(F.count(F.lit(1)).alias("_n")))
    return (per_row.groupBy(*[F.col(_q(k)) for k in kc])
            .agg(F.sum("_n").alias("occurrences"), F.count(F.lit(1)).alias("distinct_rows"))
            .filter(F.col("occurrences") > 1))


def keyless_diff(src: DataFrame, tgt: DataFrame, columns: list[str] | None = None,
                 casts: dict[str, str] | None = None) -> DataFrame:
    """Whole rows that occur more often on one side than the other, as multisets.

    Rows group exactly on their (optionally cast) values, NULL equal to NULL.
    """
    cols = resolve(src, columns) if columns else list(src.columns)
    tcols = resolve(tgt, cols)
    casts = {k.lower(): v for k, v in (casts or {}).items()}

    def proj(df, names):
        out = []
        for want, have in zip(cols, names):
            c = F.col(_q(have))
            if want.lower() in casts:
                c = c.cast(casts[want.lower()])
            out.append(c.alias(want))
        return out

    u = src.select(*proj(src, cols), F.lit(1).alias("_s"), F.lit(0).alias("_t")).unionByName(
        tgt.select(*proj(tgt, tcols), F.lit(0).alias("_s"), F.lit(1).alias("_t")))
    g = u.groupBy(*[F.col(_q(c)) for c in cols]).agg(F.sum("_s").alias("s"), F.sum("_t").alias("t"))
    return g.filter(F.col("s") != F.col("t")).select(
        F.when(F.col("s") > F.col("t"), F.lit("source_only")).otherwise(F.lit("target_only")).alias("side"),
        *[F.col(_q(c)) for c in cols],
        F.abs(F.col("s") - F.col("t")).cast("bigint").alias("surplus"))


def sample_differences(prof: DataFrame, keys: list[str], k: int = 10) -> DataFrame:
    """The first ``k`` keys of each difference kind, the kind's total and a cut flag.

    The ranking filter lets Spark insert a partial per-partition limit before
    the shuffle, so only ``k`` rows per kind per task move.
    """
    diffs = prof.filter(F.col("kind") != "same")
    order = [F.col(_q(c)) for c in keys]
    w = Window.partitionBy("kind").orderBy(*order)
    top = (diffs.select("kind", *order, F.row_number().over(w).alias("rank"))
           .filter(F.col("rank") <= k))
    totals = diffs.groupBy("kind").agg(F.count(F.lit(1)).alias("total"))
    return (top.join(totals, "kind")
            .select("kind", *order, F.col("rank").cast("int").alias("rank"), "total",
                    (F.col("total") > k).alias("truncated")))


def sample_by_key(df: DataFrame, key: str, percent: int = 10, modulus: int = 100) -> DataFrame:
    """Rows whose key hash falls in the first ``percent`` of ``modulus`` buckets.

    The hash is the portable 60-bit MD5 prefix of the key text, so both sides
    of a comparison (and other engines) pick exactly the same keys.
    """
    kc = resolve(df, [key])[0]
    bucket = F.pmod(md5_60(F.col(_q(kc)).cast("string")), F.lit(modulus))
    return df.filter(bucket < percent)


def reconcile_by_group(src: DataFrame, tgt: DataFrame, group_by: list[str],
                       amount: str) -> DataFrame:
    """Per-group counts, exact amount totals and content checksums on both sides.

    Both sides are tagged and unioned, then grouped once: no join, and the
    group key (NULL its own group) is the only shuffle key.
    """
    sg = resolve(src, group_by)
    tg = resolve(tgt, group_by)
    sa = resolve(src, [amount])[0]
    ta = resolve(tgt, [amount])[0]
    names = [g.lower() for g in sg]
    s = src.select(*[F.col(_q(c)).alias(n) for c, n in zip(sg, names)],
                   F.col(_q(sa)).cast("decimal(38,3)").alias("_amt"),
                   row_fingerprint_col(src).cast("decimal(38,0)").alias("_fp"),
                   F.lit(True).alias("_is_src"))
    t = tgt.select(*[F.col(_q(c)).alias(n) for c, n in zip(tg, names)],
                   F.col(_q(ta)).cast("decimal(38,3)").alias("_amt"),
                   row_fingerprint_col(tgt).cast("decimal(38,0)").alias("_fp"),
                   F.lit(False).alias("_is_src"))
    is_s, is_t = F.col("_is_src"), ~F.col("_is_src")
    g = s.unionByName(t).groupBy(*names).agg(
        F.count_if(is_s).alias("source_rows"), F.count_if(is_t).alias("target_rows"),
        F.sum(F.when(is_s, F.col("_amt"))).cast("decimal(38,3)").alias("source_amount"),
        F.sum(F.when(is_t, F.col("_amt"))).cast("decimal(38,3)").alias("target_amount"),
        F.sum(F.when(is_s, F.col("_fp"))).alias("_sc"),
        F.sum(F.when(is_t, F.col("_fp"))).alias("_tc"))
    status = (F.when(F.col("target_rows") == 0, F.lit("source_only"))
              .when(F.col("source_rows") == 0, F.lit("target_only"))
              .when((F.col("source_rows") == F.col("target_rows"))
                    & F.col("source_amount").eqNullSafe(F.col("target_amount"))
                    & (F.col("_sc") == F.col("_tc")), F.lit("equal"))
              .otherwise(F.lit("different")))
    return g.select(*names, "source_rows", "target_rows", "source_amount", "target_amount",
                    F.when(F.col("source_rows") > 0, F.col("_sc").cast("string")).alias("source_checksum"),
                    F.when(F.col("target_rows") > 0, F.col("_tc").cast("string")).alias("target_checksum"),
                    status.alias("status"))


def key_bucket(keys: list[str], buckets: int) -> Column:
    """Bucket of a key: a hash of the key values (NULL-aware) modulo ``buckets``."""
    parts = []
    for k in keys:
        parts += [F.col(_q(k)), F.col(_q(k)).isNull()]
    return F.pmod(F.xxhash64(*parts), F.lit(buckets)).cast("int")


def bucket_checksums(src: DataFrame, tgt: DataFrame, keys: list[str], buckets: int = 64,
                     columns: list[str] | None = None) -> DataFrame:
    """Rows and an order-independent content checksum per key bucket on both sides.

    One scan of each side and a shuffle of ``buckets`` partial results: the
    cheapest proof that two tables agree, and, where they do not, the list of
    buckets worth a key-level comparison (``restrict_to_buckets``).  A bucket
    is ``equal`` when both sides have the same rows as multisets (up to hash
    collisions of the typed row hash).
    """
    al = align(src, tgt, keys, columns)
    h_s, h_t = typed_row_hash(al)
    b = key_bucket(al.keys, buckets)
    s = al.source.select(b.alias("bucket"), h_s.cast("decimal(38,0)").alias("_h"), F.lit(True).alias("_is_src"))
    t = al.target.select(b.alias("bucket"), h_t.cast("decimal(38,0)").alias("_h"), F.lit(False).alias("_is_src"))
    g = s.unionByName(t).groupBy("bucket").agg(
        F.count_if(F.col("_is_src")).alias("source_rows"), F.count_if(~F.col("_is_src")).alias("target_rows"),
        F.sum(F.when(F.col("_is_src"), F.col("_h"))).alias("_sc"),
        F.sum(F.when(~F.col("_is_src"), F.col("_h"))).alias("_tc"))
    zero = F.lit(0).cast("decimal(38,0)")
    sc, tc = F.coalesce(F.col("_sc"), zero), F.coalesce(F.col("_tc"), zero)
    equal = (F.col("source_rows") == F.col("target_rows")) & (sc == tc)
    return g.select("bucket", "source_rows", "target_rows", sc.cast("string").alias("source_checksum"),
                    tc.cast("string").alias("target_checksum"),
                    F.when(equal, F.lit("equal")).otherwise(F.lit("different")).alias("status"))


def restrict_to_buckets(df: DataFrame, keys: list[str], buckets: int, wanted: list[int]) -> DataFrame:
    """Rows of the listed key buckets only (the list holds at most ``buckets`` numbers)."""
    return df.filter(key_bucket(resolve(df, keys), buckets).isin(*wanted))
