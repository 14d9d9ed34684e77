"""Type-2 history maintenance from a staged change feed, set-based.

Vocabulary: the *feed* holds staged rows (``op`` ``I`` insert, ``A`` amend,
``D`` delete) with a ``load_id`` per daily load; each row belongs to a message
whose *header* gives its receipt time.  The *history* holds versions with
``valid_from``, an inclusive ``valid_to`` (NULL while open) and an
``is_current`` flag ``Y``/``N``.  Each operator returns the new table state as
a DataFrame; writing it is a separate step.

Scale notes.  Every per-key step is an aggregation (partial aggregation
before the shuffle) or an equi-join on a fine-grained key such as ``doc_id``;
headers are aggregated per message before they meet the feed, so repeated
deliveries never multiply feed rows.  Ordering within a versioned key uses
``copyproof.operators.ordering`` so a hot key is split by day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from copyproof.functions.legacy import minus_seconds
from copyproof.operators.ordering import ordered_within_key


def high_water_mark(history: DataFrame, floor: int, load_col: str = "load_id") -> int:
    """The greater of the caller's floor and the history's highest load id (0 when empty)."""
    top = history.agg(F.max(load_col).alias("m")).first()["m"]
    return max(int(floor), int(top) if top is not None else 0)


def rows_after_mark(feed: DataFrame, mark: int, load_col: str = "load_id") -> DataFrame:
    """Feed rows above the mark; a literal filter, so it reaches the scan as a pushed filter."""
    return feed.filter(F.col(load_col) > F.lit(mark))


def current_rows(history: DataFrame, flag: str = "is_current", end: str = "valid_to") -> DataFrame:
    """Open versions: no end and the current flag exactly ``Y``."""
    return history.filter(F.col(end).isNull() & (F.col(flag) == "Y"))


def blank_as_null(c: Column) -> Column:
    """NULL and the empty text made equal (both become the empty text)."""
    return F.coalesce(c, F.lit(""))


def header_times(header: DataFrame) -> DataFrame:
    """Earliest receipt per (message_id, country, load_id, sender with NULL equal to empty)."""
    return header.groupBy(
        "message_id", "country", "load_id", blank_as_null(F.col("sender")).alias("_sender")
    ).agg(F.min("received_at").alias("received_at"))


def with_header(feed: DataFrame, header: DataFrame) -> DataFrame:
    """Feed rows that have a matching header, with the header's earliest receipt time."""
    h = header_times(header)
    f = feed.withColumn("_sender", blank_as_null(F.col("sender")))
    return f.join(h, ["message_id", "country", "load_id", "_sender"], "inner").drop("_sender")


HISTORY_COLUMNS = ["entity_id", "doc_id", "corrects_doc_id", "doc_type", "body_id", "message_id",
                   "country", "load_id", "entity_name", "valid_from", "valid_to", "is_current"]


def open_versions(feed_rows: DataFrame, header: DataFrame, history: DataFrame) -> DataFrame:
    """Inserted and amended documents not yet in the history, as open versions.

    One row per document: its latest staged row (then greatest load, then
    seq), starting at that row's message receipt time.
    """
    rows = with_header(feed_rows.filter(F.col("op").isin("I", "A")), header)
    carried = ["entity_id", "corrects_doc_id", "doc_type", "body_id", "message_id", "country",
               "entity_name", "received_at"]
    best = rows.groupBy("doc_id").agg(
        F.max(F.struct("staged_at", "load_id", "seq", *carried)).alias("r"))
    # Known documents are looked up last, where rows already lie by document; an anti join would be moved before the headers.
    known = history.select("doc_id", F.lit(True).alias("_known")).distinct()
    return best.join(known, "doc_id", "left").where(F.col("_known").isNull()).select(
        F.col("r.entity_id").alias("entity_id"), "doc_id",
        *[F.col(f"r.{c}").alias(c) for c in ("corrects_doc_id", "doc_type", "body_id", "message_id",
                                             "country")],
        F.col("r.load_id").alias("load_id"), F.col("r.entity_name").alias("entity_name"),
        F.col("r.received_at").alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"), F.lit("Y").alias("is_current"))


def closers(feed_rows: DataFrame, header: DataFrame) -> DataFrame:
    """Amend and delete rows with their message receipt time: they close what they name."""
    rows = with_header(feed_rows.filter(F.col("op").isin("A", "D")), header)
    return rows.filter(F.col("corrects_doc_id").isNotNull()).select(
        "corrects_doc_id", "entity_id", "country", "load_id", "received_at")


def close_corrected(history: DataFrame, closing: DataFrame, gap_seconds: int = 1) -> DataFrame:
    """Close open current versions named by a closer of the same entity and country.

    A closer counts when its load id is not below the version's.  The version
    ends ``gap_seconds`` before the earliest such closer's receipt; adds a
    boolean ``closed``.  Every history row is returned, repeated rows included.

    The history is read and moved once: a version meets all of its document's closers
    in one row, which holds one entry per load.
    """
    keys = [F.col("corrects_doc_id").alias("doc_id"), "entity_id", "country"]
    per_load = closing.groupBy(*keys, "load_id").agg(F.min("received_at").alias("at"))
    closers_of = per_load.groupBy("doc_id", "entity_id", "country").agg(F.collect_list(F.struct("load_id", "at")).alias("_closers"))
    reaching = F.filter("_closers", lambda c: c["load_id"] >= F.col("load_id"))
    j = history.join(closers_of, ["doc_id", "entity_id", "country"], "left").withColumn(
        "_closer_at", F.array_min(F.transform(reaching, lambda c: c["at"])))
    is_open = F.col("valid_to").isNull() & (F.col("is_current") == "Y")
    closed = is_open & F.col("_closer_at").isNotNull()
    return j.select(
        *[F.col(c) for c in history.columns if c not in ("valid_to", "is_current")],
        F.when(closed, minus_seconds(F.col("_closer_at"), gap_seconds)).otherwise(F.col("valid_to"))
        .alias("valid_to"),
        F.when(closed, F.lit("N")).otherwise(F.col("is_current")).alias("is_current"),
        closed.alias("closed"))


def cascade_close(children: DataFrame, closing: DataFrame, gap_seconds: int = 1) -> DataFrame:
    """Close the detail rows of corrected parents at the parent's closing time.

    A parent's closing time is its earliest closer receipt minus the gap; a
    child is closed when some closer of its document has the child's entity
    and a load id not below the child's.  Adds ``closed_at`` and ``is_current``.
    """
    reach = closing.groupBy(F.col("corrects_doc_id").alias("doc_id"), "entity_id").agg(
        F.max("load_id").alias("_max_load"), F.min("received_at").alias("_first"))
    parent_time = reach.groupBy("doc_id").agg(F.min("_first").alias("_t"))
    kids = children.distinct()
    j = kids.join(reach.join(parent_time, "doc_id").drop("_first"), ["doc_id", "entity_id"], "left")
    closed = F.col("_t").isNotNull() & (F.col("_max_load") >= F.col("load_id"))
    closed_at = F.when(closed, minus_seconds(F.col("_t"), gap_seconds))
    return j.select(*[F.col(c) for c in kids.columns], closed_at.alias("closed_at"),
                    F.when(closed, F.lit("N")).otherwise(F.lit("Y")).alias("is_current"))


def close_superseded(history: DataFrame, keys: list[str], gap_seconds: int = 1,
                     start: str = "valid_from", tie: str = "doc_id") -> DataFrame:
    """End each open version ``gap_seconds`` before its successor starts.

    Order within a key is ``start`` then ``tie``.  Only rows with no end and a
    successor change; several versions arriving in one batch chain correctly.
    Applying it twice gives the same result.
    """
    nxt = ordered_within_key(history, keys, [start, tie], F.to_date(F.col(start)), next_name="_succ")
    has_succ = F.col("valid_to").isNull() & F.col("_succ").isNotNull()
    return nxt.select(
        *[F.col(c) for c in history.columns if c not in ("valid_to", "is_current")],
        F.when(has_succ, minus_seconds(F.col(f"_succ.{start}"), gap_seconds)).otherwise(F.col("valid_to"))
        .alias("valid_to"),
        F.when(has_succ, F.lit("N")).otherwise(F.col("is_current")).alias("is_current"))


def supersede_versions(rows: DataFrame, keys: list[Column], start: str, tie: str,
                       gap_seconds: int = 1) -> DataFrame:
    """Version rows per key: next start minus the gap ends each version; numbered from 1."""
    key_names = [f"_k{i}" for i in range(len(keys))]
    keyed = rows.select("*", *[k.alias(n) for k, n in zip(keys, key_names)])
    nxt = ordered_within_key(keyed, key_names, [start, tie], F.to_date(F.col(start)),
                             with_next=True, with_position=True, next_name="_succ", pos_name="version_no")
    return nxt.select(
        *[F.col(c) for c in rows.columns],
        F.col(start).alias("valid_from"),
        minus_seconds(F.col(f"_succ.{start}"), gap_seconds).alias("valid_to"),
        F.when(F.col("_succ").isNull(), F.lit("Y")).otherwise(F.lit("N")).alias("is_current"),
        "version_no")


def first_delivery(header: DataFrame) -> DataFrame:
    """One row per message: its earliest receipt and that delivery's other values."""
    others = [c for c in header.columns if c not in ("message_id", "received_at")]
    best = header.groupBy("message_id").agg(F.min(F.struct("received_at", *others)).alias("r"))
    return best.select("message_id", F.col("r.received_at").alias("received_at"),
                       *[F.col(f"r.{c}").alias(c) for c in others])


def keep_latest(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Rows whose ``order`` equals the greatest of their key (rank one: ties all kept).

    The greatest value per key is a partial aggregation; rows are then kept by
    a semi-join on (key, value), so no window sorts a hot key.
    """
    top = df.groupBy(*keys).agg(F.max(order).alias(order))
    return df.join(top, keys + [order], "left_semi")


def resequence(df: DataFrame, parent: list[str], order: str, name: str = "new_position") -> DataFrame:
    """Renumber rows within a parent by ``order``; ties share a number and the next skips."""
    w = Window.partitionBy(*parent).orderBy(order)
    return df.withColumn(name, F.rank().over(w).cast("int"))


def suffix_later(base: Column, rank: Column) -> Column:
    """The base name for the first period, then ``base - n`` for later ones; NULL stays NULL."""
    return F.when(rank == 1, base).otherwise(F.concat(base, F.lit(" - "), (rank - 1).cast("string")))


def propagate_first_value(df: DataFrame, key: str, value: str, order: list[str],
                          seed: Column) -> DataFrame:
    """Fill NULL values from the key's first non-NULL value in order, else from a seed.

    Adds ``filled`` and ``from_group``.  The first value per key is a
    ``min_by`` aggregation, joined back on the key.
    """
    firsts = (df.filter(F.col(value).isNotNull()).groupBy(key)
              .agg(F.min_by(F.col(value), F.struct(*order)).alias("_first")))
    j = df.join(firsts, key, "left")
    own = F.col(value)
    return j.select(*[F.col(c) for c in df.columns],
                    F.coalesce(own, F.col("_first"), seed).alias("filled"),
                    (own.isNull() & F.col("_first").isNotNull()).alias("from_group"))


def fill_from_unique(rows: DataFrame, source: DataFrame, key: str, value: str) -> DataFrame:
    """Fill NULL ``value`` from the source when it holds exactly one distinct value for the key.

    Several distinct values mark the row ``ambiguous`` and leave it NULL.
    """
    cand = (source.filter(F.col(value).isNotNull()).groupBy(key)
            .agg(F.count_distinct(value).alias("_n"), F.min(value).alias("_v")))
    j = rows.join(cand, key, "left")
    need = F.col(value).isNull()
    fill = need & (F.col("_n") == 1)
    amb = need & (F.col("_n") > 1)
    return j.select(*[F.col(c) for c in rows.columns if c != value],
                    F.when(fill, F.col("_v")).otherwise(F.col(value)).alias(value),
                    F.coalesce(fill, F.lit(False)).alias("updated"),
                    F.coalesce(amb, F.lit(False)).alias("ambiguous"))


def resolve_chains(parents: DataFrame) -> DataFrame:
    """Follow parent links to the end of each chain by pointer doubling.

    ``parents`` has ``doc_id`` (unique) and ``parent`` (NULL for originals).
    Returns per document ``end_doc``, ``hops`` and ``status``: ``root`` (no
    parent), ``resolved`` (reaches a document without parent), ``orphan``
    (reaches a parent that is not a document; ``end_doc`` is the last known
    document) or ``cycle`` (never ends; ``end_doc`` and ``hops`` NULL).

    Each round doubles the distance a pointer covers, so a chain of length L
    needs about log2(L) rounds.  Finished documents are set aside: a round looks
    them up, but moves and checkpoints unfinished ones only.  Distances along a
    chain are contiguous, so a round that finishes no document means that only
    cycles remain.
    """
    known = parents.select(F.col("doc_id").alias("parent"), F.lit(True).alias("_known")).distinct()
    ends = F.col("parent").isNull() | F.col("_known").isNull()
    alone = parents.where("parent is null").withColumn("_known", F.lit(None).cast("boolean"))
    linked = parents.where("parent is not null").join(known, "parent", "left").select(*alone.columns)
    state = alone.unionAll(linked).select(
        "doc_id", F.when(ends, F.col("doc_id")).otherwise(F.col("parent")).alias("ptr"),
        F.when(ends, 0).otherwise(1).alias("hops"),
        F.when(F.col("parent").isNull(), "root").when(F.col("_known").isNull(), "orphan").alias("end_kind")).checkpoint()
    unfinished = F.col("end_kind").isNull()
    done, pending, before = state.where(~unfinished), state.where(unfinished), None
    while (left := pending.count()) not in (0, before):
        ahead = done.unionAll(pending).toDF("_doc", "_ptr", "_hops", "_kind")
        moved = pending.join(ahead, F.col("ptr") == F.col("_doc")).select(
            "doc_id", F.col("_ptr").alias("ptr"), (F.col("hops") + F.col("_hops")).alias("hops"),
            F.col("_kind").alias("end_kind")).checkpoint()
        done, pending, before = done.unionAll(moved.where(~unfinished)), moved.where(unfinished), left
    cycles = pending.select("doc_id", F.lit(None).cast("string").alias("ptr"), F.lit(None).cast("int").alias("hops"),
                            F.lit("cycle").alias("end_kind"))
    status = F.when((F.col("end_kind") == "root") & (F.col("hops") > 0), "resolved").otherwise(F.col("end_kind"))
    return done.unionAll(cycles).select("doc_id", F.col("ptr").alias("end_doc"), "hops", status.alias("status"))


def chain_parents(history: DataFrame, feed: DataFrame) -> DataFrame:
    """Each document's parent: smallest corrects_doc_id in the history, else in the feed."""
    h = history.groupBy("doc_id").agg(F.min("corrects_doc_id").alias("_hp"), F.lit(1).alias("_inh"))
    f = feed.groupBy("doc_id").agg(F.min("corrects_doc_id").alias("_fp"))
    j = h.join(f, "doc_id", "full_outer")
    parent = F.when(F.col("_inh").isNotNull(), F.col("_hp")).otherwise(F.col("_fp"))
    return j.select("doc_id", parent.alias("parent"))


def roll_back(history: DataFrame, last_good: int) -> DataFrame:
    """The history without the loads above ``last_good``, with ``reopened`` per row.

    A closed version opens again when only removed versions correct its
    document.  Rolling back to the same load again changes nothing.
    """
    only_removed = (history.where("corrects_doc_id is not null").groupBy(F.col("corrects_doc_id").alias("doc_id"))
                    .agg(F.min("load_id").alias("_first")).where(F.col("_first") > last_good)
                    .select("doc_id", F.lit(True).alias("_freed")))
    reopened = F.col("_freed").isNotNull() & F.col("valid_to").isNotNull()
    return (history.where(F.col("load_id") <= last_good).join(only_removed, "doc_id", "left")
            .withColumn("reopened", reopened)
            .withColumn("valid_to", F.when(~F.col("reopened"), F.col("valid_to")))
            .withColumn("is_current", F.when(F.col("reopened"), "Y").otherwise(F.col("is_current")))
            .select(*history.columns, "reopened"))


class HistoryCheckError(RuntimeError):
    """The history breaks its invariants, so a load onto it is refused."""


def require_valid_history(problems: DataFrame, override: bool = False) -> int:
    """Refuse (raise) when any history problem was found, unless overridden; returns the count."""
    n = problems.count()
    if n and not override:
        raise HistoryCheckError(f"{n} history problems found; load refused")
    return n


def history_problems(h: DataFrame) -> DataFrame:
    """One row per (doc_id, problem): flag/end disagreement, end before start, repeats, corrected but open."""
    open_ = F.col("valid_to").isNull()
    flag = (open_ & (F.col("is_current") != "Y")) | (~open_ & (F.col("is_current") == "Y"))
    corrected = h.filter(F.col("corrects_doc_id") != F.col("doc_id")).select(F.col("corrects_doc_id").alias("doc_id"))
    per_doc = h.groupBy("doc_id").agg(F.count(F.lit(1)).alias("_n"))
    hc = (h.join(per_doc, "doc_id")
          .join(corrected.groupBy("doc_id").agg(F.count(F.lit(1)).alias("_c")), "doc_id", "left"))
    probs = F.array(
        F.when(flag, F.lit("flag_mismatch")),
        F.when(F.col("valid_to") < F.col("valid_from"), F.lit("ends_before_start")),
        F.when(F.col("_n") > 1, F.lit("repeated_doc")),
        F.when(open_ & F.col("_c").isNotNull(), F.lit("open_but_corrected")))
    out = (hc.select("doc_id", F.explode(F.filter(probs, lambda p: p.isNotNull())).alias("problem"))
           .groupBy("doc_id", "problem").agg(F.count(F.lit(1)).alias("n_rows")))
    return out
