"""Change-feed and history jobs over the staged entity feed.

Tables: ``entity_feed`` (staged document rows), ``msg_header`` (one row per
delivery), ``entity_detail`` (identifier rows of a document), ``approvals``
(per message body), ``entity_history`` (type-2 history) and
``registry_periods`` (dated registry).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from copyproof.functions import legacy as lg
from copyproof.functions.canonical import row_digest
from copyproof.operators import history as hi
from copyproof.operators import loads
from copyproof.operators.movement import replace_table
from copyproof.operators.periods import combined, document_versions, flatten_periods, registry_versions, timeline
from copyproof.session import work_dir
from copyproof.sources.runstore import append_audit
from copyproof.sources.tables import parquet_table


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return parquet_table(spark, base_dir, name)


# ------------------------------------------------------------------ marks

def rows_after_mark(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed rows above max(480, the history's highest load id), with the mark used."""
    feed, hist = _t(spark, base_dir, "entity_feed"), _t(spark, base_dir, "entity_history")
    mark = hi.high_water_mark(hist, 480)
    return hi.rows_after_mark(feed, mark).select(
        "message_id", "load_id", "entity_id", "doc_id", "op", "seq", F.lit(mark).cast("bigint").alias("mark"))


ROWS_AFTER_MARK_SQL = """
WITH m AS (SELECT greatest(480, COALESCE(MAX(load_id), 0)) AS mark FROM entity_history)
SELECT message_id, load_id, entity_id, doc_id, op, seq, CAST(mark AS BIGINT) AS mark
FROM entity_feed, m WHERE load_id > mark
"""


def current_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open versions of the history."""
    return hi.current_rows(_t(spark, base_dir, "entity_history")).select(
        "entity_id", "doc_id", "load_id", "valid_from", "is_current")


CURRENT_ROWS_SQL = """
SELECT entity_id, doc_id, load_id, valid_from, is_current FROM entity_history
WHERE valid_to IS NULL AND is_current = 'Y'
"""


# ------------------------------------------------------------ versions

def _feed_all(spark, base_dir):
    feed, hist = _t(spark, base_dir, "entity_feed"), _t(spark, base_dir, "entity_history")
    return hi.rows_after_mark(feed, hi.high_water_mark(hist, 0)), hist


def open_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inserted and amended documents new to the history, as open versions."""
    rows, hist = _feed_all(spark, base_dir)
    return hi.open_versions(rows, _t(spark, base_dir, "msg_header"), hist).select(*hi.HISTORY_COLUMNS)


_HDR_SQL = """(SELECT message_id, country, load_id, COALESCE(sender, '') AS snd, MIN(received_at) AS received_at
               FROM msg_header GROUP BY ALL)"""

OPEN_VERSIONS_SQL = f"""
WITH f AS (SELECT f.*, h.received_at FROM entity_feed f JOIN {_HDR_SQL} h
           ON f.message_id = h.message_id AND f.country = h.country AND f.load_id = h.load_id
              AND COALESCE(f.sender, '') = h.snd
           WHERE f.op IN ('I', 'A') AND f.doc_id NOT IN (SELECT doc_id FROM entity_history)
             AND f.load_id > (SELECT greatest(0, COALESCE(MAX(load_id), 0)) FROM entity_history)),
b AS (SELECT doc_id, arg_max(f, (staged_at, load_id, seq, entity_id, corrects_doc_id IS NOT NULL, corrects_doc_id,
                                 doc_type, body_id, message_id, country, entity_name IS NOT NULL, entity_name,
                                 received_at)) AS r
      FROM f GROUP BY doc_id)
SELECT r.entity_id, doc_id, r.corrects_doc_id, r.doc_type, r.body_id, r.message_id, r.country, r.load_id,
       r.entity_name, r.received_at AS valid_from, CAST(NULL AS TIMESTAMP) AS valid_to, 'Y' AS is_current
FROM b
"""


def _closers(spark, base_dir):
    rows, _ = _feed_all(spark, base_dir)
    return hi.closers(rows, _t(spark, base_dir, "msg_header"))


_CLOSERS_SQL = f"""(SELECT f.corrects_doc_id, f.entity_id, f.country, f.load_id, h.received_at
  FROM entity_feed f JOIN {_HDR_SQL} h ON f.message_id = h.message_id AND f.country = h.country
   AND f.load_id = h.load_id AND COALESCE(f.sender, '') = h.snd
  WHERE f.op IN ('A', 'D') AND f.corrects_doc_id IS NOT NULL
    AND f.load_id > (SELECT greatest(0, COALESCE(MAX(load_id), 0)) FROM entity_history))"""


def close_corrected(spark: SparkSession, base_dir: str) -> DataFrame:
    """Close open versions that a later amend or delete names."""
    hist = _t(spark, base_dir, "entity_history")
    return hi.close_corrected(hist, _closers(spark, base_dir)).select(
        "doc_id", "entity_id", "valid_from", "valid_to", "is_current", "closed")


CLOSE_CORRECTED_SQL = f"""
WITH c AS {_CLOSERS_SQL},
x AS (SELECT h.doc_id, h.entity_id, h.country, h.load_id, MIN(c.received_at) AS t
      FROM (SELECT DISTINCT doc_id, entity_id, country, load_id FROM entity_history
            WHERE valid_to IS NULL AND is_current = 'Y') h
      JOIN c ON c.corrects_doc_id = h.doc_id AND c.entity_id = h.entity_id AND c.country = h.country
            AND c.load_id >= h.load_id
      GROUP BY ALL)
SELECT h.doc_id, h.entity_id, h.valid_from,
       CASE WHEN h.valid_to IS NULL AND h.is_current = 'Y' AND x.t IS NOT NULL THEN x.t - INTERVAL 1 SECOND ELSE h.valid_to END AS valid_to,
       CASE WHEN h.valid_to IS NULL AND h.is_current = 'Y' AND x.t IS NOT NULL THEN 'N' ELSE h.is_current END AS is_current,
       COALESCE(h.valid_to IS NULL AND h.is_current = 'Y' AND x.t IS NOT NULL, FALSE) AS closed
FROM entity_history h LEFT JOIN x ON h.doc_id = x.doc_id AND h.entity_id = x.entity_id
  AND h.country = x.country AND h.load_id = x.load_id
"""


def cascade_close(spark: SparkSession, base_dir: str) -> DataFrame:
    """Close the detail rows of corrected parent documents."""
    return hi.cascade_close(_t(spark, base_dir, "entity_detail"), _closers(spark, base_dir)).select(
        "entity_id", "doc_id", "load_id", "position", "in_type", "id_value", "closed_at", "is_current")


CASCADE_CLOSE_SQL = f"""
WITH c AS {_CLOSERS_SQL},
t AS (SELECT corrects_doc_id AS doc_id, MIN(received_at) AS t FROM c GROUP BY 1),
r AS (SELECT corrects_doc_id AS doc_id, entity_id, MAX(load_id) AS ml FROM c GROUP BY 1, 2),
k AS (SELECT entity_id, doc_id, load_id, position, in_type, id_value FROM (SELECT DISTINCT * FROM entity_detail))
SELECT k.*, CASE WHEN t.t IS NOT NULL AND r.ml >= k.load_id THEN t.t - INTERVAL 1 SECOND END AS closed_at,
       CASE WHEN t.t IS NOT NULL AND r.ml >= k.load_id THEN 'N' ELSE 'Y' END AS is_current
FROM k LEFT JOIN t USING (doc_id) LEFT JOIN r USING (doc_id, entity_id)
"""


def close_superseded(spark: SparkSession, base_dir: str) -> DataFrame:
    """End each open version a second before its successor starts."""
    hist = _t(spark, base_dir, "entity_history")
    return hi.close_superseded(hist, ["entity_id", "country"]).select(
        "entity_id", "country", "doc_id", "valid_from", "valid_to", "is_current")


CLOSE_SUPERSEDED_SQL = """
WITH o AS (SELECT *, lead(valid_from) OVER (PARTITION BY entity_id, country ORDER BY valid_from, doc_id) AS nxt
           FROM entity_history)
SELECT entity_id, country, doc_id, valid_from,
       CASE WHEN valid_to IS NULL AND nxt IS NOT NULL THEN nxt - INTERVAL 1 SECOND ELSE valid_to END AS valid_to,
       CASE WHEN valid_to IS NULL AND nxt IS NOT NULL THEN 'N' ELSE is_current END AS is_current
FROM o
"""


def supersede_message_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Version message headers per (sender, country, period) and write the history."""
    root = work_dir(spark, "supersede_message_headers")
    header = _t(spark, base_dir, "msg_header")
    first = hi.first_delivery(header)
    versions = hi.supersede_versions(
        first.select("message_id", "sender", "country", "period", "received_at"),
        [hi.blank_as_null(F.col("sender")), F.col("country"), F.col("period")],
        "received_at", "message_id")
    out = versions.select("message_id", "sender", "country", "period", "valid_from", "valid_to",
                          "is_current", "version_no")
    stored, n = replace_table(spark, out, root, "msg_header_history")
    repeats = header.groupBy("message_id").count().filter(F.col("count") > 1).count()
    append_audit(spark, root, "supersede_message_headers", "supersede", "repeated_deliveries",
                 "msg_header", repeats, "OK")
    append_audit(spark, root, "supersede_message_headers", "supersede", "history", "msg_header_history",
                 n, "OK")
    return stored


SUPERSEDE_MESSAGE_HEADERS_SQL = """
WITH f AS (SELECT message_id, arg_min_null(sender, (received_at, sender, country, period)) AS sender,
                  arg_min(country, (received_at, sender, country, period)) AS country,
                  arg_min(period, (received_at, sender, country, period)) AS period,
                  MIN(received_at) AS received_at
           FROM msg_header GROUP BY message_id)
SELECT message_id, sender, country, period, received_at AS valid_from,
       lead(received_at) OVER w - INTERVAL 1 SECOND AS valid_to,
       CASE WHEN lead(received_at) OVER w IS NULL THEN 'Y' ELSE 'N' END AS is_current,
       CAST(row_number() OVER w AS INTEGER) AS version_no
FROM f WINDOW w AS (PARTITION BY COALESCE(sender, ''), country, period ORDER BY received_at, message_id)
"""


# ------------------------------------------------------------ rankings

def keep_first(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per entity, the feed rows of its latest load (ties all kept)."""
    feed = _t(spark, base_dir, "entity_feed")
    return hi.keep_latest(feed, ["entity_id"], "load_id").select("entity_id", "doc_id", "load_id", "op", "seq")


KEEP_FIRST_SQL = """
SELECT entity_id, doc_id, load_id, op, seq FROM entity_feed
QUALIFY rank() OVER (PARTITION BY entity_id ORDER BY load_id DESC) = 1
"""


def resequence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Renumber detail rows within each parent document by position."""
    d = _t(spark, base_dir, "entity_detail")
    return hi.resequence(d, ["entity_id", "body_id", "doc_id", "load_id"], "position").select(
        "entity_id", "doc_id", "load_id", "position", "in_type", "new_position")


RESEQUENCE_SQL = """
SELECT entity_id, doc_id, load_id, position, in_type,
       CAST(rank() OVER (PARTITION BY entity_id, body_id, doc_id, load_id ORDER BY position) AS INTEGER) AS new_position
FROM entity_detail
"""


def _reports(spark, base_dir):
    feed = _t(spark, base_dir, "entity_feed").filter(F.col("op").isin("I", "A"))
    hdr = _t(spark, base_dir, "msg_header").groupBy("message_id").agg(
        F.min("received_at").alias("received_at"), F.max("period").alias("period"))
    return feed.join(hdr, "message_id", "inner")


def disambiguate_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per entity and report date, the first report's name with a running suffix within a year."""
    r = _reports(spark, base_dir).withColumn("report_date", F.to_date("received_at"))
    per_date = r.groupBy("entity_id", "report_date").agg(
        F.min_by("entity_name", F.struct("received_at", "doc_id", "entity_name")).alias("first_name"))
    w = Window.partitionBy("entity_id", F.year("report_date")).orderBy("report_date")
    return per_date.select("entity_id", "report_date", "first_name",
                           hi.suffix_later(F.col("first_name"), F.row_number().over(w)).alias("display_name"))


DISAMBIGUATE_NAMES_SQL = """
WITH h AS (SELECT message_id, MIN(received_at) AS received_at FROM msg_header GROUP BY 1),
r AS (SELECT f.entity_id, f.entity_name, f.doc_id, h.received_at, CAST(h.received_at AS DATE) AS report_date
      FROM entity_feed f JOIN h USING (message_id) WHERE f.op IN ('I', 'A')),
d AS (SELECT entity_id, report_date, arg_min_null(entity_name, (received_at, doc_id, entity_name IS NOT NULL, entity_name)) AS first_name FROM r GROUP BY 1, 2)
SELECT entity_id, report_date, first_name,
       CASE WHEN rn = 1 THEN first_name ELSE first_name || ' - ' || (rn - 1) END AS display_name
FROM (SELECT *, row_number() OVER (PARTITION BY entity_id, year(report_date) ORDER BY report_date) AS rn FROM d)
"""


def update_entity_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """One name per entity and reporting period, filled and suffixed within a year."""
    r = _reports(spark, base_dir)
    named = r.filter(F.col("entity_name").isNotNull())
    order = F.struct("received_at", "doc_id", "entity_name")
    periods = r.select("entity_id", "period").distinct()
    per_period = named.groupBy("entity_id", "period").agg(F.min_by("entity_name", order).alias("_pn"))
    per_entity = named.groupBy("entity_id").agg(F.min_by("entity_name", order).alias("_en"))
    j = periods.join(per_period, ["entity_id", "period"], "left").join(per_entity, "entity_id", "left")
    w = Window.partitionBy("entity_id", F.year("period")).orderBy("period")
    base = F.coalesce(F.col("_pn"), F.col("_en"))
    return j.select("entity_id", "period", base.alias("base_name"),
                    hi.suffix_later(base, F.row_number().over(w)).alias("reporting_name"))


UPDATE_ENTITY_NAMES_SQL = """
WITH h AS (SELECT message_id, MIN(received_at) AS received_at, MAX(period) AS period FROM msg_header GROUP BY 1),
r AS (SELECT f.entity_id, f.entity_name, f.doc_id, h.received_at, h.period
      FROM entity_feed f JOIN h USING (message_id) WHERE f.op IN ('I', 'A')),
p AS (SELECT DISTINCT entity_id, period FROM r),
pn AS (SELECT entity_id, period, arg_min(entity_name, (received_at, doc_id, entity_name)) AS n FROM r
       WHERE entity_name IS NOT NULL GROUP BY 1, 2),
en AS (SELECT entity_id, arg_min(entity_name, (received_at, doc_id, entity_name)) AS n FROM r
       WHERE entity_name IS NOT NULL GROUP BY 1),
b AS (SELECT p.entity_id, p.period, COALESCE(pn.n, en.n) AS base_name,
             row_number() OVER (PARTITION BY p.entity_id, year(p.period) ORDER BY p.period) AS rn
      FROM p LEFT JOIN pn USING (entity_id, period) LEFT JOIN en USING (entity_id))
SELECT entity_id, period, base_name,
       CASE WHEN rn = 1 THEN base_name ELSE base_name || ' - ' || (rn - 1) END AS reporting_name
FROM b
"""


def propagate_first_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fill missing entity names from the entity's earliest name, else a seed from the tax id."""
    feed = _t(spark, base_dir, "entity_feed")
    seed = F.concat(F.lit("UNKNOWN "), F.col("entity_id"))
    out = hi.propagate_first_value(feed, "entity_id", "entity_name",
                                   ["load_id", "staged_at", "seq", "doc_id", "entity_name"], seed)
    return out.select("doc_id", "entity_id", F.col("filled").alias("filled_name"), "from_group")


PROPAGATE_FIRST_VALUE_SQL = """
WITH fn AS (SELECT entity_id, arg_min(entity_name, (load_id, staged_at, seq, doc_id, entity_name)) AS n
            FROM entity_feed WHERE entity_name IS NOT NULL GROUP BY 1)
SELECT f.doc_id, f.entity_id, COALESCE(f.entity_name, fn.n, 'UNKNOWN ' || f.entity_id) AS filled_name,
       (f.entity_name IS NULL AND fn.n IS NOT NULL) AS from_group
FROM entity_feed f LEFT JOIN fn USING (entity_id)
"""


def update_from(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fill missing names on feed rows from the entity's current history, refusing ambiguity."""
    feed = _t(spark, base_dir, "entity_feed").select("doc_id", "entity_id", "entity_name")
    src = hi.current_rows(_t(spark, base_dir, "entity_history"))
    return hi.fill_from_unique(feed, src, "entity_id", "entity_name").select(
        "doc_id", "entity_id", "entity_name", "updated", "ambiguous")


UPDATE_FROM_SQL = """
WITH s AS (SELECT entity_id, COUNT(DISTINCT entity_name) AS n, MIN(entity_name) AS v FROM entity_history
           WHERE valid_to IS NULL AND is_current = 'Y' AND entity_name IS NOT NULL GROUP BY 1)
SELECT f.doc_id, f.entity_id,
       CASE WHEN f.entity_name IS NULL AND s.n = 1 THEN s.v ELSE f.entity_name END AS entity_name,
       COALESCE(f.entity_name IS NULL AND s.n = 1, FALSE) AS updated,
       COALESCE(f.entity_name IS NULL AND s.n > 1, FALSE) AS ambiguous
FROM entity_feed f LEFT JOIN s USING (entity_id)
"""


def union_entities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct entities across feed, detail and history, with how many tables name each."""
    parts = [_t(spark, base_dir, n).select("entity_id").distinct().withColumn("_t", F.lit(i))
             for i, n in enumerate(("entity_feed", "entity_detail", "entity_history"))]
    u = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return u.groupBy("entity_id").agg(F.count_distinct("_t").cast("int").alias("n_tables"))


UNION_ENTITIES_SQL = """
SELECT entity_id, CAST(COUNT(DISTINCT t) AS INTEGER) AS n_tables FROM (
  SELECT DISTINCT entity_id, 1 AS t FROM entity_feed UNION ALL
  SELECT DISTINCT entity_id, 2 FROM entity_detail UNION ALL
  SELECT DISTINCT entity_id, 3 FROM entity_history) GROUP BY entity_id
"""


def repeated_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per load: messages, repeated messages, extra header rows and repeated feed rows."""
    header = _t(spark, base_dir, "msg_header")
    feed = _t(spark, base_dir, "entity_feed")
    per_msg = header.groupBy("load_id", "message_id").agg(F.count(F.lit(1)).alias("n"))
    h = per_msg.groupBy("load_id").agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(F.col("n") > 1).alias("repeated_messages"),
        F.sum(F.col("n") - 1).alias("extra_header_rows"), F.lit(0).cast("bigint").alias("repeated_rows"))
    per_row = (feed.select("load_id", *row_digest(feed)).groupBy("load_id", "_d1", "_d2")
               .agg(F.count(F.lit(1)).alias("n")))
    f = per_row.groupBy("load_id").agg(
        F.lit(0).cast("bigint").alias("messages"), F.lit(0).cast("bigint").alias("repeated_messages"),
        F.lit(0).cast("bigint").alias("extra_header_rows"), F.sum(F.col("n") - 1).alias("repeated_rows"))
    return h.unionByName(f).groupBy("load_id").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("messages", "repeated_messages", "extra_header_rows",
                                                      "repeated_rows")])


REPEATED_DELIVERIES_SQL = """
WITH m AS (SELECT load_id, message_id, COUNT(*) AS n FROM msg_header GROUP BY 1, 2),
h AS (SELECT load_id, COUNT(*) AS messages, COUNT(*) FILTER (WHERE n > 1) AS repeated_messages,
             SUM(n - 1) AS extra_header_rows FROM m GROUP BY 1),
r AS (SELECT *, COUNT(*) AS n FROM entity_feed GROUP BY ALL),
f AS (SELECT load_id, SUM(n - 1) AS repeated_rows FROM r GROUP BY 1)
SELECT COALESCE(h.load_id, f.load_id) AS load_id, COALESCE(messages, 0)::BIGINT AS messages,
       COALESCE(repeated_messages, 0)::BIGINT AS repeated_messages,
       COALESCE(extra_header_rows, 0)::BIGINT AS extra_header_rows, COALESCE(repeated_rows, 0)::BIGINT AS repeated_rows
FROM h FULL OUTER JOIN f ON h.load_id = f.load_id
"""


def validate_history(spark: SparkSession, base_dir: str, override: bool = False) -> DataFrame:
    """Broken invariants of the existing history, per document and problem.

    The problems are stored, and the load decision is logged: ``REFUSED``
    when any problem is found unless ``override``, else ``OK``.  The problems
    are returned either way; ``hi.require_valid_history`` raises for callers
    that must stop.
    """
    root = work_dir(spark, "validate_history")
    path = os.path.join(root, "problems")
    hi.history_problems(_t(spark, base_dir, "entity_history")).write.parquet(path)
    stored = spark.read.parquet(path)
    try:
        n = hi.require_valid_history(stored, override)
        decision = "OVERRIDDEN" if n else "OK"
    except hi.HistoryCheckError:
        n, decision = stored.count(), "REFUSED"
    append_audit(spark, root, "validate_history", "validate", "load decision", "entity_history", n, decision)
    return stored


VALIDATE_HISTORY_SQL = """
WITH n AS (SELECT doc_id, COUNT(*) AS n FROM entity_history GROUP BY 1),
c AS (SELECT DISTINCT corrects_doc_id AS doc_id FROM entity_history WHERE corrects_doc_id <> doc_id),
p AS (
  SELECT h.doc_id, 'flag_mismatch' AS problem FROM entity_history h
   WHERE (valid_to IS NULL AND is_current <> 'Y') OR (valid_to IS NOT NULL AND is_current = 'Y')
  UNION ALL SELECT doc_id, 'ends_before_start' FROM entity_history WHERE valid_to < valid_from
  UNION ALL SELECT h.doc_id, 'repeated_doc' FROM entity_history h JOIN n USING (doc_id) WHERE n.n > 1
  UNION ALL SELECT h.doc_id, 'open_but_corrected' FROM entity_history h JOIN c USING (doc_id) WHERE h.valid_to IS NULL)
SELECT doc_id, problem, COUNT(*) AS n_rows FROM p GROUP BY 1, 2
"""


def roll_back_loads(spark: SparkSession, base_dir: str, last_good: int = 450) -> DataFrame:
    """Take the loads above ``last_good`` back out of the history.

    The remaining rows become the history's new snapshot as a whole, and the
    run's audit row holds the removed and reopened counts.
    """
    root = work_dir(spark, "roll_back_loads")
    old = _t(spark, base_dir, "entity_history")
    kept, n = replace_table(spark, hi.roll_back(old, last_good), root, "entity_history")
    append_audit(spark, root, "roll_back", "roll_back_loads", "replace", "entity_history", n, "OK",
                 f"removed={old.count() - n} reopened={kept.where('reopened').count()}")
    return kept


ROLL_BACK_LOADS_SQL = """
WITH o AS (SELECT *, valid_to IS NOT NULL
             AND doc_id IN (SELECT corrects_doc_id FROM entity_history WHERE load_id > 450 AND corrects_doc_id IS NOT NULL)
             AND doc_id NOT IN (SELECT corrects_doc_id FROM entity_history
                                WHERE load_id <= 450 AND corrects_doc_id IS NOT NULL) AS reopened
           FROM entity_history WHERE load_id <= 450)
SELECT * REPLACE (CASE WHEN reopened THEN NULL ELSE valid_to END AS valid_to,
                  CASE WHEN reopened THEN 'Y' ELSE is_current END AS is_current) FROM o
"""


def flatten_registry_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """One timeline per registry entity, so that any date finds at most one version."""
    return flatten_periods(_t(spark, base_dir, "registry_periods"))


FLATTEN_REGISTRY_PERIODS_SQL = """
WITH r AS (SELECT DISTINCT entity_no, start_date, end_date, office_id, entity_name FROM registry_periods),
b AS (SELECT entity_no, start_date AS d FROM r UNION SELECT entity_no, end_date FROM r),
s AS (SELECT entity_no, d, lead(d) OVER (PARTITION BY entity_no ORDER BY d) AS e FROM b),
v AS (SELECT s.entity_no, s.d, s.e, r.start_date, r.office_id, r.entity_name
      FROM s JOIN r ON r.entity_no = s.entity_no AND r.start_date <= s.d AND s.d < r.end_date
      QUALIFY row_number() OVER (PARTITION BY s.entity_no, s.d
                                 ORDER BY r.start_date DESC, r.office_id NULLS LAST, r.entity_name) = 1),
c AS (SELECT *, lag(e) OVER w IS NOT DISTINCT FROM d AND lag(start_date) OVER w = start_date
             AND lag(office_id) OVER w IS NOT DISTINCT FROM office_id AND lag(entity_name) OVER w = entity_name AS same
      FROM v WINDOW w AS (PARTITION BY entity_no ORDER BY d)),
g AS (SELECT *, SUM(CASE WHEN same THEN 0 ELSE 1 END) OVER (PARTITION BY entity_no ORDER BY d) AS run FROM c)
SELECT entity_no, min(d) AS valid_from, max(e) AS valid_to, any_value(start_date) AS version_start,
       min(office_id) AS office_id, any_value(entity_name) AS entity_name
FROM g GROUP BY entity_no, run
"""


def combine_dated_dimensions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per entity one timeline on which each period has one document and at most one registry version."""
    history = _t(spark, base_dir, "entity_history").where(F.col("entity_id").rlike("^[0-9]{9}$"))
    lines = combined(timeline(document_versions(history)), timeline(registry_versions(_t(spark, base_dir, "registry_periods"))))
    return lines.select(F.col("key").alias("entity_no"), F.col("start").alias("from_date"), F.col("end").alias("to_date"), "first.doc_id",
                        F.col("second.start_date").alias("version_start"), "second.office_id", F.col("second.entity_name").alias("registry_name"))


COMBINE_DATED_DIMENSIONS_SQL = f"""
WITH h AS (SELECT DISTINCT entity_id::BIGINT AS entity_no, doc_id, valid_from, valid_to FROM entity_history
           WHERE regexp_full_match(entity_id, '[0-9]{{9}}')),
f AS ({FLATTEN_REGISTRY_PERIODS_SQL}),
b AS (SELECT entity_no, valid_from::DATE + (valid_from > valid_from::DATE)::INT AS d FROM h
      UNION SELECT entity_no, COALESCE(valid_to::DATE + 1, DATE '9999-12-31') FROM h
      UNION SELECT entity_no, valid_from FROM f WHERE entity_no IN (SELECT entity_no FROM h)
      UNION SELECT entity_no, valid_to FROM f WHERE entity_no IN (SELECT entity_no FROM h)),
s AS (SELECT entity_no, d, lead(d) OVER (PARTITION BY entity_no ORDER BY d) AS e FROM b),
v AS (SELECT s.entity_no, s.d, s.e, h.doc_id FROM s JOIN h ON h.entity_no = s.entity_no AND h.valid_from <= s.d::TIMESTAMP
        AND (h.valid_to IS NULL OR h.valid_to >= s.d::TIMESTAMP) WHERE s.e IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY s.entity_no, s.d ORDER BY h.valid_from DESC, h.doc_id) = 1),
x AS (SELECT v.*, f.version_start, f.office_id, f.entity_name FROM v LEFT JOIN f ON f.entity_no = v.entity_no
        AND f.valid_from <= v.d AND v.d < f.valid_to),
c AS (SELECT *, lag(e) OVER w IS NOT DISTINCT FROM d AND lag(doc_id) OVER w = doc_id AND lag(version_start) OVER w IS NOT DISTINCT FROM version_start
             AND lag(office_id) OVER w IS NOT DISTINCT FROM office_id AND lag(entity_name) OVER w IS NOT DISTINCT FROM entity_name AS same
      FROM x WINDOW w AS (PARTITION BY entity_no ORDER BY d)),
g AS (SELECT *, SUM(CASE WHEN same THEN 0 ELSE 1 END) OVER (PARTITION BY entity_no ORDER BY d) AS run FROM c)
SELECT entity_no, min(d) AS from_date, max(e) AS to_date, any_value(doc_id) AS doc_id, min(version_start) AS version_start,
       min(office_id) AS office_id, min(entity_name) AS registry_name
FROM g GROUP BY entity_no, run
"""


def registry_overlaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Overlapping and gapped consecutive versions of the dated registry."""
    r = _t(spark, base_dir, "registry_periods").distinct()
    others = [c for c in r.columns if c not in ("entity_no", "start_date", "end_date")]
    w = Window.partitionBy("entity_no").orderBy("start_date", "end_date", *others)
    p = r.select("entity_no", F.col("start_date").alias("start_a"), F.col("end_date").alias("end_a"),
                 F.lead("start_date").over(w).alias("start_b"), F.lead("end_date").over(w).alias("end_b"))
    p = p.filter(F.col("start_b").isNotNull())
    overlap = F.col("start_b") < F.col("end_a")
    gap = F.col("start_b") > F.col("end_a")
    return p.filter(overlap | gap).select(
        "entity_no", "start_a", "end_a", "start_b",
        F.when(overlap, F.lit("overlap")).otherwise(F.lit("gap")).alias("kind"),
        F.when(overlap, F.datediff(F.least("end_a", "end_b"), F.col("start_b")))
        .otherwise(F.datediff(F.col("start_b"), F.col("end_a"))).alias("days"))


REGISTRY_OVERLAPS_SQL = """
WITH r AS (SELECT DISTINCT * FROM registry_periods),
p AS (SELECT entity_no, start_date AS start_a, end_date AS end_a,
             lead(start_date) OVER w AS start_b, lead(end_date) OVER w AS end_b
      FROM r WINDOW w AS (PARTITION BY entity_no ORDER BY start_date, end_date, entity_name, office_id,
                          sector_code, street, postcode, house_number, suffix, location_code, city))
SELECT entity_no, start_a, end_a, start_b,
       CASE WHEN start_b < end_a THEN 'overlap' ELSE 'gap' END AS kind,
       CAST(CASE WHEN start_b < end_a THEN least(end_a, end_b) - start_b ELSE start_b - end_a END AS INTEGER) AS days
FROM p WHERE start_b IS NOT NULL AND start_b <> end_a
"""


# ------------------------------------------------------------ correction chains

def _chains(spark, base_dir):
    hist, feed = _t(spark, base_dir, "entity_history"), _t(spark, base_dir, "entity_feed")
    return hi.resolve_chains(hi.chain_parents(hist, feed)), hist, feed


def correction_chain_roots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's original, with chains ending at unknown documents or loops flagged."""
    chains, _, _ = _chains(spark, base_dir)
    return chains.select("doc_id", F.col("end_doc").alias("root_doc_id"), "status", "hops")


def inherit_along_chain(spark: SparkSession, base_dir: str) -> DataFrame:
    """The original document's entity name for every document of a correction chain."""
    root = work_dir(spark, "inherit_along_chain")
    chains, hist, feed = _chains(spark, base_dir)
    names = (hist.select("doc_id", "entity_name").unionByName(feed.select("doc_id", "entity_name"))
             .groupBy("doc_id").agg(F.min("entity_name").alias("root_name")))
    resolved = F.col("status").isin("root", "resolved")
    out = (chains.join(names.withColumnRenamed("doc_id", "end_doc"), "end_doc", "left")
           .select("doc_id", F.when(resolved, F.col("root_name")).alias("root_name"),
                   F.when(resolved, F.col("hops")).alias("hops"), "status"))
    path = os.path.join(root, "chains")
    out.write.parquet(path)
    stored = spark.read.parquet(path)
    unresolved = stored.filter(~F.col("status").isin("root", "resolved")).count()
    append_audit(spark, root, "inherit_along_chain", "inherit", "unresolved", "documents", unresolved, "OK")
    return stored.select("doc_id", "root_name", "hops")


# ------------------------------------------------------------ gating and lookups

BLOCK_LIST = loads.DEFAULT_BLOCK_LIST


def gate_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed rows of approved message bodies whose entity is not blocked."""
    feed, appr = _t(spark, base_dir, "entity_feed"), _t(spark, base_dir, "approvals")
    keys = ["message_id", "country", "load_id", "body_id"]
    approved = appr.filter(F.col("process") == "Y").select(*keys).distinct()
    return (feed.join(approved, keys, "left_semi")
            .filter(~F.col("entity_id").isin(*BLOCK_LIST))
            .select("doc_id", "message_id", "body_id", "entity_id", "op", "seq"))


GATE_ROWS_SQL = """
SELECT doc_id, message_id, body_id, entity_id, op, seq FROM entity_feed f
WHERE EXISTS (SELECT 1 FROM approvals a WHERE a.message_id = f.message_id AND a.country = f.country
              AND a.load_id = f.load_id AND a.body_id = f.body_id AND a.process = 'Y')
  AND entity_id NOT IN ('NOTIN', '800000001')
"""


def enrich_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each feed row with its message's first delivery and its document's first VAT id."""
    feed = _t(spark, base_dir, "entity_feed")
    hdr = (_t(spark, base_dir, "msg_header").groupBy("message_id")
           .agg(F.min(F.struct("staged_at", "received_at", "message_type")).alias("h"))
           .select("message_id", F.col("h.received_at").alias("received_at"),
                   F.col("h.message_type").alias("message_type")))
    vat = (_t(spark, base_dir, "entity_detail")
           .filter((F.col("in_type") == "VAT") & (F.col("position") == 1))
           .groupBy("doc_id").agg(F.trim(F.min("id_value")).alias("vat_id")))
    return (feed.join(hdr, "message_id", "left").join(vat, "doc_id", "left")
            .select("doc_id", "message_id", "seq", "received_at", "message_type", "vat_id"))


ENRICH_LOOKUP_SQL = """
WITH h AS (SELECT message_id, arg_min(received_at, (staged_at, received_at, message_type)) AS received_at,
                  arg_min(message_type, (staged_at, received_at, message_type)) AS message_type
           FROM msg_header GROUP BY 1),
v AS (SELECT doc_id, trim(MIN(id_value), ' ') AS vat_id FROM entity_detail
      WHERE in_type = 'VAT' AND position = 1 GROUP BY 1)
SELECT f.doc_id, f.message_id, f.seq, h.received_at, h.message_type, v.vat_id
FROM entity_feed f LEFT JOIN h USING (message_id) LEFT JOIN v USING (doc_id)
"""


def _registry_order():
    """Preference among registry versions: latest start, then smallest office, name and sector."""
    return F.struct((-F.datediff(F.col("start_date"), F.lit("1970-01-01"))).alias("a"),
                    F.col("office_id").alias("b"), F.col("entity_name").alias("c"),
                    F.col("sector_code").alias("d"))


def _dated_match(docs: DataFrame, registry: DataFrame, at: str) -> DataFrame:
    """Per document: count of registry versions valid at ``at`` and the preferred one."""
    reg = registry.select("entity_no", "start_date", "end_date", "office_id", "entity_name", "sector_code")
    j = docs.alias("d").join(
        reg.alias("r"),
        (F.col("d.entity_no") == F.col("r.entity_no")) & (F.col("r.start_date") <= F.col(f"d.{at}"))
        & (F.col(f"d.{at}") < F.col("r.end_date")))
    pick = F.struct("r.start_date", "r.office_id", "r.entity_name", "r.sector_code")
    return j.groupBy("d.doc_id").agg(
        F.count(F.lit(1)).alias("n_matches"),
        F.min_by(pick, F.struct((-F.datediff(F.col("r.start_date"), F.lit("1970-01-01"))),
                                F.col("r.office_id"), F.col("r.entity_name"),
                                F.col("r.sector_code"))).alias("dated"))


def _latest_version(registry: DataFrame) -> DataFrame:
    pick = F.struct("start_date", "office_id", "entity_name", "sector_code")
    return registry.groupBy("entity_no").agg(F.min_by(pick, _registry_order()).alias("latest"))


def _nine_digit_docs(feed: DataFrame) -> DataFrame:
    rows = feed.filter(F.col("entity_id").rlike("^[0-9]{9}$"))
    return rows.groupBy("doc_id").agg(
        F.min(F.col("entity_id").cast("bigint")).alias("entity_no"),
        F.to_date(F.min("staged_at")).alias("at_date"))


def enrich_valid_at(spark: SparkSession, base_dir: str) -> DataFrame:
    """The registry version valid on each document's staging date, and how many qualify."""
    docs = _nine_digit_docs(_t(spark, base_dir, "entity_feed"))
    m = _dated_match(docs, _t(spark, base_dir, "registry_periods"), "at_date")
    j = docs.join(m, "doc_id", "left")
    return j.select("doc_id", "entity_no", "at_date",
                    F.coalesce(F.col("n_matches"), F.lit(0)).cast("bigint").alias("n_matches"),
                    F.col("dated.start_date").alias("start_date"), F.col("dated.office_id").alias("office_id"))


_DOCS_SQL = """(SELECT doc_id, MIN(CAST(entity_id AS BIGINT)) AS entity_no, CAST(MIN(staged_at) AS DATE) AS at_date
   FROM entity_feed WHERE regexp_full_match(entity_id, '[0-9]{9}') GROUP BY 1)"""

ENRICH_VALID_AT_SQL = f"""
WITH d AS {_DOCS_SQL},
m AS (SELECT d.doc_id, COUNT(*) AS n, arg_min(r.start_date, (-(r.start_date - DATE '1970-01-01'), r.office_id, r.entity_name)) AS sd,
             arg_min(r.office_id, (-(r.start_date - DATE '1970-01-01'), r.office_id, r.entity_name)) AS oid
      FROM d JOIN registry_periods r ON d.entity_no = r.entity_no AND r.start_date <= d.at_date AND d.at_date < r.end_date
      GROUP BY 1)
SELECT d.doc_id, d.entity_no, d.at_date, COALESCE(m.n, 0)::BIGINT AS n_matches, m.sd AS start_date, m.oid AS office_id
FROM d LEFT JOIN m USING (doc_id)
"""


def enrich_with_fallback(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dated registry match per document, else the entity's latest version, else none."""
    reg = _t(spark, base_dir, "registry_periods")
    docs = _nine_digit_docs(_t(spark, base_dir, "entity_feed"))
    j = (docs.join(_dated_match(docs, reg, "at_date"), "doc_id", "left")
         .join(_latest_version(reg), "entity_no", "left"))
    chosen = F.coalesce(F.col("dated"), F.col("latest"))
    kind = (F.when(F.col("dated").isNotNull(), F.lit("dated"))
            .when(F.col("latest").isNotNull(), F.lit("fallback")).otherwise(F.lit("none")))
    return j.select("doc_id", "entity_no", kind.alias("resolved_by"),
                    chosen["entity_name"].alias("entity_name"), chosen["sector_code"].alias("sector_code"))


def _reg_order(alias: str = "") -> str:
    """The registry preference as an ordering tuple, NULL sector codes first."""
    a = f"{alias}." if alias else ""
    return (f"(-({a}start_date - DATE '1970-01-01'), {a}office_id, {a}entity_name, "
            f"{a}sector_code IS NOT NULL, {a}sector_code)")


_REG_ORDER = _reg_order()

_LATEST_SQL = f"""(SELECT entity_no,
   arg_min_null(entity_name, {_REG_ORDER}) AS l_name,
   arg_min_null(sector_code, {_REG_ORDER}) AS l_sector,
   arg_min_null(office_id, {_REG_ORDER}) AS l_office
   FROM registry_periods GROUP BY 1)"""

ENRICH_WITH_FALLBACK_SQL = f"""
WITH d AS {_DOCS_SQL},
m AS (SELECT d.doc_id,
             arg_min_null(r.entity_name, {_reg_order('r')}) AS d_name,
             arg_min_null(r.sector_code, {_reg_order('r')}) AS d_sector
      FROM d JOIN registry_periods r ON d.entity_no = r.entity_no AND r.start_date <= d.at_date AND d.at_date < r.end_date
      GROUP BY 1)
SELECT d.doc_id, d.entity_no,
       CASE WHEN m.doc_id IS NOT NULL THEN 'dated' WHEN l.entity_no IS NOT NULL THEN 'fallback' ELSE 'none' END AS resolved_by,
       CASE WHEN m.doc_id IS NOT NULL THEN m.d_name ELSE l.l_name END AS entity_name,
       CASE WHEN m.doc_id IS NOT NULL THEN m.d_sector ELSE l.l_sector END AS sector_code
FROM d LEFT JOIN m USING (doc_id) LEFT JOIN {_LATEST_SQL} l ON l.entity_no = d.entity_no
"""


def _enrich_entities_sql() -> str:
    from copyproof.plans.dialect import NORMALIZE_IDENTIFIER_SQL
    order = "(-(r.start_date - DATE '1970-01-01'), r.office_id, r.entity_name, r.sector_code IS NOT NULL, r.sector_code)"
    return f"""
WITH n AS ({NORMALIZE_IDENTIFIER_SQL}),
p AS (SELECT message_id, MAX(period) AS p FROM msg_header GROUP BY 1),
r0 AS (SELECT f.doc_id, f.entity_id,
              CASE WHEN regexp_full_match(n.clean_id, '[0-9]{{9}}') THEN CAST(n.clean_id AS BIGINT) END AS no, p.p
       FROM entity_feed f JOIN n USING (entity_id, country) LEFT JOIN p USING (message_id)
       WHERE f.op IN ('I', 'A') AND f.entity_id <> 'NOTIN'),
d AS (SELECT doc_id, entity_id, MIN(no) AS entity_no, MAX(p) AS at_date FROM r0 GROUP BY 1, 2),
m AS (SELECT d.doc_id, d.entity_id, arg_min_null(r.entity_name, {order}) AS nm,
             arg_min_null(r.office_id, {order}) AS oid, arg_min_null(r.sector_code, {order}) AS sec
      FROM d JOIN registry_periods r ON d.entity_no = r.entity_no AND r.start_date <= d.at_date AND d.at_date < r.end_date
      GROUP BY 1, 2)
SELECT d.doc_id, d.entity_id, d.entity_no, d.at_date,
       CASE WHEN m.doc_id IS NOT NULL THEN 'dated' WHEN l.entity_no IS NOT NULL THEN 'fallback' ELSE 'none' END AS match_kind,
       CASE WHEN m.doc_id IS NOT NULL THEN m.nm ELSE l.l_name END AS registry_name,
       CASE WHEN m.doc_id IS NOT NULL THEN m.oid ELSE l.l_office END AS office_id,
       CASE WHEN m.doc_id IS NOT NULL THEN m.sec ELSE l.l_sector END AS sector_code
FROM d LEFT JOIN m ON m.doc_id = d.doc_id AND m.entity_id = d.entity_id
LEFT JOIN {_LATEST_SQL} l ON l.entity_no = d.entity_no
"""


def enrich_entities_from_registry(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registry version at the report's period for inserted and amended documents, with fallback."""
    root = work_dir(spark, "enrich_entities_from_registry")
    feed = _t(spark, base_dir, "entity_feed").filter(
        F.col("op").isin("I", "A") & (F.col("entity_id") != "NOTIN"))
    clean = lg.normalize_identifier(F.col("entity_id"), F.col("country"))
    periods = _t(spark, base_dir, "msg_header").groupBy("message_id").agg(F.max("period").alias("_p"))
    rows = feed.join(periods, "message_id", "left").select(
        "doc_id", "entity_id", F.when(clean.rlike("^[0-9]{9}$"), clean.cast("bigint")).alias("_no"), "_p")
    docs = rows.groupBy("doc_id", "entity_id").agg(F.min("_no").alias("entity_no"),
                                                   F.max("_p").alias("at_date"))
    reg = _t(spark, base_dir, "registry_periods")
    keyed = docs.withColumn("_dk", F.concat_ws("\u0001", "doc_id", "entity_id"))
    dated = _dated_match(keyed.select(F.col("_dk").alias("doc_id"), "entity_no", "at_date"), reg, "at_date")
    j = (keyed.join(dated.withColumnRenamed("doc_id", "_dk"), "_dk", "left")
         .join(_latest_version(reg), "entity_no", "left"))
    chosen = F.coalesce(F.col("dated"), F.col("latest"))
    kind = (F.when(F.col("dated").isNotNull(), F.lit("dated"))
            .when(F.col("latest").isNotNull(), F.lit("fallback")).otherwise(F.lit("none")))
    out = j.select("doc_id", "entity_id", "entity_no", "at_date", kind.alias("match_kind"),
                   chosen["entity_name"].alias("registry_name"), chosen["office_id"].alias("office_id"),
                   chosen["sector_code"].alias("sector_code"), F.coalesce("n_matches", F.lit(0)).alias("_n"))
    path = os.path.join(root, "enriched")
    out.write.parquet(path)
    stored = spark.read.parquet(path)
    stats = stored.agg(F.count_if(F.col("match_kind") == "none").alias("u"),
                       F.count_if(F.col("_n") > 1).alias("a")).first()
    append_audit(spark, root, "enrich_entities_from_registry", "enrich", "unresolved", "documents",
                 stats["u"], "OK")
    append_audit(spark, root, "enrich_entities_from_registry", "enrich", "ambiguous", "documents",
                 stats["a"], "OK")
    return stored.drop("_n")


ENRICH_ENTITIES_FROM_REGISTRY_SQL = _enrich_entities_sql()


# ------------------------------------------------------------ withdrawals and audit

def deactivate_many(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply one list of withdrawals to every registered table and report what each closed."""
    root = work_dir(spark, "deactivate_many")
    rows, _ = _feed_all(spark, base_dir)
    deletes = rows.filter(F.col("op") == "D").withColumn("_sender", hi.blank_as_null(F.col("sender")))
    times = hi.header_times(_t(spark, base_dir, "msg_header"))
    closures = (deletes.join(times, ["message_id", "country", "load_id", "_sender"], "left")
                .filter(F.col("corrects_doc_id").isNotNull())
                .groupBy(F.col("corrects_doc_id").alias("key_value"))
                .agg(lg.minus_seconds(F.min("received_at"), 1).alias("closed_at"),
                     F.lit(True).alias("_closure")))
    registered = [
        ("entity_history", "doc_id", F.col("valid_to").isNull()),
        ("entity_detail", "doc_id", F.lit(True)),
    ]
    reports = []
    for name, key, closable in registered:
        table = _t(spark, base_dir, name)
        hit = table.join(closures.withColumnRenamed("key_value", key), key, "left")
        close = F.col("_closure").isNotNull() & closable
        if "valid_to" in table.columns:
            replaced = {"valid_to": F.when(close, F.col("closed_at")).otherwise(F.col("valid_to")),
                        "is_current": F.when(close, F.lit("N")).otherwise(F.col("is_current"))}
            new = hit.select(*[replaced.get(c, F.col(c)).alias(c) for c in table.columns])
        else:
            new = hit.select(*table.columns, F.when(close, F.col("closed_at")).alias("closed_at"),
                             F.when(close, F.lit("N")).otherwise(F.lit("Y")).alias("is_current"))
        _, n = replace_table(spark, new, root, name)
        report = (hit.filter(F.col("_closure").isNotNull()).groupBy(F.col(key).alias("key_value"))
                  .agg(F.count_if(closable).alias("rows_closed"), F.max("closed_at").alias("closed_at"))
                  .select(F.lit(name).alias("table_name"), "key_value", "rows_closed", "closed_at"))
        reports.append(report)
        append_audit(spark, root, "deactivate_many", "deactivate", "rewrite", name, n, "OK")
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


DEACTIVATE_MANY_SQL = f"""
WITH d AS (SELECT f.corrects_doc_id AS key_value, h.received_at FROM entity_feed f
           LEFT JOIN {_HDR_SQL} h ON f.message_id = h.message_id AND f.country = h.country
            AND f.load_id = h.load_id AND COALESCE(f.sender, '') = h.snd
           WHERE f.op = 'D' AND f.corrects_doc_id IS NOT NULL
             AND f.load_id > (SELECT greatest(0, COALESCE(MAX(load_id), 0)) FROM entity_history)),
c AS (SELECT key_value, MIN(received_at) - INTERVAL 1 SECOND AS closed_at FROM d GROUP BY 1)
SELECT 'entity_history' AS table_name, c.key_value, COUNT(*) FILTER (WHERE h.valid_to IS NULL) AS rows_closed, c.closed_at
FROM c JOIN entity_history h ON h.doc_id = c.key_value GROUP BY ALL
UNION ALL
SELECT 'entity_detail', c.key_value, COUNT(*), c.closed_at
FROM c JOIN entity_detail x ON x.doc_id = c.key_value GROUP BY ALL
"""


def load_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """One audit row for the delta load above mark 480, appended to the run log last."""
    feed, hist = _t(spark, base_dir, "entity_feed"), _t(spark, base_dir, "entity_history")
    mark = hi.high_water_mark(hist, 480)
    taken = hi.rows_after_mark(feed, mark)
    audit = loads.audit_row(taken, hist, "r0001", mark)
    root = work_dir(spark, "load_audit")
    path = os.path.join(root, "run_log")
    audit.write.mode("append").parquet(path)
    return spark.read.parquet(path).filter(F.col("run_id") == "r0001")


LOAD_AUDIT_SQL = """
WITH m AS (SELECT greatest(480, COALESCE(MAX(load_id), 0)) AS mark FROM entity_history),
t AS (SELECT f.* FROM entity_feed f, m WHERE f.load_id > m.mark),
c AS (SELECT DISTINCT corrects_doc_id AS d FROM t WHERE op IN ('A', 'D') AND corrects_doc_id IS NOT NULL),
k AS (SELECT doc_id AS d FROM entity_history UNION SELECT doc_id FROM t)
SELECT 'r0001' AS run_id,
       (SELECT COUNT(DISTINCT doc_id) FROM t WHERE op = 'I') AS inserted,
       (SELECT COUNT(DISTINCT doc_id) FROM t WHERE op = 'A') AS amended,
       (SELECT COUNT(DISTINCT doc_id) FROM t WHERE op = 'D') AS deleted,
       (SELECT COUNT(*) FROM c WHERE d IN (SELECT d FROM k)) AS closed_targets,
       (SELECT mark FROM m)::BIGINT AS old_mark,
       COALESCE((SELECT MAX(load_id) FROM t), (SELECT mark FROM m))::BIGINT AS new_mark, 'OK' AS result
"""

