"""History maintenance: chains against a plain walk, idempotent loads, batch and stream agree."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from copyproof.operators import history as hi
from copyproof.operators import loads
from copyproof.plans import history
from tests.compare import rows_of


def walk_reference(parents: dict, docs: set):
    """Follow parents one step at a time, remembering what was visited."""
    out = {}
    for d in docs:
        seen, cur, hops = {d}, d, 0
        while True:
            p = parents.get(cur)
            if p is None:
                out[d] = (cur, hops, "root" if hops == 0 else "resolved")
                break
            if p not in docs:
                out[d] = (cur, hops, "orphan")
                break
            if p in seen:
                out[d] = (None, None, "cycle")
                break
            seen.add(p)
            cur, hops = p, hops + 1
    return out


def test_chain_roots_match_walk(spark, mid_dir):
    hist = spark.read.parquet(f"{mid_dir}/entity_history.parquet")
    feed_t = spark.read.parquet(f"{mid_dir}/entity_feed.parquet")
    parents = {r["doc_id"]: r["parent"] for r in hi.chain_parents(hist, feed_t).collect()}
    want = walk_reference(parents, set(parents))
    got = {r["doc_id"]: (r["root_doc_id"], r["hops"], r["status"])
           for r in history.correction_chain_roots(spark, mid_dir).collect()}
    assert got == want
    assert {s for _, _, s in want.values()} >= {"root", "resolved"}


def test_chain_cycles_and_long_chains(spark):
    # Made-up documents: a chain of 40, a two-document loop, a loop's tail and an unknown parent.
    rows = [("d0", None)] + [(f"d{i}", f"d{i - 1}") for i in range(1, 40)]
    rows += [("a", "b"), ("b", "a"), ("t", "a"), ("o1", "missing"), ("o2", "o1")]
    parents = spark.createDataFrame(rows, "doc_id string, parent string")
    got = {r["doc_id"]: (r["end_doc"], r["hops"], r["status"]) for r in hi.resolve_chains(parents).collect()}
    want = walk_reference(dict(rows), {d for d, _ in rows})
    assert got == want
    assert got["d39"] == ("d0", 39, "resolved") and got["t"][2] == "cycle" and got["o2"] == ("o1", 1, "orphan")


def test_close_superseded_is_idempotent(spark, small_dir):
    h = spark.read.parquet(f"{small_dir}/entity_history.parquet")
    once = hi.close_superseded(h, ["entity_id", "country"])
    twice = hi.close_superseded(once, ["entity_id", "country"])
    assert rows_of(once) == rows_of(twice)


def test_superseded_same_start_and_subsecond(spark):
    # Made-up versions: two share a start, one starts under a second later.
    t0 = dt.datetime(2024, 1, 1, 10, 0, 0)
    rows = [("e", "NL", "d1", t0, None, "Y"), ("e", "NL", "d2", t0, None, "Y"),
            ("e", "NL", "d3", t0 + dt.timedelta(milliseconds=300), None, "Y"),
            ("f", "NL", "d9", t0, dt.datetime(2024, 2, 1), "N")]
    df = spark.createDataFrame(rows, "entity_id string, country string, doc_id string, valid_from timestamp_ntz, "
                                     "valid_to timestamp_ntz, is_current string")
    out = {r["doc_id"]: (r["valid_to"], r["is_current"]) for r in hi.close_superseded(df, ["entity_id", "country"]).collect()}
    assert out["d1"] == (t0 - dt.timedelta(seconds=1), "N")
    assert out["d2"] == (t0 + dt.timedelta(milliseconds=300) - dt.timedelta(seconds=1), "N")
    assert out["d3"] == (None, "Y") and out["d9"] == (dt.datetime(2024, 2, 1), "N")


LOAD_TABLES = ("entity_feed", "entity_detail", "msg_header", "approvals", "entity_history")


def test_load_gives_what_its_steps_give_and_twice_changes_nothing(spark, small_dir, tmp_path):
    t = {n: spark.read.parquet(f"{small_dir}/{n}.parquet") for n in LOAD_TABLES}
    mark = hi.high_water_mark(t["entity_history"], 0)
    taken = loads.gated_rows(t["entity_feed"], t["approvals"], mark, loads.DEFAULT_BLOCK_LIST)
    closing = hi.closers(taken, t["msg_header"])
    versions = t["entity_history"].select(*hi.HISTORY_COLUMNS).unionByName(
        hi.open_versions(taken, t["msg_header"], t["entity_history"]))
    want = rows_of(hi.close_corrected(versions, closing).select(*hi.HISTORY_COLUMNS))

    root, tables = str(tmp_path / "loads"), [t[n] for n in ("entity_feed", "entity_detail", "msg_header", "approvals", "entity_history")]

    def load(run, **options):
        return loads.apply_load(spark, *tables, root, run, **options)

    with pytest.raises(hi.HistoryCheckError):
        load("r1")
    assert loads.loaded(spark, root, "history") is None
    assert load("r1", require_clean_history=False) and not load("r1", require_clean_history=False)
    assert rows_of(loads.loaded(spark, root, "history")) == want
    details = rows_of(loads.loaded(spark, root, "detail"))
    assert len(details) > 0
    assert load("r2", require_clean_history=False)
    assert rows_of(loads.loaded(spark, root, "history")) == want and rows_of(loads.loaded(spark, root, "detail")) == details
    audit = spark.read.parquet(f"{root}/runs").where("run_id = 'r2'").first()
    assert audit["inserted"] == 0 and audit["old_mark"] == audit["new_mark"]


def test_details_start_and_end_with_their_document(spark):
    # Made-up rows: a document with tied and repeated details, one that is corrected, and a detail without a document.
    start, key = dt.datetime(2024, 1, 1), "entity_id string, doc_id string, body_id int, load_id long"
    parents = spark.createDataFrame([("e", "d1", 1, 5, start), ("e", "d2", 1, 5, start)], f"{key}, valid_from timestamp_ntz")
    rows = [("e", "d1", 1, 5, 3, "x", "I"), ("e", "d1", 1, 5, 1, "y", "A"), ("e", "d1", 1, 5, 1, "z", "I"), ("e", "d1", 1, 5, 1, "z", "I"),
            ("e", "d2", 1, 5, 9, "x", "I"), ("e", "d2", 1, 5, 8, "gone", "D"), ("e", "d3", 1, 5, 1, "x", "I"), ("e", "d2", 1, 4, 1, "x", "I")]
    detail = spark.createDataFrame(rows, f"{key}, position int, id_value string, op string")
    closing = spark.createDataFrame([("d2", "e", "NL", 6, dt.datetime(2024, 2, 1))],
                                    "corrects_doc_id string, entity_id string, country string, load_id long, received_at timestamp_ntz")
    out = loads.open_details(detail, parents, closing)
    end = dt.datetime(2024, 1, 31, 23, 59, 59)
    assert sorted((r["doc_id"], r["id_value"], r["new_position"], r["valid_from"], r["valid_to"], r["is_current"]) for r in out.collect()) == [
        ("d1", "x", 3, start, None, "Y"), ("d1", "y", 1, start, None, "Y"), ("d1", "z", 1, start, None, "Y"), ("d2", "x", 1, start, end, "N")]
    assert sorted((r["doc_id"], r["load_id"]) for r in loads.details_without_parent(detail, parents).collect()) == [("d2", 4), ("d3", 5)]
    later = closing.withColumn("corrects_doc_id", F.lit("d1"))
    again = {r["id_value"]: r["valid_to"] for r in loads.close_details(out.where("doc_id = 'd1'"), later).collect()}
    assert again == {"x": end, "y": end, "z": end} and rows_of(loads.close_details(out, closing).select(out.columns)) == rows_of(out)


def test_a_document_that_names_itself_is_not_corrected(spark):
    day = dt.datetime(2024, 1, 1)
    rows = [("a", "a", day, None, "Y"), ("b", None, day, None, "Y"), ("c", "b", day, None, "Y")]
    h = spark.createDataFrame(rows, "doc_id string, corrects_doc_id string, valid_from timestamp_ntz, valid_to timestamp_ntz, is_current string")
    assert rows_of(hi.history_problems(h)) == [("b", "open_but_corrected", 1)]


D1 = Decimal(1)


def test_open_versions_need_a_header(spark):
    # Made-up feed and header rows: the second message has no header and opens nothing.
    feed_rows = spark.createDataFrame(
        [("m1", "", "NL", 5, D1, "e", "d1", None, "R1", "I", 1, "n", dt.datetime(2024, 1, 1)),
         ("m1", None, "NL", 5, D1, "e", "d1", None, "R1", "I", 1, "n", dt.datetime(2024, 1, 1)),
         ("m2", "s", "NL", 5, D1, "e", "d2", None, "R1", "I", 1, "n", dt.datetime(2024, 1, 1))],
        "message_id string, sender string, country string, load_id long, body_id decimal(19,0), "
        "entity_id string, doc_id string, corrects_doc_id string, doc_type string, op string, seq int, "
        "entity_name string, staged_at timestamp_ntz")
    header = spark.createDataFrame([("m1", None, "NL", 5, dt.datetime(2024, 1, 2)),
                                    ("m1", "", "NL", 5, dt.datetime(2024, 1, 1, 12))],
                                   "message_id string, sender string, country string, load_id long, "
                                   "received_at timestamp_ntz")
    empty = spark.createDataFrame([], "doc_id string")
    out = hi.open_versions(feed_rows, header, empty).collect()
    assert [(r["doc_id"], r["valid_from"]) for r in out] == [("d1", dt.datetime(2024, 1, 1, 12))]


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_rows_after_mark_pushes_filter(spark, small_dir):
    f = spark.read.parquet(f"{small_dir}/entity_feed.parquet")
    plan = plan_text(hi.rows_after_mark(f, 480))
    assert "PushedFilters" in plan and "GreaterThan(load_id,480)" in plan


def test_history_with_problems_is_refused(spark, small_dir):
    h = spark.read.parquet(f"{small_dir}/entity_history.parquet")
    problems = hi.history_problems(h)
    assert problems.count() > 0
    with pytest.raises(hi.HistoryCheckError):
        hi.require_valid_history(problems)
    assert hi.require_valid_history(problems, override=True) == problems.count()


def test_rolled_back_loads_reopen_what_only_they_closed(spark):
    day = dt.datetime(2024, 1, 1)
    rows = [("a", None, 1, day, "N"), ("b", None, 1, day, "N"), ("c", "b", 2, None, "Y"), ("c", "b", 2, None, "Y"),
            ("d", "a", 3, None, "Y"), ("e", "b", 3, None, "Y"), ("f", None, 1, day, "N")]
    h = spark.createDataFrame(
        rows, "doc_id string, corrects_doc_id string, load_id long, valid_to timestamp_ntz, is_current string")
    back = hi.roll_back(h, 2)
    assert rows_of(back) == rows_of(spark.createDataFrame(
        [("a", None, 1, None, "Y", True), ("b", None, 1, day, "N", False), ("c", "b", 2, None, "Y", False),
         ("c", "b", 2, None, "Y", False), ("f", None, 1, day, "N", False)], back.schema))
    again = hi.roll_back(back.drop("reopened"), 2)
    assert rows_of(again.drop("reopened")) == rows_of(back.drop("reopened"))
    assert rows_of(hi.roll_back(h, 3).drop("reopened")) == rows_of(h)


def test_details_are_moved_to_their_parents_once(spark):
    key = "entity_id string, doc_id string, body_id int, load_id long"
    detail, parents = spark.createDataFrame([], f"{key}, position int, op string"), spark.createDataFrame([], key)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = loads.details_without_parent(detail, parents)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("Exchange hashpartitioning") == 2


def test_closing_reads_the_history_once(spark):
    versions = spark.createDataFrame([("d", "e", "NL", 1, None, "Y")], "doc_id string, entity_id string, country string, load_id long, "
                                     "valid_to timestamp_ntz, is_current string")
    day = dt.datetime(2024, 1, 2)
    closing = spark.createDataFrame([("d", "e", "NL", n, day - dt.timedelta(n)) for n in (0, 1, 1, 2)],
                                    "corrects_doc_id string, entity_id string, country string, load_id long, received_at timestamp_ntz")
    out = hi.close_corrected(versions, closing)
    assert out.first()["valid_to"] == dt.datetime(2023, 12, 30, 23, 59, 59)
    assert out._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 2
