"""Physical-plan properties that keep the jobs scalable."""

from __future__ import annotations

import contextlib
import io

import pytest

from copyproof.plans import  history, reconcile


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_changed_rows_joins_no_rows(spark, small_dir):
    plan = plan_of(reconcile.changed_rows(spark, small_dir))
    assert "Join" not in plan and "partial_min" in plan


def test_ordered_history_work_is_cut_by_day(spark, small_dir):
    plan = plan_of(history.close_superseded(spark, small_dir))
    assert "bucket" in plan


def test_versions_are_shuffled_once_to_end_them(spark, small_dir):
    """Besides the rows themselves, only totals per bucket move: to add up, to order and to return."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = plan_of(history.close_superseded(spark, small_dir)).split("(1) ")[0]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("Exchange") == 4 and plan.count("Join") == 1
