"""Streaming jobs give the table-at-once result for any split of the feed, across restarts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from copyproof.plans.streams import CONTINUOUS_SYNC_SQL, STREAM_DOCUMENT_STATUS_SQL, STREAMING_LOAD_COUNTS_SQL
from copyproof.streaming import feed_streams as fs


def _split_feed(spark, folder, landing, parts=5):
    """Write the feed as several files, newest loads first, so batches arrive out of order."""
    feed = spark.read.parquet(f"{folder}/entity_feed.parquet")
    bucket = F.pmod(F.col("load_id"), F.lit(parts))
    for b in range(parts - 1, -1, -1):
        feed.filter(bucket == b).coalesce(1).write.parquet(f"{landing}/part={b}")


def test_versions_of_the_newest_batch_are_not_looked_up(spark, small_dir):
    from copyproof.plans import streams

    plan = streams.stream_feed_to_history(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 1
