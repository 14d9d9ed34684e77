"""Places of rows in the order of their group, however large the group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def numbered(rows: DataFrame, group: str, order: list[str], path: str) -> DataFrame:
    """Rows with ``at``, their place in their group from 0, and ``total``, the size of the group.

    The rows are dealt out by ranges, so that a large group is many parts, and written to
    ``path``; then they are numbered within each part, and the parts before it are added.
    Rows equal in ``order`` are placed in any order.  ``group`` must not be null.
    """
    rows.repartitionByRange(group, *order).withColumn("part", F.spark_partition_id()).write.parquet(path)
    rows = rows.sparkSession.read.parquet(path)
    own = Window.partitionBy(group)
    before = F.sum("n").over(own.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = rows.groupBy(group, "part").agg(F.count(F.lit(1)).alias("n")).select(
        group, "part", F.coalesce(before, F.lit(0)).alias("before"), F.sum("n").over(own).alias("total"))
    place = F.row_number().over(Window.partitionBy(group, "part").orderBy(*order))
    return (rows.withColumn("place", place).join(parts, [group, "part"])
            .withColumn("at", F.col("before") + F.col("place") - 1).drop("part", "place", "before"))
