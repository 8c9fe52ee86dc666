"""Gapless ranks over a whole table, without one task that holds it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trolley.session import cut_lineage


def ranked(rows: DataFrame, *order: str | Column, name: str = "rank") -> DataFrame:
    """Add ``name``: the position of each row, from 0, when all rows are sorted by ``order``.

    The rows are range-partitioned and sorted, so each task numbers one slice; the starts of the slices, one
    row for each partition, are then added.  Rows that tie in ``order`` get positions in any order.
    """
    slice_of, within = F.shiftright("_at", 33), F.col("_at").bitwiseAND((1 << 33) - 1)
    at = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id())
    at = cut_lineage(at).withColumn("_slice", slice_of)
    starts = at.groupBy("_slice").agg(F.count("*").alias("_rows"))
    earlier = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.select("_slice", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    # one row for each partition of the sort
    return at.join(F.broadcast(starts), "_slice").withColumn(name, F.col("_start") + within).drop("_slice", "_start", "_at")
