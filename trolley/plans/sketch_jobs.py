"""Item support for any range of days, from a stored table of sketches.

The lines are read once, to store a theta sketch of the baskets for each day and item.  Sketches can be merged, so the
support of an item over any days is the union of its sketches, and that of a pair is the intersection of two such
unions.  A basket scanned over midnight or sent twice counts once.  A question reads only the sketches of its days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trolley.plans.approx_jobs import ITEM_SUPPORT_BITS
from trolley.session import write_table
from trolley.sources.tables import basket_lines


def daily_sketches(lines: DataFrame) -> DataFrame:
    """``day``, ``item_id`` and ``baskets``, a sketch of the baskets that had the item scanned that day.

    Takes ``basket_id``, ``item_id`` and ``scanned_at``; lines without one of them are left out.  Rows are sorted by day,
    so that files and row groups of other days are skipped when a range is read.
    """
    lines = lines.where("basket_id is not null and item_id is not null and scanned_at is not null")
    made = lines.groupBy(F.to_date("scanned_at").alias("day"), "item_id").agg(F.theta_sketch_agg("basket_id", ITEM_SUPPORT_BITS).alias("baskets"))
    return made.repartitionByRange("day", "item_id").sortWithinPartitions("day", "item_id")


def merged() -> Column:
    return F.theta_union_agg("baskets", ITEM_SUPPORT_BITS)


def support_between(sketches: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Estimated baskets with each item from day ``first`` to ``last``, both included: ``item_id``, ``support_estimate``."""
    days = sketches.where(F.col("day").between(first, last))
    return days.groupBy("item_id").agg(F.theta_sketch_estimate(merged()).cast("double").alias("support_estimate"))


def pair_support_between(sketches: DataFrame, pairs: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Estimated baskets with both items of each of the ``pairs`` (``a``, ``b``) in these days; 0 if one was not sold.

    The error is about 1% of the baskets with either item, so it is large for a pair that is rare among them.
    """
    days = sketches.where(F.col("day").between(first, last))
    items = days.groupBy("item_id").agg(merged().alias("baskets"))
    one, other = (items.select(F.col("item_id").alias(x), F.col("baskets").alias(f"of_{x}")) for x in "ab")
    both = F.theta_sketch_estimate(F.theta_intersection("of_a", "of_b"))
    found = pairs.select("a", "b").join(one, "a", "left").join(other, "b", "left")
    return found.select("a", "b", F.coalesce(both, F.lit(0)).cast("double").alias("support_estimate"))


def item_support_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated baskets with each item in each month, for seasonal ranges; stores the daily sketches it is made from."""
    sketches = write_table(daily_sketches(basket_lines(spark, data_dir, "scanned_at")), "item_day_sketches")
    months = sketches.groupBy(F.trunc("day", "month").alias("month"), "item_id")
    return months.agg(F.theta_sketch_estimate(merged()).cast("double").alias("support_estimate"))


# Equal to the estimates as long as no item is in more than 16,384 baskets of a month.
ITEM_SUPPORT_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', scanned_at) AS DATE) AS month, item_id, CAST(count(DISTINCT basket_id) AS DOUBLE) AS support_estimate
FROM basket_items WHERE basket_id IS NOT NULL AND item_id IS NOT NULL AND scanned_at IS NOT NULL
GROUP BY ALL
"""
