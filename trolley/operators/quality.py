"""Data-quality operators for landed basket lines.

Each operator aggregates the lines per key, or reduces the lookup side to a
small set, *before* joining, so joins see one row per key instead of every
line, and a key carried by a third of all lines (the carrier bag, or the
null basket id of broken tills) is combined map-side first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trolley.functions.itemsets import utc_date
from trolley.session import broadcast_if_small

HOUR_MICROS = 3_600_000_000


def orphan_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Baskets with lines but no header row, with line and item counts and load times."""
    per_basket = (
        lines.where(F.col("basket_id").isNotNull())
        .groupBy("basket_id")
        .agg(
            F.count("*").alias("lines"),
            F.count_distinct("item_id").alias("items"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )
    known = headers.select("basket_id").where(F.col("basket_id").isNotNull()).distinct()
    return per_basket.join(known, "basket_id", "left_anti")


def unknown_items(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Item codes the catalogue lacks, with line and basket counts and scan times."""
    per_item = (
        lines.where(F.col("item_id").isNotNull())
        .groupBy("item_id")
        .agg(
            F.count("*").alias("lines"),
            F.count_distinct("basket_id").alias("baskets"),
            F.min("scanned_at").alias("first_scanned_at"),
            F.max("scanned_at").alias("last_scanned_at"),
        )
    )
    catalogue, _ = broadcast_if_small(products.select("item_id").where(F.col("item_id").isNotNull()))
    return per_item.join(catalogue, "item_id", "left_anti")


def late_arrivals(lines: DataFrame, current: DataFrame, year: int = 2026) -> DataFrame:
    """Per UTC scan date and store: lines, late (> 2 h) and very late (> 72 h) lines, largest delay.

    Lines are first reduced to one row per (basket, scan date); only those
    rows meet the basket headers.  Lines without a basket id form their own
    rows, which never enter the join (their store is null).
    """
    delay = F.unix_micros("loaded_at") - F.unix_micros("scanned_at")
    day = utc_date(F.col("scanned_at"))
    per_basket_day = (
        lines.where(F.year(day) == year)
        .groupBy("basket_id", day.alias("scan_date"))
        .agg(
            F.count("*").alias("lines"),
            F.count(F.when(delay > 2 * HOUR_MICROS, 1)).alias("late_lines"),
            F.count(F.when(delay > 72 * HOUR_MICROS, 1)).alias("very_late_lines"),
            F.max(delay).alias("max_delay"),
        )
    )
    stores = current.select("basket_id", "store_id")
    with_store = (
        per_basket_day.where(F.col("basket_id").isNotNull())
        .join(stores, "basket_id", "left")
        .unionByName(per_basket_day.where(F.col("basket_id").isNull()).withColumn("store_id", F.lit(None).cast("long")))
    )
    return with_store.groupBy("scan_date", "store_id").agg(
        F.sum("lines").cast("long").alias("lines"),
        F.sum("late_lines").cast("long").alias("late_lines"),
        F.sum("very_late_lines").cast("long").alias("very_late_lines"),
        F.floor(F.max("max_delay") / F.lit(1_000_000)).cast("long").alias("max_delay_seconds"),
    )


def classify_lines(lines: DataFrame, products: DataFrame, headers: DataFrame) -> DataFrame:
    """Add ``reason``: the first of null_basket, null_item, unknown_item, no_header; null if usable.

    Baskets without a header are found from distinct basket ids (an anti-join
    of two id sets), and that set, which is small when headers are mostly
    present, is broadcast back to the lines after a size check; the lines
    themselves are never shuffled by basket id.
    """
    catalogue, _ = broadcast_if_small(
        products.select("item_id").where(F.col("item_id").isNotNull()).distinct().withColumn("_known_item", F.lit(True))
    )
    ids = lines.select("basket_id").where(F.col("basket_id").isNotNull()).distinct()
    known = headers.select("basket_id").where(F.col("basket_id").isNotNull()).distinct()
    headerless, _ = broadcast_if_small(ids.join(known, "basket_id", "left_anti").withColumn("_no_header", F.lit(True)))
    joined = lines.join(headerless, "basket_id", "left").join(catalogue, "item_id", "left")
    reason = (
        F.when(F.col("basket_id").isNull(), F.lit("null_basket"))
        .when(F.col("item_id").isNull(), F.lit("null_item"))
        .when(F.col("_known_item").isNull(), F.lit("unknown_item"))
        .when(F.col("_no_header").isNotNull(), F.lit("no_header"))
    )
    return joined.withColumn("reason", reason).drop("_known_item", "_no_header")


def curated_pairs(classified: DataFrame) -> DataFrame:
    """Distinct usable (basket, item) pairs with line count, first scan and last load."""
    return (
        classified.where(F.col("reason").isNull())
        .groupBy("basket_id", "item_id")
        .agg(
            F.count_distinct("line_no").alias("lines"),
            F.min("scanned_at").alias("first_scanned_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )


def dedupe_lines(lines: DataFrame) -> DataFrame:
    """One row per (basket, line_no): the copy loaded first, and how many copies there were."""
    first = F.min(F.struct("loaded_at", "item_id", "quantity", "scanned_at")).alias("_first")
    return (
        lines.where(F.col("basket_id").isNotNull())
        .groupBy("basket_id", "line_no")
        .agg(first, F.count("*").alias("copies"))
        .select(
            "basket_id",
            "line_no",
            F.col("_first.item_id").alias("item_id"),
            F.col("_first.quantity").alias("quantity"),
            F.col("_first.scanned_at").alias("scanned_at"),
            F.col("_first.loaded_at").alias("loaded_at"),
            "copies",
        )
    )
