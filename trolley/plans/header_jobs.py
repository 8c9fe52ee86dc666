"""Jobs over basket headers and the quality of landed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trolley.functions.itemsets import micros_of
from trolley.operators import headers as H
from trolley.operators import quality as Q
from trolley.plans.oracle import CURRENT_HEADER_SQL
from trolley.session import table_path, write_table
from trolley.sources.tables import read_table

LINE_COLUMNS = ["basket_id", "item_id", "line_no", "quantity", "scanned_at", "loaded_at"]


def _lines(spark: SparkSession, data_dir: str, cols: list[str] | None = None) -> DataFrame:
    return read_table(spark, data_dir, "basket_items", cols or LINE_COLUMNS)


def _headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "baskets", H.HEADER_COLUMNS)


# ------------------------------------------------------------------ merging header changes


def merge_header_changes(batch: DataFrame, name: str, first: bool = False) -> DataFrame:
    """Merge a batch of header change rows into the stored current-state table ``name``.

    The store keeps the set of distinct change rows seen (``<name>_changes``)
    and the current state derived from it (``name``).  A batch adds only rows
    not already stored, so applying a batch twice, or batches in any order,
    gives the same table.  ``first`` starts a new store from this batch.
    """
    spark = batch.sparkSession
    changes_path = table_path(spark, f"{name}_changes")
    rows = batch.select(*H.HEADER_COLUMNS).distinct()
    if first:
        rows.write.mode("overwrite").parquet(changes_path)
    else:
        stored = spark.read.parquet(changes_path)
        cond = [rows[c].eqNullSafe(stored[c]) for c in H.HEADER_COLUMNS]
        rows.join(stored, cond, "left_anti").write.mode("append").parquet(changes_path)
    return write_table(H.merged_headers(spark.read.parquet(changes_path)), name)


def merge_basket_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current header per basket, merged from the change rows in two batches (by half-year of writing)."""
    headers = _headers(spark, data_dir)
    split = micros_of(2026, 7, 1)
    early = headers.where(F.unix_micros("updated_at") < split)
    late = headers.where(F.unix_micros("updated_at") >= split)
    merge_header_changes(early, "basket_headers", first=True)
    return merge_header_changes(late, "basket_headers")


MERGE_BASKET_HEADERS_SQL = f"""
WITH cur AS ({CURRENT_HEADER_SQL}),
     v AS (SELECT basket_id, count(*) AS versions FROM (SELECT DISTINCT * FROM baskets) GROUP BY basket_id)
SELECT cur.basket_id, store_id, customer_id, lower(trim(channel, ' ' || chr(9) || chr(10) || chr(13))) AS channel,
       till_no, status, payment, opened_at, closed_at, updated_at, v.versions
FROM cur JOIN v USING (basket_id)
"""


def basket_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status validity intervals per basket, written as the ``basket_status_history`` table."""
    history = H.status_history(_headers(spark, data_dir))
    # The window already partitions the rows by basket; sorting within
    # partitions lays each basket's intervals out in order without a shuffle.
    return write_table(history.sortWithinPartitions("basket_id", "valid_from"), "basket_status_history")


BASKET_STATUS_HISTORY_SQL = """
WITH per_instant AS (
  SELECT basket_id, updated_at,
         arg_max(status, CASE status WHEN 'void' THEN 5 WHEN 'refunded' THEN 4 WHEN 'paid' THEN 3
                                     WHEN 'abandoned' THEN 2 WHEN 'open' THEN 1 ELSE 0 END) AS status
  FROM baskets GROUP BY basket_id, updated_at)
SELECT basket_id, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY basket_id ORDER BY updated_at) AS valid_to,
       status,
       lead(updated_at) OVER (PARTITION BY basket_id ORDER BY updated_at) IS NULL AS is_current
FROM per_instant
"""


# ------------------------------------------------------------------ line quality


def orphan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baskets with lines but no header row."""
    return Q.orphan_lines(_lines(spark, data_dir, ["basket_id", "item_id", "loaded_at"]), _headers(spark, data_dir))


ORPHAN_LINES_SQL = """
SELECT basket_id, count(*) AS lines, count(DISTINCT item_id) AS items,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM basket_items WHERE basket_id IS NOT NULL
  AND basket_id NOT IN (SELECT basket_id FROM baskets WHERE basket_id IS NOT NULL)
GROUP BY basket_id
"""


def unknown_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item codes scanned that the catalogue does not know."""
    return Q.unknown_items(
        _lines(spark, data_dir, ["basket_id", "item_id", "scanned_at"]), read_table(spark, data_dir, "products", ["item_id"])
    )


UNKNOWN_ITEMS_SQL = """
SELECT item_id, count(*) AS lines, count(DISTINCT basket_id) AS baskets,
       min(scanned_at) AS first_scanned_at, max(scanned_at) AS last_scanned_at
FROM basket_items WHERE item_id IS NOT NULL AND item_id NOT IN (SELECT item_id FROM products)
GROUP BY item_id
"""


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store and UTC scan date in 2026: lines, late lines, very late lines, largest delay."""
    current = H.current_headers(_headers(spark, data_dir))
    return Q.late_arrivals(_lines(spark, data_dir, ["basket_id", "scanned_at", "loaded_at"]), current)


LATE_ARRIVALS_SQL = f"""
WITH cur AS ({CURRENT_HEADER_SQL}),
     l AS (SELECT bi.*, epoch_us(loaded_at) - epoch_us(scanned_at) AS d, CAST(scanned_at AS DATE) AS scan_date
           FROM basket_items bi WHERE year(scanned_at) = 2026)
SELECT l.scan_date, cur.store_id, count(*) AS lines,
       count(*) FILTER (WHERE d > 7200000000) AS late_lines,
       count(*) FILTER (WHERE d > 259200000000) AS very_late_lines,
       CAST(floor(max(d) / 1000000) AS BIGINT) AS max_delay_seconds
FROM l LEFT JOIN cur ON cur.basket_id = l.basket_id
GROUP BY l.scan_date, cur.store_id
"""


def curate_basket_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct usable (basket, item) pairs, written as ``curated_basket_items``.

    Unusable rows go with their reason to ``basket_items_quarantine``.
    Both tables are rewritten from the input, so a rerun leaves them equal.
    """
    classified = Q.classify_lines(
        _lines(spark, data_dir), read_table(spark, data_dir, "products", ["item_id"]), _headers(spark, data_dir)
    )
    write_table(classified.where(F.col("reason").isNotNull()).select(*LINE_COLUMNS, "reason"), "basket_items_quarantine")
    return write_table(Q.curated_pairs(classified), "curated_basket_items")


CURATE_BASKET_ITEMS_SQL = """
SELECT basket_id, item_id, count(DISTINCT line_no) AS lines,
       min(scanned_at) AS first_scanned_at, max(loaded_at) AS last_loaded_at
FROM basket_items
WHERE basket_id IS NOT NULL AND item_id IS NOT NULL
  AND item_id IN (SELECT item_id FROM products)
  AND basket_id IN (SELECT basket_id FROM baskets)
GROUP BY basket_id, item_id
"""


def dedupe_basket_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each basket line once, as first loaded, written as ``deduped_basket_items``."""
    return write_table(Q.dedupe_lines(_lines(spark, data_dir)), "deduped_basket_items")


# ------------------------------------------------------------------ per-store support


def item_support_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Basket support of every item within each store, with the store's basket count."""
    pairs = (
        _lines(spark, data_dir, ["basket_id", "item_id"])
        .where(F.col("basket_id").isNotNull() & F.col("item_id").isNotNull())
        .distinct()
    )
    stores = H.current_headers(_headers(spark, data_dir)).select("basket_id", "store_id")
    scoped = pairs.join(stores, "basket_id")
    per_item = scoped.groupBy("store_id", "item_id").agg(F.count("*").alias("support_count"))
    per_store = scoped.groupBy("store_id").agg(F.count_distinct("basket_id").alias("store_baskets"))
    return per_item.join(per_store, "store_id")


ITEM_SUPPORT_PER_STORE_SQL = f"""
WITH cur AS ({CURRENT_HEADER_SQL}),
     p AS (SELECT DISTINCT bi.basket_id, bi.item_id, cur.store_id FROM basket_items bi JOIN cur USING (basket_id)
           WHERE bi.basket_id IS NOT NULL AND bi.item_id IS NOT NULL),
     s AS (SELECT store_id, count(DISTINCT basket_id) AS store_baskets FROM p GROUP BY store_id)
SELECT p.store_id, p.item_id, count(*) AS support_count, s.store_baskets
FROM p JOIN s USING (store_id) GROUP BY p.store_id, p.item_id, s.store_baskets
"""
