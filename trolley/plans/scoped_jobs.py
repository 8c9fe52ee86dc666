"""Mining within scopes and at other item levels.

Every job here reduces to one call of the grouped miner: transactions get a
grouping column (store, month, channel, region, half-year...) taken from the
basket's current header, and thresholds are computed per group.  Groups are
mined together, in the same jobs, and never influence each other.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trolley.functions.itemsets import itemset_text, micros_of, normalized_label, utc_month
from trolley.operators import headers as H
from trolley.plans.mining import as_itemset_rows, count_itemsets, mine_itemsets
from trolley.plans.oracle import CURRENT_HEADER_SQL, mining_sql
from trolley.plans.summary_jobs import closed_sets
from trolley.session import broadcast_if_small, cut_lineage
from trolley.sources.tables import basket_lines, read_table

H1_END = micros_of(2026, 7, 1)


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (basket, item) pairs; duplicates are dropped before any join."""
    return basket_lines(spark, data_dir).distinct()


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.current_headers(read_table(spark, data_dir, "baskets", H.HEADER_COLUMNS))


def _with_header(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    """Pairs of baskets that have a header, with the header's ``cols``."""
    return _pairs(spark, data_dir).join(_current(spark, data_dir).select("basket_id", *cols), "basket_id")


def _grouped(tx: DataFrame, group: str, support: str, floor: int) -> DataFrame:
    mined = mine_itemsets(tx, Decimal(support), group_cols=[group], min_count_floor=floor)
    return as_itemset_rows(mined, [group])


def frequent_itemsets_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Itemsets in at least 2% (and two) of a store's baskets, per store."""
    return _grouped(_with_header(spark, data_dir, "store_id"), "store_id", "0.02", 2)


def closed_itemsets_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """A store's frequent itemsets (2%, at least two baskets) without those that a larger one of equal support implies."""
    tx = _with_header(spark, data_dir, "store_id")
    mined = mine_itemsets(tx, Decimal("0.02"), group_cols=["store_id"], min_count_floor=2)
    return as_itemset_rows(closed_sets(mined, ["store_id"]), ["store_id"])


def frequent_itemsets_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Itemsets in at least 2% (and two) of a month's baskets, per UTC month of opening."""
    tx = _with_header(spark, data_dir, "opened_at").select("basket_id", "item_id", utc_month(F.col("opened_at")).alias("month"))
    return _grouped(tx, "month", "0.02", 2)


def frequent_itemsets_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Itemsets in at least 2% (and two) of a channel's baskets, per normalised channel."""
    tx = (
        _with_header(spark, data_dir, "channel")
        .select("basket_id", "item_id", normalized_label(F.col("channel")).alias("channel"))
        .where(F.col("channel").isNotNull())
    )
    return _grouped(tx, "channel", "0.02", 2)


def frequent_itemsets_paid_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Itemsets in at least 1% of the baskets whose current status is paid."""
    tx = _with_header(spark, data_dir, "status").where(F.col("status") == "paid").select("basket_id", "item_id")
    return as_itemset_rows(mine_itemsets(tx, Decimal("0.01")))


def customer_level_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Itemsets in the yearly purchase histories of at least 10% of customers.

    A customer's history (the union of their baskets' items) plays the part
    of a basket; the miner's ``collect_set`` builds it map-side.
    """
    tx = (
        _with_header(spark, data_dir, "customer_id")
        .where(F.col("customer_id").isNotNull())
        .select(F.col("customer_id").alias("basket_id"), "item_id")
    )
    return as_itemset_rows(mine_itemsets(tx, Decimal("0.1")))


def itemsets_common_to_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Itemsets frequent (2%, at least two baskets) in every sales region, with min and max support."""
    stores = read_table(spark, data_dir, "stores", ["store_id", "region_name"])
    stores, _ = broadcast_if_small(stores)
    tx = _with_header(spark, data_dir, "store_id").join(stores, "store_id").select("basket_id", "item_id", "region_name")
    mined = mine_itemsets(tx, Decimal("0.02"), group_cols=["region_name"], min_count_floor=2)
    regions = tx.select("region_name").distinct().count()
    return (
        as_itemset_rows(mined, ["region_name"])
        .groupBy("itemset", "k")
        .agg(
            F.count("*").alias("_regions"),
            F.min("support_count").alias("min_support_count"),
            F.max("support_count").alias("max_support_count"),
        )
        .where(F.col("_regions") == regions)
        .drop("_regions")
    )


def emerging_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Itemsets frequent (1%) among baskets opened from July that were not frequent before."""
    half = F.when(F.unix_micros("opened_at") < H1_END, F.lit(1)).otherwise(F.lit(2))
    tx = _with_header(spark, data_dir, "opened_at").select("basket_id", "item_id", half.alias("half"))
    mined = mine_itemsets(tx, Decimal("0.01"), group_cols=["half"])
    h1 = mined.where(F.col("half") == 1).select("items")
    h2 = mined.where(F.col("half") == 2).select("items", F.col("support_count").alias("support_h2"))
    new = h2.join(h1, "items", "left_anti")
    counted = count_itemsets(tx.where(F.col("half") == 1).drop("half"), new.select("items"))
    return new.join(counted.withColumnRenamed("support_count", "support_h1"), "items").select(
        itemset_text(F.col("items")).alias("itemset"),
        F.size("items").alias("k"),
        "support_h1",
        "support_h2",
    )


def itemset_support_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly support of each itemset frequent (1%) over the 2026 baskets, twelve rows per itemset."""
    tx = (
        _with_header(spark, data_dir, "opened_at")
        .where(F.year(utc_month(F.col("opened_at"))) == 2026)
        .select("basket_id", "item_id", utc_month(F.col("opened_at")).alias("month"))
    )
    yearly = mine_itemsets(tx.drop("month"), Decimal("0.01")).select("items")
    months = F.array(*[F.make_date(F.lit(2026), F.lit(m), F.lit(1)) for m in range(1, 13)])
    targets = yearly.select("items", F.explode(months).alias("month"))
    counted = count_itemsets(tx, targets, ["month"])
    month_baskets = tx.groupBy("month").agg(F.count_distinct("basket_id").alias("month_baskets"))
    return counted.join(month_baskets, "month", "left").select(
        itemset_text(F.col("items")).alias("itemset"),
        "month",
        "support_count",
        F.coalesce("month_baskets", F.lit(0)).cast("long").alias("month_baskets"),
    )


def _labelled(spark: SparkSession, data_dir: str, column: str) -> tuple[DataFrame, DataFrame]:
    """Baskets with their items mapped to a normalised product label, and the full basket scope."""
    pairs = _pairs(spark, data_dir)
    labels = read_table(spark, data_dir, "products", ["item_id", column]).select(
        "item_id", normalized_label(F.col(column)).alias("label")
    ).where(F.col("label").isNotNull())
    labels, _ = broadcast_if_small(labels)
    tx = pairs.join(labels, "item_id").select("basket_id", F.col("label").alias("item_id")).distinct()
    return tx, pairs.select("basket_id")


def _label_itemsets(spark: SparkSession, data_dir: str, column: str, support: str) -> DataFrame:
    tx, scope = _labelled(spark, data_dir, column)
    return as_itemset_rows(mine_itemsets(tx, Decimal(support), scope=scope), sep="|")


def frequent_itemsets_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of product categories in at least 5% of baskets; names joined by '|'."""
    return _label_itemsets(spark, data_dir, "category", "0.05")


def frequent_itemsets_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of departments in at least 20% of baskets; names joined by '|'."""
    return _label_itemsets(spark, data_dir, "department", "0.2")


def final_successors(products: DataFrame) -> DataFrame:
    """``item_id`` -> ``successor``: the end of its relabel chain (``replaced_by`` links).

    Pointer doubling over the catalogue: after r rounds every pointer has
    moved 2^r links or stopped at a chain end (an item with no successor, or
    a successor missing from the catalogue).  Once 2^r exceeds the number of
    links, an item whose pointer is not at a chain end is on or leads into a
    cycle and keeps its own id.  The number of rounds is logarithmic in the
    catalogue size, each a join of the pointer table with itself.
    """
    links = products.where(F.col("replaced_by").isNotNull()).select("item_id", F.col("replaced_by").alias("ptr"))
    n_links = links.count()
    has_link = links.select(F.col("item_id").alias("ptr")).withColumn("_linked", F.lit(True))
    ptr = links
    rounds = 0
    while (1 << rounds) <= n_links:
        step = ptr.select(F.col("item_id").alias("ptr"), F.col("ptr").alias("_next"))
        # Each round reads the previous one twice; writing it keeps the plan flat.
        ptr = cut_lineage(ptr.join(step, "ptr", "left").select("item_id", F.coalesce("_next", "ptr").alias("ptr")))
        rounds += 1
    return (
        ptr.join(has_link, "ptr", "left")
        .select("item_id", F.when(F.col("_linked").isNull(), F.col("ptr")).otherwise(F.col("item_id")).alias("successor"))
    )


def remapped_item_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Itemsets (1%) after mapping every relabelled article to its final successor."""
    succ = final_successors(read_table(spark, data_dir, "products", ["item_id", "replaced_by"]))
    succ, _ = broadcast_if_small(succ)
    tx = (
        basket_lines(spark, data_dir)
        .join(succ, "item_id", "left")
        .select("basket_id", F.coalesce("successor", "item_id").alias("item_id"))
    )
    return as_itemset_rows(mine_itemsets(tx, Decimal("0.01")))


# ------------------------------------------------------------------ DuckDB statements

_CURRENT_PAIRS = f"""
WITH cur AS ({CURRENT_HEADER_SQL})
SELECT DISTINCT bi.basket_id, bi.item_id, cur.* EXCLUDE (basket_id)
FROM basket_items bi JOIN cur ON cur.basket_id = bi.basket_id
WHERE bi.basket_id IS NOT NULL AND bi.item_id IS NOT NULL
"""


def _grouped_sql(grp: str, support: str, floor: int, group_out: str, where: str = "TRUE", render: str = "array_to_string(items, ',')") -> str:
    pairs = f"SELECT {grp} AS grp, basket_id, item_id FROM ({_CURRENT_PAIRS}) c WHERE {where}"
    thresholds = (
        f"SELECT grp, greatest({floor}, CAST(ceil(count(DISTINCT basket_id) * CAST('{support}' AS DECIMAL(18,6))) AS BIGINT)) AS m "
        f"FROM ({pairs}) q GROUP BY grp"
    )
    return mining_sql(pairs, thresholds, render, group_out)


FREQUENT_ITEMSETS_PER_STORE_SQL = _grouped_sql("store_id", "0.02", 2, "grp AS store_id")
CLOSED_ITEMSETS_PER_STORE_SQL = f"""
WITH f AS (SELECT *, CAST(string_split(itemset, ',') AS BIGINT[]) AS items FROM ({FREQUENT_ITEMSETS_PER_STORE_SQL}))
SELECT store_id, itemset, k, support_count FROM f x
WHERE NOT EXISTS (SELECT 1 FROM f y WHERE y.store_id = x.store_id AND y.support_count = x.support_count AND y.k = x.k + 1
                  AND list_has_all(y.items, x.items))
"""
FREQUENT_ITEMSETS_PER_MONTH_SQL = _grouped_sql(
    "CAST(date_trunc('month', opened_at) AS DATE)", "0.02", 2, "grp AS month"
)
FREQUENT_ITEMSETS_BY_CHANNEL_SQL = _grouped_sql(
    "lower(trim(channel, ' ' || chr(9) || chr(10) || chr(13)))", "0.02", 2, "grp AS channel", "channel IS NOT NULL"
)
FREQUENT_ITEMSETS_PAID_BASKETS_SQL = _grouped_sql("0", "0.01", 1, "", "status = 'paid'")

_CUSTOMER_PAIRS = f"SELECT 0 AS grp, customer_id AS basket_id, item_id FROM ({_CURRENT_PAIRS}) c WHERE customer_id IS NOT NULL"
CUSTOMER_LEVEL_ITEMSETS_SQL = mining_sql(
    _CUSTOMER_PAIRS,
    f"SELECT 0 AS grp, greatest(1, CAST(ceil(count(DISTINCT basket_id) * CAST('0.1' AS DECIMAL(18,6))) AS BIGINT)) AS m FROM ({_CUSTOMER_PAIRS}) q",
)

_REGION_PAIRS = f"""
SELECT s.region_name AS grp, c.basket_id, c.item_id FROM ({_CURRENT_PAIRS}) c JOIN stores s ON s.store_id = c.store_id
"""
_REGION_MINED = mining_sql(
    _REGION_PAIRS,
    f"SELECT grp, greatest(2, CAST(ceil(count(DISTINCT basket_id) * CAST('0.02' AS DECIMAL(18,6))) AS BIGINT)) AS m FROM ({_REGION_PAIRS}) q GROUP BY grp",
    group_out="grp AS region_name",
)
ITEMSETS_COMMON_TO_REGIONS_SQL = f"""
SELECT itemset, k, min(support_count) AS min_support_count, max(support_count) AS max_support_count
FROM ({_REGION_MINED}) r GROUP BY itemset, k
HAVING count(*) = (SELECT count(DISTINCT grp) FROM ({_REGION_PAIRS}) q)
"""

_HALF = "CASE WHEN opened_at < TIMESTAMPTZ '2026-07-01 00:00:00+00' THEN 1 ELSE 2 END"
_HALF_PAIRS = f"SELECT {_HALF} AS grp, basket_id, item_id FROM ({_CURRENT_PAIRS}) c"
_HALF_MINED = mining_sql(
    _HALF_PAIRS,
    f"SELECT grp, greatest(1, CAST(ceil(count(DISTINCT basket_id) * CAST('0.01' AS DECIMAL(18,6))) AS BIGINT)) AS m FROM ({_HALF_PAIRS}) q GROUP BY grp",
    group_out="grp AS half",
)
EMERGING_ITEMSETS_SQL = f"""
WITH mined AS ({_HALF_MINED}),
     new AS (SELECT itemset, k, support_count AS support_h2 FROM mined WHERE half = 2
             AND itemset NOT IN (SELECT itemset FROM mined WHERE half = 1)),
     b1 AS (SELECT basket_id, list(item_id) AS items FROM ({_HALF_PAIRS}) q WHERE grp = 1 GROUP BY basket_id)
SELECT new.itemset, new.k,
       (SELECT count(*) FROM b1 WHERE list_has_all(b1.items, CAST(string_split(new.itemset, ',') AS BIGINT[]))) AS support_h1,
       new.support_h2
FROM new
"""

_YEAR_PAIRS = f"SELECT 0 AS grp, basket_id, item_id, CAST(date_trunc('month', opened_at) AS DATE) AS month FROM ({_CURRENT_PAIRS}) c WHERE year(opened_at) = 2026"
_YEAR_MINED = mining_sql(
    _YEAR_PAIRS,
    f"SELECT 0 AS grp, greatest(1, CAST(ceil(count(DISTINCT basket_id) * CAST('0.01' AS DECIMAL(18,6))) AS BIGINT)) AS m FROM ({_YEAR_PAIRS}) q",
)
ITEMSET_SUPPORT_TREND_SQL = f"""
WITH y AS ({_YEAR_MINED}),
     months AS (SELECT CAST(range AS DATE) AS month FROM range(DATE '2026-01-01', DATE '2027-01-01', INTERVAL 1 MONTH)),
     b AS (SELECT basket_id, month, list(item_id) AS items FROM ({_YEAR_PAIRS}) q GROUP BY basket_id, month),
     mb AS (SELECT month, count(*) AS month_baskets FROM b GROUP BY month)
SELECT y.itemset, months.month,
       (SELECT count(*) FROM b WHERE b.month = months.month
          AND list_has_all(b.items, CAST(string_split(y.itemset, ',') AS BIGINT[]))) AS support_count,
       coalesce(mb.month_baskets, 0) AS month_baskets
FROM y CROSS JOIN months LEFT JOIN mb ON mb.month = months.month
"""


def _label_sql(column: str, support: str) -> str:
    pairs = f"""
SELECT 0 AS grp, bi.basket_id, lower(trim(p.{column}, ' ' || chr(9) || chr(10) || chr(13))) AS item_id
FROM basket_items bi JOIN products p ON p.item_id = bi.item_id
WHERE bi.basket_id IS NOT NULL AND bi.item_id IS NOT NULL AND p.{column} IS NOT NULL"""
    th = (
        f"SELECT 0 AS grp, greatest(1, CAST(ceil(count(DISTINCT basket_id) * CAST('{support}' AS DECIMAL(18,6))) AS BIGINT)) AS m "
        "FROM basket_items WHERE basket_id IS NOT NULL AND item_id IS NOT NULL"
    )
    return mining_sql(pairs, th, "array_to_string(items, '|')")


FREQUENT_ITEMSETS_BY_CATEGORY_SQL = _label_sql("category", "0.05")
FREQUENT_ITEMSETS_BY_DEPARTMENT_SQL = _label_sql("department", "0.2")

_SUCCESSOR_SQL = """
WITH RECURSIVE walk(start, cur, path, done) AS (
  SELECT item_id, item_id, [item_id], replaced_by IS NULL FROM products
  UNION ALL
  SELECT w.start, p2.nxt, list_append(w.path, p2.nxt),
         p2.nxt NOT IN (SELECT item_id FROM products WHERE replaced_by IS NOT NULL) OR list_contains(w.path, p2.nxt)
  FROM walk w JOIN (SELECT item_id, replaced_by AS nxt FROM products WHERE replaced_by IS NOT NULL) p2 ON p2.item_id = w.cur
  WHERE NOT w.done),
ends AS (SELECT start, cur, path FROM walk WHERE done)
SELECT start AS item_id,
       CASE WHEN list_contains(path[1:len(path) - 1], cur) THEN start ELSE cur END AS successor
FROM ends
"""

_REMAPPED_PAIRS = f"""
SELECT 0 AS grp, bi.basket_id, coalesce(s.successor, bi.item_id) AS item_id
FROM basket_items bi LEFT JOIN ({_SUCCESSOR_SQL}) s ON s.item_id = bi.item_id
WHERE bi.basket_id IS NOT NULL AND bi.item_id IS NOT NULL
"""
REMAPPED_ITEM_ITEMSETS_SQL = mining_sql(
    _REMAPPED_PAIRS,
    f"SELECT 0 AS grp, greatest(1, CAST(ceil(count(DISTINCT basket_id) * CAST('0.01' AS DECIMAL(18,6))) AS BIGINT)) AS m FROM ({_REMAPPED_PAIRS}) q",
)
