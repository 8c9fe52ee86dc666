"""Itemsets that one item level or one minimum support would miss.

Both jobs use the miner as it is.  Sets across product levels add the category and department of each item to the
baskets, and keep an item apart from its own labels.  Sets of seldom bought goods give each item a minimum of its own.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trolley.functions.itemsets import min_count_col, min_count_value, normalized_label, parse_support
from trolley.plans.mining import as_itemset_rows, mine_itemsets
from trolley.plans.oracle import mining_sql
from trolley.session import broadcast_if_small, cut_lineage
from trolley.sources.tables import basket_lines, read_table

MIXED_SUPPORT = Decimal("0.03")

# Items in more than this share of baskets, such as carrier bags, go with everything.
EVERYWHERE = Decimal("0.1")
# The minimum of an item: this share of its own baskets, but no less than a share of all baskets and a fixed number.
OWN_SHARE = Decimal("0.3")
LEAST_SHARE = Decimal("0.001")
LEAST_BASKETS = 5


def mixed_itemsets(tx: DataFrame, products: DataFrame, min_support=MIXED_SUPPORT) -> DataFrame:
    """Frequent sets of items (``i:``), categories (``c:``) and departments (``d:``): ``items``, ``k``, ``support_count``.

    Takes ``tx`` (``basket_id``, ``item_id``, not null) and ``products`` (``item_id``, ``category``, ``department``).
    Labels are compared trimmed and in lower case.  No set holds an item with its own category or department, or a
    category with a department that some product has with it: those always or mostly go together.  An item that
    ``products`` lacks, or a missing label, adds no label.
    """
    item = F.concat(F.lit("i:"), F.col("item_id").cast("string"))
    category = F.concat(F.lit("c:"), normalized_label(F.col("category")))
    department = F.concat(F.lit("d:"), normalized_label(F.col("department")))
    labels = cut_lineage(products.select("item_id", item.alias("i"), category.alias("c"), department.alias("d")).distinct())
    # "c:" sorts before "d:", and both before "i:"
    apart = labels.select(F.inline(F.array(*[F.struct(F.col(a).alias("a"), F.col(b).alias("b")) for a, b in ("ci", "di", "cd")])))

    # Elements on too few lines can't be frequent. The others are few, however many baskets there are, and mined by number.
    least = min_count_value(tx.select("basket_id").distinct().count(), parse_support(min_support))
    lines = tx.groupBy("item_id").agg(F.count("*").alias("lines")).join(labels.select("item_id", "c", "d"), "item_id", "left")
    elements = cut_lineage(lines.select("item_id", "lines", F.explode(F.array_compact(F.array(item, "c", "d"))).alias("element")))
    common = elements.groupBy("element").agg(F.sum("lines").alias("lines")).where(F.col("lines") >= least)
    names = cut_lineage(common.agg(F.array_sort(F.collect_list("element")).alias("names")))
    numbers = names.select(F.posexplode("names").alias("number", "element"))
    a, b = numbers.toDF("a_number", "a"), numbers.toDF("b_number", "b")
    apart = apart.join(F.broadcast(a), "a").join(F.broadcast(b), "b").select(F.col("a_number").alias("a"), F.col("b_number").alias("b"))

    known, _ = broadcast_if_small(cut_lineage(elements.join(F.broadcast(numbers), "element").groupBy("item_id").agg(F.collect_set("number").alias("numbers"))))
    mixed = tx.join(known, "item_id").select("basket_id", F.explode("numbers").alias("item_id"))
    found = mine_itemsets(mixed, min_count=least, apart=apart)
    return found.crossJoin(F.broadcast(names)).withColumn("items", F.transform("items", lambda number: F.get("names", number))).drop("names")


def rare_itemsets(tx: DataFrame) -> DataFrame:
    """Sets of two or more items in as many baskets as their least bought item asks for.

    Takes ``basket_id`` and ``item_id``, not null; returns ``items`` (ascending), ``k``, ``support_count`` and
    ``min_count``.  With a minimum for each item, a set can be frequent while a part of it isn't.  The miner still finds
    all, as items are in the order of their own support here: a set and the two it is made of start with the same item,
    which has the lowest minimum of each.
    """
    pairs = cut_lineage(tx.select("basket_id", "item_id").distinct())
    baskets = pairs.select("basket_id").distinct().count()
    least = min_count_value(baskets, LEAST_SHARE, LEAST_BASKETS)
    support = pairs.groupBy("item_id").agg(F.count("*").alias("support"))
    # at most the mean basket size / LEAST_SHARE items are left, however many baskets there are
    goods, _ = broadcast_if_small(cut_lineage(support.where((F.col("support") >= least) & (F.col("support") <= F.lit(EVERYWHERE) * baskets))))
    ranked = pairs.join(goods, "item_id").select("basket_id", F.struct("support", "item_id").alias("item_id"))
    minimum = min_count_col(F.element_at("items", 1)["support"], OWN_SHARE, least)
    found = mine_itemsets(ranked, min_count=minimum).where("k > 1")
    return found.select(F.array_sort(F.col("items.item_id")).alias("items"), "k", "support_count", minimum.alias("min_count"))


def mixed_level_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets that mix articles, categories and departments in at least 3% of baskets, such as one article with any cheese."""
    products = read_table(spark, data_dir, "products", ["item_id", "category", "department"])
    return as_itemset_rows(mixed_itemsets(basket_lines(spark, data_dir), products), sep="|")


def rare_item_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of seldom bought goods, each judged by the minimum support of its least bought item."""
    return as_itemset_rows(rare_itemsets(basket_lines(spark, data_dir)), ["min_count"]).select("itemset", "k", "support_count", "min_count")


# ------------------------------------------------------------------ DuckDB statements

_LABELS = """
SELECT item_id, 'i:' || item_id AS i, 'c:' || lower(trim(category, ' ' || chr(9) || chr(10) || chr(13))) AS c,
       'd:' || lower(trim(department, ' ' || chr(9) || chr(10) || chr(13))) AS d FROM products"""
_ELEMENTS = f"""
SELECT 0 AS grp, basket_id, 'i:' || item_id AS item_id FROM basket_items WHERE basket_id IS NOT NULL AND item_id IS NOT NULL
UNION SELECT 0, basket_id, unnest([c, d]) FROM basket_items JOIN ({_LABELS}) l USING (item_id) WHERE basket_id IS NOT NULL"""
_MIXED_MINIMUM = f"SELECT 0 AS grp, greatest(1, CAST(ceil(count(DISTINCT basket_id) * {MIXED_SUPPORT}) AS BIGINT)) AS m FROM ({_ELEMENTS}) q"
# Every mixed set is mined here, and those with related elements are dropped at the end.
MIXED_LEVEL_ITEMSETS_SQL = f"""
WITH found AS ({mining_sql(f"SELECT * FROM ({_ELEMENTS}) e WHERE item_id IS NOT NULL", _MIXED_MINIMUM, "array_to_string(items, '|')")}),
  apart AS (SELECT DISTINCT unnest([[i, c], [i, d], [c, d]]) AS pair FROM ({_LABELS}) l)
SELECT * FROM found WHERE NOT EXISTS (
  SELECT 1 FROM apart WHERE pair[1] IS NOT NULL AND pair[2] IS NOT NULL AND list_has_all(string_split(itemset, '|'), pair))
"""

# Sets grow while they reach the lowest minimum of all items, which is a weaker bound than the one above.
RARE_ITEM_ITEMSETS_SQL = f"""
WITH RECURSIVE
  bi AS (SELECT DISTINCT basket_id, item_id FROM basket_items WHERE basket_id IS NOT NULL AND item_id IS NOT NULL),
  n AS (SELECT count(DISTINCT basket_id) AS n FROM bi),
  mins AS (SELECT item_id, greatest({LEAST_BASKETS}, CAST(ceil({LEAST_SHARE} * any_value(n)) AS BIGINT), CAST(ceil({OWN_SHARE} * count(*)) AS BIGINT)) AS m
           FROM bi, n GROUP BY item_id HAVING count(*) <= {EVERYWHERE} * any_value(n)),
  b AS (SELECT basket_id, item_id, m FROM bi JOIN mins USING (item_id)),
  lv(basket_id, items, last_item, m) AS (
    SELECT basket_id, [item_id], item_id, m FROM b
    UNION ALL
    SELECT x.basket_id, list_append(x.items, b.item_id), b.item_id, least(x.m, b.m)
    FROM (SELECT *, count(*) OVER (PARTITION BY items) AS c FROM lv) x JOIN b ON b.basket_id = x.basket_id AND b.item_id > x.last_item
    WHERE x.c >= (SELECT min(m) FROM mins))
SELECT array_to_string(items, ',') AS itemset, CAST(len(items) AS INTEGER) AS k, count(*) AS support_count, m AS min_count
FROM lv WHERE len(items) > 1 GROUP BY items, m HAVING count(*) >= m
"""
