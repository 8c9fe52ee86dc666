"""Summaries and uses of the mined itemsets: condensed results, rules, reports."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trolley.functions.itemsets import clean_name, drop_each, itemset_text, min_count_value
from trolley.operators import baskets as B
from trolley.plans.basket_jobs import FREQUENT_ITEMSETS_SQL
from trolley.plans.mining import mine_itemsets, mine_with_basket_count
from trolley.plans.oracle import landed_pairs, mining_sql
from trolley.session import broadcast_if_small, cut_lineage
from trolley.sources.tables import basket_lines, read_table

SUPPORT = Decimal("0.01")
SWEEP_SUPPORTS = ["0.2", "0.1", "0.05", "0.02", "0.01", "0.005"]
TOP_K = 100
MIN_CONFIDENCE = 0.2


def _mined(spark: SparkSession, data_dir: str, support=SUPPORT) -> DataFrame:
    return cut_lineage(mine_itemsets(basket_lines(spark, data_dir), support))


def _rows(df: DataFrame) -> DataFrame:
    return df.select(itemset_text(F.col("items")).alias("itemset"), F.col("k").cast("int").alias("k"), "support_count")


# ------------------------------------------------------------------ condensed results


def maximal_sets(mined: DataFrame) -> DataFrame:
    """Frequent sets with no frequent proper superset.

    Only supersets one item larger need checking: any frequent superset
    contains a frequent superset one item larger.
    """
    covered = mined.select(F.explode(drop_each(F.col("items"))).alias("items")).distinct()
    return mined.join(covered, "items", "left_anti")


def closed_sets(mined: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Frequent sets with no proper superset of equal support, within each group.

    As support can only fall as a set grows, a superset of equal support
    implies one a single item larger, which is frequent too.
    """
    g = list(group_cols)
    covered = mined.select(*g, F.explode(drop_each(F.col("items"))).alias("items"), "support_count").distinct()
    return mined.join(covered, [*g, "items", "support_count"], "left_anti")


def maximal_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent itemsets (1%) that no larger frequent itemset contains."""
    return _rows(maximal_sets(_mined(spark, data_dir)))


def closed_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent itemsets (1%) with no larger itemset of equal support."""
    return _rows(closed_sets(_mined(spark, data_dir)))


_F = f"SELECT *, CAST(string_split(itemset, ',') AS BIGINT[]) AS items FROM ({FREQUENT_ITEMSETS_SQL})"

MAXIMAL_ITEMSETS_SQL = f"""
WITH f AS ({_F})
SELECT itemset, k, support_count FROM f x
WHERE NOT EXISTS (SELECT 1 FROM f y WHERE y.k = x.k + 1 AND list_has_all(y.items, x.items))
"""

CLOSED_ITEMSETS_SQL = f"""
WITH f AS ({_F})
SELECT itemset, k, support_count FROM f x
WHERE NOT EXISTS (SELECT 1 FROM f y WHERE y.k > x.k AND y.support_count = x.support_count AND list_has_all(y.items, x.items))
"""


# ------------------------------------------------------------------ top itemsets without a threshold


def top_itemsets(tx: DataFrame, n: int = TOP_K) -> DataFrame:
    """The ``n`` sets of two or more items with the highest support (ties by itemset text).

    A set ranks behind each of its prefixes: they are held by as many baskets at least, and their text sorts first.
    So only sets among the best ``n`` so far need to be extended, one item at a time, until none of the newest ranks.
    """
    spark, order = tx.sparkSession, [F.desc("support_count"), F.asc("itemset")]
    best = spark.createDataFrame([], "itemset string, k int, support_count bigint, items array<bigint>")
    # For each set that a basket holds, the basket's items after the set's last one.
    held = B.dealt_for_subsets(B.build_baskets(tx), 2).select("items", F.posexplode("items").alias("_at", "_item"))
    held = held.select(F.array("_item").alias("prefix"), F.slice("items", F.col("_at") + 2, F.size("items")).alias("rest"))
    k = 2
    while True:
        counted = held.select("prefix", F.explode("rest").alias("last")).groupBy("prefix", "last").agg(F.count("*").alias("support_count"))
        level = counted.select(F.concat("prefix", F.array("last")).alias("items"), F.lit(k).alias("k"), "support_count")
        level = level.select(itemset_text(F.col("items")).alias("itemset"), "k", "support_count", "items")
        best = cut_lineage(best.unionByName(level).orderBy(*order).limit(n))
        newest = best.where(F.col("k") == k)
        if newest.isEmpty():
            break
        # At most n rows, so they can be broadcast.
        newest = newest.groupBy(F.slice("items", 1, k - 1).alias("prefix")).agg(F.collect_list(F.element_at("items", -1)).alias("lasts"))
        held = held.join(F.broadcast(newest), "prefix").select("prefix", "rest", F.explode(F.array_intersect("rest", "lasts")).alias("last"))
        rest = F.slice("rest", (F.array_position("rest", F.col("last")) + 1).cast("int"), F.size("rest"))
        held = cut_lineage(held.select(F.concat("prefix", F.array("last")).alias("prefix"), rest.alias("rest")).where(F.size("rest") > 0))
        k += 1
    # At most n rows remain, so one ordered window over them is bounded.
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "itemset", "k", "support_count")


def top_k_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 itemsets of two or more items held by the most baskets."""
    return top_itemsets(basket_lines(spark, data_dir))


def _top_sql() -> str:
    pairs = landed_pairs()
    bound = f"""
SELECT 0 AS grp, CASE WHEN count(*) >= 100 THEN min(c) ELSE 1 END AS m FROM (
  SELECT count(*) AS c FROM (SELECT DISTINCT basket_id, item_id FROM ({pairs}) p) a
  JOIN (SELECT DISTINCT basket_id, item_id FROM ({pairs}) p) b ON a.basket_id = b.basket_id AND a.item_id < b.item_id
  GROUP BY a.item_id, b.item_id ORDER BY c DESC LIMIT 100)"""
    mined = mining_sql(pairs, bound)
    return f"""
SELECT CAST(row_number() OVER (ORDER BY support_count DESC, itemset) AS INTEGER) AS rank, itemset, k, support_count
FROM ({mined}) WHERE k >= 2 ORDER BY support_count DESC, itemset LIMIT 100
"""


TOP_K_ITEMSETS_SQL = _top_sql()


# ------------------------------------------------------------------ names and rules


def name_itemsets(mined: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``names``: item names in itemset order joined by ' + ' (the id when unnamed)."""
    names, _ = broadcast_if_small(products.select("item_id", clean_name(F.col("item_name")).alias("name")))
    exploded = mined.select("items", F.posexplode("items").alias("pos", "item_id"))
    named = exploded.join(names, "item_id", "left").select(
        "items", "pos", F.coalesce("name", F.col("item_id").cast("string")).alias("name")
    )
    joined = named.groupBy("items").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("pos", "name"))), lambda x: x["name"]), " + ").alias("names")
    )
    return mined.join(joined, "items")


def named_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent itemsets (1%) with readable product names."""
    products = read_table(spark, data_dir, "products", ["item_id", "item_name"])
    named = name_itemsets(_mined(spark, data_dir), products)
    return named.select(itemset_text(F.col("items")).alias("itemset"), F.col("k").cast("int").alias("k"), "support_count", "names")


NAMED_ITEMSETS_SQL = f"""
WITH f AS ({_F}),
     e AS (SELECT itemset, k, support_count, unnest(items) AS item_id, generate_subscripts(items, 1) AS pos FROM f)
SELECT e.itemset, e.k, e.support_count,
       string_agg(coalesce(regexp_replace(trim(regexp_replace(p.item_name, '\\s+', ' ', 'g')), '^ | $', '', 'g'),
                           CAST(e.item_id AS VARCHAR)), ' + ' ORDER BY e.pos) AS names
FROM e LEFT JOIN products p ON p.item_id = e.item_id
GROUP BY e.itemset, e.k, e.support_count
"""


def association_rules(mined: DataFrame, basket_count: int, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Rules A -> c from frequent sets X (c in X, A = X - c) with confidence and lift.

    ``mined`` holds ``items`` and ``support_count`` of every frequent set; as
    the frequent sets are closed under subsets, A and {c} are among them.
    """
    support, _ = broadcast_if_small(mined.select(F.col("items").alias("antecedent_items"), F.col("support_count").alias("_supp_a")))
    singles = mined.where(F.size("items") == 1).select(
        F.element_at("items", 1).alias("consequent"), F.col("support_count").alias("_supp_c")
    )
    singles, _ = broadcast_if_small(singles)
    rules = mined.where(F.size("items") >= 2).select(
        "support_count", F.explode(F.transform("items", lambda c: F.struct(c.alias("c"), F.array_remove("items", c).alias("a")))).alias("r")
    ).select(F.col("r.a").alias("antecedent_items"), F.col("r.c").alias("consequent"), "support_count")
    conf = F.col("support_count") / F.col("_supp_a")
    return (
        rules.join(support, "antecedent_items")
        .join(singles, "consequent")
        .select(
            "antecedent_items",
            "consequent",
            "support_count",
            conf.alias("confidence"),
            (conf * F.lit(float(basket_count)) / F.col("_supp_c")).alias("lift"),
        )
        .where(F.col("confidence") >= F.lit(min_confidence))
    )


def association_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules 'antecedent implies one more item' from the frequent itemsets (1%), confidence >= 0.2."""
    mined, n = mine_with_basket_count(basket_lines(spark, data_dir), SUPPORT)
    rules = association_rules(cut_lineage(mined), n)
    return rules.select(
        itemset_text(F.col("antecedent_items")).alias("antecedent"), "consequent", "support_count", "confidence", "lift"
    )


ASSOCIATION_RULES_SQL = f"""
WITH f AS ({_F}),
     n AS (SELECT count(DISTINCT basket_id) AS n FROM basket_items WHERE basket_id IS NOT NULL AND item_id IS NOT NULL),
     r AS (SELECT x.items, x.support_count, unnest(x.items) AS c FROM f x WHERE x.k >= 2),
     ra AS (SELECT list_filter(items, lambda e: e <> c) AS a, c, support_count FROM r)
SELECT array_to_string(ra.a, ',') AS antecedent, ra.c AS consequent, ra.support_count,
       ra.support_count / fa.support_count AS confidence,
       ra.support_count / fa.support_count * (SELECT n FROM n) / fc.support_count AS lift
FROM ra JOIN f fa ON fa.items = ra.a JOIN f fc ON fc.items = [ra.c]
WHERE ra.support_count / fa.support_count >= 0.2
"""


# ------------------------------------------------------------------ threshold sweep and basket sizes


def support_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many frequent itemsets of each size exist at supports from 20% down to 0.5%.

    Mines once at the lowest support; each higher support's result is the
    subset with support above its own minimum count.
    """
    lowest = min(Decimal(s) for s in SWEEP_SUPPORTS)
    mined, n = mine_with_basket_count(basket_lines(spark, data_dir), lowest)
    if not n:
        return mined.sparkSession.createDataFrame([], "min_support decimal(10,4), min_count bigint, k int, itemsets bigint")
    grid = F.array(
        *[F.struct(F.lit(Decimal(s)).cast("decimal(10,4)").alias("min_support"), F.lit(min_count_value(n, s)).cast("long").alias("min_count")) for s in SWEEP_SUPPORTS]
    )
    return (
        mined.select("k", "support_count", F.explode(grid).alias("g"))
        .where(F.col("support_count") >= F.col("g.min_count"))
        .groupBy(F.col("g.min_support").alias("min_support"), F.col("g.min_count").alias("min_count"), F.col("k").cast("int").alias("k"))
        .agg(F.count("*").alias("itemsets"))
    )


def _sweep_sql() -> str:
    pairs = landed_pairs()
    th = (
        f"SELECT 0 AS grp, greatest(1, CAST(ceil(count(DISTINCT basket_id) * CAST('0.005' AS DECIMAL(18,6))) AS BIGINT)) AS m FROM ({pairs}) q"
    )
    mined = mining_sql(pairs, th)
    values = ", ".join(f"(CAST('{s}' AS DECIMAL(10,4)))" for s in SWEEP_SUPPORTS)
    return f"""
WITH mined AS ({mined}),
     n AS (SELECT count(DISTINCT basket_id) AS n FROM ({pairs}) q),
     s AS (SELECT col0 AS min_support FROM (VALUES {values})),
     g AS (SELECT min_support, greatest(1, CAST(ceil((SELECT n FROM n) * min_support) AS BIGINT)) AS min_count FROM s)
SELECT g.min_support, g.min_count, mined.k, count(*) AS itemsets
FROM g JOIN mined ON mined.support_count >= g.min_count GROUP BY g.min_support, g.min_count, mined.k
"""


SUPPORT_THRESHOLD_SWEEP_SQL = _sweep_sql()


def basket_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many baskets hold each number of distinct items, with their raw line counts."""
    return B.basket_size_distribution(basket_lines(spark, data_dir))


BASKET_SIZE_DISTRIBUTION_SQL = """
SELECT CAST(basket_size AS INTEGER) AS basket_size, count(*) AS baskets, CAST(sum(lines) AS BIGINT) AS lines FROM (
  SELECT basket_id, count(DISTINCT item_id) AS basket_size, count(*) AS lines FROM basket_items
  WHERE basket_id IS NOT NULL AND item_id IS NOT NULL GROUP BY basket_id) GROUP BY basket_size
"""
