"""Groups of products that are bought together far more often than chance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trolley.operators.components import connected_components
from trolley.plans.mining import mine_with_basket_count
from trolley.plans.oracle import landed_pairs
from trolley.session import cut_lineage
from trolley.sources.tables import basket_lines

PAIR_SUPPORT = "0.002"
LEAST_LIFT = 3


def linked_items(tx: DataFrame, support=PAIR_SUPPORT, least_lift: int = LEAST_LIFT) -> DataFrame:
    """Pairs ``a`` < ``b`` in at least ``support`` of the baskets (two at least) and ``least_lift`` times as many as chance gives.

    If items were bought independently, a pair would be in ``support(a) * support(b) / N`` baskets.
    """
    mined, n = mine_with_basket_count(tx, support, min_count_floor=2, max_size=2)
    mined = cut_lineage(mined)
    exact = "decimal(19,0)"
    single = mined.where("k = 1").select(F.col("items")[0].alias("item"), F.col("support_count").cast(exact).alias("n"))
    pairs = mined.where("k = 2").select(F.col("items")[0].alias("a"), F.col("items")[1].alias("b"), F.col("support_count").cast(exact).alias("both"))
    pairs = pairs.join(single.toDF("a", "n_a"), "a").join(single.toDF("b", "n_b"), "b")
    return pairs.where(F.col("both") * F.lit(n or 0) >= F.col("n_a") * F.col("n_b") * F.lit(least_lift)).select("a", "b")


def item_groups(links: DataFrame) -> DataFrame:
    """Items connected by links of any number: ``item_id``, ``group_id`` (the smallest item) and ``group_size``."""
    found = connected_components(links)
    lowest = found.select(F.col("component").alias("node"), "component").distinct()
    members = cut_lineage(found.unionByName(lowest))
    sizes = members.groupBy("component").agg(F.count("*").alias("group_size"))
    return members.join(sizes, "component").select(F.col("node").alias("item_id"), F.col("component").alias("group_id"), "group_size")


def bought_together_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of products for shelf and range planning."""
    return item_groups(linked_items(basket_lines(spark, data_dir)))


BOUGHT_TOGETHER_GROUPS_SQL = f"""
WITH RECURSIVE
  bi AS (SELECT DISTINCT basket_id, item_id FROM ({landed_pairs()}) p),
  n AS (SELECT count(DISTINCT basket_id) AS n FROM bi),
  s AS (SELECT item_id, count(*) AS c FROM bi GROUP BY item_id),
  p AS (SELECT x.item_id AS a, y.item_id AS b, count(*) AS c FROM bi x JOIN bi y USING (basket_id)
        WHERE x.item_id < y.item_id GROUP BY ALL),
  links AS (SELECT a, b FROM p JOIN s sa ON sa.item_id = a JOIN s sb ON sb.item_id = b, n
            WHERE p.c >= greatest(2, ceil(n.n * CAST('{PAIR_SUPPORT}' AS DECIMAL(18,6))))
              AND CAST(p.c AS HUGEINT) * n.n >= {LEAST_LIFT} * CAST(sa.c AS HUGEINT) * sb.c),
  e AS (SELECT a, b FROM links UNION ALL SELECT b, a FROM links),
  reach(item, other) AS (SELECT a, a FROM e UNION SELECT reach.item, e.b FROM reach JOIN e ON e.a = reach.other),
  g AS (SELECT item, min(other) AS group_id FROM reach GROUP BY item)
SELECT item AS item_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM g
"""
