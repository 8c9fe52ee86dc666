"""Itemsets by the sales value they bring in, however often they are bought.

A larger set is in fewer baskets but counts more items in each, so its value can be above that of its subsets, and
dropping sets of low value would lose others.  What falls as sets grow is the value of everything that could still be
added.  In each basket, the items that complete a prefix are kept with their values.  For a set made of a prefix and
two of them, a < b, three sums over its baskets are taken in one aggregation:

- its own value, which decides whether it is in the result;
- that value and the items after b: no set that continues it can have more;
- the prefix, a and all items after a: no set that holds it and continues prefix + a can have more.

A set below the limit by the second sum is not continued; one below it by the third is dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trolley.functions.itemsets import min_count_value
from trolley.plans.mining import as_itemset_rows
from trolley.session import cut_lineage
from trolley.sources.tables import basket_lines, read_table

VALUE_SHARE = "0.005"
LEAST_BASKETS = 2


def item_values(lines: DataFrame, products: DataFrame) -> DataFrame:
    """``basket_id``, ``item_id`` and ``value``: the cents an item brought in within a basket, never below 0.

    Takes lines (``basket_id``, ``line_no``, ``item_id``, ``quantity``; equal ones are one line sent again) and
    ``products`` (``item_id``, ``unit_price``).  Prices are rounded to cents first; no price or quantity means no value.
    """
    sold = lines.select("basket_id", "line_no", "item_id", "quantity").distinct().groupBy("basket_id", "item_id").agg(F.sum("quantity").alias("sold"))
    cents = F.when(F.abs("unit_price") < F.lit(float("inf")), F.col("unit_price")).try_cast("decimal(18,2)") * 100
    prices = products.select("item_id", cents.cast("long").alias("cents"))
    value = F.greatest(F.col("sold") * F.col("cents"), F.lit(0))  # null if either is missing
    return sold.join(prices, "item_id", "left").select("basket_id", "item_id", F.coalesce(value, F.lit(0)).cast("long").alias("value"))


def total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x["value"])


def valuable_itemsets(values: DataFrame, share=VALUE_SHARE, least_baskets: int = LEAST_BASKETS) -> DataFrame:
    """Every set in ``least_baskets`` or more baskets whose value is at least ``share`` of all value, and above 0.

    ``values`` is as returned by ``item_values``.  Returns ``items`` (ascending), ``k``, ``support_count`` and ``value``.
    """
    values = cut_lineage(values)
    whole = values.agg(F.sum("value")).first()[0] or 0
    least = min_count_value(whole, share)  # above 0, and rounded up, as values are whole cents
    in_baskets = F.count("*").alias("support_count"), F.sum("value").alias("value")

    # single items: what a basket holds bounds all sets in it
    baskets = values.groupBy("basket_id").agg(F.sum("value").alias("held"))
    singles = values.join(baskets, "basket_id").groupBy("item_id").agg(*in_baskets, F.sum("held").alias("bound"))
    singles = cut_lineage(singles.where((F.col("support_count") >= least_baskets) & (F.col("bound") >= least)))
    found = [singles.select(F.array("item_id").alias("items"), "support_count", "value")]
    last = F.struct(F.col("item_id").alias("item"), "value", F.lit(True).alias("goes_on"))
    state = (
        values.join(singles.select("item_id"), "item_id", "left_semi")
        .groupBy("basket_id").agg(F.array_sort(F.collect_list(last)).alias("lasts")).where(F.size("lasts") > 1)
        .select("basket_id", F.array().cast(T.ArrayType(values.schema["item_id"].dataType)).alias("prefix"), F.lit(0).cast("long").alias("before"), "lasts")
    )
    state = cut_lineage(state)
    while not state.isEmpty():
        first = state.select("basket_id", "prefix", "before", "lasts", F.posexplode("lasts").alias("i", "a")).where("a.goes_on")
        rest = F.slice("lasts", F.col("i") + 2, F.size("lasts") - F.col("i") - 1)
        first = first.select("basket_id", F.concat("prefix", F.array("a.item")).alias("prefix"), (F.col("before") + F.col("a.value")).alias("before"), rest.alias("rest"))
        first = first.withColumn("ahead", total(F.col("rest")))
        pairs = first.select("basket_id", "prefix", "before", "ahead", "rest", F.posexplode("rest").alias("j", "b"))
        after = total(F.slice("rest", F.col("j") + 1, F.size("rest") - F.col("j")))  # b and the items after it
        pairs = pairs.select("basket_id", "prefix", "before", F.col("b.item").alias("item"), F.col("b.value").alias("own"), (F.col("before") + after).alias("onward"), (F.col("before") + F.col("ahead")).alias("bound"))
        sums = pairs.groupBy("prefix", "item").agg(F.count("*").alias("support_count"), F.sum(F.col("before") + F.col("own")).alias("value"), F.sum("onward").alias("onward"), F.sum("bound").alias("bound"))
        level = cut_lineage(sums.where((F.col("support_count") >= least_baskets) & (F.col("bound") >= least)))
        found.append(level.select(F.concat("prefix", F.array("item")).alias("items"), "support_count", "value"))
        kept = pairs.join(level.select("prefix", "item", (F.col("onward") >= least).alias("goes_on")), ["prefix", "item"])
        last = F.struct("item", F.col("own").alias("value"), "goes_on")
        state = kept.groupBy("basket_id", "prefix", "before").agg(F.array_sort(F.collect_list(last)).alias("lasts"))
        state = cut_lineage(state.where((F.size("lasts") > 1) & F.exists("lasts", lambda x: x["goes_on"])))
    out = found[0]
    for sets in found[1:]:
        out = out.unionByName(sets)
    return out.where(F.col("value") >= least).select("items", F.size("items").alias("k"), "support_count", "value")


def high_value_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Itemsets that bring in at least 0.5% of the sales value, for planning bundles and promotions."""
    lines = basket_lines(spark, data_dir, "line_no", "quantity")
    mined = valuable_itemsets(item_values(lines, read_table(spark, data_dir, "products", ["item_id", "unit_price"])))
    return as_itemset_rows(mined, ["value"]).select("itemset", "k", "support_count", F.col("value").alias("value_cents"))


# Sets grow while everything in their baskets is worth enough, which is a weaker bound than the one above.
HIGH_VALUE_ITEMSETS_SQL = f"""
WITH RECURSIVE
  li AS (SELECT DISTINCT basket_id, line_no, item_id, quantity FROM basket_items WHERE basket_id IS NOT NULL AND item_id IS NOT NULL),
  v AS (SELECT basket_id, li.item_id,
          greatest(0, coalesce(sum(quantity * CASE WHEN isfinite(unit_price) THEN CAST(round(unit_price * 100) AS BIGINT) END), 0)) AS value
        FROM li LEFT JOIN products USING (item_id) GROUP BY ALL),
  b AS (SELECT basket_id, sum(value) AS held FROM v GROUP BY basket_id),
  t AS (SELECT sum(value) AS whole FROM v),
  lv(basket_id, items, last_item, value, held) AS (
    SELECT basket_id, [item_id], item_id, value, held FROM v JOIN b USING (basket_id)
    UNION ALL
    SELECT x.basket_id, list_append(x.items, v.item_id), v.item_id, x.value + v.value, x.held
    FROM (SELECT *, count(*) OVER w AS c, sum(held) OVER w AS bound FROM lv WINDOW w AS (PARTITION BY items)) x
    JOIN v ON v.basket_id = x.basket_id AND v.item_id > x.last_item
    WHERE x.c >= {LEAST_BASKETS} AND x.bound >= {VALUE_SHARE} * (SELECT whole FROM t))
SELECT array_to_string(items, ',') AS itemset, CAST(len(items) AS INTEGER) AS k, count(*) AS support_count, CAST(sum(value) AS BIGINT) AS value_cents
FROM lv GROUP BY items
HAVING count(*) >= {LEAST_BASKETS} AND sum(value) > 0 AND sum(value) * 1000 >= 5 * (SELECT whole FROM t)
"""
