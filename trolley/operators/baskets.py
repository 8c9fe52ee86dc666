"""Basket assembly and item counting.

Input everywhere is a DataFrame of transactions with columns ``basket_id``
and ``item_id`` (both non-null), plus optional grouping columns that split the
data into independent mining scopes (a store, a month, a request...).

A basket is the *set* of distinct items sharing a basket id: repeated rows,
rescans and re-sent lines count once.  ``collect_set`` is combined map-side
(``partial_collect_set``), so a basket's duplicate lines are dropped before
the shuffle and the per-basket state is bounded by the number of distinct
items, not by the number of lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trolley.functions.itemsets import binomial, itemset_text, min_count_col
from trolley.session import cut_lineage

# Subsets that one task lists, and may have to count.
SUBSETS_AT_ONCE = 1_000_000


def build_baskets(tx: DataFrame, group_cols: Sequence[str] = (), item_col: str = "item_id") -> DataFrame:
    """One row per basket: ``items`` (distinct, ascending) and ``basket_size``."""
    g = list(group_cols)
    return (
        tx.groupBy(*g, "basket_id")
        .agg(F.array_sort(F.collect_set(item_col)).alias("items"))
        .select(*g, "basket_id", "items", F.size("items").alias("basket_size"))
    )


def item_support(tx: DataFrame, group_cols: Sequence[str] = (), item_col: str = "item_id") -> DataFrame:
    """Number of distinct baskets holding each item."""
    g = list(group_cols)
    return (
        tx.select(*g, "basket_id", item_col)
        .distinct()
        .groupBy(*g, item_col)
        .agg(F.count("*").alias("support_count"))
    )


def basket_count(tx: DataFrame) -> DataFrame:
    """One row: ``basket_count``, the number of distinct baskets (0 when empty)."""
    return tx.agg(F.count_distinct("basket_id").alias("basket_count"))


def distinct_item_count(tx: DataFrame, item_col: str = "item_id") -> DataFrame:
    """One row: ``item_count``, the number of distinct items (0 when empty)."""
    return tx.agg(F.count_distinct(item_col).alias("item_count"))


def min_support_counts(tx: DataFrame, supports: Sequence, floor: int = 1) -> DataFrame:
    """One row per support: the support, ``basket_count`` N and the exact minimum count.

    The supports become a literal array exploded next to the one-row basket
    count, so no join is needed.
    """
    from trolley.functions.itemsets import parse_support

    values = [parse_support(s) for s in supports]
    lits = F.array(*[F.lit(v).cast("decimal(10,6)") for v in values])
    return (
        basket_count(tx)
        .select(F.explode(lits).alias("min_support"), "basket_count")
        .select(
            "min_support",
            "basket_count",
            min_count_col(F.col("basket_count"), F.col("min_support"), floor).alias("min_count"),
        )
    )


def frequent_items(support: DataFrame, min_count) -> DataFrame:
    """Keep items whose support reaches the minimum count (inclusive)."""
    m = min_count if not isinstance(min_count, int) else F.lit(min_count)
    return support.where(F.col("support_count") >= m)


def singleton_itemsets(frequent: DataFrame, item_col: str = "item_id") -> DataFrame:
    """Turn frequent items into one-item sets: ``itemset``, ``k`` = 1, ``support_count``."""
    return frequent.select(
        itemset_text(F.array(item_col)).alias("itemset"),
        F.lit(1).alias("k"),
        F.col("support_count").cast("long").alias("support_count"),
    )


def eligible_baskets(baskets: DataFrame, k) -> DataFrame:
    """Baskets with at least ``k`` distinct items; ``k`` may be a number or a column."""
    kk = F.lit(k) if isinstance(k, int) else k
    return baskets.where(F.col("basket_size") >= kk)


def basket_subsets(baskets: DataFrame, k: int, group_cols: Sequence[str] = ()) -> DataFrame:
    """Every ``k``-item subset of every basket: one row per basket and subset.

    Each of k chained generators adds one item that comes after those taken,
    so this needs no shuffle, and the C(n, k) rows of a basket of n items
    stream out without ever being held together.
    """
    keys = [*group_cols, "basket_id"]
    rest = F.slice("_rest", F.col("_i") + 2, F.size("_rest") - F.col("_i") - 1)
    rows = eligible_baskets(baskets, k).select(*keys, F.slice("items", 1, 0).alias("_taken"), F.col("items").alias("_rest"))
    for _ in range(k):
        rows = rows.select(*keys, "_taken", "_rest", F.posexplode("_rest").alias("_i", "_item"))
        rows = rows.select(*keys, F.concat("_taken", F.array("_item")).alias("_taken"), rest.alias("_rest"))
    return rows.select(*keys, F.col("_taken").alias("items"))


def dealt_for_subsets(baskets: DataFrame, k: int, at_once: int = SUBSETS_AT_ONCE) -> DataFrame:
    """The same baskets, dealt to enough tasks that each lists about ``at_once`` of their ``k``-item subsets at most.

    Spark sizes tasks by the bytes they read, and a few bytes of baskets hold very many subsets.  A basket is not split.
    """
    written = cut_lineage(baskets)
    tasks = int((subset_rows(written, k).first()[0] or 0) // at_once) + 1
    return written.repartition(max(tasks, written.sparkSession.sparkContext.defaultParallelism), "basket_id")


def basket_size_distribution(tx: DataFrame) -> DataFrame:
    """How many baskets have each number of distinct items, and their raw line count."""
    per_basket = tx.groupBy("basket_id").agg(
        F.count_distinct("item_id").alias("basket_size"), F.count("*").alias("lines")
    )
    return per_basket.groupBy(F.col("basket_size").cast("int").alias("basket_size")).agg(
        F.count("*").alias("baskets"), F.sum("lines").cast("long").alias("lines")
    )


def subset_rows(baskets: DataFrame, k: int) -> DataFrame:
    """Number of k-subsets the baskets hold, computed as sum of C(n, k) without enumerating."""
    return eligible_baskets(baskets, k).agg(F.sum(binomial(F.col("basket_size"), k)).alias("subset_rows"))
