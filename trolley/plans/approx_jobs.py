"""Fast approximate counts and sampled mining, with stated error bounds.

Distinct counts use theta sketches: each task keeps a sketch of bounded size per
group and only sketches are shuffled, so the cost is one scan with no exchange
of the (basket, item) pairs.  A sketch counts exactly until it is full, and
repeated rows never inflate an estimate.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trolley.functions.itemsets import itemset_text
from trolley.plans.mining import mine_itemsets
from trolley.sources.tables import basket_lines

# Sketch sizes, as powers of two.  A full sketch of 2^n entries errs by about
# 2^(-n/2): 0.2% for the one global count, 0.8% for each item.
BASKET_COUNT_BITS = 18
ITEM_SUPPORT_BITS = 14
TOP_ITEMS = 50


def estimated_baskets(bits: int) -> Column:
    """Estimated number of distinct basket ids, by a sketch of 2^bits entries; 0 without rows."""
    return F.coalesce(F.theta_sketch_estimate(F.theta_sketch_agg("basket_id", bits)), F.lit(0)).cast("double")


def approx_basket_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct baskets."""
    tx = basket_lines(spark, data_dir)
    return tx.agg(estimated_baskets(BASKET_COUNT_BITS).alias("basket_count_estimate"))


def estimate_item_support(tx: DataFrame) -> DataFrame:
    """Estimated number of baskets holding each item: ``item_id, support_estimate``."""
    return tx.groupBy("item_id").agg(estimated_baskets(ITEM_SUPPORT_BITS).alias("support_estimate"))


def approx_item_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated basket support of every item, in one pass."""
    return estimate_item_support(basket_lines(spark, data_dir))


def approx_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 items with the highest estimated basket support."""
    est = estimate_item_support(basket_lines(spark, data_dir))
    return est.orderBy(F.desc("support_estimate"), F.asc("item_id")).limit(TOP_ITEMS)


def sample_size(error: float, confidence_loss: float = 1e-9) -> int:
    """Baskets needed so a support fraction is within ``error`` with probability 1 - ``confidence_loss``.

    Hoeffding's inequality: P(|estimate - p| >= e) <= 2 exp(-2 n e^2).
    """
    return math.ceil(math.log(2 / confidence_loss) / (2 * error * error))


def sampled_itemsets(tx: DataFrame, support: float, error: float) -> DataFrame:
    """Itemsets whose sampled support fraction reaches ``support``.

    Whole baskets are sampled by a hash of the basket id, so a basket is in
    or out with all its items.  With n sampled baskets from ``sample_size``,
    every estimate is within ``error`` of the exact fraction (with overwhelming
    probability), so sets with exact support >= support + error are returned
    and sets below support - error are not.  As baskets are drawn without
    replacement, a share n0 / (n0 + N) of N baskets is as good as n0 draws.
    """
    n_all = tx.select("basket_id").distinct().count()
    need = sample_size(error)
    if n_all == 0:
        return tx.sparkSession.createDataFrame([], "itemset string, k int, support_fraction double")
    cut = math.ceil(need / (need + n_all) * (1 << 32))
    tx = tx.where(F.pmod(F.xxhash64("basket_id"), F.lit(1 << 32)) < F.lit(cut))
    n_sample = tx.select("basket_id").distinct().count()
    if n_sample == 0:
        return tx.sparkSession.createDataFrame([], "itemset string, k int, support_fraction double")
    mined = mine_itemsets(tx, Decimal(str(support)))
    return mined.select(
        itemset_text(F.col("items")).alias("itemset"),
        F.col("k").cast("int").alias("k"),
        (F.col("support_count") / F.lit(float(n_sample))).alias("support_fraction"),
    )


def sampled_frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Itemsets with estimated support of at least 2%, within 0.5% of the exact support."""
    return sampled_itemsets(basket_lines(spark, data_dir), 0.02, 0.005)
