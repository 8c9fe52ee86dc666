"""Exactness at the limits: thresholds with many decimals, supports just out of range, wide baskets."""

from math import comb

from pyspark.sql import functions as F

from trolley.functions.itemsets import min_count_col
from trolley.operators.baskets import basket_subsets


def test_threshold_keeps_all_decimals(spark):
    rows = spark.createDataFrame([("0.0100000001",), ("0.01",), ("0",), ("1",)], "s string")
    found = rows.select(min_count_col(F.lit(1000), F.col("s").cast("decimal(38,18)"))).collect()
    assert [r[0] for r in found] == [11, 10, 1, 1000]


def test_wide_basket_subsets(spark):
    basket = spark.createDataFrame([(1, list(range(160)), 160), (2, [5, 6], 2)], "basket_id long, items array<long>, basket_size int")
    triples = basket_subsets(basket, 3)
    assert triples.count() == triples.distinct().count() == comb(160, 3)
    assert triples.where("not (items[0] < items[1] and items[1] < items[2])").isEmpty()
