"""Approximate queries stay within their stated error bounds of the exact values."""

from __future__ import annotations

import pytest

from conftest import sf_dir, sql_rows
from trolley.plans import approx_jobs as A
from trolley.plans import basket_jobs as B


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_basket_count_within_two_percent(spark, sf):
    est = A.approx_basket_count(spark, sf_dir(sf)).first()[0]
    exact = sql_rows(B.BASKET_COUNT_SQL, sf)[0][0]
    assert abs(est - exact) <= 0.02 * exact


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_item_support_within_five_percent(spark, sf):
    est = dict(A.approx_item_support(spark, sf_dir(sf)).collect())
    exact = dict(sql_rows(B.ITEM_SUPPORT_SQL, sf))
    assert set(est) == set(exact)
    for item, n in exact.items():
        assert abs(est[item] - n) <= 0.05 * n


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_top_items(spark, sf):
    rows = A.approx_top_items(spark, sf_dir(sf)).collect()
    exact = dict(sql_rows(B.ITEM_SUPPORT_SQL, sf))
    ranked = sorted(exact.values(), reverse=True)
    t = ranked[min(50, len(ranked)) - 1]
    got = {r.item_id: r.support_estimate for r in rows}
    assert len(rows) == min(50, len(exact)) == len(got)
    for item, n in exact.items():
        if n > 1.05 * t:
            assert item in got
    for item, e in got.items():
        assert exact[item] >= 0.95 * t
        assert abs(e - exact[item]) <= 0.05 * exact[item]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_sampled_itemsets_bounds(spark, sf):
    from trolley.plans.basket_jobs import BASKET_COUNT_SQL
    from trolley.plans.oracle import landed_pairs, mining_sql

    n = sql_rows(BASKET_COUNT_SQL, sf)[0][0]
    pairs = landed_pairs()
    low = mining_sql(pairs, f"SELECT 0 AS grp, CAST(ceil({n} * 0.015) AS BIGINT) AS m")
    exact = {r[0]: r[2] / n for r in sql_rows(low, sf)}
    got = {r.itemset: r.support_fraction for r in A.sampled_frequent_itemsets(spark, sf_dir(sf)).collect()}
    for itemset, frac in exact.items():
        if frac >= 0.025:
            assert itemset in got
    for itemset, frac in got.items():
        assert itemset in exact and exact[itemset] >= 0.015
        assert abs(frac - exact[itemset]) <= 0.005


def test_bounds_hold_for_full_sketches(spark):
    baskets = spark.range(1_300_000).selectExpr("id as basket_id", "id % 2 as item_id")
    total = baskets.agg(A.estimated_baskets(A.BASKET_COUNT_BITS)).first()[0]
    assert abs(total - 1_300_000) <= 0.02 * 1_300_000
    for row in A.estimate_item_support(baskets).collect():
        assert abs(row.support_estimate - 650_000) <= 0.05 * 650_000
    assert baskets.limit(0).agg(A.estimated_baskets(A.BASKET_COUNT_BITS)).first()[0] == 0


def test_sample_leaves_baskets_out(spark):
    # Item 1 is in every basket, item 2 in every fourth.
    tx = spark.range(200_000).selectExpr("id as basket_id", "explode(if(id % 4 = 0, array(1L, 2L), array(1L))) as item_id")
    got = {r.itemset: r.support_fraction for r in A.sampled_itemsets(tx, 0.02, 0.005).collect()}
    assert set(got) == {"1", "2", "1,2"} and got["1"] == 1
    assert 0 < abs(got["2"] - 0.25) <= 0.005
