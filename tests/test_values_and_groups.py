"""Itemsets by value and groups of linked products, against reference SQL and all subsets of small baskets."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

import pytest

from conftest import rows_of, sf_dir, sql_rows
from trolley.plans import affinity_jobs, value_jobs
from trolley.plans.affinity_jobs import item_groups
from trolley.plans.value_jobs import item_values, valuable_itemsets


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_high_value_itemsets_match_sql(spark, sf):
    got = rows_of(value_jobs.high_value_itemsets(spark, sf_dir(sf)))
    assert got and got == sql_rows(value_jobs.HIGH_VALUE_ITEMSETS_SQL, sf)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_bought_together_groups_match_sql(spark, sf):
    got = rows_of(affinity_jobs.bought_together_groups(spark, sf_dir(sf)))
    assert got == sql_rows(affinity_jobs.BOUGHT_TOGETHER_GROUPS_SQL, sf)


@pytest.mark.parametrize("share", ["0.02", "0.1", "0.3"])
def test_values_equal_all_subsets(spark, share):
    rnd = random.Random(share)
    baskets = [{i: rnd.choice([0, 1, 5, 40, 900]) for i in rnd.sample(range(9), rnd.randint(1, 7))} for _ in range(40)]
    sums = defaultdict(lambda: [0, 0])
    for basket in baskets:
        for k in range(1, len(basket) + 1):
            for items in combinations(sorted(basket), k):
                sums[items][0] += 1
                sums[items][1] += sum(basket[i] for i in items)
    whole = sum(sum(b.values()) for b in baskets)
    want = sorted((list(i), len(i), c, v) for i, (c, v) in sums.items() if c >= 2 and v > 0 and v * 100 >= int(float(share) * 100) * whole)
    rows = [(n, i, v) for n, basket in enumerate(baskets) for i, v in basket.items()]
    got = valuable_itemsets(spark.createDataFrame(rows, "basket_id long, item_id long, value long"), share)
    assert sorted((r["items"], r.k, r.support_count, r.value) for r in got.collect()) == want


def test_valuable_set_with_worthless_subset(spark):
    rows = [(b, i, v) for b in range(3) for i, v in ((1, 0), (2, 50), (3, 50))] + [(9, 4, 60), (8, 4, 60)]
    got = valuable_itemsets(spark.createDataFrame(rows, "basket_id long, item_id long, value long"), "0.7")
    assert sorted((r["items"], r.value) for r in got.collect()) == [([1, 2, 3], 300), ([2, 3], 300)]


def test_line_values(spark):
    lines = [(1, 1, 7, 2), (1, 1, 7, 2), (1, 2, 7, 1), (1, 3, 8, -1), (2, 1, 8, None), (2, 2, 9, 5), (3, 1, 10, 4), (3, 2, 11, 1)]
    prices = [(7, 1.005), (8, 2.0), (9, None), (10, float("nan"))]
    found = item_values(
        spark.createDataFrame(lines, "basket_id long, line_no int, item_id long, quantity int"),
        spark.createDataFrame(prices, "item_id long, unit_price double"),
    )
    assert rows_of(found) == [(1, 7, 303), (1, 8, 0), (2, 8, 0), (2, 9, 0), (3, 10, 0), (3, 11, 0)]


def test_nothing_sold(spark):
    assert valuable_itemsets(spark.createDataFrame([(1, 1, 0), (2, 1, 0)], "basket_id long, item_id long, value long")).collect() == []


def test_long_chain_is_one_group(spark):
    links = [(i, i + 1) for i in range(1, 300)] + [(1000, 1001)]
    random.Random(1).shuffle(links)
    got = item_groups(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted(map(tuple, got)) == [(i, 1, 300) for i in range(1, 301)] + [(1000, 1000, 2), (1001, 1000, 2)]


def test_no_links(spark):
    assert item_groups(spark.createDataFrame([], "a long, b long")).collect() == []
