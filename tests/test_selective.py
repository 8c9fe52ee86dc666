"""Itemsets across product levels and of seldom bought goods, against reference SQL and all subsets of small baskets."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from conftest import rows_of, sf_dir, sql_rows
from trolley.plans import selective_jobs
from trolley.plans.selective_jobs import mixed_itemsets, rare_itemsets

PRODUCTS = [(1, " Cheese ", "Dairy"), (2, "cheese", "dairy"), (3, "Milk", "dairy "), (4, "milk", "drinks"), (5, None, "drinks"), (6, "Bread", "bakery")]


def transactions(spark, baskets):
    return spark.createDataFrame([(n, i) for n, basket in enumerate(baskets) for i in basket], "basket_id long, item_id long")


def all_subsets(baskets):
    return Counter(items for basket in baskets for k in range(1, len(basket) + 1) for items in combinations(sorted(basket), k))


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", ["mixed_level_itemsets", "rare_item_itemsets"])
def test_query_matches_sql(spark, name, sf):
    got = rows_of(getattr(selective_jobs, name)(spark, sf_dir(sf)))
    assert got == sql_rows(getattr(selective_jobs, f"{name.upper()}_SQL"), sf)


@pytest.mark.parametrize("support", ["0.1", "0.4"])
def test_mixed_sets_equal_all_subsets(spark, support):
    rnd = random.Random(support)
    baskets = [rnd.sample(range(1, 8), rnd.randint(1, 4)) for _ in range(40)]  # item 7 is in no catalogue
    labels = {i: {f"{kind}:{name.strip().lower()}" for kind, name in (("c", c), ("d", d)) if name} for i, c, d in PRODUCTS}
    apart = {frozenset((f"i:{i}", label)) for i, own in labels.items() for label in own} | {frozenset(own) for own in labels.values() if len(own) == 2}
    counts = all_subsets([{e for i in basket for e in {f"i:{i}"} | labels.get(i, set())} for basket in baskets])
    want = sorted((list(s), c) for s, c in counts.items() if c >= 40 * float(support) and not any(frozenset(p) in apart for p in combinations(s, 2)))
    products = spark.createDataFrame(PRODUCTS, "item_id long, category string, department string")
    got = mixed_itemsets(transactions(spark, [b + b[:1] for b in baskets]), products, support)
    assert sorted((r["items"], r.support_count) for r in got.collect()) == want


def test_rare_sets_equal_all_subsets(spark):
    rnd = random.Random(4)
    bundles = [(1, 2, 3), (2, 3), (4, 5, 6, 7), (5, 8), (8, 9)]
    baskets = [{0} | set(rnd.choice(bundles)) | set(rnd.sample(range(1, 60), 3)) for _ in range(80)] + [{0}] * 320
    counts = all_subsets(baskets)
    minimum = {i: max(5, -(-3 * c // 10)) for (i, *more), c in counts.items() if not more and c * 10 <= len(baskets)}
    want = [(list(s), c, min(minimum[i] for i in s)) for s, c in counts.items() if len(s) > 1 and all(i in minimum for i in s)]
    want = sorted(row for row in want if row[1] >= row[2])
    assert any(len(s) > 2 for s, *_ in want)
    assert sorted((r["items"], r.support_count, r.min_count) for r in rare_itemsets(transactions(spark, baskets)).collect()) == want


def test_rare_pair_below_a_common_threshold(spark):
    baskets = [{1, 2}] * 6 + [{3, 4}] * 6 + [{3}] * 60 + [{4}] * 60 + [{9}] * 2000
    got = rare_itemsets(transactions(spark, baskets)).collect()
    assert [(r["items"], r.support_count, r.min_count) for r in got] == [([1, 2], 6, 5)]


def test_no_baskets(spark):
    empty = transactions(spark, [[1]]).where("false")
    assert rare_itemsets(empty).collect() == []
    assert mixed_itemsets(empty, spark.createDataFrame(PRODUCTS, "item_id long, category string, department string")).collect() == []


def test_only_elements_on_enough_lines_are_mined(spark, monkeypatch):
    mined = []
    monkeypatch.setattr(selective_jobs, "mine_itemsets", lambda tx, *a, mine=selective_jobs.mine_itemsets, **options: mined.append(tx) or mine(tx, *a, **options))
    products = spark.createDataFrame(PRODUCTS, "item_id long, category string, department string")
    found = mixed_itemsets(transactions(spark, [[1, 100 + n] for n in range(10)]), products, "0.5")
    assert sorted(tuple(r["items"]) for r in found.collect()) == [("c:cheese",), ("d:dairy",), ("i:1",)]
    assert mined[0].select("item_id").distinct().count() == 3
