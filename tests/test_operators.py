"""Operators and the miner on small hand-built baskets, checked against brute force."""

from __future__ import annotations

import itertools
import random
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from trolley.functions.itemsets import itemset_text, min_count_value, parse_support
from trolley.operators import baskets as B
from trolley.operators import candidates as C
from trolley.operators.skew import spread_join
from trolley.plans.mining import contained_itemsets, count_itemsets, extend_groups, frequent_itemsets, mine_itemsets
from trolley.session import ensure_checkpoint_dir


def tx_of(spark, baskets: dict[int, list[int]]):
    rows = [(b, i) for b, items in baskets.items() for i in items]
    return spark.createDataFrame(rows, "basket_id bigint, item_id bigint")


def brute_force(baskets: dict[int, list[int]], support) -> set[tuple[str, int, int]]:
    sets = {b: sorted(set(items)) for b, items in baskets.items()}
    m = min_count_value(len(sets), support)
    counts: dict[tuple, int] = {}
    for items in sets.values():
        for k in range(1, len(items) + 1):
            for combo in itertools.combinations(items, k):
                counts[combo] = counts.get(combo, 0) + 1
    return {(",".join(map(str, c)), len(c), n) for c, n in counts.items() if n >= m}


def result(df) -> set[tuple[str, int, int]]:
    return {tuple(r) for r in df.collect()}


F1 = {100: [1, 3, 4], 200: [2, 3, 5], 300: [1, 2, 3, 5], 400: [2, 5]}


def test_basic_mining(spark):
    got = result(frequent_itemsets(tx_of(spark, F1), 0.5))
    assert got == {
        ("1", 1, 2), ("2", 1, 3), ("3", 1, 3), ("5", 1, 3),
        ("1,3", 2, 2), ("2,3", 2, 2), ("2,5", 2, 3), ("3,5", 2, 2), ("2,3,5", 3, 2),
    }


def test_fpgrowth_agrees(spark):
    tx = tx_of(spark, F1)
    assert result(frequent_itemsets(tx, 0.5, method="fpgrowth")) == result(frequent_itemsets(tx, 0.5))


def test_candidate_generation(spark):
    l3 = spark.createDataFrame([([1, 2, 3],), ([1, 2, 4],), ([1, 3, 4],), ([1, 3, 5],), ([2, 3, 4],)], "items array<bigint>")
    joined = {tuple(r.items) for r in C.extend_candidates(C.prefix_join(l3)).collect()}
    assert joined == {(1, 2, 3, 4), (1, 3, 4, 5)}
    assert [tuple(r.items) for r in C.generate_candidates(l3).collect()] == [(1, 2, 3, 4)]


def test_repeats_and_numeric_order(spark):
    baskets = {1: [10, 2, 2, 2], 2: [2, 10], 3: [7, 7], 4: [10]}
    assert result(frequent_itemsets(tx_of(spark, baskets), 0.5)) == {("2", 1, 2), ("10", 1, 3), ("2,10", 2, 2)}


def test_depth_and_subsets(spark):
    got = result(frequent_itemsets(tx_of(spark, {1: [1, 2, 3, 4, 5], 2: [1, 2, 3, 4, 5]}), 1))
    assert len(got) == 31 and all(n == 2 for _, _, n in got)
    baskets = B.build_baskets(tx_of(spark, {9: [1, 2, 3, 4]}))
    for k, n in [(1, 4), (2, 6), (3, 4), (4, 1), (5, 0)]:
        assert B.basket_subsets(baskets, k).count() == n


@pytest.mark.parametrize("support,expected", [
    ("0.07", {("1", 1, 7), ("2", 1, 30), ("3", 1, 100), ("1,2", 2, 7), ("1,3", 2, 7), ("2,3", 2, 30), ("1,2,3", 3, 7)}),
    ("0.3", {("2", 1, 30), ("3", 1, 100), ("2,3", 2, 30)}),
])
def test_exact_threshold(spark, support, expected):
    baskets = {b: [i for i, last in ((1, 7), (2, 30), (3, 100)) if b <= last] for b in range(1, 101)}
    assert result(frequent_itemsets(tx_of(spark, baskets), support)) == expected
    assert result(frequent_itemsets(tx_of(spark, baskets), float(support))) == expected


@pytest.mark.parametrize("bad", [-0.1, 1.5, float("nan"), float("inf"), "abc", None])
def test_support_out_of_range(spark, bad):
    with pytest.raises(ValueError):
        parse_support(bad)


def test_min_count_is_exact():
    assert min_count_value(100, Decimal("0.07")) == 7
    assert min_count_value(100, 0.3) == 30
    assert min_count_value(100, 0) == 1


def test_empty_and_null_input(spark):
    empty = spark.createDataFrame([], "basket_id bigint, item_id bigint")
    assert frequent_itemsets(empty, 0.1).count() == 0
    # Rows with a null id are dropped before baskets are counted.
    rows = [(1, 5), (2, 5), (None, 5), (3, None), (3, 6)]
    tx = spark.createDataFrame(rows, "basket_id bigint, item_id bigint")
    assert result(frequent_itemsets(tx, 0.6)) == {("5", 1, 2)}


def random_baskets(seed: int, n: int = 60, items: int = 12, width: int = 7) -> dict[int, list[int]]:
    rng = random.Random(seed)
    out = {}
    for b in range(n):
        size = rng.randint(1, width)
        # A few repeated lines and one skewed item in most baskets.
        chosen = [rng.randint(1, items) for _ in range(size)] + ([1] if rng.random() < 0.7 else [])
        out[b * 7 + 3] = chosen + chosen[:1]
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_baskets_match_brute_force(spark, seed):
    baskets = random_baskets(seed)
    for support in ("0.05", "0.15"):
        tx = tx_of(spark, baskets)
        want = brute_force(baskets, support)
        assert result(frequent_itemsets(tx, support)) == want
        assert result(frequent_itemsets(tx, support, method="fpgrowth")) == want


def test_grouped_mining_equals_separate_runs(spark):
    a, b = random_baskets(4, 40), random_baskets(5, 50)
    rows = [(0, k, i) for k, v in a.items() for i in v] + [(1, k, i) for k, v in b.items() for i in v]
    tx = spark.createDataFrame(rows, "g int, basket_id bigint, item_id bigint")
    mined = mine_itemsets(tx, "0.1", group_cols=["g"], min_count_floor=2)
    got = mined.select("g", itemset_text(F.col("items")).alias("itemset"), "k", "support_count").collect()
    for g, baskets in ((0, a), (1, b)):
        want = {(s, k, n) for s, k, n in brute_force(baskets, "0.1") if n >= 2}
        assert {(r.itemset, r.k, r.support_count) for r in got if r.g == g} == want


def test_count_and_containment_of_given_sets(spark):
    baskets = random_baskets(6)
    tx = tx_of(spark, baskets)
    targets = [[1, 2], [1, 3, 5], [2, 4, 6, 8], [99]]
    tdf = spark.createDataFrame([(t,) for t in targets], "items array<bigint>")
    got = {tuple(r["items"]): r["support_count"] for r in count_itemsets(tx, tdf).collect()}
    for t in targets:
        assert got[tuple(t)] == sum(1 for v in baskets.values() if set(t) <= set(v))
    allowed = mine_itemsets(tx, "0.1").select("items")
    held = {(r.basket_id, tuple(r["items"])) for r in contained_itemsets(tx, allowed).collect()}
    sets = [tuple(r["items"]) for r in allowed.collect()]
    want = {(b, s) for b, v in baskets.items() for s in sets if set(s) <= set(v)}
    assert held == want


def test_spread_join_splits_hot_keys_without_changing_rows(spark):
    left = spark.createDataFrame([(i % 3, i) for i in range(300)], "key int, v int")
    right = spark.createDataFrame([(0, j) for j in range(50)] + [(1, 7)], "key int, w int")
    plain = sorted(map(tuple, left.join(right, "key").collect()))
    spread = sorted(map(tuple, spread_join(left, right, ["key"], "inner", F.xxhash64("v"), hot_key_rows=10).collect()))
    assert spread == plain
    anti = spread_join(left, right, ["key"], "left_anti", F.xxhash64("v"), hot_key_rows=10)
    assert anti.count() == 100


def test_plan_stays_in_the_jvm(spark, tmp_path):
    tx = tx_of(spark, F1)
    groups = B.build_baskets(tx).selectExpr("basket_id", "cast(array() as array<bigint>) as prefix", "items as lasts")
    plan = extend_groups(groups).groupBy("prefix", "last").count()._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "EvalPython" not in plan
    subsets = B.basket_subsets(B.build_baskets(tx), 2)
    text = subsets._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in text and "CartesianProduct" not in text


def test_result_laws(spark):
    baskets = random_baskets(7, 80)
    tx = tx_of(spark, baskets)
    low = {(s, n) for s, _, n in result(frequent_itemsets(tx, "0.05"))}
    high = {(s, n) for s, _, n in result(frequent_itemsets(tx, "0.1"))}
    # Raising the support only removes rows.
    assert high <= low
    # Every non-empty subset of a frequent set is frequent, with at least its support.
    support = dict(low)
    for itemset, n in low:
        items = itemset.split(",")
        for k in range(1, len(items)):
            for sub in itertools.combinations(items, k):
                assert support[",".join(sub)] >= n
    # Row order, repeated rows and partitioning change nothing.
    shuffled = tx.unionByName(tx).repartition(13).orderBy(F.rand(3))
    assert {(s, n) for s, _, n in result(frequent_itemsets(shuffled, "0.05"))} == low


def test_mining_leaves_only_what_its_result_reads(spark):
    folder = Path(ensure_checkpoint_dir(spark).removeprefix("file:"))
    tables = {t.name for t in spark.catalog.listTables()}
    before = set(folder.iterdir())
    mined = mine_itemsets(tx_of(spark, random_baskets(3, 60)), "0.05")
    read = {Path(f.removeprefix("file:")).parent for f in mined.inputFiles()}
    levels = mined.agg(F.max("k")).first()[0]
    left = set(folder.iterdir()) - before
    assert levels > 2 and {p.name for p in read} <= {p.name for p in left} and len(left) <= levels + 1
    assert {t.name for t in spark.catalog.listTables()} == tables


def test_baskets_are_dealt_by_their_subsets(spark):
    baskets = B.build_baskets(tx_of(spark, {n: list(range(20)) for n in range(30)}))
    dealt = B.dealt_for_subsets(baskets, 2, at_once=100)
    assert dealt.rdd.getNumPartitions() == 30 * 190 // 100 + 1
    assert sorted(dealt.collect()) == sorted(baskets.collect())
