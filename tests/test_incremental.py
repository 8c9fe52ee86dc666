"""Daily-load refresh: the final stored result and intermediate refresh points equal direct mining."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from conftest import rows_of, sf_dir, sql_rows
from trolley.functions.itemsets import MICROS_PER_DAY
from trolley.plans.basket_jobs import FREQUENT_ITEMSETS_SQL
from trolley.plans.mining import count_itemsets, frequent_itemsets
from trolley.streaming import incremental
from trolley.streaming.incremental import incremental_itemset_refresh, itemsets_after_each_load, refresh


def test_refresh_after_stop_equals_whole_table(spark):
    got = rows_of(incremental_itemset_refresh(spark, sf_dir("odd")))
    assert got == sql_rows(FREQUENT_ITEMSETS_SQL, "odd")


def test_intermediate_points_equal_mining_so_far(spark):
    lines = spark.read.parquet(os.path.join(sf_dir("sf0.01"), "basket_items.parquet"))
    day = F.floor(F.unix_micros("loaded_at") / F.lit(MICROS_PER_DAY))
    points = [20540, 20600]
    per = itemsets_after_each_load(lines.where(day <= points[-1]), points)
    for d in points:
        got = sorted(
            (",".join(map(str, r["items"])), r.k, r.support_count) for r in per.where(F.col("day") == d).collect()
        )
        want = sorted(tuple(r) for r in frequent_itemsets(lines.where(day <= d), 0.01).collect())
        assert got == want


def test_rerun_changes_nothing(spark, tmp_path):
    lines = spark.read.parquet(os.path.join(sf_dir("sf0.001"), "basket_items.parquet"))
    store = str(tmp_path / "store")
    first = rows_of(refresh(spark, lines, store))
    again = rows_of(refresh(spark, lines, store))
    assert first == again == rows_of(frequent_itemsets(lines, 0.01))


def test_result_can_become_empty(spark, tmp_path):
    rows = [(1, 7, 0), (2, 7, 0)] + [(i, i, 1) for i in range(10, 400)]
    lines = spark.createDataFrame(rows, "basket_id long, item_id long, day int").selectExpr(
        "basket_id", "item_id", "timestamp_seconds(day * 86400 + 3600) as loaded_at"
    )
    store = str(tmp_path / "store")
    assert rows_of(refresh(spark, lines, store, until_day=0, refresh_every=1)) == [("7", 1, 2)]
    assert rows_of(refresh(spark, lines, store, refresh_every=1)) == []


def timed_lines(spark, rows):
    return spark.createDataFrame(rows, "basket_id long, item_id long, day int").selectExpr(
        "basket_id", "item_id", "timestamp_seconds(day * 86400 + 3600) as loaded_at"
    )


def growing_baskets(days, baskets_a_day):
    """Lines over some days: a third of them go to baskets of earlier days, and what is popular changes."""
    rnd = random.Random(days)
    rows = []
    for day in range(days):
        for n in range(baskets_a_day):
            basket = rnd.randrange((day + 1) * baskets_a_day) if n % 3 == 0 else day * baskets_a_day + n
            popular = [day // 2, day // 2 + 1, 20] if rnd.random() < 0.4 else []
            rows += [(basket, item, day) for item in {*popular, *rnd.sample(range(30), 2)}]
    return rows


@pytest.mark.parametrize("support,at_once", [("0.1", 2), ("0.05", 2)])
def test_each_pass_equals_direct_mining(spark, tmp_path, support, at_once, monkeypatch):
    recounts = []
    monkeypatch.setattr(incremental, "count_itemsets", lambda *args: recounts.append(1) or count_itemsets(*args))
    rows = growing_baskets(4, 100)
    lines = timed_lines(spark, rows)
    for day in range(at_once - 1, 4, at_once):
        got = rows_of(refresh(spark, lines, str(tmp_path / "store"), until_day=day, support=support))
        assert got == rows_of(frequent_itemsets(timed_lines(spark, [r for r in rows if r[2] <= day]), support))
    assert recounts  # sets that became popular late are looked up in the stored baskets


@pytest.mark.parametrize("support", ["0.1", "0.005"])  # with the second, the stored baskets are mined anew
def test_later_pass_reads_only_its_own_lines(spark, tmp_path, support):
    rows = growing_baskets(4, 100)
    store = str(tmp_path / "store")
    refresh(spark, timed_lines(spark, rows), store, until_day=2, support=support)
    got = refresh(spark, timed_lines(spark, [r for r in rows if r[2] == 3]), store, support=support)
    want = rows_of(frequent_itemsets(timed_lines(spark, rows), support))
    assert rows_of(got) == [row for row in want if row[2] > 1]


def test_stop_before_loads_are_recorded(spark, tmp_path, monkeypatch):
    rows = growing_baskets(4, 60)
    lines, store = timed_lines(spark, rows), str(tmp_path / "store")
    refresh(spark, lines, store, until_day=1, support="0.1")
    found = incremental.read_stored(spark, store)
    with monkeypatch.context() as patch:
        patch.setattr(incremental, "read_stored", lambda *_: found)
        patch.setattr(incremental, "COMPLETED", "no schema")  # everything is written but the record
        with pytest.raises(Exception):
            refresh(spark, lines, store, support="0.1")
    assert len(os.listdir(f"{store}/passes")) == 2
    assert rows_of(refresh(spark, lines, store, support="0.1", loads_at_once=1)) == rows_of(frequent_itemsets(lines, "0.1"))
