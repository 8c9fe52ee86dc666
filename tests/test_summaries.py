"""Summaries of the mined itemsets equal their reference SQL."""

from __future__ import annotations

import pytest

from conftest import rows_of, sf_dir, sql_rows
from trolley.plans import summary_jobs as J

CASES = [
    ("maximal_itemsets", "MAXIMAL_ITEMSETS_SQL"),
    ("closed_itemsets", "CLOSED_ITEMSETS_SQL"),
    ("top_k_itemsets", "TOP_K_ITEMSETS_SQL"),
    ("named_itemsets", "NAMED_ITEMSETS_SQL"),
    ("association_rules_job", "ASSOCIATION_RULES_SQL"),
    ("support_threshold_sweep", "SUPPORT_THRESHOLD_SWEEP_SQL"),
    ("basket_size_distribution", "BASKET_SIZE_DISTRIBUTION_SQL"),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, name, sql, sf):
    got = rows_of(getattr(J, name)(spark, sf_dir(sf)))
    want = sql_rows(getattr(J, sql), sf)
    assert len(got) == len(want)
    assert got == want


def test_top_itemsets_of_one_wide_basket(spark):
    """25 items make 2^25 sets, all in one basket: they rank by text alone."""
    tx = spark.createDataFrame([(1, i) for i in range(1, 26)], "basket_id long, item_id long")
    found = [(r.rank, r.itemset, r.k, r.support_count) for r in J.top_itemsets(tx).orderBy("rank").collect()]
    # After a set's text comes its first extension in text order, and so on: a walk in text order.
    order, want = [[i] for i in sorted(range(1, 26), key=str, reverse=True)], []
    while len(want) < 100:
        items = order.pop()
        if len(items) > 1:
            want.append((len(want) + 1, ",".join(map(str, items)), len(items), 1))
        order += [[*items, i] for i in sorted(range(items[-1] + 1, 26), key=str, reverse=True)]
    assert found == want


def test_top_itemsets_list_few_pairs_in_a_task(spark, monkeypatch):
    tasks = []
    dealt = J.B.dealt_for_subsets
    monkeypatch.setattr(J.B, "dealt_for_subsets", lambda baskets, k: (rows := dealt(baskets, k, 100), tasks.append(rows.rdd.getNumPartitions()))[0])
    lines = spark.range(600).selectExpr("id div 20 as basket_id", "id % 20 as item_id")
    assert J.top_itemsets(lines, 1).first()["support_count"] == 30
    assert tasks == [58]
