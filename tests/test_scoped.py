"""Scoped and relabelled mining equals its reference SQL."""

from __future__ import annotations

import pytest

from conftest import rows_of, sf_dir, sql_rows
from trolley.plans import scoped_jobs as J

CASES = [
    ("frequent_itemsets_per_store", "FREQUENT_ITEMSETS_PER_STORE_SQL"),
    ("closed_itemsets_per_store", "CLOSED_ITEMSETS_PER_STORE_SQL"),
    ("frequent_itemsets_per_month", "FREQUENT_ITEMSETS_PER_MONTH_SQL"),
    ("frequent_itemsets_by_channel", "FREQUENT_ITEMSETS_BY_CHANNEL_SQL"),
    ("frequent_itemsets_paid_baskets", "FREQUENT_ITEMSETS_PAID_BASKETS_SQL"),
    ("customer_level_itemsets", "CUSTOMER_LEVEL_ITEMSETS_SQL"),
    ("itemsets_common_to_regions", "ITEMSETS_COMMON_TO_REGIONS_SQL"),
    ("emerging_itemsets", "EMERGING_ITEMSETS_SQL"),
    ("itemset_support_trend", "ITEMSET_SUPPORT_TREND_SQL"),
    ("frequent_itemsets_by_category", "FREQUENT_ITEMSETS_BY_CATEGORY_SQL"),
    ("frequent_itemsets_by_department", "FREQUENT_ITEMSETS_BY_DEPARTMENT_SQL"),
    ("remapped_item_itemsets", "REMAPPED_ITEM_ITEMSETS_SQL"),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, name, sql, sf):
    got = rows_of(getattr(J, name)(spark, sf_dir(sf)))
    want = sql_rows(getattr(J, sql), sf)
    assert len(got) == len(want)
    assert got == want
