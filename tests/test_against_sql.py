"""Each query equals its reference SQL (DuckDB) on the sf0.01 tables and on the odd tables."""

from __future__ import annotations

import importlib

import pytest

from conftest import rows_of, sf_dir, sql_rows

CASES = [
    ("basket_jobs", "frequent_itemsets", "FREQUENT_ITEMSETS_SQL"),
    ("basket_jobs", "frequent_itemsets_fpgrowth_check", "FREQUENT_ITEMSETS_SQL"),
    ("basket_jobs", "build_baskets", "BUILD_BASKETS_SQL"),
    ("basket_jobs", "item_support", "ITEM_SUPPORT_SQL"),
    ("basket_jobs", "basket_count", "BASKET_COUNT_SQL"),
    ("basket_jobs", "distinct_item_count", "DISTINCT_ITEM_COUNT_SQL"),
    ("basket_jobs", "min_support_count", "MIN_SUPPORT_COUNT_SQL"),
    ("basket_jobs", "frequent_items", "FREQUENT_ITEMS_SQL"),
    ("basket_jobs", "singleton_itemsets", "SINGLETON_ITEMSETS_SQL"),
    ("basket_jobs", "eligible_baskets", "ELIGIBLE_BASKETS_SQL"),
    ("basket_jobs", "basket_subsets", "BASKET_SUBSETS_SQL"),
    ("basket_jobs", "subset_support", "SUBSET_SUPPORT_SQL"),
    ("basket_jobs", "frequent_subsets", "FREQUENT_SUBSETS_SQL"),
    ("basket_jobs", "prefix_join", "PREFIX_JOIN_SQL"),
    ("basket_jobs", "extend_candidates", "EXTEND_CANDIDATES_SQL"),
    ("basket_jobs", "prune_candidates", "PRUNE_CANDIDATES_SQL"),
    ("basket_jobs", "candidate_level", "CANDIDATE_LEVEL_SQL"),
    ("basket_jobs", "attach_level", "ATTACH_LEVEL_SQL"),
    ("basket_jobs", "frequent_candidates", "FREQUENT_CANDIDATES_SQL"),
    ("basket_jobs", "generate_candidates", "GENERATE_CANDIDATES_SQL"),
    ("basket_jobs", "write_itemsets", "WRITE_ITEMSETS_SQL"),
    ("basket_jobs", "order_part_group_itemsets", "ORDER_PART_GROUP_ITEMSETS_SQL"),
    ("basket_jobs", "order_part_itemsets", "ORDER_PART_ITEMSETS_SQL"),
    ("feed_jobs", "read_transactions", "READ_TRANSACTIONS_SQL"),
    ("feed_jobs", "quarantine_feed_lines", "QUARANTINE_FEED_LINES_SQL"),
    ("feed_jobs", "feed_file_report", "FEED_FILE_REPORT_SQL"),
    ("feed_jobs", "mine_feed_files", "MINE_FEED_FILES_SQL"),
    ("feed_jobs", "combined_source_itemsets", "COMBINED_SOURCE_ITEMSETS_SQL"),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name,sql", CASES, ids=[c[1] for c in CASES])
def test_query_matches_sql(spark, module, name, sql, sf):
    mod = importlib.import_module(f"trolley.plans.{module}")
    got = rows_of(getattr(mod, name)(spark, sf_dir(sf)))
    want = sql_rows(getattr(mod, sql), sf)
    assert len(got) == len(want)
    assert got == want
