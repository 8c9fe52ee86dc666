"""Header and line-quality queries equal their reference SQL."""

from __future__ import annotations

import pytest

from conftest import rows_of, sf_dir, sql_rows
from trolley.plans import header_jobs as J

CASES = [
    ("merge_basket_headers", "MERGE_BASKET_HEADERS_SQL"),
    ("basket_status_history", "BASKET_STATUS_HISTORY_SQL"),
    ("orphan_lines", "ORPHAN_LINES_SQL"),
    ("unknown_items", "UNKNOWN_ITEMS_SQL"),
    ("late_arrivals", "LATE_ARRIVALS_SQL"),
    ("curate_basket_items", "CURATE_BASKET_ITEMS_SQL"),
    ("item_support_per_store", "ITEM_SUPPORT_PER_STORE_SQL"),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, name, sql, sf):
    got = rows_of(getattr(J, name)(spark, sf_dir(sf)))
    want = sql_rows(getattr(J, sql), sf)
    assert len(got) == len(want)
    assert got == want
