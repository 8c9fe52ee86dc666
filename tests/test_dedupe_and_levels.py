"""Line de-duplication and per-level statistics, against direct computation."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import rows_of, sf_dir, sql_rows
from trolley.operators.quality import dedupe_lines
from trolley.plans import basket_jobs, header_jobs


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_dedupe_keeps_first_loaded_copy(spark, sf):
    got = header_jobs.dedupe_basket_items(spark, sf_dir(sf))
    want = sql_rows(
        """
        SELECT basket_id, line_no, count(*) AS copies, min(loaded_at) AS loaded_at
        FROM basket_items WHERE basket_id IS NOT NULL GROUP BY basket_id, line_no
        """,
        sf,
    )
    assert rows_of(got.select("basket_id", "line_no", "copies", "loaded_at")) == want
    # The kept columns come from a row of the line with that earliest loaded_at.
    lines = spark.read.parquet(f"{sf_dir(sf)}/basket_items.parquet")
    kept = got.select("basket_id", "line_no", "item_id", "quantity", "scanned_at", "loaded_at")
    assert kept.join(lines, ["basket_id", "line_no", "loaded_at"], "left_anti").count() == 0
    again = dedupe_lines(got.drop("copies"))
    assert again.where(F.col("copies") != 1).count() == 0
    assert rows_of(again.drop("copies")) == rows_of(got.drop("copies"))


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_level_statistics_laws(spark, sf):
    stats = {r.k: r for r in basket_jobs.level_statistics(spark, sf_dir(sf)).collect()}
    mined = sql_rows(basket_jobs.FREQUENT_ITEMSETS_SQL, sf)
    by_k = {}
    for _, k, _ in mined:
        by_k[k] = by_k.get(k, 0) + 1
    ks = sorted(stats)
    assert ks[0] == 2 and stats[ks[-1]].frequent == 0
    sizes = sql_rows(
        "SELECT count(DISTINCT item_id) AS n FROM basket_items WHERE basket_id IS NOT NULL AND item_id IS NOT NULL GROUP BY basket_id",
        sf,
    )
    from math import comb

    for k in ks:
        r = stats[k]
        assert r.frequent == by_k.get(k, 0)
        assert r.frequent <= r.pruned <= r.joined
        assert r.eligible_baskets == sum(1 for (n,) in sizes if n >= k)
        assert r.subset_rows == sum(comb(n, k) for (n,) in sizes)
    l1 = by_k[1]
    assert stats[2].joined == l1 * (l1 - 1) // 2 == stats[2].pruned
