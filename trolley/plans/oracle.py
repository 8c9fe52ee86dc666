"""Reference SQL for mining results, written for DuckDB.

The queries here share no code with the Spark engine: they enumerate each
basket's item combinations with a recursive CTE, extending a combination only
while it is still contained in at least the minimum number of baskets (a set
can only be frequent if its prefix is).  Tests run them over the same Parquet
tables and compare results row for row.
"""

from __future__ import annotations


def mining_sql(pairs: str, thresholds: str, render: str = "array_to_string(items, ',')", group_out: str = "") -> str:
    """SQL for every frequent itemset.

    ``pairs`` yields ``grp, basket_id, item_id`` (nulls removed);
    ``thresholds`` yields ``grp, m``.  The result has the columns
    ``group_out`` (an expression list over ``grp``, may be empty),
    ``itemset`` (rendered by ``render`` from the list ``items``), ``k`` and
    ``support_count``.
    """
    head = f"{group_out}, " if group_out else ""
    return f"""
WITH RECURSIVE
  bi AS (SELECT DISTINCT grp, basket_id, item_id FROM ({pairs}) p),
  th AS ({thresholds}),
  f1 AS (SELECT bi.grp, bi.item_id FROM bi JOIN th ON th.grp = bi.grp
         GROUP BY bi.grp, bi.item_id, th.m HAVING count(*) >= th.m),
  fb AS (SELECT bi.* FROM bi JOIN f1 ON f1.grp = bi.grp AND f1.item_id = bi.item_id),
  lv(grp, basket_id, items, last_item, k) AS (
    SELECT grp, basket_id, [item_id], item_id, 1 FROM fb
    UNION ALL
    SELECT x.grp, x.basket_id, list_append(x.items, fb.item_id), fb.item_id, x.k + 1
    FROM (SELECT lv.*, count(*) OVER (PARTITION BY grp, items) AS c FROM lv) x
    JOIN th ON th.grp = x.grp
    JOIN fb ON fb.grp = x.grp AND fb.basket_id = x.basket_id AND fb.item_id > x.last_item
    WHERE x.c >= th.m),
  mined AS (
    SELECT lv.grp, lv.items, lv.k, count(*) AS support_count
    FROM lv JOIN th ON th.grp = lv.grp
    GROUP BY lv.grp, lv.items, lv.k, th.m HAVING count(*) >= th.m)
SELECT {head}{render} AS itemset, CAST(k AS INTEGER) AS k, CAST(support_count AS BIGINT) AS support_count
FROM mined
"""


def landed_pairs(where: str = "TRUE") -> str:
    """Basket lines with both ids, as one ungrouped scope."""
    return f"SELECT 0 AS grp, basket_id, item_id FROM basket_items WHERE basket_id IS NOT NULL AND item_id IS NOT NULL AND {where}"


def single_threshold(pairs_sql: str, support: str, floor: int = 1) -> str:
    """``m = max(floor, ceil(N * s))`` over the baskets of ``pairs_sql``, in exact decimals."""
    return (
        f"SELECT 0 AS grp, greatest({floor}, CAST(ceil(count(DISTINCT basket_id) * CAST('{support}' AS DECIMAL(18,6))) AS BIGINT)) AS m "
        f"FROM ({pairs_sql}) q"
    )


def landed_itemsets_sql(support: str) -> str:
    pairs = landed_pairs()
    return mining_sql(pairs, single_threshold(pairs, support))


# Current basket header: latest updated_at, ties broken by status rank, then by the
# remaining columns in the order the Spark reduction compares them.
CURRENT_HEADER_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT b.*, row_number() OVER (
    PARTITION BY basket_id
    ORDER BY updated_at DESC,
      CASE status WHEN 'void' THEN 5 WHEN 'refunded' THEN 4 WHEN 'paid' THEN 3 WHEN 'abandoned' THEN 2 WHEN 'open' THEN 1 ELSE 0 END DESC,
      store_id DESC NULLS LAST, customer_id DESC NULLS LAST, channel DESC NULLS LAST, till_no DESC NULLS LAST,
      status DESC NULLS LAST, payment DESC NULLS LAST, opened_at DESC NULLS LAST, closed_at DESC NULLS LAST
  ) AS rn FROM baskets b) WHERE rn = 1
"""
