"""Jobs over the legacy export feed (the ``feed_lines`` table).

``mine_feed_files`` is the feed's end-to-end job: parse every export file
strictly, mine the accepted baskets at 1% support and write the itemsets as
text.  The others validate the feed: accepted rows, a quarantine of bad
lines with reasons, and a per-file report.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from trolley.plans.mining import as_itemset_rows, mine_itemsets
from trolley.plans.oracle import mining_sql, single_threshold
from trolley.session import table_path, write_table
from trolley.sources import feed
from trolley.sources.tables import basket_lines, read_table

SUPPORT = Decimal("0.01")


def _classified(spark: SparkSession, data_dir: str) -> DataFrame:
    # Rows sharing (file_name, line_no) are copies of one line; keep one.
    lines = read_table(spark, data_dir, "feed_lines", ["file_name", "line_no", "line"]).dropDuplicates(["file_name", "line_no"])
    return feed.classify_lines(lines)


def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Basket and item rows of the export files that have no bad line."""
    return feed.accepted_rows(_classified(spark, data_dir))


def quarantine_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bad export line with its reason, written as the ``feed_quarantine`` table."""
    return write_table(feed.bad_lines(_classified(spark, data_dir)), "feed_quarantine")


def feed_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per export file: accepted or not, and its empty, bad and valid line counts."""
    return feed.file_report(_classified(spark, data_dir))


def mine_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine the accepted export files at 1% support and write ``itemset<TAB>k`` text lines.

    Returns the mined rows; the text folder ``feed_itemsets`` holds one line
    per row.  No accepted line gives an empty folder and no rows.
    """
    tx = feed.accepted_rows(_classified(spark, data_dir)).select("basket_id", "item_id")
    result = as_itemset_rows(mine_itemsets(tx, SUPPORT))
    feed.write_itemset_lines(result, table_path(spark, "feed_itemsets"))
    return result


def combined_source_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine the landed lines and the accepted export files together at 1% support."""
    landed = basket_lines(spark, data_dir)
    exported = feed.accepted_rows(_classified(spark, data_dir)).select("basket_id", "item_id")
    return as_itemset_rows(mine_itemsets(landed.unionByName(exported), SUPPORT))


# ------------------------------------------------------------------ DuckDB statements of the same rules

CLASSIFIED_FEED_SQL = r"""
WITH c AS (
  SELECT file_name, line_no, line,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS t
  FROM feed_lines),
f AS (SELECT *, string_split(t, chr(9)) AS fields FROM c)
SELECT file_name, line_no, line, t = '' AS is_empty,
  CASE WHEN t = '' THEN NULL
       WHEN len(fields) <> 2 THEN 'field_count'
       WHEN list_contains(fields, '') THEN 'empty_field'
       WHEN NOT (regexp_full_match(fields[1], '-?[0-9]+') AND regexp_full_match(fields[2], '-?[0-9]+')) THEN 'not_integer'
       WHEN TRY_CAST(fields[1] AS BIGINT) IS NULL OR TRY_CAST(fields[2] AS BIGINT) IS NULL THEN 'out_of_range'
  END AS reason,
  TRY_CAST(fields[1] AS BIGINT) AS basket_id, TRY_CAST(fields[2] AS BIGINT) AS item_id
FROM f
"""

READ_TRANSACTIONS_SQL = f"""
WITH c AS ({CLASSIFIED_FEED_SQL})
SELECT file_name, CAST(line_no AS BIGINT) AS line_no, basket_id, item_id FROM c
WHERE NOT is_empty AND reason IS NULL
  AND file_name NOT IN (SELECT file_name FROM c WHERE reason IS NOT NULL)
"""

QUARANTINE_FEED_LINES_SQL = f"""
SELECT file_name, CAST(line_no AS BIGINT) AS line_no, line, reason FROM ({CLASSIFIED_FEED_SQL}) WHERE reason IS NOT NULL
"""

FEED_FILE_REPORT_SQL = f"""
SELECT file_name, count(*) AS lines,
  count(*) FILTER (WHERE is_empty) AS empty_lines,
  count(*) FILTER (WHERE reason IS NOT NULL) AS bad_lines,
  count(*) FILTER (WHERE NOT is_empty AND reason IS NULL) AS valid_lines,
  count(*) FILTER (WHERE reason IS NOT NULL) = 0 AS accepted,
  CAST(min(line_no) FILTER (WHERE reason IS NOT NULL) AS BIGINT) AS first_bad_line,
  count(DISTINCT basket_id) FILTER (WHERE NOT is_empty AND reason IS NULL) AS baskets
FROM ({CLASSIFIED_FEED_SQL}) GROUP BY file_name
"""

_FEED_PAIRS = f"SELECT 0 AS grp, basket_id, item_id FROM ({READ_TRANSACTIONS_SQL}) r"

MINE_FEED_FILES_SQL = mining_sql(_FEED_PAIRS, single_threshold(_FEED_PAIRS, "0.01"))

_COMBINED_PAIRS = (
    "SELECT 0 AS grp, basket_id, item_id FROM basket_items WHERE basket_id IS NOT NULL AND item_id IS NOT NULL "
    f"UNION ALL {_FEED_PAIRS}"
)

COMBINED_SOURCE_ITEMSETS_SQL = mining_sql(_COMBINED_PAIRS, single_threshold(_COMBINED_PAIRS, "0.01"))
