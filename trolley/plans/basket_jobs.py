"""Mining jobs over the landed basket lines, one per step of the algorithm.

Each job takes a Spark session and the folder holding the Parquet tables,
and returns a DataFrame.  The flagship, ``frequent_itemsets``, runs the
whole level-wise miner; the others expose one step each (basket assembly,
item counts, thresholds, subset enumeration, candidate generation and
pruning), so that a level of the miner can be inspected or rebuilt from
parts.  Parameters follow the shop's standard analysis: a minimum support of
1% of baskets, pairs for subset enumeration, triples for counting.

The ``*_SQL`` constants state the same results in DuckDB SQL over views
named after the tables; the tests compare both.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trolley.functions.itemsets import binomial, itemset_text, prefix
from trolley.operators import baskets as B
from trolley.operators import candidates as C
from trolley.operators import support as S
from trolley.plans.mining import as_itemset_rows, mine_itemsets
from trolley.plans.oracle import landed_itemsets_sql, landed_pairs, mining_sql, single_threshold
from trolley.session import broadcast_if_small, cut_lineage, table_path, write_table
from trolley.sources.tables import basket_lines, order_lines

SUPPORT = Decimal("0.01")
MIN_SUPPORT_GRID = ["0", "0.006", "0.01", "0.07", "0.3", "1"]


def _tx(spark: SparkSession, data_dir: str) -> DataFrame:
    return basket_lines(spark, data_dir)


def _min_count(tx: DataFrame, support=SUPPORT) -> int:
    from trolley.functions.itemsets import min_count_value

    return min_count_value(tx.select("basket_id").distinct().count(), support)


def _level(tx: DataFrame, k: int, support=SUPPORT) -> DataFrame:
    """Frequent k-itemsets (``items``, ``support_count``)."""
    mined = mine_itemsets(tx, support, max_size=k)
    return mined.where(F.col("k") == k).select("items", "support_count")


# ---------------------------------------------------------------- flagship


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every itemset in at least 1% of baskets, written as the ``frequent_itemsets`` table."""
    from trolley.plans.mining import frequent_itemsets as mine

    result = mine(_tx(spark, data_dir), SUPPORT)
    return write_table(result, "frequent_itemsets")


def frequent_itemsets_fpgrowth_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same itemsets mined again by FP-growth; an error if the two methods differ in any row."""
    from trolley.plans.mining import frequent_itemsets as mine

    tx = _tx(spark, data_dir)
    first, second = (cut_lineage(mine(tx, SUPPORT, method=method)) for method in ("levelwise", "fpgrowth"))
    if not first.exceptAll(second).unionByName(second.exceptAll(first)).isEmpty():
        raise RuntimeError("level-wise mining and FP-growth found different itemsets")
    return second


FREQUENT_ITEMSETS_SQL = landed_itemsets_sql("0.01")


# ---------------------------------------------------------------- baskets and counts


def build_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each basket's distinct items (ascending) and their number."""
    return B.build_baskets(_tx(spark, data_dir))


BUILD_BASKETS_SQL = """
SELECT basket_id, list_sort(list(DISTINCT item_id)) AS items, CAST(count(DISTINCT item_id) AS INTEGER) AS basket_size
FROM basket_items WHERE basket_id IS NOT NULL AND item_id IS NOT NULL GROUP BY basket_id
"""


def item_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of baskets holding each item."""
    return B.item_support(_tx(spark, data_dir))


ITEM_SUPPORT_SQL = """
SELECT item_id, count(DISTINCT basket_id) AS support_count
FROM basket_items WHERE basket_id IS NOT NULL AND item_id IS NOT NULL GROUP BY item_id
"""


def basket_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """N: the number of distinct baskets."""
    return B.basket_count(_tx(spark, data_dir))


BASKET_COUNT_SQL = """
SELECT count(DISTINCT basket_id) AS basket_count
FROM basket_items WHERE basket_id IS NOT NULL AND item_id IS NOT NULL
"""


def distinct_item_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of distinct items, which bounds the number of mining levels."""
    return B.distinct_item_count(_tx(spark, data_dir))


DISTINCT_ITEM_COUNT_SQL = """
SELECT count(DISTINCT item_id) AS item_count
FROM basket_items WHERE basket_id IS NOT NULL AND item_id IS NOT NULL
"""


def min_support_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact minimum counts for a grid of relative supports."""
    return B.min_support_counts(_tx(spark, data_dir), MIN_SUPPORT_GRID)


MIN_SUPPORT_COUNT_SQL = """
WITH n AS (SELECT count(DISTINCT basket_id) AS basket_count FROM basket_items
           WHERE basket_id IS NOT NULL AND item_id IS NOT NULL),
     s AS (SELECT CAST(unnest(['0', '0.006', '0.01', '0.07', '0.3', '1']) AS DECIMAL(10,6)) AS min_support)
SELECT s.min_support, n.basket_count,
       greatest(1, CAST(ceil(n.basket_count * s.min_support) AS BIGINT)) AS min_count
FROM s, n
"""


def frequent_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items held by at least 1% of baskets, with their support."""
    tx = _tx(spark, data_dir)
    return B.frequent_items(B.item_support(tx), _min_count(tx))


_M = single_threshold(landed_pairs(), "0.01")

FREQUENT_ITEMS_SQL = f"""
WITH th AS ({_M})
SELECT item_id, count(DISTINCT basket_id) AS support_count
FROM basket_items WHERE basket_id IS NOT NULL AND item_id IS NOT NULL
GROUP BY item_id HAVING count(DISTINCT basket_id) >= (SELECT m FROM th)
"""


def singleton_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The frequent one-item sets, in itemset form (level 1 of the result)."""
    tx = _tx(spark, data_dir)
    return B.singleton_itemsets(B.frequent_items(B.item_support(tx), _min_count(tx)))


SINGLETON_ITEMSETS_SQL = f"""
SELECT CAST(item_id AS VARCHAR) AS itemset, CAST(1 AS INTEGER) AS k, support_count FROM ({FREQUENT_ITEMS_SQL})
"""


def eligible_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baskets with at least three distinct items, the only ones that can hold a triple."""
    return B.eligible_baskets(B.build_baskets(_tx(spark, data_dir)), 3)


ELIGIBLE_BASKETS_SQL = f"SELECT * FROM ({BUILD_BASKETS_SQL}) WHERE basket_size >= 3"

_PAIRS_OF_BASKETS = """
WITH bi AS (SELECT DISTINCT basket_id, item_id FROM basket_items WHERE basket_id IS NOT NULL AND item_id IS NOT NULL)
SELECT a.basket_id, a.item_id AS i1, b.item_id AS i2
FROM bi a JOIN bi b ON a.basket_id = b.basket_id AND a.item_id < b.item_id
"""


def basket_subsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every item pair of every basket, one row per basket and pair."""
    subsets = B.basket_subsets(B.build_baskets(_tx(spark, data_dir)), 2)
    return subsets.select("basket_id", itemset_text(F.col("items")).alias("itemset"))


BASKET_SUBSETS_SQL = f"""
SELECT basket_id, CAST(i1 AS VARCHAR) || ',' || CAST(i2 AS VARCHAR) AS itemset FROM ({_PAIRS_OF_BASKETS})
"""


def subset_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of baskets holding each item pair that occurs at all."""
    subsets = B.basket_subsets(B.dealt_for_subsets(B.build_baskets(_tx(spark, data_dir)), 2), 2)
    return S.subset_support(subsets).select(itemset_text(F.col("items")).alias("itemset"), "support_count")


SUBSET_SUPPORT_SQL = f"""
SELECT CAST(i1 AS VARCHAR) || ',' || CAST(i2 AS VARCHAR) AS itemset, count(*) AS support_count
FROM ({_PAIRS_OF_BASKETS}) GROUP BY i1, i2
"""


def _trimmed_baskets(tx: DataFrame, m: int) -> DataFrame:
    """Baskets reduced to their frequent items; a frequent set has no other items."""
    freq = B.frequent_items(B.item_support(tx), m).select("item_id")
    freq, _ = broadcast_if_small(freq)
    return B.build_baskets(tx.join(freq, "item_id", "left_semi"))


def frequent_subsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item triples held by at least 1% of baskets, counted by enumerating basket subsets."""
    tx = _tx(spark, data_dir)
    m = _min_count(tx)
    counts = S.subset_support(B.basket_subsets(_trimmed_baskets(tx, m), 3))
    return S.frequent_subsets(counts, m).select(itemset_text(F.col("items")).alias("itemset"), "support_count")


_TRIPLES = """
WITH bi AS (SELECT DISTINCT basket_id, item_id FROM basket_items WHERE basket_id IS NOT NULL AND item_id IS NOT NULL)
SELECT a.item_id AS i1, b.item_id AS i2, c.item_id AS i3, count(*) AS support_count
FROM bi a JOIN bi b ON a.basket_id = b.basket_id AND a.item_id < b.item_id
          JOIN bi c ON c.basket_id = a.basket_id AND b.item_id < c.item_id
GROUP BY 1, 2, 3
"""

FREQUENT_SUBSETS_SQL = f"""
WITH th AS ({_M}), f1 AS (SELECT item_id FROM ({FREQUENT_ITEMS_SQL})),
     bi AS (SELECT DISTINCT basket_id, item_id FROM basket_items
            WHERE basket_id IS NOT NULL AND item_id IN (SELECT item_id FROM f1))
SELECT CAST(a.item_id AS VARCHAR) || ',' || CAST(b.item_id AS VARCHAR) || ',' || CAST(c.item_id AS VARCHAR) AS itemset,
       count(*) AS support_count
FROM bi a JOIN bi b ON a.basket_id = b.basket_id AND a.item_id < b.item_id
          JOIN bi c ON c.basket_id = a.basket_id AND b.item_id < c.item_id
GROUP BY a.item_id, b.item_id, c.item_id HAVING count(*) >= (SELECT m FROM th)
"""


# ---------------------------------------------------------------- candidates


def _render_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        itemset_text(F.col("left_items")).alias("left_itemset"), itemset_text(F.col("right_items")).alias("right_itemset")
    )


def prefix_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of frequent item pairs sharing their first item, the left's last item smaller."""
    return _render_pairs(C.prefix_join(_level(_tx(spark, data_dir), 2)))


def _l2_sql() -> str:
    pairs = landed_pairs()
    return f"""
SELECT i[1] AS a, i[2] AS b FROM (
  SELECT CAST(string_split(itemset, ',') AS BIGINT[]) AS i FROM ({mining_sql(pairs, single_threshold(pairs, '0.01'))}) WHERE k = 2)
"""


_L2 = _l2_sql()

PREFIX_JOIN_SQL = f"""
WITH l2 AS ({_L2})
SELECT CAST(x.a AS VARCHAR) || ',' || CAST(x.b AS VARCHAR) AS left_itemset,
       CAST(y.a AS VARCHAR) || ',' || CAST(y.b AS VARCHAR) AS right_itemset
FROM l2 x JOIN l2 y ON x.a = y.a AND x.b < y.b
"""


def extend_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triples formed from two frequent pairs sharing their first item, before pruning."""
    cands = C.extend_candidates(C.prefix_join(_level(_tx(spark, data_dir), 2)))
    return cands.select(itemset_text(F.col("items")).alias("itemset"), F.col("k").cast("int").alias("k"))


_JOINED3 = """
SELECT x.a AS i1, x.b AS i2, y.b AS i3 FROM l2 x JOIN l2 y ON x.a = y.a AND x.b < y.b
"""

EXTEND_CANDIDATES_SQL = f"""
WITH l2 AS ({_L2}), j AS ({_JOINED3})
SELECT CAST(i1 AS VARCHAR) || ',' || CAST(i2 AS VARCHAR) || ',' || CAST(i3 AS VARCHAR) AS itemset, CAST(3 AS INTEGER) AS k FROM j
"""


def _pruned3(tx: DataFrame) -> DataFrame:
    l2 = _level(tx, 2)
    return C.prune_candidates(C.extend_candidates(C.prefix_join(l2)), l2)


def prune_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined triples whose three pairs are all frequent."""
    return _pruned3(_tx(spark, data_dir)).select(itemset_text(F.col("items")).alias("itemset"), F.col("k").cast("int").alias("k"))


PRUNE_CANDIDATES_SQL = f"""
WITH l2 AS ({_L2}), j AS ({_JOINED3})
SELECT CAST(i1 AS VARCHAR) || ',' || CAST(i2 AS VARCHAR) || ',' || CAST(i3 AS VARCHAR) AS itemset, CAST(3 AS INTEGER) AS k
FROM j WHERE EXISTS (SELECT 1 FROM l2 WHERE l2.a = j.i2 AND l2.b = j.i3)
"""


def candidate_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """The size of the current candidates (3), or no row when there are none."""
    return C.candidate_level(_pruned3(_tx(spark, data_dir)))


CANDIDATE_LEVEL_SQL = f"SELECT DISTINCT k FROM ({PRUNE_CANDIDATES_SQL})"


def attach_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every basket paired with the current candidate level."""
    tx = _tx(spark, data_dir)
    return S.attach_level(B.build_baskets(tx), C.candidate_level(_pruned3(tx)))


ATTACH_LEVEL_SQL = f"""
SELECT b.basket_id, b.items, lv.k FROM ({BUILD_BASKETS_SQL}) b JOIN ({CANDIDATE_LEVEL_SQL}) lv ON TRUE
"""


def frequent_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pruned triple candidates found among the frequent counted triples, with support."""
    tx = _tx(spark, data_dir)
    m = _min_count(tx)
    counts = S.frequent_subsets(S.subset_support(B.basket_subsets(_trimmed_baskets(tx, m), 3)), m)
    found = S.frequent_candidates(counts, _pruned3(tx))
    return found.select(itemset_text(F.col("items")).alias("itemset"), F.lit(3).alias("k"), "support_count")


FREQUENT_CANDIDATES_SQL = f"""
SELECT f.itemset, CAST(3 AS INTEGER) AS k, f.support_count
FROM ({FREQUENT_SUBSETS_SQL}) f JOIN ({PRUNE_CANDIDATES_SQL}) p ON p.itemset = f.itemset
"""


def generate_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-item candidates from the frequent triples: join on the shared prefix, extend, prune."""
    l3 = _level(_tx(spark, data_dir), 3)
    cands = C.generate_candidates(l3)
    return cands.select(itemset_text(F.col("items")).alias("itemset"), F.col("k").cast("int").alias("k"))


def _l3_sql() -> str:
    pairs = landed_pairs()
    return f"""
SELECT i[1] AS a, i[2] AS b, i[3] AS c FROM (
  SELECT CAST(string_split(itemset, ',') AS BIGINT[]) AS i FROM ({mining_sql(pairs, single_threshold(pairs, '0.01'))}) WHERE k = 3)
"""


GENERATE_CANDIDATES_SQL = f"""
WITH l3 AS ({_l3_sql()}),
     j AS (SELECT x.a, x.b, x.c, y.c AS d FROM l3 x JOIN l3 y ON x.a = y.a AND x.b = y.b AND x.c < y.c)
SELECT CAST(a AS VARCHAR) || ',' || CAST(b AS VARCHAR) || ',' || CAST(c AS VARCHAR) || ',' || CAST(d AS VARCHAR) AS itemset,
       CAST(4 AS INTEGER) AS k
FROM j
WHERE EXISTS (SELECT 1 FROM l3 WHERE l3.a = j.a AND l3.b = j.c AND l3.c = j.d)
  AND EXISTS (SELECT 1 FROM l3 WHERE l3.a = j.b AND l3.b = j.c AND l3.c = j.d)
"""


# ---------------------------------------------------------------- level statistics


def level_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per level k >= 2: joined and pruned candidates, eligible baskets, subset rows, frequent sets.

    Runs until the first level with no frequent set, that level included.
    All levels are processed together: the prefix join keys on prefix arrays,
    which only match between sets of one size.
    """
    tx = _tx(spark, data_dir)
    mined = mine_itemsets(tx, SUPPORT).select("items", "k", "support_count")
    kmax = mined.agg(F.max("k")).first()[0] or 1  # without frequent items, level 2 is the first without a frequent set
    levels = spark.range(2, kmax + 2).select(F.col("id").cast("int").alias("k"))
    sizes = B.build_baskets(tx).groupBy("basket_size").agg(F.count("*").alias("n"))
    per_group = mined.groupBy("k", prefix(F.col("items")).alias("p")).agg(F.count("*").alias("g"))
    joined = per_group.groupBy((F.col("k") + 1).alias("k")).agg(
        F.sum(F.col("g") * (F.col("g") - 1) / 2).cast("long").alias("joined")
    )
    pruned = C.generate_candidates(mined.select("items")).groupBy(F.size("items").alias("k")).agg(
        F.count("*").alias("pruned")
    )
    # Baskets by size against the levels: a range join of two small aggregates.
    eligible = (
        levels.join(sizes, F.col("basket_size") >= F.col("k"))
        .groupBy("k")
        .agg(
            F.sum("n").cast("long").alias("eligible_baskets"),
            F.sum(F.col("n") * binomial(F.col("basket_size"), F.col("k"))).cast("long").alias("subset_rows"),
        )
    )
    freq = mined.groupBy("k").agg(F.count("*").alias("frequent"))
    return (
        levels.join(joined, "k", "left")
        .join(pruned, "k", "left")
        .join(eligible, "k", "left")
        .join(freq, "k", "left")
        .select(
            "k",
            *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("joined", "pruned", "eligible_baskets", "subset_rows", "frequent")],
        )
    )


# ---------------------------------------------------------------- output


def write_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent itemsets rendered as text lines ``itemset<TAB>k`` and written as a text folder."""
    from trolley.plans.mining import frequent_itemsets as mine
    from trolley.sources.feed import write_itemset_lines

    path = table_path(spark, "itemset_lines")
    write_itemset_lines(mine(_tx(spark, data_dir), SUPPORT), path)
    return spark.read.text(path).withColumnRenamed("value", "line")


WRITE_ITEMSETS_SQL = f"SELECT itemset || chr(9) || CAST(k AS VARCHAR) AS line FROM ({FREQUENT_ITEMSETS_SQL})"


# ---------------------------------------------------------------- order lines


def order_part_group_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of 20 part groups are ordered together (at least 0.6% of orders)."""
    return as_itemset_rows(mine_itemsets(order_lines(spark, data_dir, fold=20), Decimal("0.006")))


def order_part_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of individual parts ordered together in at least 0.02% of orders."""
    return as_itemset_rows(mine_itemsets(order_lines(spark, data_dir), Decimal("0.0002")))


def _order_sql(item: str, support: str) -> str:
    pairs = f"SELECT 0 AS grp, l_orderkey AS basket_id, {item} AS item_id FROM lineitem WHERE l_orderkey IS NOT NULL AND l_partkey IS NOT NULL"
    return mining_sql(pairs, single_threshold(pairs, support))


ORDER_PART_GROUP_ITEMSETS_SQL = _order_sql("l_partkey % 20", "0.006")
ORDER_PART_ITEMSETS_SQL = _order_sql("l_partkey", "0.0002")
