"""Item recommendations from association rules, and how well they recover hidden items.

Rules are learned on baskets opened before November 2026 and applied to the
baskets opened from then on.  Matching a basket to the rules whose
antecedent it contains is the miner's own per-basket expansion
(``contained_itemsets``): it lists the frequent sets each basket holds, so
no basket is ever paired with every rule.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trolley.functions.itemsets import micros_of
from trolley.operators import headers as H
from trolley.plans.mining import contained_itemsets, mine_with_basket_count
from trolley.plans.oracle import CURRENT_HEADER_SQL, mining_sql
from trolley.plans.summary_jobs import association_rules
from trolley.session import cut_lineage
from trolley.sources.tables import basket_lines, read_table

TRAIN_END = micros_of(2026, 11, 1)
SUPPORT = Decimal("0.005")
MIN_CONFIDENCE = 0.2
TOP = 3


def _split(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(training pairs, test pairs) by the current header's opening time; headerless baskets in neither."""
    current = H.current_headers(read_table(spark, data_dir, "baskets", H.HEADER_COLUMNS)).select("basket_id", "opened_at")
    pairs = basket_lines(spark, data_dir).distinct().join(current, "basket_id")
    train = pairs.where(F.unix_micros("opened_at") < TRAIN_END).select("basket_id", "item_id")
    test = pairs.where(F.unix_micros("opened_at") >= TRAIN_END).select("basket_id", "item_id")
    return train, test


def learn_rules(train: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Frequent itemsets of the training baskets and the rules drawn from them."""
    mined, n = mine_with_basket_count(train, SUPPORT)
    mined = cut_lineage(mined)
    rules = cut_lineage(association_rules(mined, n or 1, MIN_CONFIDENCE))
    return mined, rules


def recommend(baskets: DataFrame, mined: DataFrame, rules: DataFrame, top: int = TOP) -> DataFrame:
    """Best ``top`` items to add to each basket: ``basket_id, rank, item_id, score``.

    A candidate is a consequent not in the basket of a rule whose antecedent
    the basket contains; its score is the best such rule's confidence.
    """
    held = contained_itemsets(baskets, mined.select("items")).withColumnRenamed("items", "antecedent_items")
    cands = held.join(rules.select("antecedent_items", "consequent", "confidence"), "antecedent_items")
    cands = cands.join(
        baskets.select("basket_id", F.col("item_id").alias("consequent")), ["basket_id", "consequent"], "left_anti"
    )
    best = cands.groupBy("basket_id", F.col("consequent").alias("item_id")).agg(F.max("confidence").alias("score"))
    # A basket's candidates are bounded by the number of distinct consequents.
    w = Window.partitionBy("basket_id").orderBy(F.desc("score"), F.asc("item_id"))
    return best.select("basket_id", F.row_number().over(w).cast("int").alias("rank"), "item_id", "score").where(
        F.col("rank") <= top
    )


def recommend_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to three suggested items for each basket opened from November 2026."""
    train, test = _split(spark, data_dir)
    mined, rules = learn_rules(train)
    return recommend(test, mined, rules)


def recommendation_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of test baskets whose largest item id, hidden, is among the top three suggestions."""
    train, test = _split(spark, data_dir)
    mined, rules = learn_rules(train)
    sizes = test.groupBy("basket_id").agg(F.count("*").alias("n"), F.max("item_id").alias("hidden"))
    eligible = sizes.where(F.col("n") >= 2)
    remaining = test.join(eligible.select("basket_id", "hidden"), "basket_id").where(F.col("item_id") != F.col("hidden"))
    recs = recommend(remaining.select("basket_id", "item_id"), mined, rules)
    hits = recs.join(eligible, "basket_id").where(F.col("item_id") == F.col("hidden")).select("basket_id").distinct()
    n_test = eligible.count()
    n_hits = hits.count()
    rate = float(n_hits) / n_test if n_test else None
    return spark.createDataFrame([(n_test, n_hits, rate)], "test_baskets bigint, hits bigint, hit_rate double")


# ------------------------------------------------------------------ DuckDB statements

_SPLIT = f"""
WITH cur AS ({CURRENT_HEADER_SQL})
SELECT DISTINCT bi.basket_id, bi.item_id, cur.opened_at < TIMESTAMPTZ '2026-11-01 00:00:00+00' AS is_train
FROM basket_items bi JOIN cur ON cur.basket_id = bi.basket_id
WHERE bi.basket_id IS NOT NULL AND bi.item_id IS NOT NULL
"""
_TRAIN = f"SELECT 0 AS grp, basket_id, item_id FROM ({_SPLIT}) s WHERE is_train"
_MINED = mining_sql(
    _TRAIN,
    f"SELECT 0 AS grp, greatest(1, CAST(ceil(count(DISTINCT basket_id) * CAST('0.005' AS DECIMAL(18,6))) AS BIGINT)) AS m FROM ({_TRAIN}) q",
)
_RULES = f"""
WITH f AS (SELECT *, CAST(string_split(itemset, ',') AS BIGINT[]) AS items FROM ({_MINED})),
     r AS (SELECT x.items, x.support_count, unnest(x.items) AS c FROM f x WHERE x.k >= 2),
     ra AS (SELECT list_filter(items, lambda e: e <> c) AS a, c, support_count FROM r)
SELECT ra.a, ra.c, ra.support_count / fa.support_count AS confidence
FROM ra JOIN f fa ON fa.items = ra.a
WHERE ra.support_count / fa.support_count >= 0.2
"""


def _recommend_sql(baskets: str) -> str:
    return f"""
WITH rules AS ({_RULES}),
     b AS ({baskets}),
     cand AS (SELECT b.basket_id, rules.c AS item_id, max(rules.confidence) AS score
              FROM b JOIN rules ON list_has_all(b.items, rules.a) AND NOT list_contains(b.items, rules.c)
              GROUP BY b.basket_id, rules.c),
     ranked AS (SELECT basket_id, CAST(row_number() OVER (PARTITION BY basket_id ORDER BY score DESC, item_id) AS INTEGER) AS rank,
                       item_id, score FROM cand)
SELECT * FROM ranked WHERE rank <= 3
"""


RECOMMEND_ITEMS_SQL = _recommend_sql(f"SELECT basket_id, list(item_id) AS items FROM ({_SPLIT}) s WHERE NOT is_train GROUP BY basket_id")

_HELD_OUT = f"""
SELECT basket_id, list_filter(items, lambda e: e <> hidden) AS items, hidden FROM (
  SELECT basket_id, list(item_id) AS items, max(item_id) AS hidden, count(*) AS n
  FROM ({_SPLIT}) s WHERE NOT is_train GROUP BY basket_id) WHERE n >= 2
"""

RECOMMENDATION_HIT_RATE_SQL = f"""
WITH recs AS ({_recommend_sql(f"SELECT basket_id, items FROM ({_HELD_OUT}) h")}),
     h AS ({_HELD_OUT}),
     hits AS (SELECT count(DISTINCT h.basket_id) AS hits FROM h JOIN recs ON recs.basket_id = h.basket_id AND recs.item_id = h.hidden)
SELECT (SELECT count(*) FROM h) AS test_baskets, (SELECT hits FROM hits) AS hits,
       CASE WHEN (SELECT count(*) FROM h) = 0 THEN NULL ELSE (SELECT hits FROM hits) / (SELECT count(*) FROM h) END AS hit_rate
"""
