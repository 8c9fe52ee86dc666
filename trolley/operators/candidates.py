"""Apriori candidate generation: prefix join, extension and pruning.

Frequent k-itemsets arrive as a DataFrame with an ``items`` column (sorted,
distinct) and optional grouping columns.  Sets of different sizes may share
one frame: the join key is the prefix array, and prefixes of different
lengths never compare equal.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trolley.functions.itemsets import drop_each, last_item, prefix
from trolley.operators.skew import spread_join
from trolley.session import broadcast_if_small


def prefix_join(frequent: DataFrame, group_cols: Sequence[str] = (), rows: int | None = None) -> DataFrame:
    """Pair itemsets sharing all but their last item, the left's last item smaller.

    Returns ``left_items`` and ``right_items``.  A prefix shared by many sets
    (at k = 1 every set shares the empty prefix) is split over several tasks
    by ``spread_join``; the output is exactly the pairs either way.
    """
    g = list(group_cols)
    left = frequent.select(*g, prefix(F.col("items")).alias("prefix"), F.col("items").alias("left_items"))
    right = frequent.select(*g, prefix(F.col("items")).alias("prefix"), F.col("items").alias("right_items"))
    joined = spread_join(left, right, [*g, "prefix"], "inner", F.xxhash64("left_items"), right_rows=rows)
    return joined.where(last_item(F.col("left_items")) < last_item(F.col("right_items"))).select(
        *g, "left_items", "right_items"
    )


def extend_candidates(pairs: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Merge each joined pair into one candidate: the left set plus the right's last item."""
    g = list(group_cols)
    items = F.concat(F.col("left_items"), F.array(last_item(F.col("right_items"))))
    return pairs.select(*g, items.alias("items"), F.size(items).alias("k"))


def prune_candidates(
    candidates: DataFrame, frequent: DataFrame, group_cols: Sequence[str] = (), frequent_rows: int | None = None
) -> DataFrame:
    """Keep candidates all of whose one-smaller subsets are frequent.

    Each candidate's subsets are exploded and anti-joined with the frequent
    sets; a candidate with any missing subset is then anti-joined away.  The
    frequent side is broadcast only after its size is checked.
    """
    g = list(group_cols)
    subs = candidates.select(*g, "items", F.explode(drop_each(F.col("items"))).alias("sub"))
    freq = frequent.select(*g, F.col("items").alias("sub"))
    freq, _ = broadcast_if_small(freq, frequent_rows)
    missing = subs.join(freq, [*g, "sub"], "left_anti").select(*g, "items").distinct()
    return candidates.join(missing, [*g, "items"], "left_anti")


def generate_candidates(frequent: DataFrame, group_cols: Sequence[str] = (), rows: int | None = None) -> DataFrame:
    """Candidates of size k+1 from frequent k-itemsets: join, extend, prune.

    ``rows`` is the number of frequent sets when already known.
    """
    g = list(group_cols)
    cands = extend_candidates(prefix_join(frequent, g, rows), g)
    return prune_candidates(cands, frequent, g, rows)


def joined_candidate_count(frequent: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """How many pairs the prefix join would produce, without producing them.

    Within a prefix group of g sets there are g(g-1)/2 pairs, so the count is
    an aggregate over group sizes.
    """
    g = list(group_cols)
    sizes = frequent.groupBy(*g, prefix(F.col("items")).alias("prefix")).agg(F.count("*").alias("n"))
    return sizes.agg(F.coalesce(F.sum(F.col("n") * (F.col("n") - 1) / 2), F.lit(0)).cast("long").alias("joined"))


def candidate_level(candidates: DataFrame) -> DataFrame:
    """The common size k of the candidates: one row, or no row when there are none."""
    return candidates.agg(F.max("k").cast("int").alias("k")).where(F.col("k").isNotNull())
