"""Support counting: attach the level, count subsets, apply the threshold."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trolley.session import broadcast_if_small


def attach_level(baskets: DataFrame, level: DataFrame) -> DataFrame:
    """Pair every basket with the current level ``k``.

    ``level`` is the output of ``candidate_level``: an ungrouped aggregate, so
    it has at most one row.  That single value is read and attached as a
    literal, which lets Catalyst fold it into the subset enumeration; with no
    row the result is empty.
    """
    row = level.select("k").limit(1).collect()
    if not row:
        return baskets.select("basket_id", "items", F.lit(None).cast("int").alias("k")).limit(0)
    return baskets.select("basket_id", "items", F.lit(int(row[0]["k"])).alias("k"))


def subset_support(subsets: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count the baskets holding each subset (rows are one per basket and subset).

    ``count`` is aggregated map-side first, so a subset held by a third of
    all baskets still reaches the shuffle as one row per partition.
    """
    g = list(group_cols)
    return subsets.groupBy(*g, "items").agg(F.count("*").alias("support_count"))


def frequent_subsets(counts: DataFrame, min_count) -> DataFrame:
    """Keep counted subsets reaching the minimum count (inclusive)."""
    m = F.lit(min_count) if isinstance(min_count, int) else min_count
    return counts.where(F.col("support_count") >= m)


def frequent_candidates(counts: DataFrame, candidates: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Keep the counted subsets that are candidates, with their support."""
    g = list(group_cols)
    cands, _ = broadcast_if_small(candidates.select(*g, "items").distinct())
    return counts.join(cands, [*g, "items"], "left_semi")
