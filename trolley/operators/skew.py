"""Joins that split hot keys over several tasks.

An equi-join sends every row of one key to one task.  When a key is hot (one
prefix shared by a third of all itemsets, say) that task does most of the
work.  ``spread_join`` measures the key sizes on the right side first, then
for each hot key replicates its right rows into ``b`` buckets and sends every
left row of that key to one bucket chosen by a hash.  Every left row still
meets every right row of its key exactly once, so inner, left-semi, left-anti
and left-outer joins keep their meaning while the hot key's work is split
``b`` ways.  Cold keys get one bucket and behave like a plain join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trolley.session import broadcast_if_small

# A key with more right-side rows than this is split into buckets of about
# this many rows each.
HOT_KEY_ROWS = 50_000


def spread_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    left_spread: Column,
    hot_key_rows: int = HOT_KEY_ROWS,
    right_rows: int | None = None,
) -> DataFrame:
    """Join ``left`` to ``right`` on ``keys``, splitting hot keys over buckets.

    ``left_spread`` is an expression over ``left`` (typically a hash of a
    unique column) used to assign a left row to a bucket of its key.
    ``right_rows``, when known, skips the key-size pass if no key can be hot.
    """
    keys = list(keys)
    if right_rows is not None and right_rows <= hot_key_rows:
        # No key can exceed the threshold when the whole side is below it.
        return left.join(right, keys, how)
    sizes = right.groupBy(*keys).agg(F.count("*").alias("_rows"))
    # At most |right| / hot_key_rows keys can be hot, so this table is bounded
    # by the data size divided by the threshold; its count is checked below.
    hot = sizes.where(F.col("_rows") > hot_key_rows).select(
        *keys, F.ceil(F.col("_rows") / F.lit(hot_key_rows)).cast("int").alias("_buckets")
    )
    hot, _ = broadcast_if_small(hot)
    left_b = (
        left.join(hot, keys, "left")
        .withColumn("_bucket", F.coalesce(F.pmod(left_spread, F.col("_buckets")), F.lit(0)).cast("int"))
        .drop("_buckets")
    )
    right_b = (
        right.join(hot, keys, "left")
        .withColumn("_bucket", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_buckets"), F.lit(1)) - 1)))
        .drop("_buckets")
    )
    return left_b.join(right_b, [*keys, "_bucket"], how).drop("_bucket")
