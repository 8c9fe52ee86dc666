"""Frequent itemset mining, level by level, as Spark joins and aggregations.

``mine_itemsets`` is the engine behind every mining job.  It follows Apriori
(Agrawal and Srikant, 1994) with the per-basket bookkeeping of AprioriTid:

1. Baskets are built once (``collect_set`` per basket, combined map-side).
2. Level 1 counts items; the threshold gives L1.  Baskets are trimmed to
   their frequent items.
3. A basket's frequent (k-1)-sets are kept grouped by prefix: one row per
   basket and (k-2)-item prefix, holding the sorted last items that complete
   it to a frequent set the basket contains.  Level k runs Apriori's prefix
   join inside each such row: every pair of last items a < b gives the
   k-set prefix + [a, b].  This is the global candidate join restricted to
   what the basket holds, so it needs no candidate table, and its work is
   exactly the number of sets it emits.  A set counted in at least m baskets
   is frequent by definition, so no pruning pass is needed for exactness.
4. Counting is a ``groupBy(items).count()`` with map-side partial
   aggregation, so a hot itemset (the carrier bag with anything) reaches the
   shuffle as one row per partition, never as a group in one task.
5. A state row of the next level is a prefix + [a] with the items after a,
   cut down to those that complete a frequent set.  The frequent last items of
   each prefix are joined as one array, so a basket's sets are listed once, to
   count them, and never again; while those arrays are small enough to
   broadcast, the only exchange per level is the (partially aggregated) count.  An array is short: at a support s, about the size of a
   basket divided by s at most, whatever the number of baskets.  Groups with
   fewer than two last items drop out, so the working set shrinks every level.

Each level's basket state is written to the reliable checkpoint folder, which
cuts the lineage: a lost executor replays one level, not the whole loop.  Each
level's frequent sets are written there too, so they are counted once: the
next state and every reader of the result use the written rows.  Basket states
are deleted as soon as the next one is written.

Grouping columns mine independent scopes in one pass: every key, count and
threshold includes them, so a store's result never depends on another's.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trolley.functions.itemsets import itemset_text, last_item, prefix, min_count_col, min_count_value, parse_support
from trolley.operators.baskets import build_baskets
from trolley.session import BROADCAST_ROW_LIMIT, broadcast_if_small, cut_lineage, release


def thresholds_for(scope: DataFrame, min_support, group_cols: Sequence[str] = (), floor: int = 1) -> DataFrame:
    """Per-group ``basket_count`` N and ``min_count`` = max(floor, ceil(N*s)), exactly."""
    g = list(group_cols)
    s = parse_support(min_support)
    return (
        scope.select(*g, "basket_id")
        .distinct()
        .groupBy(*g)
        .agg(F.count("*").alias("basket_count"))
        .withColumn("min_count", min_count_col(F.col("basket_count"), s, floor))
    )


def _empty_result(tx: DataFrame, group_cols: Sequence[str], item_col: str) -> DataFrame:
    fields = [tx.schema[c] for c in group_cols]
    item_type = tx.schema[item_col].dataType
    schema = T.StructType(
        [
            *fields,
            T.StructField("items", T.ArrayType(item_type, False), False),
            T.StructField("k", T.IntegerType(), False),
            T.StructField("support_count", T.LongType(), False),
        ]
    )
    return tx.sparkSession.createDataFrame([], schema)


class _Threshold:
    """Applies the per-scope minimum count (and optional maximum size)."""

    def __init__(
        self,
        group_cols: Sequence[str],
        min_count: int | Column | None,
        table: DataFrame | None,
        max_size: int | None,
        restrict: DataFrame | None = None,
        broadcast_rows: int = BROADCAST_ROW_LIMIT,
    ):
        self.g = list(group_cols)
        self.min_count = min_count
        self.table = table
        self.max_size = max_size
        self.restrict = None
        if restrict is not None:
            allowed = cut_lineage(restrict.select(*self.g, "items", F.size("items").alias("_k")).distinct())
            self.restrict, _ = broadcast_if_small(allowed, None, broadcast_rows)
        if table is not None:
            cols = [*self.g, "min_count"] + (["max_size"] if "max_size" in table.columns else [])
            # One row per scope; written once, joined lazily (adaptive
            # execution broadcasts it after measuring it).
            self.table = cut_lineage(table.select(*cols))

    def apply(self, counts: DataFrame, k: int) -> DataFrame:
        if self.table is None:
            out = counts.where(F.col("support_count") >= F.lit(self.min_count))
        else:
            out = counts.join(self.table, self.g, "inner").where(F.col("support_count") >= F.col("min_count"))
            if "max_size" in self.table.columns:
                out = out.where(F.col("max_size").isNull() | (F.col("max_size") >= F.lit(k)))
        if self.restrict is not None:
            out = out.join(self.restrict.where(F.col("_k") == k).drop("_k"), [*self.g, "items"], "left_semi")
        return out.select(*self.g, "items", "support_count")


def mine_itemsets(tx: DataFrame, min_support=None, **options) -> DataFrame:
    """Every frequent itemset of ``tx``: grouping columns, ``items``, ``k``, ``support_count``.

    See ``mine_with_basket_count`` for the options.
    """
    return mine_with_basket_count(tx, min_support, **options)[0]


def mine_with_basket_count(
    tx: DataFrame,
    min_support=None,
    *,
    group_cols: Sequence[str] = (),
    item_col: str = "item_id",
    scope: DataFrame | None = None,
    thresholds: DataFrame | None = None,
    min_count_floor: int = 1,
    max_size: int | None = None,
    method: str = "levelwise",
    broadcast_rows: int = BROADCAST_ROW_LIMIT,
    min_count: int | Column | None = None,
    restrict: DataFrame | None = None,
    apart: DataFrame | None = None,
) -> tuple[DataFrame, int | None]:
    """Every frequent itemset of ``tx``, and N when a single scope is mined by support.

    Returns ``(itemsets, n)``: itemsets has the grouping columns, ``items``,
    ``k`` and ``support_count``; ``n`` is the number of baskets in the scope
    when it was counted (ungrouped, threshold from ``min_support``), else None.

    ``tx`` holds ``basket_id`` and ``item_col`` (non-null) plus the grouping
    columns.  If ``item_col`` is an array, each row is a whole basket and holds
    its distinct items in ascending order; the caller has written them.  N
    counts the baskets of ``scope`` (default: the baskets of ``tx``), so
    baskets left without items still count.  Either
    ``min_support`` (a fraction, validated and used exactly) or a
    ``thresholds`` table (grouping columns, ``min_count``, optional
    ``max_size``) sets the threshold.  ``method="fpgrowth"`` runs MLlib's
    parallel FP-growth instead (ungrouped only), as a cross-check.

    ``min_count`` sets an absolute threshold directly.  It may be a column
    over ``items``, if a set is never asked for less than the same set
    without its last or its last but one item.  ``restrict`` (grouping
    columns and ``items``) limits every level to the listed sets; it must
    hold every set the level-wise join needs to build the sets of interest
    (see ``count_itemsets``).  ``apart`` (``a``, ``b``, with a < b) lists
    pairs of items that may not share a set.
    """
    g = list(group_cols)
    built = None
    if isinstance(tx.schema[item_col].dataType, T.ArrayType):
        built = tx.select(*g, "basket_id", F.col(item_col).alias("items"))
        tx = tx.withColumn(item_col, F.explode(item_col))
    tx = tx.select(*g, "basket_id", F.col(item_col).alias("item"))
    default_scope = scope is None
    if default_scope:
        scope = tx.select(*g, "basket_id")
    if thresholds is None and min_count is None:
        if min_support is None:
            raise ValueError("give min_support, min_count or a thresholds table")
        s = parse_support(min_support)
    spark = tx.sparkSession
    empty = _empty_result(tx.withColumnRenamed("item", item_col), g, item_col)

    if method not in ("levelwise", "fpgrowth"):
        raise ValueError(f"unknown mining method {method!r}")
    if method == "fpgrowth":
        if g:
            raise ValueError("the FP-growth method mines one scope; use the level-wise method with groups")
        if min_count is None:
            n = scope.select("basket_id").distinct().count()
            if n == 0:
                return empty, 0
            min_count = min_count_value(n, s, min_count_floor)
        else:
            n = max(1, scope.select("basket_id").distinct().count())
        return _fpgrowth(tx, n, min_count, max_size), n

    n = None
    # Baskets are written once: they feed level 1 and the first basket state.
    baskets = built
    if built is None:
        baskets = cut_lineage(build_baskets(tx, g, "item").select(*g, "basket_id", "items"), bucket_by=[*g, "basket_id"])
    if thresholds is None and min_count is None and g:
        # Per-scope N: with the default scope, read from the basket table just
        # written (one row per scope and basket) instead of the source.
        thresholds = thresholds_for(baskets if default_scope else scope, s, g, min_count_floor)
    elif thresholds is None and min_count is None:
        # With the default scope N is the number of baskets, a metadata count
        # of the file just written.
        n = baskets.count() if default_scope else scope.select("basket_id").distinct().count()
        if n == 0:
            return empty, 0
        min_count = min_count_value(n, s, min_count_floor)
    thr = _Threshold(g, min_count, thresholds, max_size, restrict, broadcast_rows)

    counts1 = (
        baskets.select(*g, F.explode("items").alias("item"))
        .groupBy(*g, "item")
        .agg(F.count("*").alias("support_count"))
        .select(*g, F.array("item").alias("items"), "support_count")
    )
    level = cut_lineage(thr.apply(counts1, 1))
    levels = [level]
    if max_size is not None and max_size <= 1:
        release(baskets)
        return _finish(levels, g), n

    # Baskets trimmed to their frequent items form the first prefix groups:
    # the empty prefix with every frequent item of the basket.
    # The baskets are bucketed by basket id, so this regrouping is local and
    # the trimmed state is left lazy: it is rebuilt inside the level-2 jobs.
    freq_items = level.select(*g, F.element_at("items", 1).alias("item"))
    state = (
        baskets.select(*g, "basket_id", F.explode("items").alias("item"))
        .join(freq_items, [*g, "item"], "left_semi")
        .groupBy(*g, "basket_id")
        .agg(F.array_sort(F.collect_list("item")).alias("lasts"))
        .where(F.size("lasts") >= 2)
        .select(*g, "basket_id", F.array().cast(T.ArrayType(tx.schema["item"].dataType)).alias("prefix"), "lasts")
    )

    if apart is not None:
        # Only pairs of frequent items can meet, so this table stays small.
        singles = freq_items.select("item").distinct()
        apart = apart.join(singles.withColumnRenamed("item", "a"), "a", "left_semi").join(singles.withColumnRenamed("item", "b"), "b", "left_semi")
        apart, _ = broadcast_if_small(cut_lineage(apart.select("a", "b").distinct()), None, broadcast_rows)

    k = 2
    while (max_size is None or k <= max_size) and (k == 2 or not state.isEmpty()):
        grown = grow_groups(state, g)
        ext = grown.select(*g, "prefix", F.explode("lasts").alias("last"))
        if apart is not None:
            ext = ext.join(apart, (last_item(F.col("prefix")) == F.col("a")) & (F.col("last") == F.col("b")), "left_anti")
        counts = (
            ext.groupBy(*g, "prefix", "last")
            .agg(F.count("*").alias("support_count"))
            .select(*g, F.concat("prefix", F.array("last")).alias("items"), "support_count")
        )
        level = cut_lineage(thr.apply(counts, k))
        levels.append(level)
        if k == max_size or level.isEmpty():
            break
        found = level.groupBy(*g, prefix(F.col("items")).alias("prefix")).agg(F.collect_list(last_item(F.col("items"))).alias("found"))
        kept = grown.where(F.size("lasts") >= 2).join(found, [*g, "prefix"])
        before, state = state, cut_lineage(
            kept.select(*g, "basket_id", "prefix", F.array_intersect("lasts", "found").alias("lasts")).where(F.size("lasts") >= 2)
        )
        release(before)
        k += 1
    release(baskets, state)
    return _finish(levels, g), n


def grow_groups(state: DataFrame, g: Sequence[str] = ()) -> DataFrame:
    """Each (basket, prefix) group with every last item a moved to the prefix: ``prefix`` + [a], ``lasts`` after a."""
    g = list(g)
    first = state.select(*g, "basket_id", "prefix", "lasts", F.posexplode("lasts").alias("_i", "_a"))
    rest = F.slice(F.col("lasts"), F.col("_i") + 2, F.size("lasts") - F.col("_i") - 1)
    return first.select(*g, "basket_id", F.concat(F.col("prefix"), F.array("_a")).alias("prefix"), rest.alias("lasts"))


def extend_groups(state: DataFrame, g: Sequence[str] = ()) -> DataFrame:
    """Apriori's prefix join inside each (basket, prefix) group: rows ``prefix, last``.

    Every pair a < b of the group's sorted last items gives the set
    prefix + [a, b], returned as new prefix prefix + [a] and last item b.
    Two chained generators (``posexplode``, then ``explode`` of the items
    after a) keep this inside whole-stage code generation.
    """
    return grow_groups(state, g).select(*g, "basket_id", "prefix", F.explode("lasts").alias("last"))


def _finish(levels: list[DataFrame], g: list[str]) -> DataFrame:
    """The union of all written levels."""
    out = levels[0]
    for lv in levels[1:]:
        out = out.unionByName(lv)
    return out.select(*g, "items", F.size("items").alias("k"), F.col("support_count").cast("long").alias("support_count"))


def _fpgrowth(tx: DataFrame, n: int, min_count: int, max_size: int | None) -> DataFrame:
    """MLlib FP-growth with an exact threshold.

    FP-growth compares ``freq >= ceil(minSupport * N)`` in floating point, so
    the support passed is ``(m - 0.5) / N``: its ceiling is exactly ``m``.
    """
    from pyspark.ml.fpm import FPGrowth

    baskets = cut_lineage(tx.groupBy("basket_id").agg(F.collect_set("item").alias("items")))
    model = FPGrowth(itemsCol="items", minSupport=(min_count - 0.5) / n, minConfidence=1.0).fit(baskets)
    out = model.freqItemsets.select(
        F.array_sort("items").alias("items"), F.size("items").alias("k"), F.col("freq").cast("long").alias("support_count")
    )
    if max_size is not None:
        out = out.where(F.col("k") <= max_size)
    return cut_lineage(out)


def needed_for(targets: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Every set the level-wise join needs to build ``targets``.

    A sorted set T is built from T's prefix of length k-1 and the set of its
    first k-2 items plus its last item; recursively, that needs every
    ``T[:i] + [T[j]]`` for i <= j.  That is O(k^2) sets per target.
    """
    g = list(group_cols)
    t = F.col("items")
    n = F.size(t)
    sets = F.flatten(
        F.transform(
            F.sequence(F.lit(0), n - 1),
            lambda i: F.transform(F.sequence(i, n - 1), lambda j: F.concat(F.slice(t, 1, i), F.array(F.element_at(t, j + 1)))),
        )
    )
    return targets.where(n >= 1).select(*g, F.explode(sets).alias("items")).distinct()


def count_itemsets(
    tx: DataFrame, targets: DataFrame, group_cols: Sequence[str] = (), item_col: str = "item_id"
) -> DataFrame:
    """Support of each target set (grouping columns, ``items``) among the baskets of ``tx``.

    Runs the level-wise miner with a threshold of one basket, restricted to
    the sets needed to build the targets, so only the targets' own subsets
    are ever counted.  Targets held by no basket get 0.
    """
    g = list(group_cols)
    wanted = targets.select(*g, F.array_sort("items").alias("items")).distinct()
    counted = mine_itemsets(
        tx, group_cols=g, item_col=item_col, min_count=1, restrict=needed_for(wanted, g)
    ).select(*g, "items", "support_count")
    return wanted.join(counted, [*g, "items"], "left").select(
        *g, "items", F.coalesce("support_count", F.lit(0)).cast("long").alias("support_count")
    )


def contained_itemsets(tx: DataFrame, allowed: DataFrame, item_col: str = "item_id") -> DataFrame:
    """``(basket_id, items)`` for every allowed set each basket contains.

    ``allowed`` (an ``items`` column) must be closed under subsets, as a set
    of frequent itemsets is.  The per-basket expansion is the miner's: each
    level pairs last items within a basket's prefix groups and keeps the
    allowed results, so the work is proportional to the rows returned.
    """
    pairs = tx.select("basket_id", F.col(item_col).alias("item")).distinct()
    allowed = allowed.select("items").distinct()
    allowed, _ = broadcast_if_small(allowed)
    singles = allowed.where(F.size("items") == 1).select(F.element_at("items", 1).alias("item"))
    members = pairs.join(singles, "item", "left_semi")
    found = [members.select("basket_id", F.array("item").alias("items"))]
    state = cut_lineage(
        members.groupBy("basket_id")
        .agg(F.array_sort(F.collect_list("item")).alias("lasts"))
        .where(F.size("lasts") >= 2)
        .select("basket_id", F.array().cast(T.ArrayType(tx.schema[item_col].dataType)).alias("prefix"), "lasts")
    )
    max_k = allowed.agg(F.max(F.size("items"))).first()[0] or 1
    for k in range(2, max_k + 1):
        ext = extend_groups(state)
        keep = allowed.where(F.size("items") == k).select(
            prefix(F.col("items")).alias("prefix"), last_item(F.col("items")).alias("last")
        )
        hit = cut_lineage(ext.join(keep, ["prefix", "last"], "left_semi"))
        found.append(hit.select("basket_id", F.concat("prefix", F.array("last")).alias("items")))
        before, state = state, cut_lineage(
            hit.groupBy("basket_id", "prefix").agg(F.array_sort(F.collect_list("last")).alias("lasts")).where(F.size("lasts") >= 2)
        )
        release(before)
    release(state)
    out = found[0]
    for f in found[1:]:
        out = out.unionByName(f)
    return out


def as_itemset_rows(mined: DataFrame, group_cols: Sequence[str] = (), sep: str = ",") -> DataFrame:
    """Render mined sets as ``itemset`` text (ascending items joined by ``sep``), ``k``, ``support_count``."""
    g = list(group_cols)
    return mined.select(*g, itemset_text(F.col("items"), sep).alias("itemset"), F.col("k").cast("int").alias("k"), "support_count")


def frequent_itemsets(tx: DataFrame, min_support, method: str = "levelwise") -> DataFrame:
    """Every frequent itemset of ``(basket_id, item_id)`` rows: ``itemset``, ``k``, ``support_count``.

    Rows with a null id are dropped before baskets are counted; a support
    outside 0 to 1 (or NaN) raises ``ValueError``.
    """
    s = parse_support(min_support)
    tx = tx.where(F.col("basket_id").isNotNull() & F.col("item_id").isNotNull())
    return as_itemset_rows(mine_itemsets(tx, s, method=method))
