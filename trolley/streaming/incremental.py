"""Keep the frequent itemsets current as basket lines arrive in daily loads.

Load D holds the lines whose ``loaded_at`` falls on UTC day D.  After load D the stored result must equal the frequent
itemsets of every line loaded by the end of D, with N and the minimum count recounted, so a set can also drop out.

A run reads the lines of its own loads and mines only the baskets that they change.  It adds what it finds to stored
counts.  As in lossy counting (Manku and Motwani, 2002), these hold more sets than the frequent ones, and a bound goes with
them that no other set's support exceeds:

- a set is watched once the bound and the changed baskets that hold it reach a limit, which rises by a part of the minimum
  support with each changed basket; the limit of the last load, less one, is the next bound;
- a set that is watched late may have been in up to ``missed`` earlier baskets, the bound of that time.  Only if these
  could make it frequent is it counted in the stored baskets;
- should the limit pass the minimum count, as it can with many small loads, all stored baskets are mined anew.

All loads of a run are done in one pass: an item carries the load that brought it to its basket, and a basket holds a set
from the latest load of its items on.

Each pass writes its new pairs, the watched sets and the results by load day to a folder of its own in the store.  Then one
file in ``completed`` records its loads and that folder.  What a stopped pass left behind is in no record and never read, so
no load is lost or counted twice.
"""

from __future__ import annotations

import uuid
from bisect import bisect_left
from dataclasses import dataclass
from decimal import Decimal
from itertools import accumulate

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trolley.functions.itemsets import MICROS_PER_DAY, itemset_text, min_count_value, parse_support
from trolley.plans.mining import count_itemsets
from trolley.session import broadcast_if_small, cut_lineage

SUPPORT = Decimal("0.01")
# A set seen in one basket only is never stored, so the first loads stay small.
MIN_BASKETS = 2
# Sets are watched from this part of the minimum support on.
WATCHED = Decimal("0.7")

PAIRS = "basket_id long, item_id long"
SETS = "items array<long>, support_count long, missed long"
COMPLETED = "day int, baskets long, bound long, written string"


@dataclass
class Stored:
    """What is known after a load: its day, baskets so far, the bound of sets not watched, and both stored tables."""

    day: int | None
    baskets: int
    bound: int
    pairs: DataFrame
    sets: DataFrame


def nothing_stored(spark: SparkSession) -> Stored:
    return Stored(None, 0, 0, spark.createDataFrame([], PAIRS), spark.createDataFrame([], SETS))


def _load_day(ts: F.Column) -> F.Column:
    return F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int")


def load_days(lines: DataFrame) -> list[int]:
    """The days that have a load: a small control list, read on the driver."""
    return sorted(r[0] for r in lines.select(_load_day(F.col("loaded_at")).alias("day")).distinct().collect())


def _pairs_in_group_with_days(prefix_col, pday, lasts):
    """Prefix join inside a group whose last items carry their first-load day."""
    n = F.size(lasts)
    return F.flatten(
        F.transform(
            lasts,
            lambda a, i: F.transform(
                F.slice(lasts, i + 2, F.greatest(n - i - 1, F.lit(0))),
                lambda b: F.struct(
                    F.concat(prefix_col, F.array(a["item"])).alias("prefix"),
                    F.greatest(pday, a["day"]).alias("pday"),
                    b["item"].alias("last"),
                    F.greatest(pday, a["day"], b["day"]).alias("day"),
                ),
            ),
        )
    )


def new_pairs(lines: DataFrame, points: list[int], stored: Stored) -> DataFrame:
    """``basket_id``, ``item_id`` and ``day``: pairs not stored yet, with the first of ``points`` that has them."""
    reached = [(d, points[bisect_left(points, d)]) for d in load_days(lines)]
    days, _ = broadcast_if_small(lines.sparkSession.createDataFrame(reached, "loaded int, day int"), len(reached))
    usable = lines.where(F.col("basket_id").isNotNull() & F.col("item_id").isNotNull())
    first = usable.groupBy("basket_id", "item_id").agg(F.min(_load_day(F.col("loaded_at"))).alias("loaded"))
    return first.join(days, "loaded").join(stored.pairs, ["basket_id", "item_id"], "left_anti").select("basket_id", "item_id", "day")


def changed_baskets(new: DataFrame, stored: Stored) -> DataFrame:
    """All items of the baskets that have ``new`` pairs: ``basket_id``, ``item_id`` and ``at``.

    ``at`` is odd for a new item, twice its day and one; for an item stored before it is twice the day of the basket's
    first change.  So the largest ``at`` of a set tells when a changed basket holds it, and whether it did so before.
    """
    since = new.groupBy("basket_id").agg((F.min("day") * 2).alias("at"))
    return new.select("basket_id", "item_id", (F.col("day") * 2 + 1).alias("at")).unionByName(stored.pairs.join(since, "basket_id"))


def limits_of(baskets: DataFrame, points: list[int], stored: Stored, support: Decimal) -> tuple[list[tuple[int, int, int]], int]:
    """For each of ``points`` the minimum count and the limit for watching a set; and the number of baskets at the last."""
    per_basket = baskets.groupBy("basket_id").agg(F.floor(F.min("at") / 2).alias("day"), F.min(F.col("at") % 2).alias("new"))
    counted = {r.day: r for r in per_basket.groupBy("day").agg(F.count("*").alias("changed"), F.sum("new").alias("new")).collect()}  # one row a load
    changed = accumulate(counted[d].changed if d in counted else 0 for d in points)
    total = list(accumulate((counted[d].new if d in counted else 0 for d in points), initial=stored.baskets))[1:]
    limits = [
        (d, min_count_value(n, support, MIN_BASKETS), stored.bound + min_count_value(c, support * WATCHED, MIN_BASKETS))
        for d, n, c in zip(points, total, changed)
    ]
    return limits, total[-1]


def watched_sets(baskets: DataFrame, limits: list[tuple[int, int, int]], stored: Stored) -> DataFrame:
    """Every watched set with its course: ``items``, ``from_day``, ``to_day`` (null: the last), ``base``, ``missed``, ``added``.

    ``base`` is the stored count and ``added`` the baskets that came to hold the set by ``from_day``.  A set is watched if it
    was before, or if its changed baskets reach the limit after some load.  Both go for all its subsets too, so sets grow
    level by level as in Apriori.
    """
    spark = baskets.sparkSession
    low, _ = broadcast_if_small(spark.createDataFrame([(d, least) for d, _, least in limits], "day int, low long"), len(limits))
    known = stored.sets.select(
        F.slice("items", 1, F.size("items") - 1).alias("prefix"), F.element_at("items", -1).alias("last"), F.lit(limits[0][0]).alias("day"),
        F.lit(0).cast("long").alias("touched"), F.lit(0).cast("long").alias("added"), F.col("support_count").alias("base"), "missed",
    )
    no_items = F.array().cast(T.ArrayType(T.LongType()))
    each = Window.partitionBy("prefix", "last")
    so_far = each.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)

    def level(ext: DataFrame, k: int) -> DataFrame:
        counts = ext.groupBy("prefix", "last", F.floor(F.col("at") / 2).cast("int").alias("day")).agg(F.count("*").alias("touched"), F.sum(F.col("at") % 2).alias("added"))
        both = counts.unionByName(known.where(F.size("prefix") == k - 1), allowMissingColumns=True)
        days = both.groupBy("prefix", "last", "day").agg(*[f(c).alias(c) for f, c in ((F.sum, "touched"), (F.sum, "added"), (F.max, "base"), (F.max, "missed"))])
        course = days.join(low, "day").select(
            "prefix", "last", F.col("day").alias("from_day"), F.lead("day").over(each.orderBy("day")).alias("to_day"),
            F.max("base").over(each).alias("base"), F.max("missed").over(each).alias("missed"), F.sum("added").over(so_far).alias("added"),
            (F.sum("touched").over(so_far) + stored.bound >= F.col("low")).alias("reached"),
        )
        watched = course.withColumn("reached", F.max("reached").over(each)).where(F.col("base").isNotNull() | F.col("reached"))
        return cut_lineage(watched.select("prefix", "last", "from_day", "to_day", F.coalesce("base", F.lit(0)).alias("base"), F.coalesce("missed", F.lit(stored.bound)).alias("missed"), "added"))

    ext = baskets.select("basket_id", no_items.alias("prefix"), F.lit(-(1 << 30)).alias("pday"), F.col("item_id").alias("last"), "at")
    found = []
    while True:
        found.append(level(ext, len(found) + 1))
        if found[-1].isEmpty():
            break
        keep, _ = broadcast_if_small(found[-1].where("to_day is null").select("prefix", "last"))
        state = cut_lineage(
            ext.join(keep, ["prefix", "last"], "left_semi")
            .groupBy("basket_id", "prefix", "pday")
            .agg(F.array_sort(F.collect_list(F.struct(F.col("last").alias("item"), F.col("at").alias("day")))).alias("lasts"))
            .where(F.size("lasts") >= 2)
        )
        ext = state.select("basket_id", F.inline(_pairs_in_group_with_days(F.col("prefix"), F.col("pday"), F.col("lasts")))).withColumnRenamed("day", "at")
    out = found[0]
    for sets in found[1:]:
        out = out.unionByName(sets)
    return out.select(F.concat("prefix", F.array("last")).alias("items"), "from_day", "to_day", "base", "missed", "added")


def apply_loads(lines: DataFrame, points: list[int], stored: Stored, support=SUPPORT) -> tuple[DataFrame, Stored]:
    """The frequent itemsets after each of ``points``, and what to store after the last.

    ``lines`` are those loaded after ``stored.day`` and by the last of ``points``.  Returns rows ``day``, ``items``, ``k``
    and ``support_count``; the ``pairs`` of the new state are only those to add.
    """
    s = parse_support(support)
    spark = lines.sparkSession
    new = cut_lineage(new_pairs(lines, points, stored))
    baskets = cut_lineage(changed_baskets(new, stored))
    limits, total = limits_of(baskets, points, stored, s)
    if any(low > least for _, least, low in limits):
        # the stored baskets count as new ones of the first load, and no set is watched yet
        earlier = stored.pairs.select("basket_id", "item_id", F.lit(points[0] * 2 + 1).alias("at"))
        stored = nothing_stored(spark)
        baskets = cut_lineage(new.select("basket_id", "item_id", (F.col("day") * 2 + 1).alias("at")).unionByName(earlier))
        limits, total = limits_of(baskets, points, stored, s)

    course = watched_sets(baskets, limits, stored)
    least, _ = broadcast_if_small(spark.createDataFrame([(d, m) for d, m, _ in limits], "day int, least long"), len(limits))
    if stored.bound:
        open_sets = course.where("missed > 0").join(least, F.col("from_day") == F.col("day")).where("base + missed + added >= least")
        open_sets = cut_lineage(open_sets.select("items").distinct())
        if not open_sets.isEmpty():
            counted = count_itemsets(stored.pairs, open_sets).withColumnRenamed("support_count", "exact")
            course = cut_lineage(
                course.join(counted, "items", "left")
                .withColumn("missed", F.when(F.col("exact").isNull(), F.col("missed")).otherwise(0))
                .withColumn("base", F.coalesce("exact", "base"))
            )
    spans = course.join(least, (F.col("day") >= F.col("from_day")) & (F.col("to_day").isNull() | (F.col("day") < F.col("to_day"))))
    support_count = (F.col("base") + F.col("added")).alias("support_count")
    frequent = spans.select("day", "items", F.size("items").alias("k"), support_count, "least").where("support_count >= least").drop("least")
    sets = course.where("to_day is null").select("items", support_count, "missed")
    return frequent, Stored(points[-1], total, limits[-1][2] - 1, new.select("basket_id", "item_id"), sets)


def itemsets_after_each_load(lines: DataFrame, days: list[int], support=SUPPORT) -> DataFrame:
    """Rows ``day, items, k, support_count``: the frequent itemsets after each load in ``days``.

    ``lines`` are basket lines loaded by the last of ``days``.
    """
    return apply_loads(lines, days, nothing_stored(lines.sparkSession), support)[0]


def refresh(
    spark: SparkSession,
    lines: DataFrame,
    store: str,
    until_day: int | None = None,
    refresh_every: int | None = None,
    support=SUPPORT,
    loads_at_once: int | None = None,
) -> DataFrame:
    """Process the loads not yet recorded in ``store``, in day order, up to ``until_day``.

    The stored result is replaced after every ``refresh_every`` loads and after the last of each pass (``None``: only
    then).  A pass takes ``loads_at_once`` loads (``None``: all that are pending) and records them as completed at its
    end, so a stop repeats one pass at most.  Returns the stored result after the last completed load: ``itemset, k,
    support_count``.
    """
    base = store.rstrip("/")
    stored, latest = read_stored(spark, base)
    if stored.day is not None:
        lines = loaded_from(lines, stored.day + 1)
    pending = [d for d in load_days(lines) if until_day is None or d <= until_day]
    size = loads_at_once or len(pending) or 1
    for start in range(0, len(pending), size):
        loads = pending[start : start + size]
        step = refresh_every or len(loads)
        points = sorted({*loads[step - 1 :: step], loads[-1]})
        now = loaded_from(lines, loads[0]).where(F.col("loaded_at") < _day_start(loads[-1] + 1))
        frequent, after = apply_loads(now, points, stored, support)
        written = f"{base}/passes/{uuid.uuid4().hex}"
        results = frequent.select("day", itemset_text(F.col("items")).alias("itemset"), "k", "support_count")
        results.repartition("day").write.partitionBy("day").parquet(f"{written}/results")
        after.pairs.write.parquet(f"{written}/pairs")
        after.sets.write.parquet(f"{written}/sets")
        record = [(d, after.baskets, after.bound, written) for d in loads]
        spark.createDataFrame(record, COMPLETED).coalesce(1).write.mode("append").parquet(f"{base}/completed")
        stored, latest = read_stored(spark, base)
    if latest is None:
        return spark.createDataFrame([], "itemset string, k int, support_count bigint")
    # A load after which nothing is frequent has no rows.
    results = spark.read.schema("itemset string, k int, support_count bigint, day int").parquet(f"{latest}/results")
    return results.where(F.col("day") == stored.day).drop("day")


def _day_start(day: int) -> F.Column:
    return F.timestamp_micros(F.lit(day * MICROS_PER_DAY))


def loaded_from(lines: DataFrame, day: int) -> DataFrame:
    """Lines loaded on ``day`` or later; the comparison reaches the scan."""
    return lines.where(F.col("loaded_at") >= _day_start(day))


def read_stored(spark: SparkSession, base: str) -> tuple[Stored, str | None]:
    """The state after the last completed load, and the folder of the pass that did it."""
    try:
        # one row a load
        done = spark.read.schema(COMPLETED).parquet(f"{base}/completed").orderBy("day").collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return nothing_stored(spark), None
    last = done[-1]
    pairs = spark.read.schema(PAIRS).parquet(*[f"{written}/pairs" for written in dict.fromkeys(r.written for r in done)])
    sets = spark.read.schema(SETS).parquet(f"{last.written}/sets")
    return Stored(last.day, last.baskets, last.bound, pairs, sets), last.written


def incremental_itemset_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily-load refresh of the frequent itemsets (1%), stopped at mid-year and resumed.

    Runs in a fresh store under the warehouse folder: the first run processes
    the loads up to 2026-06-30 and records them; the second resumes after the
    last recorded load and finishes the table.  Returns the stored result
    after the last load.
    """
    from trolley.functions.itemsets import micros_of
    from trolley.session import table_path
    from trolley.sources.tables import read_table

    lines = read_table(spark, data_dir, "basket_items", ["basket_id", "item_id", "loaded_at"])
    store = table_path(spark, f"itemset_refresh/{uuid.uuid4().hex}")
    refresh(spark, lines, store, until_day=micros_of(2026, 6, 30) // MICROS_PER_DAY, refresh_every=1)
    return refresh(spark, lines, store, refresh_every=1)
