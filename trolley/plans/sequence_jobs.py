"""What customers buy first and what they come back for: frequent sequences of itemsets.

A customer has a sequence if each of its steps, an itemset, is contained in one of their visits, every step in a later
visit than the one before.  Mining goes in three parts:

1. The itemsets that enough customers bought in a single visit.  Only these can be steps.
2. The visits in which each customer bought each of them.
3. Sequences, one step longer in each round.  Two frequent sequences that overlap in all but one step are joined to a
   candidate, as all parts of a frequent sequence are frequent.  For every sequence a customer has, only the earliest
   visit at which it can end is kept; the customer has a longer one if the new step was bought at any later time.

A customer with very many visits costs no more rows in the third part than they have itemsets, but for the search of
the next visit, which goes through their visits in order and holds none of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trolley.functions.itemsets import itemset_text, min_count_value
from trolley.operators.headers import current_headers
from trolley.plans.mining import contained_itemsets, mine_itemsets
from trolley.session import cut_lineage
from trolley.sources.tables import basket_lines, read_table

SUPPORT = "0.03"
LEAST_CUSTOMERS = 2


def customer_visits(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """``customer_id``, ``visited_at``, ``basket_id`` and ``item_id`` of the lines of baskets with a customer.

    Baskets that a customer opened at the same time are one visit, under the smallest of their ids.
    """
    baskets = current_headers(headers).where("customer_id is not null").select("basket_id", "customer_id", F.col("opened_at").alias("visited_at"))
    known = cut_lineage(lines.select("basket_id", "item_id").distinct().join(baskets, "basket_id"))
    visits = known.groupBy("customer_id", "visited_at").agg(F.min("basket_id").alias("visit"), F.max("basket_id").alias("other"))
    merged = visits.where("visit <> other").select("customer_id", "visited_at", "visit")
    visit = F.coalesce("visit", "basket_id").alias("basket_id")
    return known.join(merged, ["customer_id", "visited_at"], "left").select("customer_id", "visited_at", visit, "item_id").distinct()


def next_visits(ends: DataFrame, bought: DataFrame) -> DataFrame:
    """For rows ``customer_id, step, ended_at, *others`` the first later visit with that step, as ``ended_at``; rows without one go.

    ``bought`` has ``customer_id``, ``step`` and ``visited_at``.  Both are sorted by time together and gone through from the
    last to the first, so the visits of a customer are never held together.
    """
    rows = ends.withColumnRenamed("ended_at", "at").unionByName(bought.withColumnRenamed("visited_at", "at").withColumn("next", F.col("at")), allowMissingColumns=True)
    later = Window.partitionBy("customer_id", "step").orderBy(F.desc("at"), F.col("next").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = rows.withColumn("ended_at", F.min("next").over(later)).where("next is null and ended_at is not null")
    return found.select(ends.columns)


def purchase_sequences(visits: DataFrame, support=SUPPORT, least_customers: int = LEAST_CUSTOMERS) -> DataFrame:
    """All sequences that at least ``support`` of the customers have, and ``least_customers``.

    Takes distinct ``customer_id``, ``visited_at``, ``basket_id`` (one for each customer and time) and ``item_id``.  Returns
    ``sequence`` (items joined by commas, steps by ``>``), ``steps`` and ``support_count`` (customers).
    """
    visits = cut_lineage(visits)
    least = min_count_value(visits.select("customer_id").distinct().count(), support, least_customers)
    lines = visits.select("basket_id", "item_id")
    # a set that enough customers bought is in as many visits, so these are all steps, and some sets of keen customers
    sets = cut_lineage(mine_itemsets(lines, min_count=least).select("items"))
    when = visits.select("basket_id", "customer_id", "visited_at").distinct()
    bought = contained_itemsets(lines, sets).join(when, "basket_id").select("customer_id", itemset_text(F.col("items")).alias("step"), "visited_at")
    bought = cut_lineage(bought)
    spans = cut_lineage(bought.groupBy("customer_id", "step").agg(F.min("visited_at").alias("ended_at"), F.max("visited_at").alias("last")))
    steps = cut_lineage(spans.groupBy("step").agg(F.count("*").alias("support_count")).where(F.col("support_count") >= least))
    # from here on a step is its place among the texts of all steps, as sequences are shuffled in every round
    names = cut_lineage(steps.agg(F.array_sort(F.collect_list("step")).alias("names")))
    numbers = names.select(F.posexplode("names").alias("number", "step"))

    def numbered(rows: DataFrame) -> DataFrame:
        return rows.join(numbers, "step").drop("step").withColumnRenamed("number", "step")

    spans, bought, steps = cut_lineage(numbered(spans)), cut_lineage(numbered(bought)), numbered(steps)

    found = [steps.select(F.array("step").alias("steps"), "support_count")]
    ends = spans.select("customer_id", F.array("step").alias("steps"), "ended_at")
    while True:
        if len(found) == 1:
            # any two steps of a customer; there are no more of them than frequent itemsets
            wanted = ends.join(spans.select("customer_id", "step", "last"), "customer_id")
        else:
            level = found[-1].select("steps")
            begins = level.select("steps", F.slice("steps", 2, len(found)).alias("shared"))
            goes_on = level.select(F.slice("steps", 1, len(found) - 1).alias("shared"), F.element_at("steps", -1).alias("step"))
            candidates = begins.join(goes_on, "shared").select("steps", "step")
            wanted = ends.join(candidates, "steps").join(spans.select("customer_id", "step", "last"), ["customer_id", "step"])
        wanted = wanted.where(F.col("ended_at") < F.col("last")).select("customer_id", "steps", "step", "ended_at")
        longer = wanted.groupBy("steps", "step").agg(F.count("*").alias("support_count")).where(F.col("support_count") >= least)
        longer = cut_lineage(longer)
        if longer.isEmpty():
            break
        whole = F.concat("steps", F.array("step")).alias("steps")
        found.append(longer.select(whole, "support_count"))
        ends = next_visits(wanted.join(longer.select("steps", "step"), ["steps", "step"], "left_semi"), bought)
        ends = cut_lineage(ends.select("customer_id", whole, "ended_at"))
    out = found[0]
    for level in found[1:]:
        out = out.unionByName(level)
    texts = F.transform("steps", lambda number: F.get("names", number))
    return out.crossJoin(F.broadcast(names)).select(F.array_join(texts, ">").alias("sequence"), F.size("steps").alias("steps"), "support_count")


def frequent_purchase_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequences that 3% of the customers with a basket have."""
    visits = customer_visits(basket_lines(spark, data_dir), read_table(spark, data_dir, "baskets"))
    return purchase_sequences(visits)
