"""trolley: market-basket analysis on Spark.

Finds every set of items bought together in at least a given share of
baskets, with the basket assembly, counting, candidate generation and pruning
steps available as DataFrame operators.  See the README for an overview.
"""

from trolley.plans.mining import frequent_itemsets, mine_itemsets

__all__ = ["frequent_itemsets", "mine_itemsets"]
