"""Basket headers: change rows reduced to a current state and a history.

A basket's header is written several times (opened, paid, refunded...).  The
current header is the row with the latest ``updated_at``; rows tied on it are
ranked by status.  Reducing is an aggregate, ``max`` over a struct led by
``(updated_at, status rank)``, which Spark combines map-side, so a basket
with very many change rows never has to be gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trolley.functions.itemsets import normalized_label

# Status ranking used to break ties between header rows written at the same
# instant, lowest first: a later state in this list wins.
STATUS_RANKING = ["open", "abandoned", "paid", "refunded", "void"]

HEADER_COLUMNS = [
    "basket_id", "store_id", "customer_id", "channel", "till_no", "status",
    "payment", "opened_at", "closed_at", "updated_at",
]


def status_rank(status: Column) -> Column:
    """Position of a status in ``STATUS_RANKING`` (1-based; 0 when unknown)."""
    return F.array_position(F.array(*[F.lit(s) for s in STATUS_RANKING]), status)


def current_headers(headers: DataFrame, with_versions: bool = False) -> DataFrame:
    """One row per basket: the columns of its current header row, as stored.

    With ``with_versions`` a ``versions`` column counts the basket's distinct
    rows (exact repeats count once).
    """
    others = [c for c in HEADER_COLUMNS if c != "basket_id"]
    key = F.struct(
        F.col("updated_at").alias("_u"), status_rank(F.col("status")).alias("_r"), *[F.col(c) for c in others]
    )
    aggs = [F.max(key).alias("_cur")]
    if with_versions:
        aggs.append(F.count_distinct(F.struct(*[F.col(c) for c in others])).alias("versions"))
    out = headers.groupBy("basket_id").agg(*aggs)
    cols = ["basket_id", *[F.col(f"_cur.{c}").alias(c) for c in others]]
    if with_versions:
        cols.append("versions")
    return out.select(*cols)


def merged_headers(headers: DataFrame) -> DataFrame:
    """Current header per basket with ``channel`` normalised and ``versions``."""
    cur = current_headers(headers, with_versions=True)
    return cur.withColumn("channel", normalized_label(F.col("channel"))).select(*HEADER_COLUMNS, "versions")


def status_history(headers: DataFrame) -> DataFrame:
    """Validity intervals of each basket's status.

    One row per basket and distinct ``updated_at``: the winning status at
    that instant, ``valid_to`` the next distinct ``updated_at`` (null for the
    last) and ``is_current`` for the last interval.  The per-instant
    reduction is an aggregate; only the reduced rows reach the window that
    links each interval to the next.
    """
    from pyspark.sql import Window

    at = headers.groupBy("basket_id", "updated_at").agg(
        F.max(F.struct(status_rank(F.col("status")).alias("_r"), F.col("status"))).alias("_s")
    )
    w = Window.partitionBy("basket_id").orderBy("updated_at")
    nxt = F.lead("updated_at").over(w)
    return at.select(
        "basket_id",
        F.col("updated_at").alias("valid_from"),
        nxt.alias("valid_to"),
        F.col("_s.status").alias("status"),
        nxt.isNull().alias("is_current"),
    )
