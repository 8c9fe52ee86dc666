"""Readers for the Parquet tables the jobs start from.

Each reader selects only the columns a job needs, so the scan's ``ReadSchema``
stays narrow and filters reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, optionally keeping only ``columns``."""
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


def basket_lines(spark: SparkSession, data_dir: str, *extra: str) -> DataFrame:
    """Basket lines with both ids present: the transactions every miner reads."""
    cols = ["basket_id", "item_id", *extra]
    return (
        read_table(spark, data_dir, "basket_items", cols)
        .where(F.col("basket_id").isNotNull() & F.col("item_id").isNotNull())
    )


def order_lines(spark: SparkSession, data_dir: str, fold: int | None = None) -> DataFrame:
    """Order lines as transactions: the order is the basket and the part the item.

    With ``fold`` the part key is replaced by its remainder modulo ``fold``
    (truncated toward zero), grouping parts into ``fold`` classes.
    """
    item = F.col("l_partkey")
    if fold is not None:
        # Spark's % truncates toward zero, like the grouping rule requires.
        item = item % F.lit(fold)
    return (
        read_table(spark, data_dir, "lineitem", ["l_orderkey", "l_partkey"])
        .where(F.col("l_orderkey").isNotNull() & F.col("l_partkey").isNotNull())
        .select(F.col("l_orderkey").alias("basket_id"), item.cast("long").alias("item_id"))
    )
