"""Working on groups of rows that may be very large.

Rows of one key are compared in cells.  A key with many rows is dealt to several blocks, and each
pair of blocks makes a cell, so that no task ever holds a whole hot key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pair_cells(rows: DataFrame, key: str, member: Column, block_rows: int = 2000) -> DataFrame:
    """Deal the rows of every key that has two or more to cells of at most about ``2 * block_rows`` rows.

    Adds ``cell`` and ``part``.  Any two rows of a key meet in a cell.  Where each pair must count once, compare rows
    of part 0 with each other, and rows of part 1 with those of part 2.  ``member`` decides the block of a row.  Keys
    with a single row are left out.
    """
    # Rows often come from a generator, which Spark's estimate of their size leaves out: without the hint it may broadcast them.
    sizes = rows.groupBy(key).agg(F.count("*").alias("_n")).where("_n > 1").hint("merge")
    blocks = F.ceil(F.col("_n") / F.lit(block_rows)).cast("int")
    return (
        rows.join(sizes, key)
        .withColumn("_mine", F.pmod(F.xxhash64(member, F.lit("block")), blocks).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumn("cell", F.xxhash64(key, F.least("_mine", "_other"), F.greatest("_mine", "_other")))
        .withColumn("part", F.when(F.col("_mine") == F.col("_other"), 0).when(F.col("_mine") < F.col("_other"), 1).otherwise(2))
        .drop("_n", "_mine", "_other")
    )


def whole_groups(batches: Iterator[pd.DataFrame], key: str | list[str]) -> Iterator[pd.DataFrame]:
    """Rebatch rows that are sorted by ``key`` so that no group is cut between two batches; keys are not null."""
    keys, held = [key] if isinstance(key, str) else key, []
    for batch in batches:
        if batch.empty:
            continue
        last = batch[keys].iloc[-1]
        ending = (batch[keys] == last).all(axis=1).to_numpy()  # the rows of the last group, which may go on
        start = 0 if ending.all() else len(batch) - int(ending[::-1].argmin())
        if held and (start or not held[0][keys].iloc[0].equals(last)):
            yield pd.concat([*held, batch.iloc[:start]], ignore_index=True)
            held = []
        elif start:
            yield batch.iloc[:start]
        held.append(batch.iloc[start:])
    if held:
        yield pd.concat(held, ignore_index=True)


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For rows 0 to n-1 linked pairwise by ``a`` and ``b``, the smallest row that each one is connected to."""
    low = np.arange(n)
    while True:
        x, y = low[a], low[b]
        if (x == y).all():
            return low
        np.minimum.at(low, np.maximum(x, y), np.minimum(x, y))
        while (low != low[low]).any():
            low = low[low]
