"""Mixing sources to target weights by pivotal rounding.

A source that should contribute 2.3 times its words needs every document 2.3 times, but documents come whole.  So each
is taken twice, and the fractions left are settled in pairs: words move at random from one document to the other until
one of the two is whole.  The expected number of copies stays as it was, and so does the source's sum of words.  Each
task settles its own documents, the longest first, and leaves one of each source.  Those are settled in turn, level by
level, until one of each source is left.  It goes to the nearer side, and a few shorter ones make up for that.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trolley.llm.groups import whole_groups
from trolley.llm.ranks import ranked
from trolley.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
MOST_COPIES = 3
LEAF_ROWS = 20_000
FAN_IN_BITS = 10


def source_targets(sizes: DataFrame) -> DataFrame:
    """How many words each source should give, from ``source`` and ``source_size``.

    Sources sorted by code point, null last, weigh 1, 2, 3 and so on in turn and share the words of all sources.  No
    source gives more than three times what it has; the excess is shared by weight among the others.
    """
    ordered = ranked(sizes, F.col("source").asc_nulls_last(), name="_rank")
    weighed = ordered.withColumn("_weight", F.col("_rank") % 3 + 1)
    most = F.col("source_size") * MOST_COPIES
    total, rate, before = sizes.agg(F.sum("source_size")).first()[0] or 0, 0.0, None
    while rate != before:
        full, before = most <= F.col("_weight") * rate, rate
        row = weighed.agg(F.sum(F.when(full, most)), F.sum(F.when(~full, F.col("_weight")))).first()
        rate = (total - (row[0] or 0)) / row[1] if row[1] else rate
    return weighed.select("source", "source_size", F.least(most.cast("double"), F.col("_weight") * rate).alias("target"))


def settle(fractions: Iterator[tuple], draw) -> Iterator[tuple[int, int]]:
    """Round the fractions of one group of documents, given as (position, words, fraction).

    Yields (position, 0 or 1) for each that is settled; the one left over comes last, as (position, fraction).
    """
    held = None
    for position, words, part in fractions:
        if held is None:
            held = position, words, part
            continue
        other, its_words, its_part = held
        up = min((1 - part) * words, its_part * its_words)  # words that can move to this document
        down = min(part * words, (1 - its_part) * its_words)  # and from it
        moved = up if draw(position) * (up + down) < down else -down
        part, its_part = part + moved / words, its_part - moved / its_words
        if min(part, 1 - part) <= min(its_part, 1 - its_part):
            yield position, int(part > 0.5)
            held = other, its_words, min(max(its_part, 0.0), 1.0)
        else:
            yield other, int(its_part > 0.5)
            held = position, words, min(max(part, 0.0), 1.0)
    if held:
        yield held[0], held[2]


def _even_out(part: np.ndarray, mass: np.ndarray, of_group: np.ndarray, left: int) -> None:
    """Round the document left over to the nearer side; shorter ones, largest first, change sides to make up for it."""
    missing = (part[left] - round(part[left])) * mass[left]
    part[left] = round(part[left])
    for k in of_group:
        if k != left and 0 < mass[k] <= abs(missing) and part[k] == (missing < 0):
            part[k] = 1 - part[k]
            missing -= mass[k] if missing > 0 else -mass[k]


def _settle_groups(last: bool):
    def settle_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, ["group", "leaf"]):
            part, mass, draws = rows["part"].to_numpy(copy=True), rows["mass"].to_numpy(), rows["draw"].to_numpy()
            for of_group in rows.groupby(["group", "leaf"], sort=False).indices.values():
                for k, settled in list(settle(((k, mass[k], part[k]) for k in of_group), draws.__getitem__)):
                    part[k] = settled
                if last:
                    _even_out(part, mass, of_group, k)
            yield rows.assign(part=part)

    return settle_groups


def mix_documents(docs: DataFrame) -> DataFrame:
    """Decide how many copies of each document a mix takes so that its source comes near its target.

    Takes ``doc_id``, ``source`` and ``text``.  Returns a row for each document with ``doc_id``, ``source``, ``size``
    (words of the whole text, null: 0), ``source_size``, ``target`` and ``copies`` (0 to 3).  Rows that repeat a
    document's id, source and size are one row here and get the same number of copies.  Random choices come from
    hashes of ``doc_id``, so reruns agree.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = docs.select("doc_id", "source", size.alias("size")).groupBy("doc_id", "source", "size").agg(F.count("*").alias("rows"))
    sized = cut_lineage(sized)
    sources = sized.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size"))
    targets = source_targets(sources).withColumnRenamed("source", "_source")
    planned = sized.join(targets, F.col("source").eqNullSafe(F.col("_source")))
    copies = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    leaves = max(1, sized.count() // LEAF_ROWS)
    state = planned.select(
        "doc_id", "source", "size", "source_size", "target",
        F.floor(copies).cast("int").alias("whole"),
        (copies - F.floor(copies)).alias("part"),
        (F.col("size") * F.col("rows")).cast("double").alias("mass"),
        F.coalesce("source", F.lit("")).alias("group"),
        (F.pmod(F.xxhash64("doc_id", F.lit("leaf")), F.lit(leaves)) * 2 + F.col("source").isNull().cast("long")).alias("leaf"),
        (F.pmod(F.xxhash64("doc_id", F.lit("draw")), F.lit(1 << 40)) / float(1 << 40)).alias("draw"),
    )
    is_open, settled = (F.col("part") > 0) & (F.col("part") < 1), []
    while True:
        settled.append(state.where(~is_open))
        dealt = state.where(is_open).repartition("group", "leaf").sortWithinPartitions("group", "leaf", F.desc("mass"), "doc_id")
        state = cut_lineage(dealt.mapInPandas(_settle_groups(leaves == 1), state.schema))
        if leaves == 1:
            break
        leaves = -(-leaves >> FAN_IN_BITS) if leaves >> FAN_IN_BITS else 1
        state = state.withColumn("leaf", F.col("leaf") % 2 + F.floor(F.col("leaf") / 2) % leaves * 2)
    done = reduce(DataFrame.unionByName, settled, state)
    return done.select("doc_id", "source", "size", "source_size", "target", (F.col("whole") + F.col("part")).cast("int").alias("copies"))


def mixed_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all documents: ``doc_id``, ``size``, ``source_size``, ``target`` and ``taken``, the words it takes."""
    mix = mix_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
