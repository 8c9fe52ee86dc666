"""Shards of nearly equal size for groups of documents that stay together, by differencing.

Karmarkar and Karp's method starts with one partial partition for each group: the group's bytes in one shard, nothing
in the others.  It repeatedly takes the two partials whose largest and smallest shards differ most and adds them in
opposite order, large onto small, until one is left.  Here one task does so with the few largest groups.  The others are
dealt to many tasks, and each evens out its share of the differences that the largest groups left.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heapreplace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trolley.llm.groups import whole_groups
from trolley.llm.ranks import ranked
from trolley.session import cut_lineage

LEAF_ITEMS = 10_000
ROW_BYTES = 16


def difference(parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Combine partial partitions, one in each row, sorted from the smallest shard to the largest.

    Returns the sorted sums of the combined partition, and for each row the place that each of its shards got there.
    """
    count, shards = parts.shape
    sums, steps = list(parts), []
    heap = [(int(p[0] - p[-1]), k) for k, p in enumerate(parts)]
    heapify(heap)
    while len(heap) > 1:
        _, a = heappop(heap)
        _, b = heap[0]
        joined = sums[a] + sums[b][::-1]
        order = np.argsort(joined, kind="stable")
        joined = joined[order]
        steps.append((a, b, order))
        heapreplace(heap, (int(joined[0] - joined[-1]), len(sums)))
        sums[a] = sums[b] = None
        sums.append(joined)
    places = np.empty((len(sums), shards), np.int64)
    places[-1] = np.arange(shards)
    for k in range(len(steps) - 1, -1, -1):
        a, b, order = steps[k]
        went = np.empty(shards, np.int64)
        went[order] = places[count + k]
        places[a], places[b] = went, went[::-1]
    return sums[-1], places[:count]


def _fill(base: np.ndarray):
    """For the groups of each leaf the shard to put them in, when ``base`` bytes are in the shards already."""
    order = np.argsort(base, kind="stable")

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, "leaf"):
            for _, own in rows.groupby("leaf", sort=False):
                parts = np.zeros((len(own) + 1, len(base)), np.int64)
                parts[:-1, -1] = own["bytes"]
                parts[-1] = base[order]
                _, places = difference(parts)
                shard_at = np.empty(len(base), np.int64)
                shard_at[places[-1]] = order
                yield pd.DataFrame({"item": own["item"].to_numpy(), "bytes": own["bytes"].to_numpy(), "shard": shard_at[places[:-1, -1]]})

    return fill


def balance(groups: DataFrame, shards: int) -> DataFrame:
    """Put groups (``item`` long, ``bytes`` long) into shards 0 to ``shards - 1`` of nearly equal bytes.

    Returns ``item`` and ``shard``.  A group is never split, so one that is larger than a shard's share fills its
    shard beyond it.
    """
    total, rows = groups.agg(F.coalesce(F.sum("bytes"), F.lit(0)), F.count("*")).first()
    large = F.col("bytes") * LEAF_ITEMS >= total  # at most LEAF_ITEMS groups
    leaves = -(-rows // LEAF_ITEMS) or 1
    kind, made = "item long, bytes long, shard int", []
    base = np.zeros(shards, np.int64)
    for some, leaf in ((large, F.lit(0)), (~large, F.pmod(F.xxhash64("item", F.lit("leaf")), F.lit(leaves)))):
        dealt = groups.where(some).withColumn("leaf", leaf).repartition("leaf").sortWithinPartitions("leaf", "item")
        made.append(cut_lineage(dealt.mapInPandas(_fill(base // leaves), kind)))
        for row in made[0].groupBy("shard").agg(F.sum("bytes").alias("bytes")).collect():  # one row for each shard
            base[row.shard] = row.bytes
    return made[0].union(made[1]).select("item", "shard")


def shard_documents(docs: DataFrame, shards: int = 40) -> DataFrame:
    """Deal documents to shards of nearly equal bytes; documents with equal texts stay together.

    Takes ``doc_id`` and ``text``.  Returns ``doc_id``, ``size`` (bytes of the text in UTF-8 and 16 for the row),
    ``text_crc32``, ``shard`` and ``slot``, the position in the shard.  A null text counts as one without bytes.
    """
    text = F.coalesce("text", F.lit(""))
    sized = docs.select("doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("item"))
    sized = cut_lineage(sized)
    groups = cut_lineage(sized.groupBy("item").agg(F.sum("size").alias("bytes")))
    shard_of = balance(groups, shards)
    placed = ranked(sized.join(shard_of, "item").drop("item"), "shard", "doc_id", name="_rank")
    starts = placed.groupBy("shard").agg(F.min("_rank").alias("_first"))
    # one row for each shard
    return placed.join(F.broadcast(starts), "shard").select("doc_id", "size", "text_crc32", "shard", (F.col("_rank") - F.col("_first")).alias("slot"))


def byte_balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes, with the law they follow; growing to more shards deals anew."""
    found = shard_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
    law, grown = F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return found.select("doc_id", "size", "text_crc32", law, "shard", "slot", grown)
