"""A Merkle tree over the records of a table, with a proof for every record, by time-forward processing.

Every node has a label: its tree, its level and its place there.  A priority queue in the order of labels delivers the
digests of children to their parent, which takes them out together and sends its own digest on.  A sweep in reversed
order then hands each node its path: the siblings on the way to the root.  A tree is worked on in blocks of some levels;
what blocks send to each other travels through Spark's sorted shuffle, so no task holds more than a block.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from heapq import heappop, heappush

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trolley.llm.groups import whole_groups
from trolley.llm.ranks import ranked
from trolley.session import broadcast_if_small, cut_lineage

FAN = 8
BLOCK_LEVELS = 4
BLOCK = FAN**BLOCK_LEVELS


def digest_of(text: str) -> str:
    return sha256(text.encode("ascii")).hexdigest()


def send_up(digests: list[str], size: int) -> tuple[str, list[tuple[tuple[int, int], list[str]]]]:
    """The digest on top of a block, and the label and children of its inner nodes in the order of labels.

    ``size`` is the number of nodes of the whole level, which decides how many levels are left.
    """
    levels, size = 0, int(size)
    while levels < BLOCK_LEVELS and FAN**levels < size:
        levels += 1
    queue = [((1, i // FAN), i, digest) for i, digest in enumerate(digests)]  # sorted, so it is a heap
    nodes = []
    while queue[0][0][0] <= levels:
        label, children = queue[0][0], []
        while queue and queue[0][0] == label:
            children.append(heappop(queue)[2])
        nodes.append((label, children))
        heappush(queue, ((label[0] + 1, label[1] // FAN), label[1], digest_of("".join(children))))
    return queue[0][2], nodes


def send_down(nodes: list[tuple[tuple[int, int], list[str]]], path: str) -> list[str]:
    """The paths of a block's lowest nodes.  A path holds ``left|right`` siblings for every level, lowest first."""
    paths = {nodes[-1][0] if nodes else (0, 0): path}
    for (level, place), children in reversed(nodes):
        above = paths.pop((level, place))
        for i in range(len(children)):
            siblings = "".join(children[:i]) + "|" + "".join(children[i + 1 :])
            paths[level - 1, place * FAN + i] = f"{siblings},{above}" if above else siblings
    return [paths[0, i] for i in range(len(paths))]


def fold(digest: str, path: str) -> str:
    """The root that follows from a digest and its path."""
    for level in path.split(",") if path else []:
        left, right = level.split("|")
        digest = digest_of(left + digest + right)
    return digest


def _tops(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in whole_groups(batches, ["tree", "block"]):
        tops = [(*key, -(-block["size"].iloc[0] // BLOCK), send_up(list(block["digest"]), block["size"].iloc[0])[0]) for key, block in rows.groupby(["tree", "block"])]
        yield pd.DataFrame(tops, columns=["tree", "at", "size", "digest"])


def _paths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each block starts with a row that has its path."""
    for rows in whole_groups(batches, ["tree", "block"]):
        for _, block in rows.groupby(["tree", "block"]):
            path, block = block["path"].iloc[0], block.iloc[1:]
            nodes = send_up(list(block["digest"]), block["size"].iloc[0])[1]
            yield block[["tree", "at"]].assign(path=send_down(nodes, path))


def _proofs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """As above for the leaves, whose paths are used at once and not kept."""
    for rows in whole_groups(batches, ["tree", "block"]):
        for _, block in rows.groupby(["tree", "block"]):
            path, top, block = block["path"].iloc[0], block["digest"].iloc[0], block.iloc[1:]
            paths = send_down(send_up(list(block["digest"]), block["size"].iloc[0])[1], path)
            proofs = [digest_of(p.replace(",", "").replace("|", "")) for p in paths]
            yield block[["doc_id", "digest"]].assign(subroot=top, proof=proofs, folded=list(map(fold, block["claimed"], paths)))


def in_blocks(nodes: DataFrame) -> DataFrame:
    block = F.floor(F.col("at") / BLOCK) if "block" not in nodes.columns else F.col("block")
    return nodes.withColumn("block", block).repartition("tree", "block").sortWithinPartitions("tree", "block", "at")


def climb(nodes: DataFrame) -> list[DataFrame]:
    """From the lowest nodes of trees to their roots, a block at a time: the nodes that each pass starts from."""
    passes = [nodes]
    largest = nodes.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        tops = in_blocks(passes[-1].select("tree", "at", "size", "digest")).mapInPandas(_tops, "tree long, at long, size long, digest string")
        passes.append(cut_lineage(tops))
        largest = -(-largest // BLOCK)
    return passes


def with_messages(nodes: DataFrame, paths: DataFrame) -> DataFrame:
    """The nodes in blocks, each led by the row with its path."""
    first = paths.select("tree", F.col("at").alias("block"), F.lit(-1).cast("long").alias("at"), *[c for c in ("digest", "path") if c in paths.columns])
    blocks = nodes.withColumn("block", F.floor(F.col("at") / BLOCK))
    return in_blocks(blocks.unionByName(first, allowMissingColumns=True))


def descend(passes: list[DataFrame], paths: DataFrame) -> DataFrame:
    """Hand the paths of the roots down to the nodes that the first of the given passes starts from."""
    for nodes in reversed(passes):
        paths = cut_lineage(with_messages(nodes, paths).mapInPandas(_paths, "tree long, at long, path string"))
    return paths


def merkle_proofs(records: DataFrame) -> DataFrame:
    """Build a tree for each ``lang``, and one over their roots, and check every record against the root.

    Takes ``doc_id``, ``lang``, ``digest`` (lowercase hex of the record) and ``claimed`` (the digest that is to be
    checked; null where it is ``digest`` itself).  Within a language the records are ordered by ``doc_id``, null first;
    rows that share an id are ordered by digest, so repeated rows may stand in any order.  Null is a language of its own.
    Returns ``doc_id``, ``digest``, ``subroot``, ``root``, ``proof`` (the digest of all siblings up to the root) and
    ``folded`` (the root that follows from ``claimed``).  An empty table gives no rows.
    """
    placed = cut_lineage(ranked(records.select("doc_id", "lang", "digest", F.coalesce("claimed", "digest").alias("claimed")), "lang", "doc_id", "digest"))
    trees = cut_lineage(placed.groupBy("lang").agg(F.min("rank").alias("tree"), F.count("*").alias("size")))
    known, _ = broadcast_if_small(trees.withColumnRenamed("lang", "_lang"))
    leaves = placed.join(known, F.col("lang").eqNullSafe(F.col("_lang")))
    leaves = leaves.select("tree", (F.col("rank") - F.col("tree")).alias("at"), "size", "digest", "claimed", F.col("doc_id").cast("string").alias("doc_id"))

    inner = climb(leaves)
    subroots = inner[-1].select("tree", "digest")
    count = trees.count()
    top = ranked(subroots, "tree").select(F.lit(0).cast("long").alias("tree"), F.col("rank").alias("at"), F.lit(count).cast("long").alias("size"), "digest", F.col("tree").alias("of"))
    outer = climb(cut_lineage(top))
    root = outer[-1].first()
    start = outer[-1].select("tree", "at", F.lit("").alias("path"))
    paths = descend(outer[:-1], start).join(outer[0].select("at", "of", "digest"), "at")
    paths = paths.select(F.col("of").alias("tree"), F.lit(0).cast("long").alias("at"), "digest", "path")

    # the root of each tree goes along with its path
    down = descend(inner[1:-1], paths)
    if "digest" not in down.columns:
        down = down.join(paths.select("tree", "digest"), "tree")
    proofs = with_messages(leaves, down).mapInPandas(_proofs, "doc_id string, digest string, subroot string, proof string, folded string")
    doc_id = F.col("doc_id").cast(records.schema["doc_id"].dataType).alias("doc_id")  # text on the way, as pandas has no null numbers
    return proofs.select(doc_id, "digest", "subroot", F.lit(root["digest"] if root else None).cast("string").alias("root"), "proof", "folded")


def record_digest(*fields: Column) -> Column:
    """SHA-256 of a record: for each field ``-`` if it is null, else its bytes in UTF-8, led by their number and a colon."""

    def told(field: Column) -> Column:
        return F.coalesce(F.concat(F.octet_length(field).cast("string"), F.lit(":"), field), F.lit("-"))

    return F.sha2(F.concat(*[told(f.cast("string")) for f in fields]), 256)


def tamper_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proofs for all documents; a third of them claim a text in lower case, which must not pass if it differs."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    altered = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, record_digest(*fields, lowered))
    proofs = merkle_proofs(docs.select("doc_id", "lang", record_digest(*fields, F.col("text")).alias("digest"), altered.alias("claimed")))
    verified = (F.col("folded") == F.col("root")).alias("verified")
    return proofs.select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", F.col("proof").alias("proof_sha256"), F.col("folded").alias("folded_root"), verified)
