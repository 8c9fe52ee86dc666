"""SimHash near-duplicates, found through the anchors of a covering code.

Two 64-bit fingerprints that differ in at most three bits differ in at most one bit of one of their halves.  The
codewords of a Hamming code of length 31 are anchors for such a half: every value lies within one bit of an anchor.
So if each fingerprint is copied to every anchor within two bits (the covering radius and the difference still
allowed), any two values one bit apart meet at an anchor.  Fingerprints are then compared anchor by anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trolley.llm.groups import local_components, pair_cells, whole_groups
from trolley.operators.components import connected_components
from trolley.session import cut_lineage

MAX_BITS = 3
SHINGLES_AT_ONCE = 1 << 16


def fingerprint_text(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of the word shingles of a whole text, repeats included, as a signed 64-bit number.

    Letters A to Z are lower-cased and words end at ASCII white space.  A text with fewer words than a shingle has
    one shingle, a text without words (or null) the fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    total = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, total, SHINGLES_AT_ONCE):
        part = words[start : start + SHINGLES_AT_ONCE + shingle_words - 1]
        count = min(SHINGLES_AT_ONCE, total - start)
        shingles = map(b" ".join, zip(*[part[k:] for k in range(shingle_words)])) if len(words) >= shingle_words else [b" ".join(part)]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64, count)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > total, bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_text(t, shingle_words) for t in texts], dtype="int64")

    return simhash(text)


def anchors(code: Column) -> Column:
    """Keys of all anchors within two bits of either half of a fingerprint; the last bit of each half is left out.

    With bits numbered from 1, a value is a codeword if the numbers of its set bits cancel out under exclusive or.
    Otherwise they leave a number s, and flipping bit s, or any two bits i and j with i xor j = s, gives a codeword.
    """
    found = []
    for half in (0, 1):
        value = F.shiftrightunsigned(code, 32 * half).bitwiseAND((1 << 31) - 1)
        rest = F.lit(0)
        for k in range(5):
            mask = sum(1 << (i - 1) for i in range(1, 32) if i >> k & 1)
            rest = rest + F.bit_count(value.bitwiseAND(mask)) % 2 * (1 << k)
        flips = F.array(*[F.lit(0).cast("long"), *[F.lit(1 << i).cast("long") for i in range(31)]])
        partners = F.filter(F.sequence(F.lit(0), F.lit(31)), lambda i: (i < i.bitwiseXOR(rest)) | ((i == 0) & (rest == 0)))
        found.append(F.transform(partners, lambda i: value.bitwiseXOR(F.get(flips, i)).bitwiseXOR(F.get(flips, i.bitwiseXOR(rest))) + (half << 31)))
    return F.concat(*found)


def _near(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compare the fingerprints of each cell; link each to the smallest that it is connected to there."""
    for rows in whole_groups(batches, "cell"):
        cell, code, node = (rows[c].to_numpy() for c in ("cell", "code", "node"))
        code, low = code.view(np.uint64), np.arange(len(rows))
        ends = np.append(np.flatnonzero(np.diff(cell)) + 1, len(rows))
        end_of = ends[np.searchsorted(ends, low, side="right")]
        a, b, i, shift = [], [], low, 1
        while len(i := i[i + shift < end_of[i]]):
            near = i[np.bitwise_count(code[i] ^ code[i + shift]) <= MAX_BITS]
            a.append(near)
            b.append(near + shift)
            shift += 1
            if sum(map(len, a[1:])) > 1_000_000:  # keep what is connected, not every link
                low = local_components(len(rows), np.concatenate([*a, np.arange(len(rows))]), np.concatenate([*b, low]))
                a, b = [], []
        low = local_components(len(rows), np.concatenate([*a, np.arange(len(rows))]), np.concatenate([*b, low]))
        linked = low != np.arange(len(rows))
        yield pd.DataFrame({"a": node[linked], "b": node[low[linked]]})


def near_duplicates(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Group documents whose fingerprints differ in at most three bits, directly or through others.

    Takes ``doc_id`` and ``text``; returns a row for each input row with ``doc_id``, ``code`` (the fingerprint) and
    ``component_id``, the smallest ``doc_id`` reachable.  Equal fingerprints are compared once.  Texts that are null
    or have no words share the fingerprint 0.
    """
    coded = cut_lineage(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("code")))
    nodes = coded.groupBy("code").agg(F.min("doc_id").alias("node"))
    near = nodes.withColumn("anchor", F.explode(anchors(F.col("code"))))
    cells = pair_cells(near, "anchor", F.col("code")).select("cell", "code", "node")
    links = cells.repartition("cell").sortWithinPartitions("cell").mapInPandas(_near, "a long, b long")
    groups = connected_components(links)
    # Spark judges written rows by their compressed files: without the hints it may broadcast a row for each document.
    named = nodes.join(groups.hint("merge"), "node", "left").select("code", F.coalesce("component", "node").alias("component_id"))
    return coded.join(named.hint("merge"), "code").select("doc_id", "code", "component_id")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: ``doc_id``, ``fingerprint`` in hexadecimal, ``component_id``."""
    found = near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")
