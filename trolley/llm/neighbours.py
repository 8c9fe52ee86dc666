"""Approximate nearest neighbours with a forest of hash prefixes.

Each tree hashes every vector to a string of 64 bits, each bit telling the side of a random plane, and keeps the strings
in a sorted array.  Vectors with a long common prefix are likely to be close.  A query first takes the vectors that
share its longest prefixes, then goes up in all trees at once, a bit at a time, and takes those that share shorter ones.
It stops when a vector as close as its worst neighbour so far would have been met with the certainty asked for.

The indexed vectors are dealt to blocks that fit a task, each with a forest of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trolley.llm.groups import whole_groups
from trolley.llm.vectors import usable
from trolley.session import cut_lineage

TREES = 32
BITS = 64
BLOCK_ROWS = 20_000
QUERY_ROWS = 2_000


class Forest:
    """Sorted arrays of hash strings for the rows of ``vectors``, one for each tree."""

    def __init__(self, vectors: np.ndarray):
        self.vectors, self.centre = vectors, vectors.mean(axis=0)
        self.planes = np.random.default_rng(vectors.shape[1]).standard_normal((vectors.shape[1], TREES * BITS))
        strings = self.strings(vectors)
        self.order = np.argsort(strings, axis=1, kind="stable")
        self.sorted = np.take_along_axis(strings, self.order, axis=1)

    def strings(self, vectors: np.ndarray) -> np.ndarray:
        """The hash string of each vector in each tree, as a number whose highest bit comes first."""
        made = np.empty((TREES, len(vectors)), np.uint64)
        for start in range(0, len(vectors), 2000):
            sides = (vectors[start : start + 2000] - self.centre) @ self.planes > 0
            made[:, start : start + 2000] = np.packbits(sides, axis=1).view(">u8").T
        return made

    def search(self, query: np.ndarray, string: np.ndarray, leave_out: np.ndarray, wanted: int, certainty: float) -> tuple[np.ndarray, np.ndarray]:
        """Rows and distances of the ``wanted`` nearest found for a query, given its string in each tree; ties go to the first rows."""
        seen = leave_out.copy()
        rows, distances = np.empty(0, np.int64), np.empty(0)
        low = high = None
        for length in range(BITS, -1, -1):
            rest = np.uint64((1 << (BITS - length)) - 1)
            first, last = string & ~rest, string | rest
            edges = [(np.searchsorted(s, a), np.searchsorted(s, b, "right")) for s, a, b in zip(self.sorted, first, last)]
            if edges == (low, high):
                continue
            low, high = edges, None
            met = np.unique(np.concatenate([o[a:b] for o, (a, b) in zip(self.order, edges)]))
            met = met[~seen[met]]
            if len(met):
                seen[met] = True
                rows = np.concatenate([rows, met])
                distances = np.concatenate([distances, np.sqrt(((self.vectors[met] - query) ** 2).sum(axis=1))])
                if len(rows) > wanted:
                    close = np.lexsort((rows, distances))[:wanted]
                    rows, distances = rows[close], distances[close]
            if len(rows) >= wanted and self.met_by_now(query, distances.max(), length) >= certainty:
                break
        return rows, distances

    def met_by_now(self, query: np.ndarray, distance: float, length: int) -> float:
        """How likely a vector at that distance shares a prefix of that length with the query in some tree.

        A plane separates the two with the probability of their angle over pi; the other vector is taken to be as
        far from the centre as the query.
        """
        radius = np.linalg.norm(query - self.centre)
        angle = 2 * np.arcsin(min(1.0, distance / (2 * radius))) if radius else np.pi
        return 1 - (1 - (1 - angle / np.pi) ** length) ** TREES


def _search(wanted: int, certainty: float):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, "cell"):
            for _, own in rows.groupby("cell", sort=False):
                asked = own["asks"].to_numpy()
                indexed, queries = own[~asked], own[asked]
                if indexed.empty or queries.empty:
                    continue
                ids = indexed["vec_id"].to_numpy()  # in order, so that ties go to the smaller id
                forest = Forest(np.stack(indexed["embedding"].to_numpy()).astype(np.float64))
                points = np.stack(queries["embedding"].to_numpy()).astype(np.float64)
                strings = forest.strings(points)
                for k, query in enumerate(queries["vec_id"]):
                    at, distances = forest.search(points[k], strings[:, k], ids == query, wanted, certainty)
                    yield pd.DataFrame({"query_id": query, "vec_id": ids[at], "score": distances})

    return search


def nearest(vectors: DataFrame, queries: DataFrame, wanted: int = 10, certainty: float = 0.97) -> DataFrame:
    """The ``wanted`` nearest vectors found for each query by Euclidean distance, the query's own id left out.

    Both tables have ``vec_id`` and ``embedding``.  Returns ``query_id``, ``rank`` (from 1; ties to the smaller id),
    ``vec_id`` and ``score``, the exact distance in double precision; fewer rows if there are fewer vectors.
    ``certainty`` sets how likely each true neighbour is to be met.  Vectors that are null, zero or not finite take no
    part, and queries meet only vectors of their own length.  Of rows that repeat an id one takes part.
    """
    take = lambda rows: rows.select("vec_id", "embedding").where(usable(F.col("embedding"))).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    indexed, asked = cut_lineage(take(vectors)), cut_lineage(take(queries))
    blocks, parts = -(-indexed.count() // BLOCK_ROWS) or 1, -(-asked.count() // QUERY_ROWS) or 1
    deal = lambda n: F.pmod(F.xxhash64("vec_id", F.lit("cell")), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    both = indexed.select("*", F.lit(False).alias("asks"), deal(blocks).alias("block"), every(parts).alias("part")).union(
        asked.select("*", F.lit(True), every(blocks), deal(parts))
    )
    cells = both.withColumn("cell", F.xxhash64("block", "part", F.size("embedding"))).drop("block", "part")
    met = cells.repartition("cell").sortWithinPartitions("cell", "vec_id").mapInPandas(_search(wanted, certainty), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return met.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest of all embeddings for every embedding whose id is divisible by 100."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest(vectors, vectors.where("vec_id % 100 = 0"))
