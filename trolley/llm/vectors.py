"""Near-duplicate vectors through spherical-cap filters.

A filter is a direction; a vector passes it if the two enclose a small enough angle, that is, if the vector lies in the
cap around that direction.  Vectors that are close to each other tend to pass the same filters.  The directions form a
product code: each is put together from one short code vector for each block of dimensions, so the filters that a
vector passes are listed block by block, without trying them all.  Vectors are joined on filters and then compared.

Larger tables need narrower caps, which close vectors share less often; more product codes make up for it.
"""

from __future__ import annotations

from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trolley.llm.groups import local_components, pair_cells, whole_groups
from trolley.operators.components import connected_components
from trolley.session import cut_lineage

# The share of pairs at the least cosine that meet in a filter; closer ones meet more often.
LEAST_RECALL = 0.999
# Blocks of dimensions in a product code, and the filters of a code that a vector passes on average.
BLOCKS = 2
FILTERS_PASSED = 3.5
ROWS_PER_FILTER = 60


def usable(vector: Column) -> Column:
    """True for a vector that has a direction: not null or empty, all components finite, not all of them 0."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def passed_filters(units: np.ndarray, codes: int, threshold: float, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of a row of ``units`` and a filter whose product is ``threshold`` or more, as rows and filter numbers.

    A block at a time, partial sums are dropped that even the best codes of the blocks to come can't lift over the
    threshold.  Directions come from a fixed seed, so reruns agree.
    """
    rng = np.random.default_rng((seed, units.shape[1]))
    turn, _ = np.linalg.qr(rng.standard_normal((units.shape[1], units.shape[1])))
    parts = np.array_split(units @ turn, min(BLOCKS, units.shape[1]), axis=1)
    scores = []
    for part in parts:
        code = rng.standard_normal((codes, part.shape[1]))
        scores.append(part @ (code / np.linalg.norm(code, axis=1, keepdims=True)).T / np.sqrt(len(parts)))
    to_come = np.cumsum([s.max(axis=1) for s in scores][::-1], axis=0)[::-1]
    rows, filters, sums = np.arange(len(units)), np.zeros(len(units), np.int64), np.zeros(len(units))
    for k, score in enumerate(scores):
        joined = sums[:, None] + score[rows]
        needed = threshold - (to_come[k + 1][rows] if k + 1 < len(scores) else 0)
        at, code = np.nonzero(joined >= np.reshape(needed, (-1, 1)))
        rows, filters, sums = rows[at], filters[at] * codes + code, joined[at, code]
    return rows, filters


def filter_plan(size: int, distinct: int, least_cosine: float) -> tuple[int, float, int]:
    """For vectors of ``size`` dimensions: code vectors in a block, the least product with a filter, and product codes.

    A random direction passes FILTERS_PASSED of each product code on average, but caps stay wide enough for two vectors
    at ``least_cosine``, which matters in few dimensions.  How often such vectors meet in one product code is tried on
    random pairs; it gives the number of codes that LEAST_RECALL takes.
    """
    normal, blocks = NormalDist(), min(BLOCKS, size)
    codes = 16 + round((distinct * FILTERS_PASSED / ROWS_PER_FILTER) ** (1 / BLOCKS))
    share = min(0.5, max(FILTERS_PASSED / codes**blocks, normal.cdf(-0.7 * least_cosine * np.sqrt(size))))
    codes = min(codes, int(np.ceil((FILTERS_PASSED / share) ** (1 / blocks))))
    limit = normal.inv_cdf(1 - share) / np.sqrt(size)
    rng, pairs, seeds, met = np.random.default_rng(size), 250, 8, 0
    for seed in range(seeds):
        a, b = rng.standard_normal((2, pairs, size))
        a /= np.linalg.norm(a, axis=1, keepdims=True)
        if size > 1:
            b -= (a * b).sum(axis=1, keepdims=True) * a
            b = least_cosine * a + np.sqrt(1 - least_cosine**2) * b / np.linalg.norm(b, axis=1, keepdims=True)
        else:
            b = a
        rows, filters = passed_filters(np.vstack([a, b]), codes, limit, seed)
        names = filters * pairs + rows % pairs
        met += len(np.unique(np.intersect1d(names[rows < pairs], names[rows >= pairs]) % pairs))
    missed = 1 - (met + 0.5) / (pairs * seeds + 1)
    return codes, limit, int(np.ceil(np.log(1 - LEAST_RECALL) / np.log(missed)))


def _list_filters(distinct: int, least_cosine: float):
    def list_filters(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The filters of each vector, in order."""
        plans = {}
        for batch in batches:
            for size, own in batch.groupby(batch["vector"].map(len)):
                if size not in plans:
                    plans[size] = filter_plan(int(size), distinct, least_cosine)
                codes, limit, product_codes = plans[size]
                for start in range(0, len(own), 500):
                    some = own.iloc[start : start + 500]
                    units = np.stack(some["vector"].to_numpy()).astype(np.float64)
                    units /= np.abs(units).max(axis=1, keepdims=True)
                    units /= np.linalg.norm(units, axis=1, keepdims=True)
                    found = [passed_filters(units, codes, limit, seed) for seed in range(product_codes)]
                    names = np.concatenate([(f * product_codes + k) * 100_000 + size for k, (_, f) in enumerate(found)])
                    rows = np.concatenate([r for r, _ in found])
                    lists = np.split(names[np.argsort(rows, kind="stable")], np.cumsum(np.bincount(rows, minlength=len(some)))[:-1])
                    yield some.assign(filters=[np.sort(x) for x in lists])

    return list_filters


def _compare(least_cosine: float):
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """In each cell link close vectors; a pair counts only at the first filter that both pass."""
        for rows in whole_groups(batches, "cell"):
            for at in rows.groupby("cell", sort=False).indices.values():
                vectors = np.stack(rows["vector"].to_numpy()[at]).astype(np.float64)
                vectors /= np.abs(vectors).max(axis=1, keepdims=True)
                units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
                part = rows["part"].to_numpy()[at]
                linked = np.triu(units @ units.T >= least_cosine, 1)
                if part[0]:  # two blocks meet here; each is compared with itself elsewhere
                    linked &= part[:, None] != part
                near = np.flatnonzero(linked.any(axis=0) | linked.any(axis=1))
                if not len(near):
                    continue
                at, linked = at[near], linked[np.ix_(near, near)]
                earlier = rows["earlier"].to_numpy()[at]
                names, column = np.unique(np.concatenate(earlier), return_inverse=True)
                passes = np.zeros((len(at), len(names)), np.float32)
                passes[np.repeat(np.arange(len(at)), [len(f) for f in earlier]), column] = 1
                linked &= passes @ passes.T == 0
                a, b = np.nonzero(linked)
                copies, node = rows["copies"].to_numpy()[at], rows["node"].to_numpy()[at]
                links = linked @ copies + copies @ linked
                low = local_components(len(at), a, b)
                order = links > 0
                yield pd.DataFrame({"node": node[order], "links": links[order], "other": node[low[order]]})

    return compare


def near_vectors(vectors: DataFrame, least_cosine: float = 0.95) -> DataFrame:
    """Link vectors with a cosine of at least ``least_cosine``.

    Takes ``vec_id`` and ``embedding``.  Returns a row for each vector: ``vec_id``, ``n_links`` (other ids linked
    directly), ``component_id`` (the smallest id reachable) and ``kept`` (it is that id).  Equal vectors are compared
    with others once.  Vectors without direction (see ``usable``) link with nothing, nor do vectors of different
    lengths.  Rows that repeat id and vector count as one vector, and each gets its row.  Of the pairs at
    ``least_cosine``, which is above 0, a share of LEAST_RECALL is found whatever the size of the table.
    """
    if not 0 < least_cosine <= 1:
        raise ValueError("least_cosine must be above 0 and at most 1")
    given = vectors.select("vec_id", "embedding")
    classes = given.where(usable(F.col("embedding"))).groupBy(F.col("embedding").alias("vector"))
    classes = cut_lineage(classes.agg(F.min("vec_id").alias("node"), F.count_distinct("vec_id").alias("copies")))
    filtered = classes.mapInPandas(_list_filters(classes.count(), least_cosine), "vector array<float>, node long, copies long, filters array<long>")
    rows = cut_lineage(filtered).select("vector", "node", "copies", "filters", F.posexplode("filters").alias("place", "filter"))
    rows = rows.withColumn("earlier", F.slice("filters", F.lit(1), F.col("place"))).drop("filters", "place")
    cells = pair_cells(rows, "filter", F.col("node")).repartition("cell").sortWithinPartitions("cell", "node")
    found = cut_lineage(cells.mapInPandas(_compare(least_cosine), "node long, links long, other long"))
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("other").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    named = classes.join(links, "node", "left").join(groups, "node", "left").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id")
    )
    found = given.join(named, F.col("embedding") == F.col("vector"), "left")
    component = F.coalesce("component_id", "vec_id")
    return found.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))


def linked_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate links and groups of all embeddings, whatever their labels."""
    return near_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
