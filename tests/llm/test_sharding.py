"""Sharding by differencing: whole groups, balance, positions, odd rows."""

import itertools
import random
import zlib

import numpy as np

from trolley.llm import sharding

SCHEMA = "doc_id long, text string"


def test_difference_adds_up():
    rng = np.random.default_rng(4)
    parts = np.sort(rng.integers(0, 1000, (50, 6)), axis=1)
    sums, places = sharding.difference(parts)
    again = np.zeros(6, np.int64)
    for part, place in zip(parts, places):
        assert sorted(place) == list(range(6))
        np.add.at(again, place, part)
    assert (again == sums).all() and sums[-1] - sums[0] < 60


def test_small_case_against_all_partitions(spark):
    sizes = [8, 7, 6, 5, 4, 13, 21]
    groups = spark.createDataFrame(list(enumerate(sizes)), "item long, bytes long")
    sums = [0, 0]
    for r in sharding.balance(groups, 2).collect():
        sums[r.shard] += sizes[r.item]
    best = min(abs(sum(s * x for s, x in zip(sizes, signs))) for signs in itertools.product([1, -1], repeat=len(sizes)))
    assert abs(sums[0] - sums[1]) <= best + 2


def test_documents(spark, monkeypatch):
    monkeypatch.setattr(sharding, "LEAF_ITEMS", 300)  # several levels
    rng = random.Random(2)
    rows = [(i, "t" * rng.randint(0, 3000) + str(rng.randint(0, 40))) for i in range(2000)]
    rows += [(5000 + i, "a long text " * 50) for i in range(40)] + [(6000, None), (6001, None), (6002, ""), (6003, "é" * 100_000)] + rows[:3]
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "0 as shard", "1 as item", "2 as leaf")
    found = sharding.shard_documents(docs, 7).collect()
    assert len(found) == len(rows)
    texts = {i: (t or "").encode() for i, t in rows}
    assert all(r["size"] == len(texts[r.doc_id]) + 16 and r.text_crc32 == zlib.crc32(texts[r.doc_id]) for r in found)
    shard_of = {}
    for r in found:
        assert shard_of.setdefault(texts[r.doc_id], r.shard) == r.shard
    sums = [sum(r["size"] for r in found if r.shard == k) for k in range(7)]
    assert max(sums) - min(sums) < 0.01 * max(sums)
    for k in range(7):
        assert sorted(r.slot for r in found if r.shard == k) == list(range(sum(r.shard == k for r in found)))


def test_empty_table(spark):
    assert sharding.shard_documents(spark.createDataFrame([], SCHEMA)).count() == 0
