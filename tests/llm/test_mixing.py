"""Mixing: targets by hand, totals near their targets, odd rows."""

import random

import pytest

from trolley.llm.mixing import mix_documents, source_targets

SCHEMA = "doc_id long, source string, text string"


def test_targets(spark):
    rows = [("b", 100), ("a", 1000), (None, 500), ("c", 10)]
    found = {r.source: r.target for r in source_targets(spark.createDataFrame(rows, "source string, source_size long")).collect()}
    # 1610 words by weights a 1, b 2, c 3, null 1: b and c stop at 300 and 30, the rest is shared equally
    assert found == pytest.approx({"a": 640, "b": 300, "c": 30, None: 640})


def test_totals(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice(["big"] * 30 + ["x", "y", None]), "w " * int(rng.lognormvariate(3, 1))) for i in range(3000)]
    rows += [(9000, "x", None), (9001, "x", ""), (9002, "y", "w " * 50_000), (9003, "z", None)]
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as size", "2 as target", "'a' as `group`")
    found = mix_documents(docs).collect()
    assert sorted(r.doc_id for r in found) == sorted(r[0] for r in rows)
    assert found == mix_documents(docs.repartition(5)).collect() or sorted(found) == sorted(mix_documents(docs.repartition(5)).collect())
    assert all(0 <= r.copies <= 3 for r in found)
    assert {r.doc_id: r.size for r in found} == {i: len((t or "").split()) for i, _, t in rows}
    for source in {r.source for r in found}:
        own = [r for r in found if r.source == source]
        longest = max(r["size"] for r in own)
        assert abs(sum(r["size"] * r.copies for r in own) - own[0].target) <= longest / 2


def test_repeated_rows_and_empty_table(spark):
    rows = [(1, "a", "x y"), (1, "a", "x y"), (2, "b", "z")]
    found = {r.doc_id: r.source_size for r in mix_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {1: 4, 2: 1}
    assert mix_documents(spark.createDataFrame([], SCHEMA)).count() == 0
