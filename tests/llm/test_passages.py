"""Removed passages equal a comparison of all passages of 50 bytes."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from conftest import sf_dir
from trolley.llm import passages
from trolley.llm.passages import passage_report, remove_passages


def plain(docs: list[tuple]) -> list[tuple]:
    """``docs``: doc_id and text."""
    key = lambda i: -(1 << 63) if i is None else i
    texts = [(i, (t or "").encode()) for i, t in docs]
    first = {}
    for i, t in texts:
        for s in range(len(t) - 49):
            w = t[s : s + 50]
            first[w] = min(first.get(w, key(i)), key(i))
    out = []
    for i, t in texts:
        gone = bytearray(len(t))
        for s in range(len(t) - 49):
            if first[t[s : s + 50]] < key(i):
                gone[s : s + 50] = b"\1" * 50
        left = bytes(b for b, g in zip(t, gone) if not g)
        runs = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out.append((i, len(t), len(t) - len(left), runs, left))
    return sorted(out, key=repr)


def reported(rows) -> list[tuple]:
    return sorted(((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in rows), key=repr)


def check(spark, tmp_path, docs: list[tuple]) -> None:
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    want = sorted([(*r[:4], sha256(r[4]).hexdigest()) for r in plain(docs)], key=repr)
    assert reported(passage_report(spark, str(tmp_path)).collect()) == want


def mosaic(seed: int, count: int) -> list[tuple]:
    """Texts put together from parts of a few common ones, so that repeated passages have all kinds of edges."""
    rnd = random.Random(seed)
    pool = ["".join(rnd.choices("ab é\n", k=400)) for _ in range(6)] + ["a" * 300, "xyz" * 100]
    docs = []
    for i in range(count):
        text = ""
        for _ in range(rnd.randint(0, 6)):
            start = rnd.randrange(300)
            text += rnd.choice(pool)[start : start + rnd.randint(1, 120)] + "".join(rnd.choices("cdefg", k=rnd.randint(0, 3)))
        docs.append((rnd.randrange(count * 2), text))
    return docs


@pytest.mark.parametrize("seed", range(3))
def test_equals_all_passages(spark, tmp_path, seed):
    check(spark, tmp_path, mosaic(seed, 250))


def test_common_anchors_apart(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(passages, "SAMPLE", 1)
    monkeypatch.setattr(passages, "LEAST_COMMON", 5)
    check(spark, tmp_path, mosaic(7, 250))


def test_slices_of_long_texts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(passages, "SLICE", 130)
    check(spark, tmp_path, mosaic(8, 120))


def test_odd_rows(spark, tmp_path):
    line = "the same fifty bytes, or a little more than fifty, stand here"
    check(spark, tmp_path, [(None, line), (1, line), (1, line), (1, line + "!"), (2, None), (3, ""), (4, line[:49]), (5, "x" + line[:50] + "y"), (5, line + line)])


def test_no_documents(spark, tmp_path):
    check(spark, tmp_path, [])


def test_text_left(spark):
    line = "é" * 25
    docs = spark.createDataFrame([(1, line), (2, "before " + line + " after"), (3, None)], "doc_id long, text string")
    assert sorted(map(tuple, remove_passages(docs).select("doc_id", "text").collect())) == [(1, line), (2, "before  after"), (3, "")]


def test_table(spark):
    docs = spark.read.parquet(f"{sf_dir('odd')}/documents.parquet").select("doc_id", "text").collect()
    want = sorted([(*r[:4], sha256(r[4]).hexdigest()) for r in plain(list(map(tuple, docs)))], key=repr)
    assert reported(passage_report(spark, sf_dir("odd")).collect()) == want
