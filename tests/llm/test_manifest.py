"""Proofs of a Merkle manifest equal a plain construction of the trees, and only altered records fail."""

from __future__ import annotations

import random
from hashlib import sha256
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from trolley.llm.manifest import merkle_proofs, record_digest, tamper_check

COLUMNS = ["doc_id", "digest", "subroot", "root", "proof", "folded"]


def h(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def tree(digests: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for every leaf its siblings left and right on each level."""
    paths, members = [[] for _ in digests], [[i] for i in range(len(digests))]
    while len(digests) > 1:
        runs = [range(i, min(i + 8, len(digests))) for i in range(0, len(digests), 8)]
        for run in runs:
            for i in run:
                sides = "".join(digests[j] for j in run if j < i), "".join(digests[j] for j in run if j > i)
                for leaf in members[i]:
                    paths[leaf].append(sides)
        members = [[leaf for i in run for leaf in members[i]] for run in runs]
        digests = [h("".join(digests[i] for i in run)) for run in runs]
    return digests[0], paths


def plain(rows: list[tuple]) -> list[tuple]:
    """``rows``: doc_id, lang, digest, claimed."""
    langs = sorted({r[1] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    parts = [sorted((r for r in rows if r[1] == lang), key=lambda r: (r[0] is not None, r[0] or 0, r[2])) for lang in langs]
    made = [tree([r[2] for r in part]) for part in parts]
    root, above = tree([m[0] for m in made])
    out = []
    for part, (subroot, paths), upper in zip(parts, made, above):
        for (doc_id, _, digest, claimed), path in zip(part, paths):
            folded = claimed or digest
            for left, right in path + upper:
                folded = h(left + folded + right)
            out.append((doc_id, digest, subroot, root, h("".join(a + b for a, b in path + upper)), folded))
    return sorted(out, key=repr)


def proofs(spark, rows: list[tuple]) -> list[tuple]:
    found = merkle_proofs(spark.createDataFrame(rows, "doc_id long, lang string, digest string, claimed string"))
    return sorted((tuple(r[c] for c in COLUMNS) for r in found.collect()), key=repr)


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 1, None: 1}, {"en": 8, "fr": 9, "": 1, None: 65}, {"en": 4097, "é": 600, "z": 2}, {str(i): 2 for i in range(70)}])
def test_equals_plain_trees(spark, sizes):
    rnd = random.Random(5)
    rows = [(rnd.randrange(1 << 60), lang, h(f"{lang} {i}"), h("other") if i % 5 == 0 else None) for lang, n in sizes.items() for i in range(n)]
    assert proofs(spark, rows) == plain(rows)


def test_repeated_rows_and_null_ids(spark):
    rows = [(1, "en", h("a"), None), (1, "en", h("a"), None), (1, "en", h("b"), None), (None, "en", h("c"), None), (None, None, h("d"), None)]
    assert proofs(spark, rows) == plain(rows)


def test_no_rows(spark):
    assert proofs(spark, []) == []


def test_record_digest_tells_fields_apart(spark):
    rows = spark.createDataFrame([(None, "é"), ("", "-"), ("-", "")], "a string, b string").select(record_digest(F.col("a"), F.col("b")))
    assert [r[0] for r in rows.collect()] == [h("-2:é"), h("0:1:-"), h("1:-0:")]


def test_only_changed_documents_fail(spark):
    found = tamper_check(spark, sf_dir("odd")).collect()
    docs = {r.doc_id: r for r in spark.read.parquet(f"{sf_dir('odd')}/documents.parquet").collect()}
    assert len(found) == len(docs)
    for r in found:
        text = docs[r.doc_id].text or ""
        changed = crc32(str(r.doc_id).encode()) % 3 == 0 and any("A" <= c <= "Z" for c in text)
        assert r.verified == (not changed)
        assert (r.folded_root == r.root) == r.verified
