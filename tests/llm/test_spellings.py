"""Spelling groups equal a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter
from zlib import crc32

from conftest import sf_dir
from trolley.llm.spellings import misspelled_words, spelling_groups

COLUMNS = ["word", "form", "root", "n", "n_near", "form_n"]


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def plain(counts: dict[str, int]) -> list[tuple]:
    """By all pairs of words with equal halves or near lengths; small tables only."""
    forms, found = {}, {}
    for word, n in counts.items():
        others = [o for o in counts if near(word, o)]
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        forms[word] = best if best and counts[best] >= 5 * n else None
        found[word] = len(others)
    out = []
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        out.append((word, forms[word], root, n, found[word], counts.get(forms[word])))
    return sorted(out, key=repr)


def groups(spark, counts: dict[str, int]) -> list[tuple]:
    found = spelling_groups(spark.createDataFrame(list(counts.items()), "word string, n long"))
    return sorted((tuple(r[c] for c in COLUMNS) for r in found.collect()), key=repr)


def test_equals_all_pairs(spark):
    rnd = random.Random(3)
    counts = {"".join(rnd.choices("abé", k=rnd.randint(1, 7))): rnd.choice([5, 6, 25, 30, 125, 700, 4000]) for _ in range(900)}
    assert groups(spark, counts) == plain(counts)


def test_repeated_letters_and_long_words(spark):
    long = "ab" * 40_000
    counts = {"aaaaaa": 5, "aaaaaaa": 25, "aaaaaaaa": 125, "aaabaaa": 5, "": 9, "x": 50, long: 5, long + "a": 30, long[1:]: 7}
    assert groups(spark, counts) == plain(counts)


def test_no_words(spark):
    assert groups(spark, {}) == []


def test_words_of_documents(spark):
    counts = Counter()
    for doc in spark.read.parquet(f"{sf_dir('odd')}/documents.parquet").collect():
        for run in re.findall("[A-Za-zÀ-ÿ]+", doc.text or ""):
            word = "".join(c.lower() if "A" <= c <= "Z" else c for c in run)
            check = crc32(f"{doc.doc_id}:{word}".encode())
            counts[word[: check % len(word)] + word[check % len(word) + 1 :] if check % 199 == 0 else word] += 1
    kept = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    got = sorted((tuple(r[c] for c in COLUMNS) for r in misspelled_words(spark, sf_dir("odd")).collect()), key=repr)
    assert len(got) == len(kept)
    sample = {r[0]: r for r in got}
    for word in sorted(kept)[::37]:
        others = [o for o in kept if near(word, o)]
        best = min(others, key=lambda o: (-kept[o], o), default=None)
        form = best if best and kept[best] >= 5 * kept[word] else None
        assert sample[word][:2] + sample[word][3:] == (word, form, kept[word], len(others), kept.get(form))
