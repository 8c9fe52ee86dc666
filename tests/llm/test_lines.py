"""Line deduplication against a comparison of all pairs of lines."""

import random

import pytest
from pyspark.sql import functions as F

from trolley.llm import lines
from trolley.llm.groups import pair_cells
from trolley.llm.lines import repeated_lines, without_lines

SCHEMA = "doc_id long, text string"


def tokens(line):
    words = line.lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def by_hand(rows):
    all_lines = sorted({(i, n, line) for i, text in rows for n, line in enumerate((text or "").split("\n"))})
    sets, found = [(i, n, tokens(line)) for i, n, line in all_lines], {}
    for k, (i, n, mine) in enumerate(sets):
        earlier = [j for j, _, other in sets[:k] if mine and other and len(mine & other) * 5 >= 4 * len(mine | other)]
        if earlier:
            found.setdefault(i, (set(), set()))[0].add(n)
            found[i][1].add(earlier[0])
    return {i: (sorted(a), sorted(b)) for i, (a, b) in found.items()}


def test_against_all_pairs(spark):
    rng = random.Random(1)
    words = ["the", "of", "and"] * 30 + [f"word{i}" for i in range(300)]
    known, rows = [], []
    for i in range(150):
        mine = []
        for _ in range(rng.randint(1, 6)):
            line = rng.choice(known)[:] if known and rng.random() < 0.4 else rng.choices(words, k=rng.choice([1, 2, 4, 5, 9, 40, 90]))
            if rng.random() < 0.5:
                line[rng.choice([0, -1, rng.randrange(len(line))])] = rng.choice(words)
            known.append(line)
            mine.append(rng.choice([" ", "  "]).join(line).title() if rng.random() < 0.2 else " ".join(line))
        rows.append((i, "\n".join(mine)))
    rows += [(900, None), (901, ""), (902, "\n \n\n"), (903, "the the the\nthe the the"), (904, "long " * 50_000), rows[3]]
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as line_no", "2 as tokens", "'x' as words")
    found = {r.doc_id: (r.repeated, r.first_docs) for r in repeated_lines(docs).collect()}
    assert found == by_hand(rows)


def test_removal(spark):
    rows = spark.createDataFrame([("a\nb\n\nc", [0, 3]), ("a\nb", None), (None, [1]), ("a", [0])], "text string, n array<int>")
    assert [r[0] for r in rows.select(without_lines(F.col("text"), F.col("n"))).collect()] == ["b\n", "a\nb", None, ""]


def test_empty_table(spark):
    assert repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0


def test_line_of_a_document_without_id(spark):
    words = [f"w{i}" for i in range(40)]
    rows = [(None, " ".join(words)), (2, " ".join([*words[:-1], "other"])), (3, "something else")]
    found = repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r.doc_id, r.repeated) for r in found] == [(2, [0])]


@pytest.mark.parametrize("crowd", [20, 1000])
def test_one_phrase_in_many_short_lines(spark, monkeypatch, crowd):
    """Lines around one phrase, more than a cell holds, so that the token they share is dealt to several."""
    rng = random.Random(4)
    monkeypatch.setattr(lines, "CROWD", crowd)
    monkeypatch.setattr(lines, "pair_cells", lambda rows, key, member: pair_cells(rows, key, member, 40))
    phrase = "rare0 rare1 rare2 rare3 rare4 rare5 rare6 rare7 rare8".split()
    rows = [(i, " ".join(phrase + rng.choices(["a", "b", "c"], k=rng.randint(0, 3)) + ["the"] * rng.randint(0, 1))) for i in range(300)]
    rows += [(1000 + i, "the a b c") for i in range(50)]
    found = {r.doc_id: (r.repeated, r.first_docs) for r in repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == by_hand(rows)
