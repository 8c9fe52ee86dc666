"""SimHash near-duplicates against a comparison of all pairs."""

import random

import xxhash

from trolley.llm.groups import pair_cells
from trolley.llm.simhash import anchors, fingerprint_text, near_duplicates
from pyspark.sql import functions as F


def by_hand(text):
    words = [w for w in (text or "").translate({c: c + 32 for c in range(65, 91)} | {c: 32 for c in range(9, 14)}).split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_fingerprint():
    for text in (None, "", " \n\t", "One", "one TWO", "a b c", "Ä B\x0bc d e f g", "x y z w " * 500):
        assert fingerprint_text(text) % (1 << 64) == by_hand(text)
    assert fingerprint_text("a b c d " * 30_000) % (1 << 64) == by_hand("a b c d " * 30_000)


def test_anchors_meet(spark):
    rng = random.Random(5)
    pairs = []
    for _ in range(300):
        code = rng.getrandbits(64)
        other = code
        for bit in rng.sample(range(64), rng.randint(0, 3)):
            other ^= 1 << bit
        pairs.append([x - (1 << 64) if x >> 63 else x for x in (code, other)])
    shared = F.arrays_overlap(anchors(F.col("a")), anchors(F.col("b")))
    assert spark.createDataFrame(pairs, "a long, b long").where(~shared).count() == 0


def test_groups_against_all_pairs(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    rows = [(1, None), (2, ""), (3, "  "), (4, "one")]
    for group in range(30):
        text = rng.choices(words, k=rng.choice([5, 60, 400]))
        for _ in range(rng.choice([1, 2, 12])):
            copy = list(text)
            copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append((100 + len(rows), " ".join(copy)))
    rows += rows[-3:]  # repeated rows
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("code", F.lit("x")).withColumn("node", F.lit(1))
    found = near_duplicates(docs).collect()
    assert len(found) == len(rows)
    codes = {i: fingerprint_text(t) % (1 << 64) for i, t in rows}
    lowest = {i: i for i in codes}
    while True:
        now = {i: min(lowest[j] for j in codes if (codes[i] ^ codes[j]).bit_count() <= 3) for i in codes}
        if now == lowest:
            break
        lowest = now
    assert {r.doc_id: r.component_id for r in found} == lowest


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_generated_rows_are_not_broadcast(spark):
    rows = spark.range(1000).select("id", F.explode(F.sequence(F.lit(0), F.col("id"))).alias("key"))
    plan = pair_cells(rows, "key", F.col("id"))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_documents_are_not_broadcast(spark):
    docs = spark.createDataFrame([(1, "a b c d"), (2, "a b c d"), (3, "e f g h")], "doc_id long, text string")
    plan = near_duplicates(docs)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
