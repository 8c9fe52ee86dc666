"""Near-duplicate vectors and nearest neighbours against comparisons of all pairs."""

import subprocess
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle

from trolley.llm import groups, neighbours, vectors

SCHEMA = "vec_id long, embedding array<float>"


def clustered(seed, n, size=32, spread=0.02):
    rng = np.random.default_rng(seed)
    centres = rng.standard_normal((n, size))
    copies = [c + spread * rng.standard_normal(size) for c in centres for _ in range(rng.choice([1, 1, 1, 3, 20]))]
    return np.array(copies, np.float32)


def linked_by_hand(rows, least=0.95):
    units = {i: np.array(v, np.float64) / np.linalg.norm(v) for i, v in rows}
    ids = sorted(units)
    close = np.array([units[i] for i in ids])
    close = close @ close.T >= least
    low = np.arange(len(ids))
    while (now := np.where(close, low, len(ids)).min(axis=1)).tolist() != low.tolist():
        low = now
    return {i: (int(close[k].sum()) - 1, ids[low[k]]) for k, i in enumerate(ids)}


def test_links_against_all_pairs(spark):
    rows = [(int(i), v.tolist()) for i, v in enumerate(clustered(1, 150))]
    rows += [(9000 + i, [x * 2 for x in rows[7][1]]) for i in range(3)] + [(9100, rows[3][1]), (9101, rows[3][1])]
    odd = [(1, None), (2, []), (3, [0.0] * 32), (4, [float("nan")] + [1.0] * 31), (5, [None] + [1.0] * 31), (6, [float("inf")] * 32)]
    odd = [(20_000 + i, v) for i, v in odd]
    given = spark.createDataFrame(rows + odd + rows[:2], SCHEMA).selectExpr("*", "1 as label", "2 as node", "3 as copies")
    found = vectors.near_vectors(given).collect()
    assert len(found) == len(rows) + len(odd) + 2
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == linked_by_hand(rows) | {i: (0, i) for i, _ in odd}
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)


def test_hot_filters_are_split(spark, monkeypatch):
    """A large group of near copies, dealt to several blocks, counts every link once."""
    rng = np.random.default_rng(2)
    centre = rng.standard_normal(16)
    rows = [(i, (centre + 0.01 * rng.standard_normal(16)).astype(np.float32).tolist()) for i in range(300)]
    monkeypatch.setattr(vectors, "pair_cells", lambda rows, key, member: groups.pair_cells(rows, key, member, block_rows=50))
    found = vectors.near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.n_links, r.component_id) for r in found} == {(299, 0)}


def test_pairs_near_the_limit_are_found(spark):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(1000):
        a, b = np.linalg.qr(rng.standard_normal((64, 2)))[0].T
        rows += [(2 * i, a.tolist()), (2 * i + 1, (0.951 * a + np.sqrt(1 - 0.951**2) * b).tolist())]
    found = vectors.near_vectors(spark.createDataFrame(rows, SCHEMA)).where("n_links > 0").count()
    assert found >= 0.98 * len(rows)


def test_pairs_near_the_limit_meet_in_large_tables():
    rng = np.random.default_rng(6)
    pairs = [np.linalg.qr(rng.standard_normal((64, 2)))[0].T for _ in range(500)]
    given = pd.DataFrame({"vector": [v for a, b in pairs for v in (a, 0.951 * a + np.sqrt(1 - 0.951**2) * b)]})
    for distinct in (20_000, 5_000_000):
        filters = pd.concat(vectors._list_filters(distinct, 0.95)([given]))["filters"].map(set).tolist()
        assert sum(bool(a & b) for a, b in zip(filters[::2], filters[1::2])) >= 0.99 * len(pairs)


def test_links_in_few_dimensions(spark):
    rng = np.random.default_rng(7)
    for size in (1, 2, 3, 5):
        rows = [(i, v.tolist()) for i, v in enumerate(rng.standard_normal((60, size)).astype(np.float32))]
        found = vectors.near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
        assert {r.vec_id: (r.n_links, r.component_id) for r in found} == linked_by_hand(rows)


def test_nearest_against_all(spark):
    points = np.vstack([clustered(4, 150), np.random.default_rng(5).standard_normal((1500, 32)).astype(np.float32)])
    rows = [(i, v.tolist()) for i, v in enumerate(points)] + [(9000, points[0].tolist()), (9001, None), (9002, [0.0] * 32)]
    given = spark.createDataFrame(rows + rows[:1], SCHEMA)
    found = neighbours.nearest(given, given.where("vec_id % 20 = 0")).collect()
    exact, total = 0, 0
    good = {i: np.array(v, np.float64) for i, v in rows[:-2]}
    for query in [i for i in good if i % 20 == 0]:
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)
        true = sorted((float(np.sqrt(((v - good[query]) ** 2).sum())), i) for i, v in good.items() if i != query)[:10]
        assert [r.rank for r in own] == list(range(1, 11))
        assert [(r.score, r.vec_id) for r in own] == sorted((r.score, r.vec_id) for r in own)
        assert all(np.isclose(r.score, np.linalg.norm(good[r.vec_id] - good[query]), rtol=1e-12) for r in own)
        exact += len({i for _, i in true} & {r.vec_id for r in own})
        total += 10
    assert exact >= 0.9 * total


def test_many_equal_vectors_tie(spark):
    rows = [(i, [1.0, 2.0]) for i in range(3000)]
    points = np.array([v for _, v in rows])
    forest = neighbours.Forest(points)
    at, _ = forest.search(points[7], forest.strings(points[7:8])[:, 0], np.arange(3000) == 7, 10, 0.97)
    assert sorted(at) == [0, 1, 2, 3, 4, 5, 6, 8, 9, 10]


def test_worker_functions_need_no_package():
    sent = cloudpickle.dumps((vectors._list_filters(1000, 0.95), vectors._compare(0.95), neighbours._search(10, 0.97)))
    load = "import pickle, sys; [f(iter(())) for f in pickle.loads(sys.stdin.buffer.read())]; assert 'trolley' not in sys.modules"
    subprocess.run([sys.executable, "-c", load], input=sent, check=True, cwd="/")


def test_few_or_no_vectors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert vectors.near_vectors(empty).count() == 0
    assert neighbours.nearest(empty, empty).count() == 0
    two = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0])], SCHEMA)
    assert [(r.query_id, r.vec_id) for r in neighbours.nearest(two, two).orderBy("query_id").collect()] == [(0, 1), (1, 0)]
