"""Revisit resolution against a plain loop over made-up captures."""

import datetime as dt
import random

from pyspark.sql import functions as F

from trolley.llm import revisits

SCHEMA = "capture_id long, url string, captured_at timestamp, status int, headers map<string,string>, body string"


def test_canonical_url(spark):
    same = ["http://www.Example.com/a/", "https://example.com/a?utm_source=x", "example.com:443/a#top", " http://EXAMPLE.com:80/a?ref=1&utm_id=2"]
    other = ["http://example.com/A", "http://example.com/a?page=2", "http://m.example.com/a", ""]
    rows = spark.createDataFrame([(u,) for u in same + other], "u string").select(revisits.canonical_url(F.col("u"))).collect()
    assert [r[0] for r in rows[:4]] == ["example.com/a"] * 4
    assert len({r[0] for r in rows}) == 5


def test_against_a_loop(spark, monkeypatch):
    monkeypatch.setattr(revisits, "SLICE_ROWS", 7)
    rng = random.Random(1)
    rows = []
    for i in range(400):
        full = rng.random() < 0.2
        headers = {k: v for k, v in {"etag": rng.choice(["a", "W/a", "b", None]), "last-modified": rng.choice(["x", "y", None]), "content-length": str(i), "date": str(i)}.items() if v}
        at = dt.datetime(2026, 1, 1) + dt.timedelta(minutes=i)
        rows.append((i, rng.choice(["http://hot.example/", "http://hot.example/", "http://p.example/1", None]), at if i % 50 else None, 200 if full else rng.choice([304, 304, 304, 404, None]), headers if i % 31 else None, f"body {i}" if full else None))
    found = {r.capture_id: r for r in revisits.resolve_revisits(spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as page", "2 as place")).collect()}
    assert len(found) == len(rows)
    latest = {}
    for i, url, at, status, headers, body in rows:
        headers, got = headers or {}, found[i]
        base = latest.get(url) if at and url else None
        if status != 304:
            assert (got.outcome, got.body) == ("full" if status == 200 else "other", body)
        elif not base:
            assert got.outcome == "no_response"
        else:
            theirs = base[4] or {}
            pairs = [(h["etag"].removeprefix("W/") if "etag" in h else None, h.get("last-modified")) for h in (headers, theirs)]
            shared = next(((a, b) for a, b in zip(*pairs) if a and b), None)
            assert got.outcome == ("no_validator" if not shared else "resolved" if shared[0] == shared[1] else "changed")
            if got.outcome == "resolved":
                assert (got.base_id, got.body) == (base[0], base[5])
                assert got.headers == theirs | {k: v for k, v in headers.items() if k != "content-length"}
        if status == 200 and at and url:
            latest[url] = rows[i]
    assert {r.outcome for r in found.values()} == {"full", "other", "no_response", "no_validator", "resolved", "changed"}


def test_empty_table(spark):
    assert revisits.resolve_revisits(spark.createDataFrame([], SCHEMA)).count() == 0
